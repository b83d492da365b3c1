"""Each stage of the corpus pipeline on odd and on no rows; all texts are made up for the tests."""

from __future__ import annotations

import pytest

import corpus_pipeline

TOXIC = "you dreckskerl"
ITEM = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with labels, benchmark and 100 distinct documents, every fifth of them toxic."""
    root = str(tmp_path_factory.mktemp("tables"))
    plain = [" ".join(f"{chr(97 + (i * k) % 26)}{i * k}" for k in range(1, 31)) for i in range(100)]
    rows = [(100 + i, f"{t} {TOXIC}" if i % 5 == 0 else t, "en", "ab"[i % 2], len(t)) for i, t in enumerate(plain)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(100 + i, 1, int(i % 5 == 0)) for i in range(100)], "doc_id long, quality int, toxic int").write.parquet(
        f"{root}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES, ids=[name for name, _ in corpus_pipeline.STAGES])
def test_stage_handles_odd_rows_and_no_rows(spark, tables, odd_rows, name, stage):
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in odd_rows], SCHEMA)
    out = stage(spark, docs, tables)
    assert set(docs.columns) <= set(out.columns)
    assert {r.doc_id for r in out.select("doc_id").collect()} >= {5} and out.where("text is not null").count() > 0
    assert stage(spark, docs.limit(0), tables).count() == 0


def test_every_decision_takes_effect_and_clean_documents_stay(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    clean = {r.doc_id for r in docs.collect() if TOXIC not in r.text}
    assert {r.doc_id for r in corpus_pipeline.drop_toxic(spark, docs, tables).collect()} == clean
    # A copy, a benchmark passage and an invented credential.
    first = docs.where("doc_id = 101").first()
    extra = spark.createDataFrame([(500, first.text.upper(), "en", "a", 1), (501, f"see {ITEM} there", "en", "a", 1),
                                   (502, "the password = hunter2hunter2 is mine alone", "en", "a", 43)], SCHEMA)
    more = docs.unionByName(extra)
    assert 500 not in {r.doc_id for r in corpus_pipeline.drop_copies(spark, more, tables).collect()}
    assert {r.doc_id for r in more.join(corpus_pipeline.drop_benchmark_leaks(spark, more, tables), "doc_id", "left_anti").collect()} == {501}
    hidden = {r.doc_id: r.text for r in corpus_pipeline.hide_secrets(spark, more, tables).collect()}
    assert hidden[502] == "the password = [secret] is mine alone" and hidden[101] == first.text and len(hidden) == 103
