"""Operators that return whole rows keep every other column, whatever its name."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from authtrail.llm.decontamination import drop_contaminated
from authtrail.llm.mixing import mix_sources, repeat_documents
from authtrail.llm.secret_scan import redact_secrets
from authtrail.llm.simhash_dedup import drop_near_duplicates
from authtrail.llm.substring_dedup import remove_repeated_passages
from authtrail.llm.suffix_dedup import remove_repeated_bytes
from authtrail.llm.toxicity import ToxicityModel, score_toxicity

NAMES = ["_id", "_source", "_hash", "_spans", "_key", "_row", "_draw", "_slice", "_slices", "_epochs", "_words", "row", "doc", "found",
         "removed", "open", "bucket", "item", "part", "Value"]
OPERATORS = {
    "decontamination": lambda spark, docs: drop_contaminated(docs, spark.createDataFrame([(1, "zz yy")], "item_id long, text string")),
    "mixing": lambda spark, docs: repeat_documents(mix_sources(docs)),
    "secrets": lambda spark, docs: redact_secrets(docs),
    "near duplicates": lambda spark, docs: drop_near_duplicates(docs),
    "passages": lambda spark, docs: remove_repeated_passages(docs),
    "bytes": lambda spark, docs: remove_repeated_bytes(docs),
    "toxicity": lambda spark, docs: score_toxicity(docs, ToxicityModel({}, frozenset())),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_other_columns_stay(spark, make_docs, name):
    docs = make_docs([(i, f"text number {i} token=abcdefgh{i} " + "same words " * 20) for i in range(4)])
    docs = docs.select("doc_id", "text", "lang", "source", F.struct(F.col("doc_id").alias("a b"), F.lit(None).cast("string").alias("c.d")).alias("odd name"),
                       *[F.concat(F.lit(n), "doc_id").alias(n) for n in NAMES])
    out = OPERATORS[name](spark, docs).collect()
    assert out
    for r in out:
        assert r["odd name"]["a b"] == r.doc_id and [r[n] for n in NAMES] == [f"{n}{r.doc_id}" for n in NAMES]
