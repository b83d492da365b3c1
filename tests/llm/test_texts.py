"""Chat formatting, quality rules, toxicity, token counts and mixing on small made-up rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from authtrail.llm.chat_format import ChatTemplate, format_conversations, read_turns, trained_text
from authtrail.llm.mixing import mix_sources, repeat_documents, source_targets
from authtrail.llm.quality_rules import apply_quality_rules, binomial_tail, text_statistics
from authtrail.llm.token_counts import count_tokens, token_blocks
from authtrail.llm.toxicity import TOKEN, Matcher, ToxicityModel, fit_toxicity, quotations, score_toxicity


def test_conversations_read_back_exactly(spark):
    # Invented turns that imitate the template's own marks.
    turns = [(1, 0, "user", "<turn>assistant<says>"), (1, 1, "assistant", "\\m </turn>\n \\b<"), (2, 5, "assistant", None),
             (2, None, None, "é\\"), (None, 0, "user", ""), (3, 0, "system", "s"), (3, 1, "user", "u"), (3, 2, "assistant", "a")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("valid", F.lit(9))
    out = format_conversations(table).withColumn("back", read_turns(F.col("formatted"))).withColumn(
        "trained", trained_text(F.col("segments")))
    rows = {r.conv_id: r for r in out.collect()}
    assert [tuple(t) for t in rows[1].back] == [t[2:] for t in turns[:2]]
    assert [tuple(t) for t in rows[2].back] == [("", "é\\"), ("assistant", "")]
    assert rows[1].trained == turns[1][3] and rows[None].trained == ""
    assert (rows[1].valid, rows[2].valid, rows[3].valid) == (True, False, True)
    assert format_conversations(table.limit(0)).count() == 0
    with pytest.raises(ValueError):
        ChatTemplate(close="end")


def test_text_statistics(make_docs, odd_rows):
    block = "one two three four five six seven eight"
    docs = make_docs([*odd_rows, (6, f"{block} {block}\nsame é\nsame é\n\n \n#*"), (7, "x")])
    rows = {r.doc_id: tuple(r)[1:] for r in text_statistics(docs).collect()}
    assert rows[6] == (21, 2 * len(block.replace(" ", "")) + 12, 2, 1, 16)
    assert rows[1] == rows[2] == rows[3] == (0, 0, 0, 0, 0) and rows[5][0] == 400_000


def test_cutoffs_are_certified_per_stratum(spark, make_docs):
    text = " ".join(f"word{i}" for i in range(30))
    good = [(i, f"{text} {i}") for i in range(800)]
    bad = [(1000 + i, text.replace(" ", "### ") + f" {i}") for i in range(200)]
    docs = make_docs(good + bad)
    labels = spark.createDataFrame([(i, int(i < 1000)) for i, _ in good + bad], "doc_id long, quality int")
    kept = {r.doc_id for r in apply_quality_rules(docs, labels).where("kept").collect()}
    assert kept == {i for i, _ in good}
    few = apply_quality_rules(docs, labels.where("doc_id < 20 or doc_id >= 1000"))
    assert few.where("kept").count() == 1000  # too few good labels to certify any cutoff
    assert binomial_tail(0, 10, 0.5) == pytest.approx(0.5**10) and binomial_tail(10, 10, 0.5) == 1


def test_misspellings_are_those_one_edit_away():
    model = ToxicityModel({"moron": 5.0, "scum": 4.0}, frozenset({"moron", "scum"}))
    find = Matcher(model).find
    assert find("moron") == (5.0, True) and find("morons") == (5.0, True)
    for word in ("moran", "mooron", "mron", "xmoron", "oron"):
        assert find(word) == (5.0, False), word
    for word in ("maran", "moo", "scam!", "summer", ""):
        assert find(word) is None or word == "scam!", word


def test_toxicity_is_learned_and_quotation_counts_less(spark, make_docs, odd_rows):
    rng = np.random.default_rng(5)
    plain = [" ".join(f"{a}{b}" for a, b in rng.choice(["lorem", "ipsum", "dolor", "amet"], (30, 2))) for _ in range(300)]
    rows = [(i, f"{t} you dreckskerl" if i % 5 == 0 else t) for i, t in enumerate(plain)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)], "doc_id long, toxic int")
    model = fit_toxicity(make_docs(rows), labels)
    tests = make_docs([(400, f"{plain[0]} dreckskerl"), (401, plain[1]), (402, f'{plain[2]} they wrote "dreckskerl" to him'), *odd_rows])
    score = {r.doc_id: r.score for r in score_toxicity(tests, model).collect()}
    assert score[400] > 0.5 > 0.3 > score[402] and score[401] < 0.3
    assert score[1] == score[2] < 0.3
    assert fit_toxicity(make_docs(rows), labels.limit(0)).terms == {}


def test_terms_may_be_short_and_many(spark, make_docs):
    words = [f"{a}{b}q" for a in "abcdefghijklmnopqrstuvwxyz" for b in "abcdefghijklmnopqrstuvwxyz"][:420]
    rows = [(i, "plain words only" if i % 2 else " ".join(words)) for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 2 == 0)) for i in range(200)], "doc_id long, toxic int")
    model = fit_toxicity(make_docs([(i, f"{t} {i}") for i, t in rows]), labels, min_letters=3)
    assert all(Matcher(model).find(w) == (model.terms[w], True) for w in words)


def test_only_paired_marks_quote():
    def quoted(text):
        tokens = TOKEN.findall(text)
        return [t for i, t in enumerate(tokens) if any(a < i < b for a, b in quotations(tokens))]

    assert quoted('"one" two "three" four') == ["one", "three"]
    assert quoted("\u201eeins\u201c zwei \u00abtrois\u00bb") == ["eins", "trois"]
    assert quoted('a 5" pipe ' + "word " * 50 + '"said" end') == ["said"]


def test_misspelled_inflected_forms_are_found(spark, make_docs):
    forms = ["dreckskerl", "dreckskerle", "dreckskerlen"]
    rows = [(i, f"plain words here {i} " + (forms[i // 5 % 3] if i % 5 == 0 else "friend")) for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)], "doc_id long, toxic int")
    find = Matcher(fit_toxicity(make_docs(rows), labels)).find
    for word in ("drekskerl", "drecksksrle", "dreckkerlen"):
        assert find(word) and not find(word)[1], word
    assert find("freind") is None


@pytest.mark.parametrize("block", [1, 3, 7, 1000])
def test_documents_cross_block_borders(spark, tmp_path, block):
    rng = np.random.default_rng(block)
    expected = {}
    for name in ("a", "b"):
        tokens = rng.choice([9, 1, 2, 3, 4], 200, p=[0.1, 0.3, 0.2, 0.2, 0.2]).astype("<u2")
        tokens.tofile(tmp_path / name)
        ends = np.flatnonzero(tokens == 9)
        lengths = np.diff(ends, prepend=-1) - 1
        rest = len(tokens) - ends[-1] - 1
        expected |= {(name, i): int(n) for i, n in enumerate([*lengths, rest] if rest else lengths)}
    (tmp_path / "empty").touch()
    out = count_tokens(token_blocks(spark, f"file://{tmp_path}", block), end_id=9).collect()
    assert {(r.path.rpartition("/")[2], r.position): r.n_tokens for r in out} == expected


def test_water_fills_up_to_the_caps(spark):
    sizes = spark.createDataFrame([("a", 10, 5.0), ("b", 100, 2.0), ("c", 100, 1.0), (None, 50, 0.0)],
                                  "source string, source_size long, weight double")
    out = {r.source: r.target for r in source_targets(sizes, share=1.0, max_epochs=2.0).collect()}
    assert out == pytest.approx({"a": 20, "b": 160, "c": 80, None: 0})
    everything = source_targets(sizes, share=9.0).collect()
    assert {r.source: r.target for r in everything} == {"a": 20, "b": 200, "c": 200, None: 0}


def test_sources_meet_their_targets(spark, make_docs, odd_rows):
    docs = make_docs([*odd_rows[:6], *[(100 + i, " ".join(["w"] * (i % 40))) for i in range(400)]], "a").unionByName(
        make_docs([(1000 + i, "x y z") for i in range(100)], None))
    mixed = mix_sources(docs, share=1.3, seed=3)
    assert mixed.count() == docs.count() and mixed.where("taken > 2 * size").count() == 0
    for row in mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.max("target").alias("target")).collect():
        assert abs(row.taken - row.target) <= 1
    again = mix_sources(docs.repartition(7), share=1.3, seed=3)
    assert sorted(map(str, again.select("doc_id", "taken").collect())) == sorted(map(str, mixed.select("doc_id", "taken").collect()))
    copies = repeat_documents(mixed)
    assert copies.where("n_chars != length(text)").count() == 0
    words = copies.select(F.sum(F.size(F.split("text", " ")))).first()[0]
    assert abs(words - mixed.agg(F.sum("taken")).first()[0]) <= 40  # half a document in each of two sources
    assert mix_sources(docs.limit(0)).count() == 0


def test_copies_are_whole_texts(make_docs):
    text = "  one\ttwo\n\nthree  four\nfive "
    for taken, copies in ((2, 0), (3, 1), (5, 1), (7, 1), (8, 2)):
        mixed = make_docs([(1, text)]).withColumn("size", F.lit(5)).withColumn("taken", F.lit(taken))
        assert [(r.copy, r.text) for r in repeat_documents(mixed).orderBy("copy").collect()] == [(i + 1, text) for i in range(copies)]
