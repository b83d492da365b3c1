"""Quality rules whose cutoffs come with a guarantee.

A rule rejects a document when one of its text statistics is above a cutoff. The cutoff is chosen
per stratum from labelled documents so that, with probability ``1 - delta`` over the labels, at
most a share ``alpha`` of each stratum's good documents is rejected by all cutoffs together. The base
rules are fixed and carry no such guarantee; what they reject comes on top.

For each rule the cutoffs are tried from the most lenient to the strictest. A cutoff is certified
while an exact binomial test rejects "more than alpha / rules of the good documents lie above it";
the first failure ends the sequence, so the order needs no further correction. ``delta`` is
divided by the number of strata times rules (Bonferroni). Among certified cutoffs the one that
best separates bad from good documents is used, and none if no cutoff helps.

A stratum without enough labels has no cutoffs and keeps what passes the base rules.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authtrail.llm.words import SPACE, mix, span_hashes, text_blocks, window_hashes, word_spans
from authtrail.sources.scratch import stash

SYMBOL = np.zeros(256, dtype=bool)
SYMBOL[list(b"#*$%&|<>")] = True
REPEAT_WORDS = 8
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MAX_BROADCAST_STRATA = 100_000
# Steps per unit of the rules' statistics, which are all shares or small numbers.
STEPS = 100


@dataclass(frozen=True)
class RiskLimits:
    """alpha: share of good documents that may be rejected; delta: chance that this fails anywhere."""

    alpha: float = 0.02
    delta: float = 0.05
    # Bad documents that must be caught for each good one lost.
    worth: float = 5.0


def text_statistics(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns and, for each whole text, its word, symbol and repetition counts.

    n_dup_lines counts lines with a word that equal an earlier line. n_repeat_words counts words
    in eight-word windows found more than once in the text. Null texts count 0 everywhere.
    """
    fields = {f.name: f.dataType.simpleString() for f in docs.schema.fields}
    schema = ", ".join([f"`{c}` {fields[c]}" for c in keep] + [f"{c} long" for c in STATISTICS])
    return docs.select(*keep, F.col("text").cast("binary").alias("_text")).mapInArrow(_statistics, schema)


def base_failed() -> Column:
    """Under 20 words, or over 30% of the words in repeated windows."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def rule_values() -> dict[str, Column]:
    """The statistics that rules may put a cutoff on, higher meaning worse.

    Few rules, so that each has a useful part of ``alpha`` and small strata can certify a cutoff.
    """
    words = F.greatest("n_words", F.lit(1))
    return {"symbols_per_word": F.col("n_symbols") / words, "dup_lines_per_10_words": 10 * F.col("n_dup_lines") / words}


def apply_quality_rules(docs: DataFrame, labels: DataFrame, stratum: str = "lang",
                        limits: RiskLimits = RiskLimits()) -> DataFrame:
    """(doc_id, stratum, statistics, base_failed, kept) for every row of ``docs``.

    ``labels`` has (doc_id, quality), 1 for good; null and repeated labels are ignored. Rows that repeat a
    doc_id are judged one by one; a null stratum is a stratum of its own.
    """
    values = rule_values()
    stats = stash(text_statistics(docs, ("doc_id", stratum)).withColumn("base_failed", base_failed()), "text-statistics")
    cutoffs = stash(choose_cutoffs(stats, labels, stratum, limits), "quality-cutoffs")
    table = cutoffs.groupBy(F.col("stratum").alias("_stratum")).agg(
        *[F.min(F.when(F.col("rule") == name, F.col("cutoff"))).alias(f"_{name}") for name in values])
    if cutoffs.count() <= MAX_BROADCAST_STRATA:
        table = F.broadcast(table)
    rejected = F.lit(False)
    for name, value in values.items():
        rejected = rejected | F.coalesce(_step(value) > F.col(f"_{name}"), F.lit(False))
    return stats.join(table, F.col(stratum).eqNullSafe(F.col("_stratum")), "left").select(
        "doc_id", F.col(stratum).alias("stratum"), *STATISTICS, "base_failed", (~F.col("base_failed") & ~rejected).alias("kept"))


def choose_cutoffs(stats: DataFrame, labels: DataFrame, stratum: str, limits: RiskLimits) -> DataFrame:
    """(stratum, rule, cutoff): documents with a value, in steps, above the cutoff are rejected."""
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    steps = F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), _step(v).alias("step"))
                                for n, v in rule_values().items()])).alias("at")
    counts = stash(stats.where(~F.col("base_failed")).join(known, "doc_id").select(F.col(stratum).alias("stratum"), "quality", steps)
                   .groupBy("stratum", "at.rule", "at.step")
                   .agg(F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") == 0).alias("bad")),
                   "quality-counts")
    tests = max(1, counts.select("stratum", "rule").distinct().count())
    alpha, delta = limits.alpha / len(rule_values()), limits.delta / tests

    def certify(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("step", ascending=False)
        total, good, bad, best, cutoff = int(group.good.sum()), 0, 0, 0.0, None
        for row in group.itertuples():
            good, bad = good + int(row.good), bad + int(row.bad)
            if binomial_tail(good, total, alpha) > delta:
                break
            if bad - limits.worth * good > best:
                best, cutoff = bad - limits.worth * good, row.step - 1
        out = group.head(0 if cutoff is None else 1)[["stratum", "rule"]]
        return out.assign(cutoff=cutoff)

    return counts.groupBy("stratum", "rule").applyInPandas(
        certify, f"stratum {counts.schema['stratum'].dataType.simpleString()}, rule string, cutoff long")


def binomial_tail(k: int, n: int, p: float) -> float:
    """The chance of k or fewer successes in n draws of probability p."""
    if k >= n:
        return 1.0
    logs = [math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(p) + (n - i) * math.log1p(-p)
            for i in range(k + 1)]
    top = max(logs)
    return min(1.0, math.exp(top) * sum(math.exp(x - top) for x in logs))


def _step(value: Column) -> Column:
    return F.floor(F.least(value, F.lit(10.0)) * STEPS).cast("long")


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [_block_statistics(data, offsets) for _, data, offsets in text_blocks(batch.column("_text"))]
        counts = np.concatenate(parts, axis=1) if parts else np.zeros((len(STATISTICS), 0), np.int64)
        yield pa.RecordBatch.from_arrays(batch.columns[:-1] + [pa.array(c) for c in counts],
                                         names=[*batch.schema.names[:-1], *STATISTICS])


def _block_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[bounds])

    starts, ends = word_spans(data, offsets)
    bounds = np.searchsorted(starts, offsets)
    n_words = np.diff(bounds)
    in_word = ~SPACE[data] & ((data & 0xC0) != 0x80)  # one count per code point

    breaks = np.flatnonzero(data == 10)
    line_starts = np.sort(np.concatenate((offsets[:-1], breaks + 1)))
    line_ends = np.sort(np.concatenate((breaks, offsets[1:])))
    full = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[full], line_ends[full]
    line_text = np.searchsorted(offsets, line_starts, "right") - 1
    n_dup = np.bincount(line_text[_seen_before(span_hashes(data, line_starts, line_ends), line_text)],
                        minlength=len(n_words))

    text = np.repeat(np.arange(len(n_words)), n_words)
    at = np.flatnonzero(np.arange(len(starts)) + REPEAT_WORDS <= bounds[1:][text])
    edge = np.zeros(len(starts) + 1, dtype=np.int64)
    if len(at):
        keys = window_hashes(span_hashes(data, starts, ends), REPEAT_WORDS)[at]
        twice = at[_seen_before(keys, text[at], both=True)]
        edge[twice] += 1
        edge[twice + REPEAT_WORDS] -= 1
    repeated = np.cumsum(edge[:-1]) > 0
    return np.stack((n_words, per_text(in_word, offsets), per_text(SYMBOL[data], offsets), n_dup,
                     per_text(repeated, bounds))).astype(np.int64)


def _seen_before(hashes: np.ndarray, text: np.ndarray, both: bool = False) -> np.ndarray:
    """Marks values that occur earlier in the same text, or with ``both`` also their first occurrence."""
    keys = hashes ^ mix(text.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    out = np.zeros(len(keys), dtype=bool)
    out[order[1:]] = same
    if both:
        out[order[:-1]] |= same
    return out
