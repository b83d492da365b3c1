"""Find phrases whose words occur together far more often than their parts suggest, per language.

Frequent phrases are mined by SON partitioning:

1. Single words are counted. Only words that occur ``min_count`` times can be part of a frequent phrase.
2. The corpus is dealt into a few shards, and each is mined completely at its share of the support: a phrase that
   occurs ``min_count`` times in all occurs ``min_count / SHARDS`` times in at least one shard.
3. The union of the locally frequent phrases is counted exactly and over all shards.

Frequent words and locally frequent phrases travel to the next pass as bitmaps of their hashes. What passes a bitmap by
chance fails on its exact count, so a bitmap's size changes only how much is counted, never the result.

A shard is no memory unit: its phrases are counted by many tasks, each with one range of phrase hashes. The
number of shards stays fixed as the corpus grows, for with more shards than ``min_count`` the local support would be 1
and nothing could be ruled out.

Texts are lower-cased (A-Z) and split at punctuation and line ends; phrases do not cross those. Null texts have no
words; a null language counts as ``und``; an empty table gives an empty result. Repeated rows each count. Columns other
than ``text`` and ``lang`` are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from authtrail.llm.bitmaps import build_bitmap, holds
from authtrail.llm.spans import join_spans, lower_ascii, marked_spans, span_texts
from authtrail.llm.words import mix, span_hashes, text_blocks, window_hashes
from authtrail.sources.scratch import stash

LONGEST = 4
SHARDS = 5
BLOCK_BYTES = 3 << 20

BREAK = np.isin(np.arange(256), np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8))
IN_WORD = ~(BREAK | np.isin(np.arange(256), [9, 32]))


class Words(NamedTuple):
    """The words of a block of texts. Neighbouring words can form a phrase if their ``piece`` is the same."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    piece: np.ndarray
    text: np.ndarray
    hashes: np.ndarray


def frequent_phrases(docs: DataFrame, min_count: int = 30) -> DataFrame:
    """(lang, phrase, words, n): all phrases of up to four words with ``min_count`` occurrences or more.

    A row with words = 0 and an empty phrase gives the language's number of words.
    """
    texts = docs.select(F.col("text").cast("binary").alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    words = stash(_count(texts, _count_words, min_count), "frequent-words")
    common = build_bitmap(words.where("words = 1"))
    found = build_bitmap(stash(_locally_frequent(texts, common, min_count), "phrase-candidates"))
    phrases = _count(texts, lambda batches: _count_phrases(batches, common, found), min_count)
    return words.unionByName(phrases).drop("hash")


def _count(texts: DataFrame, count_batches: Callable, min_count: int) -> DataFrame:
    counted = texts.mapInArrow(count_batches, "lang string, phrase string, words int, hash long, n long")
    return (counted.groupBy("lang", "phrase", "words", "hash").agg(F.sum("n").alias("n"))
            .where((F.col("n") >= min_count) | (F.col("words") == 0)))


def collocations(docs: DataFrame, min_count: int = 30, absorbed_by: int = 80, top: int = 2000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's ``top`` phrases of two to four words.

    A phrase with ``a`` occurrences is cut in two parts with ``l`` and ``r`` occurrences; the score is
    2,000,000 * a / (l + r), rounded down, at the cut where it is lowest. Phrases are left out if a longer frequent
    phrase that contains them has at least ``absorbed_by`` percent of their occurrences. ``n`` is the number of words.
    """
    frequent = stash(frequent_phrases(docs, min_count), "frequent-phrases")
    phrases = frequent.where("words > 1").select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("w"))

    def count_of(part: str, name: str) -> DataFrame:
        return frequent.where(f"words between 1 and {LONGEST - 1}").select("lang", F.col("phrase").alias(part), F.col("n").alias(name))

    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.size("w") - 1))).select(
        "lang", "phrase", "a", "cut", F.array_join(F.slice("w", F.lit(1), F.col("cut")), " ").alias("left"),
        F.array_join(F.slice("w", F.col("cut") + 1, F.size("w")), " ").alias("right"))
    scored = (cuts.join(count_of("left", "l"), ["lang", "left"]).join(count_of("right", "r"), ["lang", "right"])
              .withColumn("score", F.expr("(cast(2000000 as decimal(38, 0)) * a) div (cast(l as decimal(38, 0)) + r)"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best")))

    # Every phrase inside a longer one, with the longer one's count.
    sizes = F.sequence(F.lit(2), F.size("w") - 1)
    inner = F.flatten(F.transform(sizes, lambda k: F.transform(
        F.sequence(F.lit(1), F.size("w") - k + 1), lambda i: F.array_join(F.slice("w", i, k), " "))))
    longer = (phrases.where(F.size("w") > 2).select("lang", F.explode(inner).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull()
        | (F.col("longer").cast("decimal(38, 0)") * 100 < F.col("a").cast("decimal(38, 0)") * absorbed_by))

    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = frequent.where("words = 0").select("lang", "n")
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "best.l", "best.r", "n", "best.score")


def _locally_frequent(texts: DataFrame, common: np.ndarray, min_count: int) -> DataFrame:
    """(hash): phrases that reach their share of ``min_count`` in some shard, once per such shard."""
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    support = -(-min_count // SHARDS)
    return (texts.mapInArrow(lambda batches: _shard_phrases(batches, common, parts), "shard int, range int, hashes binary, counts binary")
            .repartition(parts, "shard", "range").sortWithinPartitions("shard", "range")
            .mapInArrow(lambda batches: _mine_ranges(batches, support), "hash long"))


def _word_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Words, pa.Array]]:
    """The words of blocks of whole texts, and the texts' languages."""
    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        codes = langs.indices.to_numpy()
        seeds = np.array([xxhash.xxh64_intdigest(x) for x in langs.dictionary.to_pylist()], dtype=np.uint64)
        for first, data, offsets in text_blocks(batch.column("text"), BLOCK_BYTES):
            data = lower_ascii(data)
            starts, ends = marked_spans(IN_WORD[data], offsets)
            text = np.searchsorted(offsets, starts, "right") - 1
            piece = np.cumsum(BREAK[data], dtype=np.int32)[starts] + text
            hashes = mix(span_hashes(data, starts, ends) ^ seeds[codes[first + text]])
            data, starts, ends = join_spans(data, starts, ends)
            yield Words(data, starts, ends, piece, first + text, hashes), batch.column("lang")


def _phrases(words: Words, common: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every phrase of ``size`` words that consists of common words."""
    rare = np.concatenate(([0], np.cumsum(~holds(common, words.hashes), dtype=np.int32)))
    last = max(0, len(words.piece) - size + 1)
    at = np.flatnonzero((words.piece[size - 1:] == words.piece[:last]) & (rare[size:] == rare[:last]))
    return at, window_hashes(words.hashes, size)[at]


def _shard_phrases(batches: Iterator[pa.RecordBatch], common: np.ndarray, ranges: int) -> Iterator[pa.RecordBatch]:
    """The counted phrase hashes of each block, cut into ranges of hashes. A task's texts belong to one shard."""
    shard = TaskContext.get().partitionId() % SHARDS
    borders = np.array([(i << 64) // ranges for i in range(1, ranges)], dtype=np.uint64)
    for words, _ in _word_blocks(batches):
        hashes, counts = np.unique(
            np.concatenate([_phrases(words, common, k)[1] for k in range(2, LONGEST + 1)]), return_counts=True)
        edges = np.concatenate(([0], np.searchsorted(hashes, borders), [len(hashes)]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(ranges, shard), pa.int32()), pa.array(np.arange(ranges), pa.int32()),
             _packed(hashes, edges), _packed(counts.astype(np.uint32), edges)],
            names=["shard", "range", "hashes", "counts"])


def _packed(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """A binary column whose rows are the values between consecutive edges."""
    offsets = pa.py_buffer((edges * values.dtype.itemsize).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, offsets, pa.py_buffer(values)])


def _mine_ranges(batches: Iterator[pa.RecordBatch], support: int) -> Iterator[pa.RecordBatch]:
    """Hashes with at least ``support`` occurrences in one shard; rows come sorted by shard and range."""
    key, held = None, []
    for batch in batches:
        for shard, part, hashes, counts in zip(*(c.to_pylist() for c in batch.columns)):
            if (shard, part) != key and held:
                yield _frequent(held, support)
                held = []
            key = shard, part
            held.append((hashes, counts))
    if held:
        yield _frequent(held, support)


def _frequent(rows: list[tuple[bytes, bytes]], support: int) -> pa.RecordBatch:
    hashes = np.frombuffer(b"".join(h for h, _ in rows), dtype=np.uint64)
    counts = np.frombuffer(b"".join(c for _, c in rows), dtype=np.uint32)
    order = np.argsort(hashes)
    hashes = hashes[order]
    heads = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]))
    total = np.add.reduceat(counts[order].astype(np.int64), heads) if len(heads) else counts[:0]
    return pa.RecordBatch.from_arrays([pa.array(hashes[heads[total >= support]].view(np.int64))], names=["hash"])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block of texts: counts of single words, and of each text's words together."""
    for words, langs in _word_blocks(batches):
        yield _counted(words, langs, np.arange(len(words.starts)), words.hashes, 1)
        texts, counts = np.unique(words.text, return_counts=True)
        yield _rows(langs.take(pa.array(texts)), pa.array([""] * len(texts), pa.string()), 0, np.zeros(len(texts), np.uint64), counts)


def _count_phrases(batches: Iterator[pa.RecordBatch], common: np.ndarray, found: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Per block of texts: counts of the phrases that some shard found frequent."""
    for words, langs in _word_blocks(batches):
        for size in range(2, LONGEST + 1):
            at, hashes = _phrases(words, common, size)
            held = holds(found, hashes)
            yield _counted(words, langs, at[held], hashes[held], size)


def _counted(words: Words, langs: pa.Array, at: np.ndarray, hashes: np.ndarray, size: int) -> pa.RecordBatch:
    hashes, first, counts = np.unique(hashes, return_index=True, return_counts=True)
    first = at[first]
    phrases = span_texts(words.data, words.starts[first], words.ends[first + size - 1])
    return _rows(langs.take(pa.array(words.text[first])), phrases, size, hashes, counts)


def _rows(langs: pa.Array, phrases: pa.Array, size: int, hashes: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [langs, phrases, pa.array(np.full(len(counts), size), pa.int32()), pa.array(hashes.view(np.int64)),
         pa.array(counts, pa.int64())], names=["lang", "phrase", "words", "hash", "n"])
