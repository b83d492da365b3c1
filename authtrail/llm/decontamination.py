"""Find benchmark passages in training texts and drop the documents that hold them.

Both sides are cut into words in the same way: ASCII letters lower-cased, then runs of digits,
letters and non-ASCII characters. A benchmark item gives every window of ``window`` words, or
one shorter window if it has fewer words.

Documents are scanned where they lie. Each window's hash is looked up in a bit set that grows with the
benchmark and is sent to every task, and only the few that it lets through leave the row. Those are joined
with the benchmark's windows by their full text, so no hash collision counts as a hit. The
benchmark is broadcast up to ``MAX_BROADCAST_WINDOWS``; a larger one is joined by shuffling
both sides.

Rows: a null or empty text has no words. Rows with one doc_id and one text give one result
row; rows that share an id but not their text are judged apart. Null item ids are not listed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authtrail.llm.columns import unused_names
from authtrail.sources.scratch import stash

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MAX_BROADCAST_WINDOWS = 500_000
# Bits per benchmark window, and the largest bit set (8 MB), in which 5 million windows let 14% of all others pass.
BITS_PER_WINDOW = 16
MAX_FILTER_BITS = 1 << 25
LOW_HALF, HIGH_HALF = bytes(i & 15 for i in range(256)), bytes(i >> 4 for i in range(256))


def normalised_words(text: Column) -> Column:
    """Lower-case A-Z only, then take the words; null gives an empty array."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0))


def benchmark_windows(benchmark: DataFrame, window: int = 10) -> DataFrame:
    """(gram, length, items): each distinct window with the ids of the items that hold it."""
    return (benchmark.select("item_id", normalised_words(F.col("text")).alias("words")).where("size(words) > 0")
            .withColumn("length", F.least(F.size("words"), F.lit(window)))
            .withColumn("start", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)))
            .groupBy(F.slice("words", F.col("start"), F.col("length")).alias("grams"), "length")
            .agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))
            .select(F.array_join("grams", " ").alias("gram"), "length", "items", F.xxhash64("grams").alias("hash")))


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """(doc_id, text_hash, n_words, n_hit, items): words inside any benchmark window, and whose windows."""
    grams = stash(benchmark_windows(benchmark, window), "benchmark-windows")
    candidates = window_candidates(docs, grams)
    known = grams.select(F.col("gram").alias("known"), "items")
    if grams.count() <= MAX_BROADCAST_WINDOWS:
        known = F.broadcast(known)
    hits = candidates.join(known, F.col("at.gram") == F.col("known"), "left")
    span = F.when(F.col("known").isNotNull(), F.struct(F.col("at.start").alias("start"),
                                                       (F.col("at.start") + F.col("at.length")).alias("end")))
    return (hits.groupBy("doc_id", "text_hash", "n_words")
            .agg(F.collect_set(span).alias("spans"), F.collect_set("items").alias("items"))
            .select("doc_id", "text_hash", "n_words", _covered(F.array_sort("spans")).alias("n_hit"),
                    F.array_sort(F.array_distinct(F.flatten("items"))).alias("items")))


def window_candidates(docs: DataFrame, grams: DataFrame) -> DataFrame:
    """(doc_id, text_hash, n_words, at): windows that may be among ``grams``, and a null for texts without any."""
    lengths = [r.length for r in grams.select("length").distinct().collect()]  # at most as many as a window has words
    count = grams.count()
    bits = min(MAX_FILTER_BITS, 1 << max(15, (BITS_PER_WINDOW * count).bit_length()))
    passes = _bit_set(grams, bits)

    scanned = docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                          normalised_words(F.col("text")).alias("words"))
    found = [_candidates(F.col("words"), length, passes) for length in sorted(lengths)]
    empty = F.array().cast("array<struct<start:int,length:int,gram:string>>")
    # The words must not be part of the exploded rows, or each would carry a copy of them all.
    return (scanned.select("doc_id", "text_hash", F.size("words").cast("long").alias("n_words"), F.concat(empty, *found).alias("at"))
            .select("doc_id", "text_hash", "n_words", F.explode_outer("at").alias("at")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` without the documents that hold any benchmark window."""
    own_id, text_hash = unused_names(docs, "_id", "_hash")
    bad = find_contamination(docs, benchmark, window).where("n_hit > 0").select(
        F.col("doc_id").alias(own_id), F.col("text_hash").alias(text_hash))
    return docs.join(bad, F.col("doc_id").eqNullSafe(F.col(own_id)) & (F.xxhash64("text") == F.col(text_hash)), "left_anti")


def _bit_set(grams: DataFrame, bits: int):
    """A test of a window hash against the benchmark's hashes; it may pass a few others."""
    slot = F.col("hash").bitwiseAND(F.lit(bits - 1))
    rows = grams.groupBy(F.bitmap_bucket_number(slot + 1).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot + 1)).alias("bits")).collect()
    # Four bits per byte: such bytes are ASCII characters, which expressions can turn into numbers.
    table = bytearray(bits // 4)
    for row in rows:
        start = (row.part - 1) * 2 * len(row.bits)
        both = bytearray(2 * len(row.bits))
        both[::2], both[1::2] = row.bits.translate(LOW_HALF), row.bits.translate(HIGH_HALF)
        table[start:start + len(both)] = both[:len(table) - start]
    held = F.lit(bytes(table))

    def passes(value: Column) -> Column:
        place = value.bitwiseAND(F.lit(bits - 1))
        four = F.substring(held, F.shiftright(place, 2).cast("int") + 1, F.lit(1)).cast("string")
        return F.getbit(F.ascii(four), place.bitwiseAND(F.lit(3)).cast("int")) == 1

    return passes


def _candidates(words: Column, length: int, passes) -> Column:
    """Start (from 1), length and text of the windows that the bit set lets through.

    Words are taken one by one: ``slice`` would read the whole text for every window of it.
    """
    def window(start: Column) -> list[Column]:
        return [F.get(words, start + i) for i in range(length)]

    last = F.size(words) - length
    hashes = F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*window(i)))
                    ).otherwise(F.array().cast("array<bigint>"))
    starts = F.array_compact(F.transform(hashes, lambda h, i: F.when(passes(h), i)))
    return F.transform(starts, lambda i: F.struct(
        (i + 1).alias("start"), F.lit(length).alias("length"), F.concat_ws(" ", *window(i)).alias("gram")))


def _covered(spans: Column) -> Column:
    """Words covered by spans sorted by start."""
    start = F.struct(F.lit(0).alias("reach"), F.lit(0).cast("long").alias("total"))
    return F.aggregate(spans, start, lambda acc, s: F.struct(
        F.greatest(acc["reach"], s["end"]).alias("reach"),
        (acc["total"] + F.greatest(F.lit(0), s["end"] - F.greatest(acc["reach"], s["start"]))).alias("total")),
        lambda acc: acc["total"])
