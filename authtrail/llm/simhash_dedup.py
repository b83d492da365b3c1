"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A document's 64-bit fingerprint has a bit set where more than half of its shingle hashes have it.
Documents whose fingerprints differ in at most ``max_bits`` bits are linked.

The search never compares all pairs. The 64 bits are cut into segments so few that two linked
fingerprints must agree in one segment up to one bit. Each distinct fingerprint then looks up,
per segment, its own value and those one bit away, and only such matches are compared in full.

Copies share a fingerprint and are grouped before the search, so a text repeated a million times
is looked up once. Links and components stay in Spark tables.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from authtrail.llm.columns import unused_names
from authtrail.llm.components import components
from authtrail.sources.scratch import stash

HASH_SEED = 42
PIECE_BYTES = 4 << 20
SPACES = re.compile(rb"[ \t-\r]")
LOW_BITS = np.uint64(0x0101010101010101)


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint long) per row: lower-cased ASCII, words split at white space.

    Fewer words than a shingle make one shingle; no words, or a null text, give 0.
    """
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInArrow(
        lambda batches: _fingerprint_batches(batches, shingle_words), "doc_id long, fingerprint long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) per row; component_id is the group's smallest doc_id.

    Repeated rows each get a row; a null id is ignored when the smallest id is sought.
    """
    prints = stash(fingerprints(docs, shingle_words), "fingerprints")
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = components(fingerprint_links(classes, max_bits))
    rooted = classes.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    group_ids = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(rooted.join(group_ids, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest id.

    Rows that repeat an id count as one document and leave the row whose text sorts first. Rows without an id stay.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    row_no, = unused_names(docs, "_row")
    first = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    named = docs.join(kept, "doc_id", "left_semi").withColumn(row_no, first).where(F.col(row_no) == 1)
    return named.select(docs.columns).unionByName(docs.where(F.col("doc_id").isNull()))


def fingerprint_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints that differ in 1 to ``max_bits`` bits."""
    segments = max_bits // 2 + 1
    radius, spare = divmod(max_bits, segments)
    edges = [64 * i // segments for i in range(segments + 1)]
    own, near = [], []
    for i, (low, high) in enumerate(zip(edges, edges[1:])):
        value = _segment_key(i, low, high - low)
        own.append(value)
        near.append(value)
        if radius if i <= spare else radius - 1:
            near += [value.bitwiseXOR(F.lit(_signed(1 << bit))) for bit in range(high - low)]
    table = prints.select(F.col("fingerprint").alias("a"), F.explode(F.array(*own)).alias("key"))
    probes = prints.select(F.col("fingerprint").alias("b"), F.explode(F.array(*near)).alias("key"))
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    # Both sides are many times larger than their source, from which Spark would judge whether one can be broadcast.
    return table.hint("merge").join(probes, (table["key"] == probes["key"]) & (F.col("a") < F.col("b")) & close).select("a", "b")


def _segment_key(index: int, low: int, width: int) -> Column:
    """A segment's bits, with the segment's number above them."""
    if width == 64:
        return F.col("fingerprint")
    bits = F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << width) - 1))
    return bits.bitwiseOR(F.lit(index << width))


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _fingerprint_batches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.fromiter((_fingerprint(t.as_py() or b"", size) for t in batch.column("text")),
                            dtype=np.uint64, count=batch.num_rows)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))],
                                         names=["doc_id", "fingerprint"])


def _fingerprint(text: bytes, size: int) -> int:
    votes, total = np.zeros(64, dtype=np.int64), 0
    for hashes in _shingle_hashes(text, size):
        total += len(hashes)
        # Eight byte-wide counters per word, summed over at most 255 hashes, cannot overflow.
        blocks = np.arange(0, len(hashes), 255)
        for bit in range(8):
            lanes = np.add.reduceat((hashes >> np.uint64(bit)) & LOW_BITS, blocks)
            votes[bit::8] += lanes.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > total, bitorder="little").view(np.uint64)[0])


def _shingle_hashes(text: bytes, size: int) -> Iterator[np.ndarray]:
    """XXH64 of each shingle, a few megabytes of text at a time."""
    words: list[bytes] = []
    start, emitted = 0, False
    while start < len(text):
        gap = SPACES.search(text, start + PIECE_BYTES)
        end = gap.start() if gap else len(text)
        words = words[-(size - 1):] if size > 1 and emitted else words if not emitted else []
        words += text[start:end].lower().split()
        start = end
        if len(words) >= size:
            emitted = True
            shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
            yield np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), dtype=np.uint64)
    if words and not emitted:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)], dtype=np.uint64)
