"""Remove byte passages that already occurred earlier in the corpus, found with suffix buckets.

Every ``window``-byte string that also starts earlier (by doc_id, then position) is removed; overlapping ones form one
span. Suffixes are brought into buckets by a short beginning, and buckets are refined by the bucket numbers of
later offsets until all suffixes in a bucket agree over the whole window. That is done in two steps:

1. Spark deals suffixes out by a first gram. Each window is represented by its gram with the smallest hash, so equal
   windows meet in one bucket, and neighbouring windows travel together as a run: a few bytes of hashes for some 35
   windows. Runs that are equal in full are resolved here, by hash; that settles the bulk of all copies.
2. Runs that share a gram but differ as a whole may still share some windows, as at the edges of a copied passage. For
   those the text itself is fetched, and each task refines its suffixes by bucket pointers: eight bytes first, then the
   pointers 8, 16, 32 and 36 bytes on, each pass using the buckets of the one before.

Where many documents share a short line among different neighbours, all runs around it would meet in one bucket. A first
pass finds such crowded grams, and a window is represented by one only if it has no other. Windows that consist of
crowded grams alone lie inside the common text, where runs are equal and one per block of texts is sent.

Null texts are empty, and texts shorter than the window keep all bytes. A repeated row is the same occurrence, not a later
copy, so it keeps its text; ids must be unique to a text otherwise. Null ids count as one id that comes first. An
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from authtrail.llm.bitmaps import build_bitmap, holds
from authtrail.llm.words import BYTE_VALUE, mix, text_blocks, window_hashes
from authtrail.sources.scratch import stash

NULL_ID = -(1 << 63)
GRAM = 32
BLOCK_BYTES = 3 << 20
# Longer texts are read in pieces of this size; positions within a piece take 24 bits.
PIECE_BYTES = 1 << 23
# A gram is crowded if it represents so many runs; tasks report grams that represent at least a few of theirs.
CROWDED_RUNS = 1 << 14
REPORTED_RUNS = 4
HELD_RUNS = 1 << 22

SPAN = np.dtype([("start", "<u4"), ("end", "<u4")])
OPEN = np.dtype([("start", "<u4"), ("windows", "<u4"), ("gram", "<u8")])
RESULT = [("n_bytes", T.LongType()), ("n_removed", T.LongType()), ("n_spans", T.LongType()), ("kept", T.BinaryType())]


class Runs(NamedTuple):
    """Runs of neighbouring windows with one representing gram, in parallel arrays."""

    gram: np.ndarray
    text: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    windows: np.ndarray

    def take(self, at: np.ndarray) -> Runs:
        return Runs(*(x[at] for x in self))


RUN_TYPES = Runs(np.uint64, np.uint64, np.int64, np.uint32, np.uint16)


def remove_repeated_bytes(docs: DataFrame, window: int = 100) -> DataFrame:
    """Every row of ``docs`` with n_bytes, n_removed, n_spans (removed runs of bytes) and kept (the bytes left).

    Columns of ``docs`` with those names are replaced; all others are returned unchanged.
    """
    if window < 2 * GRAM:
        raise ValueError(f"window must be at least {2 * GRAM} bytes")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID)).alias("doc"), F.col("text").cast("binary").alias("text"))

    crowded = build_bitmap(stash(
        texts.mapInArrow(lambda batches: _common_grams(batches, window), "hash long, runs long")
        .groupBy("hash").agg(F.sum("runs").alias("runs")).where(F.col("runs") >= CROWDED_RUNS), "crowded-grams"))
    columns = ", ".join(f"{name} binary" for name in Runs._fields)
    settled = stash(
        texts.mapInArrow(lambda batches: _bucket_runs(batches, window, crowded, parts * 8), f"bucket int, {columns}")
        .repartition(parts, "bucket").sortWithinPartitions("bucket")
        .mapInArrow(lambda batches: _compare_runs(batches, window), "doc long, removed binary, open binary"), "settled-runs")

    # The same columns on both sides of the two joins below, so that Spark shuffles the texts once.
    rows = docs.drop(*(name for name, _ in RESULT))
    keyed = rows.select(F.struct("*").alias("row"), F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID)).alias("doc"))
    open_runs = settled.where(F.length("open") > 0).groupBy("doc").agg(F.collect_list("open").alias("found"))
    refined = (keyed.join(open_runs, "doc").mapInArrow(lambda batches: _fetch_runs(batches, window, parts * 8),
                                                       "bucket int, doc binary, start binary, windows binary, text binary")
               .repartition(parts, "bucket").sortWithinPartitions("bucket")
               .mapInArrow(lambda batches: _refine_buckets(batches, window), "doc long, removed binary"))
    removed = (settled.where(F.length("removed") > 0).select("doc", "removed").unionByName(refined)
               .groupBy("doc").agg(F.collect_list("removed").alias("found")))
    schema = T.StructType([T.StructField("row", keyed.schema["row"].dataType), *(T.StructField(*f) for f in RESULT)])
    return (keyed.join(removed, "doc", "left").mapInArrow(_cut, schema)
            .select(*[F.col("row")[name].alias(name) for name in rows.columns], *[name for name, _ in RESULT]))


def _blocks(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """Blocks of texts: their ids, bytes and offsets, and where in its text a piece of one long text begins."""
    for batch in batches:
        ids = batch.column("doc").to_numpy()
        for first, data, offsets in text_blocks(batch.column("text"), BLOCK_BYTES):
            if len(data) <= PIECE_BYTES:
                yield ids[first:first + len(offsets) - 1], data, offsets, 0
                continue
            for low in range(0, len(data) - window + 1, PIECE_BYTES):
                piece = data[low:low + PIECE_BYTES + window - 1]
                yield ids[first:first + 1], piece, np.array([0, len(piece)]), low


def _runs(ids: np.ndarray, data: np.ndarray, offsets: np.ndarray, base: int, window: int, crowded: np.ndarray | None) -> Runs:
    """All windows of a block as runs."""
    room = np.maximum(np.diff(offsets) - window + 1, 0)
    ends = np.cumsum(room)
    if not len(ends) or not ends[-1]:
        return Runs(*(np.zeros(0, t) for t in RUN_TYPES))
    at = np.repeat(offsets[:-1] - (ends - room), room) + np.arange(ends[-1])
    grams = window_hashes(BYTE_VALUE[data], GRAM)
    # Smallest hash first, then leftmost; crowded grams come last.
    order = (grams >> np.uint64(25)) << np.uint64(24) | np.arange(len(grams), dtype=np.uint64)
    if crowded is not None:
        order |= holds(crowded, grams).astype(np.uint64) << np.uint64(63)
    size, width = 1, window - GRAM + 1
    while size * 2 <= width:
        order = np.minimum(order[:-size], order[size:])
        size *= 2
    order = np.minimum(order[:len(order) - (width - size)], order[width - size:])
    chosen = (order[at] & np.uint64((1 << 24) - 1)).astype(np.int64)
    first = np.flatnonzero(np.diff(chosen, prepend=-1))
    start, windows = at[first], np.diff(first, append=len(at))
    # A run's text is covered by grams side by side, the last one flush with its end.
    last = start + windows + window - 1 - GRAM
    text = windows.astype(np.uint64)
    for offset in range(0, width + window - 1, GRAM):
        text = mix(text * np.uint64(0x9E3779B97F4A7C15) + grams[np.minimum(start + offset, last)])
    text_of = np.searchsorted(offsets, start, "right") - 1
    return Runs(grams[chosen[first]], text, ids[text_of], (start - offsets[text_of] + base).astype(np.uint32), windows.astype(np.uint16))


def _common_grams(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Grams that represent several runs of a task, with their number."""
    held, count = [], 0
    for block in _blocks(batches, window):
        held.append(_runs(*block, window, None).gram)
        count += len(held[-1])
        if count >= HELD_RUNS:
            yield _several(held)
            held, count = [], 0
    if held:
        yield _several(held)


def _several(grams: list[np.ndarray]) -> pa.RecordBatch:
    grams, runs = np.unique(np.concatenate(grams), return_counts=True)
    common = runs >= REPORTED_RUNS
    return pa.RecordBatch.from_arrays([pa.array(grams[common].view(np.int64)), pa.array(runs[common], pa.int64())], names=["hash", "runs"])


def _first_runs(runs: Runs) -> tuple[Runs, np.ndarray, np.ndarray]:
    """The runs sorted by gram, text and place; which are the first with their text; which are later copies of it."""
    runs = runs.take(np.lexsort((runs.start, runs.doc, runs.text, runs.gram)))
    head = np.ones(len(runs.doc), dtype=bool)
    head[1:] = (runs.gram[1:] != runs.gram[:-1]) | (runs.text[1:] != runs.text[:-1])
    first = np.flatnonzero(head)[np.cumsum(head) - 1]
    return runs, head, (runs.doc != runs.doc[first]) | (runs.start != runs.start[first])


def _bucket_runs(batches: Iterator[pa.RecordBatch], window: int, crowded: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    """The runs of each block by bucket. Later copies within the block are known to go; they travel without hashes."""
    for block in _blocks(batches, window):
        runs, head, later = _first_runs(_runs(*block, window, crowded))
        for chosen, by in ((head, runs.gram), (later, mix(runs.doc))):
            part, bucket = runs.take(chosen), (by[chosen] % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            bucket = bucket[order]
            edges = np.append(np.flatnonzero(np.diff(bucket, prepend=-1)), len(bucket))
            hashed = edges if by is runs.gram else np.zeros_like(edges)
            yield pa.RecordBatch.from_arrays(
                [pa.array(bucket[edges[:-1]]), *(_packed(x[order], hashed if name in ("gram", "text") else edges)
                                                 for name, x in zip(Runs._fields, part))], names=["bucket", *Runs._fields])


def _packed(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """A binary column whose rows are the values between consecutive edges."""
    offsets = pa.py_buffer((edges * values.dtype.itemsize).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, offsets, pa.py_buffer(np.ascontiguousarray(values))])


def _by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[bytes, ...]]]:
    """The other columns' rows of each bucket; rows come sorted by bucket."""
    held, current = [], None
    for batch in batches:
        for bucket, *row in zip(*(c.to_pylist() for c in batch.columns)):
            if bucket != current and held:
                yield held
                held = []
            current = bucket
            held.append(row)
    if held:
        yield held


def _compare_runs(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """For each bucket: the spans of later copies, and the runs that share a gram but not the whole text with another."""
    for rows in _by_bucket(batches):
        known = _unpack([r for r in rows if not r[0]])
        runs, head, later = _first_runs(_unpack([r for r in rows if r[0]]))
        gone = Runs(*(np.concatenate((a, b[later])) for a, b in zip(known[2:], runs[2:])), [], [])
        yield _rows(gone[0], _spans(gone[1], gone[2].astype(np.int64) + window - 1), "removed", "open")
        first = runs.take(head)
        same = np.append(first.gram[1:] == first.gram[:-1], False)[:len(first.gram)]
        shared = same | np.append(False, same[:-1])[:len(same)]
        left = np.empty(shared.sum(), dtype=OPEN)
        left["start"], left["windows"], left["gram"] = first.start[shared], first.windows[shared], first.gram[shared]
        yield _rows(first.doc[shared], left, "open", "removed")


def _unpack(rows: list[tuple[bytes, ...]]) -> Runs:
    return Runs(*(np.frombuffer(b"".join(r[i] for r in rows), dtype=t) for i, t in enumerate(RUN_TYPES)))


def _spans(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    out = np.empty(len(start), dtype=SPAN)
    out["start"], out["end"] = start, start + length
    return out


def _rows(doc: np.ndarray, values: np.ndarray, name: str, empty: str | None = None) -> pa.RecordBatch:
    """One row per document with its values."""
    order = np.argsort(doc, kind="stable")
    doc = doc[order]
    edges = np.flatnonzero(np.append(np.append(True, doc[1:] != doc[:-1]), True)) if len(doc) else np.zeros(1, np.int64)
    columns = {"doc": pa.array(doc[edges[:-1]]), name: _packed(values[order], edges)}
    if empty:
        columns[empty] = pa.array([b""] * (len(edges) - 1), pa.binary())
    return pa.RecordBatch.from_pydict({c: columns[c] for c in ("doc", "removed", "open") if c in columns})


def _fetch_runs(batches: Iterator[pa.RecordBatch], window: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """The texts of open runs, by bucket of their gram."""
    for batch in batches:
        texts = batch.column("row").field("text").cast(pa.binary())
        out = []
        for doc, text, found in zip(batch.column("doc").to_pylist(), texts, batch.column("found").to_pylist()):
            text = memoryview(text.as_buffer()) if text.is_valid else b""
            runs = np.frombuffer(b"".join(found), dtype=OPEN)
            bucket = (runs["gram"] % np.uint64(buckets)).tolist()
            for b, start, windows in zip(bucket, runs["start"].tolist(), runs["windows"].tolist()):
                part = bytes(text[start:start + windows + window - 1])
                if len(part) == windows + window - 1:
                    out.append((b, doc, start, windows, part))
        out.sort(key=lambda r: r[0])
        edges = np.flatnonzero(np.diff([r[0] for r in out], prepend=-1, append=-1)) if out else np.zeros(1, np.int64)
        packed = [_packed(np.array([r[i] for r in out], dtype=t), edges) for i, t in ((1, np.int64), (2, np.uint32), (3, np.uint16))]
        parts = [b"".join(r[4] for r in out[a:b]) for a, b in zip(edges[:-1], edges[1:])]
        yield pa.RecordBatch.from_arrays([pa.array([out[i][0] for i in edges[:-1]], pa.int32()), *packed, pa.array(parts, pa.binary())],
                                         names=["bucket", "doc", "start", "windows", "text"])


def _refine_buckets(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The spans of every window in a bucket that also starts earlier."""
    for rows in _by_bucket(batches):
        doc, start, windows = (np.frombuffer(b"".join(r[i] for r in rows), dtype=t)
                               for i, t in enumerate((np.int64, np.uint32, np.uint16)))
        text = np.frombuffer(b"".join(r[3] for r in rows), dtype=np.uint8)
        windows = windows.astype(np.int64)
        ends = np.cumsum(windows)
        run = np.repeat(np.arange(len(doc)), windows)
        offset = np.arange(len(run)) - (ends - windows)[run]
        at = (np.cumsum(windows + window - 1) - (windows + window - 1))[run] + offset
        bucket = suffix_buckets(text, window)[at]
        doc, start = doc[run], start[run].astype(np.int64) + offset
        order = np.lexsort((start, doc, bucket))
        doc, start, bucket = doc[order], start[order], bucket[order]
        head = np.append(True, bucket[1:] != bucket[:-1])
        first = np.flatnonzero(head)[np.cumsum(head) - 1]
        later = (doc != doc[first]) | (start != start[first])
        doc, start = doc[later], start[later]
        order = np.lexsort((start, doc))
        doc, start = doc[order], start[order]
        cut = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + 1))[:len(doc)])
        length = start[np.append(cut[1:], len(start)) - 1] - start[cut] + window if len(cut) else cut
        yield _rows(doc[cut], _spans(start[cut], length), "removed")


def suffix_buckets(text: np.ndarray, depth: int) -> np.ndarray:
    """For each suffix with at least ``depth`` bytes, a number that equals another's if they agree in ``depth`` bytes.

    A bucket's number points to its place in the sorted suffixes. Sorting a bucket by the numbers of the suffixes that
    start ``known`` bytes later splits it by up to ``known`` further bytes; buckets of one suffix are final.
    """
    start, known = text.astype(np.uint64), 1
    while known < 8:
        start = start[:-known] << np.uint64(8 * known) | start[known:]
        known *= 2
    order = np.argsort(start)
    start = start[order]
    head = np.append(True, start[1:] != start[:-1])
    pointer = np.empty(len(order), dtype=np.int64)
    pointer[order] = np.flatnonzero(head)[np.cumsum(head) - 1]
    single = np.empty(len(order), dtype=bool)
    single[order] = head & np.append(head[1:], True)
    suffixes = np.flatnonzero(~single)
    while known < depth and len(suffixes):
        step = min(known, depth - known)
        suffixes = suffixes[suffixes + step < len(pointer)]
        old = pointer[suffixes]
        key = old << 32 | pointer[suffixes + step]
        order = np.argsort(key)
        suffixes, old, key = suffixes[order], old[order], key[order]
        head = np.append(True, key[1:] != key[:-1])[:len(key)]
        place = np.flatnonzero(head)[np.cumsum(head) - 1]
        bucket = np.append(True, old[1:] != old[:-1])[:len(old)]
        pointer[suffixes] = old + place - np.flatnonzero(bucket)[np.cumsum(bucket) - 1]
        suffixes = suffixes[~(head & np.append(head[1:], True))[:len(key)]]
        known += step
    return pointer


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("row").field("text").cast(pa.binary())
        sizes, removed, spans, kept = [], [], [], []
        for text, found in zip(texts, batch.column("found")):
            text = text.as_py() or b""
            if found.is_valid:
                edge = np.zeros(len(text) + 1, dtype=np.int32)
                parts = np.frombuffer(b"".join(found.as_py()), dtype=SPAN)
                np.add.at(edge, np.minimum(parts["start"], len(text)), 1)
                np.add.at(edge, np.minimum(parts["end"], len(text)), -1)
                keep = np.cumsum(edge[:-1]) == 0
                spans.append(int((np.diff(keep.astype(np.int8), prepend=1) == -1).sum()))
                kept.append(np.frombuffer(text, np.uint8)[keep].tobytes())
            else:
                spans.append(0)
                kept.append(text)
            sizes.append(len(text))
            removed.append(len(text) - len(kept[-1]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), *(pa.array(x, pa.int64()) for x in (sizes, removed, spans)), pa.array(kept, pa.binary())],
            names=["row", *(name for name, _ in RESULT)])
