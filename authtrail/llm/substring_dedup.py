"""Remove passages that already occurred earlier in the corpus.

Every window of ``window`` consecutive words gets a rolling hash, and Spark counts the hashes
over the whole corpus. All occurrences but the first (by doc_id, then position) are removed,
and overlapping windows merge into maximal removal spans.

How it stays small and even at scale:

* Each task recognises windows that it has itself seen before. They are certain to be removed and
  travel by document, so a passage that a third of the corpus shares sends one occurrence per
  block to the task that compares it, not one per document.
* Neighbouring windows travel together. A window is sent to the bucket of the smallest
  five-word hash inside it: equal windows always meet, and a run of neighbours needs one
  (doc_id, position) record and 8 bytes per window.
* Where many documents share a short line among different neighbours, all their windows around it have one
  smallest hash. A first pass counts windows by that hash, and the crowded ones travel by their own hash
  instead: equal windows still meet, and the others spread over all buckets.
* A reducing task handles one bucket at a time.

Rows: doc_id identifies a document. Null texts have no words. A repeated row is the same
occurrence, not a later copy, so it keeps its text; rows with one doc_id and different texts share
their removal positions; null ids count as one id that comes first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from authtrail.llm.columns import unused_names
from authtrail.llm.words import mix, span_hashes, text_blocks, window_hashes, word_spans

NULL_ID = -(1 << 63)
ANCHOR_WORDS = 5
BLOCK_WORDS = 1 << 20
# Windows are counted in this many slots of smallest hashes. A slot is crowded above both limits.
SLOTS = 1 << 16
CROWDED_WINDOWS = 1 << 16
CROWDED_TIMES_MEAN = 8
RUN = np.dtype([("doc", "<i8"), ("start", "<u4"), ("length", "<u4")])
SPAN = np.dtype([("start", "<u4"), ("end", "<u4")])

BUCKET_SCHEMA = "bucket int, runs binary, hashes binary"
SPAN_SCHEMA = "doc_id long, spans binary"


def repeated_spans(docs: DataFrame, window: int = 20) -> DataFrame:
    """Word spans to remove: (doc_id, spans), with possibly several rows per document.

    ``spans`` packs 32-bit (start, end) word positions, end exclusive.
    """
    if window < ANCHOR_WORDS:
        raise ValueError(f"window must be at least {ANCHOR_WORDS} words")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (windows_by_bucket(docs, window, parts * 8).repartition(parts, "bucket").sortWithinPartitions("bucket")
            .mapInArrow(lambda batches: _later_occurrences(batches, window), SPAN_SCHEMA))


def windows_by_bucket(docs: DataFrame, window: int, buckets: int) -> DataFrame:
    """(bucket, runs, hashes): every window, packed, in the bucket where all windows equal to it are."""
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    counted = (texts.mapInArrow(lambda batches: _count_windows(batches, window), "slot int, windows long")
               .groupBy("slot").agg(F.sum("windows").alias("windows")).toArrow())
    windows = np.zeros(SLOTS, dtype=np.int64)
    windows[counted["slot"].to_numpy()] = counted["windows"].to_numpy()
    crowded = windows > max(CROWDED_WINDOWS, CROWDED_TIMES_MEAN * windows.mean())
    return texts.mapInArrow(lambda batches: _bucket_windows(batches, window, buckets, crowded), BUCKET_SCHEMA)


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Every row of ``docs`` with n_words, n_removed and kept_text: the words left, joined by spaces.

    Columns of ``docs`` with those names are replaced.
    """
    kept = docs.drop("n_words", "n_removed", "kept_text")
    own_id, key, found = unused_names(kept, "_id", "_key", "_spans")
    spans = (repeated_spans(docs, window).groupBy(F.col("doc_id").alias(own_id))
             .agg(F.collect_list("spans").alias(found)))
    keyed = kept.withColumn(key, F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID)))
    joined = keyed.join(spans, F.col(key) == F.col(own_id), "left").drop(key, own_id)
    out = joined.columns[:-1]
    schema = T.StructType(joined.schema.fields[:-1]).add("n_words", "long").add("n_removed", "long").add("kept_text", "string")
    return joined.mapInArrow(lambda batches: _cut(batches, out), schema)


def _word_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of whole documents: their ids, their numbers of words, and the hashes of all their words."""
    ids, counts, hashes, held = [], [], [], 0
    for batch in batches:
        doc_ids = batch.column("doc_id").fill_null(NULL_ID).to_numpy(zero_copy_only=False)
        for first, data, offsets in text_blocks(batch.column("text")):
            starts, ends = word_spans(data, offsets)
            ids.append(doc_ids[first:first + len(offsets) - 1])
            counts.append(np.diff(np.searchsorted(starts, offsets)))
            hashes.append(span_hashes(data, starts, ends))
            held += len(starts)
            if held >= BLOCK_WORDS:
                yield np.concatenate(ids), np.concatenate(counts), np.concatenate(hashes)
                ids, counts, hashes, held = [], [], [], 0
    if held:
        yield np.concatenate(ids), np.concatenate(counts), np.concatenate(hashes)


def _positions(counts: np.ndarray) -> np.ndarray:
    """The position of each word in its document."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def _anchors(words: np.ndarray, window: int) -> np.ndarray:
    """The smallest five-word hash inside each window."""
    return _sliding_min(window_hashes(words, ANCHOR_WORDS), window - ANCHOR_WORDS + 1)


def _slots(anchors: np.ndarray) -> np.ndarray:
    return (anchors % np.uint64(SLOTS)).astype(np.int32)


def _count_windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """How many windows this task has in each slot."""
    total = np.zeros(SLOTS, dtype=np.int64)
    for _, counts, words in _word_blocks(batches):
        at = np.flatnonzero(_positions(counts) + window <= np.repeat(counts, counts))
        if len(at):
            total += np.bincount(_slots(_anchors(words, window)[at]), minlength=SLOTS)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], names=["slot", "windows"])


def _bucket_windows(batches: Iterator[pa.RecordBatch], window: int, buckets: int, crowded: np.ndarray
                    ) -> Iterator[pa.RecordBatch]:
    for ids, counts, words in _word_blocks(batches):
        yield from _pack(ids, counts, words, window, buckets, crowded)


def _pack(ids: np.ndarray, counts: np.ndarray, words: np.ndarray, window: int, buckets: int,
          crowded: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row per bucket with the first occurrence of each window in this block of documents.

    Later occurrences inside the block are known to be removed; they go to their document's bucket as
    runs without hashes.
    """
    order = np.argsort(ids, kind="stable")
    begins = (np.cumsum(counts) - counts)[order]
    ids, counts = ids[order], counts[order]
    position = _positions(counts)
    words = words[np.repeat(begins, counts) + position]
    doc = np.repeat(np.arange(len(ids)), counts)

    at = np.flatnonzero(position + window <= counts[doc])  # word index where each window starts
    if not len(at):
        return
    hashes = window_hashes(words, window)[at]
    anchors = _anchors(words, window)[at]
    anchors = np.where(crowded[_slots(anchors)], hashes, anchors)
    by_hash = np.argsort(hashes, kind="stable")
    doc, position = doc[at], position[at]
    head = np.append(True, hashes[by_hash[1:]] != hashes[by_hash[:-1]])
    origin = by_hash[np.flatnonzero(head)[np.cumsum(head) - 1]]
    again = np.empty(len(at), dtype=bool)
    again[by_hash] = (ids[doc[by_hash]] != ids[doc[origin]]) | (position[by_hash] != position[origin])

    # A run: neighbouring windows of one document, all seen before or all new and with one anchor.
    cut = np.ones(len(at), dtype=bool)
    cut[1:] = (doc[1:] != doc[:-1]) | (again[1:] != again[:-1]) | (~again[1:] & (anchors[1:] != anchors[:-1]))
    first = np.flatnonzero(cut)
    runs = np.empty(len(first), dtype=RUN)
    runs["doc"], runs["start"] = ids[doc[first]], position[first]
    runs["length"] = length = np.diff(first, append=len(at))
    seen = again[first]
    bucket = (np.where(seen, mix(runs["doc"]), anchors[first]) % np.uint64(buckets)).astype(np.int32)

    for rows, chosen in ((runs[seen], None), (runs[~seen], hashes)):
        which = bucket[seen] if chosen is None else bucket[~seen]
        order = np.argsort(which, kind="stable")
        rows, which = rows[order], which[order]
        edges = np.append(np.flatnonzero(np.diff(which, prepend=-1)), len(which))
        if chosen is None:
            payload, payload_edges = np.zeros(0, np.uint64), np.zeros(len(edges), np.int64)
        else:
            begin, size = first[~seen][order], length[~seen][order]
            ends = np.cumsum(size)
            payload = chosen[np.repeat(begin - (ends - size), size) + np.arange(ends[-1] if len(ends) else 0)]
            payload_edges = np.concatenate(([0], ends))[edges]
        if len(which):
            yield pa.RecordBatch.from_arrays(
                [pa.array(which[edges[:-1]]), _binary(rows, edges), _binary(payload, payload_edges)],
                names=["bucket", "runs", "hashes"])


def _binary(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """A binary column whose rows are the values between consecutive edges."""
    offsets = (edges * values.dtype.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1,
                                 [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def _later_occurrences(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """For each bucket, the spans of every window occurrence after the first."""
    held: list[tuple[bytes, bytes]] = []
    current = None
    for batch in batches:
        for bucket, runs, hashes in zip(*(batch.column(c).to_pylist() for c in ("bucket", "runs", "hashes"))):
            if bucket != current and held:
                yield from _resolve(held, window)
                held = []
            current = bucket
            held.append((runs, hashes))
    if held:
        yield from _resolve(held, window)


def _resolve(rows: list[tuple[bytes, bytes]], window: int) -> Iterator[pa.RecordBatch]:
    known = np.frombuffer(b"".join(r for r, h in rows if not h), dtype=RUN)
    runs = np.frombuffer(b"".join(r for r, h in rows if h), dtype=RUN)
    hashes = np.frombuffer(b"".join(h for _, h in rows), dtype=np.uint64)
    order = np.argsort(hashes)
    same = hashes[order[1:]] == hashes[order[:-1]]
    shared = np.zeros(len(hashes), dtype=bool)
    shared[order[1:]] = same
    shared[order[:-1]] |= same
    at = np.flatnonzero(shared)
    ends = np.cumsum(runs["length"], dtype=np.int64)
    run = np.searchsorted(ends, at, "right")
    doc = runs["doc"][run]
    start = runs["start"][run] + (at - (ends[run] - runs["length"][run])).astype(np.uint32)
    order = np.lexsort((start, doc, hashes[at]))
    doc, start, key = doc[order], start[order], hashes[at][order]
    head = np.ones(len(key), dtype=bool)
    head[1:] = key[1:] != key[:-1]
    first = np.flatnonzero(head)[np.cumsum(head) - 1] if len(key) else np.zeros(0, np.int64)
    later = (doc != doc[first]) | (start != start[first])

    doc = np.concatenate((known["doc"], doc[later]))
    low = np.concatenate((known["start"], start[later])).astype(np.int64)
    high = np.concatenate((known["start"].astype(np.int64) + known["length"], start[later].astype(np.int64) + 1))
    if not len(doc):
        return
    order = np.lexsort((low, doc))
    doc, low, high = doc[order], low[order], high[order] + window - 1
    new_doc = np.diff(doc, prepend=doc[0]) != 0
    # Running maximum of ends within a document; spans merge where they touch.
    reach = _running_max(high, new_doc)
    cut = np.ones(len(doc), dtype=bool)
    cut[1:] = new_doc[1:] | (low[1:] > reach[:-1])
    begin = np.flatnonzero(cut)
    spans = np.empty(len(begin), dtype=SPAN)
    spans["start"], spans["end"] = low[begin], reach[np.append(begin[1:], len(doc)) - 1]
    owner = doc[begin]
    edges = np.append(np.flatnonzero(np.append(True, owner[1:] != owner[:-1])), len(owner))
    yield pa.RecordBatch.from_arrays([pa.array(owner[edges[:-1]]), _binary(spans, edges)], names=["doc_id", "spans"])


def _running_max(values: np.ndarray, new_group: np.ndarray) -> np.ndarray:
    lift = np.cumsum(new_group).astype(np.int64) << 33
    return np.maximum.accumulate(values + lift) - lift


def _cut(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(columns.index("text")).cast(pa.binary())
        all_spans = batch.column(len(columns))
        totals, removed, kept = [], [], []
        for text, spans in zip(texts, all_spans):
            words = (text.as_py() or b"").split()
            totals.append(len(words))
            if spans.is_valid:
                edge = np.zeros(len(words) + 1, dtype=np.int64)
                found = np.frombuffer(b"".join(spans.as_py()), dtype=SPAN)
                np.add.at(edge, np.minimum(found["start"], len(words)), 1)
                np.add.at(edge, np.minimum(found["end"], len(words)), -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0)]
            removed.append(totals[-1] - len(words))
            kept.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays(
            [batch.column(i) for i in range(len(columns))]
            + [pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
            names=[*columns, "n_words", "n_removed", "kept_text"])
