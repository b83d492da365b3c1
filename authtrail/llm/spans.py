"""Byte spans in blocks of texts: find them, cut them out, join them. Works on whole blocks with numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


def marked_spans(marked: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each longest run of marked bytes; no run crosses from one text to the next."""
    border = np.zeros(len(marked) + 1, dtype=bool)
    border[offsets] = True
    before, after = border[:-1].copy(), border[1:].copy()
    before[1:] |= ~marked[:-1]
    after[:-1] |= ~marked[1:]
    return np.flatnonzero(marked & before), np.flatnonzero(marked & after) + 1


def _pieces(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the bytes of all pieces laid end to end, and where each piece then begins and the last ends."""
    edges = np.concatenate(([0], np.cumsum(lengths)))
    at = np.repeat((starts - edges[:-1]).astype(np.int32), lengths)
    at += np.arange(edges[-1], dtype=np.int32)
    return at, edges


def join_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All spans in one buffer with a single space after each, and where each span now starts and ends."""
    at, edges = _pieces(starts, ends - starts + 1)
    joined = data[np.minimum(at, max(len(data) - 1, 0))]
    joined[edges[1:] - 1] = 32
    return joined, edges[:-1], edges[1:] - 1


def span_texts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The spans as an Arrow string column."""
    at, edges = _pieces(starts, ends - starts)
    return pa.Array.from_buffers(pa.string(), len(starts), [
        None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data[at]))])
