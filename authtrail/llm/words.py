"""Words and rolling hashes over blocks of UTF-8 texts, with numpy.

A block is the byte buffer of many texts laid end to end plus their offsets, as Arrow hands
it to a task. Everything here works on whole blocks at once; nothing loops over words.

Hashes are polynomial (Rabin-Karp) hashes modulo 2**64. With prefix sums of ``value * B**i``
the hash of any span is one subtraction and one multiplication by a power of B's inverse,
so all spans or windows of a block cost the same as one pass over it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

# Longest stretch hashed with one set of prefix sums; bounds memory at a few times 8 bytes each.
PIECE = 1 << 20
BASE = 0x9E3779B97F4A7C13 | 3
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a one-to-one mapping)."""
    x = values.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int) -> np.ndarray:
    out = np.full(PIECE + 1, np.uint64(base), dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


POWER = _powers(BASE)
INVERSE = _powers(pow(BASE, -1, 1 << 64))
BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    out = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * POWER[: len(values)], out=out[1:])
    return out


def text_blocks(column: pa.Array, max_bytes: int = 4 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a binary column into blocks of whole texts: (first row, bytes, offsets).

    A block holds at most ``max_bytes``, or one longer text. Null texts are empty.
    """
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int32)[column.offset:column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end bytes of each run of bytes other than space, tab and line ends, within texts."""
    word = ~SPACE[data]
    border = np.zeros(len(data) + 1, dtype=bool)
    border[offsets] = True
    gap_before = border[:-1].copy()
    gap_before[1:] |= ~word[:-1]
    gap_after = border[1:].copy()
    gap_after[:-1] |= ~word[1:]
    return np.flatnonzero(word & gap_before), np.flatnonzero(word & gap_after) + 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; spans must be sorted and must not overlap."""
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        low = starts[i]
        j = int(np.searchsorted(ends, low + PIECE, "right"))
        if j <= i:  # one span longer than a piece
            out[i] = xxhash.xxh64_intdigest(data[low:ends[i]].tobytes())
            i += 1
            continue
        sums = _prefix_sums(BYTE_VALUE[data[low:ends[j - 1]]])
        out[i:j] = (sums[ends[i:j] - low] - sums[starts[i:j] - low]) * INVERSE[starts[i:j] - low]
        i = j
    return mix(out + (ends - starts).astype(np.uint64))


def window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """The rolling hash of every window of ``size`` consecutive values."""
    count = max(0, len(values) - size + 1)
    out = np.empty(count, dtype=np.uint64)
    step = PIECE - size
    for low in range(0, count, step):
        high = min(count, low + step)
        sums = _prefix_sums(values[low:high + size - 1])
        out[low:high] = (sums[size:] - sums[:-size]) * INVERSE[: high - low]
    return mix(out)
