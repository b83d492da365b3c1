"""Bitmaps of hashes, small enough to send to every task. They let through all hashes put in, and some others by chance."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS_PER_HASH = 16
MAX_BITS = 1 << 28


def build_bitmap(rows: DataFrame) -> np.ndarray:
    """A bitmap with the bits of all values in column ``hash`` set; at most 32 MB, however many rows there are."""
    bits = min(MAX_BITS, 1 << max(16, (rows.count() * BITS_PER_HASH).bit_length()))
    slot = F.col("hash").bitwiseAND(bits - 1) + 1
    parts = (rows.groupBy(F.bitmap_bucket_number(slot).alias("bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).toArrow())
    out = np.zeros(bits // 8, dtype=np.uint8)
    for bucket, part in zip(parts["bucket"].to_pylist(), parts["bits"].to_pylist()):
        out[(bucket - 1) * len(part):bucket * len(part)] = np.frombuffer(part, np.uint8)
    return out


def holds(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash's bit is set."""
    slot = hashes & np.uint64(len(bitmap) * 8 - 1)
    return (bitmap[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1
