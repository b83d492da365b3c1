"""Exact sliding-frame counts that survive hot keys.

A burst rule counts, for each event, the events with the same key in [ts - window, ts],
both ends included, to the microsecond. ``Window.partitionBy(key)`` would put a hot
account (an attacked administrator can hold a large share of all failures) into one
task. Instead the frame is evaluated per (key, time bucket): every event is placed in
its own bucket and, when it lies within ``window`` of the next bucket's start, copied
into that bucket as context. Buckets are at least as wide as the window, so each
event's frame lies entirely inside its own bucket's partition and the count is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from authtrail.functions.timefmt import US_PER_SECOND, floor_div

DEFAULT_BUCKET_SECONDS = 3600


def bucket_width_us(window_seconds: int, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> int:
    """Bucket width in microseconds: never narrower than the window."""
    return max(int(bucket_seconds * US_PER_SECOND), int(window_seconds * US_PER_SECOND), 1)


def frame_counts(events: DataFrame, keys: Sequence[str], window_seconds: int,
                 bucket_seconds: int = DEFAULT_BUCKET_SECONDS, ts: str = "ts",
                 out: str = "frame_count", extra: dict | None = None) -> DataFrame:
    """Add ``out``: events with the same ``keys`` whose ts lies in [ts - window, ts].

    ``extra`` maps further column names to aggregate expressions evaluated over the same
    frame. Rows with a null key must be removed by the caller. Equal timestamps all count.
    """
    w_us = int(window_seconds * US_PER_SECOND)
    b_us = bucket_width_us(window_seconds, bucket_seconds)
    us = F.unix_micros(F.col(ts))
    own = floor_div(us, b_us)
    next_start = (own + 1) * F.lit(b_us)
    targets = F.when(us + F.lit(w_us) >= next_start, F.array(own, own + 1)).otherwise(F.array(own))
    spread = (events.withColumn("_us", us)
                    .withColumn("_own", own)
                    .withColumn("_bucket", F.explode(targets)))
    frame = Window.partitionBy(*keys, "_bucket").orderBy("_us").rangeBetween(-w_us, 0)
    counted = spread.withColumn(out, F.count(F.lit(1)).over(frame))
    for name, agg in (extra or {}).items():
        counted = counted.withColumn(name, agg.over(frame))
    return counted.where(F.col("_bucket") == F.col("_own")).drop("_us", "_own", "_bucket")


def bursts(events: DataFrame, keys: Sequence[str], threshold: int, window_seconds: int,
           bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Events whose frame count reaches ``threshold``; null keys are skipped."""
    keyed = events
    for k in keys:
        keyed = keyed.where(F.col(k).isNotNull())
    counted = frame_counts(keyed, keys, window_seconds, bucket_seconds)
    return counted.where(F.col("frame_count") >= threshold)
