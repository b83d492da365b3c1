"""What the collected evidence covers: breaks in a log's record numbers, and what new records change."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from authtrail.functions.timefmt import US_PER_DAY
from authtrail.operators.joins import bucket_of

FINDING_KEY = ["rule", "host", "record_id", "ts"]


def log_gaps(events: DataFrame, bucket_us: int = US_PER_DAY) -> DataFrame:
    """Where a host's log skips record numbers (``gap``) or starts numbering again (``restart``).

    ``events`` holds each event once. Neighbours are compared within a log's day; a day's first
    event is compared with the last one of the log's previous day, so a busy log is never one task.
    """
    log = ["host", "channel"]
    placed = events.select(*log, "record_id", "ts", "event_code").withColumn(
        "_bucket", bucket_of(F.unix_micros("ts"), bucket_us))
    at = F.struct("ts", "record_id")
    ends = placed.groupBy(*log, "_bucket").agg(F.max(at).alias("_end")).withColumn(
        "_earlier", F.lag("_end").over(Window.partitionBy(*log).orderBy("_bucket"))).drop("_end")
    before = F.lag(at).over(Window.partitionBy(*log, "_bucket").orderBy("ts", "record_id"))
    compared = (placed.withColumn("_before", before).join(ends, [*log, "_bucket"])
                .withColumn("_before", F.coalesce("_before", "_earlier")))
    skipped = F.col("record_id") - F.col("_before.record_id") - 1
    return compared.where(skipped != 0).select(
        *log, "record_id", "ts", "event_code", F.col("_before.record_id").alias("previous_record_id"),
        F.col("_before.ts").alias("previous_ts"), F.when(skipped > 0, "gap").otherwise("restart").alias("kind"),
        F.when(skipped > 0, skipped).alias("missing"))


def changed_findings(before: DataFrame, after: DataFrame) -> DataFrame:
    """Findings that are ``new``, ``gone`` or ``changed`` between two runs of the rules; equal ones are left out."""
    compared = ["account", "src_ip", "event_count"]
    old = before.select(*FINDING_KEY, F.struct("severity", *compared).alias("_old"))
    new = after.select(*FINDING_KEY, F.struct("severity", *compared).alias("_new"))
    same = F.lit(True)
    for name in compared:
        same = same & F.col(f"_old.{name}").eqNullSafe(F.col(f"_new.{name}"))
    change = F.when(F.col("_old").isNull(), "new").when(F.col("_new").isNull(), "gone").when(~same, "changed")
    shown = F.coalesce("_new", "_old")
    return (old.join(new, FINDING_KEY, "full").withColumn("change", change).where(F.col("change").isNotNull())
            .withColumn("_shown", shown)
            .select("change", "rule", "_shown.severity", "host", "record_id", "ts", "_shown.account", "_shown.src_ip",
                    F.col("_old.event_count").alias("count_before"), F.col("_new.event_count").alias("count_after")))
