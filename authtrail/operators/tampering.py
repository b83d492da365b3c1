"""Do two acquisitions of the same log agree, record by record, over the period that both cover?"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from authtrail.sources.scratch import stash
from authtrail.sources.tables import EVENT_COLUMNS

LOG = ["host", "channel"]
PAIR = [*LOG, "old_acquisition", "new_acquisition"]
KEYED = {*LOG, "acquisition", "record_id", "ts", "event_data"}


def acquisition_pairs(events: DataFrame) -> DataFrame:
    """Each acquisition of a log with the one before it, and the period that both cover (nulls if there is none)."""
    spans = events.groupBy(*LOG, "acquisition").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    before = Window.partitionBy(*LOG).orderBy("acquisition")
    pairs = spans.select(
        *LOG, F.lag("acquisition").over(before).alias("old_acquisition"), F.col("acquisition").alias("new_acquisition"),
        F.greatest("first", F.lag("first").over(before)).alias("from_ts"), F.least("last", F.lag("last").over(before)).alias("to_ts"))
    shared = F.col("from_ts") <= F.col("to_ts")
    return pairs.where(F.col("old_acquisition").isNotNull()).select(
        *PAIR, F.when(shared, F.col("from_ts")).alias("from_ts"), F.when(shared, F.col("to_ts")).alias("to_ts"))


def record_differences(events: DataFrame, pairs: DataFrame) -> DataFrame:
    """(pair, record_id, ts, outcome) for every record in a shared period: same, changed, removed or inserted.

    Repeats within an acquisition count once. Map entries compare in any order.
    """
    content = F.struct(*[c for c in EVENT_COLUMNS if c not in KEYED], F.array_sort(F.map_entries("event_data")).alias("event_data"))
    rows = events.select(*LOG, "acquisition", "record_id", "ts", F.sha2(F.to_json(content, {"ignoreNullFields": "false"}), 256).alias("content"))

    def side(name: str) -> DataFrame:
        return rows.join(pairs.withColumnRenamed(f"{name}_acquisition", "acquisition"), [*LOG, "acquisition"]).where(
            F.col("ts").between(F.col("from_ts"), F.col("to_ts"))).withColumnRenamed("acquisition", f"{name}_acquisition").select(
            *PAIR, "record_id", "ts", F.col("content").alias("content"), F.lit(name).alias("side"))

    def seen(name: str):
        return F.array_sort(F.collect_set(F.when(F.col("side") == name, F.col("content"))))

    both = side("old").unionByName(side("new")).groupBy(*PAIR, "record_id", "ts").agg(seen("old").alias("old"), seen("new").alias("new"))
    outcome = (F.when(F.size("new") == 0, "removed").when(F.size("old") == 0, "inserted")
               .when(F.col("old") == F.col("new"), "same").otherwise("changed"))
    return both.select(*PAIR, "record_id", "ts", outcome.alias("outcome"))


def acquisition_consistency(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(report, differences): counts per pair of acquisitions, and the records that changed, vanished or were inserted."""
    pairs = stash(acquisition_pairs(events), "acquisition-pairs")
    compared = stash(record_differences(events, pairs), "compared-records")
    outcomes = ["same", "changed", "removed", "inserted"]
    counts = compared.groupBy(*PAIR).agg(*[F.count_if(F.col("outcome") == o).alias(o) for o in outcomes])
    report = pairs.join(counts, PAIR, "left").select(*PAIR, "from_ts", "to_ts", *[F.coalesce(o, F.lit(0)).alias(o) for o in outcomes])
    return report, compared.where(F.col("outcome") != "same")
