"""Accounts and addresses that the fleet never saw before, from stored daily summaries.

A summary is a theta sketch: a sample of hashes of bounded size that can be joined with others and subtracted
from them. Each day needs one, so a new day never reads the events of earlier ones, and late events add a further summary
to their day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from authtrail.functions import timefmt

# Sketches hold up to 2**14 hashes (128 KB), for a standard error of 0.8%.
SKETCH_SIZE = 14
KINDS = {"accounts": "account", "sources": "src_ip"}
SUMMARY_SCHEMA = T.StructType([T.StructField("day", T.DateType()), *(T.StructField(k, T.BinaryType()) for k in KINDS)])


def daily_summaries(events: DataFrame) -> DataFrame:
    """(day, accounts, sources) from prepared events: one sketch of each kind per UTC day."""
    return events.groupBy(timefmt.utc_date("ts").alias("day")).agg(
        *[F.theta_sketch_agg(column, SKETCH_SIZE).alias(kind) for kind, column in KINDS.items()])


def add_summaries(events: DataFrame, path: str) -> None:
    """Store the summaries of newly arrived events beside the earlier ones."""
    daily_summaries(events).coalesce(1).write.mode("append").parquet(path)


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SUMMARY_SCHEMA).parquet(path)


def new_identities(summaries: DataFrame) -> DataFrame:
    """Per day: estimated distinct accounts and sources, and those that no earlier day had.

    There is one row per day and kind, however many events the days have.
    """
    days = summaries.groupBy("day").agg(*[F.theta_union_agg(kind, SKETCH_SIZE).alias(kind) for kind in KINDS])
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    out = ["day"]
    for kind in KINDS:
        earlier = F.theta_union_agg(kind, SKETCH_SIZE).over(before)
        days = days.withColumn(f"_{kind}", earlier)
        new = F.theta_difference(kind, F.coalesce(F.col(f"_{kind}"), F.theta_difference(kind, kind)))
        out += [F.theta_sketch_estimate(kind).cast("double").alias(f"{kind}_est"),
                F.theta_sketch_estimate(new).cast("double").alias(f"new_{kind}_est")]
    return days.select(*out)
