"""Intermediate tables under the shared scratch root.

Writing an intermediate result once and reading it back cuts the lineage: every later
branch of a plan scans the stored copy instead of recomputing (and re-shuffling) it,
and losing executors afterwards costs nothing but the scan.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from authtrail.session import fresh_dir, hadoop_path

_WRITTEN: list[str] = []


def stash(df: DataFrame, purpose: str, partition_by: list[str] | None = None, keep: bool = False) -> DataFrame:
    """Write ``df`` as Parquet to a new scratch folder and return the table read back.

    ``keep`` marks a result that outlives the :func:`dropping_scratch` block it is written in.
    """
    spark = df.sparkSession
    target = fresh_dir(spark, purpose)
    if not keep:
        _WRITTEN.append(target)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    # Read with the written schema: partition values keep their declared types.
    return spark.read.schema(df.schema).parquet(target).select(*df.columns)


@contextmanager
def dropping_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables written inside the block when it ends.

    For jobs that store their result inside the block; other DataFrames made there can't be read later.
    """
    first = len(_WRITTEN)
    try:
        yield
    finally:
        for folder in _WRITTEN[first:]:
            fs, path = hadoop_path(spark, folder)
            fs.delete(path, True)
        del _WRITTEN[first:]
