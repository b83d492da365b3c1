"""Writing job outputs as tables under the shared scratch root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from authtrail.sources.scratch import stash


def write_and_read(df: DataFrame, spark: SparkSession, name: str, partition_by: list[str] | None = None,
                   keep: bool = False) -> DataFrame:
    """Write ``df`` as a new Parquet table and return the table read back from it.

    Reading back cuts the lineage, so later reports on the table do not recompute it and
    survive the loss of the executors that computed it.
    """
    return stash(df, name, partition_by, keep)
