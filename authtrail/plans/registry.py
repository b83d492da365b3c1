"""Registry jobs: account, system and cached-logon tables, snapshot diffs, log cross-checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from authtrail.operators import registry
from authtrail.sources.tables import Tables


def compare_acquisitions(spark: SparkSession, root: str) -> DataFrame:
    """Registry values added, removed or changed between consecutive acquisitions."""
    return registry.compare_acquisitions(Tables(spark, root).registry_values)
