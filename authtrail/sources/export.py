"""Spreadsheet-safe CSV export of events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from authtrail.functions import timefmt

EXPORT_COLUMNS = ["record_id", "ts", "host", "event_code", "target_user", "src_ip", "event_data"]

# Leading characters that make a spreadsheet treat a cell as a formula.
FORMULA_STARTS = "=+@\t\r"


def formula_safe(text: Column) -> Column:
    """Prefix a single quote to text a spreadsheet would run as a formula."""
    pattern = "^[" + FORMULA_STARTS.replace("\t", "\\t").replace("\r", "\\r") + "]"
    return F.when(text.rlike(pattern), F.concat(F.lit("'"), text)).otherwise(text)


def export_rows(events: DataFrame) -> DataFrame:
    """The export's text columns: UTC ISO times, sorted-key JSON payloads, escaped text."""
    sorted_map = F.map_from_entries(F.array_sort(F.map_entries("event_data")))
    iso = F.date_format(timefmt.utc_wallclock("ts"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    return events.select(
        F.col("record_id").cast("string").alias("record_id"), iso.alias("ts"),
        formula_safe(F.col("host")).alias("host"), F.col("event_code").cast("string").alias("event_code"),
        formula_safe(F.col("target_user")).alias("target_user"), formula_safe(F.col("src_ip")).alias("src_ip"),
        F.to_json(sorted_map).alias("event_data"))


def export_csv(events: DataFrame, path: str) -> None:
    """Write the events as CSV with a header; fields are quoted wherever CSV requires."""
    (export_rows(events).write.mode("errorifexists")
        .option("header", "true").option("escape", '"').option("quoteAll", "false")
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
        .csv(path))


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export back as text, one string column per field."""
    schema = ", ".join(f"{c} string" for c in EXPORT_COLUMNS)
    return (spark.read.schema(schema).option("header", "true").option("escape", '"')
                 .option("multiLine", "true").csv(path))
