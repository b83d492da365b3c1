"""Fixed schemas of the evidence tables and a reader that never infers.

Each table is one Parquet dataset ``<root>/<name>.parquet``. Reading with an explicit
schema keeps column types stable across hosts and acquisitions and lets Catalyst push
filters and column pruning into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _TS = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


EVENT_DATA_TYPE = T.MapType(_S, _S, True)

AUTH_EVENTS = _schema(
    ("record_id", _L), ("ts", _TS), ("host", _S), ("event_code", _I), ("target_user", _S),
    ("subject_user", _S), ("logon_id", _S), ("logon_type", _I), ("src_ip", _S), ("channel", _S),
    ("target_domain", _S), ("acquisition", _S), ("event_data", EVENT_DATA_TYPE),
)

# Column order of the event tables the jobs return.
EVENT_COLUMNS = [
    "record_id", "ts", "host", "acquisition", "event_code", "channel", "target_user",
    "subject_user", "logon_id", "logon_type", "src_ip", "target_domain", "event_data",
]

RAW_RECORDS = _schema(("host", _S), ("acquisition", _S), ("path", _S), ("xml", _S), ("error", _S))

REGISTRY_VALUES = _schema(
    ("host", _S), ("acquisition", _S), ("hive", _S), ("key_path", _S), ("key_modified", _TS),
    ("value_name", _S), ("value_type", _L), ("data", T.BinaryType()), ("error", _S),
)

ARTIFACTS = _schema(
    ("host", _S), ("acquisition", _S), ("path", _S), ("kind", _S), ("name", _S),
    ("acquired_at", T.TimestampNTZType()), ("modified_at", _TS), ("length", _L),
    ("content", T.BinaryType()),
)

MANIFEST = _schema(("host", _S), ("acquisition", _S), ("name", _S), ("length", _L), ("sha256", _S))
HOST_ZONES = _schema(("host", _S), ("tz", _S))
CASES = _schema(("case_number", _S), ("investigator", _S), ("report_date", T.DateType()), ("host", _S))
PRIVILEGED = _schema(("account", _S), ("host", _S))
KNOWN = _schema(("account", _S), ("src_ip", _S))

SCHEMAS = {
    "auth_events": AUTH_EVENTS,
    "raw_records": RAW_RECORDS,
    "registry_values": REGISTRY_VALUES,
    "artifacts": ARTIFACTS,
    "manifest": MANIFEST,
    "host_zones": HOST_ZONES,
    "cases": CASES,
    "privileged": PRIVILEGED,
    "known": KNOWN,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one evidence table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy access to the tables under one root: ``Tables(spark, root).auth_events``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
