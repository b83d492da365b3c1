"""Registry decoding, evidence checks, sizes, the folder catalogue and report escaping."""

from __future__ import annotations

import os
import struct
import tempfile
from datetime import datetime, timezone
from xml.etree import ElementTree

from pyspark.sql import functions as F

from authtrail.functions.sizes import format_size
from authtrail.operators import registry
from authtrail.sources.tables import ARTIFACTS, MANIFEST, REGISTRY_VALUES

EPOCH_2024 = 133485408000000000  # FILETIME of 2024-01-01 00:00:00 UTC


def f_record(last_login=EPOCH_2024, flags=0, bad=0, logons=0, rid=1001, length=80) -> bytes:
    """A SAM user record value F laid out as the decoder expects, cut to ``length`` bytes."""
    body = bytearray(80)
    struct.pack_into("<Q", body, 8, last_login)
    struct.pack_into("<I", body, 48, rid)
    struct.pack_into("<H", body, 56, flags)
    struct.pack_into("<H", body, 64, bad)
    struct.pack_into("<H", body, 66, logons)
    return bytes(body[:length])


def values(spark, rows):
    full = [(r.get("host", "h1"), r.get("acquisition", "20261001_000000"), r["hive"], r["key_path"], None,
             r["value_name"], r.get("value_type", 3), r.get("data"), r.get("error")) for r in rows]
    return spark.createDataFrame(full, REGISTRY_VALUES)


def test_compare_acquisitions(spark):
    k = {"hive": "SOFTWARE", "key_path": "K"}
    rows = [dict(k, value_name="same", data=b"1", acquisition="a1"), dict(k, value_name="same", data=b"1", acquisition="a2"),
            dict(k, value_name="gone", data=b"1", acquisition="a1"), dict(k, value_name="new", data=b"1", acquisition="a2"),
            dict(k, value_name="edit", data=b"1", acquisition="a1"), dict(k, value_name="edit", data=b"2", acquisition="a2"),
            dict(k, value_name="retype", data=None, acquisition="a1", value_type=1),
            dict(k, value_name="retype", data=None, acquisition="a2", value_type=4)]
    out = sorted((r.value_name, r.change) for r in registry.compare_acquisitions(values(spark, rows)).collect())
    assert out == [("edit", "changed"), ("gone", "removed"), ("new", "added"), ("retype", "changed")]


def test_format_size_rounds_half_to_even(spark):
    df = spark.createDataFrame([(1023,), (1152,), (20971520,), (1024,), (1127,), (1099511627776 * 2048,)], "b bigint")
    out = [r[0] for r in df.select(format_size("b")).collect()]
    assert out == ["1023.00 B", "1.12 KB", "20.00 MB", "1.00 KB", "1.10 KB", "2048.00 TB"]


def artifacts(spark, rows):
    full = [(h, a, f"/evidence/{h}/{a}/{n}", k, n, datetime(2026, 10, 1, 12), datetime(2026, 10, 1, 12, tzinfo=timezone.utc),
             len(c), c) for h, a, n, k, c in rows]
    return spark.createDataFrame(full, ARTIFACTS)
