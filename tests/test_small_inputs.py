"""Odd inputs that must be kept, set aside or matched exactly."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from authtrail.operators import stats
from authtrail.operators.rules import privileged_accounts
from authtrail.sources import export, xml_records
from authtrail.sources.tables import Tables

RECORD = ('<Event><System><EventID>4624</EventID><EventRecordID>7</EventRecordID><Channel>Security</Channel>'
          '<TimeCreated SystemTime="2026-09-01T00:00:00Z"/></System><EventData/></Event>')


@pytest.mark.parametrize(("xml", "kept"), [
    (RECORD, True), ("<!-- exported -->\n" + RECORD, True), (RECORD + "\n<!-- end -->", True),
    ('<?xml version="1.0"?>' + RECORD, True), (RECORD + "tail", False), (RECORD + RECORD, False), (RECORD + "<a/>", False)])
def test_a_record_is_exactly_one_event_element(spark, xml, kept):
    raw = spark.createDataFrame([("h", "a", "p", xml, None)], "host string, acquisition string, path string, xml string, error string")
    good, bad = xml_records.split_errors(raw)
    assert (good.count(), bad.count()) == ((1, 0) if kept else (0, 1))


def test_csv_keeps_white_space(spark, tmp_path):
    names = [" Administrator ", "Administrator\t"]
    rows = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "record_id long, target_user string")
    for name, kind in (("ts", "timestamp"), ("host", "string"), ("event_code", "int"), ("src_ip", "string"),
                       ("event_data", "map<string,string>")):
        rows = rows.withColumn(name, F.lit(None).cast(kind))
    export.export_csv(rows, str(tmp_path / "out"))
    assert sorted(r.target_user for r in export.read_export(spark, str(tmp_path / "out")).collect()) == sorted(names)


def test_blank_host_grants_no_privilege(spark):
    listed = spark.createDataFrame([("ann", None), ("bob", " "), ("eve", "h1")], "account string, host string")
    fleet, per_host = privileged_accounts(listed, builtin=("system",))
    assert {r.account for r in fleet.collect()} == {"ann", "system"}
    assert [tuple(r) for r in per_host.collect()] == [("eve", "h1")]


def test_distinct_estimates_are_within_five_percent(spark, root):
    events = Tables(spark, root.replace("sf0.01", "sf0.1")).auth_events
    exact = stats.ev.normalized(events).groupBy("host", stats.timefmt.utc_date("ts").alias("day")).agg(
        F.count_distinct("account").alias("accounts"), F.count_distinct("src_ip").alias("sources"))
    joined = stats.approx_distinct_by_host_day(events).join(exact, ["host", "day"])
    off = [F.abs(F.col(f"{c}_est") - F.col(c)) > 0.05 * F.col(c) for c in ("accounts", "sources")]
    assert joined.where(off[0] | off[1]).count() == 0
