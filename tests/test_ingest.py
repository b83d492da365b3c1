"""Round trips and laws of the ingest jobs: XML parsing, quarantine, stores, snapshots, CSV."""

from __future__ import annotations

import os
import tempfile
from xml.sax.saxutils import escape, quoteattr

import pytest

from authtrail.functions import normalize
from authtrail.sources import export, xml_records
from authtrail.sources.tables import Tables
from builders import at, event, events_df

RAW_SCHEMA = "host string, acquisition string, path string, xml string, error string"


def to_xml(r, indent=False) -> str:
    """An Event element for one event row, in the layout Windows exports."""
    sep = "\n  " if indent else ""
    data = "".join(f'{sep}<Data Name={quoteattr(k)}>{escape(v)}</Data>' for k, v in r.event_data.items())
    stamp = r.ts.strftime("%Y-%m-%dT%H:%M:%S.%f") + "9Z"
    return (f'<Event xmlns="http://schemas.microsoft.com/win/2004/08/events/event">{sep}<System>{sep}'
            f'<EventID>{r.event_code}</EventID>{sep}<TimeCreated SystemTime="{stamp}"/>{sep}'
            f'<EventRecordID>{r.record_id}</EventRecordID>{sep}<Channel>{r.channel}</Channel>{sep}'
            f'<Computer>{r.host.upper()}.corp.example</Computer>{sep}</System>{sep}<EventData>{data}{sep}'
            f'</EventData>{sep}</Event>')


def test_bad_records_are_quarantined_with_reasons(spark):
    # Made-up, deliberately broken record XML for the test.
    good = ('<Event xmlns="http://schemas.microsoft.com/win/2004/08/events/event"><System><EventID>4624</EventID>'
            '<TimeCreated SystemTime="2026-09-21T01:14:58.1447964Z"/><EventRecordID>9</EventRecordID>'
            '<Channel>Security</Channel></System><EventData><Data Name="TargetUserName">u</Data></EventData></Event>')
    rows = [("h", "a", "p", good, None), ("h", "a", "p", good[:90], None), ("h", "a", "p", None, "checksum mismatch"),
            ("h", "a", "p", good.replace("<EventID>4624", "<EventID>x"), None),
            ("h", "a", "p", "<Other/>", None), ("h", "a", "p", good, None)]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    good_rows, bad_rows = xml_records.split_errors(raw)
    assert good_rows.count() == 2
    reasons = sorted((r.reason, r.detail) for r in bad_rows.collect())
    assert reasons == [("decoder", "checksum mismatch"), ("parse", None), ("parse", None), ("parse", None)]


def test_parse_and_quarantine_cover_every_raw_row(spark, root):
    raw = Tables(spark, root).raw_records
    good, bad = xml_records.split_errors(raw)
    assert good.count() + bad.count() == raw.count()


def test_exported_files_give_the_records_with_their_text_whole(spark):
    # Made-up export for the test: two records in one file, one of them indented, with awkward text.
    folder = tempfile.mkdtemp(prefix="export-", dir=os.environ.get("TMPDIR", "/tmp"))
    rows = [event(1, at(0), 4625, target_user=" A<b>&\u00fc\n x ", event_data={"TargetUserName": " A<b>&\u00fc\n x ", "Empty": ""}),
            event(2, at(1), 4625, event_data={"TargetUserName": "eve", "IpAddress": "::ffff:10.0.0.7"})]
    stored = events_df(spark, rows).orderBy("record_id").collect()
    place = f"{folder}/host=0042/acquisition=20261001_000000"
    os.makedirs(place)
    with open(f"{place}/Security.xml", "w", encoding="utf-8") as out:
        out.write("<?xml version='1.0' encoding='UTF-8'?>\n<Events>" + to_xml(stored[0]) + "\n" + to_xml(stored[1], indent=True) + "</Events>")
    first, second = xml_records.read_exported_events(spark, folder).orderBy("record_id").collect()
    assert (first.host, first.acquisition, first.event_data) == ("0042", "20261001_000000", rows[0]["event_data"])
    assert (second.target_user, second.src_ip) == ("eve", "10.0.0.7")


def test_records_after_a_damaged_one_are_read(spark):
    # Made-up records; the second and the last are cut short.
    whole = [('<Event xmlns="x"><System><EventID>4624</EventID><TimeCreated SystemTime="2026-09-21T01:14:58Z"/>'
              f'<EventRecordID>{i}</EventRecordID><Channel>Security</Channel></System><EventData><Data Name="A">&lt;Event&gt;</Data></EventData></Event>') for i in range(40)]
    written = [w[:60 + i] if i % 7 == 1 or i == 39 else w for i, w in enumerate(whole)]
    folder = tempfile.mkdtemp(prefix="damaged-", dir=os.environ.get("TMPDIR", "/tmp"))
    place = f"{folder}/host=h/acquisition=a"
    os.makedirs(place)
    with open(f"{place}/Security.xml", "w", encoding="utf-8") as out:
        out.write("<?xml version='1.0'?>\n<Events>\n" + "\n".join(written) + "\n</Events>\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for block in ("700", before):  # blocks much smaller than the file, then one block
            spark.conf.set("spark.sql.files.maxPartitionBytes", block)
            good = xml_records.read_exported_events(spark, folder).collect()
            assert sorted(r.record_id for r in good) == [i for i, w in enumerate(written) if w == whole[i]]
            assert {r.event_data["A"] for r in good} == {"<Event>"}
            bad = xml_records.exported_errors(spark, folder).collect()
            assert sorted(r.xml for r in bad) == sorted(w.strip() for i, w in enumerate(written) if w != whole[i])
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_csv_round_trip_of_awkward_text(spark):
    # Made-up names for the test: markup, a formula, commas, quotes and line breaks.
    names = ['=HYPERLINK("x")', 'a,b', 'say "hi"', 'two\nlines', '+1', '@x', '\tx', '-', '', None, 'plain']
    rows = [event(i + 1, at(i), 4625, target_user=n, event_data={"b": "2", "a": n or "", "c": "q\"x"})
            for i, n in enumerate(names)]
    folder = tempfile.mkdtemp(prefix="csv-", dir=os.environ.get("TMPDIR", "/tmp"))
    export.export_csv(events_df(spark, rows), f"{folder}/out")
    back = {int(r.record_id): r for r in export.read_export(spark, f"{folder}/out").collect()}
    assert back[1].target_user == "'=HYPERLINK(\"x\")"
    assert back[2].target_user == "a,b" and back[3].target_user == 'say "hi"' and back[4].target_user == "two\nlines"
    assert back[5].target_user == "'+1" and back[6].target_user == "'@x" and back[7].target_user == "'\tx"
    assert back[8].target_user == "-" and back[10].target_user is None
    assert back[1].event_data.startswith('{"a":') and back[1].ts == "2026-09-10T10:00:00.000000Z"


def test_account_normalisation_only_trims_edges(spark):
    df = spark.createDataFrame([(" \tAdmin\r\n",), ("-",), ("",), ("Ünïcode",), ("a b",)], "v string")
    out = [r[0] for r in df.select(normalize.account("v")).collect()]
    assert out == ["admin", None, None, "ünïcode", "a b"]
