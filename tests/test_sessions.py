"""Session pairing, lookups and statistics on hand-made events."""

from __future__ import annotations

from authtrail.operators import events as ev
from authtrail.operators import stats
from authtrail.sources.xml_records import parse_events
from builders import at, event, events_df


def _replay(spec):
    out = []
    for key in {k for k, _, _ in spec}:
        seq = sorted((t, i + 1, c) for i, (k, t, c) in enumerate(spec) if k == key)
        state = "none"
        for _, _, c in seq:
            if c == 4624:
                if state == "open":
                    out.append("no_logoff")
                state = "open"
            elif state == "open":
                out.append("closed")
                state = "absorbing"
            elif state == "none":
                out.append("no_logon")
        if state == "open":
            out.append("no_logoff")
    return out


def test_logon_type_lookup(spark):
    rows = [event(1, at(0), 4624, logon_type=8), event(2, at(1), 4624, logon_type=6),
            event(3, at(2), 4624, logon_type=None), event(4, at(3), 4624, logon_type=10)]
    out = sorted((r.record_id, r.logon_type_name, r.is_high_risk)
                 for r in ev.classify_logon_types(events_df(spark, rows)).collect())
    assert out == [(1, "NetworkCleartext", True), (2, "Unknown", False), (3, None, None),
                   (4, "RemoteInteractive", False)]


def test_event_lookup_unknown_code(spark):
    rows = [event(1, at(0), 4688), event(2, at(1), 4740)]
    out = sorted((r.record_id, r.description, r.category) for r in ev.classify_events(events_df(spark, rows)).collect())
    assert out == [(1, "Unknown", "Unknown"), (2, "User account locked out", "Account")]


def test_filter_semantics(spark):
    rows = [event(1, at(0), 4624, target_user="\tAdministrator ", logon_type=3),
            event(2, at(1), 4624, target_user=None, logon_type=3),
            event(3, at(2), 4625, target_user="administrator", logon_type=None)]
    df = events_df(spark, rows)
    assert [r.record_id for r in ev.filter_events(df, users=["ADMINISTRATOR"], logon_types=[3]).collect()] == [1]
    assert ev.filter_events(df, codes=[]).count() == 0
    assert ev.filter_events(df).count() == 3
    assert [r.record_id for r in ev.filter_events(df, start=at(1), end=at(2)).collect()] == [2]


def test_merging_a_log_with_itself_changes_nothing(spark, small_root):
    from authtrail.sources.tables import Tables
    events = Tables(spark, small_root).auth_events
    once = ev.merge_acquisitions(events)
    twice = ev.merge_acquisitions(events, events, once)
    cols = ["host", "channel", "record_id", "ts", "acquisition", "event_code", "target_user"]
    assert once.count() == twice.count()
    assert once.select(*cols).exceptAll(twice.select(*cols)).count() == 0
    by_code = {r.event_code: r[1] for r in events.groupBy("event_code").count().collect()}
    for r in once.groupBy("event_code").count().collect():
        assert r[1] <= by_code[r.event_code]


def test_grouping_sets_sum_to_the_total(spark, small_root):
    from authtrail.sources.tables import Tables
    events = Tables(spark, small_root).auth_events
    total = stats.overview(events).first().total_events
    for r in stats.statistics_grouping_sets(events).groupBy("dimension").sum("events").collect():
        assert r[1] == total


def test_parse_keeps_first_of_repeated_field(spark):
    # Made-up record XML for the test.
    xml = ('<Event xmlns="http://schemas.microsoft.com/win/2004/08/events/event"><System><EventID>4624</EventID>'
           '<TimeCreated SystemTime="2026-09-21T01:14:58.1447964Z"/><EventRecordID>7</EventRecordID>'
           '<Channel>Security</Channel><Computer>WS1.corp.example</Computer></System><EventData>'
           '<Data Name="TargetUserName">First</Data><Data Name="TargetUserName">second</Data>'
           '<Data Name="TargetLogonId">0x00000000000A1</Data><Data Name="IpAddress">::ffff:10.1.2.3</Data>'
           '<Data Name="LogonType">10</Data></EventData></Event>')
    raw = spark.createDataFrame([("ws1", "20261001_000000", "/e/ws1/x.evtx", xml, None)],
                                "host string, acquisition string, path string, xml string, error string")
    r = parse_events(raw).first()
    assert (r.target_user, r.logon_id, r.src_ip, r.logon_type, r.event_data["TargetUserName"]) == (
        "first", "0xa1", "10.1.2.3", 10, "First")
    assert r.ts.microsecond == 144796


def test_numbering_is_consecutive_across_slices(spark):
    from pyspark.sql import functions as F
    rows = [event(i + 1, at(i // 3), 4624, host=f"h{i % 4}") for i in range(500)]
    numbered = ev.number_in_order(events_df(spark, rows, partitions=5), ["ts", "host", "record_id"], slice_us=7_000_000)
    got = [(r.position, r.ts, r.host, r.record_id) for r in numbered.orderBy("position").collect()]
    assert [g[0] for g in got] == list(range(1, 501))
    assert [g[1:] for g in got] == sorted(g[1:] for g in got)
    assert numbered.agg(F.countDistinct("position")).first()[0] == 500


def test_time_buckets_follow_the_zone_wall_clock(spark):
    from datetime import datetime, timezone
    # 03:30 UTC on 8 March is still 7 March in New York; after the spring change 04:30 UTC is 00:30.
    rows = [event(1, datetime(2026, 3, 8, 3, 30, tzinfo=timezone.utc), 4624),
            event(2, datetime(2026, 3, 9, 4, 30, tzinfo=timezone.utc), 4624),
            event(3, datetime(2026, 3, 9, 3, 30, tzinfo=timezone.utc), 4624)]
    out = sorted((r.bucket.isoformat(), r.events) for r in
                 stats.stats_by_time(events_df(spark, rows), "day", "America/New_York").collect())
    assert out == [("2026-03-07T00:00:00", 1), ("2026-03-08T00:00:00", 1), ("2026-03-09T00:00:00", 1)]
