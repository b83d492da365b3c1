"""Boundary cases of the detection rules, with answers worked out by hand."""

from __future__ import annotations

from datetime import datetime, timezone

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from authtrail.operators import rules
from authtrail.operators.events import with_host_zone
from builders import at, event, events_df


def prepared(spark, rows, partitions=None):
    return rules.prepare_events(events_df(spark, rows, partitions))


def failures(spark, seconds, user="administrator", micros_last=0):
    rows = [event(i + 1, at(s, micros_last if i == len(seconds) - 1 else 0), 4625, target_user=user,
                  src_ip="203.0.113.57") for i, s in enumerate(seconds)]
    return prepared(spark, rows)


def test_brute_force_frame_closed_at_both_ends(spark):
    out = rules.brute_force(failures(spark, [0, 75, 150, 225, 300])).collect()
    assert [(r.record_id, r.event_count) for r in out] == [(5, 5)]


def test_brute_force_one_microsecond_too_late(spark):
    assert rules.brute_force(failures(spark, [0, 75, 150, 225, 300], micros_last=1)).count() == 0


def test_brute_force_equal_timestamps_all_count(spark):
    out = rules.brute_force(failures(spark, [0, 0, 0, 0, 0])).collect()
    assert sorted(r.event_count for r in out) == [5, 5, 5, 5, 5]


def test_brute_force_across_bucket_boundary(spark):
    base = datetime(2026, 9, 10, 9, 59, 0, tzinfo=timezone.utc)
    rows = [event(i + 1, at(s, base=base), 4625, target_user="Administrator") for i, s in
            enumerate([0, 30, 60, 90, 120])]
    out = rules.brute_force(prepared(spark, rows)).collect()
    assert [(r.record_id, r.event_count, r.account) for r in out] == [(5, 5, "administrator")]


def test_brute_force_small_buckets_give_the_same_answer(spark):
    rows = [event(i + 1, at(i * 37), 4625, target_user="u1") for i in range(40)]
    events = prepared(spark, rows, partitions=3)
    hourly = {(r.record_id, r.event_count) for r in rules.brute_force(events, 5, 300).collect()}
    narrow = {(r.record_id, r.event_count) for r in rules.brute_force(events, 5, 300, bucket_s=300).collect()}
    assert hourly == narrow and hourly


def test_brute_force_skips_null_accounts(spark):
    for user in [None, "-", "  ", ""]:
        assert rules.brute_force(failures(spark, [0, 1, 2, 3, 4], user=user)).count() == 0


def test_brute_force_by_source_ignores_accounts(spark):
    rows = [event(i + 1, at(i), 4625, target_user=f"u{i}", src_ip="::ffff:10.0.0.9") for i in range(5)]
    out = rules.brute_force(prepared(spark, rows), by="src_ip").collect()
    assert [(r.src_ip, r.event_count, r.rule) for r in out] == [("10.0.0.9", 5, "brute_force_source")]


def test_brute_force_counts_copies_once(spark):
    rows = [event(i + 1, at(i), 4625, target_user="u1") for i in range(4)]
    copies = [dict(r, acquisition="20261005_000000") for r in rows]
    assert rules.brute_force(prepared(spark, rows + copies)).count() == 0


def test_after_hours_boundaries(spark):
    day = datetime(2026, 9, 10, tzinfo=timezone.utc)
    times = [(7, 59, 59), (8, 0, 0), (17, 59, 59), (18, 0, 0)]
    rows = [event(i + 1, day.replace(hour=h, minute=m, second=s), 4624, target_user="u1")
            for i, (h, m, s) in enumerate(times)]
    out = sorted(r.record_id for r in rules.after_hours(prepared(spark, rows)).collect())
    assert out == [1, 4]


def test_after_hours_in_the_hosts_zone_follows_daylight_saving(spark):
    rows = [event(1, datetime(2026, 1, 15, 12, 30, tzinfo=timezone.utc), 4624, host="h1", target_user="u"),
            event(2, datetime(2026, 7, 15, 12, 30, tzinfo=timezone.utc), 4624, host="h1", target_user="u")]
    zones = spark.createDataFrame([("h1", "America/New_York"), ("h1", "Not/AZone"), ("h1", None)], "host string, tz string")
    out = [r.record_id for r in rules.after_hours(prepared(spark, rows), host_zones=zones).collect()]
    assert out == [1]


def test_host_without_valid_zone_uses_utc(spark):
    rows = [event(1, at(), 4624, host="h2"), event(2, at(), 4624, host="h3")]
    zones = spark.createDataFrame([("h2", "Pacific Standard Time"), ("h2", "+05:00"), ("h2", "localtime"),
                                   ("h2", "UTC+3"), ("h3", "Europe/Berlin"), ("h3", "Asia/Tokyo")],
                                  "host string, tz string")
    out = sorted((r.host, r.tz) for r in with_host_zone(events_df(spark, rows), zones).collect())
    assert out == [("h2", "UTC"), ("h3", "Asia/Tokyo")]


def test_privilege_escalation(spark):
    rows = [event(1, at(0), 4672, target_user="SYSTEM"), event(2, at(1), 4672, target_user=" Admin.One "),
            event(3, at(2), 4672, target_user="intruder"), event(4, at(3), 4672, host="wks00-0002",
                                                                     target_user="localadmin"),
            event(5, at(4), 4672, host="wks00-0003", target_user="localadmin")]
    privileged = spark.createDataFrame([("admin.one", None), ("LocalAdmin", " WKS00-0002 ")],
                                       "account string, host string")
    out = sorted(r.record_id for r in rules.privilege_escalation(prepared(spark, rows), privileged).collect())
    assert out == [3, 5]


def test_rdp_new_source_with_baseline(spark):
    rows = [event(1, at(0), 4778, target_user="u1", src_ip="10.0.0.1"),
            event(2, at(1), 4778, target_user="u1", src_ip="10.0.0.1"),
            event(3, at(2), 4778, target_user="u1", src_ip="10.0.0.2")]
    known = spark.createDataFrame([("U1", "10.0.0.1"), ("u1", None)], "account string, src_ip string")
    out = [(r.record_id, r.src_ip) for r in rules.rdp_new_source(prepared(spark, rows), known).collect()]
    assert out == [(3, "10.0.0.2")]


def test_rdp_new_source_without_baseline_flags_first_of_each_pair(spark):
    rows = [event(2, at(5), 4778, target_user="u1", src_ip="10.0.0.1", host="b"),
            event(1, at(5), 4778, target_user="u1", src_ip="10.0.0.1", host="a"),
            event(3, at(9), 4778, target_user="u1", src_ip="10.0.0.1", host="a")]
    out = [(r.host, r.record_id) for r in rules.rdp_new_source(prepared(spark, rows), None).collect()]
    assert out == [("a", 1)]


def test_rdp_unusual_source_reports_each_event_once(spark):
    rows = [event(i, at(i), 4778, target_user="u1", src_ip="10.0.0.1") for i in range(1, 40)]
    rows.append(event(50, at(50), 4778, target_user="u1", src_ip="10.0.0.9"))
    known = spark.createDataFrame([("u1", "10.0.0.1")], "account string, src_ip string")
    out = [r.record_id for r in rules.rdp_unusual_source(prepared(spark, rows), known, 0.05).collect()]
    assert out == [50]


def test_mass_account_change_third_inside_window(spark):
    rows = [event(1, at(0), 4720, subject_user="Op"), event(2, at(300), 4726, subject_user="op"),
            event(3, at(600), 4720, subject_user="OP ")]
    out = [(r.record_id, r.account, r.event_count) for r in rules.mass_account_change(prepared(spark, rows)).collect()]
    assert out == [(3, "op", 3)]


def test_repeated_unlock_is_per_host(spark):
    rows = [event(1, at(0), 4801, target_user="u1"), event(2, at(100), 4801, target_user="u1"),
            event(3, at(200), 4801, target_user="u1", host="other"),
            event(4, at(299), 4801, target_user="u1")]
    out = [(r.record_id, r.event_count) for r in rules.repeated_unlock(prepared(spark, rows)).collect()]
    assert out == [(4, 3)]


def test_new_account_window_is_half_open(spark):
    start, end = at(0), at(100)
    rows = [event(1, at(0), 4720, target_user="n1"), event(2, at(99), 4720, target_user="n2"),
            event(3, at(100), 4720, target_user="n3")]
    out = sorted(r.record_id for r in rules.new_account(prepared(spark, rows), start, end).collect())
    assert out == [1, 2]


def test_detect_all_has_every_rule_with_severity(spark, small_root):
    from authtrail.plans.detection import findings
    out = {(r.rule, r.severity) for r in findings(spark, small_root).select("rule", "severity").distinct().collect()}
    assert ("brute_force", "High") in out and ("after_hours", "Medium") in out
    assert all(sev in ("High", "Medium") for _, sev in out)


def test_detect_all_reads_the_events_once(spark, root):
    from authtrail.plans.detection import findings
    plan = findings(spark, root)._jdf.queryExecution().executedPlan().toString()
    # The rules scan the stored, de-duplicated rule input, never the event table itself.
    assert "auth_events.parquet" not in plan and "rule-input" in plan


def test_findings_columns(spark, small_root):
    from authtrail.plans.detection import findings
    df = findings(spark, small_root)
    assert df.columns == rules.FINDING_COLUMNS
    assert dict(df.dtypes)["event_count"] == "bigint"
    assert df.where(F.col("event_count") < 1).count() == 0


def _brute_force_count(times_by_key, window_us, threshold):
    """Every event's frame count by direct comparison with every other event of its key."""
    out = {}
    for key, events in times_by_key.items():
        for rid, t in events:
            n = sum(1 for _, u in events if t - window_us <= u <= t)
            if n >= threshold:
                out[rid] = n
    return out


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 2 * 3600 * 10**6)), min_size=1,
                max_size=60),
       st.sampled_from([1, 3, 7]), st.sampled_from([300, 900, 3600]))
def test_burst_counts_match_direct_counting(spark, spec, partitions, bucket_s):
    rows = [event(i + 1, at(0, us), 4625, target_user=key) for i, (key, us) in enumerate(spec)]
    found = rules.brute_force(prepared(spark, rows, partitions), 3, 300, bucket_s=bucket_s).collect()
    by_key = {}
    for i, (key, us) in enumerate(spec):
        by_key.setdefault(key, []).append((i + 1, us))
    assert {r.record_id: r.event_count for r in found} == _brute_force_count(by_key, 300 * 10**6, 3)
