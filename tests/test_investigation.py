"""Episodes, chronologies, log gaps and changed findings on small tables; every value here is made up."""

from __future__ import annotations

from authtrail.operators import cases, coverage, rules
from builders import at, event, events_df

CASES = "case_number string, investigator string, report_date date, host string"


def test_log_gaps_across_days_and_restarts(spark):
    day = 86_400
    rows = [event(1, at(0), 4624), event(2, at(1), 4624), event(5, at(3 * day), 4624), event(6, at(3 * day + 1), 4624),
            event(1, at(3 * day + 2), 1102), event(9, at(5), 4624, channel="System")]
    out = coverage.log_gaps(events_df(spark, rows)).orderBy("ts").collect()
    assert [(r.record_id, r.previous_record_id, r.kind, r.missing) for r in out] == [(5, 2, "gap", 2), (1, 6, "restart", None)]


def test_only_differing_findings_are_reported(spark):
    schema = "rule string, severity string, ts timestamp, host string, account string, src_ip string, record_id long, event_count long"
    same = ("r", "High", at(0), "h", "a", None, 1, 1)
    before = spark.createDataFrame([same, ("r", "High", at(1), "h", "a", None, 2, 5), ("r", "High", at(2), "h", "a", None, 3, 1)], schema)
    after = spark.createDataFrame([same, ("r", "High", at(1), "h", "a", None, 2, 6), ("r", "High", at(3), "h", "a", None, 4, 1)], schema)
    out = {(r.record_id, r.change, r.count_before, r.count_after) for r in coverage.changed_findings(before, after).collect()}
    assert out == {(2, "changed", 5, 6), (3, "gone", 1, None), (4, "new", None, 1)}


def test_chronology_shows_sessions_rules_and_every_event(spark):
    rows = [event(1, at(0), 4624, host="h1", target_user="u", logon_id="0x1"), event(2, at(60), 4634, host="h1", logon_id="0x1"),
            event(3, at(70), 4634, host="h1", logon_id="0x1"), event(4, at(10), 4648, host="h2", target_user="u"),
            event(5, at(20), 9999, host="h2"), event(6, at(20), 4624, host="elsewhere")]
    events = events_df(spark, rows + rows[:2])
    case_rows = spark.createDataFrame([("C1", "i", None, " H1 "), ("C1", "i", None, "h1"), ("C1", "i", None, "h2"),
                                       ("C2", "i", None, "h2"), ("C3", "i", None, "unknown")], CASES)
    found = rules.detect_all(events)
    out = cases.case_chronology(case_rows, events, found).orderBy("case_number", "position").collect()
    assert [(r.case_number, r.position, r.record_id, r.session_status, r.rules, r.severity) for r in out] == [
        ("C1", 1, 1, "closed", [], None), ("C1", 2, 4, None, ["lateral_movement"], "High"), ("C1", 3, 5, None, [], None),
        ("C1", 4, 2, "closed", [], None), ("C1", 5, 3, None, [], None),
        ("C2", 1, 4, None, ["lateral_movement"], "High"), ("C2", 2, 5, None, [], None)]
    summary = {r.case_number: r for r in cases.case_summary(case_rows, events, found).collect()}
    assert (summary["C1"].hosts, summary["C1"].events, summary["C1"].closed_sessions, summary["C1"].high_findings) == (2, 5, 1, 1)
    assert (summary["C3"].hosts, summary["C3"].events, summary["C3"].first_ts, summary["C3"].high_findings) == (1, 0, None, 0)
