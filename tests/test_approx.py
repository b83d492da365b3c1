"""Approximate results stay within their stated error, checked against exact answers."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from authtrail.functions import normalize
from authtrail.operators import events as ev
from authtrail.plans import analysis, detection


def test_distinct_estimates_within_five_percent(spark, root):
    from authtrail.functions import timefmt
    from authtrail.sources.tables import Tables

    est = {(r.host, r.day): r for r in analysis.approx_distinct_by_host_day(spark, root).collect()}
    u = ev.normalized(Tables(spark, root).auth_events)
    exact = u.groupBy("host", timefmt.utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("account").alias("accounts"),
        F.count_distinct("src_ip").alias("sources")).collect()
    assert len(exact) == len(est)
    for r in exact:
        e = est[(r.host, r.day)]
        assert e.events == r.events
        for got, want in [(e.accounts_est, r.accounts), (e.sources_est, r.sources)]:
            assert (want == 0 and got == 0) or abs(got - want) <= 0.05 * want


def test_duration_percentiles_within_one_percent_of_rank(spark, root):
    sessions = analysis.sessions(spark, root).where(F.col("status") == "closed")
    durations = {}
    for r in sessions.select("logon_type", "duration_us").collect():
        durations.setdefault(r.logon_type, []).append(r.duration_us)
    out = analysis.session_duration_quantiles(spark, root).collect()
    assert {r.logon_type for r in out} == set(durations)
    for r in out:
        values = sorted(durations[r.logon_type])
        assert r.sessions == len(values)
        for q, v in [(0.5, r.p50_us), (0.9, r.p90_us), (0.99, r.p99_us)]:
            below = sum(1 for x in values if x < v) / len(values)
            at_most = sum(1 for x in values if x <= v) / len(values)
            assert below - 0.01 <= q <= at_most + 0.01


def test_heavy_failing_accounts(spark, root):
    from authtrail.sources.tables import Tables

    failed = ev.normalized(Tables(spark, root).auth_events.where(F.col("event_code") == 4625))
    counts = {r.account: r[1] for r in failed.where(F.col("account").isNotNull()).groupBy("account").count().collect()}
    n = sum(counts.values())
    got = {r.account: r.failures_est for r in analysis.approx_top_failing_accounts(spark, root).collect()}
    for account, c in counts.items():
        if c >= 0.01 * n:
            assert account in got
    for account, est in got.items():
        assert counts[account] >= 0.005 * n
        assert abs(est - counts[account]) <= 0.001 * n


def test_summary_sentences_carry_the_row_numbers(spark, small_root):
    for r in detection.executive_summary(spark, small_root).collect():
        numbers = [int(x) for x in re.findall(r"raised (\d+) finding\(s\) involving (\d+) account\(s\) on (\d+)",
                                              r.sentence)[0]]
        assert numbers == [r.findings, r.accounts, r.hosts]
        assert r.first_ts.strftime("%Y-%m-%d %H:%M:%S") in r.sentence


def test_account_normaliser_matches_listed_users(spark):
    df = spark.createDataFrame([("  Administrator\t",)], "u string")
    assert df.select(normalize.account("u")).first()[0] == "administrator"
