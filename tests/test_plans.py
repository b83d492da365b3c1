"""Physical plans have the shape the jobs are designed for."""

from __future__ import annotations

import os

import pytest
from authtrail.plans import analysis, detection


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rule_filters_reach_the_scan(spark, root):
    plan = plan_of(detection.brute_force_by_account(spark, root))
    assert "PushedFilters: [IsNotNull(event_code), EqualTo(event_code,4625)]" in plan
    assert "event_data" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_filter_job_pushes_code_type_and_time(spark, root):
    plan = plan_of(analysis.filter_events(spark, root))
    pushed = plan.split("PushedFilters:")[1].split("\n")[0]
    assert "In(event_code" in pushed and "In(logon_type" in pushed and "GreaterThanOrEqual(ts" in pushed


@pytest.mark.parametrize("job", [detection.finding_context, analysis.privileged_sessions])
def test_range_joins_are_equi_joins(spark, root, job):
    df = job(spark, root)
    df.collect()
    plan = plan_of(df)
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


@pytest.mark.parametrize("job", [detection.findings, analysis.sessions, analysis.overview, analysis.host_overview,
                                 analysis.statistics_grouping_sets,
                                 analysis.approx_top_failing_accounts])
def test_batch_analytics_have_no_python_udf(spark, root, job):
    plan = plan_of(job(spark, root))
    for python_node in ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"]:
        assert python_node not in plan


def test_burst_window_is_split_by_time_bucket(spark, root):
    plan = plan_of(detection.brute_force_by_account(spark, root))
    assert "_bucket" in plan.split("Window")[1].split("\n")[0]


def test_session_running_count_is_split_by_day(spark, root):
    plan = plan_of(analysis.sessions(spark, root))
    windows = [line for line in plan.split("\n") if "Window [count(" in line and "_is_logon" in line]
    assert windows and all("_bucket" in w for w in windows)


def test_scratch_tables_are_dropped_but_results_stay(spark):
    from authtrail.sources.scratch import dropping_scratch, stash

    outside = stash(spark.range(3), "outside")
    with dropping_scratch(spark):
        inner = stash(spark.range(5), "inner")
        result = stash(inner.where("id > 1"), "result", keep=True)
        folder = inner.inputFiles()[0].removeprefix("file://").rpartition("/")[0]
        assert os.path.isdir(folder)
    assert not os.path.exists(folder)
    assert (outside.count(), result.count()) == (3, 3)
