"""Event, session and statistics jobs: one function per report, (spark, root) in."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from authtrail.operators import events as ev
from authtrail.operators import sessions as ss
from authtrail.operators import stats
from authtrail.plans.io import write_and_read
from authtrail.sources.tables import Tables


def select_auth_events(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose event ID is in the login-related catalogue."""
    return ev.select_auth_events(Tables(spark, root).auth_events)


def classify_events(spark: SparkSession, root: str) -> DataFrame:
    """Each event with its catalogue description and category."""
    return ev.classify_events(Tables(spark, root).auth_events)


def classify_logon_types(spark: SparkSession, root: str) -> DataFrame:
    """Each event with its logon mechanism and cleartext-risk flag."""
    return ev.classify_logon_types(Tables(spark, root).auth_events)


def normalize_time(spark: SparkSession, root: str) -> DataFrame:
    """Each event's UTC instant with the wall clock of its host's zone."""
    t = Tables(spark, root)
    return ev.normalize_time(t.auth_events, t.host_zones)


# The filter used by the event-browser report and its CSV export.
BROWSER_FILTER = dict(
    users=["Administrator"], codes=[4624, 4625], logon_types=[3, 10],
    start=datetime(2026, 9, 5, tzinfo=timezone.utc), end=datetime(2026, 9, 12, tzinfo=timezone.utc),
)


def filter_events(spark: SparkSession, root: str) -> DataFrame:
    """Events of the administrator's network and remote logons in one week."""
    return ev.filter_events(Tables(spark, root).auth_events, **BROWSER_FILTER)


def event_table(spark: SparkSession, root: str) -> DataFrame:
    """The report's event table with chosen payload fields as columns."""
    return ev.event_table(Tables(spark, root).auth_events)


def merge_acquisitions(spark: SparkSession, root: str) -> DataFrame:
    """One row per event, keeping the earliest acquisition's copy."""
    return ev.merge_acquisitions(Tables(spark, root).auth_events)


def acquisition_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Records each acquisition shares with the same host's other acquisitions."""
    return ev.acquisition_overlap(Tables(spark, root).auth_events)


def sessions(spark: SparkSession, root: str) -> DataFrame:
    """Reconstructed sessions as a lazy DataFrame."""
    return ss.correlate_sessions(Tables(spark, root).auth_events)


def session_reconstruction(spark: SparkSession, root: str) -> DataFrame:
    """Writes the sessions table and returns it read back."""
    return write_and_read(sessions(spark, root), spark, "sessions")


def orphan_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Logons without a logoff and logoffs without a logon."""
    return ss.orphan_sessions(sessions(spark, root))


def privileged_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions that received special privileges within five seconds of logon."""
    events = Tables(spark, root).auth_events
    return ss.privileged_sessions(ss.pair_sessions(events), events)


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    """Sessions, orphans and durations per account."""
    return ss.session_summary(sessions(spark, root))


def session_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate session-duration percentiles per logon type."""
    return ss.session_duration_quantiles(sessions(spark, root))


def overview(spark: SparkSession, root: str) -> DataFrame:
    return stats.overview(Tables(spark, root).auth_events)


def stats_by_type(spark: SparkSession, root: str) -> DataFrame:
    return stats.stats_by_type(Tables(spark, root).auth_events)


def stats_by_user(spark: SparkSession, root: str) -> DataFrame:
    return stats.stats_by_user(Tables(spark, root).auth_events)


def stats_by_logon_type(spark: SparkSession, root: str) -> DataFrame:
    return stats.stats_by_logon_type(Tables(spark, root).auth_events)


def stats_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return stats.stats_by_hour(Tables(spark, root).auth_events)


def statistics_grouping_sets(spark: SparkSession, root: str) -> DataFrame:
    return stats.statistics_grouping_sets(Tables(spark, root).auth_events)


def host_overview(spark: SparkSession, root: str) -> DataFrame:
    return stats.host_overview(Tables(spark, root).auth_events)


def stats_by_day_host(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return stats.stats_by_day_host(t.auth_events, t.host_zones)


def approx_distinct_by_host_day(spark: SparkSession, root: str) -> DataFrame:
    return stats.approx_distinct_by_host_day(Tables(spark, root).auth_events)


def top_failing_sources(spark: SparkSession, root: str) -> DataFrame:
    return stats.top_failing_sources(Tables(spark, root).auth_events)


def approx_top_failing_accounts(spark: SparkSession, root: str) -> DataFrame:
    return stats.approx_top_failing_accounts(Tables(spark, root).auth_events)


def failed_logon_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Failed logons per Windows status code, with what each code means."""
    return stats.failed_logon_reasons(Tables(spark, root).auth_events)


def explicit_credential_edges(spark: SparkSession, root: str) -> DataFrame:
    """Acting account, used account and target server of explicit-credential logons."""
    return stats.explicit_credential_edges(Tables(spark, root).auth_events)


def stats_by_day_utc(spark: SparkSession, root: str) -> DataFrame:
    """Events per UTC calendar day and event ID."""
    return stats.stats_by_time(Tables(spark, root).auth_events, "day", "UTC")


def account_activity(spark: SparkSession, root: str) -> DataFrame:
    """First and last successful logon, sources and logon types per account and host."""
    return stats.account_activity(Tables(spark, root).auth_events)
