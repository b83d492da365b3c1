"""Streaming jobs over the event table read as arriving files; each runs to the end of input.

Each job checkpoints under a new folder of the shared scratch root and returns its
sink's final contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from authtrail.session import fresh_dir
from authtrail.sources.tables import Tables, table_path
from authtrail.streaming import jobs


def _source(root: str) -> str:
    return table_path(root, "auth_events")


def stream_ingest_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Each event once, appended to an event sink as records arrive."""
    return jobs.ingest_dedup(spark, _source(root), fresh_dir(spark, "stream-ingest"))


def stream_hourly_stats(spark: SparkSession, root: str) -> DataFrame:
    """Running events per UTC hour and event ID."""
    return jobs.hourly_stats(spark, _source(root), fresh_dir(spark, "stream-hourly"))


def stream_brute_force(spark: SparkSession, root: str) -> DataFrame:
    """Brute-force bursts on arriving failed logons, with the batch rule's exact frame."""
    return jobs.stream_bursts(spark, _source(root), fresh_dir(spark, "stream-brute-force"), jobs.BRUTE_FORCE)


def stream_mass_account_change(spark: SparkSession, root: str) -> DataFrame:
    """Bursts of account creations and deletions on arriving records."""
    return jobs.stream_bursts(spark, _source(root), fresh_dir(spark, "stream-account-change"),
                              jobs.MASS_ACCOUNT_CHANGE)


def stream_repeated_unlock(spark: SparkSession, root: str) -> DataFrame:
    """Repeated workstation unlocks on arriving records."""
    return jobs.stream_bursts(spark, _source(root), fresh_dir(spark, "stream-unlock"), jobs.REPEATED_UNLOCK)


def stream_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions from arriving logons and logoffs, splitting those open over seven days."""
    return jobs.stream_sessions(spark, _source(root), fresh_dir(spark, "stream-sessions"))


def stream_rdp_new_source(spark: SparkSession, root: str) -> DataFrame:
    """First reconnection of each account and address pair outside the known baseline."""
    return jobs.stream_rdp_new_source(spark, _source(root), fresh_dir(spark, "stream-rdp"),
                                      Tables(spark, root).known)


def stream_alert_feed(spark: SparkSession, root: str) -> DataFrame:
    """After-hours, privilege, explicit-credential, lockout and new-account alerts."""
    return jobs.stream_alert_feed(spark, _source(root), fresh_dir(spark, "stream-alerts"),
                                  Tables(spark, root).privileged)
