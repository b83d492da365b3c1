"""Detection jobs over the stored event table: one function per report, (spark, root) in."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from authtrail.config import DEFAULT
from authtrail.operators import context, coverage, episodes, rules, stats
from authtrail.plans import ingest
from authtrail.plans.io import write_and_read
from authtrail.sources.scratch import dropping_scratch
from authtrail.sources.tables import Tables


def _prepared(spark: SparkSession, root: str, codes: list[int]) -> DataFrame:
    needs_actor = any(c in (4720, 4726) for c in codes)
    return rules.prepare_events(Tables(spark, root).auth_events, codes, subject=needs_actor)


def brute_force_by_account(spark: SparkSession, root: str) -> DataFrame:
    """Five or more failed logons for one account within five minutes, across hosts."""
    return rules.brute_force(_prepared(spark, root, [4625]), 5, 300, by="account")


def brute_force_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Five or more failed logons from one source address within five minutes."""
    return rules.brute_force(_prepared(spark, root, [4625]), 5, 300, by="src_ip")


def after_hours_utc(spark: SparkSession, root: str) -> DataFrame:
    """Successful logons outside 08:00-18:00 UTC."""
    return rules.after_hours(_prepared(spark, root, [4624]))


def after_hours_local(spark: SparkSession, root: str) -> DataFrame:
    """Successful logons outside 08:00-18:00 in each host's own zone."""
    t = Tables(spark, root)
    return rules.after_hours(_prepared(spark, root, [4624]), host_zones=t.host_zones)


def privilege_escalation(spark: SparkSession, root: str) -> DataFrame:
    """Special privileges (4672) granted to accounts not listed as privileged."""
    return rules.privilege_escalation(_prepared(spark, root, [4672]), Tables(spark, root).privileged)


def lateral_movement(spark: SparkSession, root: str) -> DataFrame:
    """Every logon with explicit credentials (4648)."""
    return rules.lateral_movement(_prepared(spark, root, [4648]))


def account_lockout(spark: SparkSession, root: str) -> DataFrame:
    """Every account lockout (4740)."""
    return rules.account_lockout(_prepared(spark, root, [4740]))


def rdp_new_source(spark: SparkSession, root: str) -> DataFrame:
    """Remote-desktop reconnections from a new address not in the known baseline."""
    return rules.rdp_new_source(_prepared(spark, root, [4778]), Tables(spark, root).known)


def rdp_unusual_source(spark: SparkSession, root: str) -> DataFrame:
    """New-source reconnections plus those from addresses used in at most 5% of an account's."""
    return rules.rdp_unusual_source(_prepared(spark, root, [4778]), Tables(spark, root).known, 0.05)


# The investigation window of the new-account report.
INVESTIGATION_START = datetime(2026, 9, 10, tzinfo=timezone.utc)
INVESTIGATION_END = datetime(2026, 9, 20, tzinfo=timezone.utc)


def new_account_in_window(spark: SparkSession, root: str) -> DataFrame:
    """Accounts created (4720) during the investigation window."""
    return rules.new_account(_prepared(spark, root, [4720]), INVESTIGATION_START, INVESTIGATION_END)


def mass_account_change(spark: SparkSession, root: str) -> DataFrame:
    """Three or more creations or deletions by one actor on one host within ten minutes."""
    return rules.mass_account_change(_prepared(spark, root, [4720, 4726]))


def repeated_unlock(spark: SparkSession, root: str) -> DataFrame:
    """Three or more unlocks by one account on one host within five minutes."""
    return rules.repeated_unlock(_prepared(spark, root, [4801]))


def findings(spark: SparkSession, root: str, events: DataFrame | None = None) -> DataFrame:
    """All nine rules with default settings, over ``events`` or else the stored event table.

    The events the rules read are de-duplicated once and stored as a table under the
    scratch root; every rule then scans that table.
    """
    t = Tables(spark, root)
    events = t.auth_events if events is None else events
    prepared = write_and_read(rules.prepare_events(events, rules.ALL_RULE_CODES), spark, "rule-input")
    return rules.detect_all(events, t.privileged, t.known, DEFAULT, prepared=prepared)


def detect_all(spark: SparkSession, root: str) -> DataFrame:
    """Whole detection job: writes the findings table once and returns it read back."""
    with dropping_scratch(spark):
        return write_and_read(findings(spark, root), spark, "findings", keep=True)


# The caller's mapping of rules to attack-technique identifiers.
TECHNIQUES = {
    "brute_force": "T1110",
    "brute_force_source": "T1110",
    "lateral_movement": "T1550",
    "rdp_unknown_source": "T1021.001",
    "new_account": "T1136",
    "mass_account_change": "T1098",
    "privilege_escalation": "T1078",
}


def tag_techniques(spark: SparkSession, root: str) -> DataFrame:
    """All findings with their attack-technique identifier."""
    return context.tag_techniques(findings(spark, root), TECHNIQUES)


def finding_context(spark: SparkSession, root: str) -> DataFrame:
    """Events of the same host and account within five minutes of each finding."""
    return context.finding_context(findings(spark, root), Tables(spark, root).auth_events)


def finding_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Findings grouped into episodes per host and account, with every event around them once."""
    return episodes.finding_episodes(detect_all(spark, root), Tables(spark, root).auth_events)


def brute_force_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Each password-guessing attack on an account, and whether it got in or was locked out."""
    prepared = write_and_read(_prepared(spark, root, [4624, 4625, 4740]), spark, "attack-events")
    found = write_and_read(rules.brute_force(prepared.where("event_code = 4625"), 5, 300, by="account"), spark, "attacks")
    return episodes.brute_force_outcomes(prepared, found, window_s=300)


def new_evidence_findings(spark: SparkSession, root: str) -> DataFrame:
    """Findings that appear, change or vanish once newly collected records are merged in."""
    return coverage.changed_findings(findings(spark, root), findings(spark, root, ingest.merged_events(spark, root)))


def executive_summary(spark: SparkSession, root: str) -> DataFrame:
    """Plain-language summary of findings per rule and severity."""
    return stats.executive_summary(findings(spark, root))


def case_findings(spark: SparkSession, root: str) -> DataFrame:
    """Findings per case, rule and severity over each case's hosts."""
    return stats.case_findings(Tables(spark, root).cases, findings(spark, root))


def lockout_sources(spark: SparkSession, root: str) -> DataFrame:
    """Source addresses of the failed logons in the half hour before each lockout."""
    return context.lockout_sources(Tables(spark, root).auth_events)
