"""The nine detection rules and their union.

Every rule reads *prepared* events (one row per event identity, with normalised
``account``, ``subject`` and ``src_ip``) and returns ``findings``:
rule, severity, ts, host, account, src_ip, record_id, event_count.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authtrail.config import DEFAULT, RuleConfig
from authtrail.functions import normalize, timefmt
from authtrail.functions.networks import address_bits, network_bits
from authtrail.operators import events as ev
from authtrail.operators.bursts import bursts

FINDING_COLUMNS = ["rule", "severity", "ts", "host", "account", "src_ip", "record_id", "event_count"]

HIGH, MEDIUM = "High", "Medium"

# Event IDs each rule reads; the union is pushed into the scan by detect_all.
RULE_CODES = {
    "brute_force": [4625],
    "after_hours": [4624],
    "privilege_escalation": [4672],
    "lateral_movement": [4648],
    "account_lockout": [4740],
    "rdp_unknown_source": [4778],
    "new_account": [4720],
    "mass_account_change": [4720, 4726],
    "repeated_unlock": [4801],
}


def prepare_events(events: DataFrame, codes: list[int] | None = None, subject: bool = True) -> DataFrame:
    """Unique events with normalised account, source and, if asked, acting account ``subject``."""
    if codes is not None:
        events = events.where(F.col("event_code").isin(*codes))
    if not subject:
        return ev.normalized(events)
    out = ev.normalized(events, ["subject_user"])
    return out.withColumn("subject", normalize.account("subject_user"))


def _findings(df: DataFrame, rule: str, severity: str, account: str = "account",
              count: str | None = None) -> DataFrame:
    return df.select(
        F.lit(rule).alias("rule"), F.lit(severity).alias("severity"), "ts", "host",
        F.col(account).alias("account"), "src_ip", "record_id",
        (F.col(count) if count else F.lit(1)).cast("bigint").alias("event_count"),
    )


def brute_force(events: DataFrame, threshold: int = 5, window_s: int = 300, by: str = "account",
                bucket_s: int = DEFAULT.bucket_s) -> DataFrame:
    """Failed logons reaching ``threshold`` in [ts - window, ts] for one account (or source)."""
    if by not in ("account", "src_ip"):
        raise ValueError("by must be 'account' or 'src_ip'")
    failed = events.where(F.col("event_code") == 4625)
    hits = bursts(failed, [by], threshold, window_s, bucket_s)
    return _findings(hits, "brute_force" if by == "account" else "brute_force_source", HIGH,
                     count="frame_count")


def after_hours(events: DataFrame, start_s: int = 8 * 3600, end_s: int = 18 * 3600,
                host_zones: DataFrame | None = None) -> DataFrame:
    """Successful logons outside [start, end) local time; a start after the end is a night shift."""
    logons = events.where(F.col("event_code") == 4624)
    if host_zones is None:
        tod = timefmt.utc_time_of_day_us("ts")
    else:
        local = timefmt.local_wallclock("ts", "tz")
        logons = ev.with_host_zone(logons, host_zones)
        tod = timefmt.local_time_of_day_us("ts", local)
    lo, hi = start_s * 10**6, end_s * 10**6
    inside = (tod >= lo) & (tod < hi) if lo <= hi else (tod >= lo) | (tod < hi)
    return _findings(logons.where(~inside), "after_hours", MEDIUM)


def privileged_accounts(privileged: DataFrame | None, builtin=DEFAULT.builtin_privileged):
    """(fleet-wide accounts, per-host accounts) from the caller's list plus built-ins."""
    spark_session = privileged.sparkSession if privileged is not None else None
    rows = [(a,) for a in builtin]
    fleet = None
    per_host = None
    if privileged is not None:
        # Only a missing host means the whole fleet; a blank one names no host.
        norm = privileged.select(normalize.account("account").alias("account"),
                                 normalize.host("host").alias("host"), F.col("host").isNull().alias("_fleet"))
        fleet = norm.where(F.col("_fleet") & F.col("account").isNotNull()).select("account")
        per_host = norm.where(F.col("host").isNotNull() & F.col("account").isNotNull()).select("account", "host").distinct()
    if spark_session is not None:
        extra = spark_session.createDataFrame(rows, "account string")
        fleet = extra if fleet is None else fleet.unionByName(extra)
        fleet = fleet.distinct()
    return fleet, per_host


def privilege_escalation(events: DataFrame, privileged: DataFrame | None,
                         builtin=DEFAULT.builtin_privileged) -> DataFrame:
    """4672 assigned to an account that is neither built-in nor listed for that host."""
    grants = events.where((F.col("event_code") == 4672) & F.col("account").isNotNull())
    if privileged is None:
        grants = grants.where(~F.col("account").isin(*builtin))
    else:
        fleet, per_host = privileged_accounts(privileged, builtin)
        grants = grants.join(fleet, "account", "left_anti")
        grants = grants.join(per_host, ["host", "account"], "left_anti")
    return _findings(grants, "privilege_escalation", HIGH)


def lateral_movement(events: DataFrame) -> DataFrame:
    """Every logon with explicit credentials (4648)."""
    return _findings(events.where(F.col("event_code") == 4648), "lateral_movement", HIGH)


def account_lockout(events: DataFrame) -> DataFrame:
    """Every account lockout (4740)."""
    return _findings(events.where(F.col("event_code") == 4740), "account_lockout", MEDIUM)


def new_account(events: DataFrame, start: datetime | None = None, end: datetime | None = None) -> DataFrame:
    """Accounts created (4720) in [start, end); a null bound is open."""
    created = events.where(F.col("event_code") == 4720)
    if start is not None:
        created = created.where(F.col("ts") >= F.lit(start))
    if end is not None:
        created = created.where(F.col("ts") < F.lit(end))
    return _findings(created, "new_account", HIGH)


def _rdp_events(events: DataFrame) -> DataFrame:
    return events.where((F.col("event_code") == 4778) & F.col("account").isNotNull()
                        & F.col("src_ip").isNotNull())


def without_known(pairs: DataFrame, known: DataFrame | None) -> DataFrame:
    """Rows whose account is not known to come from their address.

    A known source may be an address or a range such as ``10.20.0.0/16`` or ``2001:db8::/32``.
    """
    if known is None:
        return pairs
    listed = (known.select(normalize.account("account").alias("account"),
                           normalize.address("src_ip").alias("src_ip"))
                   .where(F.col("account").isNotNull() & F.col("src_ip").isNotNull()).distinct())
    ranges = listed.where(F.col("src_ip").contains("/")).select(
        F.col("account").alias("_account"), network_bits("src_ip").alias("_range")).where(F.col("_range").isNotNull())
    return pairs.join(listed, ["account", "src_ip"], "left_anti").join(
        ranges, (F.col("account") == F.col("_account")) & address_bits("src_ip").startswith(F.col("_range")), "left_anti")


def _first_of_new_pairs(rdp: DataFrame, known: DataFrame | None) -> DataFrame:
    """The first reconnection (by ts, host, record_id) of each pair absent from ``known``.

    A grouped min over a struct: partial aggregation on the map side, so an account with
    many reconnections costs one small state per pair instead of a hot window partition.
    """
    first = (rdp.groupBy("account", "src_ip")
                .agg(F.min(F.struct("ts", "host", "record_id")).alias("_first"))
                .select("account", "src_ip", "_first.ts", "_first.host", "_first.record_id"))
    return without_known(first, known)


def rdp_new_source(events: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Remote-desktop reconnections (4778) from a pair not seen before and not in ``known``."""
    return _findings(_first_of_new_pairs(_rdp_events(events), known), "rdp_unknown_source", MEDIUM)


def rdp_unusual_source(events: DataFrame, known: DataFrame | None = None,
                       max_share: float = 0.05) -> DataFrame:
    """New-source findings plus every event of a pair making at most ``max_share`` of its account."""
    rdp = _rdp_events(events)
    new = _first_of_new_pairs(rdp, known).select("ts", "host", "record_id", "account", "src_ip")
    pair_counts = rdp.groupBy("account", "src_ip").agg(F.count(F.lit(1)).alias("_pair"))
    account_counts = pair_counts.groupBy("account").agg(F.sum("_pair").alias("_total"))
    rare = (pair_counts.join(account_counts, "account")
                       .where(F.col("_pair") <= F.lit(max_share) * F.col("_total"))
                       .select("account", "src_ip"))
    rare_events = rdp.join(rare, ["account", "src_ip"], "left_semi").select(
        "ts", "host", "record_id", "account", "src_ip")
    return _findings(new.unionByName(rare_events).distinct(), "rdp_unknown_source", MEDIUM)


def mass_account_change(events: DataFrame, threshold: int = 3, window_s: int = 600,
                        bucket_s: int = DEFAULT.bucket_s) -> DataFrame:
    """Bursts of creations and deletions (4720, 4726) by one acting account on one host."""
    changes = events.where(F.col("event_code").isin(4720, 4726))
    hits = bursts(changes, ["host", "subject"], threshold, window_s, bucket_s)
    return _findings(hits, "mass_account_change", HIGH, account="subject", count="frame_count")


def repeated_unlock(events: DataFrame, threshold: int = 3, window_s: int = 300,
                    bucket_s: int = DEFAULT.bucket_s) -> DataFrame:
    """Bursts of workstation unlocks (4801) by one account on one host."""
    unlocks = events.where(F.col("event_code") == 4801)
    hits = bursts(unlocks, ["host", "account"], threshold, window_s, bucket_s)
    return _findings(hits, "repeated_unlock", MEDIUM, count="frame_count")


ALL_RULE_CODES = sorted({c for cs in RULE_CODES.values() for c in cs})


def detect_all(events: DataFrame, privileged: DataFrame | None = None, known: DataFrame | None = None,
               config: RuleConfig = DEFAULT, host_zones: DataFrame | None = None,
               prepared: DataFrame | None = None) -> DataFrame:
    """All nine rules over one de-duplicated copy of the events the rules read.

    Pass ``prepared`` (the output of :func:`prepare_events` over ``ALL_RULE_CODES``, best
    stored once as a table) so the events are scanned and de-duplicated a single time;
    each rule prunes different columns, so nine lazy branches would not share a shuffle.
    """
    base = prepared if prepared is not None else prepare_events(events, ALL_RULE_CODES)
    rdp = (rdp_new_source(base, known) if config.rdp_max_share is None
           else rdp_unusual_source(base, known, config.rdp_max_share))
    parts = [
        brute_force(base, config.brute_force_threshold, config.brute_force_window_s,
                    bucket_s=config.bucket_s),
        after_hours(base, config.business_start_s, config.business_end_s, host_zones),
        privilege_escalation(base, privileged, config.builtin_privileged),
        lateral_movement(base),
        account_lockout(base),
        rdp,
        new_account(base, config.window_start, config.window_end),
        mass_account_change(base, config.mass_change_threshold, config.mass_change_window_s,
                            bucket_s=config.bucket_s),
        repeated_unlock(base, config.unlock_threshold, config.unlock_window_s, bucket_s=config.bucket_s),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
