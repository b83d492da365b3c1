"""Statistics over unique events, sessions and findings.

All of them are grouped aggregates, which Spark runs as a partial aggregate before the
shuffle and a final one after it; a hot account costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from authtrail.functions import catalogue, normalize, timefmt
from authtrail.operators import events as ev


def _accounts(events: DataFrame, extra: list[str] | None = None) -> DataFrame:
    cols = ["event_code", "target_user", *(extra or [])]
    return ev.unique_events(events, cols).withColumn("account", normalize.account("target_user"))


def overview(events: DataFrame) -> DataFrame:
    """Total events, distinct accounts and hosts, and the time span, as one row."""
    u = _accounts(events)
    return u.agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_distinct("account").alias("distinct_accounts"),
        F.count_distinct("host").alias("distinct_hosts"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
    )


def stats_by_type(events: DataFrame) -> DataFrame:
    """Events per event ID with its catalogue category."""
    u = ev.unique_events(events, ["event_code"])
    return (u.groupBy("event_code").agg(F.count(F.lit(1)).alias("events"))
             .select("event_code", catalogue.event_category("event_code").alias("category"), "events"))


def stats_by_user(events: DataFrame) -> DataFrame:
    """Events, successful and failed logons per normalised account (null account kept)."""
    u = _accounts(events)
    return u.groupBy("account").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_code") == catalogue.LOGON).alias("successes"),
        F.count_if(F.col("event_code") == catalogue.FAILED_LOGON).alias("failures"),
    )


def stats_by_logon_type(events: DataFrame) -> DataFrame:
    """Events per logon type with its mechanism name (null type kept)."""
    u = ev.unique_events(events, ["logon_type"])
    return (u.groupBy("logon_type").agg(F.count(F.lit(1)).alias("events"))
             .select("logon_type", catalogue.logon_type_name("logon_type").alias("logon_type_name"), "events"))


def stats_by_hour(events: DataFrame) -> DataFrame:
    """Events per UTC hour and event ID; empty hours are absent."""
    u = ev.unique_events(events, ["event_code"])
    return (u.groupBy(timefmt.utc_hour("ts").alias("hour"), "event_code")
             .agg(F.count(F.lit(1)).alias("events")))


TIME_GRAINS = ["minute", "hour", "day", "week", "month"]


def time_bucket(grain: str, tz: str = "UTC") -> Column:
    """The start of the event's minute, hour, day, week or month on the wall clock of ``tz``."""
    if grain not in TIME_GRAINS:
        raise ValueError(f"grain must be one of {TIME_GRAINS}")
    return F.date_trunc(grain, timefmt.local_wallclock("ts", F.lit(tz))).cast("timestamp_ntz")


def stats_by_time(events: DataFrame, grain: str = "hour", tz: str = "UTC") -> DataFrame:
    """Events per time bucket and event ID, buckets cut on the wall clock of ``tz``.

    ``bucket`` is the bucket's start as local wall-clock time (``timestamp_ntz``), so a
    day or a week starts at local midnight, daylight saving applied.
    """
    u = ev.unique_events(events, ["event_code"])
    return (u.groupBy(time_bucket(grain, tz).alias("bucket"), "event_code")
             .agg(F.count(F.lit(1)).alias("events")))


def statistics_grouping_sets(events: DataFrame) -> DataFrame:
    """Breakdowns by event ID, account and logon type in one grouping-sets pass."""
    u = _accounts(events, ["logon_type"])
    grouped = u.groupingSets([["event_code"], ["account"], ["logon_type"]], "event_code", "account",
                             "logon_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.grouping("event_code").alias("_g_code"),
        F.grouping("account").alias("_g_account"),
        F.grouping("logon_type").alias("_g_type"),
    )
    dimension = (F.when(F.col("_g_code") == 0, F.lit("event_code"))
                  .when(F.col("_g_account") == 0, F.lit("account"))
                  .otherwise(F.lit("logon_type")))
    value = (F.when(F.col("_g_code") == 0, F.col("event_code").cast("string"))
              .when(F.col("_g_account") == 0, F.col("account"))
              .otherwise(F.col("logon_type").cast("string")))
    return grouped.select(dimension.alias("dimension"), value.alias("value"), "events")


def host_overview(events: DataFrame) -> DataFrame:
    """Per host: events, logons, failures, distinct accounts, span and acquisitions."""
    u = _accounts(events)
    activity = u.groupBy("host").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_code") == catalogue.LOGON).alias("logons"),
        F.count_if(F.col("event_code") == catalogue.FAILED_LOGON).alias("failures"),
        F.count_distinct("account").alias("distinct_accounts"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
    )
    acquisitions = (events.select("host", "acquisition").distinct()
                          .groupBy("host").agg(F.count("acquisition").alias("acquisitions")))
    return activity.join(acquisitions, "host", "left").select(
        "host", "events", "logons", "failures", "distinct_accounts", "first_ts", "last_ts",
        F.coalesce("acquisitions", F.lit(0)).cast("bigint").alias("acquisitions"))


def stats_by_day_host(events: DataFrame, host_zones: DataFrame | None) -> DataFrame:
    """Events and failed logons per host and local calendar day of the host's zone."""
    u = ev.with_host_zone(ev.unique_events(events, ["event_code"]), host_zones)
    local_date = timefmt.local_wallclock("ts", "tz").cast("date")
    return u.groupBy("host", local_date.alias("local_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_code") == catalogue.FAILED_LOGON).alias("failures"),
    )


def approx_distinct_by_host_day(events: DataFrame, log_buckets: int = 14) -> DataFrame:
    """Exact events and HyperLogLog estimates of distinct accounts and sources per host and day.

    A sketch of 2**``log_buckets`` buckets errs by under 1% on average and is exact for small
    groups, which it keeps as short lists. Sketches merge map-side, so a busy host-day costs a
    fixed-size state, never a set of its values.
    """
    u = ev.normalized(events)
    return u.groupBy("host", timefmt.utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.hll_sketch_estimate(F.hll_sketch_agg("account", log_buckets)).cast("double").alias("accounts_est"),
        F.hll_sketch_estimate(F.hll_sketch_agg("src_ip", log_buckets)).cast("double").alias("sources_est"),
    )


def _failures(events: DataFrame) -> DataFrame:
    return ev.normalized(events.where(F.col("event_code") == catalogue.FAILED_LOGON))


def top_failing_sources(events: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` source addresses with most failed logons, ties by address text."""
    per_source = (_failures(events).where(F.col("src_ip").isNotNull())
                  .groupBy("src_ip").agg(
                      F.count(F.lit(1)).alias("failures"),
                      F.count_distinct("account").alias("accounts"),
                      F.count_distinct("host").alias("hosts")))
    # A top-k: each task keeps its best k, then one task merges k per task.
    top = per_source.orderBy(F.desc("failures"), F.asc("src_ip")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("failures"), F.asc("src_ip"))).cast("int"))
    return ranked.select("rank", "src_ip", "failures", "accounts", "hosts")


def approx_top_failing_accounts(events: DataFrame, support: float = 0.0075) -> DataFrame:
    """Accounts drawing at least ``support`` of all failed logons, with their counts.

    One aggregation pass: counts combine map-side, so only one partial count per account
    and task crosses the shuffle, and the total comes from the same partial counts.
    Counts are exact, which is within any estimate tolerance; ``support`` sits between the
    1% that must be reported and the 0.5% that must not.
    """
    failed = _failures(events).where(F.col("account").isNotNull())
    per_account = failed.groupBy("account").agg(F.count(F.lit(1)).alias("failures_est"))
    total = per_account.agg(F.sum("failures_est")).scalar()
    return (per_account.where(F.col("failures_est") >= F.lit(support) * total)
                       .select("account", "failures_est"))


def executive_summary(findings: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per rule and severity, and per ``by``: counts, span and one plain sentence with the same numbers."""
    hosts = F.lit(1).cast("bigint") if "host" in by else F.count_distinct("host")
    agg = findings.groupBy(*by, "rule", "severity").agg(
        F.count(F.lit(1)).alias("findings"),
        F.count_distinct("account").alias("accounts"),
        hosts.alias("hosts"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
    )
    readable = F.regexp_replace(F.col("rule"), "_", " ")
    sentence = F.format_string(
        "The %s rule (%s severity) raised %d finding(s) involving %d account(s) on %d host(s) "
        "between %s and %s UTC.",
        readable, F.lower("severity"), F.col("findings"), F.col("accounts"), F.col("hosts"),
        F.date_format(timefmt.utc_wallclock("first_ts"), "yyyy-MM-dd HH:mm:ss"),
        F.date_format(timefmt.utc_wallclock("last_ts"), "yyyy-MM-dd HH:mm:ss"))
    return agg.select(*by, "rule", "severity", "findings", "accounts", "hosts", "first_ts", "last_ts",
                      sentence.alias("sentence"))


def case_hosts(cases: DataFrame) -> DataFrame:
    """(case_number, host) with normalised hosts, each pair once, and case details."""
    details = cases.groupBy("case_number").agg(F.min("investigator").alias("investigator"),
                                               F.min("report_date").alias("report_date"))
    hosts = cases.select("case_number", normalize.host("host").alias("host")).where(
        F.col("host").isNotNull()).distinct()
    return hosts.join(details, "case_number")


def case_findings(cases: DataFrame, findings: DataFrame) -> DataFrame:
    """Findings per case, rule and severity over the hosts assigned to each case."""
    assigned = case_hosts(cases)
    joined = findings.join(assigned, "host")
    return joined.groupBy("case_number", "rule", "severity").agg(
        F.min("investigator").alias("investigator"), F.min("report_date").alias("report_date"),
        F.count(F.lit(1)).alias("findings"),
        F.count_distinct("host").alias("hosts"),
        F.count_distinct("account").alias("accounts"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
    ).select("case_number", "investigator", "report_date", "rule", "severity", "findings", "hosts",
             "accounts", "first_ts", "last_ts")


# NTSTATUS codes Windows records in failed logons (4625), lower-case hex, with their meaning.
FAILURE_STATUS = [
    ("0xc0000064", "User name does not exist"),
    ("0xc000006a", "Wrong password"),
    ("0xc000006d", "Bad user name or authentication information"),
    ("0xc000006f", "Logon outside allowed hours"),
    ("0xc0000070", "Logon from a workstation that is not allowed"),
    ("0xc0000071", "Password expired"),
    ("0xc0000072", "Account disabled"),
    ("0xc0000133", "Clock out of sync with the domain controller"),
    ("0xc000015b", "Logon type not granted"),
    ("0xc0000193", "Account expired"),
    ("0xc0000224", "Password must change at next logon"),
    ("0xc0000234", "Account locked out"),
]


def _status(code) -> F.Column:
    v = F.lower(F.btrim(code, F.lit(normalize.EDGE_SPACE)))
    return F.when(~v.isin("", "-", "0x0"), v)


def failed_logon_reasons(events: DataFrame) -> DataFrame:
    """Failed logons per status and sub-status code, with meanings, accounts and sources."""
    from itertools import chain

    failed = events.where(F.col("event_code") == catalogue.FAILED_LOGON).select(
        *ev.IDENTITY, "acquisition", "target_user", "src_ip",
        _status(F.try_element_at("event_data", F.lit("Status"))).alias("status"),
        _status(F.try_element_at("event_data", F.lit("SubStatus"))).alias("sub_status"))
    u = ev.unique_events(failed, ["target_user", "src_ip", "status", "sub_status"])
    meanings = F.create_map(*[F.lit(x) for x in chain.from_iterable(FAILURE_STATUS)])
    reason = F.coalesce(F.try_element_at(meanings, F.col("sub_status")), F.try_element_at(meanings, F.col("status")))
    return (u.groupBy("status", "sub_status")
             .agg(F.count(F.lit(1)).alias("failures"),
                  F.count_distinct(normalize.account("target_user")).alias("accounts"),
                  F.count_distinct(normalize.address("src_ip")).alias("sources"),
                  F.count_distinct("host").alias("hosts"))
             .select("status", "sub_status", reason.alias("reason"), "failures", "accounts", "sources", "hosts"))


def explicit_credential_edges(events: DataFrame) -> DataFrame:
    """Who used whose credentials, where: one row per host, acting account, used account and server."""
    used = events.where(F.col("event_code") == 4648).select(
        *ev.IDENTITY, "acquisition", "target_user", "subject_user",
        F.lower(F.btrim(F.try_element_at("event_data", F.lit("TargetServerName")),
                        F.lit(normalize.EDGE_SPACE))).alias("target_server"))
    u = ev.unique_events(used, ["target_user", "subject_user", "target_server"])
    return (u.groupBy("host", normalize.account("subject_user").alias("acting_account"),
                      normalize.account("target_user").alias("used_account"),
                      F.when(~F.col("target_server").isin("", "-"), F.col("target_server")).alias("target_server"))
             .agg(F.count(F.lit(1)).alias("events"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))


def account_activity(events: DataFrame) -> DataFrame:
    """Per host and account: first and last successful logon, logons, sources and logon types."""
    logons = ev.normalized(events.where(F.col("event_code") == catalogue.LOGON), ["logon_type"])
    return (logons.where(F.col("account").isNotNull())
                  .groupBy("host", "account")
                  .agg(F.count(F.lit(1)).alias("logons"), F.min("ts").alias("first_logon"),
                       F.max("ts").alias("last_logon"), F.count_distinct("src_ip").alias("sources"),
                       F.count_distinct("logon_type").alias("logon_types")))
