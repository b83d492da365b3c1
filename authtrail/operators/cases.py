"""Case views over the hosts assigned to each case: a full chronology and a plain-language summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authtrail.functions import timefmt
from authtrail.operators import events as ev
from authtrail.operators import sessions as ss
from authtrail.operators.rules import HIGH, MEDIUM
from authtrail.operators.stats import case_hosts


def _case_events(cases: DataFrame, events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(case_number, host) pairs and the events of those hosts."""
    assigned = case_hosts(cases).select("case_number", "host")
    return assigned, events.join(assigned.select("host").distinct(), "host", "left_semi")


def case_chronology(cases: DataFrame, events: DataFrame, findings: DataFrame) -> DataFrame:
    """Every event on a case's hosts in time order, with its session and the rules it triggered.

    ``findings`` come from the whole fleet, since some rules count across hosts.
    """
    assigned, on_case = _case_events(cases, events)
    recorded = ev.stored_unique(on_case, "case-events")
    ends = [F.struct(*[F.col(f"{end}_{name}").alias(name) for name in ("channel", "record_id", "ts")]) for end in ("logon", "logoff")]
    in_session = (ss.pair_sessions(recorded).select("host", F.explode(F.array(*ends)).alias("_at"), "status", "duration_us")
                  .where(F.col("_at.ts").isNotNull())
                  .select("host", "_at.*", F.col("status").alias("session_status"), F.col("duration_us").alias("session_duration_us")))
    flagged = findings.groupBy("host", "record_id", "ts").agg(
        F.array_sort(F.collect_set("rule")).alias("rules"),
        F.when(F.bool_or(F.col("severity") == HIGH), HIGH).otherwise(MEDIUM).alias("severity"))
    # Only what marks an event is joined and numbered; its fields follow once its place is known.
    told = (recorded.select(*ev.IDENTITY).join(in_session, ev.IDENTITY, "left").join(flagged, ["host", "record_id", "ts"], "left")
            .withColumn("rules", F.coalesce("rules", F.array().cast("array<string>"))).join(assigned, "host"))
    placed = ev.number_in_order(told, ["ts", "host", "record_id", "channel"], by=["case_number"])
    fields = recorded.select(*[F.col(c).alias(f"_{c}") for c in ev.IDENTITY], "event_code", "event_data")
    return placed.join(fields, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ev.IDENTITY]).select(
        "case_number", "position", "host", "channel", "record_id", "ts", "event_code", "event_data",
        "session_status", "session_duration_us", "rules", "severity")


def case_summary(cases: DataFrame, events: DataFrame, findings: DataFrame) -> DataFrame:
    """One row per case: activity, sessions and findings on its hosts, and the same figures in a few sentences.

    Everything is counted per host first; only those counts are joined with the cases.
    """
    assigned, on_case = _case_events(cases, events)
    on_case = ev.stored_unique(on_case, "case-events")
    activity = ev.unique_events(on_case).groupBy("host").agg(
        F.count(F.lit(1)).alias("events"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    closed = F.col("status") == "closed"
    sessions = ss.correlate_sessions(on_case).groupBy("host").agg(
        F.count_if(closed).alias("closed_sessions"), F.count_if(~closed).alias("orphans"))
    totals = (assigned.join(activity, "host", "left").join(sessions, "host", "left").groupBy("case_number")
              .agg(F.count(F.lit(1)).alias("hosts"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
                   *[F.sum(c).alias(c) for c in ("events", "closed_sessions", "orphans")]))
    per_rule = (findings.groupBy("host", "rule").agg(F.count_if(F.col("severity") == HIGH).alias("high"),
                                                     F.count_if(F.col("severity") == MEDIUM).alias("medium"))
                .join(assigned, "host").groupBy("case_number", "rule").agg(F.sum("high").alias("high"), F.sum("medium").alias("medium")))
    flagged = per_rule.groupBy("case_number").agg(
        F.sum("high").alias("high_findings"), F.sum("medium").alias("medium_findings"),
        F.max(F.struct((F.col("high") + F.col("medium")).alias("findings"), "rule")).alias("_top"))
    counts = ["hosts", "events", "closed_sessions", "orphans", "high_findings", "medium_findings"]
    joined = cases.select("case_number").distinct().join(totals, "case_number", "left").join(flagged, "case_number", "left")
    return joined.fillna(0, counts).select(
        "case_number", "hosts", "events", "first_ts", "last_ts", "closed_sessions", "orphans", "high_findings",
        "medium_findings", _summary_text().alias("summary"))


def _summary_text():
    def shown(name):
        return F.date_format(timefmt.utc_wallclock(name), "yyyy-MM-dd HH:mm:ss")

    span = F.when(F.col("events") > 0, F.format_string(" between %s and %s UTC", shown("first_ts"), shown("last_ts"))).otherwise("")
    top = F.when(F.col("_top").isNotNull(), F.format_string(
        " The rule with the most findings was %s (%d).", F.replace(F.col("_top.rule"), F.lit("_"), F.lit(" ")), F.col("_top.findings"))
        ).otherwise("")
    return F.concat(F.format_string("The case covers %d host(s) with %d recorded event(s)", "hosts", "events"), span,
                    F.format_string(". There were %d high-severity and %d medium-severity finding(s).",
                                    "high_findings", "medium_findings"), top)
