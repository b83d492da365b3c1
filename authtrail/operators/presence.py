"""Who was really at work in a session, and accounts that were at work on several hosts at once.

Both look at interactive sessions only: those that closed, with a logon type that puts a person at a screen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from authtrail.functions import normalize, timefmt
from authtrail.operators import events as ev
from authtrail.operators.joins import buckets_covering
from authtrail.operators.sessions import pair_sessions
from authtrail.sources.scratch import stash

INTERACTIVE_TYPES = [2, 10, 11, 12]
# Event IDs that begin and end an absence, by kind.
LOCKED, UNLOCKED, DISCONNECTED, RECONNECTED = 4800, 4801, 4779, 4778
ABSENCE_CODES = [LOCKED, UNLOCKED, DISCONNECTED, RECONNECTED]


def interactive_sessions(events: DataFrame) -> DataFrame:
    """Closed interactive sessions, with the record IDs of their logon and logoff."""
    return pair_sessions(events).where((F.col("status") == "closed") & F.col("logon_type").isin(*INTERACTIVE_TYPES))


def session_presence(events: DataFrame) -> DataFrame:
    """Per interactive session: microseconds locked or disconnected, and the rest, when someone was at work."""
    columns = ["host", "logon_id", "account", "logon_type", "logon_ts", "logoff_ts", "duration_us"]
    key = [*columns, "logon_record_id", "logon_channel", "logoff_record_id"]
    sessions = stash(interactive_sessions(events).select(*key), "interactive-sessions")
    changes = ev.unique_events(events.where(F.col("event_code").isin(*ABSENCE_CODES)), ["event_code", "logon_id"]).select(
        F.col("host").alias("_host"), normalize.logon_id("logon_id").alias("_id"), "ts", "record_id", "event_code")

    def place(ts: str, record_id: str) -> Column:
        return F.struct(F.col(ts).alias("ts"), F.col(record_id).alias("record_id"))

    during = sessions.join(changes, (F.col("host") == F.col("_host")) & (F.col("logon_id") == F.col("_id"))
                           & (place("ts", "record_id") > place("logon_ts", "logon_record_id"))
                           & (place("ts", "record_id") < place("logoff_ts", "logoff_record_id")), "left")
    order = Window.partitionBy(*key).orderBy("ts", "record_id")
    away = F.lit(False)
    for begins, ends in ((LOCKED, UNLOCKED), (DISCONNECTED, RECONNECTED)):
        known = F.when(F.col("event_code").isin(begins, ends), F.col("event_code") == begins)
        away = away | F.coalesce(F.last(known, ignorenulls=True).over(order), F.lit(False))
    until = F.unix_micros(F.coalesce(F.lead("ts").over(order), F.col("logoff_ts")))
    away_us = F.sum(F.when(F.col("_away"), F.col("_until") - F.unix_micros("ts")).otherwise(0))
    return (during.withColumn("_away", away).withColumn("_until", until).groupBy(*key).agg(away_us.alias("away_us"))
            .select(*columns, "away_us", (F.col("duration_us") - F.col("away_us")).alias("active_us")))


def merged_intervals(intervals: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, start, end): intervals of one key that overlap or touch become one."""
    order = Window.partitionBy(*keys).orderBy("start", "end")
    reach = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (intervals.withColumn("_new", F.coalesce(F.col("start") > reach, F.lit(True)).cast("int"))
            .withColumn("_run", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*keys, "_run").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("_run"))


def simultaneous_sessions(events: DataFrame) -> DataFrame:
    """(account, from_ts, to_ts, hosts, sources): the longest periods with open sessions on two or more hosts.

    Sessions are cut at midnight (UTC) and each day is worked out alone, so a busy account spreads over many tasks; periods
    that meet at midnight are then joined.
    """
    day = timefmt.US_PER_DAY
    sessions = (interactive_sessions(events).where(F.col("account").isNotNull() & (F.col("duration_us") > 0))
                .select("account", "host", "src_ip", F.unix_micros("logon_ts").alias("start"), F.unix_micros("logoff_ts").alias("end")))

    def by_day(intervals: DataFrame) -> DataFrame:
        return (intervals.withColumn("day", F.explode(buckets_covering(F.col("start"), F.col("end") - 1, day)))
                .withColumn("start", F.greatest("start", F.col("day") * day))
                .withColumn("end", F.least("end", (F.col("day") + 1) * day)))

    daily = stash(by_day(sessions), "session-days")
    hosts = merged_intervals(daily.select("account", "day", "host", "start", "end"), ["account", "day", "host"])
    steps = (hosts.select("account", "day", F.inline(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("step")),
                                                             F.struct(F.col("end").alias("at"), F.lit(-1).alias("step")))))
             .groupBy("account", "day", "at").agg(F.sum("step").alias("step")))
    order = Window.partitionBy("account", "day").orderBy("at")
    shared = (steps.withColumn("open", F.sum("step").over(order)).withColumn("end", F.lead("at").over(order))
              .where(F.col("open") >= 2).select("account", "day", F.col("at").alias("start"), "end"))
    periods = merged_intervals(merged_intervals(shared, ["account", "day"]).drop("day"), ["account"])
    spans = by_day(periods.withColumn("from", F.col("start")).withColumn("to", F.col("end")))
    inside = (spans.alias("p").join(daily.alias("s"), ["account", "day"])
              .where((F.col("s.start") < F.col("p.end")) & (F.col("s.end") > F.col("p.start"))))
    return inside.groupBy("account", "from", "to").agg(
        F.array_sort(F.collect_set("host")).alias("hosts"), F.array_sort(F.collect_set("src_ip")).alias("sources")).select(
        "account", F.timestamp_micros("from").alias("from_ts"), F.timestamp_micros("to").alias("to_ts"), "hosts", "sources")
