"""Additions to groups, with the member named and followed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from authtrail.functions import catalogue, normalize, timefmt
from authtrail.functions.timefmt import floor_div
from authtrail.operators import events as ev
from authtrail.sources.scratch import stash

ADDED_CODES = [4728, 4732]
ACCOUNT_CODES = [code for code, _, category in catalogue.EVENT_CATALOGUE if category == "Account"]
CREATED, LOGON = 4720, catalogue.LOGON


def first_at_or_after(asked: DataFrame, points: DataFrame, slice_size: int = timefmt.US_PER_DAY) -> DataFrame:
    """(key, t, found): for each distinct asked (key, t), the smallest of the key's points that is not below t.

    Points are looked up within slices, and a slice without one takes the first of the key's next slices, so a key with
    very many points spreads over many tasks.
    """
    asked = asked.select("key", "t").distinct()
    points = points.join(asked.select("key").distinct(), "key", "left_semi")
    rows = asked.withColumn("point", F.lit(None).cast("long")).unionByName(points.select("key", "t", F.col("t").alias("point")))
    rows = rows.withColumn("slice", floor_div(F.col("t"), slice_size))
    later = Window.partitionBy("key").orderBy("slice").rowsBetween(1, Window.unboundedFollowing)
    slices = (rows.groupBy("key", "slice").agg(F.min("point").alias("first"))
              .select("key", "slice", F.min("first").over(later).alias("next")))
    within = F.min("point").over(Window.partitionBy("key", "slice").orderBy("t").rangeBetween(0, Window.unboundedFollowing))
    return (rows.withColumn("within", within).where(F.col("point").isNull()).join(slices, ["key", "slice"])
            .select("key", "t", F.coalesce("within", "next").alias("found")))


def group_additions(events: DataFrame) -> DataFrame:
    """Who put which account into which group (4728, 4732), when the member was created, and when it next logged on.

    The log names a member by identifier; its account is the one that the latest account event with that identifier names.
    """
    codes = [*ADDED_CODES, *ACCOUNT_CODES, LOGON]
    raw = events.where(F.col("event_code").isin(*codes))
    fields = [F.try_element_at("event_data", F.lit(n)).alias(n) for n in ("TargetUserName", "MemberSid", "TargetSid")]
    unique = ev.unique_events(raw.select(*ev.IDENTITY, "acquisition", "event_code", "target_user", "subject_user", *fields),
                              ["event_code", "target_user", "subject_user", "TargetUserName", "MemberSid", "TargetSid"])
    rows = stash(unique.withColumn("account", normalize.account("target_user")).withColumn("us", F.unix_micros("ts")), "group-events")

    named = (rows.where(F.col("event_code").isin(*ACCOUNT_CODES) & F.col("account").isNotNull() & F.col("TargetSid").isNotNull())
             .groupBy(F.col("TargetSid").alias("member_sid")).agg(F.min(F.struct((-F.col("us")).alias("age"), "account")).alias("last"))
             .select("member_sid", F.col("last.account").alias("member")))
    added = stash(rows.where(F.col("event_code").isin(*ADDED_CODES)).select(
        *ev.IDENTITY, "us", F.col("TargetUserName").alias("group_name"), normalize.account("subject_user").alias("actor"),
        F.col("MemberSid").alias("member_sid")).join(named, "member_sid", "left"), "group-additions")

    def moments(code: int, sign: int) -> DataFrame:
        """The nearest such event of each member: at or after the addition, or with sign -1 at or before it."""
        asked = added.where(F.col("member").isNotNull()).select(F.col("member").alias("key"), (F.col("us") * sign).alias("t"))
        points = rows.where((F.col("event_code") == code) & F.col("account").isNotNull()).select(
            F.col("account").alias("key"), (F.col("us") * sign).alias("t"))
        return first_at_or_after(asked, points).select(F.col("key").alias("member"), (F.col("t") * sign).alias("us"),
                                                       F.timestamp_micros(F.col("found") * sign).alias("found"))

    return (added.join(moments(CREATED, -1).withColumnRenamed("found", "created_ts"), ["member", "us"], "left")
            .join(moments(LOGON, 1).withColumnRenamed("found", "next_logon_ts"), ["member", "us"], "left")
            .select("host", "channel", "record_id", "ts", "group_name", "actor", "member_sid", "member", "created_ts", "next_logon_ts"))
