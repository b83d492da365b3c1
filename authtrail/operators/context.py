"""Operators over findings: technique tags and the surrounding events of each finding."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authtrail.functions import normalize, timefmt
from authtrail.operators import events as ev
from authtrail.operators.joins import bucket_of, buckets_covering
from authtrail.sources.scratch import stash


def tag_techniques(findings: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Add ``technique`` from a caller's rule-to-technique mapping; unmapped rules get null.

    The mapping is a literal map expression, so no join or broadcast is needed.
    """
    if mapping:
        table = F.create_map(*[F.lit(x) for x in chain.from_iterable(sorted(mapping.items()))])
        technique = F.try_element_at(table, F.col("rule"))
    else:
        technique = F.lit(None).cast("string")
    return findings.withColumn("technique", technique)


CONTEXT_RADIUS_S = 300


def finding_context(findings: DataFrame, events: DataFrame, radius_s: int = CONTEXT_RADIUS_S) -> DataFrame:
    """Each finding's same-host events, by target or acting account, within ``radius_s`` either side.

    A range join on (host, account, time bucket): events sit in the bucket of their ts,
    findings are copied into every bucket their [ts - r, ts + r] touches, and a
    ``between`` filter keeps the exact frame. With buckets as wide as the radius a
    finding meets at most three buckets of its account's events, never all of them.
    """
    r_us = radius_s * timefmt.US_PER_SECOND
    width = max(r_us, 1)
    u = ev.unique_events(events, ["event_code", "target_user", "subject_user"])
    matched = u.select(
        "host", F.col("record_id").alias("event_record_id"), F.col("ts").alias("event_ts"), "event_code",
        F.explode(F.array_distinct(F.array(normalize.account("target_user"),
                                           normalize.account("subject_user")))).alias("account"))
    matched = matched.where(F.col("account").isNotNull()).withColumn(
        "_bucket", bucket_of(F.unix_micros("event_ts"), width))
    fus = F.unix_micros("ts")
    f = findings.where(F.col("account").isNotNull()).select(
        "rule", "host", "account", F.col("record_id").alias("finding_record_id"), F.col("ts").alias("finding_ts"),
        F.explode(buckets_covering(fus - F.lit(r_us), fus + F.lit(r_us), width)).alias("_bucket"))
    joined = f.join(matched, ["host", "account", "_bucket"]).where(
        F.unix_micros("event_ts").between(F.unix_micros("finding_ts") - F.lit(r_us),
                                          F.unix_micros("finding_ts") + F.lit(r_us)))
    return joined.select("rule", "host", "account", "finding_record_id", "finding_ts", "event_record_id",
                         "event_ts", "event_code")


LOCKOUT_LOOKBACK_S = 1800


def lockout_sources(events: DataFrame, lookback_s: int = LOCKOUT_LOOKBACK_S) -> DataFrame:
    """For each account lockout (4740), the failed logons (4625) for that account in the
    ``lookback_s`` seconds before it, per source address.

    Failures are matched across hosts (a domain controller records the lockout, member
    servers the failures). An account under attack has many of both, so its failures are
    counted per minute first. A lockout then meets those counts, and single failures only in
    the two minutes that its window cuts.
    """
    look_us, minute = lookback_s * timefmt.US_PER_SECOND, 60 * timefmt.US_PER_SECOND
    u = ev.unique_events(events.where(F.col("event_code").isin(4740, 4625)), ["event_code", "target_user", "src_ip"])
    u = stash(u.select("host", "record_id", "ts", "event_code", normalize.account("target_user").alias("account"),
                       normalize.address("src_ip").alias("src_ip")).where(F.col("account").isNotNull()), "lockout-events")
    lockout = ["lockout_host", "lockout_record_id", "lockout_ts", "account"]
    end = F.unix_micros("lockout_ts")
    first, last = bucket_of(end - F.lit(look_us), minute), bucket_of(end, minute)
    lockouts = u.where(F.col("event_code") == 4740).select(
        F.col("host").alias("lockout_host"), F.col("record_id").alias("lockout_record_id"),
        F.col("ts").alias("lockout_ts"), "account")
    inner = lockouts.where(last - first > 1).withColumn("_minute", F.explode(F.sequence(first + 1, last - 1)))
    cut = lockouts.withColumn("_minute", F.explode(F.array_distinct(F.array(first, last))))

    failures = u.where(F.col("event_code") == 4625).select(
        "account", "src_ip", F.col("host").alias("_host"), F.col("ts").alias("_first"), F.col("ts").alias("_last"),
        F.lit(1).cast("bigint").alias("_failures"), bucket_of(F.unix_micros("ts"), minute).alias("_minute"))
    per_minute = failures.groupBy("account", "src_ip", "_host", "_minute").agg(
        F.min("_first").alias("_first"), F.max("_last").alias("_last"), F.sum("_failures").alias("_failures"))
    at_edges = cut.join(failures, ["account", "_minute"]).where(
        F.unix_micros("_first").between(end - F.lit(look_us), end))
    return (inner.join(per_minute, ["account", "_minute"]).unionByName(at_edges)
                 .groupBy(*lockout, "src_ip")
                 .agg(F.sum("_failures").alias("failures"), F.count_distinct("_host").alias("hosts"),
                      F.min("_first").alias("first_failure"), F.max("_last").alias("last_failure")))
