"""Continuous jobs over arriving event files.

Rows may arrive days after later-stamped rows and every row must still count, so no
job drops late data behind a watermark. State lives where it scales:

* de-duplication and first-seen pairs use Spark's own streaming state (one small entry
  per event identity or per account-address pair, spread over shuffle partitions);
* sessions keep the events of neighbouring logon IDs in keyed state, one entry per period
  (:mod:`authtrail.streaming.session_state`);
* burst rules keep their input history as a batch-keyed Parquet table and, per micro-batch,
  recount only the (key, time-bucket) frames that the new rows fall into. A hot account is
  therefore split by time bucket exactly as in the batch rules, never held in one state group.

Outputs are batch-keyed sinks (see :class:`BatchSink`); a finding or session whose
value changes when late rows arrive is written again, and readers keep its latest
version, which is what ``final_*`` functions return.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from authtrail.config import DEFAULT
from authtrail.functions import normalize, timefmt
from authtrail.operators import rules, sessions, stats
from authtrail.operators.bursts import bucket_width_us, frame_counts
from authtrail.operators.events import IDENTITY
from authtrail.operators.joins import bucket_of
from authtrail.sources.tables import AUTH_EVENTS, EVENT_COLUMNS
from authtrail.streaming.runner import BatchSink, read_event_stream, run_available, use_rocksdb_state
from authtrail.streaming.session_state import NO_SESSION, PAIR_SCHEMA, session_changes

FINDINGS_SCHEMA = T.StructType([
    T.StructField("rule", T.StringType()), T.StructField("severity", T.StringType()),
    T.StructField("ts", T.TimestampType()), T.StructField("host", T.StringType()),
    T.StructField("account", T.StringType()), T.StructField("src_ip", T.StringType()),
    T.StructField("record_id", T.LongType()), T.StructField("event_count", T.LongType()),
])


def _unique(stream: DataFrame, codes: list[int] | None, columns: list[str]) -> DataFrame:
    if codes is not None:
        stream = stream.where(F.col("event_code").isin(*codes))
    return stream.select(*dict.fromkeys([*IDENTITY, *columns])).dropDuplicates(IDENTITY)


def ingest_dedup(spark: SparkSession, source: str, work: str, max_files: int | None = None) -> DataFrame:
    """Append each event identity once to a Parquet event sink; returns the sink's rows."""
    use_rocksdb_state(spark)
    stream = read_event_stream(spark, source, max_files).dropDuplicates(IDENTITY)
    sink = f"{work}/events"
    run_available(stream.writeStream.format("parquet").option("path", sink), f"{work}/checkpoint")
    return spark.read.schema(AUTH_EVENTS).parquet(sink).select(*EVENT_COLUMNS)


def hourly_stats(spark: SparkSession, source: str, work: str, max_files: int | None = None) -> DataFrame:
    """Running events per UTC hour and event ID; late rows update their hour."""
    return _running_counts(spark, source, work, timefmt.utc_hour("ts").alias("hour"), T.TimestampType(), max_files)


def running_stats(spark: SparkSession, source: str, work: str, grain: str = "hour", tz: str = "UTC",
                  max_files: int | None = None) -> DataFrame:
    """Running events per minute, hour, day, week or month of a time zone and event ID, as ``stats_by_time`` has them."""
    return _running_counts(spark, source, work, stats.time_bucket(grain, tz).alias("bucket"), T.TimestampNTZType(), max_files)


def _running_counts(spark: SparkSession, source: str, work: str, bucket: Column, kind: T.DataType, max_files: int | None) -> DataFrame:
    use_rocksdb_state(spark)
    sink = BatchSink(spark, f"{work}/counts")
    counts = (_unique(read_event_stream(spark, source, max_files), None, ["event_code"])
              .groupBy(bucket, "event_code").agg(F.count(F.lit(1)).alias("events")))
    name = counts.columns[0]
    writer = counts.writeStream.outputMode("update").foreachBatch(lambda df, bid: sink.write(df, bid))
    run_available(writer, f"{work}/checkpoint")
    # Counts only grow, so the latest version of a bucket is its largest.
    schema = T.StructType().add(name, kind).add("event_code", T.IntegerType()).add("events", T.LongType())
    return sink.read(schema).groupBy(name, "event_code").agg(F.max("events").alias("events"))


class BurstSpec:
    """What a burst rule counts: event IDs, key columns, threshold, window and labels."""

    def __init__(self, codes, keys, threshold, window_s, rule, severity, account="account"):
        self.codes, self.keys, self.threshold, self.window_s = codes, keys, threshold, window_s
        self.rule, self.severity, self.account = rule, severity, account


BRUTE_FORCE = BurstSpec([4625], ["account"], 5, 300, "brute_force", rules.HIGH)
MASS_ACCOUNT_CHANGE = BurstSpec([4720, 4726], ["host", "subject"], 3, 600, "mass_account_change", rules.HIGH,
                                account="subject")
REPEATED_UNLOCK = BurstSpec([4801], ["host", "account"], 3, 300, "repeated_unlock", rules.MEDIUM)

HISTORY_COLUMNS = ["host", "channel", "record_id", "ts", "event_code", "account", "subject", "src_ip", "event_date"]
HISTORY_SCHEMA = T.StructType([
    T.StructField("host", T.StringType()), T.StructField("channel", T.StringType()),
    T.StructField("record_id", T.LongType()), T.StructField("ts", T.TimestampType()),
    T.StructField("event_code", T.IntegerType()), T.StructField("account", T.StringType()),
    T.StructField("subject", T.StringType()), T.StructField("src_ip", T.StringType()),
    T.StructField("event_date", T.DateType()),
])


def _prepared(batch: DataFrame) -> DataFrame:
    return batch.select(
        *IDENTITY, "event_code",
        normalize.account("target_user").alias("account"), normalize.account("subject_user").alias("subject"),
        normalize.address("src_ip").alias("src_ip"), timefmt.utc_date("ts").alias("event_date"))


def burst_batch(spark: SparkSession, spec: BurstSpec, history: BatchSink, out: BatchSink, bucket_s: int,
                batch: DataFrame, batch_id: int) -> None:
    """One micro-batch of a burst rule: store the new rows, recount the frames they reach."""
    new = _prepared(batch)
    for k in spec.keys:
        new = new.where(F.col(k).isNotNull())
    history.write(new.select(*HISTORY_COLUMNS), batch_id, ["event_date"])
    past = history.read(HISTORY_SCHEMA).where(F.col("batch_id") <= batch_id)
    arrived = past.where(F.col("batch_id") == batch_id)
    days = sorted({r[0] for r in arrived.select("event_date").distinct().collect()})
    if not days:
        return
    near = sorted({d + dt.timedelta(days=k) for d in days for k in (-1, 0, 1)})
    b_us = bucket_width_us(spec.window_s, bucket_s)
    bucket = bucket_of(F.unix_micros("ts"), b_us)
    touched = arrived.select(*spec.keys, bucket.alias("_b")).distinct()
    affected = touched.select(*spec.keys, F.explode(F.array("_b", F.col("_b") + 1)).alias("_b")).distinct()
    context = touched.select(*spec.keys, F.explode(F.array(F.col("_b") - 1, "_b", F.col("_b") + 1)).alias("_b"))
    window = past.where(F.col("event_date").isin(*near)).withColumn("_b", bucket)
    window = window.join(context.distinct(), [*spec.keys, "_b"], "left_semi")
    counted = frame_counts(window, spec.keys, spec.window_s, bucket_s,
                           extra={"_new": F.count(F.when(F.col("batch_id") == batch_id, F.lit(1)))})
    changed = (counted.withColumn("_b", bucket).join(affected, [*spec.keys, "_b"], "left_semi")
                      .where((F.col("frame_count") >= spec.threshold) & (F.col("_new") > 0)))
    findings = changed.select(
        F.lit(spec.rule).alias("rule"), F.lit(spec.severity).alias("severity"), "ts", "host",
        F.col(spec.account).alias("account"), "src_ip", "record_id", F.col("frame_count").alias("event_count"))
    out.write(findings, batch_id)


def stream_bursts(spark: SparkSession, source: str, work: str, spec: BurstSpec,
                  max_files: int | None = None, bucket_s: int = DEFAULT.bucket_s) -> DataFrame:
    """A burst rule over arriving events with the batch rule's exact frame."""
    use_rocksdb_state(spark)
    history = BatchSink(spark, f"{work}/history")
    out = BatchSink(spark, f"{work}/findings")
    unique = _unique(read_event_stream(spark, source, max_files), spec.codes,
                     ["event_code", "target_user", "subject_user", "src_ip"])
    writer = unique.writeStream.foreachBatch(
        lambda df, bid: burst_batch(spark, spec, history, out, bucket_s, df, bid))
    run_available(writer, f"{work}/checkpoint")
    return final_findings(out)


def final_findings(out: BatchSink) -> DataFrame:
    """The latest version of each finding; frame counts only grow, so the largest wins."""
    keys = ["rule", "severity", "ts", "host", "account", "src_ip", "record_id"]
    return out.read(FINDINGS_SCHEMA).groupBy(*keys).agg(F.max("event_count").alias("event_count")).select(
        *rules.FINDING_COLUMNS)


MAX_OPEN_US = 7 * timefmt.US_PER_DAY


def stream_sessions(spark: SparkSession, source: str, work: str, max_open_us: int = MAX_OPEN_US,
                    max_files: int | None = None) -> DataFrame:
    """Sessions over arriving logons and logoffs; sessions open longer than the limit are split."""
    use_rocksdb_state(spark)
    out = BatchSink(spark, f"{work}/sessions")
    events = read_event_stream(spark, source, max_files).where(F.col("event_code").isin(4624, 4634, 4647))
    writer = session_changes(events).writeStream.outputMode("append").foreachBatch(lambda df, bid: out.write(df, bid))
    run_available(writer, f"{work}/checkpoint")
    return final_sessions(out, max_open_us)


def final_sessions(out: BatchSink, max_open_us: int = MAX_OPEN_US) -> DataFrame:
    """The sessions that each event's newest row stands for."""
    rows = out.read(T.StructType.fromDDL(PAIR_SCHEMA))
    place = ["host", "channel", "record_id", "us", "logon_id"]
    newest = rows.groupBy(*place).agg(F.max_by(F.struct(*[c for c in rows.columns if c not in (*place, "batch_id")]), "batch_id").alias("s"))
    current = newest.where(F.col("s.status") != NO_SESSION).select(
        "host", "logon_id", "s.account", "s.logon_type", "s.src_ip", F.timestamp_micros("s.logon_us").alias("logon_ts"),
        F.timestamp_micros("s.logoff_us").alias("logoff_ts"), "s.logoff_code",
        (F.col("s.logoff_us") - F.col("s.logon_us")).alias("duration_us"), "s.status", "s.logoff_account")
    return sessions.split_long_sessions(current, max_open_us)


FIRST_SEEN_SCHEMA = T.StructType([
    T.StructField("account", T.StringType()), T.StructField("src_ip", T.StringType()),
    T.StructField("ts", T.TimestampType()), T.StructField("host", T.StringType()),
    T.StructField("record_id", T.LongType()),
])


def stream_rdp_new_source(spark: SparkSession, source: str, work: str, known: DataFrame | None,
                          max_files: int | None = None) -> DataFrame:
    """First reconnection of each account and address pair outside the baseline.

    Streaming state is one minimum per pair, so a late row that precedes the pair's
    current first event replaces it.
    """
    use_rocksdb_state(spark)
    out = BatchSink(spark, f"{work}/first_seen")
    stream = read_event_stream(spark, source, max_files).where(F.col("event_code") == 4778)
    rdp = stream.select("ts", "host", "record_id", normalize.account("target_user").alias("account"),
                        normalize.address("src_ip").alias("src_ip"))
    rdp = rdp.where(F.col("account").isNotNull() & F.col("src_ip").isNotNull())
    rdp = rules.without_known(rdp, known)
    first = (rdp.groupBy("account", "src_ip").agg(F.min(F.struct("ts", "host", "record_id")).alias("_f"))
                .select("account", "src_ip", "_f.ts", "_f.host", "_f.record_id"))
    writer = first.writeStream.outputMode("update").foreachBatch(lambda df, bid: out.write(df, bid))
    run_available(writer, f"{work}/checkpoint")
    latest = (out.read(FIRST_SEEN_SCHEMA).groupBy("account", "src_ip")
                 .agg(F.min(F.struct("ts", "host", "record_id")).alias("_f"))
                 .select("account", "src_ip", "_f.ts", "_f.host", "_f.record_id"))
    return rules._findings(latest, "rdp_unknown_source", rules.MEDIUM)


ALERT_CODES = [4624, 4672, 4648, 4740, 4720]


ALERTS_SCHEMA = T.StructType([*FINDINGS_SCHEMA.fields, T.StructField("channel", T.StringType()), T.StructField("copies", T.LongType())])


def alert_batch(privileged: DataFrame | None, out: BatchSink, batch: DataFrame, batch_id: int) -> None:
    """Alerts of new events. A further copy of an event is judged anew, and a row without a rule withdraws its alert."""
    base = _prepared(batch)
    parts = [
        rules.after_hours(base),
        rules.privilege_escalation(base, privileged),
        rules.lateral_movement(base),
        rules.account_lockout(base),
        rules.new_account(base),
    ]
    alerts = parts[0]
    for p in parts[1:]:
        alerts = alerts.unionByName(p)
    # One event ID per rule, so an event has at most one alert.
    judged = batch.select(*IDENTITY, "copies").join(alerts, ["host", "record_id", "ts"], "left")
    out.write(judged.where(F.col("rule").isNotNull() | (F.col("copies") > 1)).select(ALERTS_SCHEMA.fieldNames()), batch_id)


def stream_alert_feed(spark: SparkSession, source: str, work: str, privileged: DataFrame | None,
                      max_files: int | None = None) -> DataFrame:
    """Single-event alerts on each newly seen event, as its earliest acquisition's copy has it."""
    use_rocksdb_state(spark)
    out = BatchSink(spark, f"{work}/alerts")
    fields = ["event_code", "target_user", "subject_user", "src_ip"]
    stream = read_event_stream(spark, source, max_files).where(F.col("event_code").isin(*ALERT_CODES))
    first = F.min(F.struct(F.col("acquisition").isNull().alias("unnamed"), "acquisition", *fields)).alias("first")
    earliest = stream.groupBy(*IDENTITY).agg(first, F.count("*").alias("copies")).select(
        *IDENTITY, "copies", *[F.col(f"first.{f}").alias(f) for f in fields])
    writer = earliest.writeStream.outputMode("update").foreachBatch(lambda df, bid: alert_batch(privileged, out, df, bid))
    run_available(writer, f"{work}/checkpoint")
    columns = [c for c in rules.FINDING_COLUMNS if c not in IDENTITY]
    newest = out.read(ALERTS_SCHEMA).groupBy(*IDENTITY).agg(F.max_by(F.struct(*columns), "copies").alias("alert"))
    return newest.where(F.col("alert.rule").isNotNull()).select("*", "alert.*").select(*rules.FINDING_COLUMNS)
