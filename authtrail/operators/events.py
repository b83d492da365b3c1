"""Event-level operators: de-duplication, catalogue filters, labels, time and filters."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from authtrail.functions import catalogue, normalize, timefmt
from authtrail.functions.timefmt import floor_div
from authtrail.sources.scratch import stash
from authtrail.sources.tables import EVENT_COLUMNS

# An event is identified by these columns; copies from overlapping acquisitions share them.
IDENTITY = ["host", "channel", "record_id", "ts"]


# Marks events that are unique already, so that reports over one stored copy shuffle it no further.
UNIQUE = "_unique"


def stored_unique(events: DataFrame, purpose: str) -> DataFrame:
    """The events of :func:`merge_acquisitions`, stored once and marked as unique."""
    return stash(merge_acquisitions(events), purpose).withColumn(UNIQUE, F.lit(True))


def unique_events(events: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per event identity, projected to ``columns`` (identity always included).

    Copies of an event from overlapping acquisitions can disagree (one copy may miss a
    field), so exactly one copy is kept: the earliest acquisition's. Only the projected
    columns cross the shuffle, and identities are near-unique, so no window partition
    is hot. Filter on ``event_code`` before calling: the filter then reaches the scan.
    """
    cols = list(dict.fromkeys(IDENTITY + list(columns or [])))
    if "acquisition" in cols or "event_data" in cols:
        raise ValueError("use merge_acquisitions to keep acquisition or event_data")
    if UNIQUE in events.columns:
        return events.select(*cols)
    first = Window.partitionBy(*IDENTITY).orderBy(F.col("acquisition").asc_nulls_last())
    return (events.select(*cols, "acquisition")
                  .withColumn("_copy", F.row_number().over(first))
                  .where(F.col("_copy") == 1)
                  .select(*cols))


def normalized(events: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Unique events with ``account`` (normalised target_user) and ``src_ip`` (normalised).

    ``columns`` lists further raw columns to carry (for instance ``subject_user``).
    """
    raw = ["event_code", "target_user", "src_ip", *columns]
    out = unique_events(events, raw)
    return (out.withColumn("account", normalize.account("target_user"))
               .withColumn("src_ip", normalize.address("src_ip")))


def merge_acquisitions(*tables: DataFrame) -> DataFrame:
    """Combine overlapping copies of the same logs, keeping the earliest acquisition's row.

    One row per identity; ties on acquisition (exact repeats) collapse. Merging a table
    with itself or with a subset of its rows changes nothing.
    """
    union = tables[0]
    for t in tables[1:]:
        union = union.unionByName(t)
    w = Window.partitionBy(*IDENTITY).orderBy(F.col("acquisition").asc_nulls_last())
    return (union.withColumn("_copy", F.row_number().over(w))
                 .where(F.col("_copy") == 1)
                 .select(*EVENT_COLUMNS))


def select_auth_events(events: DataFrame, codes: Iterable[int] = catalogue.CATALOGUE_CODES) -> DataFrame:
    """Keep only the login-related event IDs; every column unchanged."""
    return events.where(F.col("event_code").isin(*codes)).select(*EVENT_COLUMNS)


def classify_events(events: DataFrame) -> DataFrame:
    """Add the catalogue description and category of each event ID."""
    return events.select(
        "host", "record_id", "ts", "event_code",
        catalogue.event_description("event_code").alias("description"),
        catalogue.event_category("event_code").alias("category"),
    )


def classify_logon_types(events: DataFrame) -> DataFrame:
    """Add the logon mechanism name and whether it is high risk (cleartext network)."""
    return events.select(
        "host", "record_id", "ts", "event_code", "logon_type",
        catalogue.logon_type_name("logon_type").alias("logon_type_name"),
        catalogue.is_high_risk("logon_type").alias("is_high_risk"),
    )


def host_time_zones(host_zones: DataFrame) -> DataFrame:
    """One IANA zone per host: the alphabetically smallest valid one listed for it."""
    return (host_zones.where(F.col("tz").isNotNull() & timefmt.is_iana_zone("tz"))
                      .groupBy("host").agg(F.min("tz").alias("tz")))


def with_host_zone(events: DataFrame, host_zones: DataFrame | None) -> DataFrame:
    """Attach each event's host zone; hosts without a valid zone use UTC."""
    if host_zones is None:
        return events.withColumn("tz", F.lit("UTC"))
    zones = host_time_zones(host_zones)
    return (events.join(zones, "host", "left")
                  .withColumn("tz", F.coalesce(F.col("tz"), F.lit("UTC"))))


def normalize_time(events: DataFrame, host_zones: DataFrame | None = None) -> DataFrame:
    """Keep the UTC instant; add the host's zone, local wall clock and its text form."""
    zoned = with_host_zone(events.select("host", "record_id", "ts"), host_zones)
    local = timefmt.local_wallclock("ts", "tz")
    return zoned.select(
        "host", "record_id", "ts", "tz",
        local.alias("local_ts"),
        F.date_format(local, "yyyy-MM-dd HH:mm:ss").alias("local_text"),
    )


def _instant(value: datetime | str | None):
    if value is None or isinstance(value, datetime):
        return value
    return datetime.fromisoformat(value.replace("Z", "+00:00"))


def matches(users: Sequence[str] | None = None, codes: Sequence[int] | None = None,
            logon_types: Sequence[int] | None = None, start: datetime | str | None = None,
            end: datetime | str | None = None) -> Column:
    """AND of optional filters; a null argument is no filter and an empty list matches nothing.

    Users compare normalised on both sides. The time range is [start, end).
    """
    cond = F.lit(True)
    if users is not None:
        wanted = sorted({u.strip(normalize.EDGE_SPACE).lower() for u in users if u is not None})
        cond = cond & normalize.account("target_user").isin(*wanted) if wanted else F.lit(False)
    if codes is not None:
        cond = cond & F.col("event_code").isin(*codes) if codes else F.lit(False)
    if logon_types is not None:
        cond = cond & F.col("logon_type").isin(*logon_types) if logon_types else F.lit(False)
    lo, hi = _instant(start), _instant(end)
    if lo is not None:
        cond = cond & (F.col("ts") >= F.lit(lo))
    if hi is not None:
        cond = cond & (F.col("ts") < F.lit(hi))
    return cond


def filter_events(events: DataFrame, **filters) -> DataFrame:
    """Stored rows that pass the filters of :func:`matches`.

    Plain column predicates, so code, logon-type and time filters reach the Parquet scan.
    """
    return events.where(matches(**filters)).select(*EVENT_COLUMNS)


# Payload fields the report's event table shows, as (field name, column name).
EVENT_TABLE_FIELDS = [
    ("TargetUserName", "target_user_name"),
    ("IpAddress", "ip_address"),
    ("LogonType", "logon_type_text"),
    ("WorkstationName", "workstation_name"),
    ("Status", "status"),
]


def event_table(events: DataFrame, fields: Sequence[tuple[str, str]] = EVENT_TABLE_FIELDS) -> DataFrame:
    """One row per event with chosen payload fields as columns, values as stored."""
    picked = [F.try_element_at("event_data", F.lit(name)).alias(alias) for name, alias in fields]
    projected = events.select(*IDENTITY, "acquisition", "event_code", *picked)
    return unique_events(projected, ["event_code", *[alias for _, alias in fields]]).select(
        "host", "channel", "record_id", "ts", "event_code", *[alias for _, alias in fields])


def acquisition_overlap(events: DataFrame) -> DataFrame:
    """Per host collected more than once: each acquisition's records and how many it shares."""
    ids = events.select("acquisition", *IDENTITY).distinct()
    multi = (ids.select("host", "acquisition").distinct()
                .groupBy("host").agg(F.count(F.lit(1)).alias("_acqs"))
                .where(F.col("_acqs") >= 2).select("host"))
    # Identities are near-unique, so this window has no hot partition.
    tagged = ids.withColumn("_copies", F.count(F.lit(1)).over(Window.partitionBy(*IDENTITY)))
    return (tagged.join(multi, "host", "left_semi")
                  .groupBy("host", "acquisition")
                  .agg(F.count(F.lit(1)).alias("records"),
                       F.count_if(F.col("_copies") > 1).alias("shared"),
                       F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))


NUMBERING_SLICE_US = 60 * timefmt.US_PER_SECOND


def number_in_order(df: DataFrame, order: Sequence[str], by: Sequence[str] = (), out: str = "position",
                    slice_us: int = NUMBERING_SLICE_US, slices: Column | None = None) -> DataFrame:
    """Number rows 1..n by ``order``, whose first column is a timestamp, per value of ``by``.

    For another first column, ``slices`` gives the slice of a row; slices must sort as that column does.
    Rows are numbered within slices of time, and each slice starts at the count of those before it.
    Only that count, one row per slice, is ever in one task. The rows are stored first, since both
    the numbering and the counts read them.
    """
    slice_of = slices if slices is not None else F.coalesce(floor_div(F.unix_micros(order[0]), slice_us), F.lit(-(1 << 62)))  # nulls first, as in a sort
    rows = stash(df.withColumn("_slice", slice_of), "numbered-rows")
    key = [*by, "_slice"]
    earlier = Window.partitionBy(*by).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).select(
        *key, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return (rows.withColumn("_local", within).join(starts, key)
            .withColumn(out, F.col("_start") + F.col("_local")).drop("_slice", "_local", "_start"))
