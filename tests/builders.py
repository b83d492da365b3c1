"""Small event tables built by the tests themselves; every value here is made up."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from authtrail.sources.tables import AUTH_EVENTS, EVENT_COLUMNS

BASE = datetime(2026, 9, 10, 10, 0, 0, tzinfo=timezone.utc)


def at(seconds: float = 0, micros: int = 0, base: datetime = BASE) -> datetime:
    return base + timedelta(seconds=seconds, microseconds=micros)


def event(record_id, ts, code, host="wks00-0001", target_user=None, subject_user=None, logon_id=None,
          logon_type=None, src_ip=None, channel="Security", acquisition="20261001_000000",
          target_domain=None, event_data=None):
    return {
        "record_id": record_id, "ts": ts, "host": host, "event_code": code, "target_user": target_user,
        "subject_user": subject_user, "logon_id": logon_id, "logon_type": logon_type, "src_ip": src_ip,
        "channel": channel, "target_domain": target_domain, "acquisition": acquisition,
        "event_data": event_data if event_data is not None else {},
    }


def events_df(spark, rows, partitions: int | None = None):
    ordered = [tuple(r[c] for c in AUTH_EVENTS.fieldNames()) for r in rows]
    df = spark.createDataFrame(ordered, AUTH_EVENTS)
    if partitions:
        df = df.repartition(partitions)
    return df.select(*EVENT_COLUMNS)
