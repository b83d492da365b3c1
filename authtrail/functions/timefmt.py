"""Time expressions that give the same answer whatever the session time zone.

UTC days and hours are computed from epoch microseconds; local wall-clock time goes
through ``convert_timezone`` on a ``timestamp_ntz`` holding the UTC wall clock.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

US_PER_SECOND = 1_000_000
US_PER_HOUR = 3600 * US_PER_SECOND
US_PER_DAY = 24 * US_PER_HOUR
# FILETIME counts 100-ns ticks from 1601-01-01 UTC; this many microseconds separate it from 1970.
FILETIME_EPOCH_OFFSET_US = 11_644_473_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(ts: Column | str) -> Column:
    return F.unix_micros(_col(ts))


def floor_div(x: Column, n: int) -> Column:
    """Exact floor division of a bigint by a positive constant (no rounding through doubles)."""
    return F.call_function("div", x - F.pmod(x, F.lit(n)), F.lit(n))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(floor_div(micros(ts), US_PER_DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """The instant truncated to its UTC hour."""
    us = micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(US_PER_HOUR)))


def utc_time_of_day_us(ts: Column | str) -> Column:
    """Microseconds since UTC midnight."""
    return F.pmod(micros(ts), F.lit(US_PER_DAY))


def utc_wallclock(ts: Column | str) -> Column:
    """The UTC wall clock of an instant as ``timestamp_ntz``."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", micros(ts), epoch)


def local_wallclock(ts: Column | str, tz: Column | str) -> Column:
    """Wall-clock time of an instant in an IANA zone, daylight saving applied."""
    return F.convert_timezone(F.lit("UTC"), _col(tz), utc_wallclock(ts))


def local_time_of_day_us(ts: Column | str, local: Column) -> Column:
    """Microseconds since local midnight, from a local wall clock and its instant.

    Zone offsets are whole seconds, so the sub-second part is the instant's.
    """
    whole = (F.hour(local).cast("bigint") * 3600 + F.minute(local) * 60 + F.second(local)) * US_PER_SECOND
    return whole + F.pmod(micros(ts), F.lit(US_PER_SECOND))


# Offsets such as '+05:00', 'Z' or 'UTC+3' are accepted by the JVM but are not zone names.
OFFSET_PATTERN = r"^(?:[+-].*|Z|(?:UTC|GMT|UT)[+-].*)$"


def is_iana_zone(tz: Column | str) -> Column:
    """Whether a zone name is in the time-zone database of the JVM that converts times.

    Checked on the executors with ``try_reflect`` on ``java.time.ZoneId.of``, so the zones
    accepted are exactly those ``convert_timezone`` can use; offsets are rejected.
    """
    zone = _col(tz)
    known = F.try_reflect(F.lit("java.time.ZoneId"), F.lit("of"), zone).isNotNull()
    return zone.isNotNull() & known & ~zone.rlike(OFFSET_PATTERN)
