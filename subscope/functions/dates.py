"""Calendar helpers expressed with built-in Spark functions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

BUSINESS_ZONE = "America/New_York"


def as_date(value: str | dt.date) -> dt.date:
    """Accept ``'yyyy-mm-dd'`` text or a date and return a date."""
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def month_end(d: Column) -> Column:
    """Last day of the month of ``d``."""
    return F.last_day(d)


def week_end_sunday(d: Column) -> Column:
    """The Sunday ending the Monday-start week of ``d``."""
    return F.date_add(F.date_trunc("week", d).cast("date"), 6)


def months_crossed(start: Column, end: Column) -> Column:
    """Month boundaries crossed from ``start`` to ``end`` (Jan 31 -> Feb 1 is 1)."""
    return (F.year(end) * 12 + F.month(end)) - (F.year(start) * 12 + F.month(start))


def local_date(ts: Column, zone: str = BUSINESS_ZONE) -> Column:
    """Calendar date of a UTC instant in ``zone``."""
    return F.to_date(zone_wall(ts, zone))


def span_days(lo: str | dt.date, hi: str | dt.date) -> int:
    """Number of days in the inclusive range ``lo..hi``."""
    return (as_date(hi) - as_date(lo)).days + 1


# Zone-safe conversions.  Timestamps are instants; these helpers produce wall
# clocks (TIMESTAMP_NTZ) in a named zone, and back, without depending on the
# session time zone.


def zone_wall(ts: Column, zone: str) -> Column:
    """Wall-clock time (TIMESTAMP_NTZ) of the instant ``ts`` in ``zone``."""
    return F.convert_timezone(F.current_timezone(), F.lit(zone), ts.cast("timestamp_ntz"))


def utc_wall(ts: Column) -> Column:
    return zone_wall(ts, "UTC")


def instant_of_wall(wall: Column, zone: str = "UTC") -> Column:
    """Instant of a wall-clock time read in ``zone``."""
    return F.convert_timezone(F.lit(zone), F.current_timezone(), wall).cast("timestamp")


def parse_utc(text: Column, fmt: str) -> Column:
    """Instant of ``text`` parsed with ``fmt`` as UTC wall-clock time; null
    when it does not parse."""
    return instant_of_wall(F.try_to_timestamp(text, F.lit(fmt)).cast("timestamp_ntz"))


def format_in_zone(ts: Column, fmt: str, zone: str = "UTC") -> Column:
    """Format an instant as text in ``zone``."""
    return F.date_format(zone_wall(ts, zone), fmt)


def floor_hour(ts: Column) -> Column:
    """Start of the UTC hour of an instant."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)
