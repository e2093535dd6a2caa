"""Calendar helpers that do not depend on the session time zone.

Timestamps are instants; their UTC calendar date and hour are computed
from epoch microseconds, so results are the same under any
``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(ts: Column | str) -> Column:
    """Hour of day (0-23) of an instant in UTC."""
    hours = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_HOUR))
    return F.pmod(hours, F.lit(24)).cast("int")


def utc_hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour holding an instant."""
    hours = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_HOUR))
    return F.timestamp_micros(hours * F.lit(_MICROS_PER_HOUR))


def month_start(d: Column | str) -> Column:
    """First day of the calendar month of a DATE."""
    return F.trunc(_col(d), "month")


def iso_weekday(d: Column | str) -> Column:
    """1 = Monday ... 7 = Sunday."""
    return (F.pmod(F.dayofweek(_col(d)) + F.lit(5), F.lit(7)) + F.lit(1)).cast("int")
