"""Calendar years of timestamps, independent of the session time zone.

``utc_year`` derives the year from the instant itself (days since the
epoch), so the result does not depend on ``spark.sql.session.timeZone``.
``utc_year_between`` states the same year range as a half-open range on
the raw timestamp, which Parquet filter pushdown can use (a function of the
column cannot be pushed).
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _date_of_epoch_seconds(seconds: Column) -> Column:
    return F.date_from_unix_date(F.floor(seconds / F.lit(_SECONDS_PER_DAY)).cast("int"))


def _year_of_epoch_seconds(seconds: Column) -> Column:
    return F.year(_date_of_epoch_seconds(seconds))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    return _date_of_epoch_seconds(F.unix_seconds(_col(ts)))


def utc_year(ts: Column | str) -> Column:
    """Calendar year of an instant in UTC."""
    return _year_of_epoch_seconds(F.unix_seconds(_col(ts)))


def utc_year_between(ts: Column | str, first_year: int, last_year: int) -> Column:
    """``first_year <= utc_year(ts) <= last_year`` as a pushable range."""
    start = datetime(first_year, 1, 1, tzinfo=timezone.utc)
    end = datetime(last_year + 1, 1, 1, tzinfo=timezone.utc)
    c = _col(ts)
    return (c >= F.lit(start)) & (c < F.lit(end))


def _last_sunday_utc_seconds(year: Column, month: int) -> Column:
    # The last Sunday of a 31-day month is the first Sunday after day 24.
    day = F.next_day(F.make_date(year, F.lit(month), F.lit(24)), "Sun")
    return F.unix_date(day).cast("long") * F.lit(_SECONDS_PER_DAY)


def central_european_year(ts: Column | str) -> Column:
    """Calendar year of an instant in Central European local time.

    UTC+1, and UTC+2 from 01:00 UTC on the last Sunday of March to 01:00 UTC
    on the last Sunday of October.
    """
    seconds = F.unix_seconds(_col(ts))
    year = utc_year(ts)
    summer_start = _last_sunday_utc_seconds(year, 3) + F.lit(3600)
    summer_end = _last_sunday_utc_seconds(year, 10) + F.lit(3600)
    offset = F.when((seconds >= summer_start) & (seconds < summer_end), F.lit(7200)).otherwise(F.lit(3600))
    return _year_of_epoch_seconds(seconds + offset)
