"""Time columns derived from epoch seconds by integer arithmetic.

Dates and week numbers never pass through the session time zone, so results are
the same on every cluster.  Timestamps are Spark TIMESTAMP values (instants).
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def year_start_epoch(year: int) -> int:
    """Epoch seconds of 1 January of ``year``, 00:00 UTC."""
    return calendar.timegm(dt.date(year, 1, 1).timetuple())


def year_start_day(year: int) -> int:
    """Days from 1970-01-01 to 1 January of ``year``."""
    return (dt.date(year, 1, 1) - dt.date(1970, 1, 1)).days


def to_time(epoch: Column) -> Column:
    """Epoch seconds as a timestamp."""
    return F.timestamp_seconds(epoch)


def to_epoch(ts: Column) -> Column:
    """Timestamp as epoch seconds."""
    return F.unix_seconds(ts)


def epoch_day(epoch: Column) -> Column:
    """Whole UTC days since 1970-01-01 (floor, so negative epochs work)."""
    return F.floor(epoch / F.lit(SECONDS_PER_DAY))


def utc_date(epoch: Column) -> Column:
    """The UTC calendar date of an epoch second."""
    return F.date_from_unix_date(epoch_day(epoch).cast("int"))


def utc_month(epoch: Column) -> Column:
    """First day of the UTC calendar month of an epoch second."""
    return F.trunc(utc_date(epoch), "month")


def parse_utc_text(text: Column) -> Column:
    """Epoch seconds from epoch digits or 'YYYY-MM-DD HH:MM:SS' read as UTC; else null."""
    t = F.trim(text)
    as_digits = F.when(t.rlike(r"^-?[0-9]{1,18}$"), t.cast("bigint"))
    as_stamp = F.when(
        t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"),
        F.unix_seconds(
            F.try_to_timestamp(F.concat(t, F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ssXXX"))
        ),
    )
    return F.coalesce(as_digits, as_stamp)


def week_index(epoch: Column, start_year: int, mode: str = "ceil") -> Column:
    """Week number of an epoch second counted from 1 January of ``start_year``.

    ``ceil`` (the production rule) puts 1 January alone in week 0 and the next
    seven days in week 1; ``floor`` groups days 0-6 as week 0.
    """
    days = epoch_day(epoch) - F.lit(year_start_day(start_year))
    if mode == "ceil":
        return F.ceil(days / F.lit(7)).cast("bigint")
    if mode == "floor":
        return F.floor(days / F.lit(7)).cast("bigint")
    raise ValueError(f"unknown week mode {mode!r}")


def day_index(epoch: Column, origin_day: int | Column) -> Column:
    """Whole UTC days since a reference day (days since 1970-01-01, or a column)."""
    origin = origin_day if isinstance(origin_day, Column) else F.lit(origin_day)
    return (epoch_day(epoch) - origin).cast("bigint")


def week_label(week: Column, start_year: int) -> Column:
    """Label date of a week: 1 January of start_year plus (week - 1) * 7 days."""
    return F.date_add(F.lit(dt.date(start_year, 1, 1)), ((week - 1) * 7).cast("int"))


def days_since_first(df, col: str = "created_utc", out: str = "day"):
    """Whole 24-hour spans since the earliest timestamp of the table.

    The earliest timestamp is one scalar aggregate, computed first and then
    used as a literal.
    """
    first = df.agg(F.min(col).alias("m")).collect()[0]["m"]
    if first is None:
        return df.withColumn(out, F.lit(None).cast("bigint"))
    return df.withColumn(out, F.floor((F.col(col) - F.lit(int(first))) / F.lit(SECONDS_PER_DAY)).cast("bigint"))
