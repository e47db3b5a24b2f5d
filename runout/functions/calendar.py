"""Calendar parts of a date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .expr import col


def day(d: str | Column) -> Column:
    return F.dayofmonth(col(d))


def weekday(d: str | Column) -> Column:
    """Monday = 0 .. Sunday = 6."""
    return F.weekday(col(d))


def week_of_month(d: str | Column) -> Column:
    """floor(4 * day / (days in month + 1)), a bucket 0..3.

    For 31-day months the buckets end on days 7, 15, 23 and 31; for 28-day
    months on days 7, 14, 21 and 28.
    """
    d = col(d)
    return F.floor(F.dayofmonth(d) * 4 / (F.dayofmonth(F.last_day(d)) + 1)).cast("int")


def calendar_parts(df, date_col: str = "date", prefix: str = ""):
    """Add day, month, weekday and week-of-month columns for ``date_col``."""
    d = F.col(date_col)
    return df.select(
        "*",
        F.dayofmonth(d).alias(f"{prefix}day"),
        F.month(d).alias(f"{prefix}month"),
        weekday(d).alias(f"{prefix}weekday"),
        week_of_month(d).alias(f"{prefix}week_of_month"),
    )
