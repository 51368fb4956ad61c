"""Date literals, filters, formatting and UTC truncation."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def date_literal(day: date | None) -> Column:
    """Return a date literal. Unlike ``lit``, this bypasses Java's legacy calendar, which fails on early years."""
    return F.lit(day and day.isoformat()).cast("date")


def snapshot_date_in(dates: Iterable[date]) -> Column:
    """Check whether ``snapshot_date`` is in ``dates``. Supports predicate pushdown."""
    return F.col("snapshot_date").isin(
        [date_literal(day) for day in sorted(set(dates))]
    )


def collect_snapshot_dates(df: DataFrame) -> list[date]:
    """Collect distinct ``snapshot_date`` values in ascending order. The result is small: at most one per day."""
    return sorted(day for (day,) in df.select("snapshot_date").distinct().collect())


def date_label(day: Column) -> Column:
    """Format a date for reports as year/month/day without leading zeros."""
    return F.date_format(day, "yyyy/M/d")


def utc_date(timestamp: Column) -> Column:
    """Return a timestamp's UTC date, regardless of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86400).cast("int"))


def utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the UTC hour, regardless of the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(timestamp) / 3600) * 3600)
