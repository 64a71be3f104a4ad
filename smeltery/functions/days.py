"""Date and ``timestamp_ntz`` helpers, all independent of the session time zone."""

import re
from collections.abc import Collection
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    hour,
    lit,
    make_dt_interval,
    to_date,
    trunc,
)

Day = date | str


def parse_day(day: Day) -> date:
    """Return a date from a ``date`` or a valid ``yyyy-MM-dd`` string. Raise ``ValueError`` otherwise."""
    if isinstance(day, date) and not isinstance(day, datetime):
        return day
    if not isinstance(day, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", day):
        raise ValueError(f"expected a day written yyyy-MM-dd, got {day!r}")
    try:
        return date.fromisoformat(day)
    except ValueError as error:
        raise ValueError(f"{day!r} is not a calendar day") from error


def days_between(first_day: Day, last_day: Day) -> list[date]:
    """List all dates from ``first_day`` to ``last_day``, inclusive."""
    first = parse_day(first_day)
    last = parse_day(last_day)
    if last < first:
        raise ValueError(f"the last day {last} is before the first day {first}")
    return [first + timedelta(offset) for offset in range((last - first).days + 1)]


def calendar(
    spark: SparkSession, first_day: Day, last_day: Day, col_name: str
) -> DataFrame:
    """Build a date spine in column ``col_name``, with one row per day of the inclusive range."""
    days = days_between(first_day, last_day)
    offsets = spark.range(len(days), numPartitions=1)
    return offsets.select(date_add(lit(days[0]), col("id").cast("int")).alias(col_name))


def on_days(col_name: str, days: Collection[date]) -> Column:
    """Build a predicate matching rows where the date column ``col_name`` is in ``days``."""
    if not days:
        return lit(False)
    first, last = min(days), max(days)
    if len(set(days)) == (last - first).days + 1:
        return col(col_name).between(first, last)
    return col(col_name).isin(*days)


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour.

    Avoids ``date_trunc``, which converts through the session time zone and shifts times in a DST gap.
    """
    return to_date(timestamp).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def timestamp_ntz_literal(timestamp: date | datetime | str) -> Column:
    """Create a ``timestamp_ntz`` literal. Dates are interpreted as midnight."""
    return lit(str(timestamp)).cast("timestamp_ntz")
