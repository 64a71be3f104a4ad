"""Daily orders pipeline, which loads any number of days into bronze and then silver.

A date range of any length takes one scan of the landed files and one merge. A day is marked
complete only after its silver commit, and reloading it never creates duplicates.
"""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col

from smeltery.functions.days import Day, days_between, on_days, parse_day
from smeltery.jobs.bronze import ingest_orders
from smeltery.jobs.result import SKIPPED, JobResult
from smeltery.jobs.silver import cleanse_orders
from smeltery.plans.run_log import (
    BRONZE_ORDERS,
    SILVER_ORDERS,
    RunLog,
    get_completed_days,
)
from smeltery.schemas import ORDERS, PURCHASE_DATE, START_DAY
from smeltery.sources.landing import Landing
from smeltery.tables.lake import Lake
from smeltery.tables.maintenance import count_files_per_partition


@dataclass(frozen=True)
class OrdersRun:
    """The days loaded by a run and the results of its bronze and silver jobs."""

    days: list[date]
    bronze: JobResult
    silver: JobResult


class DayRange:
    """An inclusive range of purchase dates. Without ``last_day``, it ends on the latest day with orders."""

    def __init__(self, first_day: Day, last_day: Day | None):
        self.first = parse_day(first_day)
        self.last = None if last_day is None else days_between(first_day, last_day)[-1]

    def condition(self) -> Column:
        purchase_date = col(PURCHASE_DATE)
        return (
            purchase_date.between(self.first, self.last)
            if self.last
            else purchase_date >= self.first
        )

    def days(self, lake: Lake) -> list[date]:
        """Return the days in the range. Call this after bronze is loaded.

        In an open-ended range, a future-dated order adds its own day, but not the days leading up to it.
        """
        if self.last:
            return days_between(self.first, self.last)
        bronze = lake.bronze(ORDERS.name)
        partition_days = (
            map(parse_day, count_files_per_partition(bronze.snapshot()))
            if bronze.exists()
            else ()
        )
        order_days = {day for day in partition_days if day >= self.first}
        last_day = max((day for day in order_days if day <= date.today()), default=None)
        return sorted(
            order_days.union(days_between(self.first, last_day) if last_day else ())
        )


def backfill_orders(
    lake: Lake,
    landing: Landing,
    first_day: Day = START_DAY,
    last_day: Day | None = None,
) -> OrdersRun:
    """Load every day in a range, producing the same result as daily runs in date order."""
    day_range = DayRange(first_day, last_day)
    run_log = RunLog(lake)
    bronze_result = ingest_orders(lake, landing, day_range.condition())
    days = day_range.days(lake)
    return OrdersRun(days, bronze_result, complete_days(lake, run_log, days))


def catch_up_orders(
    lake: Lake, landing: Landing, first_day: Day, last_day: Day
) -> OrdersRun:
    """Load only the days in a range that are not marked complete in the run log."""
    run_log = RunLog(lake)
    days = sorted(
        set(days_between(first_day, last_day))
        - set(get_completed_days(run_log.attempts(), SILVER_ORDERS))
    )
    if not days:
        return OrdersRun([], JobResult(SKIPPED), JobResult(SKIPPED))
    bronze_result = ingest_orders(lake, landing, on_days(PURCHASE_DATE, days))
    return OrdersRun(days, bronze_result, complete_days(lake, run_log, days))


def complete_days(lake: Lake, run_log: RunLog, days: Collection[date]) -> JobResult:
    """Merge the given days from bronze into silver, then mark all but future days as complete."""
    result = cleanse_orders(lake, days)
    run_log.record(
        [BRONZE_ORDERS, SILVER_ORDERS], [day for day in days if day <= date.today()]
    )
    return result
