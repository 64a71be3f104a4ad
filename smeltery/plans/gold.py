"""Refresh of the gold star schema, gated on both upstream pipelines."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from smeltery import star
from smeltery.errors import UpstreamNotReadyError
from smeltery.functions.days import Day, parse_day
from smeltery.jobs.gold import refresh_dimension, refresh_fact
from smeltery.jobs.result import JobResult
from smeltery.plans.run_log import DIMENSIONS, SILVER_ORDERS, RunLog, get_completed_days
from smeltery.session import run_concurrently
from smeltery.tables.lake import Lake


def get_ready_days(attempts: DataFrame) -> list[date]:
    """Return the sorted days for which both the orders and dimensions pipelines succeeded."""
    return get_completed_days(attempts, SILVER_ORDERS, DIMENSIONS)


def refresh_star(
    lake: Lake, day: Day, attempts: DataFrame | None = None
) -> dict[str, JobResult]:
    """Upsert the fact table and then both dimensions, and return the result for each table.

    Raises ``UpstreamNotReadyError`` unless ``attempts``, which defaults to the lake's run log, shows the day
    as ready. Raises ``EmptyInputError`` before writing anything if there are no fact rows.
    """
    day = parse_day(day)
    if day not in get_ready_days(
        RunLog(lake).attempts() if attempts is None else attempts
    ):
        raise UpstreamNotReadyError(
            f"the orders and dimensions flows have not both succeeded for {day}"
        )

    fact_result = refresh_fact(lake)
    jobs = {
        dimension.name: partial(refresh_dimension, lake, dimension)
        for dimension in star.DIMENSIONS
    }
    return {star.FACT_SALES: fact_result} | dict(
        zip(jobs, run_concurrently(lake.spark, list(jobs.values())))
    )
