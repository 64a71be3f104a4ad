"""Log of daily task attempts. Pipelines use it to determine which days are complete and which are ready to run."""

from collections.abc import Collection, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, size

from smeltery.errors import ConcurrentCommitError
from smeltery.schemas import TASK_ATTEMPTS_SCHEMA
from smeltery.sources.inline import create_typed_df
from smeltery.tables.lake import Lake

BRONZE_ORDERS = "bronze_orders"
SILVER_ORDERS = "silver_orders"
DIMENSIONS = "dimensions"

SUCCESS = "success"
FAILED = "failed"


def filter_successful_attempts(attempts: DataFrame, *tasks: str) -> DataFrame:
    """Return the successful attempts of the given tasks."""
    return attempts.filter(
        col("task_name").isin(*tasks) & (col("run_state") == SUCCESS)
    )


def get_completed_days(attempts: DataFrame, *tasks: str) -> list[date]:
    """Return the sorted days for which every given task succeeded at least once."""
    completed_days = (
        filter_successful_attempts(attempts, *tasks)
        .groupBy("logical_date")
        .agg(size(collect_set("task_name")).alias("tasks"))
        .filter(col("tasks") == len(tasks))
    )
    return sorted(row.logical_date for row in completed_days.collect())


class RunLog:
    """A lake's task attempt log. ``record`` uses this instance's creation time as each attempt's start time."""

    def __init__(self, lake: Lake):
        self._table = lake.state("task_attempts")
        self._started_at = datetime.now(timezone.utc).replace(tzinfo=None)

    def attempts(self) -> DataFrame:
        return self._table.read_or_empty(TASK_ATTEMPTS_SCHEMA)

    def record(
        self, tasks: Sequence[str], days: Collection[date], state: str = SUCCESS
    ) -> None:
        """Record an attempt with the given state for each task and day."""
        rows = [(task, day, self._started_at, state) for task in tasks for day in days]
        self.adopt(
            create_typed_df(self._table.spark, rows, TASK_ATTEMPTS_SCHEMA).coalesce(1)
        )

    def adopt(self, attempts: DataFrame) -> None:
        """Append attempts to the log, such as those imported from a scheduler."""
        attempts = attempts.select(*TASK_ATTEMPTS_SCHEMA.names)
        # The two daily pipelines may commit concurrently. On a conflict, retry once with the next table version.
        try:
            self._table.append(attempts)
        except ConcurrentCommitError:
            self._table.append(attempts)
