"""Daily refresh of the full-load tables: customers, products and order items."""

import logging
from dataclasses import dataclass
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from smeltery.errors import EmptyInputError, SmelteryError
from smeltery.functions.days import Day, parse_day
from smeltery.jobs.bronze import ingest_full_load
from smeltery.jobs.result import SKIPPED
from smeltery.jobs.silver import cleanse_full_load
from smeltery.operators.dedup import has_non_null_keys
from smeltery.plans.run_log import DIMENSIONS, FAILED, SUCCESS, RunLog
from smeltery.schemas import FULL_LOAD_SOURCES, Source
from smeltery.session import run_concurrently
from smeltery.sources.landing import Landing
from smeltery.tables.lake import Lake

_logger = logging.getLogger(__name__)


@dataclass
class TableRefreshResult:
    """Row counts and status of one table's refresh. ``error`` explains why its silver table was not overwritten."""

    table_name: str
    bronze_rows: int = 0
    null_key_rows: int = 0
    duplicate_rows: int = 0
    silver_rows: int = 0
    error: str | None = None

    @property
    def succeeded(self) -> bool:
        return self.error is None


def refresh_dimensions(
    lake: Lake, landing: Landing, day: Day
) -> list[TableRefreshResult]:
    """Load the three tables concurrently, each into bronze and then silver.

    A failure in one table doesn't stop the others, but ``day`` is only recorded as successful if all succeed.
    """
    day, run_log = parse_day(day), RunLog(lake)
    jobs = [
        partial(_refresh_table, lake, landing, source) for source in FULL_LOAD_SOURCES
    ]
    results = run_concurrently(lake.spark, jobs)
    run_log.record(
        [DIMENSIONS],
        [day],
        SUCCESS if all(result.succeeded for result in results) else FAILED,
    )
    return results


def _refresh_table(lake: Lake, landing: Landing, source: Source) -> TableRefreshResult:
    result = TableRefreshResult(source.name)
    try:
        if ingest_full_load(lake, landing, source.name).outcome == SKIPPED:
            raise EmptyInputError(
                f"the newest export of {source.name} has no record that fits"
            )
        bronze_table = lake.bronze(source.name)
        bronze_df = bronze_table.read()
        result.bronze_rows = bronze_table.snapshot().table_rows
        result.null_key_rows = bronze_df.filter(
            ~has_non_null_keys(bronze_df, source.keys)
        ).count()
        result.silver_rows = cleanse_full_load(lake, source.name, source.keys).rows
        result.duplicate_rows = (
            result.bronze_rows - result.null_key_rows - result.silver_rows
        )
    except (SmelteryError, PySparkException, Py4JJavaError) as error:
        _logger.error("refreshing %s failed: %s", source.name, error)
        result.error = str(error)
    return result
