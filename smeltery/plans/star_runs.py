"""Per-delivery runs of all three layers, with time travel to the star schema as of any run.

Each completed run records the versions of the three gold tables. Versions are immutable, so a report can be
reproduced at any later time and never mixes tables from different runs.
"""

from contextlib import suppress
from dataclasses import astuple, dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from smeltery.errors import EmptyInputError, TableNotFoundError
from smeltery.functions.days import on_days, timestamp_ntz_literal
from smeltery.jobs.bronze import ingest_full_load, ingest_orders, stamp
from smeltery.jobs.gold import refresh_dimension, refresh_fact
from smeltery.jobs.silver import deduplicated_export, upsert_landed_orders
from smeltery.schemas import FULL_LOAD_SOURCES, LANDED_AT, ORDERS, PURCHASE_DATE, Source
from smeltery.session import run_concurrently
from smeltery.sources.deliveries import landed_after
from smeltery.sources.inline import create_empty_df, create_typed_df
from smeltery.sources.landing import Landing, filter_well_formed
from smeltery.star import (
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    DIMENSIONS,
    FACT_SALES,
    FACT_SCHEMA,
    join_star,
    with_purchase_date,
)
from smeltery.tables.lake import Lake

STAR_RUNS = "star_runs"

_GOLD_SCHEMAS = {FACT_SALES: FACT_SCHEMA} | {
    dim.name: dim.schema for dim in (DIM_CUSTOMERS, DIM_PRODUCTS)
}
_RUN_SCHEMA = (
    "as_of timestamp_ntz, fact_sales bigint, dim_customers bigint, dim_products bigint"
)


@dataclass(frozen=True)
class StarRun:
    """A completed run, with the version of each gold table, or ``None`` for a table not yet written."""

    as_of: datetime
    fact_sales: int | None
    dim_customers: int | None
    dim_products: int | None


@dataclass(frozen=True)
class _AsOfLanding:
    """A view of a landing zone that excludes records that landed after ``moment``."""

    landing: Landing
    moment: datetime

    def source(self, name: str) -> Source:
        return self.landing.source(name)

    def records(self, source: Source) -> DataFrame:
        return self.landing.records(source).filter(
            ~landed_after(self.moment).eqNullSafe(True)
        )


def run_delivery(lake: Lake, landing: Landing, as_of: datetime) -> StarRun:
    """Load the data landed by ``as_of`` through bronze and silver to gold, and record the run.

    Only purchase dates with new rows since the last run are reloaded. Gold starts once all silver loads have
    succeeded, and is left unchanged if no item matches an order. An interrupted run can be retried, and repeating
    the last completed run is a no-op. An earlier ``as_of`` is rejected, since its reports are already published.
    """
    last_run = find_run(lake)
    if last_run and as_of <= last_run.as_of:
        if as_of < last_run.as_of:
            raise ValueError(f"the lake has already been run as of {last_run.as_of}")
        return last_run

    landing_view = _AsOfLanding(landing, as_of)
    full_loads = [
        partial(_load_export, lake, landing_view, source)
        for source in FULL_LOAD_SOURCES
    ]
    run_concurrently(
        lake.spark,
        [
            partial(_load_orders, lake, landing_view, last_run and last_run.as_of),
            *full_loads,
        ],
    )
    with suppress(EmptyInputError, TableNotFoundError):
        refresh_fact(lake)
        run_concurrently(
            lake.spark, [partial(refresh_dimension, lake, dim) for dim in DIMENSIONS]
        )

    run = StarRun(
        as_of,
        *(
            max(lake.gold(name).log.versions()[-1:], default=None)
            for name in _GOLD_SCHEMAS
        ),
    )
    lake.state(STAR_RUNS).append(
        create_typed_df(lake.spark, [astuple(run)], _RUN_SCHEMA)
    )
    return run


def find_run(lake: Lake, as_of: datetime = datetime.max) -> StarRun | None:
    """Return the latest completed run at or before ``as_of``, or ``None`` if there is none."""
    runs = (
        lake.state(STAR_RUNS)
        .read_or_empty(_RUN_SCHEMA)
        .filter(col("as_of") <= timestamp_ntz_literal(as_of))
    )
    latest_row = runs.orderBy(desc("as_of")).first()
    return latest_row and StarRun(*latest_row)


def read_star_as_of(lake: Lake, as_of: datetime) -> DataFrame:
    """Read the fact table joined to both dimensions as of a given time. The result is empty before the first run."""
    run = find_run(lake, as_of) or StarRun(as_of, None, None, None)
    tables = (
        (
            create_empty_df(lake.spark, schema)
            if version is None
            else lake.gold(name).read(version)
        )
        for (name, schema), version in zip(_GOLD_SCHEMAS.items(), astuple(run)[1:])
    )
    return join_star(*tables)


def _load_orders(lake: Lake, landing: Landing, since: datetime | None) -> None:
    new_records = with_purchase_date(
        filter_well_formed(landing.records(ORDERS), ORDERS).filter(landed_after(since))
    )
    days = [
        day
        for (day,) in new_records.select(PURCHASE_DATE).dropna().distinct().collect()
    ]
    if ingest_orders(lake, landing, on_days(PURCHASE_DATE, days)).rows:
        upsert_landed_orders(lake, lake.bronze(ORDERS.name).read(partitions=days))


def _load_export(lake: Lake, landing: Landing, source: Source) -> None:
    ingest_full_load(lake, landing, source.name)
    bronze_df = lake.bronze(source.name).read_or_empty(
        stamp(create_empty_df(lake.spark, source.schema)).schema
    )
    with deduplicated_export(bronze_df, source.keys, [LANDED_AT]) as deduplicated_df:
        lake.silver(source.name).overwrite(deduplicated_df)
