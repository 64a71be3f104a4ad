"""Silver tables built from the archive by the cleansing jobs and the orders pipeline."""

from contextlib import suppress
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from smeltery.audits.history import partition_changes
from smeltery.errors import EmptyInputError
from smeltery.functions.days import Day, days_between, on_days, parse_day
from smeltery.jobs.bronze import store_full_load, store_orders
from smeltery.jobs.exports import export_sorted_orders
from smeltery.jobs.silver import (
    DROPPED_ORDERS,
    cleanse_full_load,
    cleanse_orders,
    cleanse_orders_day,
    rebuild_orders,
    upsert_landed_orders,
)
from smeltery.plans.orders import catch_up_orders
from smeltery.plans.run_log import SILVER_ORDERS, RunLog, get_completed_days
from smeltery.queries.defaults import LAST_DAY, SECOND_LOAD_FROM
from smeltery.queries.landed_star import LandedStar
from smeltery.schemas import (
    CUSTOMERS,
    LANDED_AT,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    PURCHASE_DATE,
    START_DAY,
    Source,
)
from smeltery.sources.archive import Archive
from smeltery.sources.deliveries import deliveries, landed_before
from smeltery.star import with_purchase_date
from smeltery.tables.lake import Lake
from smeltery.tables.scratch import scratch_path


def silver_orders_daily(
    spark: SparkSession, data_dir: str, day: Day = START_DAY
) -> DataFrame:
    """Return silver orders for ``day`` after a next-day run and a rerun with all late-arriving rows."""
    raw_orders = Archive(spark, data_dir).rows(ORDERS)
    lake = Lake.scratch(spark)
    is_on_time = landed_before(parse_day(day) + timedelta(days=2))
    for batch in (raw_orders.filter(is_on_time), raw_orders.filter(~is_on_time)):
        store_orders(lake, batch, append=True)
        cleanse_orders_day(lake, day)
    return lake.silver(ORDERS.name).read_or_empty(with_purchase_date(raw_orders).schema)


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all full loads into silver and return one row per customer in the latest snapshot."""
    return _replay_full_loads(spark, data_dir, CUSTOMERS)


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all full loads into silver and return one row per product in the latest snapshot."""
    return _replay_full_loads(spark, data_dir, PRODUCTS)


def silver_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all full loads into silver and return one row per order item in the latest snapshot."""
    return _replay_full_loads(spark, data_dir, ORDER_ITEMS)


def silver_orders_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw order rows rejected by a silver rebuild, with the rejection reason."""
    lake = Lake.scratch(spark)
    rebuild_orders(lake, Archive(spark, data_dir).rows(ORDERS))
    return lake.quarantine(DROPPED_ORDERS).read()


def orders_catchup_resume(
    spark: SparkSession,
    data_dir: str,
    first_day: Day = START_DAY,
    last_day: Day = LAST_DAY,
) -> DataFrame:
    """Resume the pipeline from the archived run log and return silver orders once it has caught up.

    ``resumed`` flags the orders loaded by the catch-up run.
    """
    archive = Archive(spark, data_dir)
    lake = Lake.scratch(spark)
    raw_orders = with_purchase_date(archive.rows(ORDERS))
    attempts = archive.task_attempts()
    completed_days = set(get_completed_days(attempts, SILVER_ORDERS)) & set(
        days_between(first_day, last_day)
    )
    store_orders(lake, raw_orders.filter(on_days(PURCHASE_DATE, completed_days)))
    cleanse_orders(lake, completed_days)
    RunLog(lake).adopt(attempts)

    catchup_run = catch_up_orders(lake, archive, first_day, last_day)
    silver_df = lake.silver(ORDERS.name).read_or_empty(raw_orders.schema)
    is_resumed = on_days(PURCHASE_DATE, catchup_run.days).alias("resumed")
    return silver_df.select(
        "order_id", "customer_id", "order_status", LANDED_AT, PURCHASE_DATE, is_resumed
    )


def orders_partition_moves(
    spark: SparkSession, data_dir: str, cutoff: date = SECOND_LOAD_FROM
) -> DataFrame:
    """Count order moves between silver date partitions after merging rows landed on or after ``cutoff``."""
    raw_orders = Archive(spark, data_dir).rows(ORDERS)
    lake = Lake.scratch(spark)
    table = lake.silver(ORDERS.name)
    before_df = table.read(
        upsert_landed_orders(lake, raw_orders.filter(landed_before(cutoff))).version
    )
    after_df = table.read(
        upsert_landed_orders(lake, raw_orders.filter(~landed_before(cutoff))).version
    )
    return partition_changes(before_df, after_df)


def sorted_orders_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the current orders sorted by ID and read them back with their sort positions."""
    orders = LandedStar(spark, data_dir).orders("customer_id", "order_status")
    exported_df = export_sorted_orders(orders, scratch_path(spark, "export"))
    return exported_df.select(
        "order_id", "sort_position", "customer_id", "order_status", PURCHASE_DATE
    )


def _replay_full_loads(spark: SparkSession, data_dir: str, source: Source) -> DataFrame:
    lake = Lake.scratch(spark)
    for snapshot in deliveries(Archive(spark, data_dir).rows(source)):
        store_full_load(lake, source.name, snapshot)
        with suppress(EmptyInputError):
            cleanse_full_load(lake, source.name, source.keys)
    return lake.silver(source.name).read_or_empty(source.schema)
