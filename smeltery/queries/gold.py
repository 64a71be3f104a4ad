"""The gold star schema, built from the archive by the modelling jobs."""

from contextlib import suppress
from datetime import date, datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from smeltery.audits import history
from smeltery.errors import EmptyInputError, TableNotFoundError
from smeltery.functions.days import month_start, timestamp_ntz_literal
from smeltery.functions.measures import total
from smeltery.functions.rows import first_reason
from smeltery.jobs.gold import (
    refresh_fact_incrementally,
    merge_facts_by_product,
    refresh_dimension,
    refresh_fact,
    remove_deleted_facts,
)
from smeltery.jobs.order_feed import apply_order_batches
from smeltery.jobs.silver import replace_with_cleansed, upsert_landed_orders
from smeltery.operators.diff import compare_by_key
from smeltery.plans.end_to_end import build_star
from smeltery.plans.gold import get_ready_days, refresh_star
from smeltery.plans.star_runs import read_star_as_of, run_delivery
from smeltery.queries.defaults import SECOND_LOAD_FROM
from smeltery.queries.landed_star import LandedStar
from smeltery.schemas import (
    FULL_LOAD_SOURCES,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    PURCHASE_DATE,
    Source,
)
from smeltery.session import run_concurrently
from smeltery.sources.archive import Archive
from smeltery.sources.deliveries import (
    deliveries,
    landed_before,
    landed_on_time,
    get_landing_times,
    get_latest_batch,
    get_earliest_batch,
)
from smeltery.sources.inline import create_typed_df
from smeltery.star import (
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    FACT_KEYS,
    FACT_SALES,
    FACT_SCHEMA,
    Dimension,
    get_latest_records,
    build_sales_facts,
)
from smeltery.tables.lake import Lake
from smeltery.tables.scratch import materialize


def gold_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the sales fact table for each item export, retaining every item ever sold with a matching order."""
    archive = Archive(spark, data_dir)
    lake = Lake.scratch(spark)
    upsert_landed_orders(lake, archive.rows(ORDERS))
    for export in deliveries(archive.rows(ORDER_ITEMS)):
        with suppress(EmptyInputError):
            replace_with_cleansed(lake, ORDER_ITEMS.name, export, ORDER_ITEMS.keys)
            refresh_fact(lake)
    return lake.gold(FACT_SALES).read_or_empty(FACT_SCHEMA)


def gold_fact_sales_product_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge facts from the earliest, then the latest export on order and product, quarantining ambiguous matches."""
    star = LandedStar(spark, data_dir)
    lake = Lake.scratch(spark)
    orders = materialize(star.orders("customer_id"), "orders")
    items = star.archive.rows(ORDER_ITEMS)
    for export in (get_earliest_batch(items), get_latest_batch(items)):
        facts = build_sales_facts(orders, get_latest_records(export, ORDER_ITEMS))
        merge_facts_by_product(lake, facts, quarantine_ambiguous=True)
    return lake.gold(FACT_SALES).read()


def gold_fact_incremental(
    spark: SparkSession, data_dir: str, cutoff: date = SECOND_LOAD_FROM
) -> DataFrame:
    """Incrementally load rows landed on or after ``cutoff`` and return each fact row with its change type."""
    archive = Archive(spark, data_dir)
    lake = Lake.scratch(spark)
    orders = archive.rows(ORDERS)
    items = archive.rows(ORDER_ITEMS)
    fact_table = lake.gold(FACT_SALES)
    refresh_fact_incrementally(
        lake, orders.filter(landed_before(cutoff)), items.filter(landed_before(cutoff))
    )
    initial_facts = fact_table.read()
    refresh_fact_incrementally(lake, orders, items)

    change_type = col("change_type")
    outcome = first_reason(
        inserted=change_type == "insert",
        updated=change_type == "update",
        unchanged=lit(True),
    )
    return compare_by_key(initial_facts, fact_table.read(), FACT_KEYS).select(
        "new.*", outcome.alias("change_type")
    )


def gold_fact_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from all item exports, then delete the items missing from the latest export."""
    archive = Archive(spark, data_dir)
    lake = Lake.scratch(spark)
    items = archive.rows(ORDER_ITEMS)
    refresh_fact_incrementally(lake, archive.rows(ORDERS), items)
    with suppress(EmptyInputError):
        replace_with_cleansed(
            lake, ORDER_ITEMS.name, get_latest_batch(items), ORDER_ITEMS.keys
        )
        remove_deleted_facts(lake)
    return lake.gold(FACT_SALES).read()


def order_feed_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the order feed with cancellations as deletes and return the remaining orders with fact row counts.

    On-time rows are applied first, then late rows, and then the on-time rows are replayed.
    """
    archive = Archive(spark, data_dir)
    lake = Lake.scratch(spark)
    feed = archive.rows(ORDERS)
    is_on_time = landed_on_time()
    batches = map(feed.where, (is_on_time, ~is_on_time, is_on_time))
    is_canceled = col("order_status") == "canceled"
    apply_order_batches(lake, batches, archive.rows(ORDER_ITEMS), is_delete=is_canceled)
    orders = (
        lake.silver(ORDERS.name)
        .read()
        .select("order_id", "customer_id", "order_status", PURCHASE_DATE)
    )
    fact_counts = (
        lake.gold(FACT_SALES)
        .read()
        .groupBy("order_id")
        .agg(count("*").alias("fact_rows"))
    )
    return orders.join(fact_counts, "order_id", "full_outer").fillna({"fact_rows": 0})


def star_reports_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by month, state and category from the star schema as of each item export."""
    archive = Archive(spark, data_dir)
    lake = Lake.scratch(spark)
    times = get_landing_times(archive.rows(ORDER_ITEMS))
    for as_of in times:
        run_delivery(lake, archive, as_of)
    empty_snapshot = read_star_as_of(lake, datetime.min).withColumn(
        "as_of", timestamp_ntz_literal(datetime.min)
    )
    snapshots = (
        read_star_as_of(lake, as_of).withColumn("as_of", timestamp_ntz_literal(as_of))
        for as_of in times
    )
    return (
        reduce(DataFrame.unionByName, snapshots, empty_snapshot)
        .groupBy(
            "as_of",
            month_start(PURCHASE_DATE).alias("purchase_month"),
            "state",
            "category",
        )
        .agg(
            count("*").alias("item_count"),
            total("product_value").alias("product_value"),
        )
    )


def gold_dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each export into the customer dimension, keeping the latest location of every customer seen."""
    return _replay_dimension_refreshes(spark, data_dir, DIM_CUSTOMERS)


def gold_dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each export into the product dimension, keeping the latest category of every product seen."""
    return _replay_dimension_refreshes(spark, data_dir, DIM_PRODUCTS)


def gold_star_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh gold for the latest date on which both upstream pipelines succeeded and return table row counts."""
    archive = Archive(spark, data_dir)
    lake = Lake.scratch(spark)
    attempts, report = archive.task_attempts(), []
    logical_date = max(get_ready_days(attempts), default=None)
    if logical_date is not None:
        _load_silver(lake, archive, before=logical_date + timedelta(days=2))
        with suppress(EmptyInputError):
            refreshed_tables = refresh_star(lake, logical_date, attempts)
            report = [
                (name, logical_date, lake.gold(name).snapshot().table_rows)
                for name in refreshed_tables
            ]
    return create_typed_df(
        spark, report, "table_name string, logical_date date, row_count bigint"
    )


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end on all orders and the latest exports and return row counts by layer and table.

    Counts are collected as the tables are written. If the run stops on an empty table, only the completed
    steps are reported.
    """
    results = {}
    with suppress(EmptyInputError, TableNotFoundError):
        build_star(Lake.scratch(spark), Archive(spark, data_dir), results=results)
    report = [
        (*step.split("/"), result.rows, result.quarantined_rows)
        for step, result in results.items()
    ]
    schema = (
        "layer string, table_name string, row_count bigint, quarantined_rows bigint"
    )
    return create_typed_df(spark, report, schema)


def category_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue recategorized between the first and latest versions of the product dimension."""
    star = LandedStar(spark, data_dir)
    dim_table = Lake.scratch(spark).gold(DIM_PRODUCTS.name)
    for export in deliveries(star.archive.rows(PRODUCTS)):
        dim_table.upsert(DIM_PRODUCTS.from_landed(export), PRODUCTS.keys)
    initial_products = dim_table.read_or_empty(DIM_PRODUCTS.schema, version=0)
    return history.category_restatement(
        star.facts(), initial_products, dim_table.read_or_empty(DIM_PRODUCTS.schema)
    )


def _replay_dimension_refreshes(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    source = dimension.source
    lake = Lake.scratch(spark)
    for export in deliveries(Archive(spark, data_dir).rows(source)):
        with suppress(EmptyInputError):
            replace_with_cleansed(lake, source.name, export, source.keys)
            refresh_dimension(lake, dimension)
    return lake.gold(dimension.name).read_or_empty(dimension.schema)


def _load_silver(lake: Lake, archive: Archive, before: date) -> None:
    """Load the four silver tables from the rows that landed before the given date."""
    is_before_cutoff = landed_before(before)

    def load_export(source: Source) -> None:
        export = get_latest_batch(archive.rows(source).filter(is_before_cutoff))
        lake.silver(source.name).overwrite(get_latest_records(export, source))

    load_orders = partial(
        upsert_landed_orders, lake, archive.rows(ORDERS).filter(is_before_cutoff)
    )
    run_concurrently(
        lake.spark,
        [load_orders, *(partial(load_export, source) for source in FULL_LOAD_SOURCES)],
    )
