"""Silver to gold: the sales fact table and its dimensions.

Refreshes are upsert-only. New values overwrite old ones (SCD type 1), and rows deleted from the
source are retained unless ``remove_deleted_facts`` is run.
"""

from contextlib import AbstractContextManager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from smeltery.jobs.result import SKIPPED, JobResult
from smeltery.operators.joins import has_hot_key, lookup_join
from smeltery.schemas import LANDED_AT, ORDER_ITEMS, ORDERS
from smeltery.sources.deliveries import landed_after
from smeltery.star import (
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    FACT_KEYS,
    FACT_SALES,
    FACT_SCHEMA,
    Dimension,
    get_latest_records,
    build_facts_from_landed,
    join_star,
    build_sales_facts,
)
from smeltery.tables.lake import Lake
from smeltery.tables.scratch import pinned, pinned_keys

DELETED_ITEMS = "deleted_items"

# Skew threshold: the maximum number of item and fact rows of one order to process in a single task.
HUGE_ORDER_ROWS = 1 << 14


def refresh_fact(lake: Lake) -> JobResult:
    """Upsert facts for all silver orders and items. Raises ``EmptyInputError`` if there are none."""
    return upsert_facts(
        lake, lake.silver(ORDERS.name).read(), lake.silver(ORDER_ITEMS.name).read()
    )


def upsert_facts(lake: Lake, orders: DataFrame, items: DataFrame) -> JobResult:
    """Upsert facts like ``refresh_fact``, using cleansed orders and items supplied by the caller.

    Only new and changed facts are written, so unchanged date partitions are not rewritten.
    """
    fact_table = lake.gold(FACT_SALES)
    spread = not fact_table.exists() or has_skewed_order(lake, items)
    facts = build_sales_facts(orders, items, spread)
    commit = fact_table.upsert_changes(
        facts, FACT_KEYS, spread=spread, allow_empty=False
    )
    return JobResult.of(commit)


def remove_deleted_facts(lake: Lake) -> JobResult:
    """Delete facts for items that are no longer in silver, so they stop counting as revenue.

    Their keys are stored as tombstones with the silver export's time, so only a newer export restores them.
    """
    fact_table = lake.gold(FACT_SALES)
    items = lake.silver(ORDER_ITEMS.name).read()
    deleted_keys = (
        fact_table.read().select(*FACT_KEYS).join(items, list(FACT_KEYS), "left_anti")
    )
    with pinned(deleted_keys, "keys") as (deleted_keys, _):
        lake.state(DELETED_ITEMS).append(
            deleted_keys.withColumn("deleted_at", items.agg(F.max(LANDED_AT)).scalar())
        )
        return JobResult.of(fact_table.delete(deleted_keys))


def exclude_deleted_items(lake: Lake, landed_items: DataFrame) -> DataFrame:
    """Filter out item rows that have a tombstone at or after their landing time."""
    tombstones = lake.state(DELETED_ITEMS)
    if not tombstones.exists():
        return landed_items
    deletion_times = (
        tombstones.read()
        .groupBy(*FACT_KEYS)
        .agg(F.max("deleted_at").alias("deleted_at"))
    )
    is_active = isnull("deleted_at") | (col(LANDED_AT) > col("deleted_at"))
    return (
        lookup_join(landed_items, deletion_times, FACT_KEYS)
        .filter(is_active)
        .drop("deleted_at")
    )


def refresh_dimension(lake: Lake, dimension: Dimension) -> JobResult:
    """Upsert a dimension's new and changed rows from the latest version of its silver table."""
    dimension_df = dimension.project(lake.silver(dimension.source.name).read())
    return JobResult.of(
        lake.gold(dimension.name).upsert_changes(dimension_df, dimension.source.keys)
    )


def read_star(lake: Lake) -> DataFrame:
    """Read the fact table joined to both dimensions. The result is empty before the first refresh."""
    customers, products = (
        lake.gold(dimension.name).read_or_empty(dimension.schema)
        for dimension in (DIM_CUSTOMERS, DIM_PRODUCTS)
    )
    return join_star(
        lake.gold(FACT_SALES).read_or_empty(FACT_SCHEMA), customers, products
    )


def merge_facts_by_product(
    lake: Lake, facts: DataFrame, quarantine_ambiguous: bool = False
) -> JobResult:
    """Merge into a fact table without item IDs, using order and product as the merge key.

    Multiple units of a product share that key, so matches can be ambiguous. The merge then fails,
    unless ``quarantine_ambiguous`` is set to quarantine those rows.
    """
    commit = lake.gold(FACT_SALES).merge(
        facts.drop("order_item_id"),
        ["order_id", "product_id"],
        quarantine=lake.quarantine(FACT_SALES) if quarantine_ambiguous else None,
    )
    return JobResult.of(commit)


def refresh_fact_incrementally(
    lake: Lake, landed_orders: DataFrame, landed_items: DataFrame
) -> JobResult:
    """Update the fact table from rows landed since the last run, with the same result as a full rebuild.

    Only affected orders are recomputed, from their full landed history. A late-arriving order therefore
    picks up its earlier items, and a corrected order updates all of them. The fact table stores a
    landing-time watermark for each input.
    """
    fact_table = lake.gold(FACT_SALES)
    landed_items = exclude_deleted_items(lake, landed_items)
    inputs = {
        "orders_landed_through": landed_orders,
        "items_landed_through": landed_items,
    }
    increments = {
        name: df.filter(landed_after(fact_table.progress(name)))
        for name, df in inputs.items()
    }
    watermarks = {
        name: df.agg(F.max(LANDED_AT)).first()[0] for name, df in increments.items()
    }
    progress = {
        name: str(watermark)
        for name, watermark in watermarks.items()
        if watermark is not None
    }

    if not fact_table.exists():
        return JobResult.of(
            fact_table.overwrite(
                build_facts_from_landed(landed_orders, landed_items), progress=progress
            )
        )
    if not progress:
        return JobResult(SKIPPED)
    with affected_order_ids(*increments.values()) as ids:
        facts = build_facts_from_landed(
            filter_by_order_ids(landed_orders, ids),
            filter_by_order_ids(landed_items, ids),
        )
        return JobResult.of(
            fact_table.upsert_changes(facts, FACT_KEYS, within=ids, progress=progress)
        )


def affected_order_ids(*increments: DataFrame) -> AbstractContextManager[DataFrame]:
    """Materialize the distinct order IDs of new orders and items, for use with ``filter_by_order_ids``."""
    return pinned_keys(
        reduce(DataFrame.union, (df.select("order_id") for df in increments))
    )


def filter_by_order_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``order_id`` is in ``ids``."""
    return lookup_join(rows, ids, "order_id", "left_semi")


def has_skewed_order(lake: Lake, items: DataFrame) -> bool:
    """Check whether any order has too many items and existing facts to process in a single task."""
    existing_df = lake.gold(FACT_SALES).read_or_empty("order_id string")
    return has_hot_key(
        items.select("order_id").union(existing_df), ["order_id"], HUGE_ORDER_ROWS
    )


def recompute_facts(
    lake: Lake, orders: DataFrame, landed_items: DataFrame, ids: DataFrame, spread: bool
) -> DataFrame:
    """Recompute facts for the given order IDs from their current orders and all landed items.

    Without ``spread``, the filter, deduplication, join and merge all reuse one shuffle on ``order_id``.
    """
    items = exclude_deleted_items(
        lake, lookup_join(landed_items, ids, "order_id", "left_semi", spread)
    )
    items = get_latest_records(
        items if spread else items.repartition("order_id"), ORDER_ITEMS
    )
    return build_sales_facts(orders, items, spread)
