"""Audits of changes between table versions, which upserts and full loads would otherwise hide."""

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    when,
)

from smeltery.functions.days import month_start
from smeltery.functions.measures import total
from smeltery.operators.dedup import drop_null_keys, latest_per_key
from smeltery.operators.diff import compare_by_key
from smeltery.operators.periods import (
    as_of,
    build_snapshot_periods,
    build_validity_periods,
)
from smeltery.schemas import (
    INGESTED_AT,
    LANDED_AT,
    ORDERS,
    PRODUCTS,
    PURCHASE_DATE,
    STATUS_FEED,
)
from smeltery.sources.deliveries import get_landing_times
from smeltery.star import DIM_PRODUCTS, Dimension
from smeltery.tables.versioned import VersionedTable


def version_changes(
    table: VersionedTable,
    keys: Sequence[str],
    ignore_cols: Collection[str] = (LANDED_AT, INGESTED_AT),
) -> DataFrame:
    """Diff each ``version`` against the previous one, returning changes in the ``compare_by_key`` format.

    Expired versions and files shared by both versions are not read.
    """

    def diff_versions(old: int, new: int) -> DataFrame:
        diff = compare_by_key(*table.read_differing_files(old, new), keys, ignore_cols)
        return diff.filter(isnotnull("change_type")).withColumn(
            "version", lit(new).cast("bigint")
        )

    latest_version = table.snapshot().version
    diffs = [
        diff_versions(old, old + 1)
        for old in range(latest_version)
        if not table.log.is_expired(old)
    ]
    return reduce(
        DataFrame.unionByName, diffs or [diff_versions(latest_version, latest_version)]
    )


def partition_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare order counts per purchase date across two silver versions, including inserts and moves."""
    old_day = col("old_day")
    new_day = col("new_day")
    day = col(PURCHASE_DATE)
    transitions = (
        before.select(*ORDERS.keys, day.alias("old_day"))
        .join(
            after.select(*ORDERS.keys, day.alias("new_day")),
            list(ORDERS.keys),
            "full_outer",
        )
        .groupBy("old_day", "new_day")
        .agg(count("*").alias("orders"))
    )
    conditions = {
        "rows_before": old_day == day,
        "moved_out": (old_day == day) & (new_day != day),
        "moved_in": (new_day == day) & (old_day != day),
        "inserted_rows": old_day.isNull(),
        "rows_after": new_day == day,
    }
    order_count = col("orders")
    counts = [
        F.sum(when(cond, order_count).otherwise(0)).alias(name)
        for name, cond in conditions.items()
    ]
    affected_days = explode(array_distinct(array_compact(array(old_day, new_day))))
    return (
        transitions.withColumn(PURCHASE_DATE, affected_days)
        .groupBy(PURCHASE_DATE)
        .agg(*counts)
    )


def category_restatement(
    facts: DataFrame, old_products: DataFrame, new_products: DataFrame
) -> DataFrame:
    """Compute the historical revenue recategorized between two versions of the product dimension."""
    updated = compare_by_key(old_products, new_products, PRODUCTS.keys).filter(
        "change_type = 'update'"
    )
    return (
        updated.join(_sales_by(facts, "product_id"), "product_id", "left")
        .groupBy(
            col("old.category").alias("old_category"),
            col("new.category").alias("new_category"),
        )
        .agg(
            count("*").alias("product_count"),
            coalesce(F.sum("facts"), lit(0)).alias("fact_rows"),
            total("value").alias("product_value"),
        )
    )


def sales_by_historical_category(
    facts: DataFrame, landed_products: DataFrame
) -> DataFrame:
    """Aggregate monthly sales by each product's category as of the start of the purchase day.

    Unlike totals based on the overwritten dimension, these don't change when a product is recategorized.
    """
    snapshots = _dimension_snapshots(landed_products, DIM_PRODUCTS)
    periods = build_validity_periods(snapshots, PRODUCTS.keys, LANDED_AT)
    daily_sales = _sales_by(facts, "product_id", PURCHASE_DATE)
    return (
        as_of(
            daily_sales,
            periods,
            PRODUCTS.keys,
            col(PURCHASE_DATE).cast("timestamp_ntz"),
        )
        .groupBy(month_start(PURCHASE_DATE).alias("purchase_month"), "category")
        .agg(F.sum("facts").alias("item_count"), F.sum("value").alias("product_value"))
    )


def status_periods(feed: DataFrame) -> DataFrame:
    """Build contiguous validity periods for each client's status. The current one has a null ``valid_to``."""
    batches = latest_per_key(feed, [*STATUS_FEED.keys, LANDED_AT], [], ["status"])
    return build_validity_periods(batches, STATUS_FEED.keys, LANDED_AT)


def dimension_history(landed: DataFrame, dimension: Dimension) -> DataFrame:
    """Build an SCD Type 2 dimension, with one row per key and period, from all exports of its source.

    A period ends at the first export in which the key has different values or is missing. As in silver,
    exports with no non-null keys are skipped.
    """
    keys = dimension.source.keys
    export_times = get_landing_times(drop_null_keys(landed, keys))
    return build_snapshot_periods(
        _dimension_snapshots(landed, dimension), keys, LANDED_AT, export_times
    )


def _dimension_snapshots(landed: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one dimension row per key and export, with business column names."""
    deduped = latest_per_key(
        landed, [*dimension.source.keys, LANDED_AT], [], list(dimension.business_names)
    )
    return deduped.withColumnsRenamed(dict(dimension.business_names))


def _sales_by(facts: DataFrame, *group_cols: str) -> DataFrame:
    return facts.groupBy(*group_cols).agg(
        count("*").alias("facts"), total("product_value").alias("value")
    )
