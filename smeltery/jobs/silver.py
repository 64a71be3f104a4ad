"""Bronze to silver: drop rows with null keys and deduplicate by key."""

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from smeltery.errors import SchemaMismatchError
from smeltery.functions.days import Day, parse_day
from smeltery.functions.rows import first_reason, quoted
from smeltery.jobs.bronze import stamp
from smeltery.jobs.result import SKIPPED, JobResult
from smeltery.operators.dedup import drop_null_keys, latest_per_key
from smeltery.operators.joins import fits_broadcast, lookup_join
from smeltery.schemas import LANDED_AT, ORDERS, PURCHASE_DATE, PURCHASE_TIME, START_DAY
from smeltery.star import current_orders, is_valid_order
from smeltery.tables.lake import Lake
from smeltery.tables.scratch import pinned
from smeltery.tables.versioned import Progress

DROPPED_ORDERS = "dropped_orders"


def cleanse_orders_day(lake: Lake, day: Day = START_DAY) -> JobResult:
    """Upsert one purchase date partition of bronze orders into silver. An empty partition changes no rows."""
    return cleanse_orders(lake, [parse_day(day)])


def cleanse_orders(lake: Lake, days: Collection[date]) -> JobResult:
    """Upsert multiple bronze partitions in one merge, equivalent to merging each in date order.

    An order that appears in several partitions takes its latest row from the latest purchase date.
    """
    bronze = lake.bronze(ORDERS.name)
    if not bronze.exists():
        return JobResult(SKIPPED)
    valid_df = bronze.read(partitions=days).filter(is_valid_order())
    orders = latest_per_key(valid_df, ORDERS.keys, [PURCHASE_DATE, LANDED_AT])
    return JobResult.of(lake.silver(ORDERS.name).upsert(orders, ORDERS.keys))


def upsert_landed_orders(
    lake: Lake, landed: DataFrame, progress: Progress | None = None
) -> JobResult:
    """Upsert orders for any dates. Rows may arrive out of order: an older row never overwrites a newer one."""
    table = lake.silver(ORDERS.name)
    orders = stamp(current_orders(landed))
    return JobResult.of(
        table.upsert(orders, ORDERS.keys, recency=[LANDED_AT], progress=progress)
    )


def rebuild_orders(lake: Lake, landed: DataFrame) -> JobResult:
    """Rebuild silver orders from all landed rows and quarantine every dropped row.

    ``dropped_orders`` records the reason: ``no_purchase_time``, ``null_key``, ``repeat`` (an exact duplicate
    of the retained row) or ``superseded``. Every input row ends up in exactly one of the two tables.
    """
    row_struct = struct(*landed.columns)
    reason = first_reason(
        no_purchase_time=isnull(PURCHASE_TIME),
        null_key=~is_valid_order(),
        repeat=row_struct == col("_kept"),
        superseded=lit(True),
    )
    # Row IDs distinguish duplicates without sorting an order's rows in a single task.
    # They are nondeterministic, so materialize them before reuse.
    with pinned(
        landed.withColumn("_serial", monotonically_increasing_id()), "orders"
    ) as (indexed_df, _):
        with pinned(current_orders(indexed_df), "kept") as (latest_df, _):
            lookup_df = latest_df.select(
                "order_id",
                row_struct.alias("_kept"),
                col("_serial").alias("_kept_serial"),
            )
            dropped_df = (
                lookup_join(indexed_df, lookup_df, "order_id")
                .filter(~col("_serial").eqNullSafe(col("_kept_serial")))
                .select(*landed.columns, reason.alias("reason"))
            )
            quarantine_commit = lake.quarantine(DROPPED_ORDERS).overwrite(dropped_df)
            silver_commit = lake.silver(ORDERS.name).overwrite(
                stamp(latest_df.drop("_serial"))
            )
    return replace(
        JobResult.of(silver_commit), quarantined_rows=quarantine_commit.source_rows
    )


def cleanse_full_load(lake: Lake, table_name: str, keys: Sequence[str]) -> JobResult:
    """Deduplicate a bronze table by key and overwrite the silver table of the same name.

    Raises ``EmptyInputError`` and leaves silver unchanged if no row has a fully non-null key.
    """
    if not keys or isinstance(keys, str):
        raise ValueError(f"expected a list of key columns, got {keys!r}")
    bronze_df = lake.bronze(table_name).read()
    with deduplicated_export(
        bronze_df, keys, _get_recency_columns(table_name, bronze_df, keys)
    ) as cleansed_df:
        return JobResult.of(
            lake.silver(table_name).overwrite(cleansed_df, allow_empty=False)
        )


def replace_with_cleansed(
    lake: Lake, table_name: str, rows: DataFrame, keys: Sequence[str]
) -> JobResult:
    """Overwrite a silver table like ``cleanse_full_load``, using a full export supplied by the caller."""
    cleansed_df = latest_per_key(
        rows, keys, _get_recency_columns(table_name, rows, keys)
    )
    return JobResult.of(
        lake.silver(table_name).overwrite(cleansed_df, allow_empty=False)
    )


@contextmanager
def deduplicated_export(
    rows: DataFrame, keys: Sequence[str], recency: Sequence[str]
) -> Iterator[DataFrame]:
    """Deduplicate like ``latest_per_key``, optimized for stored rows with few duplicate keys.

    The input is scanned multiple times. A unique key hash implies a unique key, so those rows skip the
    shuffle and only the rest are compared by their actual keys. Falls back to deduplicating all rows
    if there are too many duplicate hashes to broadcast.
    """
    hashed_df = drop_null_keys(rows, keys).withColumn(
        "_key_hash", xxhash64(*quoted(keys))
    )
    duplicate_hashes = (
        hashed_df.groupBy("_key_hash")
        .count()
        .filter(col("count") > 1)
        .select("_key_hash")
    )
    with pinned(duplicate_hashes, "hashes") as (duplicate_hashes, _):
        if fits_broadcast(duplicate_hashes):
            unique_df, candidates_df = (
                hashed_df.join(broadcast(duplicate_hashes), "_key_hash", how).select(
                    quoted(rows.columns)
                )
                for how in ("left_anti", "left_semi")
            )
            yield unique_df.union(latest_per_key(candidates_df, keys, recency))
        else:
            yield latest_per_key(rows, keys, recency)


def _get_recency_columns(
    table_name: str, rows: DataFrame, keys: Sequence[str]
) -> list[str]:
    """Return the columns that order rows by recency. Raises ``SchemaMismatchError`` on missing key columns."""
    missing_keys = [key for key in keys if key not in rows.columns]
    if missing_keys:
        raise SchemaMismatchError(
            f"{table_name} lacks the key columns: {', '.join(missing_keys)}"
        )
    return [LANDED_AT] if LANDED_AT in rows.columns else []
