"""Streaming counts in the gold layer. Counts stay exact with late and out-of-order data."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, lit
from pyspark.sql.streaming import StreamingQuery

from smeltery.functions.days import hour_start
from smeltery.schemas import ORDERS, PURCHASE_TIME, STATUS_FEED
from smeltery.session import setting
from smeltery.sources.landing import filter_well_formed
from smeltery.star import get_latest_records, is_valid_order
from smeltery.streaming.micro_batches import MicroBatch, start_stream
from smeltery.tables.lake import Lake
from smeltery.tables.latest_rows import LatestRows
from smeltery.tables.scratch import pinned, pinned_keys
from smeltery.tables.versioned import VersionedTable

HOURLY_ORDERS = "hourly_orders"
HOURLY_ORDERS_SCHEMA = "hour_start timestamp_ntz, order_count bigint"

STATUS_COUNTS = "status_counts"
STATUS_COUNTS_SCHEMA = "status string, client_count bigint"

_COUNTED_VERSION_KEY = "client_states_version"

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_hourly_orders(
    lake: Lake, orders: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Count distinct orders per purchase hour. A corrected order counts in every hour it has appeared in.

    Duplicates can arrive weeks later, so there is no watermark and the state holds one entry per order and
    hour. The state is evenly distributed even with a hot hour, and stored on disk because it is unbounded.
    """
    # Unlike ``dropDuplicates``, an aggregation combines the duplicates of a hot order before the shuffle.
    # In a stream, ``current_timestamp`` is the batch timestamp, so an entry is new if its min and max match.
    deduplicated_df = (
        filter_well_formed(orders, ORDERS)
        .filter(is_valid_order())
        .withColumn("batch_time", current_timestamp())
        .groupBy(hour_start(PURCHASE_TIME).alias("hour_start"), "order_id")
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
    )
    counts_table = lake.gold(HOURLY_ORDERS)

    def write_batch(batch: MicroBatch) -> None:
        new_counts_df = (
            batch.rows.filter("is_new")
            .groupBy("hour_start")
            .agg(count("*").alias("order_count"))
        )
        # Materialize even a replayed batch, because evaluating it is what updates the state store.
        with pinned(new_counts_df, "hours") as (new_counts_df, _):
            if batch.is_new_to(counts_table):
                previous_dfs = [counts_table.read()] if batch.number else []
                counts_table.overwrite(
                    _sum_counts(new_counts_df, *previous_dfs), progress=batch.progress
                )

    with setting(orders.sparkSession, _STATE_STORE, _ROCKSDB):
        return start_stream(
            lake,
            HOURLY_ORDERS,
            deduplicated_df,
            write_batch,
            interval,
            output_mode="update",
        )


def stream_status_counts(
    lake: Lake, feed: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Count clients by current status. A status change decrements the count of the previous status."""
    client_state = LatestRows(lake.state("client_states"), STATUS_FEED)

    def write_batch(batch: MicroBatch) -> None:
        if batch.is_new_to(client_state.table):
            client_state.add(batch.rows, batch.progress)
        _apply_status_count_deltas(lake.gold(STATUS_COUNTS), client_state)
        client_state.tidy()

    return start_stream(
        lake,
        STATUS_COUNTS,
        filter_well_formed(feed, STATUS_FEED),
        write_batch,
        interval,
    )


def _apply_status_count_deltas(
    counts_table: VersionedTable, client_state: LatestRows
) -> None:
    """Incrementally update the counts for clients in files added since the last counted version."""
    counted_version = counts_table.progress(_COUNTED_VERSION_KEY)
    latest_version = client_state.table.snapshot().version
    if counted_version == latest_version:
        return
    _, added_df = client_state.table.read_differing_files(
        counted_version, latest_version
    )
    with pinned_keys(added_df.select(*STATUS_FEED.keys)) as client_ids_df:
        before_df = (
            added_df.limit(0)
            if counted_version is None
            else client_state.of(client_ids_df, counted_version)
        )
        after_df = get_latest_records(before_df.union(added_df), STATUS_FEED)
        delta_dfs = [
            before_df.select("status", lit(-1)),
            after_df.select("status", lit(1)),
        ]
        updated_df = _sum_counts(
            counts_table.read_or_empty(STATUS_COUNTS_SCHEMA), *delta_dfs
        )
        counts_table.overwrite(
            updated_df, progress={_COUNTED_VERSION_KEY: latest_version}
        )


def _sum_counts(*count_dfs: DataFrame) -> DataFrame:
    """Sum (group, count) DataFrames by group, keeping positive totals. Column names come from the first."""
    group_col, count_col = count_dfs[0].columns
    totals_df = (
        reduce(DataFrame.union, count_dfs)
        .groupBy(group_col)
        .agg(F.sum(count_col).alias(count_col))
    )
    return totals_df.filter(col(count_col) > 0)
