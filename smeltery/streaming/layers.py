"""Streaming jobs that update bronze orders, silver orders and the sales fact table.

Late data is never dropped, and results don't depend on arrival order, batch boundaries or restarts.
Records that don't match their schema are quarantined by the bronze stream and skipped by the others.
"""

from contextlib import suppress

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, struct
from pyspark.sql.streaming import StreamingQuery

from smeltery.errors import EmptyInputError
from smeltery.jobs.bronze import REASON, to_bronze_orders, stamp, with_quarantine_reason
from smeltery.jobs.gold import has_skewed_order, affected_order_ids, recompute_facts
from smeltery.jobs.silver import upsert_landed_orders
from smeltery.schemas import ORDER_ITEMS, ORDERS, Source
from smeltery.session import run_concurrently
from smeltery.sources.landing import filter_well_formed
from smeltery.star import FACT_KEYS, FACT_SALES, is_valid_order, with_purchase_date
from smeltery.streaming.micro_batches import MicroBatch, start_stream
from smeltery.tables.lake import Lake
from smeltery.tables.latest_rows import LatestRows
from smeltery.tables.scratch import pinned

STREAMED_ORDERS = "streamed_orders"


def stream_bronze_orders(
    lake: Lake, orders: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append each order row to its purchase date partition exactly once, and quarantine invalid rows."""

    def write_batch(batch: MicroBatch) -> None:
        rejected_df = with_quarantine_reason(batch.rows).filter(isnotnull(REASON))
        for table, df in (
            (lake.quarantine(STREAMED_ORDERS), stamp(rejected_df)),
            (
                lake.bronze(ORDERS.name),
                to_bronze_orders(filter_well_formed(batch.rows, ORDERS)),
            ),
        ):
            if batch.is_new_to(table):
                with suppress(EmptyInputError):
                    table.append(df, allow_empty=False, progress=batch.progress)

    return start_stream(lake, "bronze_orders", orders, write_batch, interval)


def stream_silver_orders(
    lake: Lake, orders: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert each batch into silver orders. An older row never overwrites a newer one."""

    def write_batch(batch: MicroBatch) -> None:
        if batch.is_new_to(lake.silver(ORDERS.name)):
            upsert_landed_orders(lake, batch.rows, batch.progress)

    return start_stream(
        lake, "silver_orders", filter_well_formed(orders, ORDERS), write_batch, interval
    )


def stream_fact_sales(
    lake: Lake, orders: DataFrame, items: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Update the sales fact table from the order and item streams, regardless of which arrives first.

    An order can arrive arbitrarily long after its items, and either side can be corrected later. This
    requires keeping every row, which is too much state for a stream-stream join. Instead, each batch
    appends its rows to two state tables and recomputes facts for the affected orders only.
    """

    def update_state(source: Source, df: DataFrame) -> LatestRows:
        state = LatestRows(lake.state(f"fact_{source.name}"), source)
        state.add(df)
        state.tidy()
        return state

    def write_batch(batch: MicroBatch) -> None:
        fact_table = lake.gold(FACT_SALES)
        if not batch.is_new_to(fact_table):
            return
        with pinned(batch.rows, "batch") as (batch_df, _):
            new_orders_df = batch_df.select("order.*").filter(is_valid_order())
            new_items_df = batch_df.filter(isnotnull("item")).select("item.*")
            tasks = [
                lambda: update_state(ORDERS, new_orders_df),
                lambda: update_state(ORDER_ITEMS, new_items_df),
            ]
            order_state, item_state = run_concurrently(lake.spark, tasks)
            with affected_order_ids(new_orders_df, new_items_df) as ids_df:
                items_df = item_state.table.read()
                skewed = has_skewed_order(lake, items_df)
                facts_df = recompute_facts(
                    lake,
                    with_purchase_date(order_state.of(ids_df)),
                    items_df,
                    ids_df,
                    skewed,
                )
                fact_table.upsert_changes(
                    facts_df,
                    FACT_KEYS,
                    within=ids_df,
                    spread=skewed,
                    progress=batch.progress,
                )

    orders = filter_well_formed(orders, ORDERS).select(struct("*").alias("order"))
    items = filter_well_formed(items, ORDER_ITEMS).select(struct("*").alias("item"))
    combined_df = orders.unionByName(items, allowMissingColumns=True)
    return start_stream(lake, FACT_SALES, combined_df, write_batch, interval)
