"""Apply an order change feed, including deletes, to silver and the sales fact table.

Deletes are stored as tombstones, so replaying an older row cannot restore an order. A newer row can.
"""

from collections.abc import Iterable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col, lit, struct, when

from smeltery.jobs.bronze import stamp
from smeltery.jobs.gold import has_skewed_order, recompute_facts
from smeltery.operators.dedup import get_ordering_columns
from smeltery.operators.joins import broadcast_if_small, fits_broadcast
from smeltery.schemas import INGESTED_AT, LANDED_AT, ORDER_ITEMS, ORDERS
from smeltery.star import (
    FACT_KEYS,
    FACT_SALES,
    get_latest_records,
    is_valid_order,
    with_purchase_date,
)
from smeltery.tables.commits import Commit
from smeltery.tables.lake import Lake
from smeltery.tables.latest_rows import LatestRows
from smeltery.tables.scratch import pinned

DELETED_ORDERS = "deleted_orders"

# Row origins in ascending precedence, used to break ties between rows with equal values.
_FEED, _SILVER, _FEED_DELETES, _DELETES = range(4)


@dataclass(frozen=True)
class RowChanges:
    """Counts of the rows inserted, updated and deleted by one table version."""

    version: int
    inserted_rows: int
    updated_rows: int
    deleted_rows: int

    @classmethod
    def of(cls, commit: Commit) -> "RowChanges":
        defaults = {
            "inserted_rows": commit.source_rows,
            "updated_rows": 0,
            "deleted_rows": 0,
        }
        return cls(
            commit.version,
            *(commit.metrics.get(name, default) for name, default in defaults.items()),
        )


def apply_order_feed(
    lake: Lake, batch_df: DataFrame, landed_items: DataFrame, is_delete: Column
) -> dict[str, RowChanges]:
    """Apply a batch of order changes as one silver commit followed by one fact table commit.

    An order's latest valid row determines whether the order and its facts exist. Deleting an unknown
    order is not an error. To recover from an interruption, reapply the same batch.
    """
    silver = lake.silver(ORDERS.name)
    tombstones = LatestRows(lake.state(DELETED_ORDERS), ORDERS)
    incoming_df = stamp(with_purchase_date(batch_df.filter(is_valid_order())))
    origin = col("_origin")
    silver_df = silver.read_or_empty(incoming_df.schema).withColumn(
        "_origin", lit(_SILVER)
    )
    deleted_df = stamp(
        with_purchase_date(tombstones.table.read_or_empty(ORDERS.schema))
    )
    existing_df = silver_df.union(deleted_df.withColumn("_origin", lit(_DELETES)))
    incoming_df = incoming_df.withColumn(
        "_origin", when(is_delete, _FEED_DELETES).otherwise(_FEED)
    )
    with _latest_order_rows(incoming_df, existing_df) as latest_df:
        tombstones.add(latest_df.filter(origin == _FEED_DELETES))
        tombstones.tidy()
        superseded_ids = broadcast_if_small(
            latest_df.filter(origin != _SILVER).select("order_id")
        )
        upserts_df = latest_df.filter(origin == _FEED).drop("_origin")
        silver_commit = silver.replace_within(
            upserts_df, ORDERS.keys, superseded_ids, spread=False
        )

        ids = broadcast_if_small(latest_df.select("order_id"))
        spread = has_skewed_order(lake, landed_items)
        facts = recompute_facts(
            lake,
            latest_df.filter(origin.isin(_FEED, _SILVER)),
            landed_items,
            ids,
            spread,
        )
        fact_commit = lake.gold(FACT_SALES).replace_within(
            facts, FACT_KEYS, ids, spread=spread
        )
    return {
        f"silver/{ORDERS.name}": RowChanges.of(silver_commit),
        f"gold/{FACT_SALES}": RowChanges.of(fact_commit),
    }


def apply_order_batches(
    lake: Lake, batches: Iterable[DataFrame], landed_items: DataFrame, is_delete: Column
) -> list[dict[str, RowChanges]]:
    """Run ``apply_order_feed`` on each batch in order, deduplicating the item history once up front."""
    items = get_latest_records(
        landed_items, ORDER_ITEMS, ["product_id", "price", "freight_value", LANDED_AT]
    )
    with pinned(items, "items") as (items, _):
        return [
            apply_order_feed(lake, batch_df, items, is_delete) for batch_df in batches
        ]


@contextmanager
def _latest_order_rows(sent: DataFrame, known: DataFrame) -> Iterator[DataFrame]:
    """Yield the latest row, incoming or existing, for each order in ``sent``, using a single shuffle.

    If the incoming IDs can be broadcast, unrelated orders are filtered out of ``known`` before the shuffle.
    """
    ordering = get_ordering_columns(
        sent.columns,
        ORDERS.keys,
        [LANDED_AT, *ORDERS.schema.names, "_origin", INGESTED_AT],
    )
    with ExitStack() as stack:
        if fits_broadcast(sent.select("order_id")):
            sent, _ = stack.enter_context(pinned(sent, "batch"))
            known = known.join(
                broadcast(sent.select("order_id")), "order_id", "left_semi"
            )
        latest_df = (
            sent.unionByName(known)
            .groupBy("order_id")
            .agg(
                F.max(struct(ordering)).alias("latest"),
                bool_or(col("_origin").isin(_FEED, _FEED_DELETES)).alias("was_sent"),
            )
            .filter("was_sent")
            .select("order_id", "latest.*")
        )
        yield stack.enter_context(pinned(latest_df.select(sent.columns), "orders"))[0]
