"""Test each stream on shuffled batches of edge-case rows, with restarts between batches and some replays."""

import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from smeltery.schemas import ORDER_ITEMS, ORDERS, STATUS_FEED
from smeltery.star import FACT_SALES
from smeltery.streaming import counts, layers
from smeltery.streaming.micro_batches import (
    await_all,
    start_stream,
    read_parquet_stream,
)
from smeltery.tables import latest_rows
from smeltery.tables.maintenance import count_files_per_partition
from tests.archives import generate_edge_case_tables, write_table
from tests.builders import item, order
from tests.comparing import collect_sorted_rows, shuffles_each_input_once, sort_rows

TABLES = generate_edge_case_tables(seed=2)
ROWS = {
    ORDERS.name: TABLES["landing_orders"],
    ORDER_ITEMS.name: TABLES["landing_order_items"],
    STATUS_FEED.name: TABLES["status_feed"],
}
VALID_ORDERS = [
    row for row in ROWS[ORDERS.name] if None not in (row[0], row[1], row[3])
]
NUM_BATCHES = 3


@pytest.fixture
def run_stream(spark, lake, inbox, monkeypatch):
    monkeypatch.setattr(latest_rows, "COMPACT_EVERY", 2)

    def run(start_query, *sources):
        def process_available_files():
            streams = (
                read_parquet_stream(spark, str(inbox / source.name), source)
                for source in sources
            )
            start_query(lake, *streams).awaitTermination()

        for batch_id in range(NUM_BATCHES):
            for source in sources:
                shuffled = random.Random(1).sample(
                    ROWS[source.name], len(ROWS[source.name])
                )
                write_table(
                    inbox / source.name / f"{batch_id}.parquet",
                    source.schema,
                    shuffled[batch_id::NUM_BATCHES],
                )
            process_available_files()
            if batch_id > 0:
                # Simulate a crash after the batch is written but before it is committed to the checkpoint.
                for commit_file in Path(lake.root).glob(
                    f"checkpoints/*/commits/*{batch_id}*"
                ):
                    commit_file.unlink()
                process_available_files()

    return run


def reference_latest_rows(rows, num_key_columns=1):
    sorted_rows = sort_rows(
        (row[-1], *row) for row in rows if None not in row[:num_key_columns]
    )
    return {row[1 : 1 + num_key_columns]: row[1:] for row in sorted_rows}


def test_bronze_ingests_every_row_exactly_once(lake, run_stream):
    run_stream(layers.stream_bronze_orders, ORDERS)
    bronze = lake.bronze("orders")
    quarantine = lake.quarantine(layers.STREAMED_ORDERS)
    input_rows = sort_rows(ROWS[ORDERS.name])
    assert collect_sorted_rows(bronze.read(), *ORDERS.schema.names) == [
        row for row in input_rows if row[3] is not None
    ]
    assert collect_sorted_rows(quarantine.read(), *ORDERS.schema.names) == [
        row for row in input_rows if row[3] is None
    ]
    assert max(count_files_per_partition(bronze.snapshot()).values()) <= NUM_BATCHES


def test_silver_keeps_latest_row_per_order(lake, run_stream):
    run_stream(layers.stream_silver_orders, ORDERS)
    silver = lake.silver("orders")
    assert collect_sorted_rows(silver.read(), *ORDERS.schema.names) == sort_rows(
        reference_latest_rows(VALID_ORDERS).values()
    )
    assert len(silver.log.versions()) == NUM_BATCHES


def test_fact_table_joins_latest_rows_regardless_of_arrival_order(lake, run_stream):
    run_stream(layers.stream_fact_sales, ORDERS, ORDER_ITEMS)
    purchases = {
        row[0]: (row[1], row[3].date())
        for row in reference_latest_rows(VALID_ORDERS).values()
    }
    expected = [
        (order_id, item_id, *purchases[order_id], product_id, freight)
        for order_id, item_id, product_id, *_, freight, _ in reference_latest_rows(
            ROWS[ORDER_ITEMS.name], 2
        ).values()
        if order_id in purchases
    ]
    columns = [
        "order_id",
        "order_item_id",
        "customer_id",
        "purchase_date",
        "product_id",
        "freight_value",
    ]
    assert collect_sorted_rows(lake.gold(FACT_SALES).read(), *columns) == sort_rows(
        expected
    )


def test_fact_change_detection_shuffles_each_input_once_for_large_batch(
    spark, lake, inbox, comparisons
):
    for batch_id, price in enumerate((1.0, 2.0)):
        inputs = [(ORDERS, [order("o1")]), (ORDER_ITEMS, [item("o1", price=price)])]
        for source, rows in inputs:
            write_table(
                inbox / source.name / f"{batch_id}.parquet", source.schema, rows
            )
        streams = (
            read_parquet_stream(spark, str(inbox / source.name), source)
            for source, _ in inputs
        )
        layers.stream_fact_sales(lake, *streams).awaitTermination()
    assert collect_sorted_rows(lake.gold(FACT_SALES).read(), "product_value") == [
        (2.0,)
    ]
    assert list(map(shuffles_each_input_once, comparisons)) == [True]


def test_order_is_counted_once_per_distinct_purchase_hour(lake, run_stream):
    run_stream(counts.stream_hourly_orders, ORDERS)
    order_hours = {
        (row[0], row[3].replace(minute=0, second=0, microsecond=0))
        for row in VALID_ORDERS
    }
    expected = Counter(hour for _, hour in order_hours)
    assert collect_sorted_rows(lake.gold(counts.HOURLY_ORDERS).read()) == sort_rows(
        expected.items()
    )


def test_client_is_counted_only_under_latest_status(lake, run_stream):
    run_stream(counts.stream_status_counts, STATUS_FEED)
    expected = Counter(
        status
        for _, _, status, _ in reference_latest_rows(ROWS[STATUS_FEED.name]).values()
    )
    assert collect_sorted_rows(lake.gold(counts.STATUS_COUNTS).read()) == sort_rows(
        expected.items()
    )


def test_stream_failure_stops_concurrent_streams(spark, lake, inbox):
    def fail(batch):
        raise ConnectionError

    write_table(inbox / "0.parquet", ORDERS.schema, [order("o1")])
    orders_df = read_parquet_stream(spark, str(inbox), ORDERS)
    healthy_query = start_stream(
        lake, "healthy", orders_df, lambda batch: None, interval="1 second"
    )
    with pytest.raises(StreamingQueryException):
        await_all([healthy_query, start_stream(lake, "failing", orders_df, fail)])
    assert not healthy_query.isActive
