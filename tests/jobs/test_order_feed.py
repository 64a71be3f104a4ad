import re

import pytest
from pyspark.sql.functions import col

from smeltery import Lake
from smeltery.jobs import gold
from smeltery.jobs.order_feed import RowChanges, apply_order_batches, apply_order_feed
from smeltery.star import FACT_SALES
from tests.builders import item, items, order, orders
from tests.comparing import collect_sorted_rows, shuffles_each_input_once

FIRST_BATCH = [order("kept"), order("moved"), order("gone")]
SECOND_BATCH = [
    order("moved", "2017-05-09", landed="2017-07-01"),
    order("gone", landed="2017-07-01", status="void"),
    order("unknown", landed="2017-07-01", status="void"),
    order("new", landed="2017-07-01", status=None),
]


@pytest.fixture
def apply(spark, lake):
    """Return a function that applies each batch of orders as a separate run."""
    items_df = items(
        spark,
        item("kept"),
        item("moved"),
        item("gone", 1),
        item("gone", 2),
        item("new"),
    )
    delete_condition = col("order_status") == "void"

    def apply_batch(*rows):
        return list(
            apply_order_feed(
                Lake(spark, lake.root), orders(spark, *rows), items_df, delete_condition
            ).values()
        )

    return apply_batch


def test_deletes_override_older_rows_but_not_newer_rows(lake, apply):
    assert apply(*FIRST_BATCH) == [RowChanges(0, 3, 0, 0), RowChanges(0, 4, 0, 0)]
    assert apply(*SECOND_BATCH) == [RowChanges(1, 1, 1, 1), RowChanges(1, 1, 1, 2)]
    assert apply(*FIRST_BATCH, order("unknown")) == [RowChanges(2, 0, 0, 0)] * 2
    for table in (lake.silver("orders"), lake.gold(FACT_SALES)):
        assert collect_sorted_rows(table.read(), "order_id") == [
            ("kept",),
            ("moved",),
            ("new",),
        ]
        assert ("gone",) in collect_sorted_rows(table.read(version=0), "order_id")
        assert table.snapshot().table_rows == 3

    stale_delete = order("kept", landed="2017-05-02", status="void")
    assert apply(order("gone", landed="2017-08-01"), stale_delete) == [
        RowChanges(3, 1, 0, 0),
        RowChanges(3, 2, 0, 0),
    ]


def test_change_detection_for_large_batch_shuffles_each_input_once(apply, comparisons):
    apply(*FIRST_BATCH)
    assert apply(*SECOND_BATCH) == [RowChanges(1, 1, 1, 1), RowChanges(1, 1, 1, 2)]
    assert list(map(shuffles_each_input_once, comparisons)) == [True, True]


def test_skewed_order_is_distributed_across_tasks(
    spark, lake, comparisons, monkeypatch
):
    monkeypatch.setattr(gold, "HUGE_ORDER_ROWS", 5)
    item_rows = [item("moved", item_id) for item_id in range(9)] + [
        item("moved", 0, price=2.0, landed="2017-07-01")
    ]
    batches = [orders(spark, *FIRST_BATCH), orders(spark, *SECOND_BATCH)]
    apply_order_batches(
        lake, batches, items(spark, *item_rows), col("order_status") == "void"
    )
    facts_df = lake.gold(FACT_SALES).read(partitions=["2017-05-09"])
    assert collect_sorted_rows(facts_df, "product_value") == [(2.0,)] + [(10.0,)] * 8
    assert re.search(r"hashpartitioning\(order_id#\d+, order_item_id", comparisons[-1])
