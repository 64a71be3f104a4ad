"""Tests that full loads and refreshes avoid unnecessary shuffles."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from smeltery.jobs import silver
from smeltery.jobs.gold import upsert_facts
from smeltery.operators import joins
from smeltery.operators.dedup import latest_per_key
from smeltery.star import FACT_KEYS, FACT_SALES, with_purchase_date
from tests.builders import item, items, order, orders
from tests.comparing import collect_sorted_rows, shuffles_each_input_once


@pytest.mark.parametrize(
    ("case", "shuffled"), [("few repeats", 2), ("equal hashes", 4), ("many repeats", 5)]
)
def test_full_load_shuffles_only_candidate_duplicates(
    spark, lake, monkeypatch, case, shuffled
):
    row_counts = []

    def count_and_deduplicate(df, *args):
        row_counts.append(df.count())
        return latest_per_key(df, *args)

    monkeypatch.setattr(silver, "latest_per_key", count_and_deduplicate)
    if case == "equal hashes":
        monkeypatch.setattr(F, "xxhash64", lambda first_col, *_: length(first_col))
    if case == "many repeats":
        monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    expected_rows = [item("a", price=11.0), item("a", 2), item("b")]
    lake.bronze("order_items").overwrite(
        items(spark, item("a"), item(None), *expected_rows)
    )
    silver.cleanse_full_load(lake, "order_items", FACT_KEYS)
    assert (collect_sorted_rows(lake.silver("order_items").read()), row_counts) == (
        expected_rows,
        [shuffled],
    )


def test_fact_change_detection_reuses_join_partitioning(spark, lake, comparisons):
    orders_df = with_purchase_date(orders(spark, order("a"), order("b")))
    for price in (1.0, 2.0):
        upsert_facts(lake, orders_df, items(spark, item("a", price=price), item("b")))
    assert collect_sorted_rows(lake.gold(FACT_SALES).read(), "product_value") == [
        (2.0,),
        (10.0,),
    ]
    assert list(map(shuffles_each_input_once, comparisons)) == [True]
