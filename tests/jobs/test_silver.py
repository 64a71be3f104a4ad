from datetime import date

import pytest

from smeltery.errors import EmptyInputError, SchemaMismatchError, TableNotFoundError
from smeltery.jobs.bronze import ingest_full_load, store_full_load, store_orders
from smeltery.jobs.result import MERGED, WRITTEN, JobResult
from smeltery.jobs.silver import (
    DROPPED_ORDERS,
    cleanse_full_load,
    cleanse_orders_day,
    rebuild_orders,
    upsert_landed_orders,
)
from smeltery.schemas import ORDER_ITEMS, ORDERS, PURCHASE_DATE
from tests.builders import item, items, order, orders
from tests.comparing import collect_sorted_rows


def silver_orders(lake):
    return collect_sorted_rows(lake.silver("orders").read(), *ORDERS.schema.names)


def test_null_key_rows_are_dropped_before_deduplication(spark, lake):
    latest_row = order("o1", landed="2017-06-02", status="approved")
    null_key_rows = [order("o1", landed="2017-06-03", customer=None), order(None)]
    store_orders(
        lake,
        orders(
            spark, latest_row, order("o1"), order("o2", "2017-05-02"), *null_key_rows
        ),
    )
    assert cleanse_orders_day(lake) == JobResult(WRITTEN, rows=1, version=0)
    assert silver_orders(lake) == [latest_row]


def test_subsequent_runs_merge_and_empty_day_changes_no_rows(spark, lake):
    second_batch = [order("o1", landed="2017-06-02", status=None), order("o2")]
    for rows in ([order("o1")], second_batch):
        store_orders(lake, orders(spark, *rows), append=True)
        cleanse_orders_day(lake)
    assert cleanse_orders_day(lake, "2017-07-01") == JobResult(
        MERGED, rows=0, version=2
    )
    assert silver_orders(lake) == second_batch


def test_late_arriving_row_does_not_revert_corrected_purchase_date(spark, lake):
    for row in (
        order("o1", "2017-05-09", landed="2017-06-02"),
        order("o1", "2017-05-01"),
    ):
        upsert_landed_orders(lake, orders(spark, row))
    assert collect_sorted_rows(lake.silver("orders").read(), PURCHASE_DATE) == [
        (date(2017, 5, 9),)
    ]


def test_upserts_landed_rows_into_silver_table_created_by_daily_job(spark, lake):
    store_orders(lake, orders(spark, order("o1")))
    cleanse_orders_day(lake)
    upsert_landed_orders(lake, orders(spark, order("o2")))
    assert silver_orders(lake) == [order("o1"), order("o2")]


def test_rebuild_quarantines_every_dropped_row_with_reason(spark, lake):
    latest_row = order("o1", landed="2017-06-02")
    rows = [
        latest_row,
        latest_row,
        latest_row,
        order("o1"),
        order("o1", customer=None),
        order(None, bought=None),
    ]
    assert rebuild_orders(lake, orders(spark, *rows)) == JobResult(
        WRITTEN, 1, 0, quarantined_rows=5
    )
    assert silver_orders(lake) == [latest_row]
    reason_counts = dict(
        collect_sorted_rows(
            lake.quarantine(DROPPED_ORDERS).read().groupBy("reason").count()
        )
    )
    assert reason_counts == {
        "repeat": 2,
        "superseded": 1,
        "null_key": 1,
        "no_purchase_time": 1,
    }


def test_full_load_without_valid_keys_fails_and_preserves_previous_load(spark, lake):
    store_full_load(
        lake, "items", items(spark, item("o1", price=None), item("o1"), item("o1", 2))
    )
    assert cleanse_full_load(lake, "items", ORDER_ITEMS.keys).rows == 2

    store_full_load(lake, "items", items(spark, item(None), item("o2", number=None)))
    with pytest.raises(EmptyInputError):
        cleanse_full_load(lake, "items", ORDER_ITEMS.keys)
    assert collect_sorted_rows(
        lake.silver("items").read(), *ORDER_ITEMS.schema.names
    ) == [item("o1"), item("o1", 2)]


def test_full_load_requires_source_table_and_key_columns(spark, lake):
    with pytest.raises(TableNotFoundError):
        cleanse_full_load(lake, "items", ["order_id"])
    store_full_load(lake, "items", items(spark, item("o1")))
    for invalid_keys in ([], "order_id"):
        with pytest.raises(ValueError, match="key columns"):
            cleanse_full_load(lake, "items", invalid_keys)
    with pytest.raises(SchemaMismatchError, match="customer_id"):
        cleanse_full_load(lake, "items", ["customer_id"])


def test_full_load_supports_special_characters_in_column_names(lake, inbox, landing):
    (inbox / "sellers.csv").write_text(
        "seller no.,zip.code,a`b\n1,01310,x\n1,01311,y\n,99,z\n"
    )
    ingest_full_load(lake, landing, "sellers")
    cleanse_full_load(lake, "sellers", ["seller no."])
    silver_df = lake.silver("sellers").read()
    assert silver_df.columns[:3] == ["seller no.", "zip.code", "a`b"]
    assert [row[:3] for row in collect_sorted_rows(silver_df)] == [(1, "01311", "y")]
