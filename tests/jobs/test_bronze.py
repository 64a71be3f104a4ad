"""The malformed records in these tests are synthetic."""

import os
from datetime import date

import pytest

from smeltery.jobs.bronze import ingest_full_load, ingest_order_lines, ingest_orders_day
from smeltery.jobs.result import SKIPPED, WRITTEN, JobResult
from smeltery.schemas import (
    CSV_LINES_SCHEMA,
    CUSTOMERS,
    INGESTED_AT,
    ORDER_ITEMS,
    ORDERS,
    PURCHASE_DATE,
)
from smeltery.sources.inline import create_typed_df
from smeltery.sources.landing import MALFORMED_RECORD
from smeltery.tables.lake import ORDER_LINES
from tests.archives import ORDER_HEADER
from tests.builders import csv_lines, customer, item, write_landing_csv, order
from tests.comparing import collect_sorted_rows

TWO_DAY_ORDERS = [
    order("o1", "2017-05-01 00:00"),
    order(None, "2017-05-01 23:59:59"),
    order("o3", "2017-05-02"),
]


def test_daily_load_preserves_raw_rows_with_single_ingestion_timestamp(
    lake, inbox, landing
):
    write_landing_csv(inbox, ORDERS, [*TWO_DAY_ORDERS, TWO_DAY_ORDERS[0]])
    assert ingest_orders_day(lake, landing) == JobResult(WRITTEN, rows=3, version=0)
    bronze_df = lake.bronze("orders").read()
    assert collect_sorted_rows(bronze_df, *ORDERS.schema.names) == [
        TWO_DAY_ORDERS[1],
        TWO_DAY_ORDERS[0],
        TWO_DAY_ORDERS[0],
    ]
    ((day, ingested_at),) = set(
        collect_sorted_rows(bronze_df, PURCHASE_DATE, INGESTED_AT)
    )
    assert day == date(2017, 5, 1)
    assert ingested_at is not None


@pytest.mark.parametrize(("append", "first_day_rows"), [(False, 2), (True, 4)])
def test_rerun_overwrites_partition_unless_appending(
    lake, inbox, landing, append, first_day_rows
):
    write_landing_csv(inbox, ORDERS, TWO_DAY_ORDERS)
    for day in ("2017-05-01", "2017-05-02", "2017-05-01"):
        ingest_orders_day(lake, landing, day, append)
    daily_counts_df = lake.bronze("orders").read().groupBy(PURCHASE_DATE).count()
    assert collect_sorted_rows(daily_counts_df) == [
        (date(2017, 5, 1), first_day_rows),
        (date(2017, 5, 2), 1),
    ]


def test_day_without_orders_is_skipped(lake, inbox, landing):
    write_landing_csv(inbox, ORDERS, TWO_DAY_ORDERS)
    assert ingest_orders_day(lake, landing, "2017-07-01") == JobResult(SKIPPED)
    assert not lake.bronze("orders").exists()


def test_malformed_date_is_rejected_before_reading_files(lake, landing):
    with pytest.raises(ValueError, match="yyyy-MM-dd"):
        ingest_orders_day(lake, landing, "01/05/2017")


def test_records_without_purchase_date_are_quarantined_once_across_daily_loads(
    lake, inbox, landing
):
    write_landing_csv(
        inbox, ORDERS, [*TWO_DAY_ORDERS, order("o4", bought=None), "o5,c1,cut"]
    )
    results = [
        ingest_orders_day(lake, landing, day) for day in ("2017-05-01", "2017-05-02")
    ]
    assert [result.quarantined_rows for result in results] == [2, 0]
    assert collect_sorted_rows(
        lake.quarantine("orders").read(), "order_id", "reason", MALFORMED_RECORD
    ) == [
        ("o4", "no_purchase_time", None),
        ("o5", "malformed", "o5,c1,cut"),
    ]


def test_full_load_overwrites_table_unless_input_is_empty(lake, inbox, landing):
    for rows in ([customer("c1")], [customer("c2"), customer("c2")], []):
        write_landing_csv(inbox, CUSTOMERS, rows)
        result = ingest_full_load(lake, landing, "customers", "people")
    assert result == JobResult(SKIPPED)
    assert (
        collect_sorted_rows(lake.bronze("people").read(), *CUSTOMERS.schema.names)
        == [customer("c2")] * 2
    )


@pytest.mark.parametrize("source", ["customers", "sellers"])
def test_zero_byte_file_is_skipped(lake, inbox, landing, source):
    (inbox / f"{source}.csv").touch()
    assert ingest_full_load(lake, landing, source) == JobResult(SKIPPED)


def test_full_load_quarantines_malformed_records(lake, inbox, landing):
    write_landing_csv(inbox, ORDER_ITEMS, [item("o1"), item("o2", price="cheap"), "o3"])
    assert ingest_full_load(lake, landing, "order_items") == JobResult(
        WRITTEN, 1, 0, quarantined_rows=2
    )
    assert collect_sorted_rows(lake.quarantine("order_items").read(), "order_id") == [
        ("o2",),
        ("o3",),
    ]


def test_full_load_requires_source_name(lake, landing):
    with pytest.raises(ValueError, match="source name"):
        ingest_full_load(lake, landing, "")


def test_every_data_line_is_loaded_or_counted_by_rejection_reason(spark, lake):
    lines = [
        ORDER_HEADER,
        "o1,c1,created,2017-05-01 10:00:00,,,,",
        "o2,c1,created,,,,,",
        "cut",
        "",
        "cut",
    ]
    df = create_typed_df(
        spark,
        [("a.csv", line_no, line) for line_no, line in enumerate(lines, 1)],
        CSV_LINES_SCHEMA,
    )
    result, counts_by_reason = ingest_order_lines(lake, df)
    assert (result.rows, result.quarantined_rows) == (1, 3)
    assert counts_by_reason == {"no_purchase_time": 1, "field_count": 2}

    assert ingest_order_lines(lake, df.limit(0)) == (JobResult(SKIPPED), {})
    assert collect_sorted_rows(
        lake.bronze(ORDER_LINES).read(), "line_no", "order_id"
    ) == [(2, "o1")]


def test_full_load_uses_only_latest_export_even_if_malformed(lake, inbox, landing):
    write_landing_csv(
        inbox, ORDER_ITEMS, [item("deleted"), item("o1")], file="order_items/june.csv"
    )
    write_landing_csv(
        inbox,
        ORDER_ITEMS,
        [item("o1", landed="2017-07-01")],
        file="order_items/july.csv",
    )
    ingest_full_load(lake, landing, "order_items")
    write_landing_csv(
        inbox,
        ORDER_ITEMS,
        [item("o2", price="cheap", landed="2017-08-01")],
        file="order_items/august.csv",
    )
    assert ingest_full_load(lake, landing, "order_items") == JobResult(
        SKIPPED, quarantined_rows=1
    )
    assert collect_sorted_rows(lake.bronze("order_items").read(), "order_id") == [
        ("o1",)
    ]


def test_files_without_landing_time_are_treated_as_one_export(lake, inbox, landing):
    (inbox / "sellers").mkdir()
    for number in (1, 2):
        (inbox / "sellers" / f"{number}.csv").write_text(f"id\n{number}\n")
        os.utime(inbox / "sellers" / f"{number}.csv", (0, number * 86_400))
    assert ingest_full_load(lake, landing, "sellers").rows == 2


def test_file_with_bad_header_does_not_fail_load(lake, inbox, landing):
    write_landing_csv(inbox, ORDERS, TWO_DAY_ORDERS, file="orders/may.csv")
    (inbox / "orders" / "june.csv").write_text("order_id,customer\no9,c9\n")
    assert ingest_orders_day(lake, landing) == JobResult(
        WRITTEN, rows=2, version=0, quarantined_rows=1
    )
    assert collect_sorted_rows(lake.quarantine("orders").read(), "reason") == [
        ("bad_header",)
    ]


def test_parsing_by_column_name_preserves_added_columns(spark, lake):
    header = ",".join(["via", *reversed(ORDER_HEADER.split(",")), "note"])
    files = {
        "a.csv": [header, "web,,,,,2017-05-01 10:00:00,created,c1,o1,"],
        "b.csv": [f"{header},via", "x"],
    }
    assert ingest_order_lines(lake, csv_lines(spark, files), by_name=True)[1] == {
        "bad_header": 1
    }
    assert collect_sorted_rows(
        lake.bronze(ORDER_LINES).read(), "order_id", "added_columns"
    ) == [("o1", [("via", "web")])]
