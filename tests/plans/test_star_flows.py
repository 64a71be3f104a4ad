"""Tests for the gold-layer flows: dimension refresh, upstream-gated star refresh and the end-to-end run."""

from datetime import date

import pytest

from smeltery import Lake
from smeltery.errors import EmptyInputError, SourceNotFoundError, UpstreamNotReadyError
from smeltery.jobs.gold import read_star
from smeltery.plans.dimensions import TableRefreshResult, refresh_dimensions
from smeltery.plans.end_to_end import build_star
from smeltery.plans.gold import get_ready_days, refresh_star
from smeltery.plans.orders import backfill_orders
from smeltery.plans.run_log import DIMENSIONS, SILVER_ORDERS, RunLog, get_completed_days
from smeltery.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from tests.builders import customer, item, write_landing_csv, order, product
from tests.comparing import collect_sorted_rows

DAY = date(2017, 5, 1)
STAR_ROWS = [("o1", 1, "c1", "p1", DAY, 10.0, 1.5, "Varn", "ZH", "toys")]


@pytest.fixture(autouse=True)
def everything_but_items(inbox):
    write_landing_csv(inbox, ORDERS, [order("o1")])
    write_landing_csv(
        inbox, CUSTOMERS, [customer("c1"), customer("c1"), customer(None)]
    )
    write_landing_csv(inbox, PRODUCTS, [product("p1")])


def test_table_failure_is_isolated_but_leaves_day_incomplete(lake, inbox, landing):
    write_landing_csv(inbox, PRODUCTS, [product(None)])
    customers, products, items = refresh_dimensions(lake, landing, DAY)
    assert customers == TableRefreshResult(
        "customers", bronze_rows=3, null_key_rows=1, duplicate_rows=1, silver_rows=1
    )
    assert (products.null_key_rows, products.succeeded, items.succeeded) == (
        1,
        False,
        False,
    )
    assert not lake.silver("products").exists()
    assert get_completed_days(RunLog(lake).attempts(), DIMENSIONS) == []


@pytest.mark.parametrize("second_export", [[], ["cut"]])
def test_refresh_fails_for_empty_or_malformed_export(
    lake, inbox, landing, second_export
):
    write_landing_csv(inbox, ORDER_ITEMS, [item("o1")])
    refresh_dimensions(lake, landing, DAY)
    write_landing_csv(inbox, CUSTOMERS, second_export)
    customers, *_ = refresh_dimensions(lake, landing, "2017-05-02")
    assert (customers.bronze_rows, customers.silver_rows, customers.succeeded) == (
        0,
        0,
        False,
    )
    assert lake.silver("customers").snapshot().version == 0
    assert get_completed_days(RunLog(lake).attempts(), DIMENSIONS) == [DAY]


def test_gold_requires_both_upstream_flows_to_succeed_for_same_day(
    lake, inbox, landing
):
    write_landing_csv(inbox, ORDER_ITEMS, [item("o1")])
    backfill_orders(lake, landing, DAY, "2017-05-02")
    with pytest.raises(UpstreamNotReadyError):
        refresh_star(lake, DAY)

    refresh_dimensions(lake, landing, DAY)
    with pytest.raises(UpstreamNotReadyError):
        refresh_star(lake, "2017-05-02")
    assert list(refresh_star(lake, DAY)) == [
        "fact_sales",
        "dim_products",
        "dim_customers",
    ]
    assert collect_sorted_rows(read_star(lake)) == STAR_ROWS


def test_empty_fact_table_fails_run_until_restarted_with_corrected_input(
    lake, inbox, landing
):
    write_landing_csv(inbox, ORDER_ITEMS, [item("unknown order")])
    with pytest.raises(EmptyInputError):
        build_star(lake, landing)
    assert not any(
        lake.gold(name).exists()
        for name in ("fact_sales", "dim_products", "dim_customers")
    )

    write_landing_csv(inbox, ORDER_ITEMS, [item("o1")])
    build_star(lake, landing, resume=False)
    assert collect_sorted_rows(read_star(lake)) == STAR_ROWS


def test_failed_run_resumes_pending_steps_and_completed_run_restarts(
    lake, inbox, landing
):
    with pytest.raises(SourceNotFoundError, match="order_items"):
        build_star(lake, landing)
    assert lake.silver("orders").exists()
    assert not lake.gold("fact_sales").exists()

    write_landing_csv(inbox, ORDER_ITEMS, [item("o1")])
    for version in (0, 1):
        results = build_star(lake, landing)
        assert [result.version for result in results.values()] == [version] * 11
        assert collect_sorted_rows(read_star(lake)) == STAR_ROWS
    assert (results["bronze/customers"].rows, results["silver/customers"].rows) == (
        3,
        1,
    )


def test_concurrent_flows_are_both_logged(spark, lake, monkeypatch):
    commit_log = lake.state("task_attempts").log
    original_publish = commit_log.publish

    def publish_after_concurrent_commit(commit):
        if commit.version == 0:
            RunLog(Lake(spark, lake.root)).record([DIMENSIONS], [DAY])
        original_publish(commit)

    monkeypatch.setattr(commit_log, "publish", publish_after_concurrent_commit)
    RunLog(lake).record([SILVER_ORDERS], [DAY])
    assert get_ready_days(RunLog(lake).attempts()) == [DAY]
