"""Test queries against hand-computed results on a minimal archive."""

from datetime import date

import pytest

from smeltery.queries import audits, gold
from tests.archives import write_archive
from tests.builders import at, customer, item, order, product
from tests.comparing import collect_sorted_rows

JUNE = "2017-06-01"
JULY = "2017-07-01"
AUGUST = "2017-08-01"

TABLES = {
    "landing_orders": [
        order("o1", "2017-06-10 09:00", landed="2017-06-11"),
        order("o1", "2017-06-10 09:00", landed="2017-06-20", status="delivered"),
        order(
            "o2",
            "2017-08-05 09:00",
            landed="2017-08-08",
            customer="c2",
            status="Shipped",
        ),
        order("undated", None),
    ],
    "landing_order_items": [
        item("o1", 1),
        item("o1", 2, price=0.0),
        item("o1", 1, price=12.0, landed=AUGUST),
        item("o2", 1, price=5.0, landed=AUGUST),
        item("o2", 1, price=5.0, landed=AUGUST),
    ],
    "landing_customers": [
        customer("c1"),
        customer("c2"),
        customer("c1", landed=JULY),
        customer("c1", "Olt", "be", landed=AUGUST),
        customer("c2", landed=AUGUST),
        customer(None, landed=AUGUST),
    ],
    "landing_products": [
        product("p1"),
        product("p2", None),
        product("p1", "games", landed=AUGUST),
    ],
}


@pytest.fixture(scope="module")
def result_of(spark, tmp_path_factory):
    data_dir = write_archive(tmp_path_factory.mktemp("tiny"), TABLES)
    return lambda query: collect_sorted_rows(query(spark, data_dir))


def test_layer_row_counts_use_only_latest_exports(result_of):
    assert result_of(gold.layer_row_counts) == [
        ("bronze", "customers", 3, 0),
        ("bronze", "order_items", 3, 0),
        ("bronze", "orders", 3, 1),
        ("bronze", "products", 1, 0),
        ("gold", "dim_customers", 2, 0),
        ("gold", "dim_products", 1, 0),
        ("gold", "fact_sales", 2, 0),
        ("silver", "customers", 2, 0),
        ("silver", "order_items", 2, 0),
        ("silver", "orders", 2, 0),
        ("silver", "products", 1, 0),
    ]


def test_item_missing_from_latest_export_is_deleted_from_fact_table(result_of):
    assert result_of(gold.gold_fact_deletes) == [
        ("o1", 1, "c1", "p1", date(2017, 6, 10), 12.0, 1.5),
        ("o2", 1, "c2", "p1", date(2017, 8, 5), 5.0, 1.5),
    ]


def test_validity_period_ends_when_customer_moves_or_is_missing_from_export(result_of):
    assert result_of(audits.customer_history) == [
        ("c1", at(JUNE), at(AUGUST), "Varn", "ZH"),
        ("c1", at(AUGUST), None, "Olt", "be"),
        ("c2", at(JUNE), at(JULY), "Varn", "ZH"),
        ("c2", at(AUGUST), None, "Varn", "ZH"),
    ]


def test_sales_use_category_as_of_purchase_date(result_of):
    assert result_of(audits.sales_as_categorized) == [
        (date(2017, 6, 1), "toys", 2, 12.0),
        (date(2017, 8, 1), "games", 1, 5.0),
    ]


def test_landing_delay_uses_earliest_row_per_order(result_of):
    assert result_of(audits.order_landing_delays) == [
        (date(2017, 6, 1), 1, 1, 1.0),
        (date(2017, 8, 1), 3, 1, 1.0),
    ]


def test_counts_violations_per_rule(result_of):
    assert [row for row in result_of(audits.silver_rule_violations) if row[-1]] == [
        ("customers", "bad_state", 2, 1),
        ("order_items", "price_not_positive", 3, 1),
        ("orders", "delivered_without_date", 2, 1),
        ("orders", "unknown_status", 2, 1),
        ("products", "no_category", 2, 1),
    ]
