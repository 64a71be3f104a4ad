from datetime import date

import pytest

from smeltery.errors import AmbiguousMergeError, EmptyInputError
from smeltery.jobs.gold import (
    refresh_fact_incrementally,
    merge_facts_by_product,
    read_star,
    refresh_dimension,
    refresh_fact,
    remove_deleted_facts,
)
from smeltery.jobs.result import DELETED, MERGED, SKIPPED, JobResult
from smeltery.jobs.silver import upsert_landed_orders
from smeltery.schemas import CUSTOMERS
from smeltery.sources.inline import create_typed_df
from smeltery.star import DIM_CUSTOMERS, FACT_SALES, build_facts_from_landed
from tests.builders import customer, item, items, order, orders
from tests.comparing import collect_sorted_rows

DAY = date(2017, 5, 1)


@pytest.fixture
def refresh_with(spark, lake):
    """Return a function that refreshes the fact table from two silver orders and the given items."""
    upsert_landed_orders(lake, orders(spark, order("o1"), order("without items")))

    def refresh(*item_rows):
        lake.silver("order_items").overwrite(items(spark, *item_rows))
        return refresh_fact(lake)

    return refresh


def read_prices(lake):
    return collect_sorted_rows(
        lake.gold(FACT_SALES).read(), "order_item_id", "product_value"
    )


def test_refresh_writes_one_fact_per_matched_item_and_is_idempotent(lake, refresh_with):
    rows = [item("o1", 1), item("o1", 2, price=None), item("without order")]
    assert refresh_with(*rows).rows == 2
    assert refresh_with(*rows) == JobResult(MERGED, rows=0, version=1)
    assert collect_sorted_rows(read_star(lake)) == [
        ("o1", 1, "c1", "p1", DAY, 10.0, 1.5, None, None, None),
        ("o1", 2, "c1", "p1", DAY, None, 1.5, None, None, None),
    ]


def test_orphaned_facts_are_retained_until_explicitly_deleted(lake, refresh_with):
    refresh_with(item("o1", 1), item("o1", 2))
    refresh_with(item("o1", 2, price=12.0), item("o1", 3))
    assert read_prices(lake) == [(1, 10.0), (2, 12.0), (3, 10.0)]
    assert remove_deleted_facts(lake) == JobResult(DELETED, rows=1, version=2)
    assert read_prices(lake) == [(2, 12.0), (3, 10.0)]


def test_empty_join_fails_without_writing(lake, refresh_with):
    with pytest.raises(EmptyInputError):
        refresh_with(item("without order"))
    assert refresh_with(item("o1")).version == 0
    with pytest.raises(EmptyInputError):
        refresh_with(item("without order"))
    assert lake.gold(FACT_SALES).snapshot().version == 0


def test_dimension_refresh_overwrites_values_and_retains_deleted_keys(spark, lake):
    for rows in (
        [customer("c1"), customer("c2")],
        [customer("c1", city=None), customer("c3")],
    ):
        lake.silver("customers").overwrite(
            create_typed_df(spark, rows, CUSTOMERS.schema)
        )
        refresh_dimension(lake, DIM_CUSTOMERS)
    dimension_df = lake.gold(DIM_CUSTOMERS.name).read()
    assert dimension_df.columns == ["customer_id", "city", "state"]
    assert collect_sorted_rows(dimension_df) == [
        ("c1", None, "ZH"),
        ("c2", "Varn", "ZH"),
        ("c3", "Varn", "ZH"),
    ]


def test_merge_by_product_rejects_or_quarantines_duplicate_keys(spark, lake):
    facts_df = build_facts_from_landed(
        orders(spark, order("o1")), items(spark, item("o1", 1), item("o1", 2))
    )
    merge_facts_by_product(lake, facts_df)
    with pytest.raises(
        AmbiguousMergeError, match="'order_id': 'o1', 'product_id': 'p1'"
    ):
        merge_facts_by_product(lake, facts_df)
    assert (
        merge_facts_by_product(
            lake, facts_df, quarantine_ambiguous=True
        ).quarantined_rows
        == 2
    )
    assert lake.gold(FACT_SALES).read().count() == 2


def test_incremental_refresh_merges_only_changes_and_matches_full_rebuild(spark, lake):
    initial_orders = [order("moved"), order("resent"), order("quiet")]
    initial_items = [
        item("moved", 1),
        item("moved", 2),
        item("resent"),
        item("quiet"),
        item("late"),
    ]
    refresh_fact_incrementally(
        lake, orders(spark, *initial_orders), items(spark, *initial_items)
    )

    later_date = "2017-07-01"
    new_orders = [
        order("moved", "2017-05-05", later_date),
        order("resent", landed=later_date),
        order("late", landed=later_date),
    ]
    orders_df = orders(spark, *initial_orders, *new_orders)
    items_df = items(spark, *initial_items)
    assert refresh_fact_incrementally(lake, orders_df, items_df) == JobResult(
        MERGED, rows=3, version=1
    )
    assert collect_sorted_rows(lake.gold(FACT_SALES).read()) == collect_sorted_rows(
        build_facts_from_landed(orders_df, items_df)
    )
    assert refresh_fact_incrementally(lake, orders_df, items_df) == JobResult(SKIPPED)


def test_deleted_fact_is_restored_by_newer_item_export_but_not_by_resent_order(
    spark, lake
):
    order_rows = [order("o1")]
    item_rows = [item("o1", 1), item("o1", 2), item("o1", 1, landed="2017-07-01")]
    refresh_fact_incrementally(
        lake, orders(spark, *order_rows), items(spark, *item_rows)
    )
    lake.silver("order_items").overwrite(items(spark, item_rows[-1]))
    remove_deleted_facts(lake)

    order_rows.append(order("o1", landed="2017-07-05"))
    refresh_fact_incrementally(
        lake, orders(spark, *order_rows), items(spark, *item_rows)
    )
    assert read_prices(lake) == [(1, 10.0)]
    item_rows.append(item("o1", 2, price=3.0, landed="2017-08-01"))
    refresh_fact_incrementally(
        lake, orders(spark, *order_rows), items(spark, *item_rows)
    )
    assert read_prices(lake) == [(1, 10.0), (2, 3.0)]
