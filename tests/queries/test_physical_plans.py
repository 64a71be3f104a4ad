"""Check physical plan properties that cannot be verified from query results on small tables."""

import pytest

from smeltery import Archive
from smeltery.operators.merge import ACTION, RETAINED, merge_few_rows
from smeltery.queries import audits, reports
from smeltery.queries.landed_star import LandedStar
from smeltery.schemas import ORDER_ITEMS
from smeltery.session import setting
from smeltery.sources.deliveries import deliveries
from tests.comparing import get_physical_plan


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        setting(spark, "spark.sql.maxMetadataStringLength", 1000),
    ):
        yield


@pytest.mark.parametrize(
    "query",
    [
        reports.order_totals,
        reports.sales_cube,
        reports.freight_share_by_city,
        reports.top_products_per_category,
        reports.buyer_cohort_retention,
        reports.delivery_times_by_state,
        reports.approx_buyers_by_state,
        audits.star_orphan_keys,
        audits.fact_join_dropouts,
        audits.duplicate_key_conflicts,
        audits.landing_column_profile,
        audits.customer_history,
        audits.sales_as_categorized,
    ],
)
def test_plan_has_no_broadcast_cartesian_single_partition_or_python_operators(
    spark, small_dir, query
):
    plan = get_physical_plan(query(spark, small_dir))
    for operator in ("Broadcast", "Cartesian", "SinglePartition", "Python"):
        assert operator not in plan


def test_dedup_partially_aggregates_hot_keys_before_single_shuffle(spark, small_dir):
    after_shuffle, before_shuffle = get_physical_plan(
        LandedStar(spark, small_dir).items()
    ).split("Exchange")
    assert "partial_max" in before_shuffle
    assert "Window" not in after_shuffle


def test_dimension_scan_prunes_unused_columns(spark, small_dir):
    columns = "product_id:string,product_category_name:string,landed_at:timestamp_ntz"
    assert f"ReadSchema: struct<{columns}>" in get_physical_plan(
        LandedStar(spark, small_dir).dim_products()
    )


def test_delivery_filter_is_pushed_down_to_scan(spark, small_dir):
    assert "EqualTo(landed_at" in get_physical_plan(
        deliveries(Archive(spark, small_dir).rows(ORDER_ITEMS))[0]
    )


def test_top_n_applies_partial_limit_before_shuffle(spark, small_dir):
    assert "row_number(), 10, Partial" in get_physical_plan(
        reports.top_products_per_category(spark, small_dir)
    )


def test_small_source_merge_does_not_shuffle_unmatched_rows(spark, small_dir):
    def noop_merge(target, source, keys):
        return target.selectExpr("*", f"'{RETAINED}' AS {ACTION}")

    items_df = Archive(spark, small_dir).rows(ORDER_ITEMS)
    assert "hashpartitioning" not in get_physical_plan(
        merge_few_rows(items_df, items_df, ORDER_ITEMS.keys, noop_merge)
    )
