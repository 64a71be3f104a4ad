"""Test that models keep rows with missing or implausible inputs and have no target leakage."""

import math
from collections import defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, lit, when

from smeltery.models import categories
from smeltery.models.freight import predict_freight
from smeltery.models.late_delivery import predict_late_delivery
from smeltery.models.recommendations import recommend_products
from smeltery.queries import models, models_sql
from smeltery.queries.defaults import PREDICT_FROM
from smeltery.queries.landed_star import LandedStar
from smeltery.schemas import (
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
    PURCHASE_DATE,
    PURCHASE_TIME,
)
from smeltery.sources.inline import create_typed_df
from smeltery.star import FACT_SCHEMA, current_orders, build_facts_from_landed
from tests.builders import item, items, order, orders
from tests.comparing import assert_matches_sql, collect_sorted_rows


@pytest.fixture
def star(spark, odd_dir):
    return LandedStar(spark, odd_dir)


def mask_from_prediction_date(df, column):
    return df.withColumn(column, when(col(PURCHASE_DATE) < PREDICT_FROM, col(column)))


def collect_predictions(df):
    return [row[-1] for row in collect_sorted_rows(df)]


def test_predicts_freight_for_all_held_out_facts_without_target_leakage(star, odd_dir):
    facts = star.facts()
    dimensions = (star.customers(), star.products())
    result_df = predict_freight(facts, *dimensions, PREDICT_FROM)
    assert_matches_sql(
        result_df.drop("predicted_freight"), models_sql.LATER_FREIGHT, odd_dir
    )

    masked_result_df = predict_freight(
        mask_from_prediction_date(facts, "freight_value"), *dimensions, PREDICT_FROM
    )
    assert collect_predictions(masked_result_df) == pytest.approx(
        collect_predictions(result_df)
    )
    assert all(0 <= freight < math.inf for freight in collect_predictions(result_df))
    assert set(
        collect_predictions(predict_freight(facts, *dimensions, date(2000, 1, 1)))
    ) == {None}


def test_predicts_late_delivery_for_all_held_out_orders_without_target_leakage(
    star, odd_dir
):
    orders = star.orders()
    customers = star.customers()
    result_df = predict_late_delivery(orders, customers, PREDICT_FROM)
    assert_matches_sql(
        result_df.drop("late_probability"), models_sql.LATER_DELIVERY_OUTCOMES, odd_dir
    )

    masked_result_df = predict_late_delivery(
        mask_from_prediction_date(orders, DELIVERED_AT), customers, PREDICT_FROM
    )
    assert collect_predictions(masked_result_df) == pytest.approx(
        collect_predictions(result_df)
    )
    assert all(0 <= probability <= 1 for probability in collect_predictions(result_df))
    assert set(
        collect_predictions(predict_late_delivery(orders, customers, date(2000, 1, 1)))
    ) == {None}


@pytest.mark.parametrize("delay_days", [-1, 1])
def test_models_handle_single_training_row(spark, star, delay_days):
    landed_orders = orders(
        spark, order("earlier"), order("later", "2017-11-01")
    ).withColumns(
        {
            ESTIMATED_DELIVERY_AT: col(PURCHASE_TIME),
            DELIVERED_AT: col(PURCHASE_TIME) + timedelta(delay_days),
        }
    )
    [probability] = collect_predictions(
        predict_late_delivery(
            current_orders(landed_orders), star.customers(), PREDICT_FROM
        )
    )
    assert probability == (delay_days > 0)

    facts = build_facts_from_landed(
        landed_orders, items(spark, item("earlier"), item("later"))
    )
    assert collect_predictions(
        predict_freight(facts, star.customers(), star.products(), PREDICT_FROM)
    ) == [1.5]


def test_category_predictions_use_training_labels_and_are_independent_of_batch_size(
    star, monkeypatch
):
    is_training = col("product_category_name") != "a"
    single_pass_predictions = collect_predictions(
        categories.suggest_categories(star.products(), is_training)
    )
    assert len(single_pass_predictions) == star.products().count()
    assert set(single_pass_predictions) <= {"", " ", "A", " a "}

    monkeypatch.setattr(categories, "CATEGORIES_PER_PASS", 1)
    assert (
        collect_predictions(categories.suggest_categories(star.products(), is_training))
        == single_pass_predictions
    )
    assert set(
        collect_predictions(categories.suggest_categories(star.products(), lit(False)))
    ) == {None}


def test_assigns_segment_to_every_buyer(spark, odd_dir):
    result_df = models.buyer_segments(spark, odd_dir)
    assert_matches_sql(result_df.drop("segment"), models_sql.BUYER_MEASURES, odd_dir)
    assert set(collect_predictions(result_df)) <= set(range(5))


def test_recommends_remaining_products_when_most_are_already_purchased(spark):
    catalogue = {f"p{i:02}" for i in range(90)}
    purchases = {
        "collector": catalogue - {"p03", "p50", "p89"},
        "completist": catalogue,
        "": {"p01", "p70"},
        "newcomer": {"p70"},
    }
    fact_rows = [
        (buyer, item_id, buyer, product, date(2017, 5, 1), None, None)
        for buyer, products in purchases.items()
        for item_id, product in enumerate([*sorted(products), None, "p70"])
    ]
    customers = create_typed_df(
        spark,
        zip(purchases, purchases),
        "customer_id string, customer_unique_id string",
    )

    recommendations = defaultdict(dict)
    for buyer, rank, product in collect_sorted_rows(
        recommend_products(create_typed_df(spark, fact_rows, FACT_SCHEMA), customers)
    ):
        recommendations[buyer][product] = rank
    for buyer, products in purchases.items():
        unpurchased = catalogue - products
        assert recommendations[buyer].keys() <= unpurchased
        assert list(recommendations[buyer].values()) == list(
            range(1, min(10, len(unpurchased)) + 1)
        )


def test_recommendations_use_full_purchase_history(spark):
    recent_products = [f"p{i}" for i in range(12)]
    purchases = {
        "one": ["tent", *recent_products],
        "other": ["piano", *recent_products],
    }
    purchases |= {f"camper {i}": ["tent", "stove"] for i in range(5)}
    purchases |= {f"player {i}": ["piano", "stool"] for i in range(5)}
    fact_rows = [
        (f"{buyer} {day}", 1, buyer, product, date(2017, 5, day), None, None)
        for buyer, products in purchases.items()
        for day, product in enumerate(products, 1)
    ]
    customers = create_typed_df(
        spark,
        zip(purchases, purchases),
        "customer_id string, customer_unique_id string",
    )
    recommendations = collect_sorted_rows(
        recommend_products(
            create_typed_df(spark, fact_rows, FACT_SCHEMA), customers, top=1
        )
    )
    assert {("one", 1, "stove"), ("other", 1, "stool")} <= set(recommendations)


@pytest.mark.parametrize(
    "query",
    [
        models.freight_model,
        models.late_delivery_model,
        models.category_imputation,
        models.buyer_segments,
        models.product_recommendations,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
