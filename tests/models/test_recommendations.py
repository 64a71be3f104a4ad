from datetime import date

from smeltery.models import recommendations
from smeltery.sources.inline import create_typed_df
from smeltery.star import FACT_SCHEMA
from tests.comparing import collect_sorted_rows


def test_partition_count_scales_with_workload_without_changing_recommendations(
    spark, monkeypatch
):
    purchases = {f"buyer {n}": [n % 40, n * n % 40] for n in range(60)} | {
        "collector": range(25)
    }
    fact_rows = [
        (buyer, item_id, buyer, f"p{product}", date(2017, 5, 1), None, None)
        for buyer, products in purchases.items()
        for item_id, product in enumerate(products)
    ]
    facts = create_typed_df(spark, fact_rows, FACT_SCHEMA)
    customers = create_typed_df(
        spark,
        zip(purchases, purchases),
        "customer_id string, customer_unique_id string",
    )
    expected = collect_sorted_rows(recommendations.recommend_products(facts, customers))
    assert len(expected) == 10 * len(purchases)

    monkeypatch.setattr(recommendations, "OFFERS_PER_TASK", 30)
    result_df = recommendations.recommend_products(facts, customers)
    assert result_df.rdd.getNumPartitions() > len(expected) // 30
    assert collect_sorted_rows(result_df) == expected
