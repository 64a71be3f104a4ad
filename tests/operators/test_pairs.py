import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import col, floor, lit

from smeltery.operators import pairs
from smeltery.sources.inline import create_typed_df
from tests.comparing import collect_sorted_rows


def reference_pair_counts(memberships):
    groups = defaultdict(list)
    frequency = Counter(member for _, member in memberships)
    for group, member in sorted(memberships):
        groups[group].append(member)
    pair_counts = Counter(
        pair for members in groups.values() for pair in combinations(members, 2)
    )
    return sorted(
        (a, b, frequency[a], frequency[b], count)
        for (a, b), count in pair_counts.items()
        if count > 1
    )


@pytest.mark.parametrize("small_group", [1, 4, 100])
def test_pair_counts_match_reference_regardless_of_group_size_threshold(
    spark, monkeypatch, small_group
):
    monkeypatch.setattr(pairs, "MEMBERS_PER_BLOCK", 7)
    rng = random.Random(small_group)
    sizes = [60, 45, 30, *rng.choices([1, 2, 3, 5], k=60)]
    groups = [rng.sample(range(80), size) for size in sizes]
    memberships = {
        (group, member) for group, members in enumerate(groups) for member in members
    }
    memberships |= {(group, 0) for group in range(50)}

    df = create_typed_df(spark, memberships, "basket int, product int")
    assert collect_sorted_rows(
        pairs.find_cooccurring_pairs(df, "basket", "product", small_group)
    ) == reference_pair_counts(memberships)


def test_large_group_avoids_quadratic_pair_expansion(spark):
    products = spark.range(100_000).select(col("id").alias("product"))
    large_basket = products.withColumn("basket", lit(-1))
    two_item_baskets = products.withColumn("basket", floor(col("product") / 2))

    pairs_df = pairs.find_cooccurring_pairs(
        large_basket.union(two_item_baskets), "basket", "product"
    )
    assert collect_sorted_rows(
        pairs_df.groupBy(col("b") - col("a"), "shared").count()
    ) == [(1, 2, 50_000)]


def test_identical_large_baskets_are_not_expanded_per_basket_pair(spark):
    baskets = spark.range(100 * 240).selectExpr(
        "id DIV 240 AS basket", "id % 240 AS product"
    )
    pairs_df = pairs.find_cooccurring_pairs(baskets, "basket", "product")
    assert collect_sorted_rows(pairs_df.groupBy("shared").count()) == [
        (100, 240 * 239 // 2)
    ]
