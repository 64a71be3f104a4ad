import numpy as np
import pytest

from smeltery.llm import neighbours, queries, queries_sql
from smeltery.llm.neighbours import quantize, route_to_tiles, top_inner_products
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.llm.corpora import with_conflicting_columns


def table(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "vec_id long, vector array<long>")
    )


def brute_force_knn(query_vectors, vectors, k):
    for query_id, query in sorted(query_vectors.items()):
        scores = [
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


def clustered():
    rng = np.random.default_rng(1)
    centroids = np.eye(12, dtype=int)[np.arange(900) % 12] * 1000
    return dict(enumerate((centroids + rng.integers(-9, 9, (900, 12))).tolist()))


def generate_vectors_with_duplicates():
    rng = np.random.default_rng(2)
    vectors = rng.integers(-4, 5, (600, 6)) * rng.integers(0, 30, (600, 1))
    vectors[::3] = vectors[1]
    return dict(enumerate(vectors.tolist()))


@pytest.fixture
def small_tiles(monkeypatch):
    monkeypatch.setattr(neighbours, "GROUP_QUERIES", 8)
    monkeypatch.setattr(neighbours, "TILE_VECTORS", 150)


@pytest.mark.parametrize(
    "vectors",
    [clustered(), generate_vectors_with_duplicates()],
    ids=["clustered", "scattered"],
)
def test_top_k_matches_brute_force(spark, small_tiles, vectors):
    query_vectors = {
        vec_id: vector for vec_id, vector in vectors.items() if vec_id % 7 == 0
    }
    result_df = top_inner_products(
        table(spark, query_vectors.items()), table(spark, vectors.items()), 5
    )
    assert collect_sorted_rows(result_df) == list(
        brute_force_knn(query_vectors, vectors, 5)
    )


def test_routing_prunes_distant_clusters_per_query_group(spark, small_tiles):
    vectors_df = table(spark, clustered().items())
    routed_queries_df, candidates_df = route_to_tiles(
        vectors_df.filter("vec_id % 7 = 0"), vectors_df, 5
    )
    assert (
        candidates_df.count()
        < 0.5 * 900 * routed_queries_df.select("group").distinct().count()
    )
    full_scan_tiles = 900 / neighbours.TILE_VECTORS
    assert (
        routed_queries_df.count()
        < 0.6 * full_scan_tiles * routed_queries_df.select("vec_id").distinct().count()
    )


def test_large_query_set_uses_few_groups_and_matches_brute_force(spark):
    vectors = clustered()
    vectors_df = table(spark, vectors.items())
    assert (
        route_to_tiles(vectors_df, vectors_df, 3)[0].select("group").distinct().count()
        == 2
    )
    assert collect_sorted_rows(top_inner_products(vectors_df, vectors_df, 3)) == list(
        brute_force_knn(vectors, vectors, 3)
    )


def test_handles_edge_case_vectors(spark):
    valid_vectors = {1: [2**31, 1], 2: [2**31 - 1, 3, 5], 3: [], 4: [0, 0], 5: [-1]}
    edge_case_rows = [
        (None, [1]),
        (6, None),
        (7, [1, None]),
        (8, [2**40]),
        (5, [-1]),
        (5, [-2]),
    ]
    vectors_df = table(spark, [*valid_vectors.items(), *edge_case_rows])
    assert collect_sorted_rows(top_inner_products(vectors_df, vectors_df)) == list(
        brute_force_knn(valid_vectors, valid_vectors, 10)
    )


def test_quantize_floors_finite_values_and_maps_non_finite_to_null(spark):
    df = spark.createDataFrame(
        [([0.5, -0.0001, float("nan"), float("-inf"), None],)], "v array<float>"
    )
    assert df.select(quantize("v", 1024)).first()[0] == [512, -1, None, None, None]


def test_empty_queries_or_vectors_return_no_rows(spark):
    vectors_df = table(spark, [(1, [1]), (2, [2])])
    empty_df = table(spark, [])
    assert (
        top_inner_products(vectors_df, empty_df).isEmpty()
        and top_inner_products(empty_df, vectors_df).isEmpty()
    )


def test_nearest_embeddings_matches_reference_sql(spark, sample_dir):
    result_df = queries.nearest_embeddings(spark, sample_dir)
    assert_matches_sql(result_df, queries_sql.NEAREST_EMBEDDINGS, sample_dir)
