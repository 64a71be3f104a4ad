"""Exact top-k inner product search using a Voronoi kNN join, based on Lu, Shen, Chen and Ooi (2012).

Each vector is assigned to the cell of its nearest pivot. For a query ``q`` and a vector ``x`` at distance
``d`` from its pivot ``p``, the score ``dot(q, x)`` is within ``|q| * d`` of ``dot(q, p)``. The smallest
distances in each cell therefore give a lower bound on a query's top ``k`` scores, and a vector can exceed
that bound only if it is far enough from its pivot. Queries are grouped by cell, each group receives only
the vectors that are candidates for one of its queries, and groups are scored in bounded-size tiles.

Pruning is effective on clustered vectors. On unclustered data, every group is compared with all vectors.
"""

from collections.abc import Iterator
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    count,
    desc,
    expr,
    floor,
    lit,
    row_number,
    transform,
    when,
    xxhash64,
)

from smeltery.llm.arrays import flatten_lists
from smeltery.llm.documents import deduplicate_by_key
from smeltery.llm.workspace import stored
from smeltery.operators.joins import lookup_join

# Bounds all collected and broadcast data: the pivots and k + 1 distances per pivot.
MOST_PIVOTS = 1024

# Vectors are replicated per group and queries per tile, so square tiles minimise the shuffle size.
GROUP_QUERIES = 8192
TILE_VECTORS = 8192

# The score matrix for this many queries against one tile takes 16 MB.
_QUERIES_AT_ONCE = 256

# Relative tolerance used to widen the bounds, well above floating-point rounding error.
_SLACK = 1e-9

_SCORES = "query_id long, vec_id long, score long"
_ROWS_AT_ONCE = 2048
_LOWEST = np.iinfo(np.int64).min


def quantize(vector: str, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``. Null and non-finite components become null."""

    def quantize_component(component: Column) -> Column:
        value = component.cast("double")
        return when(F.abs(value) < float("inf"), floor(value * scale))

    return transform(vector, quantize_component)


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int = 10
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``. A query never matches its own id, and ties go to
    the smaller id. Shorter vectors are zero-padded. A row is dropped if its id, its vector or any component
    is null, or if its squared norm exceeds 63 bits. Rows are deduplicated by id, keeping the greatest
    vector. Other columns are ignored.
    """
    tiled_queries, tiled_vectors = route_to_tiles(queries, candidates, k)
    tile_top_k = (
        tiled_queries.groupBy("group", "tile")
        .cogroup(tiled_vectors.groupBy("group", "tile"))
        .applyInArrow(
            lambda query_tile, vector_tile: _top_k_in_tile(query_tile, vector_tile, k),
            _SCORES,
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return tile_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def route_to_tiles(
    queries: DataFrame, candidates: DataFrame, k: int
) -> tuple[DataFrame, DataFrame]:
    """Return the queries and candidates keyed by ``group`` and ``tile``.

    A group's candidates are hash-partitioned into as few tiles as needed. Its queries are replicated to each.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    sc = candidates.sparkSession.sparkContext
    candidates = _filter_valid_vectors(candidates)
    n_candidates = candidates.count()
    sample = (
        candidates.orderBy(xxhash64("vec_id"))
        .limit(min(isqrt(n_candidates) + 1, MOST_PIVOTS))
        .toArrow()
    )
    pivots = sc.broadcast(
        _to_matrix(sample["vector"]) if n_candidates else np.zeros((1, 1))
    )

    assign_args = (
        partial(_assign_cells, pivots),
        "vec_id long, vector array<long>, cell long, distance double",
    )
    vectors = stored(candidates.mapInArrow(*assign_args), "cells")
    groups = _group_queries(
        stored(_filter_valid_vectors(queries).mapInArrow(*assign_args), "queries")
    )

    cell_stats = sc.broadcast(_summarize_cells(vectors, len(pivots.value), k))
    cell_bounds = groups.groupBy("group").applyInArrow(
        lambda group: _find_candidate_cells(group, pivots.value, *cell_stats.value),
        "group long, cell long, from_distance double",
    )
    vector_rows = lookup_join(
        vectors, stored(cell_bounds, "needs"), "cell", "inner"
    ).filter("distance >= from_distance")
    tiles = stored(
        vector_rows.groupBy("group").agg(
            ceil(count("*") / TILE_VECTORS).alias("tiles")
        ),
        "tiles",
    )
    query_rows = lookup_join(groups, tiles, "group", "inner")
    vector_rows = lookup_join(vector_rows, tiles, "group", "inner")
    return (
        query_rows.selectExpr(
            "group", "explode(sequence(0L, tiles - 1)) AS tile", "vec_id", "vector"
        ),
        vector_rows.selectExpr(
            "group", "pmod(xxhash64(vec_id), tiles) AS tile", "vec_id", "vector"
        ),
    )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    rows = rows.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    return deduplicate_by_key(rows, "vec_id", "vector").filter(squared_norm < 2.0**63)


def _group_queries(queries: DataFrame) -> DataFrame:
    """Range-partition the queries into groups by cell, splitting large cells across several groups.

    Small groups have tighter bounds and large ones replicate fewer vectors, so group size and count both
    grow with the number of queries.
    """
    group_size = min(isqrt(_QUERIES_AT_ONCE * queries.count()) + 1, GROUP_QUERIES)
    cell_offset = F.sum("count").over(Window.orderBy("cell")) - col("count")
    cells = queries.groupBy("cell").count().withColumn("before", cell_offset)
    group = expr(f"(before + pmod(xxhash64(vec_id), count)) DIV {group_size}")
    return queries.join(broadcast(cells), "cell").select(
        group.alias("group"), "vec_id", "vector"
    )


def _summarize_cells(
    vectors: DataFrame, n_cells: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cell's k + 1 smallest pivot distances (one may be a self-match) and its radius."""
    rank = row_number().over(Window.partitionBy("cell").orderBy("distance"))
    closest = (
        vectors.select("cell", "distance", rank.alias("place"))
        .filter(col("place") <= k + 1)
        .toArrow()
    )
    farthest = (
        vectors.groupBy("cell").agg(F.max("distance").alias("distance")).toArrow()
    )
    min_distances = np.full((n_cells, k + 1), np.inf)
    radii = np.full(n_cells, -np.inf)
    min_distances[closest["cell"].to_numpy(), closest["place"].to_numpy() - 1] = (
        closest["distance"].to_numpy()
    )
    radii[farthest["cell"].to_numpy()] = farthest["distance"].to_numpy()
    return min_distances, radii


def _assign_cells(
    pivots: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in pa.table(batch).to_batches(_ROWS_AT_ONCE):
            vectors, centres = _pad_to_same_width(
                _to_matrix(rows["vector"]).astype(float), pivots.value.astype(float)
            )
            cell = np.argmin((centres**2).sum(axis=1) - 2 * vectors @ centres.T, axis=1)
            distance = np.linalg.norm(vectors - centres[cell], axis=1)
            yield rows.append_column("cell", pa.array(cell)).append_column(
                "distance", pa.array(distance)
            )


def _find_candidate_cells(
    group: pa.Table, pivots: np.ndarray, min_distances: np.ndarray, radii: np.ndarray
) -> pa.Table:
    """Return the cells a group must search, each with the minimum pivot distance a candidate must have."""
    chunks = group.to_batches(_QUERIES_AT_ONCE)
    bounds = np.min(
        [
            _pruning_lower_bounds(_to_matrix(chunk["vector"]), pivots, min_distances)
            for chunk in chunks
        ],
        axis=0,
    )
    cells = np.flatnonzero(bounds <= radii)
    group_ids = pa.repeat(group["group"][0], len(cells))
    return pa.table({"group": group_ids, "cell": cells, "from_distance": bounds[cells]})


def _pruning_lower_bounds(
    queries: np.ndarray, pivots: np.ndarray, min_distances: np.ndarray
) -> np.ndarray:
    queries, pivots = (
        matrix.astype(float) for matrix in _pad_to_same_width(queries, pivots)
    )
    norms = np.maximum(np.linalg.norm(queries, axis=1, keepdims=True), 1) * (1 + _SLACK)
    pivot_scores = queries @ pivots.T
    k = min_distances.shape[1] - 1
    min_scores = (pivot_scores[:, :, None] - norms[:, :, None] * min_distances).reshape(
        len(queries), -1
    )
    thresholds = -np.partition(-min_scores, k, axis=1)[:, k : k + 1]
    return ((thresholds - pivot_scores) / norms).min(axis=0) - _SLACK * (
        1 + np.linalg.norm(pivots, axis=1).max()
    )


def _top_k_in_tile(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    vectors = vectors.sort_by("vec_id")
    ids = vectors["vec_id"].to_numpy()
    matrix = _to_matrix(vectors["vector"])
    chunks = (
        queries.slice(start, _QUERIES_AT_ONCE)
        for start in range(0, len(queries), _QUERIES_AT_ONCE)
    )
    return pa.concat_tables(_best(chunk, ids, matrix, k) for chunk in chunks)


def _best(queries: pa.Table, ids: np.ndarray, vectors: np.ndarray, k: int) -> pa.Table:
    """Return the top ``k`` vectors for each query. ``vectors`` must be sorted by id."""
    query_ids = queries["vec_id"].to_numpy()
    scores = _inner_products(
        *_pad_to_same_width(_to_matrix(queries["vector"]), vectors)
    )
    scores[query_ids[:, None] == ids] = _LOWEST
    selected = scores > _LOWEST
    if len(ids) > k:
        kth_score = np.partition(scores, -k, axis=1)[:, -k, None]
        above = scores > kth_score
        tied = scores == kth_score
        n_remaining = k - above.sum(axis=1, keepdims=True)
        selected &= above | tied & (
            np.cumsum(tied, axis=1, dtype=np.int32) <= n_remaining
        )
    query_idx, vec_idx = np.nonzero(selected)
    return pa.table(
        {
            "query_id": query_ids[query_idx],
            "vec_id": ids[vec_idx],
            "score": scores[query_idx, vec_idx],
        }
    )


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products, using much faster float64 arithmetic when it is exact (53 bits)."""
    if (
        int(np.abs(left).max(initial=0))
        * int(np.abs(right).max(initial=0))
        * left.shape[1]
        < 1 << 53
    ):
        return (left.astype(float) @ right.astype(float).T).astype(np.int64)
    return left @ right.T


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values, offsets = flatten_lists(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _pad_to_same_width(*matrices: np.ndarray) -> list[np.ndarray]:
    width = max(matrix.shape[1] for matrix in matrices)
    return [
        np.pad(matrix, ((0, 0), (0, width - matrix.shape[1]))) for matrix in matrices
    ]
