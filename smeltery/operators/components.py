"""Connected components by randomized contraction.

Each iteration merges every node into its neighbour with the smallest hash, which shrinks any graph by a
constant factor on average. The number of iterations is therefore logarithmic even for a long chain, and
each processes less data than the last. See Bögeholz, Brand and Todor, "In-database connected component
analysis" (2020). A node's neighbours are only ever aggregated, so high-degree nodes don't cause skew.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from smeltery.operators.joins import lookup_join
from smeltery.tables.scratch import materialize, materialize_with_count


def connected_components(
    edges: DataFrame, source_col: str, target_col: str
) -> DataFrame:
    """Return each ``node`` of an undirected graph with its ``component`` (minimum node id) and component ``size``."""
    edges = edges.select(
        col(source_col).alias("u"), col(target_col).alias("v")
    ).dropna()
    edges = materialize(edges, "edges")

    contractions = []
    for iteration in count():
        # Use each seed twice, so the second iteration merges the nodes that the first left around a hub.
        node_to_root = materialize(
            _find_min_neighbours(edges, seed=iteration // 2), "contraction"
        )
        contractions.append(node_to_root)
        edges, num_edges = materialize_with_count(
            _contract_edges(edges, node_to_root), "edges"
        )
        if num_edges == 0:
            break

    roots = contractions.pop()
    for node_to_root in reversed(contractions):
        final_roots = roots.select(
            col("node").alias("root"), col("root").alias("later_root")
        )
        roots = lookup_join(node_to_root, final_roots, "root")
        roots = roots.select("node", coalesce("later_root", "root").alias("root"))

    roots = materialize(roots, "components") if contractions else roots
    components = roots.groupBy("root").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(roots, components, "root").drop("root")


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        struct(xxhash64(lit(seed), name).alias("hash"), col(name).alias("id"))
        for name in "uv"
    ]
    return (
        edges.select(
            explode(array("u", "v")).alias("node"), least(*endpoints).alias("least")
        )
        .groupBy("node")
        .agg(F.min("least").getField("id").alias("root"))
    )


def _contract_edges(edges: DataFrame, node_to_root: DataFrame) -> DataFrame:
    for endpoint in "uv":
        edges = lookup_join(
            edges, node_to_root.toDF(endpoint, f"root_{endpoint}"), endpoint, "inner"
        )
    return (
        edges.filter(col("root_u") != col("root_v"))
        .select(
            least("root_u", "root_v").alias("u"),
            greatest("root_u", "root_v").alias("v"),
        )
        .distinct()
    )
