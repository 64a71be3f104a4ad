"""Near-duplicate clustering using banded BagMinHash signatures and exact multiset overlaps.

Candidate pairs within an LSH bucket are never materialised. Buckets with the same minimum document id, the
*pivot*, are merged into a *star* cluster, and each star is verified exactly:

1. Each member is compared with the pivot. Matching members form the *core* and need no pairwise
   comparison, so a group of close duplicates takes linear time regardless of its size.
2. The remaining members are compared with all members, in bounded-size tiles that return spanning edges.
3. Oversized stars, caused by boilerplate shared across unrelated documents, are split first. Similar bags
   must share one of their rarest shingles (prefix filtering), so regrouping by those loses no edges.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from smeltery.llm.arrays import changed, flatten_lists, parent_indices
from smeltery.llm.documents import select_texts, without
from smeltery.llm.rare_shingles import rare_shingles
from smeltery.llm.shingles import compute_lsh_signatures, build_shingle_bags
from smeltery.llm.workspace import Workspace, stored
from smeltery.operators.components import connected_components
from smeltery.operators.joins import broadcast_if_small, lookup_join

SIGNATURE_SIZE = 160

# Maximum false negative rate: the probability that a pair exactly at the threshold shares no band.
MISS_RATE = 1e-5

# A tile compares two blocks of about this many shingles. A block holds from 8 long to 256 short documents.
BLOCK_SHINGLES = 1 << 17

_MATRIX_COLUMNS = 4096


def cluster_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, words: int = 5
) -> DataFrame:
    """Return each ``doc_id`` with ``class_id``, the minimum id in its component of the similarity graph.

    Two documents are similar if the weighted Jaccard similarity of their shingles of ``words`` words is at
    least ``threshold``. Case and punctuation are ignored. A shorter text forms a single shingle. Texts
    without words, including null and empty texts, are similar only if they are equal. Null and duplicate
    ids are handled as in the rest of the package.
    """
    texts = select_texts(docs)
    with Workspace() as workspace:
        signatures = workspace.store(
            compute_lsh_signatures(texts, words, *choose_lsh_params(threshold)),
            "signatures",
        )
        canonical = signatures.groupBy("digest").agg(F.min("doc_id").alias("node"))
        doc_nodes = workspace.store(
            lookup_join(signatures, canonical, "digest").select("doc_id", "node"),
            "copies",
        )

        deduplicated = signatures.join(
            broadcast_if_small(doc_nodes.filter("doc_id != node")), "doc_id", "anti"
        )
        band_keys = deduplicated.select("doc_id", "size", explode("bands").alias("key"))
        stars = workspace.store(
            _build_star_clusters(band_keys, F.min("doc_id")), "stars"
        )
        candidates = texts.join(
            broadcast_if_small(stars.select("doc_id")), "doc_id", "semi"
        )
        bags = workspace.store(build_shingle_bags(candidates, words), "bags")

        stars = workspace.store(
            _split_oversized_stars(stars, bags, threshold, workspace), "stars"
        )
        members = workspace.store(
            _compare_with_pivots(stars, bags, threshold), "members"
        )
        edges = (
            members.filter("core")
            .select("doc_id", "pivot")
            .union(_find_tile_edges(members, bags, threshold))
        )
        clusters = lookup_join(
            doc_nodes, connected_components(edges, "doc_id", "pivot"), "node"
        )
        return stored(
            clusters.select("doc_id", coalesce("component", "node").alias("class_id")),
            "classes",
        )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, words: int = 5
) -> DataFrame:
    """Keep the document with the minimum id in each cluster, preserving all columns."""
    return without(
        docs,
        cluster_near_duplicates(docs, threshold, words).filter("doc_id != class_id"),
    )


def choose_lsh_params(threshold: float) -> tuple[int, int]:
    """Return the number of bands and rows per band, using the most rows that satisfy ``MISS_RATE``."""
    for rows in range(SIGNATURE_SIZE, 0, -1):
        if (
            0 < threshold <= 1
            and (1 - threshold**rows) ** (SIGNATURE_SIZE // rows) <= MISS_RATE
        ):
            return SIGNATURE_SIZE // rows, rows
    raise ValueError(f"expected a similarity threshold from 0.07 to 1, got {threshold}")


def _build_star_clusters(
    doc_keys: DataFrame, pivot: Column, member_filter: Column | str = "true"
) -> DataFrame:
    """Return the ``pivot``, ``doc_id`` and ``size`` of documents that share a key, including the pivots."""
    aggregates = (
        pivot.alias("pivot"),
        count("*").alias("holders"),
        F.min("size").alias("smallest"),
    )
    shared_keys = doc_keys.groupBy("key").agg(*aggregates).filter("holders > 1")
    members = lookup_join(doc_keys, shared_keys, "key", "inner").filter(member_filter)
    return members.select("pivot", "doc_id", "size").distinct()


def _block_fill_fraction() -> Column:
    return least(greatest(col("size") / BLOCK_SHINGLES, lit(1 / 256)), lit(1 / 8))


def _split_oversized_stars(
    stars: DataFrame, bags: DataFrame, threshold: float, workspace: Workspace
) -> DataFrame:
    """Regroup stars larger than one block by rare shingles, using the most typical member as the pivot."""
    oversized = (
        stars.groupBy("pivot")
        .agg(F.sum(_block_fill_fraction()).alias("blocks"))
        .filter("blocks > 1")
    )
    oversized = workspace.store(oversized.select("pivot"), "crowded")
    member_ids = broadcast_if_small(
        lookup_join(stars, oversized, "pivot", "semi").select("doc_id")
    )
    member_bags = workspace.store(bags.join(member_ids, "doc_id", "semi"), "crowd")
    # Positional filter: two bags overlap by at most the shingles remaining from their first shared key onward.
    can_match = (
        col("left") * (1 + threshold) + 1e-6
        >= (col("size") + col("smallest")) * threshold
    )
    pivot = F.min(struct("oddness", "doc_id")).getField("doc_id")
    split_stars = _build_star_clusters(
        workspace.store(rare_shingles(member_bags, threshold), "rare"), pivot, can_match
    )
    return lookup_join(stars, oversized, "pivot", "anti").union(split_stars).distinct()


def _compare_with_pivots(
    stars: DataFrame, bags: DataFrame, threshold: float
) -> DataFrame:
    """Return the non-pivot members, with a ``core`` flag marking those similar to their pivot."""
    members = broadcast_if_small(stars.filter("doc_id != pivot")).join(
        bags.drop("size"), "doc_id"
    )
    pivots = bags.select(col("doc_id").alias("pivot"), col("bag").alias("pivot_bag"))
    overlap = size(array_intersect("bag", "pivot_bag"))
    is_core = overlap / (col("size") + size("pivot_bag") - overlap) >= threshold
    return lookup_join(members, pivots, "pivot", "inner").select(
        "pivot", "doc_id", "size", is_core.alias("core")
    )


def _find_tile_edges(
    members: DataFrame, bags: DataFrame, threshold: float
) -> DataFrame:
    """Hash-partition each star into blocks, core blocks last, and compare all pairs except core with core."""
    is_core = col("core")
    block_counts = members.groupBy("pivot").agg(
        ceil(F.sum(when(~is_core, _block_fill_fraction()).otherwise(0))).alias(
            "outer_blocks"
        ),
        ceil(F.sum(when(is_core, _block_fill_fraction()).otherwise(0))).alias(
            "core_blocks"
        ),
        count("*").alias("members"),
    )
    n_outer = col("outer_blocks")
    doc_hash = xxhash64("doc_id")
    block = when(is_core, n_outer + pmod(doc_hash, "core_blocks")).otherwise(
        pmod(doc_hash, n_outer)
    )
    paired_blocks = sequence(
        lit(0), when(is_core, n_outer).otherwise(n_outer + col("core_blocks")) - 1
    )
    unresolved = lookup_join(
        members,
        block_counts.filter("outer_blocks > 0 AND members > 1"),
        "pivot",
        "inner",
    )
    tiles = (
        broadcast_if_small(unresolved)
        .join(bags.drop("size"), "doc_id")
        .select(
            "pivot",
            "doc_id",
            "bag",
            block.alias("block"),
            explode(paired_blocks).alias("partner"),
        )
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .groupBy("pivot", "low", "high")
    )
    return tiles.applyInArrow(
        lambda tile: _find_spanning_edges(tile, threshold),
        "doc_id long, linked_to long",
    )


def _find_spanning_edges(tile: pa.Table, threshold: float) -> pa.Table:
    hashes, offsets = flatten_lists(tile["bag"])
    ids = tile["doc_id"].to_numpy()
    sizes = np.diff(offsets)
    overlaps = _count_pairwise_overlaps(hashes, offsets)
    is_similar = overlaps / (sizes[:, None] + sizes - overlaps) >= threshold
    roots = np.arange(len(ids))
    while (
        (min_roots := np.where(is_similar, roots, roots[:, None]).min(axis=1)) < roots
    ).any():
        roots = min_roots[min_roots]
    return pa.table({"doc_id": ids, "linked_to": ids[roots]}).filter(ids != ids[roots])


def _count_pairwise_overlaps(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the hashes shared by each pair of bags, using products of the bag-by-hash incidence matrix."""
    order = np.argsort(hashes)
    is_run_start = changed(hashes[order])
    is_shared = ~(is_run_start & np.roll(is_run_start, -1))
    rows = parent_indices(offsets)[order[is_shared]]
    columns = np.cumsum(is_run_start[is_shared]) - 1
    overlaps = np.zeros((len(offsets) - 1,) * 2)
    for start in range(0, columns.max(initial=-1) + 1, _MATRIX_COLUMNS):
        chunk = slice(*np.searchsorted(columns, [start, start + _MATRIX_COLUMNS]))
        matrix = np.zeros((len(overlaps), columns[chunk][-1] - start + 1), np.float32)
        matrix[rows[chunk], columns[chunk] - start] = 1
        overlaps += matrix @ matrix.T
    return overlaps
