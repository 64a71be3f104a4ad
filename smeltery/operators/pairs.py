"""Exact co-occurrence counts for pairs of members that share at least two groups.

Enumerating the pairs within each group is quadratic in the size of the largest group, and nearly all of
a very large group's pairs occur nowhere else. Each membership is therefore expanded from its cheaper side,
following Chiba and Nishizeki, "Arboricity and subgraph listing algorithms" (1985):

* A membership is *direct* if its group is small, or no larger than the number of groups that the member
  belongs to. It is paired with the group's other members.
* The remaining, *indirect* members of a large group are joined to their other groups instead. Two of them
  are paired only if they also co-occur in one of those, that is, only if they share at least two groups.

Indirect expansion produces a pair once for every other group that contains it. Its cost is therefore computed
first, and a group that overlaps many others, such as a repeated bulk order, falls back to direct pairing.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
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
    struct,
    xxhash64,
)

from smeltery.operators.joins import lookup_join
from smeltery.tables.scratch import materialize

# Performance tuning only. Neither value affects the result.
SMALL_GROUP = 32
MEMBERS_PER_BLOCK = 1024


def find_cooccurring_pairs(
    memberships: DataFrame,
    group: str,
    member: str,
    small_group_size: int = SMALL_GROUP,
    min_percent: int = 0,
) -> DataFrame:
    """Find pairs ``a < b`` that share two or more groups, given distinct, non-null (group, member) rows.

    ``shared`` counts the groups containing both members, ``groups_a`` and ``groups_b`` those containing each.
    Only pairs that share at least ``min_percent`` percent of each member's groups are returned.
    """
    edges = memberships.select(col(group).alias("group"), col(member).alias("member"))
    frequencies = (
        edges.groupBy("member")
        .agg(count("*").alias("groups"))
        .filter(col("groups") > 1)
    )
    edges = lookup_join(edges, frequencies, "member", "inner")
    sizes = edges.groupBy("group").agg(count("*").alias("size")).filter(col("size") > 1)
    is_direct = col("size") <= greatest(col("groups"), lit(small_group_size))
    edges = materialize(
        lookup_join(edges, sizes, "group", "inner").withColumn("direct", is_direct),
        "memberships",
    )
    expensive_groups = materialize(_find_expensive_groups(edges), "costly").withColumn(
        "costly", lit(True)
    )
    edges = lookup_join(edges, expensive_groups, "group").withColumn(
        "direct", coalesce("costly", "direct")
    )

    # A pair's count is bounded by its rarer member's, so prune pairs that can't reach min_percent before the shuffle.
    frequency_cols = "left.groups", "right.groups"
    is_candidate = (
        least(*frequency_cols) * 100 >= greatest(*frequency_cols) * min_percent
    )
    is_ordered = col("left.member") < col("right.member")
    expanded = _expand_indirect_memberships(edges)
    direct_pairs = _join_in_blocks(edges.filter("direct"), edges, ["group"]).filter(
        is_ordered | ~col("right.direct")
    )
    indirect_pairs = (
        _join_in_blocks(expanded, expanded, ["group", "other"])
        .filter(is_ordered & is_candidate)
        .distinct()
    )

    return (
        direct_pairs.filter(is_candidate)
        .unionByName(indirect_pairs)
        .select(
            least("left", "right").alias("first"),
            greatest("left", "right").alias("second"),
        )
        .groupBy(
            col("first.member").alias("a"),
            col("second.member").alias("b"),
            col("first.groups").alias("groups_a"),
            col("second.groups").alias("groups_b"),
        )
        .agg(count("*").alias("shared"))
        .filter(
            f"shared > 1 AND shared * 100 >= greatest(groups_a, groups_b) * {min_percent}"
        )
    )


def _expand_indirect_memberships(edges: DataFrame) -> DataFrame:
    """Expand each indirect membership to one row per ``other`` group that its member belongs to."""
    other_groups = edges.select(
        "member", col("group").alias("other"), col("size").alias("other_size")
    )
    return (
        edges.filter("not direct")
        .join(other_groups, "member")
        .filter(col("other") != col("group"))
        .withColumn("size", least("size", "other_size"))
    )


def _find_expensive_groups(edges: DataFrame) -> DataFrame:
    overlaps = _expand_indirect_memberships(edges).groupBy("group", "other").count()
    indirect_costs = overlaps.groupBy("group").agg(
        F.sum(F.pow("count", 2)).alias("detour")
    )
    direct_costs = (
        edges.filter("not direct").groupBy("group").agg(F.sum("size").alias("own"))
    )
    return (
        indirect_costs.join(direct_costs, "group")
        .filter("detour >= own")
        .select("group")
    )


def _join_in_blocks(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Join memberships on a salted key, splitting large groups into blocks to spread their pairs across tasks."""
    num_blocks = ceil(col("size") / MEMBERS_PER_BLOCK)
    payload = struct("member", "groups", "direct")
    left = left.select(
        *on,
        explode(sequence(lit(0), num_blocks - 1)).alias("block"),
        payload.alias("left"),
    )
    right = right.select(
        *on, pmod(xxhash64("member"), num_blocks).alias("block"), payload.alias("right")
    )
    return left.join(right.hint("merge"), [*on, "block"]).select(
        "group", "left", "right"
    )
