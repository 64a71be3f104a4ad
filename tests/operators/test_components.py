import random
from itertools import pairwise

from smeltery.operators.components import connected_components
from smeltery.sources.inline import create_typed_df
from tests.comparing import collect_sorted_rows


def reference_connected_components(edges):
    component_by_node = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    return sorted(
        (node, min(members), len(members))
        for node, members in component_by_node.items()
    )


def components(spark, edges):
    return collect_sorted_rows(
        connected_components(
            create_typed_df(spark, edges, "one int, other int"), "one", "other"
        )
    )


def test_components_match_reference_for_chains_hubs_self_loops_and_random_edges(spark):
    rng = random.Random(1)
    chain_edges = list(pairwise(range(300)))
    hub_edges = [(1500, spoke) for spoke in range(1000, 1200)]
    random_edges = [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(110)
    ]
    edges = [*chain_edges, *hub_edges, *random_edges, *random_edges[:10], (3000, 3000)]
    assert components(spark, edges) == reference_connected_components(edges)


def test_ignores_edges_with_null_endpoint(spark):
    assert components(spark, [(1, None), (None, 2)]) == []
