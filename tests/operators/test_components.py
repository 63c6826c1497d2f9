import random

import pytest

from logfold.operators.components import connected_components
from logfold.settings import SMALL_GRAPH_EDGES
from tests.support import make_dataframe, find_connected_components, collect_tuples

chance = random.Random(4)
GRAPHS = {
    "none": [],
    "loop": [(1, 1)],
    "chain": [(n, n + 1) for n in range(300)],
    "star": [(0, n) for n in range(200)] + [(5, 0), (500, 501)],
    "sparse": [(chance.randrange(300), chance.randrange(300)) for _ in range(160)],
}


def compute_components(spark, edges):
    nodes_by_component = {}
    for node, component in collect_tuples(
        connected_components(make_dataframe(spark, edges, "a int, b int"))
    ):
        nodes_by_component.setdefault(component, []).append(node)
    assert all(component in nodes for component, nodes in nodes_by_component.items())
    return sorted(map(sorted, nodes_by_component.values()))


def compute_expected_components(edges):
    return sorted(
        map(sorted, find_connected_components((a, b) for a, b in edges if a != b))
    )


@pytest.mark.parametrize("edges", GRAPHS.values(), ids=GRAPHS)
def test_components_match_reference_implementation(spark, edges):
    assert compute_components(spark, edges) == compute_expected_components(edges)


def test_finds_components_using_only_contraction(spark, configure):
    configure(SMALL_GRAPH_EDGES.name, 0)
    assert compute_components(spark, GRAPHS["sparse"]) == compute_expected_components(
        GRAPHS["sparse"]
    )


def test_handles_high_degree_node_without_broadcasts(spark, as_if_large):
    assert compute_components(spark, GRAPHS["star"]) == compute_expected_components(
        GRAPHS["star"]
    )
