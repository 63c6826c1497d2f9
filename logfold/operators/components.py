"""Connected components by iterative graph contraction.

Follows Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from logfold.operators.joins import Lookup
from logfold.settings import SMALL_GRAPH_EDGES
from logfold.sources.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in edges (`a`, `b`) with a representative node of its `component`.

    Self-loops are ignored. Each iteration merges every node into the lowest-hash node among itself
    and its neighbors. This removes a constant fraction of nodes on average, so the iteration count
    is logarithmic in graph size, even for a long chain. Neighbors are aggregated, never collected,
    so there is no limit on node degree. Overhead would dominate the final iterations, so once the
    edge count is small enough, the remaining graph is resolved in one step with union-find.
    """
    small_graph_threshold = SMALL_GRAPH_EDGES.get(edges.sparkSession)
    graph = materialize(_simplify_edges(edges))
    merge_history: list[DataFrame] = []
    for seed in count():
        merge_targets = Lookup(_find_merge_targets(graph, seed), "node")
        merge_history.append(merge_targets.rows)
        graph = materialize(
            _simplify_edges(
                _rename(
                    _rename(graph, "a", "b", merge_targets), "b", "a", merge_targets
                )
            )
        )
        if graph.count() <= small_graph_threshold:
            break

    labels = _run_union_find(graph)
    for node_mapping in reversed(merge_history):
        final_labels = Lookup(
            labels.selectExpr("node AS component", "component AS final"), "component"
        )
        joined = final_labels.join(node_mapping, "left", spread_by=["node"])
        labels = joined.select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate undirected edges."""
    non_loop_edges = edges.filter("a <> b")
    return non_loop_edges.selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    ).distinct()


def _find_merge_targets(graph: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-hash node among itself and its neighbors."""
    rank_a, rank_b = (xxhash64(lit(seed), endpoint) for endpoint in "ab")
    candidates = graph.select(
        explode(array("a", "b")).alias("node"),
        least(rank_a, rank_b).alias("rank"),
        when(rank_a <= rank_b, col("a")).otherwise(col("b")).alias("component"),
    )
    merge_target = F.min(struct("rank", "component"))["component"]
    return candidates.groupBy("node").agg(merge_target.alias("component"))


def _rename(
    graph: DataFrame, endpoint: str, other_endpoint: str, merge_targets: Lookup
) -> DataFrame:
    joined = merge_targets.join(
        graph.withColumnRenamed(endpoint, "node"), spread_by=[other_endpoint]
    )
    return joined.select(col("component").alias(endpoint), other_endpoint)


def _run_union_find(edges: DataFrame) -> DataFrame:
    """Compute the connected components of a small graph with union-find on a single partition."""

    def label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents, node_type = {}, None

        def find_root(node):
            while parents.setdefault(node, node) != node:
                parents[node] = parents[parents[node]]
                node = parents[node]
            return node

        for batch in batches:
            node_type = batch["a"].type
            for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
                parents[find_root(a)] = find_root(b)
        if nodes := list(parents):
            columns = [
                pa.array(nodes, node_type),
                pa.array(map(find_root, nodes), node_type),
            ]
            yield pa.record_batch(columns, names=["a", "b"])

    return (
        edges.coalesce(1)
        .mapInArrow(label_components, edges.schema)
        .toDF("node", "component")
    )
