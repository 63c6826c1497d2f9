"""Near-duplicate detection for embeddings using a random-projection forest; see `spill_trees`.

Identical vectors are deduplicated into one node. The top levels of each tree are split across the
cluster, several per pass, until a cell fits in a single task, which builds its subtree. Vectors
with a near neighbour in a leaf are then verified per leaf. A pair is counted only in the first leaf
containing both, so each task emits a count and one edge per vector instead of listing all pairs.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import batched, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    equal_null,
    exists,
    explode,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from logfold.llm.frames import (
    compute_components,
    replicate_to_tiles,
    salted_join,
    with_components,
)
from logfold.llm.spill_trees import (
    SpillForestConfig,
    plan_splits,
    route_rows,
    find_component_roots,
    normalize_rows,
)
from logfold.sources.workspace import materialize, materialized

DEFAULT_FOREST_CONFIG = SpillForestConfig()
WAVE_BYTES = 1 << 30

_BYTES_PER_ELEMENT = 8
_LEVELS_PER_PASS = 6
_SAMPLE_PER_CELL = 2048


@materialized
def near_duplicate_vectors(
    embeddings: DataFrame,
    forest: SpillForestConfig = DEFAULT_FOREST_CONFIG,
    wave_bytes: int = WAVE_BYTES,
) -> DataFrame:
    """Cluster near duplicates, returning `vec_id`, `n_links`, `component_id` and `kept` per row.

    The input has `vec_id`, `embedding` and `label` columns. Vectors with the same label and
    dimension are linked if they share a leaf and their double-precision cosine similarity meets the
    threshold. Each connected component is identified by its lowest id, which is marked as kept.

    A row has no links if its label is null, or its vector is null, empty, all zeros or has a null
    or non-finite element. Duplicate rows link to each other and get the same result. Rows with a
    null id are linked as usual, but are kept only if their component has no non-null id.

    Each tree shuffles its own copy of the vectors. To limit disk usage, trees are built in batches
    whose copies fit in `wave_bytes`, with at least one tree per batch. Results are unaffected.
    """
    has_non_finite = exists(
        "embedding", lambda x: x.isNull() | (F.abs(x) >= float("inf"))
    )
    is_valid = (
        isnotnull("label") & ~has_non_finite & exists("embedding", lambda x: x != 0)
    )
    digest = struct(*(xxhash64(lit(seed), "label", "embedding") for seed in range(2)))
    hashed = embeddings.select(
        col("vec_id").cast("bigint"),
        "label",
        "embedding",
        when(is_valid, digest).alias("digest"),
    )
    grouped = hashed.filter(isnotnull("digest")).groupBy("digest", "label", "embedding")
    nodes = grouped.agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    nodes = materialize(nodes.withColumn("node", monotonically_increasing_id()))

    tree_bytes = _BYTES_PER_ELEMENT * (
        nodes.agg(F.sum(F.size("embedding"))).first()[0] or 1
    )
    tree_batches = batched(range(1, forest.trees + 1), max(wave_bytes // tree_bytes, 1))
    leaves = reduce(
        DataFrame.unionByName,
        (_build_trees(nodes, forest, trees) for trees in tree_batches),
    )
    verified = materialize(_verify_links(leaves, nodes, forest))
    components = compute_components(verified.selectExpr("node AS a", "root AS b"))
    link_counts = verified.groupBy("node").agg(F.sum("links").alias("links"))
    node_components = with_components(nodes.drop("label", "embedding"), components)
    node_results = materialize(node_components.join(link_counts, "node", "left"))

    joined = salted_join(hashed, node_results, "digest", "vec_id", "left")
    n_links = coalesce("links", lit(0)) + coalesce(col("copies") - 1, lit(0))
    component_id = coalesce("component_id", "vec_id")
    return joined.select(
        "vec_id",
        n_links.alias("n_links"),
        component_id.alias("component_id"),
        equal_null(component_id, col("vec_id")).alias("kept"),
    )


@materialized
def _build_trees(
    nodes: DataFrame, forest: SpillForestConfig, trees: Sequence[int]
) -> DataFrame:
    """Build the given trees and return the (`node`, `leaf`) pairs where the node may have a link."""
    small_cells, dense_cells = _split_cells_distributed(nodes, forest, trees)
    return _find_linked_leaf_members(small_cells, forest).unionByName(
        dense_cells.selectExpr(
            "node", "cell AS leaf", f"ceil(2 * size / {forest.task_size}) AS chunks"
        )
    )


def _split_cells_distributed(
    nodes: DataFrame, forest: SpillForestConfig, trees: Sequence[int]
) -> tuple[DataFrame, DataFrame]:
    """Split cells, returning the members of task-sized cells and of larger, unsplittable ones."""
    nodes_per_tree = nodes.withColumn("tree", explode(lit(list(trees))))
    root_cell = xxhash64("tree", "label", F.size("embedding")).alias("cell")
    members = nodes_per_tree.select("tree", root_cell, "node", "embedding")
    small_cells, dense_cells = [], []
    for depth in count():
        sizes = members.groupBy("cell").agg(F.count("*").alias("size"))
        sizes = materialize(sizes.filter(col("size") > forest.task_size))
        if sizes.isEmpty():
            small_cells.append(members)
            dense_cells.append(members.join(sizes, "cell").limit(0))
            break
        splits = materialize(
            _plan_cell_splits(
                salted_join(members, sizes, "cell", "node"), forest, depth
            )
        )
        with_splits = salted_join(members, splits, "cell", "node", "left")
        small_cells.append(with_splits.filter("size IS NULL").select(members.columns))
        dense_cells.append(
            with_splits.filter("size IS NOT NULL AND cuts IS NULL").drop("cuts")
        )
        members = materialize(
            _route_to_child_cells(with_splits.filter("cuts IS NOT NULL"), forest, depth)
        )
    return reduce(DataFrame.unionByName, small_cells), reduce(
        DataFrame.unionByName, dense_cells
    )


def _plan_cell_splits(
    members: DataFrame, forest: SpillForestConfig, depth: int
) -> DataFrame:
    """Sample each oversized cell and return its `size` and next split thresholds (`cuts`), if any."""

    def plan_cell(sample: pa.Table) -> pa.Table:
        tree, cell, size = (
            sample[name][0].as_py() for name in ("tree", "cell", "size")
        )
        projections, margin = _project(sample["embedding"], forest, tree, depth)
        splits = plan_splits(
            projections, margin, len(sample) / size * forest.task_size / 2
        )
        splits_array = pa.array(
            [splits if np.isfinite(splits).any() else None], pa.list_(pa.float64())
        )
        return pa.table({"cell": [cell], "size": [size], "cuts": splits_array})

    is_sampled = pmod(xxhash64("cell", "embedding"), col("size")) < _SAMPLE_PER_CELL
    schema = "cell bigint, size bigint, cuts array<double>"
    return members.filter(is_sampled).groupBy("cell").applyInArrow(plan_cell, schema)


def _route_to_child_cells(
    with_splits: DataFrame, forest: SpillForestConfig, depth: int
) -> DataFrame:
    """Assign each member to one or more child cells using the split thresholds in `cuts`."""
    members = with_splits.select("tree", "cell", "node", "embedding", "cuts")

    def route_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group_keys = np.stack(
                [batch["tree"], pc.list_value_length(batch["embedding"])], 1
            )
            for key in np.unique(group_keys, axis=0):
                group = batch.filter((group_keys == key).all(1))
                projections, margin = _project(
                    group["embedding"], forest, int(key[0]), depth
                )
                row_indices, child_ids = route_rows(
                    projections, _to_matrix(group["cuts"]), margin
                )
                yield group.drop_columns("cuts").take(row_indices).append_column(
                    "place", pa.array(child_ids)
                )

    routed = members.mapInArrow(
        route_partition, members.drop("cuts").schema.add("place", "long")
    )
    return routed.withColumn("cell", xxhash64("cell", "place")).drop("place")


def _find_linked_leaf_members(
    members: DataFrame, forest: SpillForestConfig
) -> DataFrame:
    """Build each cell's subtree and return the (`node`, `leaf`) pairs where the node has a link."""

    def search_cell(cell: pa.Table) -> pa.Table:
        vectors = normalize_rows(_to_matrix(cell["embedding"]))
        linked_indices = []
        for leaf in forest.leaves(vectors, cell["cell"][0].as_py()):
            adjacency = forest.links(vectors[leaf])
            np.fill_diagonal(adjacency, False)
            linked_indices.append(leaf[adjacency.any(1)])
        leaf_indices = np.repeat(
            np.arange(len(linked_indices)), list(map(len, linked_indices))
        )
        linked_members = cell.select(["node", "cell"]).take(
            np.concatenate(linked_indices)
        )
        return linked_members.append_column("number", [leaf_indices])

    cells = members.select("cell", "node", "embedding").groupBy("cell")
    linked_members = cells.applyInArrow(
        search_cell, "node bigint, cell bigint, number bigint"
    )
    return linked_members.selectExpr(
        "node", "xxhash64(cell, number) AS leaf", "1L AS chunks"
    )


def _verify_links(
    leaves: DataFrame, nodes: DataFrame, forest: SpillForestConfig
) -> DataFrame:
    """Return the count of newly linked rows (`links`) and component `root` per tile and `node`."""
    node_leaves = leaves.groupBy("node").agg(
        collect_list(struct("leaf", "chunks")).alias("homes")
    )
    members = nodes.join(node_leaves, "node").select(
        "node",
        "copies",
        "embedding",
        col("homes.leaf").alias("leaves"),
        inline("homes"),
    )
    tiled = replicate_to_tiles(
        members, pmod(xxhash64("node"), col("chunks")), col("chunks")
    )

    def verify_tile(tile: pa.Table) -> pa.Table:
        node_ids, copies, chunk_ids = (
            tile[name].to_numpy() for name in ("node", "copies", "chunk")
        )
        vectors = normalize_rows(_to_matrix(tile["embedding"]))
        adjacency = np.triu(forest.links(vectors), 1) & ~_shares_earlier_leaf(tile)
        if len(set(tile["tile"][0].as_py())) > 1:
            adjacency &= chunk_ids[:, None] != chunk_ids
        adjacency |= adjacency.T
        link_counts = np.array([copies[row].sum() for row in adjacency])
        result = pa.table(
            {
                "node": node_ids,
                "links": link_counts,
                "root": node_ids[find_component_roots(adjacency)],
            }
        )
        return result.filter(link_counts > 0)

    schema = "node bigint, links bigint, root bigint"
    return tiled.groupBy("leaf", "tile").applyInArrow(verify_tile, schema)


def _shares_earlier_leaf(tile: pa.Table) -> np.ndarray:
    """Return a pairwise mask of members that also share a leaf with a lower id than this one."""
    leaves = pc.list_flatten(tile["leaves"]).to_numpy()
    row_indices = pc.list_parent_indices(tile["leaves"]).to_numpy()
    is_earlier = leaves < tile["leaf"][0].as_py()
    earlier_leaves, col_indices = np.unique(leaves[is_earlier], return_inverse=True)
    membership = np.zeros((len(tile), len(earlier_leaves)), np.float32)
    membership[row_indices[is_earlier], col_indices] = 1
    return membership @ membership.T > 0


def _project(
    vectors: pa.Array, forest: SpillForestConfig, tree: int, depth: int
) -> tuple[np.ndarray, float]:
    """Return the projections onto a tree's split directions for one pass, and the spill margin."""
    unit_vectors = normalize_rows(_to_matrix(vectors))
    directions = forest.directions(_LEVELS_PER_PASS, unit_vectors.shape[1], tree, depth)
    return unit_vectors @ directions, forest.margin(unit_vectors.shape[1])


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)
