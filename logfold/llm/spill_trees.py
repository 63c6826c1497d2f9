"""Random-projection spill trees over unit vectors that fit in a single task.

Based on Dasgupta and Sinha, "Randomized partition trees for exact nearest neighbor search" (COLT
2013). Each cell is split along a random direction. Vectors within a margin of the split point are
assigned to both children, so near neighbors are rarely separated.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_SPLIT_QUANTILES = np.linspace(0, 1, 17)
_NUM_CANDIDATE_DIRECTIONS = 3
_COMPARISON_BATCH_ROWS = 256

# A split must reduce pairwise comparisons below this fraction. A cell with no such split is dense.
_MAX_SPLIT_COST_RATIO = 0.9


@dataclass(frozen=True)
class SpillForestConfig:
    """Similarity threshold and search parameters for a forest of spill trees.

    threshold: minimum cosine similarity for two vectors to be linked.
    trees: number of trees. About 5% of splits separate a pair at the threshold, so eight trees give
        90% recall on such pairs even at depth 25 (a billion vectors with the same label).
    spill: overlap margin, as a fraction of the typical projected distance of such a pair.
    leaf_size: cell size at which splitting stops and vectors are compared pairwise.
    task_size: maximum vectors per task; larger cells are split across the cluster.
    """

    threshold: float = 0.93
    trees: int = 8
    spill: float = 0.35
    leaf_size: int = 256
    task_size: int = 4096
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not -1 <= self.threshold <= 1
            or min(self.trees, self.leaf_size, self.task_size - 1) < 1
        ):
            raise ValueError(
                "A forest needs a cosine as threshold, a tree and room for vectors"
            )

    def margin(self, dimensions: int) -> float:
        return self.spill * np.sqrt((2 - 2 * self.threshold) / dimensions)

    def directions(
        self, num_directions: int, dimensions: int, *seed_parts: int
    ) -> np.ndarray:
        """Return random unit vectors as columns, deterministic across tasks given `seed_parts`."""
        rng = np.random.default_rng([self.seed, *(part % 2**64 for part in seed_parts)])
        directions = rng.standard_normal((dimensions, num_directions))
        return directions / np.linalg.norm(directions, axis=0)

    def leaves(self, vectors: np.ndarray, cell_id: int) -> Iterator[np.ndarray]:
        """Build a tree over all the vectors and yield the vector indices in each leaf."""
        margin = self.margin(vectors.shape[1])
        num_draws = 0
        stack = [(np.arange(len(vectors)), _NUM_CANDIDATE_DIRECTIONS)]
        while stack:
            indices, attempts_left = stack.pop()
            if len(indices) <= self.leaf_size or not attempts_left:
                yield indices
                continue
            num_draws += 1
            projection = (
                vectors[indices]
                @ self.directions(1, vectors.shape[1], cell_id, num_draws)[:, 0]
            )
            split_point = find_best_split(projection, margin)
            if np.isnan(split_point):
                stack.append((indices, attempts_left - 1))
            else:
                masks = _split_masks(projection, split_point, margin)
                stack += [(indices[mask], _NUM_CANDIDATE_DIRECTIONS) for mask in masks]

    def links(self, vectors: np.ndarray) -> np.ndarray:
        """Return the adjacency matrix of vector pairs that meet the similarity threshold."""
        batches = np.array_split(vectors, len(vectors) // _COMPARISON_BATCH_ROWS + 1)
        return np.vstack([batch @ vectors.T >= self.threshold for batch in batches])


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision, scaling first to avoid overflow when squaring."""
    scaled = vectors / np.abs(vectors).max(1, keepdims=True).astype(np.float64)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def find_best_split(projection: np.ndarray, margin: float) -> float:
    """Return the split point that minimizes pairwise comparisons, or NaN if none saves enough.

    For well-spread vectors this is the median. For a tight cluster the split falls to one side,
    since the median would duplicate the cluster into both children.
    """
    sorted_values = np.sort(projection)
    quantiles = sorted_values[(_SPLIT_QUANTILES * (len(projection) - 1)).astype(int)]
    candidates = np.concatenate(
        [quantiles, quantiles - 2 * margin, quantiles + 2 * margin]
    )
    left_fraction = np.searchsorted(sorted_values, candidates + margin, "right") / len(
        projection
    )
    right_fraction = 1 - np.searchsorted(sorted_values, candidates - margin) / len(
        projection
    )
    costs = left_fraction**2 + right_fraction**2
    return candidates[costs.argmin()] if costs.min() < _MAX_SPLIT_COST_RATIO else np.nan


def plan_splits(projections: np.ndarray, margin: float, leaf_size: float) -> np.ndarray:
    """Return split points in heap order, one tree level per column. Infinity means no split."""
    split_points = np.full(2 ** projections.shape[1] - 1, np.inf)
    indices_by_node = {0: np.arange(len(projections))}
    for node in range(len(split_points)):
        if len(indices := indices_by_node.pop(node, ())) > leaf_size:
            projection = projections[indices, (node + 1).bit_length() - 1]
            split_points[node] = np.nan_to_num(
                find_best_split(projection, margin), nan=np.inf
            )
            for child, mask in enumerate(
                _split_masks(projection, split_points[node], margin), 2 * node + 1
            ):
                indices_by_node[child] = indices[mask]
    return split_points


def route_rows(
    projections: np.ndarray, split_points: np.ndarray, margin: float
) -> tuple[np.ndarray, np.ndarray]:
    """Route each row using its own `split_points` and return row indices and their leaf nodes."""
    rows = np.arange(len(projections))
    nodes = np.zeros(len(projections), np.int64)
    for projection in projections.T:
        left_mask, right_mask = _split_masks(
            projection[rows], split_points[rows, nodes], margin
        )
        rows = np.concatenate([rows[left_mask], rows[right_mask]])
        nodes = np.concatenate([2 * nodes[left_mask] + 1, 2 * nodes[right_mask] + 2])
    return rows, nodes


def find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the lowest index in its component."""
    roots = np.full(len(adjacency), -1)
    for root in range(len(adjacency)):
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(0) & (roots < 0))
    return roots


def _split_masks(
    projection: np.ndarray, split_point: np.ndarray, margin: float
) -> tuple[np.ndarray, np.ndarray]:
    return projection <= split_point + margin, projection >= split_point - margin
