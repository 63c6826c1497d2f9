from collections import Counter

import numpy as np
import pyarrow.parquet as pq

from logfold.llm import queries
from logfold.llm.embedding_dedup import near_duplicate_vectors
from logfold.llm.spill_trees import SpillForestConfig, find_best_split, normalize_rows
from tests.llm.support import add_conflicting_columns
from tests.support import (
    collect_multiset,
    make_dataframe,
    find_connected_components,
    collect_tuples,
)

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def brute_force(rows, threshold=0.93):
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(adjacency, False)
    canonical_ids = {
        vec_id: min(component)
        for component in find_connected_components(ids[np.argwhere(adjacency)])
        for vec_id in component
    }
    return Counter(
        (i, n, canonical_ids.get(i, i), i == canonical_ids.get(i, i))
        for i, n in zip(ids, adjacency.sum(1))
    )


def generate_vectors_at_cosine(rng, vectors, cosine):
    """Generate a random unit vector with the given cosine similarity to each input unit vector."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_rows(
        noise - (noise * vectors).sum(1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def make_labelled_rows(vectors, labels):
    return [(n, vector, n % labels) for n, vector in enumerate(vectors.tolist())]


def test_best_split_avoids_tight_clusters():
    rng = np.random.default_rng(0)
    cluster = rng.normal(0, 0.001, 500)
    scattered = rng.normal(0, 1, 500)
    assert abs(find_best_split(scattered, 0.1)) < 0.3
    assert abs(find_best_split(np.concatenate([cluster, scattered]), 0.1)) > 0.1
    assert np.isnan(find_best_split(cluster, 0.1))


def test_deep_trees_have_high_recall_at_threshold_and_no_false_positives(spark):
    rng = np.random.default_rng(1)
    base_vectors = normalize_rows(rng.standard_normal((1500, 48)))
    neighbors = [
        generate_vectors_at_cosine(rng, base_vectors[:1000], 0.9301),
        generate_vectors_at_cosine(rng, base_vectors[1000:], 0.9299),
    ]
    rows = make_labelled_rows(np.vstack([base_vectors, *neighbors]), labels=1)
    config = SpillForestConfig(leaf_size=8, task_size=64)
    result_df = near_duplicate_vectors(
        make_dataframe(spark, rows, VECTORS_SCHEMA), config
    )
    link_counts = dict(collect_tuples(result_df.select("vec_id", "n_links")))

    assert (
        sum(link_counts[n] for n in range(1000)) >= 990
        and max(link_counts.values()) == 1
    )
    assert not any(link_counts[n] for n in range(1000, 1500))


def test_links_are_counted_once_for_chains_duplicates_and_oversized_clusters(
    spark, either_plan
):
    rng = np.random.default_rng(2)
    base_vectors = normalize_rows(rng.standard_normal((500, 16)))
    cluster = base_vectors[0] + rng.normal(0, 0.003, (400, 16))
    chain = [base_vectors[1:2]]
    for _ in range(40):
        chain.append(generate_vectors_at_cosine(rng, chain[-1], 0.975))
    vectors = np.vstack(
        [base_vectors, cluster, *chain, base_vectors[[2] * 50], 7 * base_vectors[2:4]]
    )
    rows = make_labelled_rows(vectors, labels=2)
    config = SpillForestConfig(trees=4, leaf_size=32, task_size=100)
    assert collect_multiset(
        near_duplicate_vectors(make_dataframe(spark, rows, VECTORS_SCHEMA), config)
    ) == brute_force(rows)


def test_sequential_tree_builds_find_same_links_and_clean_up_intermediate_files(
    spark, scratch
):
    rng = np.random.default_rng(3)
    base_vectors = normalize_rows(rng.standard_normal((300, 48)))
    rows = make_labelled_rows(
        np.vstack(
            [base_vectors, generate_vectors_at_cosine(rng, base_vectors, 0.9301)]
        ),
        labels=1,
    )
    vectors_df = make_dataframe(spark, rows, VECTORS_SCHEMA)
    low_recall_config = SpillForestConfig(trees=2, spill=0, leaf_size=4)
    sequential_result = collect_multiset(
        near_duplicate_vectors(vectors_df, low_recall_config, wave_bytes=0)
    )
    assert len(list(scratch.iterdir())) == 1
    assert sequential_result == collect_multiset(
        near_duplicate_vectors(vectors_df, low_recall_config)
    )
    assert 0 < sum(n_links for _, n_links, *_ in sequential_result) < len(rows)


def test_handles_edge_case_rows(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, nan],
        [inf, 1.0],
        [-inf, 1.0],
    ] * 2
    cases = {
        **{
            (n, 0, n, True): [(n, vector, 1)]
            for n, vector in enumerate(invalid_vectors, 100)
        },
        (1, 0, 1, True): [(1, [1.0, 1.0], None)],
        (2, 0, 2, True): [(2, [1.0, 1.0], None)],
        (3, 0, 3, True): [(3, [1.0, 1.0], 2)],
        (4, 0, 4, True): [(4, [1.0, 1.0, 0.0], 1)],
        (5, 4, 5, True): [(5, [1.0, 1.0], 1)] * 2,
        (6, 4, 5, False): [(6, [1e300, 1e300], 1)],
        (7, 4, 5, False): [(7, [1e-300, 1.1e-300], 1)],
        (None, 4, 5, False): [(None, [1.0, 0.9], 1)],
        (8, 0, 8, True): [(8, [-1.0, -1.0], 1)],
    }
    vectors_df = add_conflicting_columns(
        make_dataframe(spark, sum(cases.values(), []), VECTORS_SCHEMA), "kept", "cell"
    )
    assert collect_multiset(near_duplicate_vectors(vectors_df)) == {
        expected_row: len(input_rows) for expected_row, input_rows in cases.items()
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_tuples(
            near_duplicate_vectors(make_dataframe(spark, [], VECTORS_SCHEMA))
        )
        == []
    )


def test_similar_embeddings_query_matches_brute_force(spark, datasets):
    rows = collect_tuples(pq.read_table(datasets / "sf0.01/embeddings.parquet"))
    assert collect_multiset(
        queries.similar_embeddings(spark, str(datasets / "sf0.01"))
    ) == brute_force(rows)
