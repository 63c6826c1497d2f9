import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from logfold.llm import queries, sql
from logfold.llm.jaccard_join import (
    drop_near_duplicates,
    similar_pairs,
    cluster_near_duplicates,
)
from logfold.llm.parity_sketches import JaccardSimilarity, hamming_distances, sketch
from tests.llm.support import (
    documents,
    preserves_input_columns,
    generate_text,
    add_conflicting_columns,
    words,
)
from tests.support import (
    assert_matches_sql,
    collect_multiset,
    find_connected_components,
    collect_tuples,
)


def shingles(text, width):
    tokens = (text or "").encode().lower().split()
    starts = range(max(len(tokens) - width, 0) + 1) if tokens else ()
    return frozenset(tuple(tokens[start : start + width]) for start in starts)


def brute_force_pairs(shingle_sets, threshold):
    min_similarity = Fraction(str(threshold))
    return [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and len(a & b) >= min_similarity * len(a | b)
    ]


def brute_force(rows, similarity):
    shingle_sets = [shingles(text, similarity.width) for _, text in rows]
    cluster_ids = {index: doc_id for index, (doc_id, _) in enumerate(rows)}
    for component in find_connected_components(
        brute_force_pairs(shingle_sets, similarity.threshold)
    ):
        cluster_ids |= dict.fromkeys(
            component,
            min({cluster_ids[node] for node in component} - {None}, default=None),
        )
    return Counter(
        (doc_id, len(shingle_sets[n]), cluster_ids[n])
        for n, (doc_id, _) in enumerate(rows)
    )


def apply_random_edits(rng, original, num_edits):
    edited = list(original)
    for _ in range(num_edits):
        start = rng.randrange(len(edited) + 1)
        edited[start : start + rng.randint(0, 2)] = words(rng, rng.randint(0, 2))
    return edited


def generate_near_duplicates(seed):
    """Generate edit chains and one large cluster that straddle similarity thresholds and band boundaries."""
    rng, texts = random.Random(seed), []
    shared_prefix = words(rng, 60)
    for size in (1, 2, 4, 6, 9, 17, 19, 33, 35, 66, 70, 130, 260, 1030):
        texts.append(words(rng, size))
        for _ in range(5):
            texts.append(
                apply_random_edits(rng, texts[-1], rng.randint(0, size // 40 + 1))
            )
        texts += [texts[-1][:-1], shared_prefix + texts[-1]]
    cluster_base = words(rng, 150)
    texts += [
        apply_random_edits(rng, cluster_base, rng.randint(1, 5)) for _ in range(150)
    ]
    rng.shuffle(texts)
    return list(enumerate(map(" ".join, texts)))


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8, 0.9, 1.0])
def test_similar_sets_share_join_key_and_hamming_distance_is_lower_bound(threshold):
    rng = random.Random(4)
    similarity = JaccardSimilarity(1, threshold)
    vocabulary = words(rng, 24)
    texts = [" ".join(rng.sample(vocabulary, rng.randint(1, 24))) for _ in range(200)]
    shingle_sets = [shingles(text, 1) for text in texts]
    signatures = similarity.outline(pa.array(texts)).to_pylist()
    keys = [
        {key for band in signature["bands"] for key in band["keys"]}
        for signature in signatures
    ]
    pairs = brute_force_pairs(shingle_sets, threshold)
    assert pairs and all(keys[i] & keys[j] for i, j in pairs)

    sketches = [
        sketch(shingle_set).view(np.uint64)
        for shingle_set in similarity.shingle_sets(pa.array(texts))
    ]
    distances = hamming_distances(
        np.stack(sketches).view(np.int64), np.stack(sketches).view(np.int64)
    )
    for i, j in combinations(range(60), 2):
        assert distances[i, j] == np.bitwise_count(sketches[i] ^ sketches[j]).sum()
        assert distances[i, j] <= len(shingle_sets[i] ^ shingle_sets[j])


@pytest.mark.parametrize(
    "similarity", [JaccardSimilarity(3, 0.9), JaccardSimilarity(2, 0.4)], ids=str
)
def test_clusters_match_brute_force(spark, similarity):
    rows = generate_near_duplicates(seed=similarity.width)
    result = cluster_near_duplicates(documents(spark, rows), similarity, chunk_sets=16)
    assert collect_multiset(result) == brute_force(rows, similarity)


def test_clusters_match_brute_force_with_large_input_plans(spark, as_if_large):
    rows = generate_near_duplicates(seed=7)
    assert collect_multiset(
        cluster_near_duplicates(documents(spark, rows))
    ) == brute_force(rows, JaccardSimilarity())


def test_similar_pairs_include_all_matches_between_distinct_sets(spark):
    rows = generate_near_duplicates(seed=8)
    shingle_sets = [shingles(text, 5) for _, text in rows]
    representatives = set(map(shingle_sets.index, shingle_sets))
    assert collect_multiset(
        similar_pairs(documents(spark, rows), chunk_sets=32)
    ) == Counter(
        (
            i,
            j,
            len(shingle_sets[i] & shingle_sets[j])
            / len(shingle_sets[i] | shingle_sets[j]),
        )
        for i, j in brute_force_pairs(shingle_sets, 0.8)
        if i in representatives
        and (j in representatives or shingle_sets[i] == shingle_sets[j])
    )


def test_edge_case_rows(spark):
    rng = random.Random(5)
    long_text = generate_text(rng, 150_000)
    nine_words = words(rng, 9)
    rows = [
        *((1, None), (2, None), (3, ""), (4, " \n"), (4, " \n")),
        *((5, "One two"), (6, "\tone\vTWO "), (7, "É"), (8, "é"), (9, "one\u00a0two")),
        *(
            (10, "twice"),
            (10, "twice"),
            (10, "same id"),
            (None, "twice"),
            (None, "no id"),
        ),
        *(
            (21, long_text),
            (20, long_text + " more"),
            (22, long_text[: len(long_text) // 2]),
        ),
        *(
            (30, " ".join(nine_words)),
            (31, " ".join(nine_words[:8])),
            (32, " ".join(nine_words[:6])),
        ),
    ]
    docs = add_conflicting_columns(
        documents(spark, rows), "shingles", "component_id", "digest"
    )
    assert collect_multiset(cluster_near_duplicates(docs)) == brute_force(
        rows, JaccardSimilarity()
    )

    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns and preserves_input_columns(
        deduplicated
    )
    expected_ids = [1, 2, 3, 4, 5, 7, 8, 9, 10, 10, None, 20, 22, 30, 32]
    assert Counter(
        row.doc_id for row in deduplicated.select("doc_id").collect()
    ) == Counter(expected_ids)


def test_empty_input(spark):
    assert collect_tuples(cluster_near_duplicates(documents(spark, []))) == []


def test_query_matches_reference_sql(spark, datasets):
    dataset = datasets / "sf0.01"
    result = queries.similar_documents(spark, str(dataset))
    assert_matches_sql(result, sql.SIMILAR_DOCUMENTS, dataset)
