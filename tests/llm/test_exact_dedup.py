import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa

from logfold.llm import exact_dedup, queries, sql
from logfold.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_representative_indices,
)
from tests.llm.support import (
    documents,
    preserves_input_columns,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_matches_sql, collect_multiset, collect_tuples

LONG_TEXT = "long words " * 200_000

EDGE_CASE_ROWS = [
    *((9, None), (3, ""), (4, " "), (5, "\t\n\v\f\r")),
    *(
        (6, "a b"),
        (7, "a \n b"),
        (8, " a b"),
        (10, "A b"),
        (11, "a\u00a0b"),
        (12, "a\x1fb"),
    ),
    *((20, "twice"), (20, "twice"), (20, "same id"), (None, "twice"), (None, "no id")),
    *(
        (None, "no id"),
        (-(2**63), LONG_TEXT),
        (2**63 - 1, LONG_TEXT),
        (30, LONG_TEXT + "!"),
    ),
]


def brute_force(rows):
    normalized = [
        (doc_id, re.sub("[ \t-\r]+", " ", text or "")) for doc_id, text in rows
    ]
    ids_by_text = {}
    for doc_id, text in normalized:
        ids_by_text.setdefault(text, []).append(doc_id)
    min_ids = {
        text: min(set(ids) - {None}, default=None) for text, ids in ids_by_text.items()
    }
    return Counter(
        (
            i,
            min_ids[text],
            len(ids_by_text[text]),
            i == min_ids[text],
            sha256(text.encode()).hexdigest(),
        )
        for i, text in normalized
    )


def test_find_representative_indices_handles_hash_collisions():
    contents = [f"text {n % 37}" for n in range(300)]
    for hashes in (np.zeros(300, np.int64), np.full(300, -1), np.arange(300) % 37 % 3):
        indices = find_representative_indices(pa.array(contents), hashes)
        assert [contents[index] for index in indices] == contents
        assert len(set(indices)) == 37


def test_edge_case_rows(spark):
    docs = add_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "content", "keep_id", "hash"
    )
    assert collect_multiset(find_exact_duplicates(docs)) == brute_force(EDGE_CASE_ROWS)

    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns and preserves_input_columns(
        deduplicated
    )
    expected_ids = [3, 4, 6, 8, 10, 11, 12, 20, 20, None, -(2**63), 30]
    assert Counter(
        row.doc_id for row in deduplicated.select("doc_id").collect()
    ) == Counter(expected_ids)


def test_oversized_and_skewed_buckets_are_split_recursively(
    spark, configure, monkeypatch
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    rng, levels = random.Random(1), []
    texts = [generate_text(rng, 20) for _ in range(300)]
    rows = [(n, texts[0] if n % 3 == 0 else rng.choice(texts)) for n in range(900)]
    original_resolve = exact_dedup._resolve
    original_groups = exact_dedup._groups

    def resolve_spy(merged, bucket_bytes, level):
        levels.append(level)
        return original_resolve(merged, bucket_bytes, level)

    def groups_with_size_check(records):
        assert sum(records["bytes"].to_pylist()) <= 3000
        return original_groups(records)

    monkeypatch.setattr(exact_dedup, "_resolve", resolve_spy)
    monkeypatch.setattr(exact_dedup, "_groups", groups_with_size_check)
    assert collect_multiset(
        find_exact_duplicates(documents(spark, rows), bucket_bytes=3000)
    ) == brute_force(rows)
    assert max(levels) >= 2


def test_arrow_batch_byte_size_is_bounded(spark, configure, monkeypatch):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    # Earlier operators may have set this limit; `configure` restores it on teardown.
    configure(config_key, 1)
    spark.conf.unset(config_key)
    original_merge_batches = exact_dedup._merge_batches

    def merge_with_size_check(batches):
        for batch in batches:
            assert batch.nbytes < 12 << 20
            yield from original_merge_batches([batch])

    monkeypatch.setattr(exact_dedup, "_merge_batches", merge_with_size_check)
    rows = [(n, LONG_TEXT) for n in range(10)]
    assert collect_multiset(
        find_exact_duplicates(documents(spark, rows, partitions=1))
    ) == brute_force(rows)


def test_empty_input(spark):
    assert collect_tuples(find_exact_duplicates(documents(spark, []))) == []


def test_query_matches_reference_sql(spark, datasets):
    dataset = datasets / "sf0.01"
    assert_matches_sql(
        queries.equal_documents(spark, str(dataset)), sql.EQUAL_DOCUMENTS, dataset
    )
