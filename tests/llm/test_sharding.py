import random
import zlib
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql.functions import col, left, lit, repeat

from logfold.llm import queries
from logfold.llm.sharding import assign_shards, document_size, write_shards
from tests.llm.support import (
    documents,
    preserves_input_columns,
    add_conflicting_columns,
)
from tests.support import collect_multiset, make_dataframe, collect_tuples


def assert_contiguous_and_balanced(assignments, num_shards):
    """Assert that the (shard, slot, size) assignments have contiguous slots and balanced shard sizes."""
    sizes = [size for _, _, size in assignments]
    mean_size = sum(sizes) / num_shards
    assert {shard for shard, _, _ in assignments} <= set(range(num_shards))
    for shard in range(num_shards):
        shard_rows = sorted(
            (slot, size) for row_shard, slot, size in assignments if row_shard == shard
        )
        assert [slot for slot, _ in shard_rows] == list(range(len(shard_rows)))
        assert abs(
            sum(size for _, size in shard_rows) - mean_size
        ) <= 0.002 * mean_size + max(sizes)


def test_shards_are_balanced_key_ranges_under_skew(spark):
    rng = random.Random(2)
    rows = [
        (
            n,
            "hot" if n % 3 == 0 else f"key {rng.randrange(999)}",
            400 if n < 500 else 1 + n % 9,
        )
        for n in range(30_000)
    ]
    docs = make_dataframe(spark, rows, "doc_id bigint, source string, weight int")
    sharded = assign_shards(docs, 7, col("source"), col("weight"))
    assignments = sorted(
        collect_tuples(sharded.select("shard", "slot", "weight", "source", "doc_id"))
    )

    assert_contiguous_and_balanced([row[:3] for row in assignments], 7)
    assert [row[3:] for row in assignments] == sorted(
        (source, n) for n, source, _ in rows
    )
    resharded = assign_shards(docs.repartition(5), 7, col("source"), col("weight"))
    assert collect_multiset(resharded) == collect_multiset(sharded)


def test_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "é"),
        (None, None),
        *[(3, "again")] * 5,
        (4, "x" * 2**21),
    ]
    rows += [(n, "filler" * n) for n in range(10, 200)]
    docs = add_conflicting_columns(documents(spark, rows), "SHARD", "slot")
    sharded = assign_shards(docs, 4, left("text", lit(3)), document_size())

    assert collect_multiset(sharded.select("doc_id", "text")) == Counter(rows)
    assert len(sharded.columns) == len(docs.columns) and preserves_input_columns(
        sharded
    )
    assert_contiguous_and_balanced(
        collect_tuples(sharded.select("shard", "slot", document_size())), 4
    )
    assert sharded.filter("doc_id = 3").select("shard").distinct().count() == 1


def test_fewer_records_than_shards(spark):
    for rows in ([], [(1, "a")], [(1, "a"), (2, "b")]):
        sharded = assign_shards(documents(spark, rows), 24, col("doc_id"), lit(None))
        assert [row.slot for row in sharded.collect()] == [0] * len(rows)


def test_shards_are_written_as_partition_directories_in_slot_order(spark, tmp_path):
    docs = documents(spark, [(n, "text") for n in range(90)])
    write_shards(
        assign_shards(docs, 3, col("doc_id"), document_size()), str(tmp_path / "out")
    )
    files = [
        pq.read_table(file) for file in (tmp_path / "out/shard=1").glob("*.parquet")
    ]
    ids_per_file = [file["doc_id"].to_pylist() for file in files]
    assert all(doc_ids == sorted(doc_ids) for doc_ids in ids_per_file)
    assert sorted(sum(ids_per_file, [])) == list(range(30, 60))


def test_checksums_are_computed_from_sharded_texts(spark, datasets, monkeypatch):
    def assign_and_repeat_text(*args):
        return assign_shards(*args).withColumn("text", repeat("text", 2))

    monkeypatch.setattr(queries, "assign_shards", assign_and_repeat_text)
    sharded = queries.document_shards(spark, str(datasets / "sf0.001"))
    docs = collect_tuples(
        pq.read_table(
            datasets / "sf0.001/documents.parquet", columns=["doc_id", "text"]
        )
    )
    assert collect_multiset(sharded.select("doc_id", "text_crc32")) == Counter(
        (n, zlib.crc32(2 * text.encode())) for n, text in docs
    )


def test_query_assigns_every_document_to_a_shard(spark, datasets):
    sharded = queries.document_shards(spark, str(datasets / "sf0.01"))
    docs = collect_tuples(
        pq.read_table(datasets / "sf0.01/documents.parquet", columns=["doc_id", "text"])
    )
    assert collect_multiset(sharded.drop("shard", "slot")) == Counter(
        (n, len(text.encode()) + 8, zlib.crc32(text.encode()), "bytes", None)
        for n, text in docs
    )
    assert_contiguous_and_balanced(
        collect_tuples(sharded.select("shard", "slot", "size")), 24
    )
