"""Exact deduplication using Grace hash partitioning.

Records are spilled and hash-partitioned into buckets. A bucket that fits in memory is deduplicated
with an open-addressing hash table that compares full contents; an oversized bucket is spilled and
repartitioned with a new hash. Hashes only route records, so collisions never merge different texts.

Rehashing cannot split duplicates of the same text, so they are pre-aggregated per slice before each
spill. This shrinks the largest group by a constant factor per level until it also fits in memory.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    equal_null,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    regexp_replace,
    sha2,
    struct,
    xxhash64,
)

from logfold.llm.arrays import counts_to_offsets
from logfold.llm.frames import limit_arrow_batch_size, deduplicate_excluding
from logfold.operators.joins import Lookup
from logfold.operators.skew import get_shuffle_partitions
from logfold.sources.workspace import materialize, materialized

BUCKET_BYTES = 32 << 20

# Per-record overhead in the hash table, excluding the content.
_RECORD_BYTES = 64
_BUCKETS_PER_TASK = 8
_MERGED_SCHEMA = (
    "content string, keep_id bigint, group_size bigint, members array<bigint>"
)
_RESOLVED_SCHEMA = "record bigint, keep_id bigint, group_size bigint"


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to one space, treating null as an empty string."""
    # The pattern skips single spaces, which saves one replacement per word.
    return regexp_replace(coalesce(text, lit("")), r"[ \t-\r]{2,}+|[\t-\r]", " ")


def find_exact_duplicates(
    docs: DataFrame, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each document.

    Texts are compared after `normalize_whitespace`, so null and empty texts form one group. Each
    group keeps its smallest id; a null id is kept only if the group has no other. Duplicate rows
    are each counted and get the same result. Each hash table is limited to `bucket_bytes` or two
    records, whichever is larger.
    """
    records = docs.select(
        col("doc_id").cast("bigint").alias("record"),
        normalize_whitespace(col("text")).alias("content"),
        col("doc_id").cast("bigint").alias("keep_id"),
        lit(1).cast("bigint").alias("group_size"),
    )
    limit_arrow_batch_size(docs.sparkSession)
    merged = records.withColumn("hash", xxhash64("content")).mapInArrow(
        _merge_batches, _MERGED_SCHEMA
    )
    return _resolve(merged, bucket_bytes, level=0).select(
        col("record").alias("doc_id"),
        "keep_id",
        "group_size",
        equal_null("record", "keep_id").alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Keep the original row with the smallest id per normalized text, breaking ties arbitrarily."""
    duplicates = find_exact_duplicates(docs, bucket_bytes).filter("NOT kept")

    def build_key(digest: Column) -> Column:
        return struct(col("doc_id").cast("bigint").alias("id"), digest.alias("digest"))

    excluded_keys = duplicates.select(
        build_key(col("text_sha256")).alias("key")
    ).distinct()
    return deduplicate_excluding(
        docs, build_key(sha2(normalize_whitespace(col("text")), 256)), excluded_keys
    )


@materialized
def _resolve(merged: DataFrame, bucket_bytes: int, level: int) -> DataFrame:
    """Recursively find the duplicate group of each `record` listed in `merged.members`."""
    spilled = materialize(
        merged.withColumns(
            {
                "record": monotonically_increasing_id(),
                "hash": xxhash64(lit(level), "content"),
                "bytes": octet_length("content").cast("bigint") + _RECORD_BYTES,
                "text_sha256": sha2("content", 256),
            }
        )
    )
    total_bytes = spilled.agg(F.sum("bytes")).first()[0] or 0
    min_buckets = _BUCKETS_PER_TASK * get_shuffle_partitions(merged.sparkSession)
    bucket = pmod("hash", lit(max(min_buckets, 2 * total_bytes // bucket_bytes)))
    records = spilled.drop("members", "text_sha256").withColumn("bucket", bucket)

    num_slices = least(ceil(F.sum("bytes") / bucket_bytes), ceil(count("*") / 2))
    slice_counts = records.groupBy("bucket").agg(num_slices.alias("slices"))
    oversized_buckets = Lookup(slice_counts.filter("slices > 1"), "bucket")
    joined = oversized_buckets.join(records, "left", spread_by=["record"])
    resolved = (
        joined.filter("slices IS NULL")
        .groupBy("bucket")
        .applyInArrow(_groups, _RESOLVED_SCHEMA)
    )
    if not oversized_buckets.rows.isEmpty():
        slice_id = pmod(xxhash64("record"), col("slices"))
        sliced = joined.filter("slices IS NOT NULL").withColumn("slice", slice_id)
        merged_slices = sliced.groupBy("bucket", "slice").applyInArrow(
            _merge, _MERGED_SCHEMA
        )
        resolved_slices = _resolve(merged_slices, bucket_bytes, level + 1)
        resolved = resolved.unionByName(resolved_slices.drop("text_sha256"))

    members = spilled.select("record", "members", "text_sha256").join(
        resolved, "record"
    )
    return members.withColumn("record", explode("members")).drop("members")


def find_representative_indices(contents: pa.Array, hashes: np.ndarray) -> np.ndarray:
    """Map each value to the index of its group's representative, using a linear-probing hash table.

    Probing is vectorized. In each round, a record claims its slot if it is empty, stops if the
    occupant has the same hash and full content, and otherwise advances to the next slot.
    """
    table_bits = (2 * len(hashes) + 1).bit_length()
    table = np.full(1 << table_bits, -1)
    representatives = np.empty(len(hashes), np.int64)
    pending = np.arange(len(hashes))
    slots = (hashes.view(np.uint64) >> (64 - table_bits)).astype(np.int64)
    while len(pending):
        is_empty = table[slots] < 0
        table[slots[is_empty]] = pending[is_empty]
        occupants = representatives[pending] = table[slots]
        is_resolved = occupants == pending
        hash_matches = np.flatnonzero(
            ~is_resolved & (hashes[occupants] == hashes[pending])
        )
        is_resolved[hash_matches] = pc.equal(
            contents.take(occupants[hash_matches]), contents.take(pending[hash_matches])
        )
        pending = pending[~is_resolved]
        slots = (slots[~is_resolved] + 1) % len(table)
    return representatives


def _aggregate_duplicate_groups(records: pa.Table) -> tuple[np.ndarray, pa.Table]:
    """Return each record's group index, and each group's `holder`, `keep_id` and `group_size`."""
    representatives = find_representative_indices(
        records["content"].combine_chunks(), records["hash"].to_numpy()
    )
    grouped = records.append_column("holder", [representatives]).group_by(
        "holder", use_threads=False
    )
    group_stats = grouped.aggregate(
        [("keep_id", "min"), ("group_size", "sum")]
    ).sort_by("holder")
    group_indices = np.searchsorted(group_stats["holder"].to_numpy(), representatives)
    return group_indices, group_stats.rename_columns(
        ["holder", "keep_id", "group_size"]
    )


def _groups(records: pa.Table) -> pa.Table:
    group_indices, group_stats = _aggregate_duplicate_groups(records)
    return group_stats.take(group_indices).set_column(0, "record", records["record"])


def _merge(records: pa.Table) -> pa.Table:
    group_indices, group_stats = _aggregate_duplicate_groups(records)
    ids_by_group = records["record"].combine_chunks().take(np.argsort(group_indices))
    members = pa.ListArray.from_arrays(
        counts_to_offsets(np.bincount(group_indices)), ids_by_group
    )
    contents = records["content"].take(group_stats["holder"])
    return group_stats.set_column(0, "content", contents).append_column(
        "members", members
    )


def _merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        yield from _merge(pa.table(batch)).to_batches()
    pa.default_memory_pool().release_unused()
