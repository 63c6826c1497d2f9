"""Range-partition records into shards of nearly equal size using sampled splitters.

Keys are sampled in proportion to record size, and the sample quantiles split the key space into
many more ranges than shards. The ranges are then measured exactly. Any range that is too large for
a task, or that overflows the shard it starts in, is sampled and subdivided again. Sampling only
proposes boundaries, so shard balance does not depend on sampling error.

The driver holds only the splitters and per-range totals. These scale with the number of shards and
shuffle partitions, not with data volume.
"""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from logfold.llm.frames import wrap_rows, unwrap_rows
from logfold.operators.records import with_column_evaluated_once
from logfold.operators.search import with_upper_bound_index
from logfold.operators.skew import get_shuffle_partitions
from logfold.sources.folders import write_files
from logfold.sources.workspace import materialize, scratch_scope

_RANGES_PER_SHARD = 32
_RANGES_PER_TASK = 4
_PARTS_PER_SUBDIVISION = 128
_SAMPLES_PER_PART = 16
_OVERFULL_FACTOR = 3


def document_size() -> Column:
    """Return a document's size in bytes: its UTF-8 text length (0 if null) plus 8 for its id."""
    return coalesce(octet_length("text"), lit(0)).cast("bigint") + 8


def assign_shards(
    docs: DataFrame, n_shards: int, key: Column, size: Column, tolerance: float = 0.002
) -> DataFrame:
    """Assign each row a zero-based `shard` and a consecutive `slot`, ordered by `key` and `doc_id`.

    A shard's total `size` differs from the mean by at most `tolerance` times the mean plus the
    largest record. Rows with the same key are adjacent but may cross a shard boundary, so a hot key
    can span several shards. Only rows with the same key and id count as one record and stay
    together, in consecutive slots. Nulls sort first, and a size that is null or below 1 counts
    as 1. If there are fewer records than shards, some shards are empty.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    sort_key = struct(key.alias("key"), "doc_id")
    wrapped_df = wrap_rows(
        docs, place=sort_key, size=greatest(size.cast("bigint"), lit(1))
    )
    with scratch_scope():
        records_df = wrapped_df.groupBy("place").agg(
            F.sum("size").alias("size"), F.count("*").alias("rows")
        )
        splitters, layout_df = _choose_splitters(
            materialize(records_df), n_shards, tolerance
        )
    assigned_df = _with_range_id(wrapped_df, splitters).join(
        broadcast(layout_df), "range"
    )
    rank = row_number().over(Window.partitionBy("range").orderBy("place"))
    return unwrap_rows(
        assigned_df, shard=col("shard"), slot=col("first_slot") + rank - 1
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write one directory per shard, each file sorted by slot. Many tasks write to each shard."""
    write_files(sharded_df.sortWithinPartitions("shard", "slot"), path, ["shard"])


def _choose_splitters(
    records_df: DataFrame, n_shards: int, tolerance: float
) -> tuple[list[pa.Table], DataFrame]:
    """Return the splitters and a DataFrame mapping each `range` to its `shard` and `first_slot`."""
    spark = records_df.sparkSession
    n_initial_ranges = max(
        _RANGES_PER_SHARD * n_shards, _RANGES_PER_TASK * get_shuffle_partitions(spark)
    )
    splitters: list[pa.Table] = []
    for level in count():
        ranged_df = _with_range_id(records_df, splitters)
        stats_df = ranged_df.groupBy("range").agg(
            F.sum("rows"), F.sum("size"), F.max("size")
        )
        range_ids, row_counts, sizes, max_record_sizes = (
            c.to_numpy() for c in stats_df.toArrow().sort_by("range")
        )
        end_offsets = np.cumsum(sizes)
        shard_size = sizes.sum() / n_shards
        splittable_sizes = sizes - max_record_sizes
        crosses_boundary = (end_offsets - sizes) // shard_size != (
            end_offsets - 1
        ) // shard_size
        needs_split = crosses_boundary & (splittable_sizes > tolerance * shard_size)
        needs_split |= (
            splittable_sizes > _OVERFULL_FACTOR * sizes.sum() / n_initial_ranges
        )
        if not needs_split.any():
            break
        n_samples = _SAMPLES_PER_PART * (
            _PARTS_PER_SUBDIVISION if level else n_initial_ranges
        )
        rates = pa.table(
            {
                "range": range_ids[needs_split],
                "rate": n_samples / splittable_sizes[needs_split],
            }
        )
        splitters.append(
            _sample_quantiles(ranged_df, spark.createDataFrame(rates), seed=level)
        )

    shard_ids = ((end_offsets - sizes / 2) // shard_size).astype(np.int32)
    row_offsets = np.cumsum(row_counts) - row_counts
    first_slots = row_offsets - row_offsets[np.searchsorted(shard_ids, shard_ids)]
    layout = pa.table(
        {"range": range_ids, "shard": shard_ids, "first_slot": first_slots}
    )
    return splitters, spark.createDataFrame(layout)


def _sample_quantiles(ranged_df: DataFrame, rates_df: DataFrame, seed: int) -> pa.Table:
    """Sample the given ranges at `rate` draws per unit of size and return evenly spaced quantiles."""
    uniform = pmod(xxhash64(lit(seed), "place"), lit(1 << 52)) / (1 << 52)
    draws = least(floor(col("size") * col("rate") + uniform), lit(_SAMPLES_PER_PART))
    sample_df = (
        ranged_df.join(broadcast(rates_df), "range")
        .withColumn("draws", draws)
        .filter("draws > 0")
    )
    cumulative_draws = F.sum("draws").over(Window.partitionBy("range").orderBy("place"))
    crosses_quantile = cumulative_draws % _SAMPLES_PER_PART < col("draws")
    return (
        sample_df.withColumn("cuts", crosses_quantile)
        .filter("cuts")
        .select("place")
        .toArrow()
    )


def _with_range_id(df: DataFrame, splitters: list[pa.Table]) -> DataFrame:
    """Add `range`: the number of splitters less than or equal to the row's sort key, `place`."""
    if not splitters:
        return df.withColumn("range", lit(0))
    all_splitters = pa.concat_tables(splitters)
    sorted_df = df.sparkSession.createDataFrame(all_splitters).agg(
        sort_array(collect_list("place"))
    )
    with_splitters_df = df.withColumn("splitters", sorted_df.scalar())
    indexed_df = with_upper_bound_index(
        with_splitters_df, "passed", "splitters", col("place"), len(all_splitters)
    )
    return with_column_evaluated_once(
        indexed_df.drop("splitters"), "range", col("passed")
    ).drop("passed")
