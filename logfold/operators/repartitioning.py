"""Assign partitions and offsets in a new log to re-keyed records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from logfold.operators.aggregates import count, with_running_aggregates
from logfold.operators.skew import find_hot_key_slices
from logfold.sources.envelope import REKEYED_ORDER
from logfold.sources.workspace import materialize


def partition_for_key(key: Column, num_partitions: int) -> Column:
    """Hash a key to its zero-based log partition."""
    return pmod(xxhash64(key), lit(num_partitions)).cast("int")


def assign_positions(records: DataFrame, key: str, num_partitions: int) -> DataFrame:
    """Add `new_partition`, `new_offset` (from 0 per partition) and `key_sequence` (from 1 per key).

    Both sequences are gapless and ordered by time, then by source position.
    """
    partitioned_df = materialize(
        records.withColumn("new_partition", partition_for_key(col(key), num_partitions))
    )
    numbered_df = partitioned_df
    for group_col, output_col in (
        (key, "key_sequence"),
        ("new_partition", "new_offset"),
    ):
        slices = find_hot_key_slices(partitioned_df, [group_col], REKEYED_ORDER)
        numbered_df = with_running_aggregates(
            numbered_df,
            [group_col],
            REKEYED_ORDER,
            {output_col: count()},
            slices=slices,
        )
    return numbered_df.withColumn("new_offset", col("new_offset") - 1)
