"""Handle data skew in windows, joins and folds by splitting hot keys across tasks.

A key is hot if it has more rows than an average shuffle partition. Its rows are range-partitioned
into slices of roughly equal size. Every other key is a single slice and incurs no overhead.

As in Spark's range partitioning, sampling only determines the slice boundaries: all rows are
processed, and results do not depend on the boundaries.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from logfold.operators.records import with_column_evaluated_once
from logfold.operators.search import with_upper_bound_index
from logfold.settings import HOT_KEY_ROWS

SLICE_COLUMN = "_slice"

_SLICES_PER_PARTITION = 4
_POINTS_PER_SLICE = 32
_POINTS_PER_PARTITION = _SLICES_PER_PARTITION * _POINTS_PER_SLICE


@dataclass(frozen=True)
class HotKeySlices:
    """Slice boundaries for a DataFrame's hot keys. Falsy if there are no hot keys.

    `cuts` stores the boundaries by key hash. There are about four per shuffle partition in total,
    regardless of data size, which makes them safe to collect and broadcast.
    """

    key: Sequence[str]
    order: Sequence[str]
    cuts: DataFrame | None = None
    hot_hashes: Sequence[int] = ()
    most_cuts: int = 0

    def __bool__(self) -> bool:
        return bool(self.hot_hashes)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's slice number, counting from 0 in sort order."""
        if not self:
            return df.withColumn(SLICE_COLUMN, lit(0))
        sort_key = struct(*self.order)
        indexed_df = with_upper_bound_index(
            self._with_cuts(df), "_passed", "_cuts", sort_key, self.most_cuts
        )
        return with_column_evaluated_once(
            indexed_df.drop("_cuts"), SLICE_COLUMN, col("_passed")
        ).drop("_passed")

    def hot_rows(self, df: DataFrame) -> DataFrame:
        """Filter to rows with hot keys and add their slice numbers."""
        return self.assign(df.filter(xxhash64(*self.key).isin(*self.hot_hashes)))

    def copy_to_each(self, df: DataFrame) -> DataFrame:
        """Replicate each row to every slice of its key."""
        last_slice = coalesce(array_size("_cuts"), lit(0))
        replicated_df = self._with_cuts(df).withColumn(
            SLICE_COLUMN, explode(sequence(lit(0), last_slice))
        )
        return replicated_df.drop("_cuts")

    def _with_cuts(self, df: DataFrame) -> DataFrame:
        hashed_df = df.withColumn("_key_hash", xxhash64(*self.key))
        return hashed_df.join(broadcast(self.cuts), "_key_hash", "left").drop(
            "_key_hash"
        )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def find_hot_key_slices(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    min_hot_rows: int | None = None,
    most_rows: int | None = None,
) -> HotKeySlices:
    """Compute slice boundaries. Eagerly runs one small job, and a second if any key is hot.

    No job runs if `most_rows`, a known upper bound on rows per key, rules out hot keys.
    """
    spark = df.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    min_hot_rows = min_hot_rows or HOT_KEY_ROWS.get(spark)
    if most_rows is not None and most_rows <= min_hot_rows:
        return HotKeySlices(key, order)

    stride = max(1, min_hot_rows // _POINTS_PER_PARTITION)
    key_counts = _sample_points(df, key, order, stride).groupBy("_key_hash").count()
    total_rows, max_key_rows = (
        stride * (n or 0)
        for n in key_counts.agg(F.sum("count"), F.max("count")).first()
    )
    row_threshold = max(min_hot_rows, total_rows // num_partitions)
    if max_key_rows <= row_threshold:
        return HotKeySlices(key, order)

    stride = max(1, row_threshold // _POINTS_PER_PARTITION)
    sample_threshold = row_threshold // stride
    samples_per_slice = max(1, sample_threshold // _SLICES_PER_PARTITION)
    key_window = Window.partitionBy("_key_hash")
    bounds = (
        _sample_points(df, key, order, stride)
        .distinct()
        .withColumn("_rank", row_number().over(key_window.orderBy("_place")))
        .withColumn("_size", count("*").over(key_window))
        .filter(
            (col("_size") > sample_threshold) & (col("_rank") % samples_per_slice == 0)
        )
        .groupBy("_key_hash")
        .agg(sort_array(collect_list("_place")).alias("_cuts"))
        .toArrow()
    )
    max_bounds = max(map(len, bounds["_cuts"]), default=0)
    return HotKeySlices(
        key,
        order,
        spark.createDataFrame(bounds),
        bounds["_key_hash"].to_pylist(),
        max_bounds,
    )


def _sample_points(
    df: DataFrame, key: Sequence[str], order: Sequence[str], stride: int
) -> DataFrame:
    # Unlike DataFrame.sample, a hash filter is pushed down below row decoding.
    sampled_df = df.filter(pmod(xxhash64(*order), lit(stride)) == 0)
    return sampled_df.select(
        xxhash64(*key).alias("_key_hash"), struct(*order).alias("_place")
    )
