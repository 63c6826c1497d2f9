from bisect import bisect_right

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from logfold.operators.search import with_upper_bound_index
from logfold.operators.skew import SLICE_COLUMN, find_hot_key_slices
from logfold.settings import HOT_KEY_ROWS
from tests.support import make_dataframe, collect_tuples

ROW_COUNT = 600_000


def test_upper_bound_index_matches_bisect_right(spark):
    arrays = [None, [], [3], [1, 3, 3, 3, 5], list(range(8))]
    cases = [(items, probe) for items in arrays for probe in range(-1, 9)]
    df = make_dataframe(spark, cases, "items array<int>, probe int")
    result_df = with_upper_bound_index(df, "n", "items", col("probe"), longest=8)
    assert collect_tuples(result_df) == [
        (items, p, bisect_right(items or [], p)) for items, p in cases
    ]


def test_uniformly_distributed_keys_are_not_sliced(spark):
    df = spark.range(ROW_COUNT).withColumn("key", col("id") % 100)
    assert not find_hot_key_slices(df, ["key"], ["id"])


@pytest.mark.parametrize("time", ["id", "0", "IF(id = 0, -1e15, id div 200000)"])
def test_hot_key_is_sliced_evenly_regardless_of_time_distribution(spark, time):
    key_expr = "IF(id % 3 = 0, -1, id) AS key"
    df = spark.range(ROW_COUNT).selectExpr(key_expr, f"{time} AS time", "id")
    slices = find_hot_key_slices(df, ["key"], ["time", "id"])
    slice_sizes_df = slices.assign(df).groupBy("key", SLICE_COLUMN).count()

    assert slice_sizes_df.agg(F.sum("count")).first()[0] == ROW_COUNT
    assert slice_sizes_df.agg(F.max("count")).first()[0] < ROW_COUNT / 12
    assert slice_sizes_df.filter(
        (col("key") != -1) & (col(SLICE_COLUMN) != 0)
    ).isEmpty()


def test_slice_count_does_not_grow_with_input_size(spark, configure):
    configure(HOT_KEY_ROWS.name, 1000)
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    for size in (20_000, 2_000_000):
        df = spark.range(size).withColumn("key", lit("only"))
        assert (
            2 * num_partitions
            < find_hot_key_slices(df, ["key"], ["id"]).most_cuts
            < 6 * num_partitions
        )
