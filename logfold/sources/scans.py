"""Read Parquet files with enough parallelism to use all cores."""

from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from logfold.sources.folders import Folder

_MAX_FOOTERS_READ = 64
_MIN_REPARTITION_BYTES = 2 << 20


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table with the given schema, repartitioning it if needed."""
    return repartition_scan(
        spark.read.schema(schema).parquet(path), Folder(spark, path)
    )


def repartition_scan(df: DataFrame, folder: Folder) -> DataFrame:
    """Repartition a scan of `folder` across all cores if most would otherwise be idle.

    Each row group is read by a single task regardless of how Spark splits the file. Inputs with
    enough row groups, which includes all large inputs, are not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    min_row_groups = min(cores // 2 + 1, _MAX_FOOTERS_READ)
    sizes = list(islice(folder.row_group_sizes(), min_row_groups))
    if len(sizes) == min_row_groups or sum(sizes) < _MIN_REPARTITION_BYTES:
        return df
    # Partitioning by row index avoids data skew and is deterministic without a sort.
    return df.repartition(cores, "_metadata.row_index")
