"""Track read progress through a log as the maximum offset per partition."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, map_from_arrays

POSITIONS_SCHEMA = "log_partition int, log_offset bigint"


def get_max_offsets(records: DataFrame) -> DataFrame:
    """Return the maximum offset of each log partition."""
    return records.groupBy("log_partition").agg(F.max("log_offset").alias("log_offset"))


def filter_after_offsets(records: DataFrame, offsets_df: DataFrame) -> DataFrame:
    """Filter a batch or streaming DataFrame to the records after the offsets in `offsets_df`.

    The offsets, one per partition, become a pushdown predicate so the scan can skip older files.
    """
    max_offsets = dict(offsets_df.select("log_partition", "log_offset").collect())
    if not max_offsets:
        return records
    partition = col("log_partition")
    offset = col("log_offset")
    is_new_partition = ~partition.isin(*max_offsets)
    last_offset = map_from_arrays(
        lit(list(max_offsets)), lit(list(max_offsets.values()))
    )[partition]
    prefiltered_df = records.filter(
        is_new_partition | (offset > min(max_offsets.values()))
    )
    return prefiltered_df.filter(is_new_partition | (offset > last_offset))
