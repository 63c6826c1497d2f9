"""Publish a table's changed rows as a changelog, and read published logs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    current_timestamp,
    from_json,
    inline,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
)

from logfold.functions.binary import decode_long
from logfold.operators.repartitioning import partition_for_key
from logfold.sources.envelope import NUMBER_LOG_SCHEMA, METADATA_COLUMNS
from logfold.sources.logs import Log, open_log

PARTITIONS = 2

# monotonically_increasing_id stores the row index within a partition in this many low bits.
_ROW_BITS = 33
_MAX_TASKS = 1 << 20


class Changelog:
    """A log of a table's changes, in which each key's full history is ordered in one partition.

    New offsets start after the log's highest existing offset, whichever job or state produced it.
    """

    def __init__(self, log: Log, partitions: int = PARTITIONS):
        self._log = log
        self._partition = partition_for_key(col("record_key"), partitions)
        existing_df = log.read(spread=False)
        mismatch_count_expr = count_if(col("log_partition") != self._partition)
        mismatch_count, max_offset = existing_df.agg(
            mismatch_count_expr, F.max("log_offset")
        ).first()
        if mismatch_count:
            raise ValueError(f"The output is not partitioned by key into {partitions}")
        self._next_offset = 0 if max_offset is None else max_offset + 1
        self._by_partition = all(
            "/log_partition=" in file for file in existing_df.inputFiles()
        )

    def publish(
        self,
        rows: DataFrame,
        label: str,
        key: Column,
        value: Column,
        time: Column | None = None,
    ) -> None:
        """Append `rows`, which must have unique keys, without a shuffle. `time` defaults to now."""
        # Interleave offsets across tasks so that each task can assign them independently.
        row_index = monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)
        records = rows.select(
            (row_index * _MAX_TASKS + spark_partition_id() + self._next_offset).alias(
                "log_offset"
            ),
            (current_timestamp() if time is None else time).alias("record_time"),
            key.alias("record_key"),
            value.alias("record_value"),
        ).withColumn("log_partition", self._partition)
        appended_df = self._log.append_and_read(records, label, self._by_partition)
        [next_offset] = appended_df.agg(F.max("log_offset") + 1).first()
        self._next_offset = max(self._next_offset, next_offset or 0)


def get_latest_published(log: Log, key: str, **values: Column) -> DataFrame:
    """Return `values` from the latest record for each `key` in a log written by `Changelog`."""
    latest_values = (
        max_by(value, "log_offset").alias(name) for name, value in values.items()
    )
    return (
        log.read(spread=False).groupBy(col("record_key").alias(key)).agg(*latest_values)
    )


def read_latest_counts(
    spark: SparkSession, location: str, key: str, count_column: str
) -> DataFrame:
    """Read the latest 8-byte count for each key into the columns `key` and `count_column`."""
    log = open_log(spark, location, NUMBER_LOG_SCHEMA)
    return get_latest_published(
        log, key, **{count_column: decode_long(col("record_value"))}
    )


def read_published_json(
    spark: SparkSession, location: str, key: str, value_schema: str
) -> DataFrame:
    """Read a job's JSON output log, aliasing its key as `key` and parsing with `value_schema`."""
    records = open_log(spark, location).read()
    parsed = from_json("record_value", value_schema, {"mode": "FAILFAST"})
    return records.select(
        *METADATA_COLUMNS, col("record_key").alias(key), inline(array(parsed))
    )
