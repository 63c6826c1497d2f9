"""Data quality checks to run before relying on a log's ordering, keys or JSON fields."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    zeroifnull,
)

from logfold.functions.binary import to_hex
from logfold.functions.json import parse_variant_map, json_type
from logfold.operators.aggregates import max_measure, with_running_aggregates
from logfold.operators.records import drop_copies
from logfold.sources.envelope import POSITION_COLUMNS, METADATA_COLUMNS

_PARTITION_KEY = ["topic", "log_partition"]


def audit_partition_health(archive: DataFrame) -> DataFrame:
    """Report duplicates, offset gaps, nulls and late records for each topic partition."""
    records = archive.groupBy(
        "topic",
        *METADATA_COLUMNS,
        isnull("record_key").alias("no_key"),
        isnull("record_value").alias("no_value"),
    ).count()
    measures = {
        "offset_before": max_measure(col("log_offset")),
        "newest": max_measure(col("record_time")),
    }
    with_previous_max = with_running_aggregates(
        records, _PARTITION_KEY, ["log_offset"], measures, include_own=False
    )
    gap = zeroifnull(col("log_offset") - col("offset_before") - 1)
    return with_previous_max.groupBy(*_PARTITION_KEY).agg(
        F.sum("count").alias("delivered_rows"),
        count("*").alias("record_count"),
        F.min("log_offset").alias("first_offset"),
        F.max("log_offset").alias("last_offset"),
        F.sum(gap).alias("missing_offsets"),
        F.max(gap).alias("largest_gap"),
        count_if("no_key").alias("null_keys"),
        count_if("no_value").alias("null_values"),
        count_if(col("record_time") < col("newest")).alias("late_records"),
    )


def find_cross_partition_keys(archive: DataFrame) -> DataFrame:
    """Find keys that span multiple partitions of a topic and so cannot be ordered by offset."""
    keyed = archive.filter(isnotnull("record_key")).select(
        "topic", *POSITION_COLUMNS, "record_key"
    )
    counts_by_partition = (
        drop_copies(keyed).groupBy(*_PARTITION_KEY, "record_key").count()
    )
    count_desc_partition_asc = struct(-col("count"), "log_partition")
    key_stats = counts_by_partition.groupBy("topic", "record_key").agg(
        count("*").cast("int").alias("partition_count"),
        F.sum("count").alias("record_count"),
        min_by("log_partition", count_desc_partition_asc).alias("home_partition"),
        (F.sum("count") - F.max("count")).alias("stray_records"),
    )
    cross_partition_keys = key_stats.filter("partition_count > 1").withColumn(
        "record_key", to_hex(col("record_key"))
    )
    return cross_partition_keys.withColumnRenamed("record_key", "key_hex")


def profile_json_fields(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and time range for each log, top-level field and JSON type."""
    tagged_logs = (
        records.select(lit(name).alias("log_name"), "record_time", "record_value")
        for name, records in logs.items()
    )
    exploded_fields = explode(parse_variant_map(col("record_value"))).alias(
        "member_name", "value"
    )
    fields = reduce(DataFrame.union, tagged_logs).select(
        "log_name", "record_time", exploded_fields
    )
    field_type = json_type(col("value")).alias("json_type")
    return fields.groupBy("log_name", "member_name", field_type).agg(
        count("*").alias("row_count"),
        F.min("record_time").alias("first_time"),
        F.max("record_time").alias("last_time"),
    )
