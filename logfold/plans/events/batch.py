"""Encode events as the text, number and JSON logs that the streaming jobs consume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, monotonically_increasing_id

from logfold.functions.binary import encode_long, encode_text
from logfold.functions.instants import (
    EPOCH,
    floor_millis,
    format_timestamp,
    timestamp_literal,
)
from logfold.functions.json import to_json_object
from logfold.functions.numbers import truncate
from logfold.operators.repartitioning import partition_for_key
from logfold.sources.envelope import BINARY_LOG_SCHEMA
from logfold.sources.file_log import FileLog
from logfold.sources.folders import Folder
from logfold.sources.scans import repartition_scan
from logfold.sources.workspace import held

# Declaring `ts` as timestamp_ltz makes Spark read timezone-naive values as UTC.
EVENTS_SCHEMA = (
    "event_id bigint, ts timestamp_ltz, user_id bigint, event_type string, value double,"
    " props string"
)

# Each record also carries the ID of its source event.
EVENT_LOG_SCHEMA = f"{BINARY_LOG_SCHEMA}, event_id bigint"


def encode_events(events: DataFrame) -> DataFrame:
    """Add the binary columns `record_key`, `text_value`, `long_value` and `json_value`.

    These hold the user ID, the event type, the value truncated to an integer amount, and a JSON
    transaction for that amount, respectively.
    """
    key = col("user_id").cast("string")
    amount = truncate(col("value"))
    time_text = format_timestamp(col("ts"))
    transaction = to_json_object(
        key.alias("name"), amount.alias("amount"), time_text.alias("time")
    )
    return events.withColumns(
        {
            "record_key": encode_text(key),
            "text_value": encode_text(col("event_type")),
            "long_value": encode_long(amount),
            "json_value": encode_text(transaction),
        }
    )


def run_event_encoding(
    spark: SparkSession,
    source: str,
    texts: str,
    numbers: str,
    objects: str,
    partitions: int = 1,
) -> None:
    """Write a Parquet table of events to three new logs.

    An event has the same partition and offset in each log. Offsets follow each file's row order
    and are not contiguous. Null timestamps default to the epoch.
    """
    events = spark.read.schema(EVENTS_SCHEMA).parquet(source)
    with_offsets = events.withColumn("log_offset", monotonically_increasing_id())
    output_paths = {"text_value": texts, "long_value": numbers, "json_value": objects}
    records = encode_events(
        repartition_scan(with_offsets, Folder(spark, source))
    ).select(
        partition_for_key(col("record_key"), partitions).alias("log_partition"),
        "log_offset",
        coalesce(floor_millis(col("ts")), timestamp_literal(EPOCH)).alias(
            "record_time"
        ),
        "record_key",
        "event_id",
        *output_paths,
    )
    with held(records) as encoded:
        for value_column, path in output_paths.items():
            log = FileLog(spark, path, EVENT_LOG_SCHEMA)
            log.write(encoded.withColumnRenamed(value_column, "record_value"))
