"""Open logs by location, so the same job can run on files or Kafka topics."""

from pyspark.sql import SparkSession

from logfold.sources.envelope import TEXT_LOG_SCHEMA, build_quarantine_schema
from logfold.sources.file_log import FileLog
from logfold.sources.topic_log import CONNECTOR, TopicLog

Log = FileLog | TopicLog

_JSON_SUFFIXES = (".json", ".jsonl")


def open_log(
    spark: SparkSession,
    location: str,
    schema: str = TEXT_LOG_SCHEMA,
    file_format: str | None = None,
) -> Log:
    """Open a Kafka topic, or a file log in `file_format` (`parquet` or `json`).

    The format defaults to JSON Lines for paths ending in .json or .jsonl, and Parquet otherwise.
    """
    location = str(location).rstrip("/")
    if location.startswith(f"{CONNECTOR}://"):
        return TopicLog(spark, location, schema)
    inferred_format = "json" if location.endswith(_JSON_SUFFIXES) else "parquet"
    return FileLog(spark, location, schema, file_format or inferred_format)


def open_output(
    spark: SparkSession, location: str, schema: str = TEXT_LOG_SCHEMA
) -> Log:
    """Open a log for appending."""
    return open_log(spark, location, schema).create()


def open_quarantine(
    spark: SparkSession, location: str, schema: str = TEXT_LOG_SCHEMA
) -> Log:
    """Open the quarantine log for records rejected by a stream with the given input `schema`."""
    return open_output(spark, location, build_quarantine_schema(schema))
