"""A dataset is a directory that stores each table as a `<table>.parquet` file or subdirectory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logfold.sources.envelope import METADATA_SCHEMA, TEXT_LOG_SCHEMA
from logfold.sources.logs import open_log

# Cutoff timestamps that the queries use for snapshots and model training.
SNAPSHOT_TIME = datetime(2024, 3, 16, tzinfo=UTC)
TRAINING_END = datetime(2024, 3, 24, tzinfo=UTC)


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in a dataset."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_log(
    spark: SparkSession,
    data_dir: str,
    table: str,
    schema: str = TEXT_LOG_SCHEMA,
    spread: bool = True,
) -> DataFrame:
    """Read all records from one of a dataset's logs."""
    return open_log(spark, table_path(data_dir, table), schema).read(spread)


def get_middle_offset(spark: SparkSession, data_dir: str, table: str) -> int:
    """Return the midpoint of a log's minimum and maximum offsets, or 0 if the log is empty."""
    metadata = read_log(spark, data_dir, table, METADATA_SCHEMA, spread=False)
    min_offset, max_offset = metadata.agg(
        F.min("log_offset"), F.max("log_offset")
    ).first()
    return 0 if min_offset is None else (min_offset + max_offset) // 2
