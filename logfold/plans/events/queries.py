"""Queries that run the event jobs on a dataset's `events` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, isnotnull

from logfold.functions.binary import to_hex
from logfold.functions.json import get_field_as_string
from logfold.functions.text import lower_case
from logfold.operators.records import transform_records
from logfold.plans.dataset import table_path
from logfold.plans.events import batch
from logfold.sources.envelope import POSITION_COLUMNS
from logfold.sources.logs import open_log
from logfold.sources.scans import read_parquet
from logfold.sources.workspace import allocate_locations

_EVENTS = "events"


def encode_event_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the events as text, number and JSON logs, and read back each event's encoded values."""
    log_paths = allocate_locations(spark, "texts", "numbers", "objects")
    batch.run_event_encoding(spark, table_path(data_dir, _EVENTS), *log_paths)
    text_df, number_df, json_df = (
        open_log(spark, path, batch.EVENT_LOG_SCHEMA).read(spread=False)
        for path in log_paths
    )
    joined = text_df.join(number_df, list(POSITION_COLUMNS)).join(
        json_df, list(POSITION_COLUMNS)
    )
    return joined.select(
        text_df["event_id"],
        to_hex(text_df["record_key"]).alias("key_hex"),
        to_hex(text_df["record_value"]).alias("text_hex"),
        to_hex(number_df["record_value"]).alias("long_hex"),
        json_df["record_value"].cast("string").alias("json_value"),
    )


def custom_event_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases and sign-ups as `user,type` records keyed by the `k` field of `props`."""
    event_type = lower_case(col("event_type"))
    records = transform_records(
        _read_events(spark, data_dir),
        where=isnotnull("user_id") & event_type.isin("purchase", "signup"),
        key=get_field_as_string(col("props"), "k"),
        value=concat_ws(",", col("user_id").cast("string"), event_type),
    )
    return records.selectExpr(
        "event_id", "record_key AS new_key", "record_value AS new_value"
    )


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, _EVENTS), batch.EVENTS_SCHEMA)
