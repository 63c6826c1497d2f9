"""Streaming counts of users per favourite colour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from logfold.functions.binary import decode_long, encode_long
from logfold.operators.records import transform_records
from logfold.operators.retractions import compute_group_deltas
from logfold.plans.colours.batch import USER_COLOURS, user_colours, user_count
from logfold.plans.colours.choices import (
    CHOICE_ORDER,
    USER_KEY,
    as_choices,
    clean_lines,
    colour_index,
)
from logfold.sources.envelope import NUMBER_LOG_SCHEMA
from logfold.sources.logs import open_log, open_output
from logfold.sources.pace import CATCH_UP, Pace
from logfold.sources.tables import StoredTable, TableSpec
from logfold.sources.workspace import cached
from logfold.streaming.ordering import start_in_offset_order
from logfold.streaming.runner import MicroBatch, start
from logfold.streaming.state import merge_running, read_rows_before

_COLOUR_COUNTS = TableSpec("colour string, user_count bigint", key=["colour"])


def start_clean_choices(
    spark: SparkSession, source: str, output: str, state: str, pace: Pace = CATCH_UP
) -> StreamingQuery:
    """Stream the valid choices from a log of `user,colour` lines to a log keyed by user."""
    output_log = open_output(spark, output)
    clean_records = clean_lines(open_log(spark, source).stream(pace))
    return start(
        clean_records,
        state,
        pace,
        lambda batch: output_log.append(batch.rows, batch.label),
    )


def start_favourite_colours(
    spark: SparkSession,
    source: str,
    choices: str,
    output: str,
    state: str,
    pace: Pace = CATCH_UP,
) -> StreamingQuery:
    """Publish the user count per colour after each choice, via the intermediate log `choices`.

    Each micro-batch is cleaned, appended to that log and read back as upserts to a users table.
    Output records are keyed and partitioned by colour. Each holds the count as an 8-byte long and
    keeps the offset of the choice that triggered it.
    """
    choices_log = open_output(spark, choices)
    output_log = open_output(spark, output, NUMBER_LOG_SCHEMA)
    users_table = USER_COLOURS.at(spark, f"{state}/users")
    counts_table = _open_counts_table(spark, state)

    def process_batch(batch: MicroBatch) -> None:
        label = batch.label
        max_rows = batch.most_rows
        colour = col("colour")
        upserts = as_choices(
            choices_log.append_and_read(clean_lines(batch.rows), label)
        )
        previous_choices = read_rows_before(users_table, upserts, label)
        with cached(
            compute_group_deltas(
                upserts, USER_KEY, CHOICE_ORDER, "colour", previous_choices, max_rows
            )
        ) as deltas:
            users_table.upsert(user_colours(deltas.filter("delta >= 0")), label)
            updates = merge_running(
                counts_table, deltas, CHOICE_ORDER, user_count(), label, max_rows
            )
            records = transform_records(
                updates, key=colour, value=encode_long(col("user_count"))
            )
            output_log.append(
                records.withColumn("log_partition", colour_index(colour)), label
            )

    return start_in_offset_order(open_log(spark, source), state, pace, process_batch)


def read_count_updates(spark: SparkSession, output: str) -> DataFrame:
    """Read all count updates from the output log of `start_favourite_colours`."""
    updates = open_log(spark, output, NUMBER_LOG_SCHEMA).read(spread=False)
    return updates.select(
        "log_offset",
        col("record_key").alias("colour"),
        decode_long(col("record_value")).alias("user_count"),
    )


def read_colour_counts(spark: SparkSession, state: str) -> DataFrame:
    """Read the counts from the state of a running or stopped `start_favourite_colours` job."""
    return _open_counts_table(spark, state).read()


def _open_counts_table(spark: SparkSession, state: str) -> StoredTable:
    return _COLOUR_COUNTS.at(spark, f"{state}/counts")
