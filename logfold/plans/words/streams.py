"""Streaming word counts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, row_number
from pyspark.sql.streaming import StreamingQuery

from logfold.functions.binary import encode_long
from logfold.functions.text import tokens, words
from logfold.operators.records import flat_map
from logfold.sources.envelope import NUMBER_LOG_SCHEMA
from logfold.sources.logs import open_log, open_output
from logfold.sources.pace import CATCH_UP, Pace
from logfold.sources.tables import TableSpec
from logfold.streaming.publishing import PARTITIONS, Changelog
from logfold.streaming.runner import MicroBatch, read_aggregate_state, start_aggregate

LEADERBOARD = TableSpec("word_rank int, word string, word_count bigint")


def start_word_count(
    spark: SparkSession,
    source: str,
    output: str,
    state: str,
    pace: Pace = CATCH_UP,
    partitions: int = PARTITIONS,
) -> StreamingQuery:
    """Count the tokens in a log of text lines and publish the counts changed by each batch.

    Each update is keyed by word, with an 8-byte count as its value and the word's latest event
    time as its timestamp.
    """
    changelog = Changelog(open_output(spark, output, NUMBER_LOG_SCHEMA), partitions)
    counts = (
        flat_map(open_log(spark, source).stream(pace), tokens, "word")
        .groupBy("word")
        .agg(count("*").alias("word_count"), F.max("record_time").alias("last_seen"))
    )

    def publish(batch: MicroBatch) -> None:
        encoded_count = encode_long(col("word_count"))
        changelog.publish(
            batch.rows, batch.label, col("word"), encoded_count, col("last_seen")
        )

    return start_aggregate(counts, state, pace, publish)


def read_word_counts(spark: SparkSession, state: str) -> DataFrame:
    """Read the counts from the state of a running or stopped `start_word_count` query."""
    counts = read_aggregate_state(
        spark, state, "word string", "word_count bigint, last_seen timestamp_ltz"
    )
    return counts.drop("last_seen")


def start_top_words(
    spark: SparkSession,
    source: str,
    table: str,
    state: str,
    size: int = 100,
    pace: Pace = CATCH_UP,
) -> StreamingQuery:
    """Maintain a table of the `size` most frequent words, breaking ties by ascending byte order.

    Counts only increase, so only the previous top words and those updated in the batch need ranking.
    """
    leaderboard = LEADERBOARD.at(spark, table)
    word_stream = flat_map(open_log(spark, source).stream(pace), words, "word")
    counts = word_stream.groupBy("word").agg(count("*").alias("word_count"))
    sort_order = [desc("word_count"), asc("word")]

    def update_leaderboard(batch: MicroBatch) -> None:
        batch_top_words = batch.rows.orderBy(*sort_order).limit(size)
        candidates = batch_top_words.unionByName(
            leaderboard.read(before=batch.label).drop("word_rank")
        )
        latest_counts = candidates.groupBy("word").agg(
            F.max("word_count").alias("word_count")
        )
        ranked = latest_counts.withColumn(
            "word_rank", row_number().over(Window.orderBy(*sort_order))
        )
        leaderboard.replace(ranked.filter(col("word_rank") <= size), batch.label)

    return start_aggregate(counts, state, pace, update_leaderboard)
