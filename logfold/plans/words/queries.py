"""Queries that run the word jobs on a dataset's `text_lines` and `documents`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from logfold.functions.binary import decode_long
from logfold.functions.instants import utc_week
from logfold.functions.text import UNICODE_WORD_PATTERN
from logfold.plans.dataset import read_log, table_path
from logfold.plans.words import batch, streams
from logfold.sources.envelope import NUMBER_LOG_SCHEMA, POSITION_COLUMNS
from logfold.sources.logs import open_log
from logfold.sources.workspace import allocate_locations
from logfold.streaming.publishing import read_latest_counts
from logfold.streaming.replay import replay

_LINES = "text_lines"


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming word count and return the latest published count per word."""
    output, state = allocate_locations(spark, "counts", "state")
    streams.start_word_count(
        spark, table_path(data_dir, _LINES), output, state
    ).awaitTermination()
    return read_latest_counts(spark, output, "word", "word_count")


def word_count_flushes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the lines in weekly batches and return every published word count update."""
    source, output, state = allocate_locations(spark, "lines", "counts", "state")
    lines = read_log(spark, data_dir, _LINES)
    replay(
        {source: lines},
        lambda pace: streams.start_word_count(spark, source, output, state, pace),
    )
    updates = open_log(spark, output, NUMBER_LOG_SCHEMA).read(spread=False)
    return updates.select(
        utc_week(col("record_time")).alias("week_start"),
        col("record_key").alias("word"),
        decode_long(col("record_value")).alias("word_count"),
    )


def stream_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the lines into a leaderboard of the 100 most frequent words."""
    table, state = allocate_locations(spark, "board", "state")
    streams.start_top_words(
        spark, table_path(data_dir, _LINES), table, state
    ).awaitTermination()
    return streams.LEADERBOARD.at(spark, table).read()


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per token, with its line's log position and key."""
    tokens = batch.tokenize(read_log(spark, data_dir, _LINES))
    return tokens.select(*POSITION_COLUMNS, "token_index", "record_key", "word")


def document_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents' token counts to a table and return its contents."""
    [table] = allocate_locations(spark, "counts")
    batch.run_document_word_count(spark, table_path(data_dir, "documents"), table)
    return batch.WORD_COUNTS.at(spark, table).read()


def unicode_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word and line counts, keeping accented and non-Latin words intact."""
    return batch.count_words_and_lines(
        read_log(spark, data_dir, _LINES), UNICODE_WORD_PATTERN
    )


def word_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bigrams (pairs of consecutive words within a line)."""
    return batch.count_derived_structs(
        read_log(spark, data_dir, _LINES), batch.word_pairs, "pair_count"
    )


def approx_vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily vocabulary growth, which drives the word count job's state size."""
    return batch.estimate_vocabulary_growth(read_log(spark, data_dir, _LINES))


def approx_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate all-time counts of the last day's words with a fixed-size count-min sketch."""
    return batch.estimate_latest_words(read_log(spark, data_dir, _LINES))
