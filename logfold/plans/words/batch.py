"""Exact and approximate batch word counts."""

from collections.abc import Callable
from datetime import datetime, time

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    equal_null,
    get,
    hll_sketch_agg,
    hll_union_agg,
    posexplode,
    sort_array,
)

from logfold.functions.instants import EPOCH, timestamp_literal, utc_day
from logfold.functions.text import (
    ASCII_WORD_PATTERN,
    adjacent_pairs,
    lower_case,
    tokens,
    words,
)
from logfold.operators.records import flat_map, with_column_evaluated_once
from logfold.operators.sketches import CountMinSketch, estimate_distinct_count
from logfold.sources.scans import read_parquet
from logfold.sources.tables import TableSpec

WORD_COUNTS = TableSpec("word string, word_count bigint", key=["word"])

# HyperLogLog with 2 ** 14 registers estimates a distinct count with a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14


def tokenize(lines: DataFrame) -> DataFrame:
    """Return one row per token, with `token_index`, `word` and the line's other columns."""
    return flat_map(lines, tokens, "word", index="token_index")


def count_tokens(lines: DataFrame) -> DataFrame:
    """Count the occurrences of each token, including the empty token."""
    return (
        flat_map(lines, tokens, "word")
        .groupBy("word")
        .agg(count("*").alias("word_count"))
    )


def count_words_and_lines(lines: DataFrame, pattern: str) -> DataFrame:
    """For each word matching the regex `pattern`, count its occurrences and the lines containing it."""
    # Sorting makes duplicate words adjacent, so lines can be counted without a distinct aggregate.
    tokenized = with_column_evaluated_once(
        lines, "words", sort_array(words(col("record_value"), pattern))
    )
    exploded = tokenized.select(
        "words", posexplode("words").alias("place", "word")
    ).filter("word <> ''")
    is_first_in_line = ~equal_null("word", get("words", col("place") - 1))
    return exploded.groupBy("word").agg(
        count("*").alias("word_count"), count_if(is_first_in_line).alias("line_count")
    )


def word_pairs(line: Column) -> Column:
    """Return an array of the line's bigrams (pairs of consecutive words)."""
    return adjacent_pairs(words(line), "first_word", "second_word")


def count_derived_structs(
    lines: DataFrame, extractor: Callable[[Column], Column], count_column: str
) -> DataFrame:
    """Explode the struct arrays from `extractor` and count each distinct struct as `count_column`."""
    exploded = flat_map(lines, extractor, "item").select("item.*")
    return exploded.groupBy(*exploded.columns).agg(count("*").alias(count_column))


def estimate_vocabulary_growth(lines: DataFrame) -> DataFrame:
    """Return each UTC day's word total and approximate daily and cumulative distinct word counts."""
    with_day = lines.withColumn("record_day", utc_day(col("record_time")))
    daily_stats = (
        flat_map(with_day, words, "word")
        .groupBy("record_day")
        .agg(
            count("*").alias("word_total"),
            hll_sketch_agg("word", _DISTINCT_SKETCH_BITS).alias("sketch"),
        )
    )
    # The unpartitioned window only processes one fixed-size sketch per day.
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("record_day"))
    return daily_stats.select(
        "record_day",
        "word_total",
        estimate_distinct_count(col("sketch")).alias("day_words"),
        estimate_distinct_count(cumulative_sketch).alias("words_so_far"),
    )


def estimate_latest_words(
    lines: DataFrame, sketch: CountMinSketch = CountMinSketch()
) -> DataFrame:
    """Return upper-bound estimates of all-time counts for the words of the last day that has any."""
    query_words = _extract_last_day_words(lines, of=lines)
    if query_words.isEmpty():
        # Finding the day this way scans all the text, not just timestamps, so it is only a fallback.
        lines_with_words = lines.filter(
            lower_case(col("record_value")).rlike(ASCII_WORD_PATTERN)
        )
        query_words = _extract_last_day_words(lines, of=lines_with_words)
    return sketch.estimate(
        sketch.summarise(flat_map(lines, words, "word"), "word"), query_words, "word"
    )


def run_document_word_count(spark: SparkSession, source: str, table: str) -> None:
    """Count the tokens in the `text` column of a Parquet table, and store the counts."""
    documents = read_parquet(spark, source, "text string")
    lines = documents.withColumnRenamed("text", "record_value")
    WORD_COUNTS.at(spark, table).replace(count_tokens(lines))


def _extract_last_day_words(lines: DataFrame, of: DataFrame) -> DataFrame:
    [last_day] = of.agg(utc_day(F.max("record_time"))).first()
    day_start = datetime.combine(last_day or EPOCH.date(), time.min)
    return flat_map(
        lines.filter(col("record_time") >= timestamp_literal(day_start)), words, "word"
    )
