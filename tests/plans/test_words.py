import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from logfold.plans.words import batch, queries, streams
from logfold.sources.envelope import NUMBER_LOG_SCHEMA
from logfold.sources.logs import open_log
from logfold.sources.pace import Pace
from tests.support import (
    DAY,
    append_parquet_file,
    make_dataframe,
    long_bytes,
    make_records,
    record,
    collect_tuples,
)


def group_words_by_day(dataset):
    counts_by_day = defaultdict(Counter)
    for line in pq.read_table(dataset / "text_lines.parquet").to_pylist():
        for word in re.findall("[a-z0-9_]+", (line["record_value"] or "").lower()):
            counts_by_day[line["record_time"].date()][word] += 1
    return dict(sorted(counts_by_day.items()))


def test_streaming_word_count_emits_only_changed_counts(spark, places):
    source, output, state = places("lines", "counts", "state")
    append_parquet_file(
        source, make_records([(None, "red fish, Red boat"), ("feed", None)])
    )
    job = streams.start_word_count(
        spark, source, output, state, Pace(every="100 milliseconds")
    )
    try:
        job.processAllAvailable()
        counts_df = streams.read_word_counts(spark, state)
        assert dict(collect_tuples(counts_df)) == {"red": 2, "fish": 1, "boat": 1}
        append_parquet_file(source, make_records([(None, "red")], first=2))
        job.processAllAvailable()
    finally:
        job.stop()

    updates_df = open_log(spark, output, NUMBER_LOG_SCHEMA).read()
    assert updates_df.select("log_partition", "log_offset").distinct().count() == 4
    red_updates_df = (
        updates_df.filter("record_key = 'red'")
        .orderBy("log_offset")
        .select("record_value")
    )
    assert collect_tuples(red_updates_df) == [(long_bytes(2),), (long_bytes(3),)]


def test_read_word_counts_raises_when_state_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        streams.read_word_counts(spark, str(tmp_path))


def test_word_enters_leaderboard_with_cumulative_count(spark, places):
    source, leaderboard, state = places("lines", "board", "state")
    for offset, line in enumerate(["a a z z c", "c", "c"]):
        append_parquet_file(source, [record(offset, None, line)])
    streams.start_top_words(
        spark, source, leaderboard, state, 2, Pace(max_files=1)
    ).awaitTermination()

    table = streams.LEADERBOARD.at(spark, leaderboard)
    assert len(table.labels()) == 3
    assert sorted(collect_tuples(table.read())) == [(1, "c", 3), (2, "a", 2)]


def test_empty_regex_matches_are_not_counted_as_words(spark):
    lines_df = make_dataframe(spark, make_records([(None, "12 x 12"), (None, "12 7")]))
    assert sorted(collect_tuples(batch.count_words_and_lines(lines_df, r"\d*"))) == [
        ("12", 3, 2),
        ("7", 1, 1),
    ]


def test_vocabulary_estimates_are_within_five_percent(spark, sample):
    counts_by_day = group_words_by_day(sample)
    vocabulary = set()
    actual = sorted(
        collect_tuples(queries.approx_vocabulary_growth(spark, str(sample)))
    )
    assert [row[0] for row in actual] == list(counts_by_day)
    for day, word_total, daily_distinct, cumulative_distinct in actual:
        vocabulary.update(counts_by_day[day])
        assert word_total == counts_by_day[day].total()
        assert daily_distinct == pytest.approx(len(counts_by_day[day]), rel=0.05, abs=2)
        assert cumulative_distinct == pytest.approx(len(vocabulary), rel=0.05, abs=2)


def test_approx_word_counts_never_underestimate_and_rarely_exceed_error_bound(
    spark, sample
):
    counts_by_day = group_words_by_day(sample)
    exact_counts = sum(counts_by_day.values(), Counter())
    estimates = dict(collect_tuples(queries.approx_word_counts(spark, str(sample))))
    assert estimates.keys() == counts_by_day[max(counts_by_day)].keys()
    errors = [estimate - exact_counts[word] for word, estimate in estimates.items()]
    assert min(errors) >= 0
    assert sum(error > 0.0001 * exact_counts.total() for error in errors) <= 0.01 * len(
        errors
    )


def test_estimate_latest_words_ignores_days_without_words(spark):
    lines = [
        record(0, None, "a b", 0),
        record(1, None, "A", DAY),
        record(2, None, "!", 2 * DAY),
    ]
    assert collect_tuples(
        batch.estimate_latest_words(make_dataframe(spark, lines))
    ) == [("a", 2)]
    assert (
        collect_tuples(batch.estimate_latest_words(make_dataframe(spark, lines[2:])))
        == []
    )


def test_read_word_counts_rejects_state_from_another_job(spark, places):
    source, leaderboard, state = places("in", "board", "state")
    append_parquet_file(source, [record(0, None, "word")])
    streams.start_top_words(spark, source, leaderboard, state).awaitTermination()
    with pytest.raises(TypeError, match="another job"):
        streams.read_word_counts(spark, state)
