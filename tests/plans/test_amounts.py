import pytest
from pyspark.errors import StreamingQueryException

from logfold.operators.fold import Fold
from logfold.plans.amounts import batch, streams
from logfold.plans.amounts.bands import Bands, published_bands, start_balance_bands
from logfold.plans.amounts.records import decode_amounts, read_totals
from logfold.sources.envelope import NUMBER_LOG_SCHEMA
from logfold.sources.logs import open_log, open_quarantine
from logfold.sources.tables import open_quarantine_table
from tests.support import (
    append_parquet_file,
    make_dataframe,
    long_bytes,
    make_records,
    record,
    collect_tuples,
)


def amounts(pairs, start_offset=0):
    return make_records(
        ((key, long_bytes(amount)) for key, amount in pairs), start_offset
    )


TRUNCATED_RECORD = record(6, "a", b"\0\0\0\1")
WELL_FORMED_RECORDS = amounts([("a", 10), ("b", 0), ("a", 5), (None, 1), ("a", -20)])
RECORDS = [*WELL_FORMED_RECORDS, record(5, "a", None), TRUNCATED_RECORD]
EXPECTED_TOTALS = [(0, "a", 10), (1, "b", 0), (2, "a", 15), (4, "a", -5)]


def collect_totals(spark, location):
    return sorted(collect_tuples(read_totals(spark, location).drop("total_hex")))


def test_wrong_length_value_is_quarantined(spark, places):
    source, output, quarantine, state = places("in", "out", "quarantine", "state")
    append_parquet_file(source, RECORDS, NUMBER_LOG_SCHEMA)
    streams.start_running_sum(
        spark, source, output, quarantine, state
    ).awaitTermination()
    assert collect_totals(spark, output) == EXPECTED_TOTALS
    rejected_df = open_quarantine(spark, quarantine, NUMBER_LOG_SCHEMA).read()
    assert collect_tuples(rejected_df) == [
        (*TRUNCATED_RECORD, "amounts", "wrong_length")
    ]
    with pytest.raises(FileExistsError):
        streams.run_sum_restore(spark, output, state)


def test_batch_totals_match_compacted_running_totals(spark, places):
    source, target, quarantine = places("in", "out", "quarantine")
    batch.run_amount_totals(
        spark,
        append_parquet_file(source, RECORDS, NUMBER_LOG_SCHEMA),
        target,
        quarantine,
    )
    assert collect_totals(spark, target) == [(1, "b", 0), (4, "a", -5)]
    assert (
        open_quarantine_table(spark, quarantine, NUMBER_LOG_SCHEMA).read().count() == 1
    )


def test_int64_overflow_fails_job_without_writing_output(spark, places):
    source, output, quarantine, state = places("in", "out", "quarantine", "state")
    append_parquet_file(source, amounts([("a", 2**62)] * 2), NUMBER_LOG_SCHEMA)
    with pytest.raises(StreamingQueryException, match="exceeds 64 bits"):
        streams.start_running_sum(
            spark, source, output, quarantine, state
        ).awaitTermination()
    assert collect_totals(spark, output) == []


@pytest.mark.parametrize("stop", [0, 3, len(RECORDS)])
def test_restored_job_resumes_from_any_offset(
    spark, places, crash_after_each_write, stop
):
    initial_source, resumed_source, output, quarantine = places(
        "before", "after", "out", "quarantine"
    )
    lost_state, restored_state = places("lost", "restored")
    append_parquet_file(initial_source, RECORDS[:stop], NUMBER_LOG_SCHEMA)
    streams.start_running_sum(
        spark, initial_source, output, quarantine, lost_state
    ).awaitTermination()

    crash_after_each_write(
        lambda: streams.run_sum_restore(spark, output, restored_state)
    )
    append_parquet_file(resumed_source, RECORDS[max(stop - 1, 0) :], NUMBER_LOG_SCHEMA)
    streams.start_running_sum(
        spark, resumed_source, output, quarantine, restored_state
    ).awaitTermination()
    assert collect_totals(spark, output) == EXPECTED_TOTALS


def test_fold_accepts_custom_initial_state_and_rule(spark):
    capped_fold = Fold(
        100,
        lambda balance, amount: balance + amount if balance + amount <= 110 else None,
    )
    accepted_df = decode_amounts(
        make_dataframe(spark, RECORDS, NUMBER_LOG_SCHEMA)
    ).accepted
    outcomes_df = batch.summarize_fold_outcomes(accepted_df, capped_fold)
    assert sorted(collect_tuples(outcomes_df)) == [
        ("a", 90, 2, 1, 2),
        ("b", 100, 1, 0, None),
    ]


def test_only_changed_bands_are_published_after_the_first_batch(spark, places):
    source, output, state = places("in", "out", "state")
    bands = Bands(["small", "medium", "large"], [10, 100])
    for start_offset, pairs in ((0, [("a", 9), ("b", 500)]), (2, [("a", 1), ("b", 0)])):
        append_parquet_file(source, amounts(pairs, start_offset), NUMBER_LOG_SCHEMA)
        start_balance_bands(spark, source, output, state, bands).awaitTermination()

    assert open_log(spark, output).read().count() == 3 + 2
    latest_bands = sorted(collect_tuples(published_bands(spark, output)))
    assert latest_bands == [("large", 1, 500), ("medium", 1, 10), ("small", 0, 0)]


def test_bands_require_strictly_increasing_bounds():
    with pytest.raises(ValueError, match="rising"):
        Bands(["a", "b", "c"], [5, 5])
