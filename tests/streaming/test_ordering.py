"""Test that order-dependent jobs produce the same output regardless of micro-batch size limits."""

import json
from itertools import accumulate

import pytest
from pyspark.errors import StreamingQueryException

from logfold.plans.amounts.records import read_totals
from logfold.plans.amounts.streams import start_running_sum
from logfold.plans.colours.streams import read_count_updates, start_favourite_colours
from logfold.plans.customers.streams import read_enriched, start_customer_address
from logfold.sources.envelope import NUMBER_LOG_SCHEMA
from logfold.sources.logs import open_log
from logfold.sources.pace import Pace
from tests.support import (
    append_parquet_file,
    long_bytes,
    make_records,
    record,
    collect_tuples,
)


def amounts(*offsets):
    return [record(offset, "ann", long_bytes(offset)) for offset in offsets]


def totals(spark, output):
    return [
        total for _, _, total, _ in sorted(collect_tuples(read_totals(spark, output)))
    ]


def test_interleaved_files_are_processed_by_offset_range(
    spark, places, crash_after_each_write
):
    source, sums, sums_of_sums, quarantine = places(
        "in", "sums", "sums_of_sums", "quarantine"
    )
    first_state, second_state = places("first", "second")
    for offsets in ((1, 3, 5), (2, 4, 6)):
        append_parquet_file(source, amounts(*offsets), NUMBER_LOG_SCHEMA)

    def run_job(source, output, state, pace):
        start_running_sum(
            spark, source, output, quarantine, state, pace
        ).awaitTermination()

    run_job(source, sums, first_state, Pace(max_files=1))
    assert totals(spark, sums) == [1, 3, 6, 10, 15, 21]

    # A batch's offset ranges stay fixed, even if the job restarts with different rate limits.
    paces = iter([Pace(max_records=3)])
    crash_after_each_write(
        lambda: run_job(sums, sums_of_sums, second_state, next(paces, Pace()))
    )
    assert totals(spark, sums_of_sums) == list(accumulate([1, 3, 6, 10, 15, 21]))
    assert len(open_log(spark, sums_of_sums, NUMBER_LOG_SCHEMA).labels()) == 2


def test_out_of_order_offset_fails_job_unless_allowed(spark, places):
    source, output, _, _ = locations = places("in", "out", "quarantine", "state")
    append_parquet_file(source, amounts(1, 3), NUMBER_LOG_SCHEMA)
    start_running_sum(spark, *locations).awaitTermination()

    append_parquet_file(source, amounts(2, 4), NUMBER_LOG_SCHEMA)
    with pytest.raises(StreamingQueryException, match="got offset 2 after 3"):
        start_running_sum(spark, *locations).awaitTermination()
    assert totals(spark, output) == [1, 4]

    start_running_sum(spark, *locations, Pace(accept_disorder=True)).awaitTermination()
    assert totals(spark, output) == [1, 6, 4, 10]


def test_two_logs_are_processed_by_event_time_range(spark, places):
    customers, addresses, output, *other_locations = places(
        "customers", "addresses", "out", "bad", "state"
    )
    customer = json.dumps({"customer_id": 1, "customer_name": "Ann", "address_id": "a"})
    append_parquet_file(
        customers,
        [record(n, None, customer, time) for n, time in enumerate((7, 1, 4, 5))],
    )
    for seconds in (5, 2):
        append_parquet_file(
            addresses,
            [record(seconds, "a", json.dumps({"address_name": f"from {seconds}"}))],
        )

    pace = Pace(max_files=1, max_records=2)
    start_customer_address(
        spark, customers, addresses, output, *other_locations, pace
    ).awaitTermination()
    address_names = dict(
        collect_tuples(
            read_enriched(spark, output).select("log_offset", "address_name")
        )
    )
    assert address_names == {0: "from 5", 1: None, 2: "from 2", 3: "from 5"}
    assert len(open_log(spark, output).labels()) == 3


def test_colour_job_leaves_no_active_streams_after_stop_or_failure(spark, places):
    source, _, output, _ = locations = places("in", "choices", "out", "state")
    append_parquet_file(source, make_records([(None, "ann,red")]))
    job = start_favourite_colours(spark, *locations, Pace(every="0 seconds"))
    job.processAllAvailable()
    job.stop()
    assert spark.streams.active == []
    assert collect_tuples(read_count_updates(spark, output)) == [(0, "red", 1)]

    # Deliberately append a file with an incompatible schema.
    append_parquet_file(source, [("not an offset",)], "log_offset string")
    with pytest.raises(StreamingQueryException):
        start_favourite_colours(
            spark, *locations, Pace(every="0 seconds")
        ).awaitTermination(60)
    assert spark.streams.active == []
