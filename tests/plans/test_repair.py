from collections import Counter

from pyspark.sql.functions import udf

from logfold.plans.transactions import repair as repairing
from logfold.plans.transactions.records import BALANCES
from logfold.plans.transactions.repair import run_transaction_repair
from logfold.plans.transactions.streams import (
    get_balances_path,
    read_current_balances,
    start_bank_balance,
)
from logfold.sources.envelope import TEXT_LOG_SCHEMA, build_quarantine_schema
from logfold.sources.logs import open_log
from logfold.sources.tables import open_quarantine_table
from tests.support import (
    at,
    collect_multiset,
    append_parquet_file,
    make_records,
    collect_tuples,
)

# Synthetic payloads: all but the first are malformed; the default rules cannot repair the last four.
JSON_PAYLOADS = [
    '{"amount":1,"time":"2024-03-01T00:00:00Z"}',
    '{"name":"Ann","Amount":"20.9","time":"2024-03-01T00:00:00Z"}',
    '{"amount":300,"Amount":7,"timestamp":"2024-03-01T02:00:09"}',
    '{"amount":null,"Amount":7,"time":"2024-03-01T00:00:00.5"}',
    '{"amount":7,"time":null,"timestamp":"2024-03-01T00:00:00Z"}',
    '{"amount":7,"time":"2024-02-30T00:00:00"}',
    "{'amount':7,'time':'2024-03-01T00:00:00'}",
    '{"sum":4000,"time":"2024-03-01T00:00:00Z"}',
]


def test_interrupted_or_repeated_repair_applies_each_record_exactly_once(
    spark, places, crash_after_each_write
):
    source, updates, quarantine, state = places("in", "updates", "quarantine", "state")
    output, unrepairable = places("repaired", "unrepairable")
    append_parquet_file(source, make_records(("ann", value) for value in JSON_PAYLOADS))
    start_bank_balance(spark, source, updates, quarantine, state).awaitTermination()

    def run_repair(**rules):
        locations = quarantine, get_balances_path(state), output, unrepairable
        run_transaction_repair(spark, *locations, zone="+02:00", **rules)

    run_repair()
    assert collect_tuples(read_current_balances(spark, state)) == [
        ("ann", 4, 321, at(9))
    ]
    repaired = dict(
        collect_tuples(
            open_log(spark, output).read().select("log_offset", "record_value")
        )
    )
    assert sorted(repaired) == [1, 2, 3]
    assert repaired[1] == '{"name":"Ann","amount":20,"time":"2024-03-01T00:00:00Z"}'
    unrepairable_df = (
        open_quarantine_table(spark, unrepairable)
        .read()
        .select("record_value", "reason")
    )
    reasons = ["bad_time", "bad_time", "not_object", "missing_amount"]
    assert dict(collect_tuples(unrepairable_df)) == dict(
        zip(JSON_PAYLOADS[4:], reasons)
    )

    crash_after_each_write(lambda: run_repair(amount_member="sum"))
    append_parquet_file(
        source, make_records([("ann", JSON_PAYLOADS[0])], first=len(JSON_PAYLOADS))
    )
    start_bank_balance(spark, source, updates, quarantine, state).awaitTermination()
    assert collect_tuples(read_current_balances(spark, state)) == [
        ("ann", 6, 4322, at(9))
    ]


def track_step_input_rows(spark, monkeypatch, step):
    """Patch a repair step and return an accumulator counting its input rows across all Spark jobs."""
    counter = spark.sparkContext.accumulator(0)
    original_step = getattr(repairing, step)
    count_udf = udf(lambda: counter.add(1) or True, "boolean").asNondeterministic()
    monkeypatch.setattr(
        repairing, step, lambda df: original_step(df.filter(count_udf()))
    )
    return counter


def test_repair_reads_quarantine_once_and_decodes_each_repaired_record_once(
    spark, places, monkeypatch, either_plan
):
    quarantine, balances, _, unrepairable = locations = places(
        "bad", "balances", "out", "left"
    )
    # Synthetic data with null and empty keys and values. Every record is quarantined twice.
    repairable_pairs = [
        ("7", JSON_PAYLOADS[1]),
        ("7", JSON_PAYLOADS[1]),
        ("", JSON_PAYLOADS[1]),
    ]
    unrepairable_pairs = [
        (None, JSON_PAYLOADS[1]),
        ("7", None),
        ("7", ""),
        ("7", JSON_PAYLOADS[5]),
    ]
    records = [
        (*row, "transactions", "bad")
        for row in make_records(repairable_pairs + unrepairable_pairs)
    ]
    append_parquet_file(
        quarantine, 2 * records, build_quarantine_schema(TEXT_LOG_SCHEMA)
    )
    table = BALANCES.at(spark, balances)
    opening_balances_df = spark.range(10_000).selectExpr(
        "string(id)", "1L", "100L", "timestamp_seconds(0)"
    )
    table.upsert(opening_balances_df.toDF(*table.columns), "opening")
    rows_read = track_step_input_rows(spark, monkeypatch, "drop_copies")
    rows_decoded = track_step_input_rows(spark, monkeypatch, "decode_transactions")

    run_transaction_repair(spark, *locations)
    updated_df = table.read().filter("balance != 100")
    assert sorted(collect_tuples(updated_df)) == [
        ("", 1, 20, at(0)),
        ("7", 3, 140, at(0)),
    ]
    assert collect_multiset(
        open_quarantine_table(spark, unrepairable).read()
    ) == Counter(records[len(repairable_pairs) :])
    assert (rows_read.value, rows_decoded.value) == (
        2 * len(records),
        len(repairable_pairs),
    )


def test_no_repairable_records_leaves_output_and_balances_unchanged(spark, places):
    quarantine, balances, output, unrepairable = places(
        "bad", "balances", "out", "left"
    )
    for pairs in ([], [("ann", JSON_PAYLOADS[5])]):
        records = [(*row, "transactions", "bad_time") for row in make_records(pairs)]
        append_parquet_file(
            quarantine, records, build_quarantine_schema(TEXT_LOG_SCHEMA)
        )
        run_transaction_repair(spark, quarantine, balances, output, unrepairable)
        assert (
            open_log(spark, output).labels()
            == BALANCES.at(spark, balances).labels()
            == []
        )
        assert (
            collect_tuples(open_quarantine_table(spark, unrepairable).read()) == records
        )
