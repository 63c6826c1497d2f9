from collections import Counter

from logfold.plans.serving.streams import start_named_tables
from logfold.sources.pace import Pace
from tests.support import (
    at,
    collect_multiset,
    append_parquet_file,
    make_records,
    get_physical_plan,
    collect_tuples,
)

PAYMENT = '{"amount":5,"time":"2024-03-01T00:00:00Z"}'


def make_payments(account_ids):
    return [(f"account {account_id}", PAYMENT) for account_id in account_ids]


def test_named_tables_are_readable_from_another_session_while_running_and_after_restart(
    spark, places
):
    markets, bank, _, _ = locations = places("markets", "bank", "quarantine", "state")
    reader_session = spark.newSession()

    def start_job():
        return start_named_tables(
            spark, *locations, Pace(every="0 seconds"), "stalls", "purses"
        )

    def read_tables():
        markets_df = reader_session.sql("SELECT market_key, market_value FROM stalls")
        balances_df = reader_session.sql("SELECT account, balance FROM purses")
        return dict(collect_tuples(markets_df)), dict(collect_tuples(balances_df))

    append_parquet_file(markets, make_records([("a", "{}"), ("b", "{}")], first=1))
    append_parquet_file(bank, make_records([("ann", PAYMENT)]))
    job = start_job()
    try:
        job.processAllAvailable()
        assert read_tables() == ({"a": "{}", "b": "{}"}, {"ann": 5})
        append_parquet_file(
            markets,
            make_records([("b", '{"older":1}')]) + make_records([("a", None)], first=3),
        )
        job.processAllAvailable()
        assert job.isActive and read_tables() == ({"b": "{}"}, {"ann": 5})

        job.stop()
        append_parquet_file(bank, make_records([("ann", PAYMENT)], first=1))
        job = start_job()
        job.processAllAvailable()
        assert read_tables() == ({"b": "{}"}, {"ann": 10})
    finally:
        job.stop()


def test_large_batch_compacts_table_and_small_batch_keeps_snapshot_files(
    spark, places, crash_after_each_write
):
    markets, bank, _, _ = locations = places("markets", "bank", "quarantine", "state")
    append_parquet_file(markets, [])
    ingested_pairs = []

    def run_job():
        start_named_tables(
            spark, *locations, Pace(), "booths", "wallets"
        ).awaitTermination()

    def ingest_and_verify(pairs, runner=lambda job: job()):
        append_parquet_file(bank, make_records(pairs, first=len(ingested_pairs)))
        ingested_pairs.extend(pairs)
        runner(run_job)
        balances_df = spark.newSession().table("wallets")
        payment_counts = Counter(
            key for key, value in ingested_pairs if key is not None and value == PAYMENT
        )
        assert collect_multiset(balances_df) == Counter(
            (key, n, 5 * n, at(0)) for key, n in payment_counts.items()
        )
        return balances_df

    # Synthetic data with null and empty keys and values, plus one malformed value.
    edge_cases = [
        (None, PAYMENT),
        ("", PAYMENT),
        ("account 0", None),
        ("account 1", ""),
        ("new", "{"),
    ]
    ingest_and_verify(make_payments(range(1000)) + edge_cases)

    balances_df = ingest_and_verify(
        2 * make_payments(range(300, 1300)) + edge_cases, crash_after_each_write
    )
    assert get_physical_plan(balances_df).count(
        "FileScan"
    ) == 1 and "Exchange" not in get_physical_plan(balances_df)
    snapshot_files = set(balances_df.inputFiles())

    for low_cardinality_batch in (5000 * make_payments([7]) + edge_cases, []):
        assert snapshot_files <= set(
            ingest_and_verify(low_cardinality_batch).inputFiles()
        )

    assert "Exchange" not in get_physical_plan(
        ingest_and_verify(make_payments(range(500, 2000)))
    )
