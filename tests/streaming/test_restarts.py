"""Restart and crash recovery tests for every streaming job.

Input arrives in three batches. The second injects a crash after each write, and the third uses the
query plans for large data. Regardless of batching, plans and restarts, a job's final output must
match the reference SQL over the full logs.
"""

import random
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from logfold.plans.amounts import bands
from logfold.plans.amounts import sql as amounts_sql
from logfold.plans.amounts import streams as amounts
from logfold.plans.amounts.records import read_totals
from logfold.plans.colours import sql as colours_sql
from logfold.plans.colours import streams as colours
from logfold.plans.customers import sql as customers_sql
from logfold.plans.customers import streams as customers
from logfold.plans.markets import sql as markets_sql
from logfold.plans.markets import streams as markets
from logfold.plans.transactions import sql as transactions_sql
from logfold.plans.transactions import streams as transactions
from logfold.plans.transactions.records import BALANCES
from logfold.plans.upkeep import rewriting
from logfold.plans.upkeep import sql as upkeep_sql
from logfold.plans.users import sessions
from logfold.plans.users import sql as users_sql
from logfold.plans.users import streams as users
from logfold.plans.words import sql as words_sql
from logfold.plans.words import streams as words
from logfold.settings import MAX_CHANGE_SETS
from logfold.sources.logs import open_log
from logfold.streaming.publishing import read_latest_counts
from tests.support import collect_multiset, append_parquet_file, run_sql

pytestmark = pytest.mark.slow


def by_offset(row):
    return row["log_offset"], row["log_partition"]


def by_time(row):
    return row["record_time"]


def any_order(_, chance=random.Random(6)):
    return chance.random()


def make_table_reader(spec):
    return lambda spark, location: spec.at(spark, location).read()


def logged(spark, location):
    return open_log(spark, location).read()


def counts(key_col, count_col):
    return lambda spark, location: read_latest_counts(
        spark, location, key_col, count_col
    )


@dataclass
class Job:
    """Test case for a streaming job.

    `start` takes the Spark session, then paths for `streamed`, `static`, `outputs` and `further`,
    in that order.
    """

    start: Callable
    streamed: Sequence[str]
    arrival: Callable
    read: Callable
    sql: str
    static: Sequence[str] = ()
    outputs: Sequence[str] = ("output",)
    further: Sequence[str] = ("state",)


def start_favourite_colours(spark, source, output, choices, state):
    return colours.start_favourite_colours(spark, source, choices, output, state)


WITH_QUARANTINE = ("quarantine", "state")
CUSTOMERS_AND_ADDRESSES = ["customer_records", "address_updates"]

JOBS = [
    Job(
        words.start_word_count,
        ["text_lines"],
        any_order,
        counts("word", "word_count"),
        words_sql.WORD_COUNTS,
    ),
    Job(
        words.start_top_words,
        ["text_lines"],
        any_order,
        make_table_reader(words.LEADERBOARD),
        words_sql.TOP_WORDS,
    ),
    Job(
        start_favourite_colours,
        ["colour_choices"],
        by_offset,
        colours.read_count_updates,
        colours_sql.COUNT_UPDATES,
        further=("choices", "state"),
    ),
    Job(
        transactions.start_bank_balance,
        ["bank_transactions"],
        by_offset,
        transactions.read_balance_updates,
        transactions_sql.BALANCE_UPDATES,
        further=WITH_QUARANTINE,
    ),
    Job(
        transactions.start_balance_table,
        ["bank_transactions"],
        any_order,
        make_table_reader(BALANCES),
        transactions_sql.BALANCES,
    ),
    Job(
        transactions.start_hourly_totals,
        ["bank_transactions"],
        any_order,
        make_table_reader(transactions.HOURLY_TOTALS),
        transactions_sql.HOURLY_TOTALS,
    ),
    Job(
        amounts.start_running_sum,
        ["account_amounts"],
        by_offset,
        read_totals,
        amounts_sql.RUNNING_TOTALS,
        further=WITH_QUARANTINE,
    ),
    Job(
        amounts.start_overdraft_declines,
        ["account_amounts"],
        by_offset,
        amounts.read_declines,
        amounts_sql.DECLINES,
    ),
    Job(
        bands.start_balance_bands,
        ["account_amounts"],
        any_order,
        bands.published_bands,
        amounts_sql.BALANCE_BANDS,
    ),
    Job(
        customers.start_customer_address,
        CUSTOMERS_AND_ADDRESSES,
        by_time,
        customers.read_enriched,
        customers_sql.ENRICHED_CUSTOMERS,
        further=WITH_QUARANTINE,
    ),
    Job(
        customers.start_customer_view,
        CUSTOMERS_AND_ADDRESSES,
        any_order,
        make_table_reader(customers.CUSTOMER_VIEW),
        customers_sql.CUSTOMER_VIEW,
        further=WITH_QUARANTINE,
    ),
    Job(
        customers.start_new_addresses,
        ["address_updates"],
        by_offset,
        customers.read_announcements,
        customers_sql.FIRST_ADDRESSES,
    ),
    Job(
        markets.start_market_table,
        ["market_updates"],
        any_order,
        markets.scan_market_table,
        markets_sql.CURRENT_ENTRIES,
        further=("new_keys", *WITH_QUARANTINE),
    ),
    Job(
        markets.start_order_market,
        ["order_records"],
        any_order,
        markets.read_enriched,
        markets_sql.ENRICHED_ORDERS,
        static=["market_updates"],
        further=("bad_orders", "bad_markets", "state"),
    ),
    Job(
        markets.start_orders_per_model,
        ["order_records"],
        any_order,
        markets.read_model_counts,
        markets_sql.ORDERS_PER_MODEL,
        static=["market_updates"],
    ),
    Job(
        users.start_purchase_user,
        ["user_purchases"],
        any_order,
        users.read_enriched,
        users_sql.INNER_AND_LEFT_PURCHASES,
        static=["user_updates"],
        outputs=("inner", "left"),
    ),
    Job(
        sessions.start_purchase_sessions,
        ["user_purchases"],
        any_order,
        sessions.read_sessions,
        users_sql.PURCHASE_SESSIONS,
    ),
    Job(
        users.start_users_per_city,
        ["user_updates"],
        any_order,
        counts("city", "user_count"),
        users_sql.USERS_PER_CITY,
    ),
    Job(
        rewriting.start_drop_redeliveries,
        ["user_purchases"],
        any_order,
        logged,
        upkeep_sql.DISTINCT_PURCHASES,
    ),
]


def deliveries(dataset, job):
    """Split the job's streaming inputs into three batches by arrival order.

    On ties, rows from the later-listed log (the updates) sort first.
    """
    tables = {
        name: pq.read_table(dataset / f"{name}.parquet")
        for name in reversed(job.streamed)
    }
    rows = [(name, row) for name, table in tables.items() for row in table.to_pylist()]
    rows.sort(key=lambda tagged_row: job.arrival(tagged_row[1]))
    for batch in batched(rows, len(rows) // 3 + 1):
        yield {
            name: pa.Table.from_pylist(
                [row for source, row in batch[::-1] if source == name], table.schema
            )
            for name, table in tables.items()
        }


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.start.__name__)
def test_output_matches_sql_across_batches_restarts_and_crashes(
    spark, request, configure, crash_after_each_write, messy, tmp_path, job
):
    configure(MAX_CHANGE_SETS.name, 1)
    output_paths = [str(tmp_path / name) for name in job.outputs]
    paths = [
        *(str(tmp_path / name) for name in job.streamed),
        *(str(messy / f"{name}.parquet") for name in job.static),
        *output_paths,
        *(str(tmp_path / name) for name in job.further),
    ]

    def run_job():
        job.start(spark, *paths).awaitTermination()

    for batch_index, batch in enumerate(deliveries(messy, job)):
        for name, table in batch.items():
            append_parquet_file(tmp_path / name, table)
        if batch_index == 2:
            request.getfixturevalue("as_if_large")
        if batch_index == 1:
            crash_after_each_write(run_job)
        else:
            run_job()

    expected = run_sql(job.sql, messy)
    assert expected.num_rows
    assert collect_multiset(
        job.read(spark, *output_paths).select(expected.column_names)
    ) == collect_multiset(expected)
