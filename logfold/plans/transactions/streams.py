"""Streaming balances and totals. No watermark is set, so late transactions are never dropped."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when
from pyspark.sql.streaming import StreamingQuery

from logfold.functions.instants import utc_hour
from logfold.functions.numbers import narrow
from logfold.operators.aggregates import count, max_measure, total, totals
from logfold.operators.decoding import Decoded
from logfold.operators.records import transform_records
from logfold.operators.sketches import FrequentItems
from logfold.plans.transactions.records import (
    ACCOUNT_KEY,
    ACCOUNT_ORDER,
    BALANCES,
    SKIP_REASONS,
    encode_balance_json,
    balance_measures,
    decode_transactions,
)
from logfold.sources.logs import open_log, open_output, open_quarantine
from logfold.sources.pace import CATCH_UP, Pace
from logfold.sources.tables import StoredTable, TableSpec
from logfold.streaming.ordering import start_in_offset_order
from logfold.streaming.runner import (
    MicroBatch,
    read_aggregate_state,
    start,
    start_aggregate,
)
from logfold.streaming.screening import screened
from logfold.streaming.state import merge_running

HOURLY_TOTALS = TableSpec(
    "hour_start timestamp_ltz, txn_count bigint, amount_sum bigint, largest_amount bigint",
    key=["hour_start"],
)
_KEY_SUMMARY = TableSpec("account string, count bigint")
_RECORD_COUNT = TableSpec("count bigint")


def start_bank_balance(
    spark: SparkSession,
    source: str,
    output: str,
    quarantine: str,
    state: str,
    pace: Pace = CATCH_UP,
    name: str | None = None,
) -> StreamingQuery:
    """Publish an account's count, balance and latest time after each of its transactions.

    Each update is a JSON record keyed by account, with its transaction's partition, offset and
    record time. If `name` is given, other sessions can query the current balances by that name.
    """
    output_log = open_output(spark, output)
    quarantine_log = open_quarantine(spark, quarantine)
    balances = _open_balances_table(spark, state).served_as(name)

    def decode(records: DataFrame) -> DataFrame:
        # Keep skipped records, since offset ordering applies to them too, but avoid parsing them.
        value = when(isnotnull("record_key"), col("record_value"))
        return decode_transactions(
            transform_records(records, value=value), list_skipped=True
        ).rows

    def process_batch(batch: MicroBatch) -> None:
        label, measures = batch.label, balance_measures()
        transactions = Decoded(batch.rows).without(SKIP_REASONS)
        with screened([transactions], quarantine_log, label, is_held=True) as [
            accepted
        ]:
            updates = merge_running(
                balances, accepted, ACCOUNT_ORDER, measures, label, batch.most_rows
            )
            output_log.append(
                transform_records(
                    updates, key=col("account"), value=encode_balance_json()
                ),
                label,
            )

    return start_in_offset_order(
        open_log(spark, source), state, pace, process_batch, decode=decode
    )


def read_balance_updates(spark: SparkSession, output: str) -> DataFrame:
    """Read every update published by `start_bank_balance`, with its JSON as `payload`."""
    updates = open_log(spark, output).read(spread=False)
    return updates.selectExpr(
        "log_offset", "record_key AS account", "record_value AS payload"
    )


def get_balances_path(state: str) -> str:
    """Return the balance table's path within the state directory of `start_bank_balance`."""
    return f"{state}/balances"


def read_current_balances(spark: SparkSession, state: str) -> DataFrame:
    """Read the current balances of a running or stopped `start_bank_balance` query."""
    return _open_balances_table(spark, state).read()


def start_balance_table(
    spark: SparkSession, source: str, table: str, state: str, pace: Pace = CATCH_UP
) -> StreamingQuery:
    """Maintain a balance table from transactions in any order, with one upsert per micro-batch."""
    transactions = decode_transactions(open_log(spark, source).stream(pace)).accepted
    balances = totals(transactions, ACCOUNT_KEY, balance_measures())
    return _start_upsert_stream(balances, BALANCES.at(spark, table), state, pace)


def read_state_store_balances(spark: SparkSession, state: str) -> DataFrame:
    """Read balances from the state store of `start_balance_table`, without reading its source."""
    buffer_schema = "txn_count bigint, balance decimal(38,0), is_empty boolean, latest_time timestamp_ltz"
    state_df = read_aggregate_state(spark, state, "account string", buffer_schema)
    return state_df.withColumn("balance", narrow(col("balance"))).drop("is_empty")


def start_hourly_totals(
    spark: SparkSession, source: str, table: str, state: str, pace: Pace = CATCH_UP
) -> StreamingQuery:
    """Maintain totals per UTC hour of event time. Late transactions update earlier hours."""
    transactions = decode_transactions(open_log(spark, source).stream(pace)).accepted
    amount = col("amount")
    hourly_totals = totals(
        transactions.withColumn("hour_start", utc_hour(col("event_time"))),
        HOURLY_TOTALS.key,
        {
            "txn_count": count(),
            "amount_sum": total(amount),
            "largest_amount": max_measure(amount),
        },
    )
    return _start_upsert_stream(
        hourly_totals, HOURLY_TOTALS.at(spark, table), state, pace
    )


def start_hot_accounts(
    spark: SparkSession,
    source: str,
    state: str,
    error: float = 0.0005,
    pace: Pace = CATCH_UP,
) -> StreamingQuery:
    """Maintain a fixed-size sketch of record counts per key, for use by `read_hot_accounts`.

    Counts are underestimated by at most `error` times the number of records with a non-null key.
    """
    summary_table, count_table = _open_summary_tables(spark, state)
    sketch = FrequentItems(math.ceil(1 / error))

    def process_batch(batch: MicroBatch) -> None:
        summary_table.replace(
            sketch.summarise(batch.rows, summary_table.read(before=batch.label)),
            batch.label,
        )
        counts = (
            batch.rows.groupBy().count().union(count_table.read(before=batch.label))
        )
        count_table.replace(counts.agg(F.sum("count").alias("count")), batch.label)

    records = open_log(spark, source).stream(pace, spread=False)
    accounts = records.select(col("record_key").alias("account")).dropna()
    return start(accounts, state, pace, process_batch)


def read_hot_accounts(
    spark: SparkSession, state: str, min_share: float = 0.001
) -> DataFrame:
    """Return the keys known to account for at least `min_share` of all keyed records.

    Any key whose true share exceeds `min_share` plus the sketch error is guaranteed to be included.
    """
    summary_table, count_table = _open_summary_tables(spark, state)
    [record_count] = count_table.read().first() or [0]
    hot_accounts = summary_table.read().filter(col("count") >= min_share * record_count)
    return hot_accounts.withColumnRenamed("count", "estimated_records")


def _start_upsert_stream(
    df: DataFrame, table: StoredTable, state: str, pace: Pace
) -> StreamingQuery:
    return start_aggregate(
        df, state, pace, lambda batch: table.upsert(batch.rows, batch.label)
    )


def _open_balances_table(spark: SparkSession, state: str) -> StoredTable:
    return BALANCES.at(spark, get_balances_path(state))


def _open_summary_tables(
    spark: SparkSession, state: str
) -> tuple[StoredTable, StoredTable]:
    return _KEY_SUMMARY.at(spark, f"{state}/summary"), _RECORD_COUNT.at(
        spark, f"{state}/records"
    )
