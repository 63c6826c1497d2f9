"""Queries that run the transaction jobs on a dataset's `bank_transactions` log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from logfold.functions.instants import timestamp_literal
from logfold.operators.aggregates import count, total, totals
from logfold.plans.dataset import SNAPSHOT_TIME, TRAINING_END, read_log, table_path
from logfold.plans.transactions import batch, models, streams
from logfold.plans.transactions.records import (
    ACCOUNT_KEY,
    BALANCES,
    decode_transactions,
)
from logfold.plans.transactions.repair import run_transaction_repair
from logfold.plans.upkeep.compaction import run_compaction
from logfold.sources.logs import open_log, open_output
from logfold.sources.workspace import allocate_locations

_LOG = "bank_transactions"


def bank_balance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the balance stream and return every published balance update."""
    output, quarantine, state = allocate_locations(
        spark, "updates", "quarantine", "state"
    )
    source = table_path(data_dir, _LOG)
    streams.start_bank_balance(
        spark, source, output, quarantine, state
    ).awaitTermination()
    return streams.read_balance_updates(spark, output)


def compacted_balance_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the balance updates to the latest per account, which is all a new consumer needs."""
    output, target, *other_paths = allocate_locations(
        spark, "updates", "compacted", "quarantine", "state"
    )
    source = table_path(data_dir, _LOG)
    streams.start_bank_balance(spark, source, output, *other_paths).awaitTermination()
    run_compaction(spark, output, target)
    return streams.read_balance_updates(spark, target)


def transaction_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the balance and repair jobs, and return each account's balance and repair totals."""
    updates, quarantine, state, output, unrepairable = allocate_locations(
        spark, "updates", "quarantine", "state", "repaired", "unrepairable"
    )
    source = table_path(data_dir, _LOG)
    balances_path = streams.get_balances_path(state)
    streams.start_bank_balance(
        spark, source, updates, quarantine, state
    ).awaitTermination()
    run_transaction_repair(spark, quarantine, balances_path, output, unrepairable)

    measures = {"repaired_count": count(), "repaired_amount": total(col("amount"))}
    repaired = decode_transactions(open_log(spark, output).read()).accepted
    repair_totals = totals(repaired, ACCOUNT_KEY, measures)
    return (
        BALANCES.at(spark, balances_path)
        .read()
        .join(repair_totals, ACCOUNT_KEY, "left")
        .fillna(0, [*measures])
    )


def stream_balance_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the transactions into a stored table of balances."""
    table, state = allocate_locations(spark, "balances", "state")
    streams.start_balance_table(
        spark, table_path(data_dir, _LOG), table, state
    ).awaitTermination()
    return BALANCES.at(spark, table).read()


def balance_state_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the balance stream up to the snapshot time and read the balances from its state store."""
    source, table, state = allocate_locations(
        spark, "transactions", "balances", "state"
    )
    records = read_log(spark, data_dir, _LOG)
    before_snapshot = records.filter(
        col("record_time") < timestamp_literal(SNAPSHOT_TIME)
    )
    open_output(spark, source).append(before_snapshot, "before-pause")
    streams.start_balance_table(spark, source, table, state).awaitTermination()
    return streams.read_state_store_balances(spark, state)


def stream_hourly_transaction_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the transactions into a stored table of hourly totals."""
    table, state = allocate_locations(spark, "hours", "state")
    streams.start_hourly_totals(
        spark, table_path(data_dir, _LOG), table, state
    ).awaitTermination()
    return streams.HOURLY_TOTALS.at(spark, table).read()


def approx_hot_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the stream's hot keys using a fixed-size frequent-items sketch."""
    [state] = allocate_locations(spark, "state")
    streams.start_hot_accounts(
        spark, table_path(data_dir, _LOG), state
    ).awaitTermination()
    return streams.read_hot_accounts(spark, state)


def transaction_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the transactions into a typed table partitioned by day."""
    table, quarantine = allocate_locations(spark, "transactions", "quarantine")
    batch.run_transaction_ingest(spark, table_path(data_dir, _LOG), table, quarantine)
    return batch.TYPED_TRANSACTIONS.at(spark, table).read().drop("event_day")


def transaction_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every record excluded from the balances, with the reason."""
    [quarantine] = allocate_locations(spark, "quarantine")
    batch.run_transaction_validation(spark, table_path(data_dir, _LOG), quarantine)
    excluded = batch.EXCLUDED_RECORDS.at(spark, quarantine).read()
    return excluded.select(
        "log_offset", "record_key", "record_value", "reason", "outcome"
    )


def balance_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the stored balance table in one batch run."""
    table, quarantine = allocate_locations(spark, "balances", "quarantine")
    batch.run_balance_backfill(spark, table_path(data_dir, _LOG), table, quarantine)
    return BALANCES.at(spark, table).read()


def balance_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running balance after each transaction in batch mode."""
    return batch.compute_running_balances(_read_transactions(spark, data_dir))


def late_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions that arrived out of event-time order within their account."""
    return batch.find_late_arrivals(_read_transactions(spark, data_dir))


def daily_account_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's daily credits, debits, and opening and closing balances."""
    return batch.build_daily_statements(_read_transactions(spark, data_dir))


def approx_lateness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of the delay between event time and record time."""
    return batch.estimate_delay_quantiles(_read_transactions(spark, data_dir))


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the accounts into four segments."""
    return models.segment_accounts(_read_transactions(spark, data_dir))


def unusual_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions after the training period whose amount is an outlier for the account."""
    return models.detect_amount_outliers(
        _read_transactions(spark, data_dir), TRAINING_END
    )


def _read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_transactions(read_log(spark, data_dir, _LOG)).accepted
