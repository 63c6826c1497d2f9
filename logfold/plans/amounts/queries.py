"""Queries that run the amount jobs on a dataset's `account_amounts` log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from logfold.plans.amounts import bands, batch, streams
from logfold.plans.amounts.records import decode_amounts, overdraft_guard, read_totals
from logfold.plans.dataset import get_middle_offset, read_log, table_path
from logfold.sources.envelope import NUMBER_LOG_SCHEMA
from logfold.sources.logs import open_output
from logfold.sources.workspace import allocate_locations

_LOG_NAME = "account_amounts"


def running_sum_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming sum and return every published running total."""
    output, quarantine, state = allocate_locations(
        spark, "totals", "quarantine", "state"
    )
    source = table_path(data_dir, _LOG_NAME)
    streams.start_running_sum(
        spark, source, output, quarantine, state
    ).awaitTermination()
    return read_totals(spark, output)


def sum_restore_from_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum half the log, simulate state loss, restore from the changelog, and sum the rest."""
    first_half, output, quarantine, lost_state, restored_state = allocate_locations(
        spark, "first_half", "totals", "quarantine", "lost_state", "restored_state"
    )
    records = read_log(spark, data_dir, _LOG_NAME, NUMBER_LOG_SCHEMA)
    first_half_df = records.filter(
        col("log_offset") < get_middle_offset(spark, data_dir, _LOG_NAME)
    )
    open_output(spark, first_half, NUMBER_LOG_SCHEMA).append(
        first_half_df, "before-stop"
    )
    streams.start_running_sum(
        spark, first_half, output, quarantine, lost_state
    ).awaitTermination()

    streams.run_sum_restore(spark, output, restored_state)
    source = table_path(data_dir, _LOG_NAME)
    streams.start_running_sum(
        spark, source, output, quarantine, restored_state
    ).awaitTermination()
    return streams.read_published_totals(spark, output)


def stream_overdraft_declines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the amounts through the overdraft guard and return the declined withdrawals."""
    output, state = allocate_locations(spark, "declines", "state")
    source = table_path(data_dir, _LOG_NAME)
    streams.start_overdraft_declines(spark, source, output, state).awaitTermination()
    return streams.read_declines(spark, output)


def stream_balance_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the balance band stream and return the latest published count and sum per band."""
    output, state = allocate_locations(spark, "bands", "state")
    bands.start_balance_bands(
        spark, table_path(data_dir, _LOG_NAME), output, state
    ).awaitTermination()
    return bands.published_bands(spark, output)


def amount_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the amounts into a compacted log of one total per account."""
    target, quarantine = allocate_locations(spark, "totals", "quarantine")
    batch.run_amount_totals(spark, table_path(data_dir, _LOG_NAME), target, quarantine)
    return read_totals(spark, target).drop("log_offset")


def overdraft_guard_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's balance, declining withdrawals that would overdraw it."""
    amounts = decode_amounts(
        read_log(spark, data_dir, _LOG_NAME, NUMBER_LOG_SCHEMA)
    ).accepted
    return batch.summarize_fold_outcomes(amounts, overdraft_guard())
