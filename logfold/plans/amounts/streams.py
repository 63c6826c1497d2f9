"""Streaming running totals and stateful folds over amounts that arrive in offset order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by
from pyspark.sql.streaming import StreamingQuery

from logfold.functions.binary import decode_long, encode_long
from logfold.functions.json import to_json_object
from logfold.operators.fold import Fold
from logfold.operators.positions import (
    POSITIONS_SCHEMA,
    filter_after_offsets,
    get_max_offsets,
)
from logfold.operators.records import transform_records
from logfold.plans.amounts.records import (
    ACCOUNT_ORDER,
    TOTALS,
    decode_amounts,
    overdraft_guard,
    total_measure,
)
from logfold.sources.envelope import NUMBER_LOG_SCHEMA
from logfold.sources.logs import open_log, open_output, open_quarantine
from logfold.sources.pace import CATCH_UP, Pace
from logfold.sources.tables import StoredTable, TableSpec
from logfold.streaming.ordering import start_in_offset_order
from logfold.streaming.publishing import read_published_json
from logfold.streaming.runner import MicroBatch
from logfold.streaming.screening import screened
from logfold.streaming.state import merge_fold, merge_running

_RESTORED = "restored"


def start_running_sum(
    spark: SparkSession,
    source: str,
    output: str,
    quarantine: str,
    state: str,
    pace: Pace = CATCH_UP,
) -> StreamingQuery:
    """Publish the account's running total after each amount, encoded as an 8-byte long.

    Each output record keeps the partition and offset of its input record.
    """
    output_log = open_output(spark, output, NUMBER_LOG_SCHEMA)
    quarantine_log = open_quarantine(spark, quarantine, NUMBER_LOG_SCHEMA)
    totals_table, positions_table = _open_state_tables(spark, state)
    if _RESTORED in totals_table.labels() and not positions_table.labels():
        raise RuntimeError(f"The restore into {state} was interrupted; run it again")

    def process_batch(batch: MicroBatch) -> None:
        records, label = batch.rows, batch.label
        if positions_table.labels():
            records = filter_after_offsets(records, positions_table.read())
        with screened([decode_amounts(records)], quarantine_log, label) as [amounts]:
            measure = total_measure()
            running_totals = merge_running(
                totals_table, amounts, ACCOUNT_ORDER, measure, label, batch.most_rows
            )
            value = encode_long(col("total"))
            output_log.append(
                transform_records(running_totals, key=col("account"), value=value),
                label,
            )

    return start_in_offset_order(
        open_log(spark, source, NUMBER_LOG_SCHEMA), state, pace, process_batch
    )


def read_published_totals(spark: SparkSession, output: str) -> DataFrame:
    """Read each account's latest `total` and `last_offset` from the `start_running_sum` output."""
    updates = open_log(spark, output, NUMBER_LOG_SCHEMA).read(spread=False)
    return updates.groupBy(col("record_key").alias("account")).agg(
        max_by(decode_long(col("record_value")), "log_offset").alias("total"),
        F.max("log_offset").alias("last_offset"),
    )


def run_sum_restore(spark: SparkSession, output: str, state: str) -> None:
    """Restore the state of `start_running_sum` into a new directory, using only its output log.

    When restarted on that directory, the job skips the amounts already reflected in the log and
    resumes appending to it.
    """
    totals_table, positions_table = _open_state_tables(spark, state)
    if set(totals_table.labels()) - {_RESTORED}:
        raise FileExistsError(f"A job has already saved its state in {state}")
    updates = open_log(spark, output, NUMBER_LOG_SCHEMA).read(spread=False)
    totals_table.replace(read_published_totals(spark, output), _RESTORED)
    positions_table.replace(get_max_offsets(updates), _RESTORED)


def start_overdraft_declines(
    spark: SparkSession,
    source: str,
    output: str,
    state: str,
    fold: Fold = overdraft_guard(),
    pace: Pace = CATCH_UP,
) -> StreamingQuery:
    """Publish each amount that `fold` declines as JSON, along with the balance at that point."""
    output_log = open_output(spark, output)
    spec = TableSpec(f"account string, state {fold.state_type}", key=["account"])
    balances_table = spec.at(spark, f"{state}/balances")

    def process_batch(batch: MicroBatch) -> None:
        amounts = decode_amounts(batch.rows).accepted
        folded = merge_fold(
            balances_table, amounts, ACCOUNT_ORDER, "amount", fold, batch.label
        )
        payload = to_json_object("amount", col("state").alias("balance"))
        declines = transform_records(
            folded, where=col("declined"), key=col("account"), value=payload
        )
        output_log.append(declines, batch.label)

    return start_in_offset_order(
        open_log(spark, source, NUMBER_LOG_SCHEMA), state, pace, process_batch
    )


def read_declines(spark: SparkSession, output: str) -> DataFrame:
    """Read all declines from the output log of `start_overdraft_declines`."""
    declines = read_published_json(
        spark, output, "account", "amount bigint, balance bigint"
    )
    return declines.select("log_offset", "account", "amount", "balance")


def _open_state_tables(
    spark: SparkSession, state: str
) -> tuple[StoredTable, StoredTable]:
    positions_table = TableSpec(POSITIONS_SCHEMA).at(
        spark, f"{state}/restored_positions"
    )
    return TOTALS.at(spark, f"{state}/totals"), positions_table
