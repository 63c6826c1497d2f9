"""Repair quarantined transactions and merge them into the existing balances."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    isnotnull,
    json_object_keys,
    lit,
    when,
)

from logfold.functions.instants import parse_instant
from logfold.functions.json import (
    get_field_as_long,
    get_field_as_string,
    parse_json_fields,
    to_json_object,
)
from logfold.operators.records import (
    drop_copies,
    with_column_evaluated_once,
    transform_records,
)
from logfold.plans.transactions.records import (
    BALANCES,
    balance_measures,
    decode_transactions,
)
from logfold.sources.envelope import (
    POSITION_COLUMNS,
    TEXT_LOG_SCHEMA,
    build_quarantine_schema,
)
from logfold.sources.file_log import FileLog
from logfold.sources.logs import open_log
from logfold.sources.tables import StoredTable, open_quarantine_table
from logfold.sources.workspace import held, materialize, scratch_scope
from logfold.streaming.state import EMPTY_EXTENT, get_extent_label, merge_totals


def repaired(
    records: DataFrame, amount_member: str, time_member: str, zone: str
) -> DataFrame:
    """Return the repairable records, with each payload rewritten as `name`, `amount` and `time`.

    `amount_member` and `time_member` are fallback fields for a missing `amount` and `time`.
    `zone` is appended to timestamps that have no time zone.
    """
    value = col("record_value")

    def get_first_present_field(
        extract: Callable[[str], Column], *fields: str
    ) -> Column:
        json_keys = json_object_keys(value)
        candidates = (
            when(array_contains(json_keys, field), array(extract(field)))
            for field in fields
        )
        return coalesce(*candidates)[0]

    # Parse fields separately, since Spark cannot distinguish `amount` from `Amount` in one struct.
    def extract_amount(field: str) -> Column:
        return get_field_as_long(value, parse_json_fields(value, [field]), field)

    extracted = records.withColumns(
        {
            "name": get_field_as_string(value, "name"),
            "amount": get_first_present_field(extract_amount, "amount", amount_member),
            "time": get_first_present_field(
                lambda field: get_field_as_string(value, field), "time", time_member
            ),
        }
    )
    time_candidates = (col("time"), concat("time", lit(zone)))
    valid_time = coalesce(
        *(when(isnotnull(parse_instant(text)), text) for text in time_candidates)
    )
    repairable = with_column_evaluated_once(extracted, "time", valid_time).dropna(
        subset=["record_key", "amount", "time"]
    )
    payload = to_json_object("name", "amount", "time")
    return transform_records(repairable, value=payload).select(*records.columns)


def run_transaction_repair(
    spark: SparkSession,
    quarantine: str,
    balances: str,
    output: str,
    unrepairable: str,
    amount_member: str = "Amount",
    time_member: str = "timestamp",
    zone: str = "Z",
) -> None:
    """Repair a stopped balance job's quarantined records and merge them into its balance table.

    Repaired records are appended to the file log `output` with their original offsets. The rest
    are written unchanged to the table `unrepairable`. Records already in the log are skipped and
    each append is applied to the balances exactly once, so the job is safe to interrupt or rerun,
    even with different repair rules.
    """
    quarantined = open_log(
        spark, quarantine, build_quarantine_schema(TEXT_LOG_SCHEMA)
    ).read()
    output_log = FileLog(spark, output, TEXT_LOG_SCHEMA).create()

    def exclude_repaired(records: DataFrame) -> DataFrame:
        return records.join(
            output_log.read(spread=False), list(POSITION_COLUMNS), "left_anti"
        )

    with held(drop_copies(quarantined)) as rejected:
        with scratch_scope():
            newly_repaired = materialize(
                repaired(exclude_repaired(rejected), amount_member, time_member, zone)
            )
            if (extent := get_extent_label(newly_repaired)) != EMPTY_EXTENT:
                output_log.append(
                    newly_repaired, f"repair-{len(output_log.labels())}-{extent}"
                )
        _apply_pending_appends(output_log, BALANCES.at(spark, balances))
        label = f"{get_extent_label(rejected)}-less-{len(output_log.labels())}"
        open_quarantine_table(spark, unrepairable).replace(
            exclude_repaired(rejected), label
        )


def _apply_pending_appends(log: FileLog, balances: StoredTable) -> None:
    for label in sorted(set(log.labels()) - set(balances.labels())):
        with held(decode_transactions(log.appended(label)).accepted) as transactions:
            merge_totals(balances, transactions, balance_measures(), label)
