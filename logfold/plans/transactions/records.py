"""Transaction decoding and balance encoding. The account is the record key, not its `name`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, isnull, when

from logfold.functions.instants import (
    EPOCH,
    format_timestamp,
    timestamp_literal,
    parse_instant,
)
from logfold.functions.json import get_field_as_long, to_json_object
from logfold.operators.aggregates import Measures, count, max_measure, total
from logfold.operators.decoding import Decoded, json_rejection_reason, with_json
from logfold.operators.records import with_column_evaluated_once
from logfold.sources.tables import TableSpec

ACCOUNT_KEY = ["account"]

# An account's records share a partition, so offsets alone order them.
ACCOUNT_ORDER = ["log_offset"]

# Records with a null key or value cannot affect an account, so they are skipped, not quarantined.
SKIP_REASONS = ("null_key", "null_value")

BALANCES = TableSpec(
    "account string, txn_count bigint, balance bigint, latest_time timestamp_ltz",
    key=ACCOUNT_KEY,
)

_REQUIRED_FIELDS = ("amount", "time")


def decode_transactions(
    records: DataFrame, with_payer: bool = False, list_skipped: bool = False
) -> Decoded:
    """Decode records into `account`, `amount`, `event_time` and, optionally, `payer_name`.

    A valid record has a key and a JSON object with `amount` (any type) and `time` (an instant).
    """
    if not list_skipped:
        records = records.filter("record_key IS NOT NULL AND record_value IS NOT NULL")
    parsed = with_json(
        records, [*_REQUIRED_FIELDS, "name"] if with_payer else _REQUIRED_FIELDS
    )
    with_event_time = with_column_evaluated_once(
        parsed, "event_time", parse_instant(col("json.time"))
    )
    reason = coalesce(
        when(isnull("record_key"), "null_key").when(
            isnull("record_value"), "null_value"
        ),
        json_rejection_reason(_REQUIRED_FIELDS),
        when(isnull("event_time"), "bad_time"),
    )
    columns = {
        "account": col("record_key"),
        "amount": get_field_as_long(col("record_value"), col("json"), "amount"),
        "event_time": col("event_time"),
    }
    if with_payer:
        columns["payer_name"] = col("json.name")
    return Decoded.of(with_event_time, "transactions", reason, columns)


def balance_measures() -> Measures:
    """Return the count, balance and maximum event time aggregates, with time floored at the epoch."""
    return {
        "txn_count": count(),
        "balance": total(col("amount")),
        "latest_time": max_measure(greatest("event_time", timestamp_literal(EPOCH))),
    }


def encode_balance_json() -> Column:
    """Serialize the balance columns as the published JSON payload."""
    formatted_time = format_timestamp(col("latest_time"))
    return to_json_object(
        col("txn_count").alias("count"), "balance", formatted_time.alias("time")
    )
