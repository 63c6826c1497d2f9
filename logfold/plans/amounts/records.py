"""Decoders for binary amounts and totals, and the overdraft protection rule."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from logfold.functions.binary import LONG_BYTES, decode_long, to_hex
from logfold.operators.aggregates import Measures, total
from logfold.operators.decoding import Decoded
from logfold.operators.fold import Fold
from logfold.sources.envelope import NUMBER_LOG_SCHEMA
from logfold.sources.logs import open_log
from logfold.sources.tables import TableSpec

# An account's records share a partition, so ordering by offset is sufficient.
ACCOUNT_ORDER = ["log_offset"]

TOTALS = TableSpec("account string, total bigint", key=["account"])


def decode_amounts(records: DataFrame) -> Decoded:
    """Decode records into `account` and `amount`. Null keys and null values are skipped."""
    value = col("record_value")
    return Decoded.of(
        records.filter("record_key IS NOT NULL AND record_value IS NOT NULL"),
        "amounts",
        when(length(value) != LONG_BYTES, "wrong_length"),
        {"account": col("record_key"), "amount": decode_long(value)},
    )


def total_measure() -> Measures:
    """Return the measure that sums an account's amounts."""
    return {"total": total(col("amount"))}


def read_totals(spark: SparkSession, location: str) -> DataFrame:
    """Read every record in a log of totals, with its value both decoded and as a hex string."""
    value = col("record_value")
    records = open_log(spark, location, NUMBER_LOG_SCHEMA).read(spread=False)
    return records.select(
        "log_offset",
        col("record_key").alias("account"),
        decode_long(value).alias("total"),
        to_hex(value).alias("total_hex"),
    )


def overdraft_guard(opening_balance: int = 0, floor: int = 0) -> Fold:
    """Build a fold that adds each amount to the balance unless the result is below `floor`."""

    def apply_amount(balance: int, amount: int) -> int | None:
        return balance + amount if balance + amount >= floor else None

    def get_delta_bounds(balance: int, amount: int) -> tuple[float, float]:
        shortfall = floor - balance - amount
        return (-math.inf, shortfall - 1) if shortfall > 0 else (shortfall, math.inf)

    return Fold(opening_balance, apply_amount, leeway=get_delta_bounds)
