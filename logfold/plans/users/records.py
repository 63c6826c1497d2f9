"""Parsers for user updates and purchases. Both are keyed by `user_key`."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from logfold.functions.json import get_field_as_long
from logfold.operators.decoding import (
    Decoded,
    decode_changelog,
    json_rejection_reason,
    with_json,
)
from logfold.operators.records import drop_copies
from logfold.sources.envelope import POSITION_COLUMNS, METADATA_COLUMNS

USER_KEY = ["user_key"]

# Maps each user profile column to its JSON field.
PROFILE_FIELDS = {"user_name": "name", "city": "city", "tier": "tier"}


def decode_users(records: DataFrame) -> Decoded:
    """Decode user updates into `user_key`, `user_name`, `city` and `tier` columns."""
    return decode_changelog(records, "users", "user_key", PROFILE_FIELDS)


def extract_purchase_fields(records: DataFrame, *fields: str) -> DataFrame:
    """Return deduplicated purchases with `user_key` and the given JSON fields.

    Records with a null value are dropped. The fields are null if the value is not a JSON object.
    """
    parsed = with_json(records.filter(isnotnull("record_value")), fields)
    field_columns = (col("json")[name].alias(name) for name in fields)
    return drop_copies(
        parsed.select(
            *POSITION_COLUMNS, col("record_key").alias("user_key"), *field_columns
        )
    )


def extract_purchase_amounts(records: DataFrame) -> DataFrame:
    """Extract `user_key` and `amount` from purchases that have both, dropping duplicates."""
    parsed = with_json(records.filter(isnotnull("record_key")), ["amount"])
    amount = get_field_as_long(col("record_value"), col("json"), "amount")
    valid = parsed.filter(json_rejection_reason(["amount"]).isNull())
    return drop_copies(
        valid.select(
            *METADATA_COLUMNS,
            col("record_key").alias("user_key"),
            amount.alias("amount")
        )
    )
