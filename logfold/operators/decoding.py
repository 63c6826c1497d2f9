"""Decode raw records into typed rows and quarantine invalid records."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, isnotnull, isnull, lit, when

from logfold.functions.json import (
    first_missing_field,
    is_object,
    parse_json_fields,
    to_json_object,
    restore_number_literals,
)
from logfold.operators.records import with_column_evaluated_once
from logfold.sources.envelope import METADATA_COLUMNS
from logfold.sources.workspace import held


@dataclass(frozen=True)
class Decoded:
    """The result of decoding a log: each record is either a typed row or rejected with a reason."""

    rows: DataFrame

    @classmethod
    def of(
        cls,
        records: DataFrame,
        log_name: str,
        reason: Column,
        columns: Mapping[str, Column],
    ) -> "Decoded":
        """Project records to `columns`, marking those with a non-null `reason` as rejected."""
        is_rejected = col("_reason").isNotNull()
        rows = records.withColumn("_reason", reason).select(
            *METADATA_COLUMNS,
            *(column.alias(name) for name, column in columns.items()),
            when(is_rejected, col("record_key")).alias("_rejected_key"),
            when(is_rejected, col("record_value")).alias("_rejected_value"),
            when(is_rejected, log_name).alias("_rejected_from"),
            "_reason",
        )
        return cls(rows)

    @property
    def accepted(self) -> DataFrame:
        """The successfully decoded rows, with each record's log position and timestamp."""
        valid_rows = self.rows.filter(isnull("_reason"))
        return valid_rows.drop(
            "_rejected_key", "_rejected_value", "_rejected_from", "_reason"
        )

    @property
    def rejected(self) -> DataFrame:
        """The rejected records in raw form, with `log_name` and `reason`."""
        return self.rows.filter(isnotnull("_reason")).select(
            *METADATA_COLUMNS,
            col("_rejected_key").alias("record_key"),
            col("_rejected_value").alias("record_value"),
            col("_rejected_from").alias("log_name"),
            col("_reason").alias("reason"),
        )

    def without(self, reasons: Sequence[str]) -> "Decoded":
        """Drop the records rejected for any of `reasons`."""
        return Decoded(
            self.rows.filter(isnull("_reason") | ~col("_reason").isin(*reasons))
        )

    @contextmanager
    def held(self) -> Iterator["Decoded"]:
        """Decode once and reuse the result within the `with` block."""
        with held(self.rows) as rows:
            yield Decoded(rows)


def with_json(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add a `json` struct of the value's `fields` as strings, or null if it is not an object."""
    value = col("record_value")
    parsed = col("_parsed")
    parsed_records = records.withColumn("_parsed", parse_json_fields(value, fields))
    json = when(
        is_object(value, parsed), restore_number_literals(value, parsed, fields)
    )
    return with_column_evaluated_once(parsed_records, "json", json).drop("_parsed")


def json_rejection_reason(required_fields: Sequence[str]) -> Column:
    """Return `not_object` or `missing_<field>` for an invalid `with_json` row, otherwise null."""
    missing_field = first_missing_field(
        col("record_value"), col("json"), required_fields
    )
    return when(isnull("json"), "not_object").otherwise(
        concat(lit("missing_"), missing_field)
    )


def decode_objects(
    records: DataFrame,
    log_name: str,
    field_mapping: Mapping[str, str],
    key: str | None = None,
) -> Decoded:
    """Decode JSON objects, requiring every field in `field_mapping` (column name to JSON field).

    Records with null values are skipped. If `key` is set, the record key is kept in that column.
    """
    required_fields = list(field_mapping.values())
    parsed_records = with_json(
        records.filter(isnotnull("record_value")), required_fields
    )
    columns = {key: col("record_key")} if key else {}
    columns |= {name: col("json")[field] for name, field in field_mapping.items()}
    return Decoded.of(
        parsed_records, log_name, json_rejection_reason(required_fields), columns
    )


def decode_changelog(
    records: DataFrame,
    log_name: str,
    key: str,
    field_mapping: Mapping[str, str],
    value: str | None = None,
) -> Decoded:
    """Decode a table's changelog, treating null values as tombstones that set `is_delete`.

    Null keys are skipped and non-object values are rejected. `field_mapping` maps column names to
    JSON fields, all optional. If `value` is set, the raw value is kept in that column.
    """
    parsed_records = with_json(
        records.filter(isnotnull("record_key")), list(field_mapping.values())
    )
    reason = when(isnotnull("record_value") & isnull("json"), "not_object")
    columns = {key: col("record_key"), "is_delete": isnull("record_value")}
    columns |= {value: col("record_value")} if value else {}
    columns |= {name: col("json")[field] for name, field in field_mapping.items()}
    return Decoded.of(parsed_records, log_name, reason, columns)


def project_json_fields(
    records: DataFrame, log_name: str, key_field: str, value_fields: Sequence[str]
) -> Decoded:
    """Re-key JSON records by `key_field` and project values to `value_fields`, all as strings."""
    required_fields = list(dict.fromkeys([key_field, *value_fields]))
    parsed_records = with_json(
        records.filter(isnotnull("record_value")), required_fields
    )
    payload = to_json_object(
        *(col("json")[field].alias(field) for field in value_fields)
    )
    columns = {"record_key": col("json")[key_field], "record_value": payload}
    return Decoded.of(
        parsed_records, log_name, json_rejection_reason(required_fields), columns
    )
