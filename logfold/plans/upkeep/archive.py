"""Decode a multi-topic archive with binary keys and values."""

from collections.abc import Mapping
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    create_map,
    isnotnull,
    isnull,
    lit,
    try_element_at,
    when,
)

from logfold.functions.binary import decode_long, decode_text
from logfold.functions.json import is_object, parse_json_fields
from logfold.operators.records import drop_copies
from logfold.sources.envelope import (
    BINARY_LOG_SCHEMA,
    METADATA_COLUMNS,
    METADATA_SCHEMA,
)
from logfold.sources.logs import open_log
from logfold.sources.tables import TableSpec
from logfold.sources.workspace import held


class ValueFormat(StrEnum):
    """Encoding of a topic's values: UTF-8 text, an 8-byte integer or a UTF-8 JSON object."""

    TEXT = "text"
    NUMBER = "number"
    JSON = "json"


TOPIC_FORMATS = {
    "notes": ValueFormat.TEXT,
    "amounts": ValueFormat.NUMBER,
    "transactions": ValueFormat.JSON,
}

ARCHIVE_SCHEMA = f"topic string, {BINARY_LOG_SCHEMA}"

_STATUS_SCHEMA = f"topic string, {METADATA_SCHEMA}, status string, key_text string"
DECODED = TableSpec(
    f"{_STATUS_SCHEMA}, value_text string, value_long bigint", partition_by=["topic"]
)
UNDECODABLE = TableSpec(f"{_STATUS_SCHEMA}, record_key binary, record_value binary")

_IS_VALID = "status IN ('ok', 'null_value')"


def decode_archive(records: DataFrame, formats: Mapping[str, ValueFormat]) -> DataFrame:
    """Deduplicate and decode records, adding a `status`. Invalid records keep their raw bytes."""
    format_map = create_map(
        *(lit(str(item)) for entry in formats.items() for item in entry)
    )
    value_format = col("kind")
    value = col("record_value")
    text = col("text")
    decoded = (
        drop_copies(records)
        .withColumn("kind", try_element_at(format_map, col("topic")))
        .withColumns(
            {
                "key_text": decode_text(col("record_key")),
                "text": when(
                    value_format != ValueFormat.NUMBER.value, decode_text(value)
                ),
                "number": when(
                    value_format == ValueFormat.NUMBER.value, decode_long(value)
                ),
            }
        )
        .withColumn(
            "parsed",
            when(value_format == ValueFormat.JSON.value, parse_json_fields(text, [])),
        )
    )
    matches_format = when(
        value_format == ValueFormat.JSON.value, is_object(text, col("parsed"))
    ).otherwise(isnotnull("text") | isnotnull("number"))
    status = (
        when(value_format.isNull(), "unknown_topic")
        .when(isnotnull("record_key") & isnull("key_text"), "bad_key")
        .when(value.isNull(), "null_value")
        .when(matches_format, "ok")
        .otherwise("bad_value")
    )
    return decoded.withColumn("status", status).selectExpr(
        "topic",
        *METADATA_COLUMNS,
        "status",
        "key_text",
        "IF(status = 'ok', text, NULL) AS value_text",
        "IF(status = 'ok', number, NULL) AS value_long",
        f"IF({_IS_VALID}, NULL, record_key) AS record_key",
        f"IF({_IS_VALID}, NULL, record_value) AS record_value",
    )


def run_archive_decoding(
    spark: SparkSession,
    source: str,
    tables: str,
    quarantine: str,
    formats: Mapping[str, ValueFormat] = TOPIC_FORMATS,
) -> None:
    """Decode an archive into per-topic tables in one commit, and quarantine invalid records."""
    with held(
        decode_archive(open_log(spark, source, ARCHIVE_SCHEMA).read(), formats)
    ) as decoded:
        UNDECODABLE.at(spark, quarantine).replace(decoded.filter(f"NOT {_IS_VALID}"))
        DECODED.at(spark, tables).replace(decoded.filter(_IS_VALID))
