"""Serialization of record keys and values as UTF-8 text or 8-byte signed big-endian integers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    conv,
    length,
    lower,
    lpad,
    try_validate_utf8,
    unhex,
    when,
)

LONG_BYTES = 8


def encode_long(number: Column) -> Column:
    """Encode a signed integer as 8 big-endian bytes."""
    return unhex(lpad(F.hex(number.cast("bigint")), 2 * LONG_BYTES, "0"))


def decode_long(data: Column) -> Column:
    """Decode 8 big-endian bytes as a signed integer. Return null for any other length."""
    return when(length(data) == LONG_BYTES, conv(F.hex(data), 16, -10).cast("bigint"))


def encode_text(text: Column) -> Column:
    """Encode text as UTF-8 bytes."""
    return text.cast("binary")


def decode_text(data: Column) -> Column:
    """Decode UTF-8 bytes. Return null for invalid input instead of repairing it."""
    return try_validate_utf8(data.cast("string"))


def to_hex(data: Column) -> Column:
    """Format bytes as a lowercase hex string."""
    return lower(F.hex(data))
