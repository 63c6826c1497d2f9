"""Conversions to 64-bit integers without rounding or silent overflow."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error, substring_index, when

_MANTISSA_PATTERN = r"\A\s*[+-]?(?:\d++\.?\d*+|\.\d++)"
_DECIMAL_PATTERN = _MANTISSA_PATTERN + r"\s*\z"
_SCIENTIFIC_PATTERN = _MANTISSA_PATTERN + r"[eE][+-]?\d++\s*\z"


def truncate(number: Column) -> Column:
    """Truncate a double toward zero. Return null if it is NaN, infinite or out of bigint range."""
    return when((number >= -(2.0**63)) & (number < 2.0**63), number.cast("bigint"))


def parse_long(text: Column) -> Column:
    """Parse text as a bigint, truncating toward zero. Return null if invalid or out of range."""
    # Use a double for a cheap range check on the exponent, then a decimal to preserve precision.
    magnitude = F.abs(text.try_cast("double"))
    exact = text.try_cast("decimal(38,19)").try_cast("bigint")
    return when(
        text.rlike(_DECIMAL_PATTERN), substring_index(text, ".", 1).try_cast("bigint")
    ).when(
        text.rlike(_SCIENTIFIC_PATTERN),
        when(magnitude < 1, 0).when(magnitude < 1e19, exact),
    )


def widen(number: Column) -> Column:
    """Cast a bigint to decimal so that partial sums cannot overflow in any aggregation order."""
    return number.cast("decimal(38,0)")


def narrow(total: Column) -> Column:
    """Cast a widened sum back to bigint, failing the job on overflow."""
    in_range = total.isNull() | total.between(-(2**63), 2**63 - 1)
    return when(in_range, total.cast("bigint")).otherwise(
        raise_error("A sum exceeds 64 bits")
    )


def exact_sum(number: Column) -> Column:
    """Aggregate to the exact sum, failing only if the final result exceeds 64 bits."""
    return narrow(F.sum(widen(number)))
