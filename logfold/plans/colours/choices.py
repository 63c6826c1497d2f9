"""Parsing of `user,colour` lines. The log has one partition, so offsets give a total order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, lit

from logfold.functions.text import field, lower_case
from logfold.operators.records import with_column_evaluated_once, transform_records

# The colours that a user may choose.
COLOURS = ("green", "blue", "red")

USER_KEY = ["user_key"]
CHOICE_ORDER = ["log_offset"]


def colour_index(colour: Column) -> Column:
    """Return the zero-based index of a colour in `COLOURS`."""
    return (array_position(lit(list(COLOURS)), colour) - 1).cast("int")


def clean_lines(lines: DataFrame) -> DataFrame:
    """Parse lines with an allowed colour into records with the user as key and colour as value.

    Both are lower-cased and neither is trimmed. Extra fields are ignored.
    """
    line = col("record_value")
    colour = col("colour")
    parsed = with_column_evaluated_once(
        lines.filter(line.contains(",")), "colour", lower_case(field(line, 1))
    )
    user = lower_case(field(line, 0))
    valid_records = transform_records(
        parsed, where=colour.isin(*COLOURS), key=user, value=colour
    )
    return valid_records.drop("colour")


def as_choices(clean_records: DataFrame) -> DataFrame:
    """Convert the output of `clean_lines` to rows with `user_key` and `colour` columns."""
    return clean_records.selectExpr(
        "log_offset", "record_time", "record_key AS user_key", "record_value AS colour"
    )


def parse_valid_choices(lines: DataFrame) -> DataFrame:
    """Parse raw lines into choices. Invalid lines are dropped and never override a prior choice."""
    return as_choices(clean_lines(lines))
