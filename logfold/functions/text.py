"""Tokenize text and extract delimited fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    collate,
    concat,
    greatest,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    size,
    substring_index,
    when,
)

# Word patterns, in Java regex syntax.
ASCII_WORD_PATTERN = r"\w+"
UNICODE_WORD_PATTERN = r"[\p{L}\p{M}\p{Nd}_]+"

# Zero-width match at the start of a text that is empty or has separators before its first word.
_LEADING_EMPTY_TOKEN_PATTERN = r"\A(?=\z|\W++\w)"


def lower_case(text: Column) -> Column:
    """Lowercase with the root locale, as non-ASCII `F.lower` depends on the executor's locale."""
    root_locale_lower = lower(collate(text, "UNICODE")).cast("string")
    return when(length(text) == octet_length(text), lower(text)).otherwise(
        root_locale_lower
    )


def words(text: Column, rule: str = ASCII_WORD_PATTERN) -> Column:
    """Return all matches of the regex `rule` in the lowercased text, in order."""
    return regexp_extract_all(lower_case(text), lit(rule), 0)


def tokens(text: Column) -> Column:
    """Lowercase the text and split it on runs of non-word characters.

    Returns the ASCII words, preceded by one empty token if the text is empty or has separators
    before the first word. Trailing separators and separator-only text produce no tokens.
    """
    return words(text, f"{ASCII_WORD_PATTERN}|{_LEADING_EMPTY_TOKEN_PATTERN}")


def adjacent_pairs(items: Column, first_field: str, second_field: str) -> Column:
    """Return each pair of adjacent array elements as a struct with the given field names."""
    num_pairs = greatest(size(items) - 1, lit(0))
    return arrays_zip(
        F.slice(items, 1, num_pairs).alias(first_field),
        F.slice(items, 2, num_pairs).alias(second_field),
    )


def field(text: Column, index: int, delimiter: str = ",") -> Column:
    """Return the field at zero-based `index` (empty if missing), without trimming or unquoting."""
    # Several times faster than split_part, which compiles a regular expression for every row.
    padded = concat(text, lit(delimiter * index))
    return substring_index(substring_index(padded, delimiter, index + 1), delimiter, -1)
