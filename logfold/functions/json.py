"""Parse top-level fields of strict JSON objects, and serialize columns as JSON objects.

Fields are read as strings: a JSON string yields its content, a null or missing field yields null,
and any other value yields compact JSON. Keys are case-sensitive, and the last duplicate key wins.
A fractional number is read as the shortest decimal representation of its double, or as the original
literal if that would need an exponent. Amounts are always truncated from the original digits.

A typical record is parsed once. A second parse is needed only for ambiguous cases: missing vs.
null, `true` vs. `"true"`, possible trailing content, and numbers that may have lost precision.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    array_size,
    call_function,
    coalesce,
    concat,
    create_map,
    from_json,
    get,
    json_array_length,
    json_object_keys,
    lit,
    octet_length,
    regexp_replace,
    reverse,
    schema_of_variant,
    struct,
    substring,
    substring_index,
    to_json,
    translate,
    try_element_at,
    try_parse_json,
    when,
)
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from logfold.functions.numbers import parse_long

_CORRUPT_RECORD_COLUMN = "_logfold_malformed"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

# Captures everything before the next number outside a string, then the number itself.
_NEXT_NUMBER_PATTERN = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)([\d-][\d.eE+-]*+)'

# Matches the parser's output for very large or very small doubles.
_REWRITTEN_NUMBER_PATTERN = r'\A(?:-?\d\.\d++E-?\d++|"-?Infinity")\z'

# Maps Spark type name prefixes to JSON types. All other Spark types are JSON numbers.
_JSON_TYPES = {
    "STR": "string",
    "BOO": "boolean",
    "VOI": "null",
    "ARR": "array",
    "OBJ": "object",
}


def parse_json_fields(text: Column, field_names: Sequence[str]) -> Column:
    """Parse the given fields into a struct. The result is valid only where `is_object` is true."""
    fields = [
        StructField(name, StringType())
        for name in dict.fromkeys([*field_names, _CORRUPT_RECORD_COLUMN])
    ]
    return from_json(text, StructType(fields), _STRICT_JSON_OPTIONS)


def is_object(text: Column, parsed: Column | None = None) -> Column:
    """Check that the text is exactly one strict JSON object. Pass `parsed` to avoid reparsing."""
    parsed = parse_json_fields(text, []) if parsed is None else parsed
    starts_with_object = parsed.isNotNull() & parsed[_CORRUPT_RECORD_COLUMN].isNull()
    return when(starts_with_object, _has_no_trailing_content(text)).otherwise(False)


def _has_no_trailing_content(text: Column) -> Column:
    # Spark's parsers stop at the object's closing brace. If the first `}` is the last character,
    # there is no trailing content. Otherwise, require the text to parse as both a single array
    # element and an object value, which is impossible with trailing content.
    first_brace_end = octet_length(substring_index(text, "}", 1)) + 1
    wrapped_array_length = json_array_length(concat(lit("["), text, lit("]")))
    wrapped_object_keys = json_object_keys(concat(lit('{"":'), text, lit("}")))
    return when(first_brace_end == octet_length(text), True).otherwise(
        wrapped_array_length.eqNullSafe(1) & wrapped_object_keys.isNotNull()
    )


def restore_number_literals(
    text: Column, parsed: Column, field_names: Sequence[str]
) -> Column:
    """Restore the original literals of numbers that the parser rewrote in scientific notation."""

    def restore_field(name: str) -> Column:
        restored = when(
            parsed[name].rlike(_REWRITTEN_NUMBER_PATTERN),
            _extract_number_literal(text, name),
        )
        return restored.otherwise(parsed[name]).alias(name)

    return (
        struct(*map(restore_field, dict.fromkeys(field_names)))
        if field_names
        else parsed
    )


def _extract_number_literal(text: Column, name: str) -> Column:
    """Extract a numeric field's original literal, quoting all numbers first to avoid rounding."""
    # A JSON path lookup by name returns the first duplicate key. Rewrite the object as an array of
    # alternating keys and values so that the last one can be selected by index.
    array_json = translate(
        regexp_replace(text, _NEXT_NUMBER_PATTERN, '$1"$2"'), "{:}", "[,]"
    )
    keys = json_object_keys(text)
    value_index = 2 * (array_size(keys) - array_position(reverse(keys), name)) + 1
    path = concat(lit("$["), value_index.cast("string"), lit("]"))
    return call_function("get_json_object", array_json, path)


def get_field_as_string(text: Column, name: str) -> Column:
    """Return a field as a string, or null if the text is not a JSON object."""
    parsed = parse_json_fields(text, [name])
    return when(
        is_object(text, parsed), restore_number_literals(text, parsed, [name])[name]
    )


def get_field_as_long(text: Column, parsed: Column, name: str) -> Column:
    """Return a field as a 64-bit integer.

    Numbers and numeric strings are truncated toward zero, and `true` becomes 1. Everything else,
    including numbers that overflow 64 bits, becomes 0.
    """
    bool_value = from_json(
        text, StructType([StructField(name, BooleanType())]), _STRICT_JSON_OPTIONS
    )[name]
    one_if_true = when(parsed[name] == "true", bool_value.cast("bigint"))
    # Rounding to a double only changes the integer part if the result is integral or exceeds 2^53.
    may_be_rounded = parsed[name].endswith(".0") | parsed[name].contains("E")
    exact = when(may_be_rounded, parse_long(_extract_number_literal(text, name)))
    return coalesce(exact.otherwise(parse_long(parsed[name])), one_if_true, lit(0))


def first_missing_field(
    text: Column, parsed: Column, required: Sequence[str]
) -> Column:
    """Return the first missing required field name, if any. An explicit null counts as present."""
    any_null = array_contains(
        array(*(parsed[name].isNull() for name in required)), True
    )
    missing = array_except(lit(list(required)), json_object_keys(text))
    return when(any_null, get(missing, 0))


def parse_variant_map(text: Column) -> Column:
    """Parse a JSON object into a map of field name to variant. Return null for any other input."""
    map_type = "map<string,variant>"
    # The variant parser is faster but rejects duplicate keys, so fall back to from_json.
    variant_map = coalesce(
        try_parse_json(text).try_cast(map_type),
        when(is_object(text), from_json(text, map_type, _STRICT_JSON_OPTIONS)),
    )
    return when(_has_no_trailing_content(text), variant_map)


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: string, number, boolean, null, array or object."""
    type_lookup = create_map(
        *(lit(item) for entry in _JSON_TYPES.items() for item in entry)
    )
    type_prefix = substring(coalesce(schema_of_variant(value), lit("VOID")), 1, 3)
    return coalesce(try_element_at(type_lookup, type_prefix), lit("number"))


def to_json_object(*cols: Column | str) -> Column:
    """Serialize columns as a compact JSON object, preserving names, order and null fields."""
    return to_json(struct(*cols), {"ignoreNullFields": "false"})
