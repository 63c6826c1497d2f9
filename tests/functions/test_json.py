import json

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit, transform_values

from logfold.functions.json import (
    parse_variant_map,
    first_missing_field,
    is_object,
    json_type,
    get_field_as_long,
    get_field_as_string,
    parse_json_fields,
    to_json_object,
)
from tests.support import evaluate_column_function

VALID_OBJECTS = [
    "{}",
    ' {"a" : 1}\n',
    '{"a":{"b":{}}}',
    '{"a":"}"}',
    '{"a":1,"a":2}',
    '{"":[]}',
]

# Synthetic inputs: each is either malformed JSON or a JSON value that is not an object.
INVALID_OBJECTS = [
    *(
        "",
        " ",
        "null",
        "17",
        '"text"',
        "plain",
        '[{"a":1}]',
        "{",
        '{"a":1',
        '{"a":"cut',
    ),
    *(
        "{'a':1}",
        "{a:1}",
        '{"a":NaN}',
        '{"a":01}',
        '{"a":1,}',
        '{"a":"\t"}',
        '{"a":"\\x"}',
    ),
    *(
        '{"a":1}x',
        '{"a":1}}',
        '{"a":1}]',
        '{"a":1}{"a":2}',
        '{"a":1},{"a":2}',
        '{"a":1},"b":2',
    ),
    *('\ufeff{"a":1}', '{"a":1}/**/'),
]


def test_is_object_accepts_only_a_single_well_formed_object(spark):
    assert all(evaluate_column_function(spark, is_object, VALID_OBJECTS))
    assert set(
        evaluate_column_function(spark, is_object, [*INVALID_OBJECTS, None])
    ) == {False}
    assert set(
        evaluate_column_function(
            spark, lambda text: get_field_as_string(text, "a"), INVALID_OBJECTS
        )
    ) == {None}


def test_extracts_fields_as_strings(spark):
    cases = {
        '{"a":" \\u00e9\\n"}': " é\n",
        '{"a":""}': "",
        '{"a":12}': "12",
        '{"a":12.0}': "12.0",
        '{"a":12345678.5}': "12345678.5",
        '{"b":"1 \\" 2","c":[-1],"a":1e999}': "1e999",
        '{"a":"1.0E7"}': "1.0E7",
        '{"a":false}': "false",
        '{"a": {"z": 1, "b": [1, "é"]}}': '{"z":1,"b":[1,"é"]}',
        '{"a":1,"a":2}': "2",
        '{"\\u0061":3}': "3",
        '{"a":null}': None,
        '{"A":1,"b":{"a":1}}': None,
    }
    assert evaluate_column_function(
        spark, lambda text: get_field_as_string(text, "a"), list(cases)
    ) == list(cases.values())


def test_get_field_as_long_truncates_and_defaults_to_zero(spark):
    cases = {
        "12": 12,
        "-12.9": -12,
        "1.5e3": 1500,
        "12345678901.5": 12345678901,
        "9223372036854775807": 2**63 - 1,
        "9223372036854775808": 0,
        "1e999": 0,
        "9007199254740993.5": 9007199254740993,
        "9.007199254740993e15": 9007199254740993,
        "0.99999999999999999999": 0,
        "-2.99999999999999999999": -2,
        "9223372036854775807.0": 2**63 - 1,
        "1e-999999999": 0,
        '"12.9"': 12,
        '"-.9"': 0,
        '"1,250"': 0,
        '"NaN"': 0,
        '""': 0,
        "true": 1,
        '"true"': 0,
        "false": 0,
        "null": 0,
        "[4]": 0,
    }
    texts = [f'{{"a":{value}}}' for value in cases]
    actual = evaluate_column_function(
        spark, lambda t: get_field_as_long(t, parse_json_fields(t, ["a"]), "a"), texts
    )
    assert actual == list(cases.values())


def test_null_field_is_not_reported_as_missing(spark):
    def find_missing_field(text):
        return first_missing_field(
            text, parse_json_fields(text, ["a", "b"]), ["a", "b"]
        )

    texts = [
        '{"b":1,"a":1}',
        '{"a":null,"b":null}',
        '{"a":null}',
        '{"A":1,"b":{"a":1}}',
        "{}",
    ]
    assert evaluate_column_function(spark, find_missing_field, texts) == [
        None,
        None,
        "b",
        "a",
        "a",
    ]


def test_infers_field_names_and_types(spark):
    def infer_field_types(text):
        return transform_values(
            parse_variant_map(text), lambda _, value: json_type(value)
        )

    all_types_json = (
        '{"s":"1","i":1,"f":1.5,"e":1e30,"b":true,"n":null,"a":[{}],"o":{"x":1}}'
    )
    field_types, duplicate_key_types, *invalid_results = evaluate_column_function(
        spark, infer_field_types, [all_types_json, '{"a":1,"a":2}', *INVALID_OBJECTS]
    )
    assert dict(field_types) == {
        **dict.fromkeys("ife", "number"),
        **{"s": "string", "b": "boolean", "n": "null", "a": "array", "o": "object"},
    }
    assert dict(duplicate_key_types) == {"a": "number"}
    assert invalid_results == [None] * len(INVALID_OBJECTS)


def test_serializes_compact_json_with_nulls_and_short_escapes(spark):
    def serialize(text):
        return to_json_object(text.alias("z"), lit(1).alias("a"))

    assert evaluate_column_function(
        spark, serialize, ['"/\\\né\N{GRINNING FACE}', None]
    ) == [
        '{"z":"\\"/\\\\\\né\N{GRINNING FACE}","a":1}',
        '{"z":null,"a":1}',
    ]


@given(st.lists(st.none() | st.text(), min_size=40))
def test_strings_round_trip_through_json(spark, texts):
    serialized = evaluate_column_function(
        spark, lambda text: to_json_object(text.alias("a")), texts
    )
    assert [json.loads(payload)["a"] for payload in serialized] == texts
    assert (
        evaluate_column_function(
            spark, lambda text: get_field_as_string(text, "a"), serialized
        )
        == texts
    )


def test_preserves_number_literal_from_last_matching_top_level_field(spark):
    cases = {
        '{"a":1e10,"a":10000000000.0}': "10000000000.0",
        '{"b":{"a":1e9,"c":[{},2]},"a":12345678.5,"d":{"a":1e8}}': "12345678.5",
        '{"x:{":"}\\":,", "n":null, "\\u0061" : 1e999}': "1e999",
        '{"b":15000000.0,"a":"1.5E7"}': "1.5E7",
    }
    assert evaluate_column_function(
        spark, lambda text: get_field_as_string(text, "a"), list(cases)
    ) == [*cases.values()]
