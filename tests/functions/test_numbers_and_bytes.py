import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from logfold.functions.binary import (
    decode_long,
    decode_text,
    encode_long,
    encode_text,
    to_hex,
)
from logfold.functions.numbers import exact_sum, truncate
from tests.support import evaluate_column_function, make_dataframe, long_bytes

MAX_LONG = 2**63 - 1
MIN_LONG = -(2**63)


@given(st.lists(st.integers(MIN_LONG, MAX_LONG), min_size=40))
@example([MIN_LONG, -1, 0, MAX_LONG])
def test_long_encoding_is_signed_big_endian(spark, numbers):
    encoded = evaluate_column_function(spark, encode_long, numbers, "bigint")
    assert encoded == [long_bytes(number) for number in numbers]
    assert evaluate_column_function(spark, decode_long, encoded, "binary") == numbers


def test_decode_long_returns_null_unless_input_is_eight_bytes(spark):
    values = [b"", b"\0" * 4, b"\xff" * 9, None]
    assert set(evaluate_column_function(spark, decode_long, values, "binary")) == {None}


def test_decode_text_returns_null_for_invalid_utf8(spark):
    # Synthetic invalid inputs: a truncated sequence, an overlong encoding and a lone surrogate.
    values = ["é".encode(), b"", b"\xc3", b"\xc0\x80", b"\xed\xa0\x80"]
    assert evaluate_column_function(spark, decode_text, values, "binary") == [
        "é",
        "",
        None,
        None,
        None,
    ]


def test_encodes_text_as_hex(spark):
    assert evaluate_column_function(
        spark, lambda t: to_hex(encode_text(t)), ["é", "", None]
    ) == ["c3a9", "", None]


def test_truncation_neither_rounds_nor_saturates(spark):
    numbers = [12.9, -12.9, float(MIN_LONG), 2.0**63, float("inf"), float("nan"), None]
    assert evaluate_column_function(spark, truncate, numbers, "double") == [
        12,
        -12,
        MIN_LONG,
        None,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize("ansi", [True, False])
def test_exact_sum_raises_only_if_final_result_overflows(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)

    def compute_sum(*numbers):
        df = make_dataframe(
            spark, [(number,) for number in numbers], "n bigint"
        ).coalesce(1)
        return df.agg(exact_sum(col("n"))).first()[0]

    assert compute_sum(MAX_LONG, MAX_LONG, MIN_LONG) == MAX_LONG - 1
    with pytest.raises(PySparkException, match="exceeds 64 bits"):
        compute_sum(MAX_LONG, 1)
