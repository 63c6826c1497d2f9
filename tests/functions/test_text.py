import re

from hypothesis import given
from hypothesis import strategies as st

from logfold.functions.text import (
    UNICODE_WORD_PATTERN,
    adjacent_pairs,
    field,
    lower_case,
    tokens,
    words,
)
from tests.support import evaluate_column_function


def test_lower_case_is_locale_independent(spark):
    assert evaluate_column_function(spark, lower_case, ["I", "É I İ", None]) == [
        "i",
        "é i i\u0307",
        None,
    ]


def test_tokens_keeps_leading_and_drops_trailing_empty_tokens(spark):
    cases = {
        "Hi, there!": ["hi", "there"],
        " a b": ["", "a", "b"],
        "": [""],
        "!!!": [],
        "\n": [],
        "Don't\n": ["don", "t"],
        "café_1 über": ["caf", "_1", "ber"],
        "\N{GRINNING FACE}x": ["", "x"],
        "\N{KELVIN SIGN}İt": ["ki", "t"],
        None: None,
    }
    assert evaluate_column_function(spark, tokens, list(cases)) == list(cases.values())


@given(st.lists(st.text("aB_7 ,\n'éİ\N{GRINNING FACE}", max_size=8), min_size=60))
def test_tokens_matches_regex_split_without_trailing_empty_tokens(spark, lines):
    def reference_split(line):
        parts = re.split("[^a-z0-9_]+", line.lower())
        while line and parts and not parts[-1]:
            parts.pop()
        return parts

    assert evaluate_column_function(spark, tokens, lines) == [
        reference_split(line) for line in lines
    ]


def test_long_text_is_fully_tokenized(spark):
    [actual] = evaluate_column_function(
        spark, tokens, ["." * 200_000 + "a " * 100_000 + "end"]
    )
    assert actual == ["", *["a"] * 100_000, "end"]


def test_unicode_pattern_does_not_split_non_ascii_words(spark):
    line = "Über-cafe\u0301\xa0ΟΔΟΣ 屴永 n°5\N{GRINNING FACE}"
    [actual] = evaluate_column_function(
        spark, lambda text: words(text, UNICODE_WORD_PATTERN), [line]
    )
    assert actual == ["über", "cafe\u0301", "οδος", "屴永", "n", "5"]


def test_adjacent_pairs(spark):
    actual = evaluate_column_function(
        spark, lambda t: adjacent_pairs(words(t), "x", "y"), ["a a b", "a", "", None]
    )
    assert actual == [[{"x": "a", "y": "a"}, {"x": "a", "y": "b"}], [], [], None]


def test_fields_are_neither_trimmed_nor_unquoted(spark):
    lines = ["a,b,c", "a", "a,", ",b", '"a,b", c', "", None]
    assert evaluate_column_function(spark, lambda t: field(t, 0), lines) == [
        "a",
        "a",
        "a",
        "",
        '"a',
        "",
        None,
    ]
    assert evaluate_column_function(spark, lambda t: field(t, 1), lines) == [
        "b",
        "",
        "",
        "b",
        'b"',
        "",
        None,
    ]
    assert evaluate_column_function(spark, lambda t: field(t, 2), lines) == [
        "c",
        "",
        "",
        "",
        " c",
        "",
        None,
    ]
