"""Helpers for building small test corpora. All text is synthetic."""

import random

from tests.support import make_dataframe

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally or that require quoting.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "added",
    "size",
    "count",
    "node",
    "place",
    "range",
    "_slice",
    "a.b",
)


def documents(spark, rows, partitions=3):
    return make_dataframe(spark, list(rows), DOCUMENTS_SCHEMA).repartition(partitions)


def add_conflicting_columns(df, *extra_cols):
    for name in (*CONFLICTING_COLUMNS, *extra_cols):
        df = df.selectExpr("*", f"'own' AS `{name}`")
    return df


def preserves_input_columns(result_df):
    passthrough_df = result_df.select(*(f"`{name}`" for name in CONFLICTING_COLUMNS))
    return {value for row in passthrough_df.collect() for value in row} == {"own"}


def words(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(num_words)
    ]


def generate_text(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    return " ".join(words(rng, num_words, alphabet))
