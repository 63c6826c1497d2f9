import random
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from logfold.operators.aggregates import (
    count,
    max_measure,
    with_running_aggregates,
    total,
    totals,
    with_previous,
)
from tests.support import collect_multiset, make_dataframe, collect_tuples

INPUT_SCHEMA = "key string, major int, minor int, value bigint"
KEY, ORDER = ["key"], ["major", "minor"]


def make_measures():
    return {"n": count(), "sum": total(col("value")), "top": max_measure(col("value"))}


def make_skewed_rows(keys):
    """Return sorted rows with gaps and ties in the first sort column and some null values."""
    rng = random.Random(1)
    return [
        (rng.choice(keys), (i // 50) ** 2, i % 50, rng.choice([None, *range(-4, 5)]))
        for i in range(400)
    ]


def compute_expected_aggregates(values):
    non_null = [value for value in values if value is not None]
    return (
        len(values) or None,
        sum(non_null) if non_null else None,
        max(non_null, default=None),
    )


@pytest.mark.parametrize("include_own", [True, False])
def test_running_aggregates_match_sequential_computation(
    spark, either_plan, include_own
):
    rows = make_skewed_rows(["hot"] * 8 + [None] * 5 + ["", "a", "b", "A"])
    expected, values_by_key = [], {}
    for row in rows:
        values = values_by_key.setdefault(row[0], [])
        values.append(row[3])
        expected.append(
            (*row, *compute_expected_aggregates(values if include_own else values[:-1]))
        )

    result_df = with_running_aggregates(
        make_dataframe(spark, rows[::-1], INPUT_SCHEMA),
        KEY,
        ORDER,
        make_measures(),
        include_own=include_own,
    )
    assert collect_multiset(result_df) == Counter(expected)


def test_incremental_aggregation_matches_full_recompute(spark, either_plan):
    df = make_dataframe(
        spark,
        make_skewed_rows(["hot"] * 8 + ["a", "b"]) + [("gone", 0, 0, 5)],
        INPUT_SCHEMA,
    )
    initial_totals_df = totals(df.filter("major < 5"), KEY, make_measures())
    new_df = df.filter("major >= 5")

    assert collect_multiset(
        totals(new_df, KEY, make_measures(), initial_totals_df)
    ) == collect_multiset(totals(df, KEY, make_measures()))
    result_df = with_running_aggregates(
        new_df, KEY, ORDER, make_measures(), opening=initial_totals_df
    )
    assert collect_multiset(result_df) == collect_multiset(
        with_running_aggregates(df, KEY, ORDER, make_measures()).filter("major >= 5")
    )


def test_with_previous_preserves_nulls_and_uses_initial_values(spark, either_plan):
    rows = make_skewed_rows(["hot"] * 8 + ["a", "b"])
    previous = {"hot": 70, "a": 71, "unused": 72}
    initial_df = make_dataframe(spark, previous.items(), "key string, value bigint")
    expected = []
    for row in rows:
        expected.append((*row, previous.get(row[0])))
        previous[row[0]] = row[3]

    result_df = with_previous(
        make_dataframe(spark, rows[::-1], INPUT_SCHEMA),
        KEY,
        ORDER,
        "value",
        "before",
        initial_df,
    )
    assert collect_multiset(result_df) == Counter(expected)


def test_running_sum_fails_only_when_a_prefix_sum_overflows(spark, either_plan):
    max_long = 2**63 - 1

    def compute_running_sums(values):
        df = make_dataframe(
            spark, [("k", 0, i, value) for i, value in enumerate(values)], INPUT_SCHEMA
        )
        result_df = with_running_aggregates(
            df, KEY, ORDER, {"sum": total(col("value"))}
        ).orderBy("minor")
        return [row["sum"] for row in result_df.collect()]

    assert (
        compute_running_sums([-max_long, max_long, max_long, -max_long] * 10)
        == [-max_long, 0, max_long, 0] * 10
    )
    with pytest.raises(PySparkException, match="exceeds 64 bits"):
        compute_running_sums([max_long, 0, 0, 1, -5])


def test_empty_input_returns_no_rows(spark, either_plan):
    assert (
        collect_tuples(
            with_running_aggregates(
                make_dataframe(spark, [], INPUT_SCHEMA), KEY, ORDER, make_measures()
            )
        )
        == []
    )
