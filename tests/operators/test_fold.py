import random
from collections import Counter

import pytest

from logfold.operators import fold as fold_module
from logfold.operators.fold import Fold, fold_by_key
from logfold.plans.amounts.records import overdraft_guard
from tests.support import collect_multiset, make_dataframe, collect_tuples

INPUT_SCHEMA = "key string, place bigint, value bigint"

FOLDS = {
    "guard": overdraft_guard(opening_balance=20, floor=-5),
    "scrambling": Fold(1, lambda state, value: (state * 31 + value) % 1_000_003),
    "text": Fold("", lambda state, value: f"{state}{value}"[-6:], "string"),
    "table": Fold(
        0, lambda state, value: {0: (1, 2), 1: (2, 2), 2: (0, 1)}[state][value % 2]
    ),
}


def make_random_rows(size, min_value, max_value, keys=("hot",) * 6 + ("a", "b", "")):
    rng = random.Random(3)
    return [
        (rng.choice(keys), position, rng.randint(min_value, max_value))
        for position in range(size)
    ]


def fold_sequentially(rows, fold, initial_states):
    states, results = dict(initial_states), []
    for key, position, value in rows:
        next_state = fold.rule(states.setdefault(key, fold.start), value)
        if next_state is not None:
            states[key] = next_state
        results.append((key, position, value, states[key], next_state is None))
    return Counter(results)


@pytest.mark.parametrize("fold", FOLDS.values(), ids=FOLDS)
def test_fold_by_key_matches_sequential_fold(spark, configure, either_plan, fold):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rows = make_random_rows(150, -60, 50, keys=("hot",) * 6 + tuple("abcdefghijklmnop"))
    invalid_rows = [(None, 500, 1), ("hot", 501, None)]
    result_df = fold_by_key(
        make_dataframe(spark, rows[::-1] + invalid_rows, INPUT_SCHEMA),
        "key",
        ["place"],
        "value",
        fold,
    )
    assert collect_multiset(result_df) == fold_sequentially(rows, fold, {})


def test_keys_start_from_their_initial_states(spark, either_plan):
    rows = make_random_rows(200, -20, 40)
    initial_states = {"hot": 300, "a": 0, "unused": 9}
    initial_df = make_dataframe(
        spark, initial_states.items(), "key string, state bigint"
    )
    guard = FOLDS["guard"]
    result_df = fold_by_key(
        make_dataframe(spark, rows, INPUT_SCHEMA),
        "key",
        ["place"],
        "value",
        guard,
        initial_df,
    )
    assert collect_multiset(result_df) == fold_sequentially(rows, guard, initial_states)


def test_struct_state_has_same_representation_when_new_sliced_or_restored(
    spark, either_plan
):
    def update_state(state, value):
        return {"total": state[0] + value, "seen": state.seen + 1}

    fold = Fold((0, 0), update_state, "struct<total: bigint, seen: bigint>")
    rows = make_random_rows(150, -9, 9)
    initial_states = {"hot": (100, 1), "a": (7, 2)}
    initial_df = make_dataframe(
        spark, initial_states.items(), f"key string, state {fold.state_type}"
    )
    result_df = fold_by_key(
        make_dataframe(spark, rows, INPUT_SCHEMA),
        "key",
        ["place"],
        "value",
        fold,
        initial_df,
    )

    reference_fold = Fold((0, 0), lambda state, value: (state[0] + value, state[1] + 1))
    actual = Counter(
        (*row, tuple(state.values()), rejected)
        for *row, state, rejected in collect_tuples(result_df)
    )
    assert actual == fold_sequentially(rows, reference_fold, initial_states)


def test_rule_raises_only_when_sequential_fold_would(spark, either_plan):
    """Only the input's transitions are defined, so any incorrect speculative state would raise."""
    transitions = {(state, state): (state + 1) % 5 for state in range(5)}
    fold = Fold(0, lambda state, value: transitions[state, value])
    rows = [("hot", position, position % 5) for position in range(12)]

    def run_fold(rows):
        return collect_multiset(
            fold_by_key(
                make_dataframe(spark, rows, INPUT_SCHEMA),
                "key",
                ["place"],
                "value",
                fold,
            )
        )

    assert run_fold(rows) == fold_sequentially(rows, fold, {})
    with pytest.raises(Exception, match=r"KeyError: \(2, 9\)"):
        run_fold([*rows[:2], ("hot", 2, 9), *rows[3:]])


@pytest.mark.parametrize(
    "least, most, most_passes, most_folds_per_slice",
    [(-50, 99, 2, 2), (-12, 4, 5, 4), (-50, 50, 12, 4)],
    ids=["growing", "hovering", "balanced"],
)
def test_hot_key_with_many_slices_converges_in_few_passes(
    spark, as_if_large, monkeypatch, least, most, most_passes, most_folds_per_slice
):
    passes = []
    original_try_slices = fold_module._try_slices

    def spy_try_slices(*args):
        passes.append(original_try_slices(*args))
        return passes[-1]

    monkeypatch.setattr(fold_module, "_try_slices", spy_try_slices)
    rows = make_random_rows(20_000, least, most, keys=["hot"])
    guard = overdraft_guard()
    result_df = fold_by_key(
        make_dataframe(spark, rows, INPUT_SCHEMA), "key", ["place"], "value", guard
    )
    assert collect_multiset(result_df) == fold_sequentially(rows, guard, {})
    num_slices = len(passes[0])
    assert num_slices > 20 and len(passes) <= most_passes
    assert sum(map(len, passes)) <= most_folds_per_slice * num_slices
