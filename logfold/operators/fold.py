"""Ordered per-key folds with a user-defined transition function.

Use this only for order-dependent logic. Otherwise prefer `aggregates`, which runs in the JVM.
"""

import math
import pickle
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import groupby, pairwise
from typing import Any, NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, isnotnull, lit
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BooleanType,
    DataType,
    MapType,
    StructType,
)

from logfold.operators.skew import SLICE_COLUMN, find_hot_key_slices
from logfold.sources.workspace import cached

_SliceId = tuple[Any, int]

# Speculation stops once slices have been folded this many times on average.
_GUESSES_PER_SLICE = 4


@dataclass(frozen=True)
class Fold:
    """An initial state and a rule mapping (state, value) to the next state, or None to decline.

    The rule runs on the executors and must be a pure function. It only receives `start` and states
    it has returned, always coerced to the Spark type `state_type`: a struct as a `Row`, an array as
    a list and a map as a dict. States must compare equal to themselves.

    leeway: for an additive rule on an integer state, returns the minimum and maximum state delta
        for which the value would be handled the same way. This makes hot keys converge faster, but
        the rule must then accept any number as its state.
    """

    start: Any
    rule: Callable[[Any, Any], Any]
    state_type: str = "bigint"
    leeway: Callable[[int, Any], tuple[float, float]] | None = None


class _ValueRun(NamedTuple):
    """Consecutive values of a slice, and the initial state that precedes them, if any."""

    slice_id: _SliceId
    opening: Any
    values: list


class _SpeculativeResult(NamedTuple):
    """A slice's entry and exit states, and the range of entry deltas that shift the exit equally."""

    entry: Any
    exit: Any
    least_change: float
    greatest_change: float


def fold_by_key(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    value: str,
    fold: Fold,
    opening: DataFrame | None = None,
) -> DataFrame:
    """Add the resulting `state` and a `declined` flag to each row, dropping null keys and values.

    A key starts from its `state` in `opening`, if present. Spark sorts the rows and streams them
    through the rule, so a key's rows are never buffered in full. A hot key's slices are folded in
    parallel once their entry states are resolved; see `_resolve_entry_states`.
    """

    def repartition_and_sort(df: DataFrame) -> DataFrame:
        return df.repartition(key, SLICE_COLUMN).sortWithinPartitions(
            key, SLICE_COLUMN, *order
        )

    valid_df = rows.filter(isnotnull(key) & isnotnull(value))
    slices = find_hot_key_slices(valid_df, [key], order)
    steps = valid_df.withColumn("state", lit(None).cast(fold.state_type))
    fold = _with_normalized_state(fold, steps.schema["state"].dataType)
    if opening is not None:
        # Add each initial state as an extra row. Its order columns are null, so it sorts first.
        steps = steps.unionByName(
            opening.select(key, "state"), allowMissingColumns=True
        )
    entries = {}
    if slices:
        required_cols = dict.fromkeys([key, *order, value, "state"])
        with cached(
            repartition_and_sort(slices.hot_rows(steps.select(*required_cols)))
        ) as hot_key_df:
            entries = _resolve_entry_states(hot_key_df, key, value, fold)
    folded_df = _fold_slices(
        repartition_and_sort(slices.assign(steps)), key, value, fold, entries
    )
    return folded_df.filter(isnotnull(order[0])).drop(SLICE_COLUMN)


def _coerce_state(state: Any, data_type: DataType) -> Any:
    if state is None or isinstance(data_type, AtomicType):
        return state
    if isinstance(data_type, ArrayType):
        return [_coerce_state(item, data_type.elementType) for item in state]
    if isinstance(data_type, MapType):
        return {
            k: _coerce_state(v, data_type.valueType) for k, v in dict(state).items()
        }
    values = map(state.get, data_type.names) if isinstance(state, dict) else state
    return Row(
        **{
            f.name: _coerce_state(v, f.dataType)
            for f, v in zip(data_type, values, strict=True)
        }
    )


def _with_normalized_state(fold: Fold, state_type: DataType) -> Fold:
    """Wrap the fold so that computed and stored complex-typed states share one representation."""
    if isinstance(state_type, AtomicType):
        return fold
    start = _coerce_state(fold.start, state_type)
    return replace(
        fold,
        start=start,
        rule=lambda *args: _coerce_state(fold.rule(*args), state_type),
    )


def _iter_value_runs(
    batch: pa.RecordBatch, key: str, value: str, state_type: DataType
) -> Iterator[_ValueRun]:
    keys = batch[key]
    slice_nums = batch[SLICE_COLUMN]
    values = batch[value].to_pylist()
    is_boundary = pc.or_(
        pc.not_equal(keys[1:], keys[:-1]), pc.not_equal(slice_nums[1:], slice_nums[:-1])
    )
    starts = [0, *(index + 1 for index in pc.indices_nonzero(is_boundary).to_pylist())]
    first_rows = zip(
        *(
            column.take(starts).to_pylist()
            for column in (keys, slice_nums, batch["state"])
        )
    )
    for (run_key, slice_num, initial_state), (start, end) in zip(
        first_rows, pairwise([*starts, len(batch)])
    ):
        run_values = values[start + (initial_state is not None) : end]
        yield _ValueRun(
            (run_key, slice_num), _coerce_state(initial_state, state_type), run_values
        )


def _fold_slices(
    steps: DataFrame, key: str, value: str, fold: Fold, entries: dict[_SliceId, Any]
) -> DataFrame:
    """Fold each slice from its entry state in `entries`, defaulting to `fold.start`."""
    rule = fold.rule
    state_type = steps.schema["state"].dataType

    def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_slice, state = None, None
        for batch in filter(len, batches):
            states, declined = [], []
            for slice_id, initial_state, values in _iter_value_runs(
                batch, key, value, state_type
            ):
                if slice_id != current_slice:
                    current_slice = slice_id
                    state = entries.get(slice_id, fold.start)
                if initial_state is not None:
                    state = initial_state
                    states.append(state)
                    declined.append(False)
                for item in values:
                    next_state = rule(state, item)
                    state = state if next_state is None else next_state
                    states.append(state)
                    declined.append(next_state is None)
            yield (
                batch.drop_columns("state")
                .append_column("state", pa.array(states, batch["state"].type))
                .append_column("declined", pa.array(declined, pa.bool_()))
            )

    schema = StructType([field for field in steps.schema if field.name != "state"])
    schema = schema.add(steps.schema["state"]).add("declined", BooleanType())
    return steps.mapInArrow(fold_partition, schema)


def _resolve_entry_states(
    hot_key_df: DataFrame, key: str, value: str, fold: Fold
) -> dict[_SliceId, Any]:
    """Compute the entry state of each hot-key slice.

    All slices are folded in parallel from speculative entry states, and their exit states refine
    the next estimates. Once each slice's exit is known from the exact exit of the previous slice,
    the result equals that of a sequential pass. Each iteration resolves at least one more slice per
    key, so any rule terminates; rules that add to or reset their state converge in a few
    iterations. Speculation is capped, so even other rules fold each row only a few times.

    Only one state per attempt is collected to the driver, and the number of slices is bounded.
    """
    initial_results = _try_slices(hot_key_df, key, value, fold, {}, ())
    results = {slice_id: [result] for slice_id, result in initial_results.items()}
    while True:
        entries, confirmed, speculative = {}, [], []
        for _, key_slices in groupby(sorted(results), key=lambda slice_id: slice_id[0]):
            state, unresolved = fold.start, confirmed
            for slice_id in key_slices:
                entries[slice_id] = state
                state, is_exact = _infer_exit_state(state, results[slice_id], fold)
                if not is_exact:
                    unresolved.append(slice_id)
                    unresolved = speculative
        if not confirmed:
            return entries
        remaining_attempts = _GUESSES_PER_SLICE * len(results) - sum(
            map(len, results.values())
        )
        pending = confirmed + speculative[: max(remaining_attempts, 0)]
        pending_df = hot_key_df.sparkSession.createDataFrame(
            pa.table([*zip(*pending)], [key, SLICE_COLUMN])
        )
        steps = hot_key_df.join(broadcast(pending_df), [key, SLICE_COLUMN], "left_semi")
        for slice_id, result in _try_slices(
            steps, key, value, fold, entries, confirmed
        ).items():
            results[slice_id].append(result)


def _try_slices(
    steps: DataFrame,
    key: str,
    value: str,
    fold: Fold,
    entries: dict[_SliceId, Any],
    sure: Collection[_SliceId],
) -> dict[_SliceId, _SpeculativeResult | None]:
    """Compute only each slice's exit state, or None if the rule raises on a speculative entry."""
    state_type = steps.schema["state"].dataType

    def evaluate_slice(entry: Any, runs: Iterator[_ValueRun]) -> _SpeculativeResult:
        state = entry
        min_delta = -math.inf
        max_delta = math.inf
        for _, initial_state, values in runs:
            state = state if initial_state is None else initial_state
            for item in values:
                if fold.leeway:
                    lower, upper = fold.leeway(state, item)
                    min_delta = max(min_delta, lower)
                    max_delta = min(max_delta, upper)
                next_state = fold.rule(state, item)
                state = state if next_state is None else next_state
        return _SpeculativeResult(entry, state, min_delta, max_delta)

    def evaluate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        runs = (
            run
            for batch in filter(len, batches)
            for run in _iter_value_runs(batch, key, value, state_type)
        )
        for slice_id, slice_runs in groupby(runs, key=lambda run: run.slice_id):
            try:
                result = evaluate_slice(entries.get(slice_id, fold.start), slice_runs)
            except Exception:
                if slice_id in sure:
                    raise
                result = ()
            yield pa.record_batch({"trial": [pickle.dumps((slice_id, *result))]})

    rows = steps.mapInArrow(evaluate_partition, "trial binary").collect()
    results = (pickle.loads(row.trial) for row in rows)
    return {
        slice_id: _SpeculativeResult(*result) if result else None
        for slice_id, *result in results
    }


def _infer_exit_state(
    entry: Any, results: list[_SpeculativeResult | None], fold: Fold
) -> tuple[Any, bool]:
    """Return a slice's exit state for `entry`, and whether it is exact rather than estimated."""
    successful = [result for result in results if result]
    for result in successful:
        if result.entry == entry:
            return result.exit, True
        if (
            fold.leeway
            and result.least_change <= entry - result.entry <= result.greatest_change
        ):
            return result.exit + entry - result.entry, True
    if not successful or not fold.leeway:
        return successful[-1].exit if successful else entry, False
    nearest = min(successful, key=lambda result: abs(entry - result.entry))
    # The first estimate propagates the full entry delta; later ones assume it has no effect.
    return nearest.exit + (entry - nearest.entry if len(successful) == 1 else 0), False
