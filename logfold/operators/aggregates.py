"""Per-key aggregates, either final (`totals`) or cumulative (`with_running_aggregates`).

Both accept the same measures and can resume from previous results, which is all a streaming job
needs to carry state between batches.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    equal_null,
    greatest,
    isnotnull,
    isnull,
    lag,
    lit,
    struct,
    when,
)

from logfold.functions.numbers import narrow, widen
from logfold.operators.skew import SLICE_COLUMN, HotKeySlices, find_hot_key_slices


def _identity(column: Column) -> Column:
    return column


def _add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)


@dataclass(frozen=True)
class Measure:
    """An aggregate whose partial results can be combined in any order.

    value: the per-row input expression; nulls are ignored.
    combine: aggregates input values or partial results.
    merge: combines two columns, either of which may be null.
    finish: converts a partial result to the final value.
    """

    value: Column
    combine: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    finish: Callable[[Column], Column] = _identity


Measures = Mapping[str, Measure]


def count(weight: Column | None = None) -> Measure:
    """Return a row count measure with an optional `weight`: a boolean or a small signed number."""
    return Measure((lit(1) if weight is None else weight).cast("bigint"), F.sum, _add)


def total(value: Column) -> Measure:
    """Return an exact sum measure. The job fails if the result overflows 64 bits."""
    return Measure(value, lambda partial: F.sum(widen(partial)), _add, narrow)


def max_measure(value: Column) -> Measure:
    """Return a measure for the maximum of `value`."""
    return Measure(value, F.max, greatest)


def last(
    order: Sequence[str], value: Column, condition: Column | None = None
) -> Measure:
    """Return a struct measure holding `value` from the last row by `order` matching `condition`."""
    sortable_value = struct(*order, value.alias("value"))
    return max_measure(
        sortable_value if condition is None else when(condition, sortable_value)
    )


def totals(
    df: DataFrame,
    key: Sequence[str],
    measures: Measures,
    opening: DataFrame | None = None,
) -> DataFrame:
    """Aggregate `measures` to one row per key, resuming from any initial state in `opening`."""
    agg_exprs = [
        m.finish(m.combine(col(_partial_column_name(name)))).alias(name)
        for name, m in measures.items()
    ]
    return _contributions(df, key, measures, opening).groupBy(*key).agg(*agg_exprs)


def with_running_aggregates(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    measures: Measures,
    *,
    include_own: bool = True,
    opening: DataFrame | None = None,
    slices: HotKeySlices | None = None,
) -> DataFrame:
    """Add a per-key running aggregate column for each measure.

    `order` must be non-null and unique within a key. If `include_own` is false, the current row is
    excluded and a key's first row gets nulls. `slices` can be precomputed on a cheaper DataFrame.

    The rows are shuffled once. Hot keys are windowed per slice, and each slice's results are then
    merged with the pre-aggregated result of the preceding slices.
    """
    slices = find_hot_key_slices(df, key, order) if slices is None else slices
    partials = _contributions(df, key, measures, opening)
    running_window = (
        Window.partitionBy(*key, SLICE_COLUMN)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0 if include_own else -1)
    )
    window_exprs = {
        name: m.combine(col(_partial_column_name(name))).over(running_window)
        for name, m in measures.items()
    }
    result = slices.assign(partials).withColumns(window_exprs)
    if slices:
        merge_exprs = {
            name: m.merge(col(name), _carry(name)) for name, m in measures.items()
        }
        result = _with_slice_prefix_aggregates(
            result, slices.hot_rows(partials), key, measures
        ).withColumns(merge_exprs)
    if opening is not None:
        result = result.filter(isnotnull(order[0]))
    passthrough_columns = [name for name in df.columns if name not in measures]
    measure_columns = [m.finish(col(name)).alias(name) for name, m in measures.items()]
    return result.select(*passthrough_columns, *measure_columns)


def with_previous(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    column: str,
    output_column: str,
    opening: DataFrame | None = None,
    max_rows: int | None = None,
) -> DataFrame:
    """Add `output_column` holding `column` from the key's previous row (a skew-safe `lag`).

    A key's initial state row in `opening`, if present, precedes all its other rows.
    """
    slices = find_hot_key_slices(df, key, order, most_rows=max_rows)
    all_rows = (
        df
        if opening is None
        else _union_initial_state(df, opening.select(*key, column))
    )
    # Wrap in a struct to distinguish a null previous value from no previous row in the slice.
    lagged_struct = lag(struct(column)).over(
        Window.partitionBy(*key, SLICE_COLUMN).orderBy(*order)
    )
    result = slices.assign(all_rows).withColumn(output_column, lagged_struct)
    previous = col(output_column)[column]
    if slices:
        measures = {output_column: last(order, col(column))}
        hot_partials = slices.hot_rows(_contributions(all_rows, key, measures, None))
        result = _with_slice_prefix_aggregates(result, hot_partials, key, measures)
        previous = when(
            isnull(output_column), _carry(output_column)["value"]
        ).otherwise(previous)
    if opening is not None:
        result = result.filter(isnotnull(order[0]))
    return result.select(*df.columns, previous.alias(output_column))


def _partial_column_name(name: str) -> str:
    return f"_part_{name}"


def _carry(name: str) -> Column:
    return col("_carry")[name]


def _union_initial_state(df: DataFrame, opening: DataFrame) -> DataFrame:
    """Append the initial state rows. Their ordering columns are null, so they sort first."""
    return df.unionByName(opening, allowMissingColumns=True)


def _contributions(
    df: DataFrame, key: Sequence[str], measures: Measures, opening: DataFrame | None
) -> DataFrame:
    partials = df.withColumns(
        {_partial_column_name(name): m.value for name, m in measures.items()}
    )
    if opening is None:
        return partials
    state_columns = [col(name).alias(_partial_column_name(name)) for name in measures]
    return _union_initial_state(partials, opening.select(*key, *state_columns))


def _with_slice_prefix_aggregates(
    sliced: DataFrame, hot_partials: DataFrame, key: Sequence[str], measures: Measures
) -> DataFrame:
    """Join hot-key rows to the aggregates over their key's preceding slices; see `_carry`."""
    slice_aggregates = hot_partials.groupBy(*key, SLICE_COLUMN).agg(
        *(
            m.combine(col(_partial_column_name(name))).alias(name)
            for name, m in measures.items()
        )
    )
    prefix_window = (
        Window.partitionBy(*key)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_exprs = (
        m.combine(col(name)).over(prefix_window).alias(name)
        for name, m in measures.items()
    )
    join_keys = [*key, SLICE_COLUMN]
    prefix_aggregates = slice_aggregates.select(
        *(col(name).alias(f"_of_{name}") for name in join_keys),
        struct(*prefix_exprs).alias("_carry"),
    )
    join_condition = [equal_null(name, f"_of_{name}") for name in join_keys]
    # Safe to broadcast: one row per hot-key slice, the same size bound as the slice boundaries.
    return sliced.join(broadcast(prefix_aggregates), join_condition, "left")
