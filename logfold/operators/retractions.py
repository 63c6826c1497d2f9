"""Retractions for a changing table: subtract a row from its old group and add it to the new one.

Summing the resulting signed rows retains emptied groups with a total of zero.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    equal_null,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from logfold.operators.aggregates import with_previous


def compute_group_deltas(
    updates: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    group_col: str,
    initial_state: DataFrame | None = None,
    max_rows_per_key: int | None = None,
) -> DataFrame:
    """Apply `changes_to_deltas` to each update, taking keys' starting groups from `initial_state`.

    A null `group_col`, such as after a delete, means the key belongs to no group.
    """
    changes = with_previous(
        updates, key, order, group_col, "_left", initial_state, max_rows_per_key
    )
    return changes_to_deltas(
        changes.withColumnRenamed(group_col, "_entered"), "_left", "_entered", group_col
    )


def changes_to_deltas(
    changes: DataFrame, old_col: str, new_col: str, group_col: str
) -> DataFrame:
    """Emit a row per change and affected group, with `delta` -1 (old), 1 (new) or 0 (unchanged)."""

    def build_delta(column: str, delta: int) -> Column:
        return struct(col(column).alias(group_col), lit(delta).alias("delta"))

    unchanged = array(build_delta(new_col, 0))
    changed = array(build_delta(old_col, -1), build_delta(new_col, 1))
    deltas = inline(when(equal_null(old_col, new_col), unchanged).otherwise(changed))
    return (
        changes.select("*", deltas).filter(isnotnull(group_col)).drop(old_col, new_col)
    )


def to_signed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Union the old rows, with a `delta` of -1, and their replacements, with a `delta` of 1."""
    return after.withColumn("delta", lit(1)).unionByName(
        before.withColumn("delta", lit(-1))
    )
