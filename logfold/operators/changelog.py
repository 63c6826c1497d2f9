"""Build snapshots, version histories and diffs from a changelog.

An update is a row with a key, ordering columns and, where deletes apply, an `is_delete` flag.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    equal_null,
    isnotnull,
    isnull,
    max_by,
    min_by,
    struct,
    unix_micros,
    when,
)

from logfold.functions.instants import utc_day
from logfold.operators.aggregates import with_previous
from logfold.sources.envelope import LOG_ORDER


def get_latest_records(
    updates: DataFrame, key: Sequence[str], order: Sequence[str] = LOG_ORDER
) -> DataFrame:
    """Return the latest record for each key. Map-side aggregation makes this safe for hot keys."""
    return _deduplicate_by_key(updates, key, order, max_by)


def earliest(
    updates: DataFrame, key: Sequence[str], order: Sequence[str] = LOG_ORDER
) -> DataFrame:
    """Return the earliest record for each key."""
    return _deduplicate_by_key(updates, key, order, min_by)


def drop_tombstones(df: DataFrame) -> DataFrame:
    """Drop delete records. Apply only after `get_latest_records`, or deleted keys will reappear."""
    return df.filter(~col("is_delete")).drop("is_delete")


def build_snapshot(
    updates: DataFrame, key: Sequence[str], order: Sequence[str] = LOG_ORDER
) -> DataFrame:
    """Return the table state after applying all updates."""
    return drop_tombstones(get_latest_records(updates, key, order))


def compact_log(records: DataFrame, keep_deletes: bool = True) -> DataFrame:
    """Return the latest raw record for each key, with its offset. Null keys are dropped."""
    latest_records = get_latest_records(
        records.filter(isnotnull("record_key")), ["record_key"]
    )
    return (
        latest_records
        if keep_deletes
        else latest_records.filter(isnotnull("record_value"))
    )


def find_inserted_rows(
    current: DataFrame, previous: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows of `current` whose key is not in `previous`."""
    return current.join(previous.select(*key), list(key), "left_anti")


def changes_since(
    updates: DataFrame, key: Sequence[str], column: str, since: Column
) -> DataFrame:
    """Return keys whose `column` differs between the snapshot before `since` and the latest one.

    Each row has a `change_kind`, `old_value` and `new_value`. Both snapshots are computed in a
    single aggregation to avoid a join.
    """
    update = struct(*LOG_ORDER, when(~col("is_delete"), struct(column)).alias("entry"))
    snapshots = updates.groupBy(*key).agg(
        F.max(when(col("record_time") < since, update))["entry"].alias("_old"),
        F.max(update)["entry"].alias("_new"),
    )
    change_kind = (
        when(isnull("_old"), "inserted")
        .when(isnull("_new"), "deleted")
        .otherwise("updated")
    )
    return snapshots.filter(~equal_null("_old", "_new")).select(
        *key,
        change_kind.alias("change_kind"),
        col("_old")[column].alias("old_value"),
        col("_new")[column].alias("new_value"),
    )


def build_version_history(updates: DataFrame, key: Sequence[str]) -> DataFrame:
    """Build an SCD Type 2 history with validity intervals [`valid_from`, `valid_to`).

    The last write wins on timestamp ties. A delete closes an interval without opening a new one.
    """
    deduplicated = get_latest_records(updates, [*key, "record_time"])
    updates_with_age = deduplicated.withColumn("_age", -unix_micros("record_time"))
    intervals = with_previous(
        updates_with_age, key, ["_age"], "record_time", "valid_to"
    )
    return (
        drop_tombstones(intervals)
        .drop("_age")
        .withColumnRenamed("record_time", "valid_from")
    )


def daily_changes(
    updates: DataFrame,
    key: Sequence[str],
    column: str,
    order: Sequence[str] = LOG_ORDER,
) -> DataFrame:
    """Return `old_value` and `new_value` for each key and UTC `snapshot_day` with updates.

    A day's snapshot uses the last update by `order` among those timestamped before the day ends.
    The window has one row per key and day, so partition size is bounded by the number of days.
    """
    day = utc_day(col("record_time")).alias("snapshot_day")
    daily_latest = updates.groupBy(*key, day).agg(
        F.max(struct(*order, column)).alias("_last")
    )
    day_window = Window.partitionBy(*key).orderBy("snapshot_day")

    def get_value_as_of(frame_end: int) -> Column:
        return F.max("_last").over(
            day_window.rowsBetween(Window.unboundedPreceding, frame_end)
        )[column]

    return daily_latest.select(
        *key,
        "snapshot_day",
        get_value_as_of(-1).alias("old_value"),
        get_value_as_of(0).alias("new_value"),
    )


def _deduplicate_by_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    agg_fn: Callable[..., Column],
) -> DataFrame:
    values = struct(*(name for name in df.columns if name not in key))
    deduplicated = df.groupBy(*key).agg(agg_fn(values, struct(*order)).alias("_chosen"))
    return deduplicated.select(*key, "_chosen.*")
