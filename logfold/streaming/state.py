"""Merge a batch into a stored table. Each operation is idempotent for a given label.

An operation writes only the keys in its batch and fetches their previous rows in a single lookup.
It evaluates the batch more than once, so pass a DataFrame that is cached or cheap to recompute.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    expr,
    lit,
    max_by,
    shiftright,
    struct,
)

from logfold.operators.aggregates import Measures, with_running_aggregates, totals
from logfold.operators.changelog import (
    earliest,
    get_latest_records,
    drop_tombstones,
    find_inserted_rows,
)
from logfold.operators.fold import Fold, fold_by_key
from logfold.operators.joins import Lookup
from logfold.operators.records import drop_copies
from logfold.operators.retractions import to_signed_rows
from logfold.operators.skew import find_hot_key_slices
from logfold.sources.envelope import METADATA_COLUMNS
from logfold.sources.tables import StoredTable, TableSpec
from logfold.sources.workspace import materialize

# Bitmap of records seen so far, one bit per offset. A batch's offsets fall in a few ranges.
SEEN_OFFSETS = TableSpec(
    "log_partition int, block bigint, seen bigint",
    key=("log_partition", "block"),
    place="xxhash64(log_partition, shiftright(block, 14))",
)
_BLOCK_BITS = 6

# The label that `get_extent_label` returns for an empty log.
EMPTY_EXTENT = "0-through-None"


def read_rows_before(table: StoredTable, keys_df: DataFrame, label: str) -> DataFrame:
    """Return the rows for the given keys as of just before write `label`, fetched once for reuse."""
    previous_df = table.lookup(keys_df, before=label)
    return materialize(previous_df) if set(table.labels()) - {label} else previous_df


def merge_latest(table: StoredTable, updates_df: DataFrame, label: str) -> None:
    """Upsert the latest row per key without reading the table.

    The table's ordering determines the latest row, regardless of which batch it arrives in.
    Deletes are kept as tombstones, so a late-arriving older update cannot restore a deleted key.
    """
    table.upsert(
        get_latest_records(updates_df.select(*table.columns), table.key, table.order),
        label,
    )


def build_live_lookup(
    table: StoredTable, records: DataFrame, found: str | None = None
) -> Lookup:
    """Build a lookup of the non-deleted rows whose keys appear in `records`.

    `table` must be maintained by `merge_latest` and have one key column. Only the matched rows need
    to be small enough to broadcast. `found` names an optional flag column set to true on each row.
    """
    [key_col] = table.key
    active_df = drop_tombstones(table.lookup(records)).drop(*METADATA_COLUMNS)
    return Lookup(
        active_df.withColumn(found, lit(True)) if found else active_df, key_col
    )


def persist_lookup(lookup_df: DataFrame, key_col: str, path: str, label: str) -> Lookup:
    """Write a lookup table to `path`, once per label, for reuse across a job's batches."""
    table = TableSpec(lookup_df.schema.toDDL()).at(lookup_df.sparkSession, path)
    table.replace(lookup_df, label)
    return Lookup(table.written(label), key_col, is_stored=True)


def get_extent_label(records: DataFrame) -> str:
    """Build a write label from a log's record count and maximum offset.

    Use it for data derived from the whole log, so a restart with unchanged input rewrites nothing.
    """
    return "{}-through-{}".format(*records.agg(count("*"), F.max("log_offset")).first())


def merge_first(table: StoredTable, batch_df: DataFrame, label: str) -> DataFrame:
    """Insert and return the earliest row for each key that is not already in the table."""
    earliest_df = materialize(earliest(batch_df, table.key))
    inserted_df = find_inserted_rows(
        earliest_df, read_rows_before(table, earliest_df, label), table.key
    )
    table.upsert(inserted_df, label)
    return inserted_df


def merge_totals(
    table: StoredTable, batch_df: DataFrame, measures: Measures, label: str
) -> None:
    """Merge a batch into the stored aggregates.

    If the batch affects much of a served table, a full snapshot is computed in the same shuffle.
    This avoids both the join here and a merge-on-read for the table's readers.
    """
    if table.is_due_snapshot(batch_df, label):
        table.replace(
            totals(batch_df, table.key, measures, table.read(before=label)), label
        )
    else:
        table.upsert(
            totals(batch_df, table.key, measures, table.lookup(batch_df, before=label)),
            label,
        )


def merge_running(
    table: StoredTable,
    batch_df: DataFrame,
    order_cols: Sequence[str],
    measures: Measures,
    label: str,
    max_rows: int | None = None,
) -> DataFrame:
    """Merge a batch into the stored aggregates and return each row with its running aggregates."""
    previous_df = read_rows_before(table, batch_df, label)
    table.upsert(totals(batch_df, table.key, measures, previous_df), label)
    slices = find_hot_key_slices(batch_df, table.key, order_cols, most_rows=max_rows)
    return with_running_aggregates(
        batch_df, table.key, order_cols, measures, opening=previous_df, slices=slices
    )


def merge_fold(
    table: StoredTable,
    batch_df: DataFrame,
    order_cols: Sequence[str],
    value_col: str,
    fold: Fold,
    label: str,
) -> DataFrame:
    """Resume a fold from a table with one key column and `state`, and return the folded rows."""
    [key_col] = table.key
    initial_state_df = read_rows_before(table, batch_df, label)
    folded_df = materialize(
        fold_by_key(batch_df, key_col, order_cols, value_col, fold, initial_state_df)
    )
    final_state_df = folded_df.groupBy(key_col).agg(
        max_by("state", struct(*order_cols)).alias("state")
    )
    table.upsert(final_state_df, label)
    return folded_df


def merge_seen(table: StoredTable, records: DataFrame, label: str) -> DataFrame:
    """Track offsets in a `SEEN_OFFSETS` table and return previously unseen records, deduplicated.

    State never expires, but the table needs only one row per 64 offsets, whereas `dropDuplicates`
    would keep one per record.
    """
    bitmap_cols = {
        "block": shiftright("log_offset", _BLOCK_BITS),
        "bit": expr(
            f"shiftleft(1L, CAST(pmod(log_offset, {1 << _BLOCK_BITS}) AS INT))"
        ),
    }
    batch_bits_df = records.withColumns(bitmap_cols).select(
        *table.key, col("bit").alias("seen")
    )
    seen_df = read_rows_before(table, batch_bits_df, label)
    table.upsert(
        batch_bits_df.union(seen_df)
        .groupBy(*table.key)
        .agg(bit_or("seen").alias("seen")),
        label,
    )
    return (
        drop_copies(records)
        .withColumns(bitmap_cols)
        .join(seen_df, table.key, "left")
        .filter("coalesce(seen, 0) & bit = 0")
        .select(*records.columns)
    )


def get_before_and_after(table: StoredTable, label: str) -> tuple[DataFrame, DataFrame]:
    """Return the before and after images of the rows affected by the table's last write."""
    written_df = table.written(label)
    before_df = read_rows_before(table, written_df, label)
    after_df = (
        get_latest_records(before_df.union(written_df), table.key, table.order)
        if table.order
        else written_df
    )
    return before_df, after_df


def get_changed_rows(table: StoredTable, label: str) -> DataFrame:
    """Return the rows inserted or changed by the table's last write."""
    before_df, after_df = get_before_and_after(table, label)
    before_struct_df = before_df.select(struct("*").alias("_before"))
    return after_df.join(
        before_struct_df, struct(*table.columns) == col("_before"), "left_anti"
    )


def get_signed_deltas(table: StoredTable, label: str) -> DataFrame:
    """Return the table's last write as retractions and additions for downstream aggregates."""
    return to_signed_rows(*get_before_and_after(table, label))
