"""Enrich records with lookup joins (`Lookup`) or as-of joins (`TemporalTable`).

Both materialize the table once and estimate its size. A small table is broadcast, which avoids
shuffling the records. A large one is shuffled with the records, with hot keys split into slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    get,
    isnotnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    spark_partition_id,
    struct,
    unix_micros,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from logfold.operators.aggregates import max_measure, with_running_aggregates
from logfold.operators.records import drop_copies, with_column_evaluated_once
from logfold.operators.search import with_upper_bound_index
from logfold.operators.skew import SLICE_COLUMN, find_hot_key_slices
from logfold.settings import BROADCAST_BYTES
from logfold.sources.envelope import LOG_ORDER, TIME_ORDER
from logfold.sources.workspace import materialize

_MIN_TIME = -(2**63)

# Per-field and per-row overhead in a broadcast table, excluding variable-length data.
_FIELD_BYTES = 8
_ROW_BYTES = 32


class Lookup:
    """A lookup table with one row per `key`, reusable across batches.

    It is materialized once in the shared directory, unless `is_stored` is set.
    """

    def __init__(self, table: DataFrame, key: str, is_stored: bool = False):
        self.key = key
        self.rows = table if is_stored else materialize(table)
        _, self.is_small = _count_and_check_broadcastable(self.rows)

    def narrowed_to(self, records: DataFrame) -> "Lookup":
        """Filter a large table to the keys in `records`, to avoid shuffling it for a small batch."""
        if self.is_small:
            return self
        keys_df = records.select(self.key).distinct()
        return Lookup(self.rows.join(keys_df, self.key, "left_semi"), self.key)

    def join(
        self,
        records: DataFrame,
        how: str = "inner",
        spread_by: Sequence[str] = LOG_ORDER,
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Add the table's columns. `inner` drops records without a match; `left` keeps them.

        `spread_by` lists columns that distinguish records with the same key. If `records` is
        expensive to compute, pass a cheaper DataFrame with the same keys as `like` for hot-key
        detection.
        """
        if how not in ("inner", "left"):
            raise ValueError(f"A lookup is inner or left, not {how}")
        if self.is_small:
            return records.join(broadcast(self.rows), self.key, how)
        slices = find_hot_key_slices(
            records if like is None else like, [self.key], spread_by
        )
        if not slices:
            return records.join(self.rows.hint("merge"), self.key, how)
        replicated_df = slices.copy_to_each(self.rows).hint("merge")
        return (
            slices.assign(records)
            .join(replicated_df, [self.key, SLICE_COLUMN], how)
            .drop(SLICE_COLUMN)
        )

    def join_with_copies(self, records: DataFrame, how: str = "inner") -> DataFrame:
        """Join records that may contain exact duplicates, which no column can distinguish.

        Hot keys are split by input partition, which is deterministic on task retry regardless of
        row order. Spark's skew join uses compressed sizes, so it would barely detect duplicates.
        """
        with_partition_id = records.withColumn("_task", spark_partition_id())
        with_row_id = with_partition_id.withColumn(
            "_row", monotonically_increasing_id()
        )
        join_input = with_partition_id.withColumn("_row", lit(0).cast("bigint"))
        return self.join(join_input, how, ["_task", "_row"], like=with_row_id).drop(
            "_task", "_row"
        )


class TemporalTable:
    """A table's timestamped updates, for as-of joins.

    `opening` holds a stream's state from earlier batches, with at most one row per key. These rows
    match every record unless a newer update applies; updates older than them have no effect.
    """

    def __init__(self, updates: DataFrame, key: str, opening: DataFrame | None = None):
        self.key = key
        self._payload = [
            name for name in updates.columns if name not in (key, *TIME_ORDER)
        ]
        timestamped_df = drop_copies(updates).withColumn(
            "_since", unix_micros("record_time")
        )
        if opening is not None:
            timestamped_df = timestamped_df.unionByName(
                opening.withColumn("_since", lit(_MIN_TIME))
            )
        self._dated = materialize(timestamped_df.filter(isnotnull(key)))
        self._count, self.is_small = _count_and_check_broadcastable(self._dated)

    @property
    def updates(self) -> DataFrame:
        """The deduplicated updates, materialized to avoid decoding them again."""
        return self._dated.drop("_since")

    def join(
        self, records: DataFrame, output_col: str, blank_if_early: bool = False
    ) -> DataFrame:
        """Add the key's latest update at or before each record's time as a struct, or null if none.

        Deletes count as updates. Timestamp ties are resolved by last write. With `blank_if_early`,
        a record whose key has only later updates gets a struct of nulls.
        """
        version = struct(*TIME_ORDER, *self._payload).alias(output_col)
        versions = self._dated.select(self.key, "_since", *LOG_ORDER, version)
        if blank_if_early:
            keys_df = versions.groupBy(self.key).agg(
                *(F.min(c).alias(c) for c in LOG_ORDER)
            )
            null_struct = struct(
                *(lit(None).alias(c) for c in (*TIME_ORDER, *self._payload))
            )
            versions = versions.unionByName(
                keys_df.withColumns({"_since": lit(_MIN_TIME), output_col: null_struct})
            )
        join_fn = self._search if self.is_small else self._interleave
        return join_fn(records, versions, output_col).select(
            *records.columns, output_col
        )

    def _search(
        self, records: DataFrame, versions: DataFrame, output_col: str
    ) -> DataFrame:
        """Broadcast each key's versions as a sorted array and binary search it by record time."""
        latest_version = F.max(output_col).over(
            Window.partitionBy(self.key).orderBy("_since")
        )
        timelines = (
            versions.withColumn(output_col, latest_version)
            .groupBy(self.key)
            .agg(sort_array(collect_list(struct("_since", output_col))).alias("_line"))
            .selectExpr(
                self.key, "_line._since AS _times", f"_line.{output_col} AS _versions"
            )
        )
        joined_df = records.join(broadcast(timelines), self.key, "left")
        max_versions = self._count + 1
        indexed_df = with_upper_bound_index(
            joined_df, "_passed", "_times", unix_micros("record_time"), max_versions
        )
        return with_column_evaluated_once(
            indexed_df, output_col, get("_versions", col("_passed") - 1)
        )

    def _interleave(
        self, records: DataFrame, versions: DataFrame, output_col: str
    ) -> DataFrame:
        """Union and sort both sides, updates first on ties, and forward-fill the latest version."""
        probe_df = records.withColumns(
            {"_since": unix_micros("record_time"), "_asks": lit(True)}
        )
        combined_df = probe_df.unionByName(
            versions.withColumn("_asks", lit(False)), allowMissingColumns=True
        )
        order = ["_since", "_asks", *LOG_ORDER]
        # Materialize so that the scans for hot keys and carry-over values do not repeat decoding.
        decoded_df = materialize(combined_df)
        return with_running_aggregates(
            decoded_df, [self.key], order, {output_col: max_measure(col(output_col))}
        ).filter("_asks")


def _count_and_check_broadcastable(df: DataFrame) -> tuple[int, bool]:
    """Return the row count and whether the uncompressed size is below the broadcast threshold."""
    lengths = [_byte_length(field) for field in df.schema if _is_variable_length(field)]
    row_count, *column_bytes = df.agg(count("*"), *map(F.sum, lengths)).first()
    size_bytes = row_count * (_ROW_BYTES + _FIELD_BYTES * len(df.columns)) + sum(
        n or 0 for n in column_bytes
    )
    return row_count, size_bytes < BROADCAST_BYTES.get(df.sparkSession)


def _is_variable_length(field: StructField) -> bool:
    data_type = field.dataType
    return isinstance(data_type, (StringType, BinaryType)) or not isinstance(
        data_type, AtomicType
    )


def _byte_length(field: StructField) -> Column:
    return octet_length(col(field.name).cast("string"))
