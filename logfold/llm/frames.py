"""DataFrame utilities shared by several operators."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    equal_null,
    explode,
    greatest,
    least,
    lit,
    sequence,
    xxhash64,
)

from logfold.llm.arrays import CHUNK_BYTES, chunks
from logfold.operators.components import connected_components
from logfold.operators.joins import Lookup
from logfold.operators.records import with_column_evaluated_once
from logfold.operators.skew import (
    SLICE_COLUMN,
    HotKeySlices,
    find_hot_key_slices,
    get_shuffle_partitions,
)
from logfold.sources.workspace import materialize

_MIN_ROWS_TO_SLICE = 128

# A task holds several copies of each batch sent to Python, some of them off-heap.
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20


def wrap_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest each row in a `row` struct to avoid name collisions, and add `columns` alongside it."""
    return rows.select(
        F.struct("*").alias("row"), *(c.alias(n) for n, c in columns.items())
    )


def unwrap_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the `row` struct and add `columns`, replacing any fields with the same name."""
    fields = {name: col("row")[name] for name in rows.schema["row"].dataType.names}
    base_columns = {
        name.lower() if name.lower() in columns else name: c
        for name, c in fields.items()
    }
    return rows.select(
        *(column.alias(name) for name, column in (base_columns | columns).items())
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set the session's Arrow batch size limit in bytes, unless one is already configured."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, _BATCH_BYTES)


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add an expensive struct's fields as columns, evaluating it once and in bounded batches."""
    limit_arrow_batch_size(rows.sparkSession)
    wrapped = with_column_evaluated_once(
        wrap_rows(rows, added=struct), "added", col("added")
    )
    field_names = wrapped.schema["added"].dataType.names
    return unwrap_rows(wrapped, **{name: col("added")[name] for name in field_names})


class _PickledByValue:
    def __init__(self, model: Any):
        self._pickled = cloudpickle.dumps(model)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def broadcast_model(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model of bounded size along with its code. Workers cache it across tasks."""
    return spark.sparkContext.broadcast(_PickledByValue(model))


def make_chunked_udf(
    function: Callable[[pa.Array], pa.Array],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies `function` to text or binary chunks of about `chunk_bytes`."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(function, chunks(batch, chunk_bytes))
        pa.default_memory_pool().release_unused()

    return arrow_udf(apply, result_type)


def find_balanced_slices(
    table: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> HotKeySlices:
    """Find slice boundaries for keys that exceed one task's share of a materialized table."""
    rows_per_task = table.count() // get_shuffle_partitions(table.sparkSession)
    return find_hot_key_slices(
        table, key, order_by, max(rows_per_task, _MIN_ROWS_TO_SLICE)
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    spread_by: str,
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join `rows` to a table with unique keys, splitting hot keys across tasks by `spread_by`.

    If `rows` is expensive to compute, pass a cheaper DataFrame as `like` for hot key detection.
    """
    slices = find_hot_key_slices(rows if like is None else like, [key], [spread_by])
    if not slices:
        return rows.join(table, key, how)
    return (
        slices.assign(rows)
        .join(slices.copy_to_each(table), [key, SLICE_COLUMN], how)
        .drop(SLICE_COLUMN)
    )


def filter_by_ids(rows: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """Keep rows whose `key` is in `ids` (null-safe), broadcasting small lists to avoid a shuffle."""
    return _join_id_lookup(rows, key, _build_id_lookup(ids), "left_semi")


def _build_id_lookup(ids: DataFrame) -> Lookup:
    return Lookup(ids.toDF("listed"), "listed")


def _join_id_lookup(rows: DataFrame, key: str, lookup: Lookup, how: str) -> DataFrame:
    ids = broadcast(lookup.rows) if lookup.is_small else lookup.rows
    return rows.join(ids, equal_null(key, lookup.key), how)


def join_pair_records(pairs: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Join each distinct key pair (`a`, `b`) to its rows in `table`, as `left` and `right` structs."""
    left, right = (
        table.select(
            col(key).alias(key_alias), F.struct(*table.drop(key).columns).alias(side)
        )
        for key_alias, side in (("a", "left"), ("b", "right"))
    )
    distinct_pairs = Lookup(pairs.select("a", "b").distinct(), "a")
    if distinct_pairs.is_small:
        # Broadcast the pairs so only the rows they reference are shuffled, the left side only once.
        broadcast_pairs = broadcast(distinct_pairs.rows)
        with_left = left.join(broadcast_pairs, "a")
        right = right.join(broadcast_pairs, "b", "left_semi")
    else:
        with_left = salted_join(distinct_pairs.rows, left, "a", "b")
    return salted_join(with_left, right, "b", "a", like=distinct_pairs.rows)


def with_components(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add each node's `component` and `component_id`, the smallest `first_id` in that component."""
    connected_nodes = nodes.select("node", "first_id").join(components, "node")
    component_ids = materialize(
        connected_nodes.groupBy("component").agg(
            F.min("first_id").alias("component_id")
        )
    )
    labelled = nodes.join(
        salted_join(components, component_ids, "component", "node"), "node", "left"
    )
    singleton_defaults = {"component": "node", "component_id": "first_id"}
    return labelled.withColumns(
        {name: coalesce(name, default) for name, default in singleton_defaults.items()}
    )


def compute_components(edges: DataFrame) -> DataFrame:
    """Materialize a table mapping each `node` in edges (`a`, `b`) to its `component` representative."""
    return materialize(connected_components(edges))


def replicate_to_tiles(
    members: DataFrame, chunk: Column, partners: Column
) -> DataFrame:
    """Replicate each row to every `tile` that pairs its `chunk` with a chunk in [0, `partners`).

    This spreads the comparisons for an oversized group across tasks that each hold two chunks.
    """
    replicated = members.withColumn("chunk", chunk).withColumn(
        "tile", explode(sequence(lit(0), partners - 1))
    )
    return replicated.withColumn(
        "tile", array(least("chunk", "tile"), greatest("chunk", "tile"))
    )


def row_key() -> Column:
    """Build a composite key that distinguishes documents even if their ids are null or duplicated."""
    return F.struct(
        col("doc_id").cast("bigint").alias("id"), xxhash64("text").alias("text")
    )


def deduplicate_and_filter(
    docs: DataFrame, key: Column, filter_keys: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep one full row per `key` present in `filter_keys`, or absent from it with `left_anti`."""
    # Match key types up front: even a nullability mismatch adds a cast and a shuffle to the join.
    rows = wrap_rows(docs, key=key.cast(filter_keys.schema["key"].dataType))
    return unwrap_rows(rows.dropDuplicates(["key"]).join(filter_keys, "key", how))


def deduplicate_excluding(
    docs: DataFrame, key: Column, excluded_keys: DataFrame
) -> DataFrame:
    """Keep one full row per `key` (a struct with an `id` field) that is not in `excluded_keys`.

    Rows with a unique id are matched by id alone, so a small exclusion list only filters the scan.
    Only rows with duplicate ids, including repeated nulls, are keyed and sorted with their texts.
    """
    rows = wrap_rows(docs, id=col("doc_id").cast("bigint"))
    duplicate_ids = _build_id_lookup(
        rows.groupBy("id").count().filter("count > 1").select("id")
    )
    excluded_ids = _build_id_lookup(excluded_keys.select("key.id").distinct())
    if duplicate_ids.rows.isEmpty():
        return unwrap_rows(_join_id_lookup(rows, "id", excluded_ids, "left_anti"))
    unique_id_rows, duplicate_id_rows = (
        _join_id_lookup(rows, "id", duplicate_ids, how)
        for how in ("left_anti", "left_semi")
    )
    retained_docs = unwrap_rows(
        _join_id_lookup(unique_id_rows, "id", excluded_ids, "left_anti")
    )
    return retained_docs.union(
        deduplicate_and_filter(
            unwrap_rows(duplicate_id_rows), key, excluded_keys, "left_anti"
        )
    )
