"""Start streaming queries with idempotent micro-batch processing."""

import threading
from collections.abc import Callable, Sequence
from concurrent.futures import Future
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from logfold.settings import unless_set
from logfold.sources.folders import Folder
from logfold.sources.pace import Pace
from logfold.sources.workspace import cached, scratch_scope

# Job state is never evicted, so keep it on disk rather than on the heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_MIN_CLUSTER_PARTITIONS = 200
_INPUT_COLUMN = "_input"

_start_lock = threading.Lock()


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch whose rows, number and label stay the same when retried after a crash.

    The label includes the query ID, so a job restarted with fresh state can keep writing to an
    existing output. `most_rows` is an upper bound on the row count, if known.
    """

    rows: DataFrame
    number: int
    label: str
    most_rows: int | None = None


def union_inputs(inputs: Sequence[DataFrame]) -> DataFrame:
    """Tag and union inputs so their streams advance together; `filter_by_input` separates them."""
    tagged_dfs = (
        df.withColumn(_INPUT_COLUMN, lit(index)) for index, df in enumerate(inputs)
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def filter_by_input(df: DataFrame, input_index: int) -> DataFrame:
    """Return the rows from one input of `union_inputs`, selected by zero-based index."""
    return df.filter(col(_INPUT_COLUMN) == input_index).drop(_INPUT_COLUMN)


def get_checkpoint_path(state_dir: str) -> str:
    """Return the Spark checkpoint location within a job's state directory."""
    return f"{state_dir}/checkpoint"


def start(
    df: DataFrame, state_dir: str, pace: Pace, step: Callable[[MicroBatch], None]
) -> StreamingQuery:
    """Call `step` on each micro-batch of new or updated rows, resuming from `state_dir`.

    Writes take effect exactly once, provided `step` passes the batch label to each of them.
    """
    # The query ID is stable across restarts, but is only available once the query has started.
    query_id: Future[str] = Future()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            step(MicroBatch(batch_df, batch_id, f"{query_id.result()}-{batch_id:010d}"))
        if pace.after_batch:
            pace.after_batch()

    trigger = (
        {"processingTime": pace.every} if pace.keeps_running else {"availableNow": True}
    )
    writer = (
        df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    query = writer.option("checkpointLocation", get_checkpoint_path(state_dir)).start()
    query_id.set_result(query.id)
    return query


def start_aggregate(
    aggregated_df: DataFrame,
    state_dir: str,
    pace: Pace,
    step: Callable[[MicroBatch], None],
) -> StreamingQuery:
    """Start a streaming aggregation. `step` gets the updated groups and must read them only once."""
    spark = aggregated_df.sparkSession
    started_batch_ids = Folder(
        spark, f"{get_checkpoint_path(state_dir)}/offsets"
    ).names()

    def process_batch(batch: MicroBatch) -> None:
        if str(batch.number) not in started_batch_ids:
            step(batch)
            return
        # A retried batch may skip a write that already completed, but the state store only commits
        # once every row has been computed.
        with cached(batch.rows):
            batch.rows.count()
            step(batch)

    # A streaming query copies the session configuration at startup.
    default_conf = {
        **_STATE_STORE_SETTINGS,
        "spark.sql.shuffle.partitions": str(_get_state_partition_count(spark)),
    }
    with _start_lock, unless_set(spark, default_conf):
        return start(aggregated_df, state_dir, pace, process_batch)


def read_aggregate_state(
    spark: SparkSession, state_dir: str, key_ddl: str, buffer_ddl: str
) -> DataFrame:
    """Read the state store of `start_aggregate` as of its last batch, without modifying it.

    `key_ddl` and `buffer_ddl` describe the grouping columns and aggregation buffers, in order.
    """
    checkpoint_path = get_checkpoint_path(state_dir)
    if not Folder(spark, checkpoint_path).contains("metadata"):
        raise FileNotFoundError(f"No stream has saved its state in {state_dir}")
    if not Folder(spark, f"{checkpoint_path}/commits").names():
        return spark.createDataFrame([], f"{key_ddl}, {buffer_ddl}")
    state_df = spark.read.format("statestore").load(checkpoint_path)
    expected_schemas = {
        "key": StructType.fromDDL(key_ddl),
        "value": StructType.fromDDL(buffer_ddl),
    }
    for column, schema in expected_schemas.items():
        stored_schema = state_df.schema[column].dataType
        if [field.dataType for field in stored_schema] != [
            field.dataType for field in schema
        ]:
            raise TypeError(
                f"{state_dir} holds {stored_schema.simpleString()}, the state of another job"
            )
    renamed_df = state_df.select(
        *(col(column).cast(schema) for column, schema in expected_schemas.items())
    )
    return renamed_df.select("key.*", "value.*")


def _get_state_partition_count(spark: SparkSession) -> int:
    """Return the number of state partitions: one per core, with a minimum on clusters.

    The count cannot be changed later, and a cluster may not have all its executors yet.
    """
    sc = spark.sparkContext
    is_local = sc.master.startswith("local")
    return max(sc.defaultParallelism, 1 if is_local else _MIN_CLUSTER_PARTITIONS)
