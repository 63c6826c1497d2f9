"""Replay stored logs through a streaming job one period at a time, simulating their arrival."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from logfold.functions.instants import utc_week
from logfold.sources.file_log import BATCH
from logfold.sources.folders import Folder, write_files
from logfold.sources.pace import Pace

_PENDING_DIR = "_waiting"


def split_by_period(
    records: DataFrame,
    output_dir: str,
    period_fn: Callable[[Column], Column] = utc_week,
) -> list[str]:
    """Write records partitioned by `record_time` period, in a single pass.

    Returns the partition directory names, oldest first. `period_fn` must return values whose
    string form sorts chronologically, such as dates.
    """
    partition_value = period_fn(col("record_time")).cast("string")
    write_files(records.withColumn(BATCH, partition_value), output_dir, [BATCH])
    return Folder(records.sparkSession, output_dir).names()


def replay(
    records_by_path: Mapping[str, DataFrame],
    start_job: Callable[[Pace], StreamingQuery],
    period_fn: Callable[[Column], Column] = utc_week,
    after: Callable[[str], None] | None = None,
) -> None:
    """Run a job that reads new input directories, publishing their records one period at a time.

    Files are published between micro-batches, so each period forms exactly one batch across all
    logs. `after` is called with each period once the job has processed it.
    """
    input_dirs_by_partition: dict[str, list[Folder]] = {}
    for path, records in records_by_path.items():
        input_dir = Folder(records.sparkSession, path)
        for partition in split_by_period(
            records, input_dir.child(_PENDING_DIR), period_fn
        ):
            input_dirs_by_partition.setdefault(partition, []).append(input_dir)
    to_publish = iter(sorted(input_dirs_by_partition))
    to_report = iter(sorted(input_dirs_by_partition))

    def publish_next_partition() -> None:
        if partition := next(to_publish, None):
            for input_dir in input_dirs_by_partition[partition]:
                input_dir.reveal(f"{_PENDING_DIR}/{partition}", partition)

    def on_batch_complete() -> None:
        if after and (partition := next(to_report, None)):
            after(partition.removeprefix(f"{BATCH}="))
        publish_next_partition()

    publish_next_partition()
    query = start_job(
        Pace(every="0 seconds", after_batch=on_batch_complete).with_all_files()
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
