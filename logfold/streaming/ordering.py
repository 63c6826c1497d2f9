"""Start streams whose results depend on record order but not on batch size."""

import math
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx, unix_micros
from pyspark.sql.streaming import StreamingQuery

from logfold.operators.search import with_upper_bound_index
from logfold.sources.folders import Folder
from logfold.sources.logs import Log
from logfold.sources.pace import Pace
from logfold.sources.workspace import cached, materialize, scratch_scope
from logfold.streaming.runner import MicroBatch, start, union_inputs

_ACCURACY_PER_RANGE = 20

# Even a compressed record is rarely smaller than its uncompressed offset and timestamp.
_SMALL_RECORD_BYTES = 16


class OutOfOrderError(ValueError):
    """Raised when a record's offset is at or below one already processed in its partition."""


def start_in_offset_order(
    log: Log,
    state_path: str,
    pace: Pace,
    step: Callable[[MicroBatch], None],
    strict: bool = True,
    decode: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Start a stream whose batches are consecutive offset ranges, even if the files interleave.

    If `strict`, an offset at or below its partition's high-water mark fails the stream before
    anything is written.

    `decode` must return one row per record, including its partition and offset. `step` then gets
    the decoded rows, which are cheap to reuse, and input that fits in a single range is read once,
    without a separate scan for its offsets.
    """
    return _start_ordered_stream(
        [log], state_path, pace, step, col("log_offset"), strict, decode
    )


def start_in_time_order(
    logs: Sequence[Log], state_path: str, pace: Pace, step: Callable[[MicroBatch], None]
) -> StreamingQuery:
    """Start a stream on the union of `logs`, splitting its input into consecutive time ranges."""
    return _start_ordered_stream(
        logs, state_path, pace, step, unix_micros("record_time"), strict=False
    )


def _start_ordered_stream(
    logs: Sequence[Log],
    state_path: str,
    pace: Pace,
    step: Callable[[MicroBatch], None],
    sort_key: Column,
    strict: bool,
    decode: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    records = union_inputs([log.stream(pace.with_all_files()) for log in logs])
    metadata = Folder(records.sparkSession, f"{state_path}/ranges")

    def plan_ranges(batch: MicroBatch) -> dict:
        """Validate offsets and compute the range boundaries and per-partition high-water marks.

        The plan is persisted so that a retry uses the same ranges even if `pace` has changed.
        """
        max_offsets = (metadata.read_note(str(batch.number - 1)) or {}).get(
            "reached", {}
        )
        partitions = batch.rows.groupBy(col("log_partition").cast("string"))
        stats = partitions.agg(
            F.min("log_offset"), F.max("log_offset"), F.count("*")
        ).collect()
        for partition, first_offset, last_offset, _ in stats:
            previous_max = max_offsets.get(partition, -math.inf)
            if first_offset <= previous_max and strict and not pace.accept_disorder:
                raise OutOfOrderError(
                    f"Partition {partition} got offset {first_offset} after {previous_max}"
                )
            max_offsets[partition] = max(previous_max, last_offset)
        row_count = sum(count for *_, count in stats)
        boundaries = _compute_range_boundaries(
            batch.rows, sort_key, math.ceil(row_count / pace.max_records)
        )
        return metadata.write_note(
            str(batch.number),
            dict(reached=max_offsets, size=row_count, cuts=boundaries),
        )

    def process_in_ranges(
        batch: MicroBatch, step: Callable[[MicroBatch], None]
    ) -> None:
        plan = metadata.read_note(str(batch.number)) or plan_ranges(batch)
        boundaries, row_count = plan["cuts"], plan["size"]
        if not boundaries:
            step(MicroBatch(batch.rows, batch.number, batch.label, row_count))
            return
        labels = {
            index: f"{batch.label}-{index:06d}" for index in range(len(boundaries) + 1)
        }
        pending = {
            index: label
            for index, label in labels.items()
            if not metadata.contains(label)
        }
        with_boundaries = batch.rows.withColumn("_cuts", lit(boundaries))
        indexed_df = with_upper_bound_index(
            with_boundaries, "range", "_cuts", sort_key, len(boundaries)
        ).drop("_cuts")
        pending_df = materialize(
            indexed_df.filter(col("range").isin([*pending])), partition_by=["range"]
        )
        for index, label in pending.items():
            range_df = pending_df.filter(col("range") == index).drop("range")
            with scratch_scope():
                step(MicroBatch(range_df, batch.number, label, row_count))
            metadata.write_note(label, "done")

    def decode_and_process(
        batch: MicroBatch, step: Callable[[MicroBatch], None]
    ) -> None:
        with cached(decode(batch.rows)) as decoded_df:
            step(replace(batch, rows=decoded_df))

    def process_batch(batch: MicroBatch) -> None:
        if decode is None:
            process_in_ranges(batch, step)
        elif _is_likely_one_range(batch.rows, pace):
            decode_and_process(batch, partial(process_in_ranges, step=step))
        else:
            # Split a backlog before decoding so that only one range is cached at a time.
            process_in_ranges(batch, partial(decode_and_process, step=step))

    return start(records, state_path, pace, process_batch)


def _is_likely_one_range(records: DataFrame, pace: Pace) -> bool:
    """Estimate from file sizes, without a scan, whether `records` fit in one range.

    Sources of unknown size are treated as very large.
    """
    size_bytes = records._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size_bytes <= pace.max_records * _SMALL_RECORD_BYTES


def _compute_range_boundaries(
    df: DataFrame, sort_key: Column, num_ranges: int
) -> list[int]:
    """Return the lower bound of each range after the first, using quantiles of `sort_key`."""
    if num_ranges < 2:
        return []
    quantiles = [index / num_ranges for index in range(1, num_ranges)]
    [upper_bounds] = df.agg(
        percentile_approx(sort_key, quantiles, _ACCURACY_PER_RANGE * num_ranges)
    ).first()
    return sorted({bound + 1 for bound in upper_bounds})
