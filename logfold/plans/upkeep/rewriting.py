"""Jobs that rewrite a log by rekeying, projecting fields or deduplicating."""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from logfold.operators.decoding import (
    json_rejection_reason,
    project_json_fields,
    with_json,
)
from logfold.operators.records import transform_records
from logfold.operators.repartitioning import assign_positions
from logfold.sources.envelope import TEXT_LOG_SCHEMA
from logfold.sources.file_log import FileLog
from logfold.sources.logs import open_log, open_output
from logfold.sources.pace import CATCH_UP, Pace
from logfold.sources.tables import open_quarantine_table
from logfold.sources.workspace import scratch_scope
from logfold.streaming.runner import MicroBatch, start
from logfold.streaming.state import SEEN_OFFSETS, merge_seen

# Rekeyed records also carry their source partition and offset, and a 1-based sequence per key.
REKEYED_LOG_SCHEMA = f"{TEXT_LOG_SCHEMA}, source_partition int, source_offset bigint, key_sequence bigint"


def run_projection(
    spark: SparkSession,
    source: str,
    target: str,
    quarantine: str,
    key_member: str,
    kept_members: Sequence[str],
) -> None:
    """Write a JSON log, keyed by `key_member` with only `kept_members`, to the new path `target`."""
    records = open_log(spark, source).read()
    with project_json_fields(
        records, "projected", key_member, kept_members
    ).held() as decoded:
        open_quarantine_table(spark, quarantine).replace(decoded.rejected)
        FileLog(spark, target, TEXT_LOG_SCHEMA).write(decoded.accepted)


@scratch_scope()
def run_rekey(
    spark: SparkSession,
    source: str,
    target: str,
    key_member: str,
    partitions: int,
    required_members: Sequence[str] = (),
) -> None:
    """Repartition a JSON log by `key_member` and write it with new offsets to the new path `target`.

    Records are dropped if the key field is missing or null, or if a required field is missing.
    """
    required_fields = list(dict.fromkeys([key_member, *required_members]))
    parsed = with_json(open_log(spark, source).read(), required_fields)
    key = col("json")[key_member]
    is_valid = json_rejection_reason(required_fields).isNull() & key.isNotNull()
    rekeyed = transform_records(parsed, where=is_valid, key=key).drop("json")
    repartitioned = (
        assign_positions(rekeyed, "record_key", partitions)
        .withColumnsRenamed(
            {"log_partition": "source_partition", "log_offset": "source_offset"}
        )
        .withColumnsRenamed(
            {"new_partition": "log_partition", "new_offset": "log_offset"}
        )
    )
    FileLog(spark, target, REKEYED_LOG_SCHEMA).write(repartitioned)


def start_drop_redeliveries(
    spark: SparkSession, source: str, output: str, state: str, pace: Pace = CATCH_UP
) -> StreamingQuery:
    """Stream each record to `output` exactly once, dropping duplicates however late they arrive."""
    output_log = open_output(spark, output)
    seen_offsets = SEEN_OFFSETS.at(spark, f"{state}/seen")

    def process_batch(batch: MicroBatch) -> None:
        output_log.append(
            merge_seen(seen_offsets, batch.rows, batch.label), batch.label
        )

    return start(open_log(spark, source).stream(pace), state, pace, process_batch)
