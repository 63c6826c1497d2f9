"""Compact a changelog to the latest record per key. Values are not parsed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from logfold.operators.changelog import compact_log
from logfold.operators.positions import (
    POSITIONS_SCHEMA,
    filter_after_offsets,
    get_max_offsets,
)
from logfold.sources.envelope import POSITION_COLUMNS, TEXT_LOG_SCHEMA
from logfold.sources.file_log import FileLog
from logfold.sources.logs import open_log
from logfold.sources.tables import StoredTable, TableSpec
from logfold.sources.workspace import materialize, scratch_scope


def run_compaction(spark: SparkSession, source: str, target: str) -> None:
    """Write a compacted copy of a log, including tombstones, to the new path `target`."""
    latest_records = compact_log(open_log(spark, source).read())
    FileLog(spark, target, TEXT_LOG_SCHEMA).write(
        latest_records.repartitionByRange(*POSITION_COLUMNS)
    )


@scratch_scope()
def run_incremental_compaction(
    spark: SparkSession,
    source: str,
    target: str,
    below_offset: int | None = None,
    partitions: int | None = None,
) -> None:
    """Merge unprocessed records into the compacted table at `target`, purging deleted keys.

    `source` only needs to contain the unprocessed records. Offsets are committed after the records
    are written, so a failure between the two causes the merge to be repeated, which is idempotent.

    A lagging partition may still deliver an older value for a deleted key. Tombstones are therefore
    retained, hidden from readers, until every partition has passed their offset. They are only
    purged if `partitions`, the log's partition count, is given.
    """
    records_table, offsets_table = _open_compaction_tables(spark, target)
    committed_offsets = offsets_table.read()
    new_records = filter_after_offsets(
        open_log(spark, source).read(), committed_offsets
    )
    if below_offset is not None:
        new_records = new_records.filter(col("log_offset") < below_offset)
    # Materialize offsets first so they cannot get ahead of the merge if the source is still growing.
    new_offsets = materialize(
        get_max_offsets(committed_offsets.union(new_records.select(*POSITION_COLUMNS)))
    )
    merged = compact_log(records_table.read().unionByName(new_records))
    partitions_seen, min_offset = new_offsets.agg(
        count("*"), F.min("log_offset")
    ).first()
    if partitions and partitions_seen >= partitions:
        merged = merged.filter(
            isnotnull("record_value") | (col("log_offset") > min_offset)
        )
    records_table.replace(merged)
    offsets_table.replace(new_offsets)


def read_compacted_records(spark: SparkSession, target: str) -> DataFrame:
    """Read the output of `run_incremental_compaction` at `target`, excluding tombstones."""
    records_table, _ = _open_compaction_tables(spark, target)
    return records_table.read().filter(isnotnull("record_value"))


def _open_compaction_tables(
    spark: SparkSession, target: str
) -> tuple[StoredTable, StoredTable]:
    return (
        TableSpec(TEXT_LOG_SCHEMA).at(spark, f"{target}/records"),
        TableSpec(POSITIONS_SCHEMA).at(spark, f"{target}/positions"),
    )
