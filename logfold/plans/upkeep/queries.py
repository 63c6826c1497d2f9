"""Queries that run the maintenance jobs on the relevant logs of a dataset."""

from pyspark.sql import DataFrame, SparkSession

from logfold.plans.dataset import get_middle_offset, read_log, table_path
from logfold.plans.upkeep import archive, audits, compaction, rewriting
from logfold.sources.envelope import POSITION_COLUMNS, METADATA_COLUMNS
from logfold.sources.logs import open_log
from logfold.sources.workspace import allocate_locations

JSON_LOGS = (
    "bank_transactions",
    "customer_records",
    "address_updates",
    "order_records",
    "market_updates",
    "user_purchases",
    "user_updates",
)

_ARCHIVE = "topic_archive"


def compact_user_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the user changelog to a new log, preserving offsets and tombstones."""
    [target] = allocate_locations(spark, "compacted")
    compaction.run_compaction(spark, table_path(data_dir, "user_updates"), target)
    return (
        open_log(spark, target)
        .read(spread=False)
        .select("record_key", *METADATA_COLUMNS, "record_value")
    )


def incremental_address_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the first half of the address changelog, then merge the second into the result."""
    [target] = allocate_locations(spark, "compacted")
    source = table_path(data_dir, "address_updates")
    middle_offset = get_middle_offset(spark, data_dir, "address_updates")
    compaction.run_incremental_compaction(
        spark, source, target, below_offset=middle_offset
    )
    compaction.run_incremental_compaction(spark, source, target)
    return compaction.read_compacted_records(spark, target).select(
        "record_key", *METADATA_COLUMNS, "record_value"
    )


def project_customer_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish customer records keyed by customer ID, keeping only the address ID and name."""
    target, quarantine = allocate_locations(spark, "projected", "quarantine")
    source = table_path(data_dir, "customer_records")
    selected_fields = ["address_id", "customer_name"]
    rewriting.run_projection(
        spark, source, target, quarantine, "customer_id", selected_fields
    )
    projected = open_log(spark, target).read(spread=False)
    return projected.selectExpr(
        *POSITION_COLUMNS, "record_key AS customer_key", "record_value AS payload"
    )


def rekey_customer_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rekey customers by address into four partitions and return their old and new positions."""
    [target] = allocate_locations(spark, "by_address")
    source = table_path(data_dir, "customer_records")
    rewriting.run_rekey(
        spark, source, target, "address_id", 4, ["customer_id", "customer_name"]
    )
    rekeyed = open_log(spark, target, rewriting.REKEYED_LOG_SCHEMA).read(spread=False)
    return rekeyed.selectExpr(
        "source_partition AS log_partition",
        "source_offset AS log_offset",
        "record_key AS address_key",
        "key_sequence",
        "log_partition AS new_partition",
        "log_offset AS new_offset",
    )


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the purchases into a deduplicated log."""
    output, state = allocate_locations(spark, "purchases", "state")
    source = table_path(data_dir, "user_purchases")
    rewriting.start_drop_redeliveries(spark, source, output, state).awaitTermination()
    return open_log(spark, output).read(spread=False)


def decode_topic_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the archive and return every record with its status, including quarantined ones."""
    tables, quarantine = allocate_locations(spark, "topics", "quarantine")
    archive.run_archive_decoding(
        spark, table_path(data_dir, _ARCHIVE), tables, quarantine
    )
    decoded = archive.DECODED.at(spark, tables).read()
    undecodable = archive.UNDECODABLE.at(spark, quarantine).read()
    all_records = decoded.unionByName(undecodable, allowMissingColumns=True)
    return all_records.select(
        "topic", *POSITION_COLUMNS, "status", "key_text", "value_text", "value_long"
    )


def log_health_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicates, offset gaps, nulls and late records for each archived partition."""
    return audits.audit_partition_health(
        read_log(spark, data_dir, _ARCHIVE, archive.ARCHIVE_SCHEMA)
    )


def split_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archived keys that span multiple partitions."""
    return audits.find_cross_partition_keys(
        read_log(spark, data_dir, _ARCHIVE, archive.ARCHIVE_SCHEMA)
    )


def json_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and types observed in the JSON logs."""
    return audits.profile_json_fields(
        {name: read_log(spark, data_dir, name) for name in JSON_LOGS}
    )
