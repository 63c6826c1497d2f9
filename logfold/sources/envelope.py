"""Envelope columns shared by all logs, and the sort orders used to apply their records."""

# Partition and offset uniquely identify a record. Rows that share both are duplicates.
POSITION_COLUMNS = ("log_partition", "log_offset")
METADATA_COLUMNS = (*POSITION_COLUMNS, "record_time")

# Write order and event-time order for a key's updates.
LOG_ORDER = ("log_offset", "log_partition")
TIME_ORDER = ("record_time", *LOG_ORDER)

# Sort order for rekeyed records, whose offsets are not comparable across source partitions.
REKEYED_ORDER = ("record_time", *POSITION_COLUMNS)

METADATA_SCHEMA = "log_partition int, log_offset bigint, record_time timestamp_ltz"
TEXT_LOG_SCHEMA = f"{METADATA_SCHEMA}, record_key string, record_value string"
NUMBER_LOG_SCHEMA = f"{METADATA_SCHEMA}, record_key string, record_value binary"
BINARY_LOG_SCHEMA = f"{METADATA_SCHEMA}, record_key binary, record_value binary"


def build_quarantine_schema(log_schema: str) -> str:
    """Return the schema for rejected records: the original columns plus `log_name` and `reason`."""
    return f"{log_schema}, log_name string, reason string"
