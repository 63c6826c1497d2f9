"""DuckDB SQL fragments shared by the reference queries in the `sql` modules.

Tables are read through views of the same name. Timestamps are returned as timezone-naive UTC.
"""

SNAPSHOT_TIME = "TIMESTAMP '2024-03-16 00:00:00'"
TRAINING_END = "TIMESTAMP '2024-03-24 00:00:00'"

LOG_ORDER_DESC = "log_offset DESC, log_partition DESC"
TIME_ORDER_DESC = f"record_time DESC, {LOG_ORDER_DESC}"

AMOUNT = """CASE json_type(doc, '$.amount')
    WHEN 'BOOLEAN' THEN ((doc->>'amount') = 'true')::BIGINT
    ELSE coalesce(try_cast(trunc(try_cast(doc->>'amount' AS DECIMAL(38, 12))) AS BIGINT), 0) END"""


def log(table: str) -> str:
    """Select a log with `record_time` converted to a timezone-naive timestamp."""
    return f"(SELECT * REPLACE (make_timestamp(epoch_us(record_time)) AS record_time) FROM {table})"


def json_object(expr: str) -> str:
    """Return SQL that evaluates to `expr` if it is a JSON object, and to null otherwise."""
    return f"CASE WHEN json_valid({expr}) THEN if(json_type({expr}) = 'OBJECT', {expr}, NULL) END"


def objects(table: str) -> str:
    """Select a log with a `doc` column holding the record value if it is a JSON object."""
    return f"(SELECT *, {json_object('record_value')} AS doc FROM {log(table)})"


def updates(table: str) -> str:
    """Select a changelog's valid, deduplicated updates. A null `doc` marks a tombstone."""
    return f"""(SELECT DISTINCT * FROM {objects(table)}
        WHERE record_key IS NOT NULL AND (record_value IS NULL OR doc IS NOT NULL))"""


def select_first_per_key(key: str, order_by: str, relation: str) -> str:
    """Select the first row of `relation` for each `key`, ordered by `order_by`."""
    return f"(FROM {relation} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1)"


def select_current_rows(
    table: str, where: str = "true", order_by: str = LOG_ORDER_DESC
) -> str:
    """Select the latest update per key among those matching `where`, then drop tombstones."""
    latest_updates = select_first_per_key(
        "record_key", order_by, f"(FROM {updates(table)} WHERE {where})"
    )
    return f"(FROM {latest_updates} WHERE doc IS NOT NULL)"


def select_version_history(table: str) -> str:
    """Select the last update in log order for each key and timestamp."""
    return select_first_per_key(
        "record_key, record_time", LOG_ORDER_DESC, updates(table)
    )


def lower(expr: str) -> str:
    """Lowercase `expr` with the full Unicode mapping for U+0130, which DuckDB would shorten."""
    return f"lower(replace({expr}, chr(304), 'i' || chr(775)))"


def decode_long_sql(expr: str) -> str:
    """Decode 8 big-endian bytes as a signed long."""
    unsigned = f"('0x' || hex({expr}))::UBIGINT::HUGEINT"
    signed = f"(({unsigned} + {2**63}) % {2**64} - {2**63})::BIGINT"
    return f"CASE WHEN octet_length({expr}) = 8 THEN {signed} END"


def long_hex(expr: str) -> str:
    """Hex-encode a number as a signed 8-byte big-endian long."""
    return f"lower(lpad(hex(({expr})::BIGINT), 16, '0'))"


def format_timestamp_sql(expr: str) -> str:
    """Format a timestamp as ISO-8601, including milliseconds unless they are zero."""
    return f"replace(strftime({expr}, '%Y-%m-%dT%H:%M:%S.%gZ'), '.000Z', 'Z')"
