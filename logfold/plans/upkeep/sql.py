"""DuckDB reference SQL for the expected results of the maintenance queries."""

from logfold.plans.customers.sql import CUSTOMERS
from logfold.plans.sql_parts import (
    LOG_ORDER_DESC,
    select_first_per_key,
    json_object,
    log,
    decode_long_sql,
    objects,
)
from logfold.plans.upkeep.queries import JSON_LOGS


def _build_compaction_sql(table: str) -> str:
    return f"""SELECT record_key, log_partition, log_offset, record_time, record_value
        FROM {select_first_per_key("record_key", LOG_ORDER_DESC, log(table))} WHERE record_key IS NOT NULL"""


COMPACTED_USERS = _build_compaction_sql("user_updates")

PURGED_ADDRESSES = (
    f"{_build_compaction_sql('address_updates')} AND record_value IS NOT NULL"
)

PROJECTED_CUSTOMERS = f"""
SELECT log_partition, log_offset, customer_id AS customer_key,
    json_object('address_id', address_key, 'customer_name', customer_name)::VARCHAR AS payload
FROM {CUSTOMERS}"""

DISTINCT_PURCHASES = f"""
SELECT DISTINCT log_partition, log_offset, record_time, record_key, record_value
FROM {log("user_purchases")}"""

DECODED_ARCHIVE = f"""
WITH read AS (
    SELECT DISTINCT *, try(decode(record_key)) AS key_text, try(decode(record_value)) AS text,
        {decode_long_sql("record_value")} AS number
    FROM topic_archive),
judged AS (
    SELECT *, CASE
        WHEN topic NOT IN ('notes', 'amounts', 'transactions') THEN 'unknown_topic'
        WHEN record_key IS NOT NULL AND key_text IS NULL THEN 'bad_key'
        WHEN record_value IS NULL THEN 'null_value'
        WHEN topic = 'notes' AND text IS NOT NULL OR topic = 'amounts' AND number IS NOT NULL
            OR topic = 'transactions' AND {json_object("text")} IS NOT NULL THEN 'ok'
        ELSE 'bad_value' END AS status
    FROM read)
SELECT topic, log_partition, log_offset, status, key_text,
    if(status = 'ok' AND topic <> 'amounts', text, NULL) AS value_text,
    if(status = 'ok' AND topic = 'amounts', number, NULL) AS value_long
FROM judged"""

PARTITION_HEALTH = """
WITH records AS (SELECT *, count(*) AS deliveries FROM topic_archive GROUP BY ALL),
followed AS (
    SELECT *, log_offset - lag(log_offset) OVER so_far - 1 AS gap,
        record_time < max(record_time) OVER so_far AS late
    FROM records WINDOW so_far AS (PARTITION BY topic, log_partition ORDER BY log_offset))
SELECT topic, log_partition, sum(deliveries)::BIGINT AS delivered_rows, count(*) AS record_count,
    min(log_offset) AS first_offset, max(log_offset) AS last_offset,
    last_offset - first_offset + 1 - record_count AS missing_offsets,
    coalesce(max(gap), 0) AS largest_gap, count(*) FILTER (record_key IS NULL) AS null_keys,
    count(*) FILTER (record_value IS NULL) AS null_values, count(*) FILTER (late) AS late_records
FROM followed GROUP BY topic, log_partition"""

CROSS_PARTITION_KEYS = """
SELECT topic, lower(hex(record_key)) AS key_hex, count(*)::INT AS partition_count,
    sum(n)::BIGINT AS record_count,
    first(log_partition ORDER BY n DESC, log_partition) AS home_partition,
    (sum(n) - max(n))::BIGINT AS stray_records
FROM (SELECT topic, record_key, log_partition, count(DISTINCT log_offset) AS n
    FROM topic_archive WHERE record_key IS NOT NULL GROUP BY ALL)
GROUP BY topic, record_key HAVING count(*) > 1"""

_ALL_OBJECTS = " UNION ALL ".join(
    f"SELECT '{name}' AS log_name, record_time, doc FROM {objects(name)}"
    for name in JSON_LOGS
)

JSON_FIELD_PROFILE = f"""
SELECT log_name, member_name,
    CASE WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind) END AS json_type,
    count(*) AS row_count, min(record_time) AS first_time, max(record_time) AS last_time
FROM (SELECT *, json_type(doc, '/' || member_name) AS kind
    FROM (SELECT *, unnest(json_keys(doc)) AS member_name FROM ({_ALL_OBJECTS})))
GROUP BY ALL"""
