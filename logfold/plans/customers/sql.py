"""DuckDB reference SQL for the expected results of the customer queries."""

from logfold.plans.sql_parts import (
    SNAPSHOT_TIME,
    select_current_rows,
    select_first_per_key,
    objects,
    select_version_history,
    updates,
)

_UPDATES = "address_updates"

CUSTOMERS = f"""(
SELECT log_partition, log_offset, record_time, doc->>'customer_id' AS customer_id,
    doc->>'customer_name' AS customer_name, doc->>'address_id' AS address_key
FROM {objects("customer_records")}
WHERE list_has_all(json_keys(doc), ['customer_id', 'customer_name', 'address_id']))"""

_CUSTOMERS_WITH_ID = f"(FROM {CUSTOMERS} WHERE customer_id IS NOT NULL)"

_LATEST_CUSTOMERS = select_first_per_key(
    "customer_id",
    "record_time DESC, log_partition DESC, log_offset DESC",
    _CUSTOMERS_WITH_ID,
)

_AS_OF_JOIN = f"""(
SELECT c.*, a.record_time AS version_time, a.doc AS seen
FROM {CUSTOMERS} c ASOF LEFT JOIN {select_version_history(_UPDATES)} a
ON c.address_key = a.record_key AND c.record_time >= a.record_time)"""

ENRICHED_CUSTOMERS = f"""
SELECT log_partition, log_offset, address_key, seen->>'address_name' AS address_name,
    seen->>'address_id' AS address_id, customer_name, customer_id
FROM {_AS_OF_JOIN}"""

ENRICHED_ON_WEEKLY_ARRIVAL = f"""
SELECT c.log_partition, c.log_offset, address_key, doc->>'address_name' AS address_name,
    doc->>'address_id' AS address_id, customer_name, customer_id
FROM {CUSTOMERS} c LEFT JOIN {updates(_UPDATES)} a ON address_key = record_key
    AND date_trunc('week', a.record_time) <= date_trunc('week', c.record_time)
QUALIFY row_number() OVER (
    PARTITION BY c.log_partition, c.log_offset ORDER BY a.log_offset DESC, a.log_partition DESC
) = 1"""

EXPLAINED_ENRICHMENT = f"""
SELECT log_partition, log_offset, customer_id, address_key, CASE
    WHEN address_key IS NULL THEN 'no_key'
    WHEN address_key NOT IN (SELECT record_key FROM {updates(_UPDATES)}) THEN 'unknown'
    WHEN version_time IS NULL THEN 'too_early'
    WHEN seen IS NULL THEN 'deleted'
    ELSE 'matched' END AS status, version_time, seen->>'address_name' AS address_name
FROM {_AS_OF_JOIN}"""

STALE_ENRICHMENTS = f"""
SELECT c.log_partition, c.log_offset, customer_id, address_key, seen->>'address_name' AS name_then,
    doc->>'address_name' AS name_now
FROM {_AS_OF_JOIN} c LEFT JOIN {select_current_rows(_UPDATES)} ON address_key = record_key
WHERE name_then IS DISTINCT FROM name_now"""

CUSTOMER_VIEW = f"""
SELECT customer_id, customer_name, address_key, doc IS NOT NULL AS address_found,
    doc->>'address_name' AS address_name
FROM {_LATEST_CUSTOMERS} LEFT JOIN {select_current_rows(_UPDATES)} ON address_key = record_key"""

OCCUPANCY = f"""
SELECT address_key, count(log_offset) AS current_customers, count(*) AS ever_customers
FROM (SELECT DISTINCT customer_id, address_key FROM {_CUSTOMERS_WITH_ID})
LEFT JOIN {_LATEST_CUSTOMERS} USING (customer_id, address_key)
WHERE address_key IS NOT NULL GROUP BY address_key"""

CURRENT_ADDRESSES = f"""
SELECT record_key AS address_key, log_partition, log_offset, record_time,
    doc->>'address_id' AS address_id, doc->>'address_name' AS address_name
FROM {select_current_rows(_UPDATES)}"""

_NON_NULL_UPDATES = f"(FROM {updates(_UPDATES)} WHERE doc IS NOT NULL)"

FIRST_ADDRESSES = f"""
SELECT record_key AS address_key, log_partition, log_offset, record_time,
    doc->>'address_name' AS address_name
FROM {select_first_per_key("record_key", "log_offset, log_partition", _NON_NULL_UPDATES)}"""

RENAMED_ADDRESSES = f"""
SELECT record_key AS address_key,
    CASE WHEN a.doc IS NULL THEN 'inserted' WHEN b.doc IS NULL THEN 'deleted' ELSE 'updated' END
        AS change_kind,
    a.doc->>'address_name' AS old_name, b.doc->>'address_name' AS new_name
FROM {select_current_rows(_UPDATES, f"record_time < {SNAPSHOT_TIME}")} a
FULL JOIN {select_current_rows(_UPDATES)} b USING (record_key)
WHERE change_kind <> 'updated' OR old_name IS DISTINCT FROM new_name"""

ADDRESS_HISTORY = f"""
SELECT record_key AS address_key, record_time AS valid_from,
    lead(record_time) OVER (PARTITION BY record_key ORDER BY record_time) AS valid_to,
    doc->>'address_id' AS address_id, doc->>'address_name' AS address_name
FROM {select_version_history(_UPDATES)} QUALIFY doc IS NOT NULL"""
