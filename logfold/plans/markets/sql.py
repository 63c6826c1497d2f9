"""DuckDB reference SQL for the market queries."""

from logfold.plans.sql_parts import (
    LOG_ORDER_DESC,
    select_current_rows,
    select_first_per_key,
    objects,
    select_version_history,
    updates,
)

_UPDATES = "market_updates"

ENTRY_FIELDS = """m.doc->>'manufacturer_text' AS manufacturer_text,
    m.doc->>'model_text' AS model_text, m.doc->>'submodel_text' AS submodel_text"""

ORDERS = f"""(
SELECT log_partition, log_offset, record_time, record_key AS market_key, doc->>'order' AS order_text
FROM {objects("order_records")} WHERE json_exists(doc, '$.order'))"""

_ENRICHED_SELECT = (
    f"SELECT o.log_partition, o.log_offset, market_key, order_text, {ENTRY_FIELDS}"
)

CURRENT_ENTRIES = f"""
SELECT record_key AS market_key, log_offset, record_value AS market_value, {ENTRY_FIELDS}
FROM {select_current_rows(_UPDATES)} m"""

ENRICHED_ORDERS = f"""{_ENRICHED_SELECT}
FROM {ORDERS} o JOIN {select_current_rows(_UPDATES)} m ON market_key = record_key"""

ENRICHED_ORDERS_AS_OF = f"""{_ENRICHED_SELECT}
FROM {ORDERS} o ASOF JOIN {select_version_history(_UPDATES)} m
ON market_key = record_key AND o.record_time >= m.record_time WHERE m.doc IS NOT NULL"""

ENRICHED_ON_WEEKLY_ARRIVAL = f"""{_ENRICHED_SELECT}
FROM {ORDERS} o JOIN {updates(_UPDATES)} m ON market_key = record_key
    AND date_trunc('week', m.record_time) <= date_trunc('week', o.record_time)
QUALIFY m.doc IS NOT NULL AND row_number() OVER (
    PARTITION BY o.log_partition, o.log_offset ORDER BY m.log_offset DESC, m.log_partition DESC
) = 1"""

ORDERS_PER_MODEL = f"""
SELECT manufacturer_text, model_text, count(*) AS order_count FROM ({ENRICHED_ORDERS})
WHERE manufacturer_text IS NOT NULL AND model_text IS NOT NULL GROUP BY ALL"""

MANUFACTURER_COUNTS = f"""
SELECT manufacturer_text, count(market_key) AS entry_count,
    count(DISTINCT model_text) AS model_count
FROM (SELECT DISTINCT doc->>'manufacturer_text' AS manufacturer_text FROM {updates(_UPDATES)})
LEFT JOIN ({CURRENT_ENTRIES}) USING (manufacturer_text)
WHERE manufacturer_text IS NOT NULL GROUP BY ALL"""


def _build_new_entries_sql(period: str, period_column: str) -> str:
    period_start = f"date_trunc('{period}', record_time)::DATE"
    latest_updates = select_first_per_key("place, record_key", LOG_ORDER_DESC, "known")
    return f"""
    WITH periods AS (
        SELECT {period_column}, row_number() OVER (ORDER BY {period_column}) AS place
        FROM (SELECT DISTINCT {period_start} AS {period_column} FROM {updates(_UPDATES)})),
    known AS (FROM periods JOIN {updates(_UPDATES)} ON {period_start} <= {period_column}),
    snapshots AS (FROM {latest_updates} WHERE doc IS NOT NULL)
    SELECT {period_column}, record_key AS market_key, record_value AS market_value FROM snapshots a
    ANTI JOIN snapshots b ON a.record_key = b.record_key AND a.place = b.place + 1"""


DAILY_NEW_ENTRIES = _build_new_entries_sql("day", "snapshot_day")

WEEKLY_NEW_ENTRIES = _build_new_entries_sql("week", "week_start")
