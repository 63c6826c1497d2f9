"""DuckDB reference SQL for the serving query."""

from logfold.plans.sql_parts import LOG_ORDER_DESC, select_first_per_key, log, updates
from logfold.plans.transactions.sql import ACCEPTED

WEEKLY_TABLES = f"""
WITH weeks AS (
    SELECT DISTINCT date_trunc('week', record_time)::DATE AS week_start
    FROM (FROM {log("market_updates")} UNION ALL FROM {log("bank_transactions")})),
known AS (FROM weeks JOIN {updates("market_updates")} ON record_time < week_start + 7)
SELECT week_start, 'market' AS table_name, record_key AS entry_key, record_value AS market_value,
    NULL::BIGINT AS txn_count, NULL::BIGINT AS balance, NULL::TIMESTAMP AS latest_time
FROM {select_first_per_key("week_start, record_key", LOG_ORDER_DESC, "known")} WHERE doc IS NOT NULL
UNION ALL
SELECT week_start, 'balances', account, NULL, count(*), sum(amount)::BIGINT,
    greatest(max(event_time), TIMESTAMP '1970-01-01')
FROM weeks JOIN {ACCEPTED} ON record_time < week_start + 7 GROUP BY week_start, account"""
