"""DuckDB reference SQL for the expected results of the amount queries."""

from logfold.plans.sql_parts import decode_long_sql, long_hex

_VALID_AMOUNTS = f"""(
SELECT log_offset, record_key AS account, {decode_long_sql("record_value")} AS amount
FROM account_amounts WHERE account IS NOT NULL AND amount IS NOT NULL)"""

RUNNING_TOTALS = f"""
SELECT *, {long_hex("total")} AS total_hex
FROM (SELECT log_offset, account,
    (sum(amount) OVER (PARTITION BY account ORDER BY log_offset))::BIGINT AS total
    FROM {_VALID_AMOUNTS})"""

TOTALS = f"""
SELECT account, sum(amount)::BIGINT AS total, {long_hex("sum(amount)")} AS total_hex
FROM {_VALID_AMOUNTS} GROUP BY account"""

TOTALS_WITH_OFFSETS = f"""
SELECT account, sum(amount)::BIGINT AS total, max(log_offset) AS last_offset
FROM {_VALID_AMOUNTS} GROUP BY account"""

BALANCE_BANDS = f"""
SELECT band, count(total) AS account_count, coalesce(sum(total), 0)::BIGINT AS total_sum
FROM (SELECT unnest(['overdrawn', 'low', 'middle', 'high']) AS band)
LEFT JOIN ({TOTALS}) ON band = CASE
    WHEN total < 0 THEN 'overdrawn' WHEN total < 1000 THEN 'low'
    WHEN total < 10000 THEN 'middle' ELSE 'high' END
GROUP BY band"""

_GUARDED_CTE = f"""
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY account ORDER BY log_offset) AS step FROM {_VALID_AMOUNTS}),
guarded AS (
    SELECT *, greatest(amount, 0) AS balance, amount < 0 AS declined FROM numbered WHERE step = 1
    UNION ALL
    SELECT n.*, g.balance + if(g.balance + n.amount < 0, 0, n.amount), g.balance + n.amount < 0
    FROM guarded g JOIN numbered n ON n.account = g.account AND n.step = g.step + 1)"""

GUARDED_BALANCES = f"""{_GUARDED_CTE}
SELECT account, arg_max(balance, step) AS balance, count(*) FILTER (NOT declined) AS applied_count,
    count(*) FILTER (declined) AS declined_count,
    min(log_offset) FILTER (declined) AS first_declined_offset
FROM guarded GROUP BY account"""

DECLINES = f"{_GUARDED_CTE} SELECT log_offset, account, amount, balance FROM guarded WHERE declined"
