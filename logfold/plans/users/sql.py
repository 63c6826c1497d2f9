"""DuckDB reference SQL for the user queries."""

from logfold.plans.colours.sql import USER_COLOURS
from logfold.plans.markets.sql import ENTRY_FIELDS
from logfold.plans.sql_parts import (
    AMOUNT,
    TIME_ORDER_DESC,
    LOG_ORDER_DESC,
    SNAPSHOT_TIME,
    select_current_rows,
    select_first_per_key,
    log,
    objects,
    select_version_history,
    updates,
)

_UPDATES = "user_updates"
_PROFILE_FIELDS = (
    "u.doc->>'name' AS user_name, u.doc->>'city' AS city, u.doc->>'tier' AS tier"
)
_PURCHASES = f"(SELECT DISTINCT * FROM {objects('user_purchases')} WHERE record_value IS NOT NULL)"

_AMOUNTS = f"""(SELECT record_time, record_key AS user_key, {AMOUNT} AS amount FROM {_PURCHASES}
    WHERE record_key IS NOT NULL AND json_exists(doc, '$.amount'))"""

_SPEND_AGGREGATES = """count(*) AS purchase_count, count(DISTINCT user_key) AS buyer_count,
    sum(amount)::BIGINT AS spend"""

INNER_AND_LEFT_PURCHASES = f"""
WITH joined AS (
    SELECT p.log_partition, p.log_offset, record_key AS user_key, p.record_value AS purchase_value,
        u.record_value AS user_value
    FROM user_purchases p LEFT JOIN {select_current_rows(_UPDATES)} u USING (record_key)
    WHERE p.record_value IS NOT NULL)
SELECT 'left' AS join_kind, * FROM joined
UNION ALL SELECT 'inner', * FROM joined WHERE user_value IS NOT NULL"""

CURRENT_USERS = f"SELECT record_key AS user_key, log_offset, {_PROFILE_FIELDS} FROM {select_current_rows(_UPDATES)} u"

USERS_AT_SNAPSHOT = f"""
SELECT record_key AS user_key, record_time AS updated_at, {_PROFILE_FIELDS}
FROM {select_current_rows(_UPDATES, f"record_time <= {SNAPSHOT_TIME}", TIME_ORDER_DESC)} u"""

USERS_PER_CITY = f"""
SELECT city, count(user_key) AS user_count
FROM (SELECT DISTINCT doc->>'city' AS city FROM {updates(_UPDATES)})
LEFT JOIN ({CURRENT_USERS}) USING (city) WHERE city IS NOT NULL GROUP BY city"""

CITY_DELTAS = f"""
WITH moved AS (
    SELECT log_partition, log_offset, record_key AS user_key, doc->>'city' AS city,
        lag(doc->>'city') OVER (PARTITION BY record_key ORDER BY log_offset, log_partition) AS was
    FROM {updates(_UPDATES)})
SELECT log_partition, log_offset, city, user_key, if(was = city, 0, 1) AS delta
FROM moved WHERE city IS NOT NULL
UNION ALL SELECT log_partition, log_offset, was, user_key, -1
FROM moved WHERE was IS NOT NULL AND was IS DISTINCT FROM city"""

PURCHASES_WITH_USERS = f"""
SELECT p.log_partition, p.log_offset, record_key AS user_key, p.doc->>'purchase_id' AS purchase_id,
    u.doc IS NOT NULL AS user_found, {_PROFILE_FIELDS}
FROM {_PURCHASES} p LEFT JOIN {select_current_rows(_UPDATES)} u USING (record_key)"""

PURCHASES_WITH_ENTRIES = f"""
SELECT p.log_partition, p.log_offset, p.record_key AS user_key,
    p.doc->>'purchase_id' AS purchase_id, m.record_key AS market_key, {ENTRY_FIELDS}
FROM {_PURCHASES} p JOIN {select_current_rows("market_updates")} m ON (p.doc->>'market_key') = m.record_key"""

DAILY_CITY_SPEND = f"""
SELECT p.record_time::DATE AS purchase_day, u.doc->>'city' AS city, {_SPEND_AGGREGATES}
FROM {_AMOUNTS} p ASOF JOIN {select_version_history(_UPDATES)} u
ON user_key = record_key AND p.record_time >= u.record_time
WHERE city IS NOT NULL GROUP BY ALL"""

COLOUR_SPEND = f"""
SELECT coalesce(c.colour, 'none') AS colour, {_SPEND_AGGREGATES}
FROM {_AMOUNTS} LEFT JOIN ({USER_COLOURS}) c USING (user_key) GROUP BY ALL"""

_WEEK_START = "date_trunc('week', record_time)::DATE"


def _build_weekly_users_sql(log_name: str) -> str:
    """Build SQL for the non-deleted users at the end of each week with records in `log_name`."""
    cumulative_updates = f"""(FROM (SELECT DISTINCT {_WEEK_START} AS week_start FROM {log(log_name)})
        JOIN {updates(_UPDATES)} ON record_time < week_start + 7)"""
    latest = select_first_per_key(
        "week_start, record_key", LOG_ORDER_DESC, cumulative_updates
    )
    return f"(FROM {latest} WHERE doc IS NOT NULL)"


PURCHASES_ON_WEEKLY_ARRIVAL = f"""
WITH joined AS (
    SELECT p.log_partition, p.log_offset, record_key AS user_key, p.record_value AS purchase_value,
        u.record_value AS user_value
    FROM (SELECT *, {_WEEK_START} AS week_start FROM {log("user_purchases")}) p
    LEFT JOIN {_build_weekly_users_sql("user_purchases")} u USING (week_start, record_key)
    WHERE p.record_value IS NOT NULL)
SELECT 'left' AS join_kind, * FROM joined
UNION ALL SELECT 'inner', * FROM joined WHERE user_value IS NOT NULL"""

WEEKLY_CITY_CHANGES = f"""
WITH weeks AS (SELECT DISTINCT {_WEEK_START} AS week_start FROM {log(_UPDATES)}),
residents AS (SELECT week_start, doc->>'city' AS city, record_key FROM {_build_weekly_users_sql(_UPDATES)})
SELECT week_start, city, count(record_key) AS user_count
FROM (FROM weeks, (SELECT DISTINCT city FROM residents WHERE city IS NOT NULL))
LEFT JOIN residents USING (week_start, city) GROUP BY week_start, city
QUALIFY user_count <> lag(user_count, 1, 0) OVER (PARTITION BY city ORDER BY week_start)"""

PURCHASE_SESSIONS = f"""
WITH marked AS (
    SELECT *, record_time > INTERVAL 30 MINUTE
        + lag(record_time) OVER (PARTITION BY user_key ORDER BY record_time) AS opens
    FROM {_AMOUNTS}),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_key ORDER BY record_time) AS number
    FROM marked)
SELECT user_key, min(record_time) AS session_start, max(record_time) AS session_end,
    count(*) AS purchase_count, sum(amount)::BIGINT AS spend
FROM numbered GROUP BY user_key, number"""
