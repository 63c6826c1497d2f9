"""DuckDB reference SQL for the event queries."""

from logfold.plans.sql_parts import format_timestamp_sql, json_object, long_hex, lower

ENCODED_EVENTS = f"""
SELECT event_id, lower(hex(user_id::VARCHAR)) AS key_hex, lower(hex(event_type)) AS text_hex,
    {long_hex("amount")} AS long_hex,
    json_object('name', user_id::VARCHAR, 'amount', amount, 'time', {format_timestamp_sql("ts")})::VARCHAR
        AS json_value
FROM (SELECT *, try_cast(trunc(value) AS BIGINT) AS amount FROM events)"""

PURCHASES_AND_SIGNUPS = f"""
SELECT event_id, ({json_object("props")})->>'k' AS new_key, user_id || ',' || kind AS new_value
FROM (SELECT *, {lower("event_type")} AS kind FROM events)
WHERE user_id IS NOT NULL AND kind IN ('purchase', 'signup')"""
