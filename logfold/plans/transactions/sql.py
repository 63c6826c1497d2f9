"""DuckDB reference SQL for the expected results of the transaction queries."""

from logfold.plans.sql_parts import (
    AMOUNT,
    SNAPSHOT_TIME,
    TRAINING_END,
    format_timestamp_sql,
    objects,
)

_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?(Z|[+-]\d\d:[0-5]\d)"
)
_EPOCH = "TIMESTAMP '1970-01-01 00:00:00'"

_VALIDATED = f"""(
SELECT *, make_timestamp(micros - (micros % 1000 + 1000) % 1000) AS event_time, CASE
    WHEN record_key IS NULL THEN 'null_key'
    WHEN record_value IS NULL THEN 'null_value'
    WHEN doc IS NULL THEN 'not_object'
    WHEN NOT json_exists(doc, '$.amount') THEN 'missing_amount'
    WHEN NOT json_exists(doc, '$.time') THEN 'missing_time'
    WHEN micros IS NULL THEN 'bad_time' END AS reason
FROM (SELECT *, CASE WHEN regexp_full_match(doc->>'time', '{_TIMESTAMP_PATTERN}')
    THEN epoch_us(try_cast(doc->>'time' AS TIMESTAMPTZ)) END AS micros
    FROM {objects("bank_transactions")}))"""

ACCEPTED = f"""(
SELECT log_offset, record_time, record_key AS account, {AMOUNT} AS amount, event_time,
    doc->>'name' AS payer_name
FROM {_VALIDATED} WHERE reason IS NULL)"""

EXCLUDED_RECORDS = f"""
SELECT log_offset, record_key, record_value, reason,
    if(reason IN ('null_key', 'null_value'), 'skipped', 'rejected') AS outcome
FROM {_VALIDATED} WHERE reason IS NOT NULL"""

TYPED_TRANSACTIONS = f"""
SELECT log_offset, account, amount, event_time, {format_timestamp_sql("event_time")} AS time_text,
    payer_name, payer_name IS NOT DISTINCT FROM account AS name_matches
FROM {ACCEPTED}"""

_BALANCES = f"""
SELECT account, count(*) AS txn_count, sum(amount)::BIGINT AS balance,
    greatest(max(event_time), {_EPOCH}) AS latest_time
FROM {ACCEPTED}"""

BALANCES = f"{_BALANCES} GROUP BY account"

BALANCES_AT_SNAPSHOT = (
    f"{_BALANCES} WHERE record_time < {SNAPSHOT_TIME} GROUP BY account"
)

RUNNING_BALANCES = f"""
SELECT log_offset, account, amount, count(*) OVER so_far AS txn_count,
    (sum(amount) OVER so_far)::BIGINT AS balance,
    greatest(max(event_time) OVER so_far, {_EPOCH}) AS latest_time
FROM {ACCEPTED} WINDOW so_far AS (PARTITION BY account ORDER BY log_offset)"""

BALANCE_UPDATES = f"""
SELECT log_offset, account, json_object(
    'count', txn_count, 'balance', balance, 'time', {format_timestamp_sql("latest_time")}
)::VARCHAR AS payload
FROM ({RUNNING_BALANCES})"""

LAST_BALANCE_UPDATES = f"""{BALANCE_UPDATES}
QUALIFY log_offset = max(log_offset) OVER (PARTITION BY account)"""

LATE_ARRIVALS = f"""
SELECT *, epoch_ms(stored_time) - epoch_ms(event_time) AS late_millis
FROM (SELECT log_offset, account, event_time, greatest({_EPOCH}, max(event_time) OVER (
    PARTITION BY account ORDER BY log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) AS stored_time FROM {ACCEPTED})
WHERE event_time < stored_time"""

DAILY_STATEMENTS = f"""
SELECT *, (sum(credits - debits) OVER so_far - credits + debits)::BIGINT AS opening_balance,
    (sum(credits - debits) OVER so_far)::BIGINT AS closing_balance
FROM (SELECT account, event_time::DATE AS statement_day, count(*) AS txn_count,
    sum(greatest(amount, 0))::BIGINT AS credits, (-sum(least(amount, 0)))::BIGINT AS debits
    FROM {ACCEPTED} GROUP BY ALL)
WINDOW so_far AS (PARTITION BY account ORDER BY statement_day)"""

HOURLY_TOTALS = f"""
SELECT date_trunc('hour', event_time) AS hour_start, count(*) AS txn_count,
    sum(amount)::BIGINT AS amount_sum, max(amount) AS largest_amount
FROM {ACCEPTED} GROUP BY ALL"""

AMOUNT_OUTLIERS = f"""
WITH profiles AS (
    SELECT account, avg(amount) AS usual_amount, stddev_samp(amount) AS spread
    FROM {ACCEPTED} WHERE record_time < {TRAINING_END}
    GROUP BY account HAVING count(*) >= 10 AND count(DISTINCT amount) > 1)
SELECT log_offset, account, amount, usual_amount, spread, (amount - usual_amount) / spread AS score
FROM {ACCEPTED} JOIN profiles USING (account)
WHERE record_time >= {TRAINING_END} AND abs(score) > 3"""

REPAIRED_BALANCES = f"""
WITH renamed AS (
    SELECT record_key AS account, reason IS NOT NULL AS is_repaired,
        if(json_exists(doc, '$.amount'), {AMOUNT}, {AMOUNT.replace("amount", "Amount")}) AS amount,
        if(json_exists(doc, '$.time'), doc->>'time', doc->>'timestamp') AS stated,
        if(regexp_full_match(stated, '{_TIMESTAMP_PATTERN}'), stated, stated || 'Z') AS zoned
    FROM {_VALIDATED}
    WHERE account IS NOT NULL AND (json_exists(doc, '$.amount') OR json_exists(doc, '$.Amount'))),
timed AS (
    SELECT *, epoch_us(try_cast(zoned AS TIMESTAMPTZ)) AS micros
    FROM renamed WHERE regexp_full_match(zoned, '{_TIMESTAMP_PATTERN}'))
SELECT account, count(*) AS txn_count, sum(amount)::BIGINT AS balance,
    make_timestamp(greatest(max(micros), 0) // 1000 * 1000) AS latest_time,
    count(*) FILTER (is_repaired) AS repaired_count,
    sum(if(is_repaired, amount, 0))::BIGINT AS repaired_amount
FROM timed WHERE micros IS NOT NULL GROUP BY account"""
