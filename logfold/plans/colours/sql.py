"""DuckDB reference SQL for the expected results of the colour queries."""

from logfold.plans.sql_parts import select_first_per_key, log, lower

VALID_CHOICES = f"""
SELECT log_offset, record_time, split_part({lower("record_value")}, ',', 1) AS user_key,
    split_part({lower("record_value")}, ',', 2) AS colour
FROM {log("colour_choices")} WHERE colour IN ('green', 'blue', 'red')"""

USER_COLOURS = f"""
SELECT user_key, colour, log_offset, record_time
FROM {select_first_per_key("user_key", "log_offset DESC", f"({VALID_CHOICES})")}"""

COLOUR_COUNTS = f"""
SELECT colour, count(user_key) AS user_count
FROM (SELECT DISTINCT colour FROM ({VALID_CHOICES})) LEFT JOIN ({USER_COLOURS}) USING (colour)
GROUP BY colour"""

_WITH_PREVIOUS_COLOUR = f"""(SELECT *, lag(colour) OVER (PARTITION BY user_key ORDER BY log_offset) AS previous
    FROM ({VALID_CHOICES}))"""

COLOUR_DELTAS = f"""
SELECT *, (sum(delta) OVER (PARTITION BY colour ORDER BY log_offset))::BIGINT AS user_count
FROM (SELECT log_offset, colour, user_key, if(previous = colour, 0, 1) AS delta FROM {_WITH_PREVIOUS_COLOUR}
    UNION ALL SELECT log_offset, previous, user_key, -1 FROM {_WITH_PREVIOUS_COLOUR} WHERE previous <> colour)"""

COUNT_UPDATES = f"SELECT log_offset, colour, user_count FROM ({COLOUR_DELTAS})"

DAILY_COUNTS = f"""
WITH choices AS ({VALID_CHOICES}),
days AS (SELECT DISTINCT record_time::DATE AS snapshot_day FROM choices),
held AS (
    SELECT snapshot_day, user_key, arg_max(colour, log_offset) AS colour
    FROM days JOIN choices ON record_time::DATE <= snapshot_day GROUP BY ALL)
SELECT snapshot_day, colour, count(user_key) AS user_count
FROM (SELECT snapshot_day, unnest(['green', 'blue', 'red']) AS colour FROM days)
LEFT JOIN held USING (snapshot_day, colour) GROUP BY ALL"""

SWITCH_MATRIX = f"""
SELECT previous AS from_colour, colour AS to_colour, count(*) AS pair_count,
    count(DISTINCT user_key) AS user_count
FROM {_WITH_PREVIOUS_COLOUR} WHERE previous IS NOT NULL GROUP BY ALL"""
