"""DuckDB reference SQL for the word queries."""

from logfold.plans.sql_parts import log, lower


def _tokenize_sql(text: str) -> str:
    return rf"""CASE WHEN {text} = '' THEN ['']
        WHEN regexp_matches({lower(text)}, '\w')
        THEN regexp_split_to_array(regexp_replace({lower(text)}, '\W+$', ''), '\W+') END"""


_WORDS = rf"regexp_extract_all({lower('record_value')}, '\w+')"

WORD_COUNTS = f"""
SELECT word, count(*) AS word_count
FROM (SELECT unnest({_tokenize_sql("record_value")}) AS word FROM text_lines) GROUP BY word"""

DOCUMENT_WORD_COUNTS = f"""
SELECT word, count(*) AS word_count
FROM (SELECT unnest({_tokenize_sql("text")}) AS word FROM documents) GROUP BY word"""

WEEKLY_WORD_COUNTS = f"""
SELECT week_start, word,
    (sum(count(*)) OVER (PARTITION BY word ORDER BY week_start))::BIGINT AS word_count
FROM (SELECT date_trunc('week', record_time)::DATE AS week_start,
    unnest({_tokenize_sql("record_value")}) AS word FROM {log("text_lines")})
GROUP BY week_start, word"""

TOP_WORDS = f"""
SELECT (row_number() OVER (ORDER BY count(*) DESC, word))::INT AS word_rank, word,
    count(*) AS word_count
FROM (SELECT unnest({_WORDS}) AS word FROM text_lines) GROUP BY word QUALIFY word_rank <= 100"""

LINE_TOKENS = f"""
SELECT log_partition, log_offset, (generate_subscripts(tokens, 1) - 1)::INT AS token_index,
    record_key, unnest(tokens) AS word
FROM (SELECT *, {_tokenize_sql("record_value")} AS tokens FROM text_lines)"""

UNICODE_WORD_COUNTS = rf"""
SELECT word, count(*) AS word_count, count(DISTINCT (log_partition, log_offset)) AS line_count
FROM (SELECT log_partition, log_offset,
    unnest(regexp_extract_all({lower("record_value")}, '[\pL\pM\p{{Nd}}_]+')) AS word
    FROM text_lines)
GROUP BY word"""

WORD_PAIR_COUNTS = f"""
SELECT first_word, second_word, count(*) AS pair_count
FROM (SELECT unnest(words) AS first_word, unnest(words[2:]) AS second_word
    FROM (SELECT {_WORDS} AS words FROM text_lines))
WHERE second_word IS NOT NULL GROUP BY ALL"""
