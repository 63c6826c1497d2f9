"""Compare every query that can be expressed in SQL against its reference SQL run in DuckDB."""

import pytest

from logfold.plans.amounts import queries as amounts
from logfold.plans.amounts import sql as amounts_sql
from logfold.plans.colours import queries as colours
from logfold.plans.colours import sql as colours_sql
from logfold.plans.customers import queries as customers
from logfold.plans.customers import sql as customers_sql
from logfold.plans.events import queries as events
from logfold.plans.events import sql as events_sql
from logfold.plans.markets import queries as markets
from logfold.plans.markets import sql as markets_sql
from logfold.plans.serving import queries as serving
from logfold.plans.serving import sql as serving_sql
from logfold.plans.transactions import queries as transactions
from logfold.plans.transactions import sql as transactions_sql
from logfold.plans.upkeep import queries as upkeep
from logfold.plans.upkeep import sql as upkeep_sql
from logfold.plans.users import queries as users
from logfold.plans.users import sql as users_sql
from logfold.plans.words import queries as words
from logfold.plans.words import sql as words_sql
from tests.support import assert_matches_sql

pytestmark = pytest.mark.slow

SQL_BY_QUERY = {
    words.word_count_job: words_sql.WORD_COUNTS,
    words.word_count_flushes: words_sql.WEEKLY_WORD_COUNTS,
    words.stream_top_words: words_sql.TOP_WORDS,
    words.tokenize_lines: words_sql.LINE_TOKENS,
    words.document_word_count: words_sql.DOCUMENT_WORD_COUNTS,
    words.unicode_word_count: words_sql.UNICODE_WORD_COUNTS,
    words.word_pair_counts: words_sql.WORD_PAIR_COUNTS,
    colours.favourite_colour_job: colours_sql.COUNT_UPDATES,
    colours.stream_clean_colour_choices: colours_sql.VALID_CHOICES,
    colours.user_colour_table: colours_sql.USER_COLOURS,
    colours.colour_counts_backfill: colours_sql.COLOUR_COUNTS,
    colours.colour_count_changelog: colours_sql.COLOUR_DELTAS,
    colours.daily_colour_counts: colours_sql.DAILY_COUNTS,
    colours.colour_switch_matrix: colours_sql.SWITCH_MATRIX,
    transactions.bank_balance_job: transactions_sql.BALANCE_UPDATES,
    transactions.compacted_balance_log: transactions_sql.LAST_BALANCE_UPDATES,
    transactions.transaction_repair_job: transactions_sql.REPAIRED_BALANCES,
    transactions.stream_balance_table: transactions_sql.BALANCES,
    transactions.balance_state_snapshot: transactions_sql.BALANCES_AT_SNAPSHOT,
    transactions.stream_hourly_transaction_totals: transactions_sql.HOURLY_TOTALS,
    transactions.transaction_ingest: transactions_sql.TYPED_TRANSACTIONS,
    transactions.transaction_rejects: transactions_sql.EXCLUDED_RECORDS,
    transactions.balance_backfill: transactions_sql.BALANCES,
    transactions.balance_changelog: transactions_sql.RUNNING_BALANCES,
    transactions.late_transactions: transactions_sql.LATE_ARRIVALS,
    transactions.daily_account_statements: transactions_sql.DAILY_STATEMENTS,
    transactions.unusual_transactions: transactions_sql.AMOUNT_OUTLIERS,
    amounts.running_sum_job: amounts_sql.RUNNING_TOTALS,
    amounts.sum_restore_from_changelog: amounts_sql.TOTALS_WITH_OFFSETS,
    amounts.stream_overdraft_declines: amounts_sql.DECLINES,
    amounts.stream_balance_bands: amounts_sql.BALANCE_BANDS,
    amounts.amount_totals: amounts_sql.TOTALS,
    amounts.overdraft_guard_fold: amounts_sql.GUARDED_BALANCES,
    customers.customer_address_job: customers_sql.ENRICHED_CUSTOMERS,
    customers.live_arrival_enrichment: customers_sql.ENRICHED_ON_WEEKLY_ARRIVAL,
    customers.stream_customer_address_view: customers_sql.CUSTOMER_VIEW,
    customers.stream_new_address_keys: customers_sql.FIRST_ADDRESSES,
    customers.latest_address_table: customers_sql.CURRENT_ADDRESSES,
    customers.address_snapshot_diff: customers_sql.RENAMED_ADDRESSES,
    customers.address_version_history: customers_sql.ADDRESS_HISTORY,
    customers.customer_address_replay: customers_sql.EXPLAINED_ENRICHMENT,
    customers.stale_customer_enrichments: customers_sql.STALE_ENRICHMENTS,
    customers.customers_per_address: customers_sql.OCCUPANCY,
    markets.market_table_job: markets_sql.CURRENT_ENTRIES,
    markets.stream_new_market_entries: markets_sql.WEEKLY_NEW_ENTRIES,
    markets.order_market_job: markets_sql.ENRICHED_ORDERS,
    markets.stream_order_market_refresh: markets_sql.ENRICHED_ON_WEEKLY_ARRIVAL,
    markets.stream_orders_per_model: markets_sql.ORDERS_PER_MODEL,
    markets.new_market_entries: markets_sql.DAILY_NEW_ENTRIES,
    markets.entries_per_manufacturer: markets_sql.MANUFACTURER_COUNTS,
    markets.order_market_replay: markets_sql.ENRICHED_ORDERS_AS_OF,
    serving.named_running_tables: serving_sql.WEEKLY_TABLES,
    users.purchase_user_job: users_sql.INNER_AND_LEFT_PURCHASES,
    users.stream_purchase_user_refresh: users_sql.PURCHASES_ON_WEEKLY_ARRIVAL,
    users.stream_purchase_sessions: users_sql.PURCHASE_SESSIONS,
    users.stream_users_per_city: users_sql.USERS_PER_CITY,
    users.user_table_merge: users_sql.CURRENT_USERS,
    users.user_table_at_time: users_sql.USERS_AT_SNAPSHOT,
    users.user_city_deltas: users_sql.CITY_DELTAS,
    users.purchase_user_backfill: users_sql.PURCHASES_WITH_USERS,
    users.purchase_market_lookup: users_sql.PURCHASES_WITH_ENTRIES,
    users.daily_spend_per_city: users_sql.DAILY_CITY_SPEND,
    users.spend_per_favourite_colour: users_sql.COLOUR_SPEND,
    upkeep.compact_user_log: upkeep_sql.COMPACTED_USERS,
    upkeep.incremental_address_compaction: upkeep_sql.PURGED_ADDRESSES,
    upkeep.project_customer_fields: upkeep_sql.PROJECTED_CUSTOMERS,
    upkeep.stream_drop_redeliveries: upkeep_sql.DISTINCT_PURCHASES,
    upkeep.decode_topic_archive: upkeep_sql.DECODED_ARCHIVE,
    upkeep.log_health_audit: upkeep_sql.PARTITION_HEALTH,
    upkeep.split_key_audit: upkeep_sql.CROSS_PARTITION_KEYS,
    upkeep.json_field_profile: upkeep_sql.JSON_FIELD_PROFILE,
    events.encode_event_records: events_sql.ENCODED_EVENTS,
    events.custom_event_transform: events_sql.PURCHASES_AND_SIGNUPS,
}

parametrize_queries = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


@parametrize_queries
def test_matches_sql_on_sample_dataset(spark, datasets, query):
    dataset = datasets / "sf0.01"
    assert_matches_sql(query(spark, str(dataset)), SQL_BY_QUERY[query], dataset)


@parametrize_queries
def test_matches_sql_on_messy_skewed_logs_with_large_data_plans(
    spark, as_if_large, messy, query
):
    assert_matches_sql(query(spark, str(messy)), SQL_BY_QUERY[query], messy)
