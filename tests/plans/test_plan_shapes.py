"""Test the physical plan properties that determine whether queries scale to large data."""

import re

import pytest

from logfold.plans.customers import queries as customers
from logfold.plans.markets import queries as markets
from logfold.plans.transactions import queries as transactions
from logfold.plans.users import queries as users
from logfold.plans.words import queries as words
from logfold.sources import workspace
from tests.support import get_physical_plan

SINGLE_SHUFFLE_QUERIES = [
    words.unicode_word_count,
    words.word_pair_counts,
    transactions.balance_changelog,
    transactions.late_transactions,
    transactions.approx_lateness_quantiles,
    users.user_table_at_time,
]


@pytest.fixture
def plan(spark, configure, datasets):
    configure("spark.sql.maxMetadataStringLength", 1000)
    return lambda query: get_physical_plan(query(spark, str(datasets / "sf0.001")))


@pytest.mark.parametrize(
    "query", SINGLE_SHUFFLE_QUERIES, ids=lambda query: query.__name__
)
def test_plan_has_one_scan_one_shuffle_and_no_python_udfs(plan, query):
    plan_text = plan(query)
    assert (plan_text.count("FileScan"), plan_text.count("Exchange")) == (1, 1)
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan_text)


def test_word_count_tokenizes_once_and_prunes_columns(plan):
    plan_text = plan(words.unicode_word_count)
    assert plan_text.count("regexp_extract_all") == 1
    assert "ReadSchema: struct<record_value:string>" in plan_text


def test_time_filter_is_pushed_down_to_scan(plan):
    assert "LessThanOrEqual(record_time" in plan(users.user_table_at_time)


def test_broadcast_join_with_small_history_does_not_shuffle_orders(plan):
    orders_side, _, _ = plan(markets.order_market_replay).partition("BroadcastExchange")
    assert "order_records" in orders_side and "Exchange" not in orders_side


def test_large_as_of_join_decodes_customers_once(plan, as_if_large, monkeypatch):
    plans, write_files = [], workspace.write_files
    monkeypatch.setattr(
        workspace,
        "write_files",
        lambda *args: plans.append(get_physical_plan(args[0])) or write_files(*args),
    )
    plans.append(plan(customers.customer_address_replay))
    assert "".join(plans).count("customer_records.parquet") == 1
    assert "from_json" not in plans[-1]
