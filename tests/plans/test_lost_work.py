"""Jobs that lose, after every write, all that an executor holds: its cached blocks and shuffles."""

import pytest

from logfold.plans.amounts import queries as amounts
from logfold.plans.customers import queries as customers
from logfold.plans.transactions import queries as transactions
from logfold.plans.upkeep import queries as upkeep
from logfold.plans.users import queries as users
from logfold.settings import CACHE_BYTES
from logfold.sources.folders import Folder
from tests.plans.test_against_sql import SQL_BY_QUERY
from tests.support import assert_matches_sql

QUERIES = [
    transactions.bank_balance_job,
    amounts.running_sum_job,
    customers.customer_address_job,
    users.purchase_user_job,
    users.stream_purchase_user_refresh,
    upkeep.decode_topic_archive,
]


def drop_executor_data(spark):
    """Drop all cached blocks and shuffle output, and return how many of either were hit."""
    context = spark.sparkContext._jsc.sc()
    caches = [cache.id() for cache in context.getRDDStorageInfo()]
    for cache in caches:
        context.env().blockManager().master().removeRdd(cache, True)
    shuffles = context.env().mapOutputTracker()
    latest = context.newShuffleId()
    outputs = sum(
        map(shuffles.getNumAvailableOutputs, range(max(latest - 10, 0), latest))
    )
    shuffles.removeOutputsOnExecutor(context.env().executorId())
    return len(caches) + outputs


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_lost_work_is_recomputed_to_the_same_result(
    spark, as_if_large, configure, messy, monkeypatch, query
):
    # A log held in the shared folder cannot be lost, so the logs are cached.
    configure(CACHE_BYTES.name, CACHE_BYTES.default)
    publish, losses = Folder.publish, []

    def publish_and_lose(*arguments, **options):
        publish(*arguments, **options)
        losses.append(drop_executor_data(spark))

    monkeypatch.setattr(Folder, "publish", publish_and_lose)
    assert_matches_sql(query(spark, str(messy)), SQL_BY_QUERY[query], messy)
    assert any(losses)
