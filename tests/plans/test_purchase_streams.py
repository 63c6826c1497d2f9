import pytest
from pyspark.errors import StreamingQueryException

from logfold.plans.users.sessions import read_sessions, start_purchase_sessions
from logfold.plans.users.streams import (
    read_enriched,
    start_purchase_user,
    start_purchase_user_refresh,
)
from logfold.sources.folders import Folder
from logfold.sources.pace import Pace
from tests.support import at, append_parquet_file, make_records, record, collect_tuples


@pytest.mark.parametrize("start", [start_purchase_user, start_purchase_user_refresh])
def test_join_outputs_stay_consistent_when_users_change_after_crash(
    spark, places, scratch, monkeypatch, start
):
    purchases, users, inner, left, _ = locations = places(
        "in", "users", "inner", "left", "state"
    )
    original_publish = Folder.publish

    def crash_before_inner_publish(folder, *args, **kwargs):
        if folder.path == inner:
            raise OSError("planned crash")
        original_publish(folder, *args, **kwargs)

    append_parquet_file(users, make_records([("ann", "{}")]))
    append_parquet_file(purchases, make_records([("ann", "pen"), ("bob", "ink")]))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="planned"
    ):
        patch.setattr(Folder, "publish", crash_before_inner_publish)
        start(spark, *locations).awaitTermination()

    append_parquet_file(users, make_records([("ann", None), ("bob", "{}")], first=1))
    append_parquet_file(
        purchases, make_records([("ann", "cup"), ("bob", "tea")], first=2)
    )
    start(spark, *locations).awaitTermination()

    enriched_df = read_enriched(spark, inner, left).select(
        "join_kind", "purchase_value", "user_value"
    )
    assert sorted(collect_tuples(enriched_df)) == [
        *(("inner", "pen", "{}"), ("inner", "tea", "{}")),
        *(("left", "cup", None), ("left", "ink", None)),
        *(("left", "pen", "{}"), ("left", "tea", "{}")),
    ]
    assert list(scratch.iterdir()) == []


def test_late_purchases_extend_and_merge_sessions(spark, places):
    source, table, state = places("in", "sessions", "state")

    def ingest_and_collect_sessions(*times):
        append_parquet_file(
            source,
            [record(int(time * 10), "ann", '{"amount":2}', time) for time in times],
        )
        start_purchase_sessions(
            spark, source, table, state, gap_seconds=10
        ).awaitTermination()
        return sorted(collect_tuples(read_sessions(spark, table).drop("user_key")))

    first_session = (at(20), at(30), 2, 4)
    last_session = (at(60.1), at(60.1), 1, 2)
    assert ingest_and_collect_sessions(20, 30, 50, 60.1) == [
        first_session,
        (at(50), at(50), 1, 2),
        last_session,
    ]
    assert ingest_and_collect_sessions(40, 40, 15, 20) == [
        (at(15), at(50), 5, 10),
        last_session,
    ]


def test_batch_size_limit_does_not_exclude_available_users(spark, places):
    purchases, users, inner, left, _ = locations = places(
        "in", "users", "inner", "left", "state"
    )
    for offset, name in enumerate(("ann", "bob")):
        append_parquet_file(users, [record(offset, name, "{}")])
    append_parquet_file(purchases, make_records([("ann", "pen"), ("bob", "ink")]))
    start_purchase_user_refresh(spark, *locations, Pace(max_files=1)).awaitTermination()
    assert read_enriched(spark, inner, left).filter("join_kind = 'inner'").count() == 2
