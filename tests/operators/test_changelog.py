from collections import Counter
from datetime import date

from logfold.functions.instants import timestamp_literal
from logfold.operators.changelog import (
    changes_since,
    compact_log,
    build_snapshot,
    daily_changes,
    find_inserted_rows,
    build_version_history,
)
from logfold.operators.positions import POSITIONS_SCHEMA, filter_after_offsets
from logfold.operators.retractions import compute_group_deltas
from logfold.sources.envelope import LOG_ORDER, METADATA_COLUMNS, TIME_ORDER
from tests.support import (
    DAY,
    at,
    collect_multiset,
    make_dataframe,
    make_records,
    record,
    collect_tuples,
)

KEY_COLUMNS = ["key"]


def updates(spark, records):
    columns = (
        "record_key AS key",
        "record_value AS value",
        "record_value IS NULL AS is_delete",
    )
    return make_dataframe(spark, records).selectExpr(*METADATA_COLUMNS, *columns)


def entries(df):
    return dict(collect_tuples(df.select("key", "value")))


def test_snapshot_keeps_latest_update_and_allows_reinsert_after_delete(spark):
    log = make_records(
        [("a", "1"), ("a", None), ("b", "1"), ("b", None), ("b", "2"), ("c", None)]
    )
    assert entries(build_snapshot(updates(spark, log + log[:1]), KEY_COLUMNS)) == {
        "b": "2"
    }


def test_snapshot_can_differ_between_log_order_and_time_order(spark):
    log = [
        record(1, "a", "newest", seconds=9),
        record(2, "a", "low partition", seconds=1),
        record(2, "a", "last written", seconds=1, partition=1),
    ]
    assert entries(build_snapshot(updates(spark, log), KEY_COLUMNS)) == {
        "a": "last written"
    }
    assert entries(build_snapshot(updates(spark, log), KEY_COLUMNS, TIME_ORDER)) == {
        "a": "newest"
    }


def test_inserted_rows_are_detected_by_key_not_position(spark):
    log = make_records(
        [("m2", "A"), ("m3", "B"), ("m1", "C"), ("m2", "D"), ("m3", None)]
    )
    before_df, after_df = (
        build_snapshot(updates(spark, records), KEY_COLUMNS)
        for records in (log[:2], log)
    )
    assert entries(find_inserted_rows(after_df, before_df, KEY_COLUMNS)) == {"m1": "C"}


def test_compaction_keeps_offsets_and_is_idempotent(spark):
    log_df = make_dataframe(
        spark,
        make_records([("a", "1"), (None, "x"), ("a", "{"), ("b", "1"), ("b", None)]),
    )
    compacted_df = compact_log(log_df)
    assert sorted(
        collect_tuples(compacted_df.select("log_offset", "record_value"))
    ) == [(2, "{"), (4, None)]
    assert collect_multiset(compact_log(compacted_df)) == collect_multiset(compacted_df)
    assert collect_tuples(
        compact_log(log_df, keep_deletes=False).select("record_key")
    ) == [("a",)]


def test_changes_since_ignores_reverted_changes(spark):
    old = [("same", "1"), ("undone", "1"), ("changed", "1"), ("gone", "1")]
    new = [
        ("undone", None),
        ("undone", "1"),
        ("changed", "2"),
        ("gone", None),
        ("added", "1"),
    ]
    updates_df = updates(
        spark, make_records([*old, *new, ("brief", "1"), ("brief", None)])
    )
    assert sorted(
        collect_tuples(
            changes_since(
                updates_df, KEY_COLUMNS, "value", timestamp_literal(at(len(old)))
            )
        )
    ) == [
        ("added", "inserted", None, "1"),
        ("changed", "updated", "1", "2"),
        ("gone", "deleted", "1", None),
    ]


def test_versions_never_overlap_and_a_delete_leaves_a_gap(spark, either_plan):
    values = [
        ("x", 10),
        ("tied", 20),
        ("y", 20),
        (None, 30),
        ("z", 40),
        ("z", 50),
        ("late", 5),
    ]
    log = [
        record(offset, "a", value, seconds)
        for offset, (value, seconds) in enumerate(values)
    ]
    history_df = build_version_history(updates(spark, log + log[:2]), KEY_COLUMNS)
    assert sorted(
        collect_tuples(history_df.select("valid_from", "valid_to", "value"))
    ) == [
        (at(5), at(10), "late"),
        (at(10), at(20), "x"),
        (at(20), at(30), "y"),
        (at(40), at(50), "z"),
        (at(50), None, "z"),
    ]


def test_late_update_takes_effect_from_its_event_date(spark):
    log = [
        record(1, "a", "x", 0),
        record(2, "a", "y", 2 * DAY),
        record(3, "a", "late", DAY),
    ]
    assert sorted(
        collect_tuples(daily_changes(updates(spark, log), KEY_COLUMNS, "value"))
    ) == [
        ("a", date(2024, 3, 1), None, "x"),
        ("a", date(2024, 3, 2), "x", "late"),
        ("a", date(2024, 3, 3), "late", "late"),
    ]


def test_update_decrements_old_group_and_increments_new_group(spark, either_plan):
    log = make_records(
        [("u", None), ("u", "x"), ("u", "x"), ("u", "y"), ("u", None), ("u", "x")]
    )
    deltas_df = compute_group_deltas(
        updates(spark, log), KEY_COLUMNS, LOG_ORDER, "value"
    )
    assert collect_multiset(
        deltas_df.select("log_offset", "value", "delta")
    ) == Counter(
        [(1, "x", 1), (2, "x", 0), (3, "x", -1), (3, "y", 1), (4, "y", -1), (5, "x", 1)]
    )


def test_offsets_are_filtered_per_partition(spark):
    log_df = make_dataframe(
        spark, [record(o, "k", "v", partition=p) for p in range(3) for o in (1, 5, 9)]
    )
    offsets_df = make_dataframe(spark, [(0, 5), (1, 2**40)], POSITIONS_SCHEMA)
    remaining_df = filter_after_offsets(log_df, offsets_df).select(
        "log_partition", "log_offset"
    )
    assert collect_tuples(remaining_df) == [(0, 9), (2, 1), (2, 5), (2, 9)]
