from collections import Counter

import pytest

from logfold.plans.customers.sql import CUSTOMERS
from logfold.plans.upkeep import compaction, queries, rewriting
from logfold.sources.logs import open_log
from logfold.sources.tables import StoredTable
from tests.support import (
    collect_multiset,
    append_parquet_file,
    make_records,
    record,
    run_sql,
    collect_tuples,
)

CHANGELOG = make_records(
    [("a", "1"), ("b", "1"), ("a", None), ("c", None), ("b", "2"), ("c", "{")]
)
COMPACTED = Counter(CHANGELOG[4:])


@pytest.mark.parametrize("cut", [0, 2, 4, 6])
def test_incremental_compaction_is_independent_of_split_offset(spark, places, cut):
    full_log, newer_log, target = places("whole", "newer", "target")
    compaction.run_incremental_compaction(
        spark, append_parquet_file(full_log, CHANGELOG), target, cut
    )
    compaction.run_incremental_compaction(
        spark, append_parquet_file(newer_log, CHANGELOG[cut:]), target
    )
    assert (
        collect_multiset(compaction.read_compacted_records(spark, target)) == COMPACTED
    )


def test_replaying_old_records_does_not_restore_purged_keys(spark, places):
    full_log, older_log, target = places("whole", "older", "target")
    compaction.run_incremental_compaction(
        spark, append_parquet_file(full_log, CHANGELOG), target
    )
    compaction.run_incremental_compaction(
        spark, append_parquet_file(older_log, CHANGELOG[:2]), target
    )
    assert (
        collect_multiset(compaction.read_compacted_records(spark, target)) == COMPACTED
    )


@pytest.mark.parametrize("partitions, markers_left", [(None, 1), (2, 0)])
def test_lagging_partition_does_not_restore_deleted_key(
    spark, places, partitions, markers_left
):
    source, target = places("in", "target")
    last_record = record(11, "b", "new", partition=1)
    for new_record in (
        record(10, "a", None),
        record(5, "a", "old", partition=1),
        last_record,
    ):
        append_parquet_file(source, [new_record])
        compaction.run_incremental_compaction(
            spark, source, target, partitions=partitions
        )
    assert collect_tuples(compaction.read_compacted_records(spark, target)) == [
        last_record
    ]
    records_table, _ = compaction._open_compaction_tables(spark, target)
    assert records_table.read().count() == 1 + markers_left


def test_merge_can_be_retried_after_crash_before_offset_commit(
    spark, places, monkeypatch
):
    source, target = places("in", "target")
    compaction.run_incremental_compaction(
        spark, append_parquet_file(source, CHANGELOG), target, below_offset=2
    )
    original_replace = StoredTable.replace

    def replace_and_crash(table, df):
        original_replace(table, df)
        raise OSError("planned crash")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="planned"):
        patch.setattr(StoredTable, "replace", replace_and_crash)
        compaction.run_incremental_compaction(spark, source, target)
    compaction.run_incremental_compaction(spark, source, target)
    assert (
        collect_multiset(compaction.read_compacted_records(spark, target)) == COMPACTED
    )


def assert_rekeyed(spark, dataset):
    statement = f"""SELECT log_partition, log_offset, address_key FROM {CUSTOMERS}
        WHERE address_key IS NOT NULL ORDER BY record_time, log_partition, log_offset"""
    actual = collect_tuples(queries.rekey_customer_log(spark, str(dataset)))
    partition_by_key = {key: partition for _, _, key, _, partition, _ in actual}
    expected = []
    key_counts = Counter()
    partition_counts = Counter()
    for *source_position, key in collect_tuples(run_sql(statement, dataset)):
        key_counts[key] += 1
        expected.append(
            (
                *source_position,
                key,
                key_counts[key],
                partition_by_key[key],
                partition_counts[partition_by_key[key]],
            )
        )
        partition_counts[partition_by_key[key]] += 1
    assert sorted(actual) == sorted(expected)
    return Counter(partition_by_key.values())


def test_rekeying_distributes_keys_evenly_and_assigns_contiguous_offsets(
    spark, datasets
):
    keys_per_partition = assert_rekeyed(spark, datasets / "sf0.01")
    assert (
        keys_per_partition.keys() == {0, 1, 2, 3}
        and max(keys_per_partition.values()) < 0.3 * keys_per_partition.total()
    )


def test_rekeying_handles_skewed_log(spark, as_if_large, messy):
    assert_rekeyed(spark, messy)


def test_rekeying_preserves_values_and_timestamps(spark, places):
    source, target = places("in", "out")
    append_parquet_file(
        source,
        [record(9, "old", '{ "id": 5, "x": 1 }', 3), record(10, "old", '{"id":null}')],
    )
    rewriting.run_rekey(spark, source, target, "id", partitions=1)
    assert collect_tuples(open_log(spark, target).read()) == [
        record(0, "5", '{ "id": 5, "x": 1 }', 3)
    ]


def test_deduplication_keeps_records_with_distinct_offsets_and_is_idempotent(
    spark, places
):
    source, first_output, second_output, first_state, second_state = places(
        "in", "once", "twice", "state", "second"
    )
    offsets = [-(2**63), -65, -64, -1, 0, 63, 64, 127, 2**63 - 1]
    records = [
        record(o, None, None, seconds=0, partition=p) for o in offsets for p in (0, 1)
    ]
    for batch in (records[::3] * 2, records):
        append_parquet_file(source, batch)
        rewriting.start_drop_redeliveries(
            spark, source, first_output, first_state
        ).awaitTermination()
    rewriting.start_drop_redeliveries(
        spark, first_output, second_output, second_state
    ).awaitTermination()
    for output in (first_output, second_output):
        assert collect_multiset(open_log(spark, output).read()) == Counter(records)
