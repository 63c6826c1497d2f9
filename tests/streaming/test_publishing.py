from itertools import groupby, pairwise

import pytest
from pyspark.sql.functions import col, lit

from logfold.plans.users import queries as users
from logfold.plans.users.sql import WEEKLY_CITY_CHANGES
from logfold.plans.words.streams import start_word_count
from logfold.sources.logs import open_output
from logfold.streaming.publishing import Changelog, read_latest_counts
from tests.support import (
    assert_matches_sql,
    append_parquet_file,
    record,
    collect_tuples,
)


def assert_partitioned_and_ordered(records, num_partitions):
    """Assert that each key maps to one partition, all are used, and offsets follow batch order.

    `records` are (partition, offset, batch, key) tuples.
    """
    assignments = {(key, partition) for partition, _, _, key in records}
    assert len(assignments) == len(dict(assignments)) and set(
        dict(assignments).values()
    ) == set(range(num_partitions))
    for _, partition_records in groupby(sorted(records), key=lambda row: row[0]):
        assert all(
            0 <= a[1] < b[1] and a[2] <= b[2] for a, b in pairwise(partition_records)
        )


def test_key_partitioning_is_stable_across_task_counts_and_writers(spark, tmp_path):
    log = open_output(spark, tmp_path)
    for batch_id, (num_keys, num_tasks) in enumerate(
        [(50, 7), (0, 1), (20, 1), (30, 3)]
    ):
        if batch_id in (0, 3):
            changelog = Changelog(log, partitions=3)
        df = spark.range(num_keys, numPartitions=num_tasks)
        for _ in range(2):
            changelog.publish(
                df, f"b{batch_id}", col("id").cast("string"), lit(str(batch_id))
            )

    records = collect_tuples(
        log.read().select("log_partition", "log_offset", "record_value", "record_key")
    )
    assert len(records) == 100 and (tmp_path / "batch=b3/log_partition=2").is_dir()
    assert_partitioned_and_ordered(records, 3)
    with pytest.raises(ValueError, match="not partitioned by key into 2"):
        Changelog(log, partitions=2)


def test_offsets_keep_increasing_after_state_reset(spark, places):
    source, output, old_state, new_state = places("in", "out", "lost", "new")
    for offset, state in enumerate((old_state, old_state, new_state)):
        append_parquet_file(source, [record(offset, None, "word")])
        start_word_count(spark, source, output, state).awaitTermination()
    assert collect_tuples(read_latest_counts(spark, output, "word", "count")) == [
        ("word", 3)
    ]


def test_weekly_city_changes_are_partitioned_by_key(spark, datasets):
    dataset = datasets / "sf0.01"
    changes_df = users.key_partitioned_changelog(spark, str(dataset))
    assert_matches_sql(
        changes_df.drop("out_partition", "out_offset"), WEEKLY_CITY_CHANGES, dataset
    )
    offsets_df = changes_df.select("out_partition", "out_offset", "week_start", "city")
    assert_partitioned_and_ordered(collect_tuples(offsets_df), 2)
