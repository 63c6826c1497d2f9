import json
import shutil
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from logfold.sources.folders import Folder
from logfold.sources.logs import open_log, open_output
from tests.support import (
    make_arrow_table,
    collect_multiset,
    make_dataframe,
    make_records,
    get_physical_plan,
    record,
    collect_tuples,
)

RECORDS = make_records([("a", 'say "é"\n'), (None, ""), ("", None)])


@pytest.mark.parametrize("name", ["log", "log.jsonl"])
def test_append_is_idempotent_per_label(spark, tmp_path, name):
    log = open_output(spark, tmp_path / name)
    assert collect_tuples(log.read()) == []
    for batch, label in (
        (RECORDS[:2], "first"),
        (RECORDS[:2], "first"),
        (RECORDS[2:], "second"),
    ):
        log.append(make_dataframe(spark, batch), label)
    assert collect_multiset(log.read()) == Counter(RECORDS)


def test_failed_append_leaves_no_visible_records(spark, tmp_path):
    log = open_output(spark, tmp_path)
    df = make_dataframe(spark, RECORDS)
    with pytest.raises(Exception, match="lost"):
        log.append(
            df.repartition(3).filter("assert_true(log_offset < 2, 'lost') IS NULL"), "x"
        )
    assert collect_tuples(log.read()) == []
    log.append(df, "x")
    assert collect_multiset(log.read()) == Counter(RECORDS)


def test_partially_renamed_append_is_invisible_until_retried(
    spark, tmp_path, monkeypatch
):
    original_rename = Folder._rename

    def copy_one_file_and_crash(folder, src, dst):
        """Simulate an interrupted object store rename, which copies a folder file by file."""
        if not (tmp_path / src).is_dir():
            return original_rename(folder, src, dst)
        (tmp_path / dst).mkdir()
        shutil.copy(min((tmp_path / src).glob("*.parquet")), tmp_path / dst)
        raise OSError("stopped")

    records = make_records([("k", "v")] * 30)
    log = open_output(spark, tmp_path)
    df = make_dataframe(spark, records).repartition(3)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "_rename", copy_one_file_and_crash)
        log.append(df, "x")
    assert (collect_tuples(log.read()), log.labels()) == ([], [])
    log.append(df, "x")
    assert (collect_multiset(log.read()), log.labels()) == (Counter(records), ["x"])


def test_json_lines_are_read_with_declared_schema(spark, tmp_path):
    line = {
        "log_offset": 7,
        "log_partition": 0,
        "record_time": "2024-03-01T00:00:07Z",
        "more": 1,
    }
    (tmp_path / "log.json").write_text(json.dumps({**line, "record_value": "v"}))
    assert collect_tuples(open_log(spark, tmp_path / "log.json").read()) == [
        record(7, None, "v")
    ]


def test_write_partitions_log_and_refuses_to_overwrite(spark, tmp_path):
    records = [
        record(offset, "k", "v", partition=offset % 2) for offset in (9, 2, 7, 4, 1)
    ]
    log = open_log(spark, tmp_path / "log")
    log.write(make_dataframe(spark, records).coalesce(1))

    assert collect_multiset(log.read()) == Counter(records)
    assert pq.read_table(tmp_path / "log/log_partition=1")[
        "log_offset"
    ].to_pylist() == [1, 7, 9]
    with pytest.raises(AnalysisException, match="already exists"):
        log.write(make_dataframe(spark, records))


def test_only_input_with_too_few_row_groups_is_shuffled(spark, tmp_path):
    table = make_arrow_table(make_records((None, f"{n} " * 2000) for n in range(640)))
    pq.write_table(table, tmp_path / "one.parquet")
    pq.write_table(table, tmp_path / "many.parquet", row_group_size=10)

    has_multiple_cores = spark.sparkContext.defaultParallelism > 1
    is_shuffled = "Exchange" in get_physical_plan(
        open_log(spark, tmp_path / "one.parquet").read()
    )
    assert is_shuffled == has_multiple_cores
    assert "Exchange" not in get_physical_plan(
        open_log(spark, tmp_path / "many.parquet").read()
    )
