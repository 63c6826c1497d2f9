from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest

from logfold.settings import CACHE_BYTES
from logfold.sources.workspace import (
    held,
    materialize,
    materialized,
    allocate_locations,
    scratch_scope,
    shared_folder,
)


def test_intermediate_tables_are_written_to_shared_folder(spark):
    shared_path = shared_folder(spark)
    assert all(
        urlsplit(shared_path).path in file
        for file in materialize(spark.range(5)).inputFiles()
    )
    [first_path], [second_path] = allocate_locations(spark, "out"), allocate_locations(
        spark, "out"
    )
    assert first_path != second_path and first_path.startswith(shared_path)


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(5))
    with scratch_scope():
        scoped_df = materialize(outer_df.filter("id > 1"))
        assert scoped_df.count() == 3
    assert not any(
        Path(urlsplit(file).path).parent.exists() for file in scoped_df.inputFiles()
    )
    assert outer_df.count() == 5


def test_materialized_decorator_cleans_up_intermediate_tables(spark, scratch):
    result_df = materialized(lambda df: materialize(df).filter("id > 1"))(
        spark.range(5)
    )
    assert result_df.count() == 3 and len(list(scratch.iterdir())) == 1


@pytest.mark.parametrize(("cache_bytes", "tables"), [(1 << 20, 0), (100, 1)])
def test_only_small_inputs_are_cached(
    spark, configure, scratch, places, cache_bytes, tables
):
    [source] = places("source")
    spark.range(1000).write.parquet(source)
    configure(CACHE_BYTES.name, cache_bytes)
    with held(spark.read.parquet(source).filter("id < 3")) as df:
        assert df.count() == 3 and df.is_cached == (tables == 0)
        assert len(list(scratch.iterdir())) == tables
    assert not df.is_cached and not any(scratch.iterdir())


def test_local_session_gets_shared_folder_without_config_changes():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    assert Path(shared_folder(SimpleNamespace(conf={}, sparkContext=context))).is_dir()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///scratch/"}, sparkContext=context
    )
    assert shared_folder(configured_session) == "hdfs:///scratch"
