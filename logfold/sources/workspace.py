"""Cache and materialize intermediate results in a way that tolerates executor loss."""

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, wraps

from pyspark.sql import DataFrame, SparkSession

from logfold.settings import CACHE_BYTES, unless_set
from logfold.sources.folders import ScratchFolder, write_files

_SHARED_FOLDER_KEY = "spark.checkpoint.dir"

_CACHE_SETTINGS = {
    # Keys and timestamps compress poorly in Spark's cache, and compression doubles caching cost.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Let AQE coalesce small partitions and split skewed ones, as it does for uncached plans.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

# A materialized table is never recomputed, so its shuffle files can be deleted without awaiting GC.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scoped_scratch_folders: ContextVar[list[ScratchFolder]] = ContextVar("made_in_scope")


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    configured_path = (
        spark.conf.get(_SHARED_FOLDER_KEY, None) or context.getCheckpointDir()
    )
    if configured_path:
        return configured_path.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise ValueError(
            f"Set {_SHARED_FOLDER_KEY} to a folder that all executors can reach"
        )
    return _get_local_temp_folder()


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="logfold-")


def allocate_locations(spark: SparkSession, *names: str) -> list[str]:
    """Return an unused path for each name, under a common parent in the shared folder."""
    workspace = ScratchFolder(spark, shared_folder(spark))
    return [workspace.child(name) for name in names]


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `rows` to a scratch table in the shared folder and read it back to truncate lineage.

    Unlike a checkpoint, the table supports column pruning and gives the planner its actual size.
    """
    return _write_scratch(rows, _scoped_scratch_folders.get([]), partition_by)


def materialized(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a transformation to `materialize` its result and clean up its intermediate files."""

    @wraps(build)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        outer_folders = _scoped_scratch_folders.get([])
        with scratch_scope(), unless_set(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
            return _write_scratch(build(rows, *args, **kwargs), outer_folders)

    return wrapper


def _write_scratch(
    rows: DataFrame,
    scratch_folders: list[ScratchFolder],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    spark = rows.sparkSession
    scratch = ScratchFolder(spark, shared_folder(spark))
    scratch_folders.append(scratch)
    write_files(rows, scratch.path, partition_by)
    return spark.read.schema(rows.schema).parquet(scratch.path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch tables that `materialize` created within the block."""
    scratch_folders: list[ScratchFolder] = []
    token = _scoped_scratch_folders.set(scratch_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for scratch in scratch_folders:
            scratch.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for reuse within the block. Lost partitions are recomputed."""
    with unless_set(rows.sparkSession, _CACHE_SETTINGS):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def held(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache or materialize `rows`, depending on input size, for reuse within the block.

    Small inputs use `cached`. Large ones would fill the executors' disks, so they are written to a
    compressed table in the shared folder, from which each write reads only the columns it needs.
    """
    if _estimate_input_bytes(rows) < CACHE_BYTES.get(rows.sparkSession):
        with cached(rows):
            yield rows
        return
    scratch_folders: list[ScratchFolder] = []
    try:
        yield _write_scratch(rows, scratch_folders)
    finally:
        for scratch in scratch_folders:
            scratch.remove()


def _estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the sources of `rows`. Unknown sizes are treated as very large."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        sources.apply(i).computeStats().sizeInBytes() for i in range(sources.size())
    )
