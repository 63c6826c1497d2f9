"""Tuning settings read from the Spark session. They affect query plans but never results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer setting in the Spark session configuration."""

    name: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# A key with fewer rows than this is never split across tasks.
HOT_KEY_ROWS = Setting("spark.logfold.hotKeyRows", 100_000)

# A lookup table is broadcast only if its measured, uncompressed size is below this.
BROADCAST_BYTES = Setting("spark.logfold.broadcastBytes", 32 << 20)

# A DataFrame written to multiple sinks is cached only if its input size is below this.
CACHE_BYTES = Setting("spark.logfold.cacheBytes", 4 << 30)

# When a table has more change sets than this to merge on read, similarly sized ones are compacted.
MAX_CHANGE_SETS = Setting("spark.logfold.maxChangeSets", 8)

# Once a graph is contracted to at most this many edges, the rest is processed in a single task.
SMALL_GRAPH_EDGES = Setting("spark.logfold.smallGraphEdges", 250_000)


@contextmanager
def unless_set(spark: SparkSession, preferred: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply `preferred` values for config keys not explicitly set on the session."""
    unset_keys = [key for key in preferred if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, preferred[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
