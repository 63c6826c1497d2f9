"""Approximate counting sketches whose size is independent of cardinality.

Each sketch can be persisted and merged across batches.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    hll_sketch_estimate,
    hll_union,
    lit,
    nth_value,
    pmod,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import LongType, StructField, StructType

from logfold.operators.joins import Lookup


def estimate_distinct_count(sketch: Column) -> Column:
    """Return a HyperLogLog estimate that is independent of input order and duplicates."""
    # An unmerged sketch estimates from its update history; a merged one uses only its registers.
    return hll_sketch_estimate(hll_union(sketch, sketch))


@dataclass(frozen=True)
class CountMinSketch:
    """A count-min sketch (Cormode and Muthukrishnan, 2005) of `depth` rows of `width` counters.

    It never underestimates. Over N occurrences, it overestimates a count by more than k * N / width
    with a probability of at most k ** -depth.
    """

    width: int = 1 << 16
    depth: int = 4

    def summarise(self, df: DataFrame, item_col: str) -> DataFrame:
        """Build the sketch as (`cell`, `count`) rows. Merge sketches by summing counts per cell."""
        return df.select(self._cells(item_col)).groupBy("cell").count()

    def estimate(self, sketch: DataFrame, items: DataFrame, item_col: str) -> DataFrame:
        """Return the `estimated_count` of each distinct value of `item_col`."""
        cells_df = (
            items.select(item_col).distinct().select(item_col, self._cells(item_col))
        )
        counters_df = Lookup(sketch, "cell").join(
            cells_df, "left", spread_by=[item_col]
        )
        return counters_df.groupBy(item_col).agg(
            F.min(zeroifnull("count")).alias("estimated_count")
        )

    def _cells(self, item_col: str) -> Column:
        cells = [
            pmod(xxhash64(lit(row), item_col), lit(self.width)) + row * self.width
            for row in range(self.depth)
        ]
        return explode(array(*cells)).alias("cell")


@dataclass(frozen=True)
class FrequentItems:
    """A Misra-Gries summary: at most `counters` rows of an item and its `count`.

    Over N occurrences, each count is underestimated by at most N / (counters + 1), treating missing
    items as 0. The bound holds after any number of merges (Agarwal et al., "Mergeable summaries",
    2012).
    """

    counters: int

    def summarise(
        self, items: DataFrame, previous: DataFrame | None = None
    ) -> DataFrame:
        """Summarise a column of non-null items, merging in the `previous` summary if given.

        Each task builds a partial summary, so unlike an exact count, neither task memory nor
        shuffle size grows with the number of distinct items.
        """
        [item_col], capacity = items.columns, self.counters

        def summarise_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            summaries = []
            for batch in batches:
                batch_counts = pa.table(
                    pc.value_counts(batch[item_col]).flatten(), [item_col, "count"]
                )
                groups = pa.concat_tables([*summaries, batch_counts]).group_by(
                    item_col, use_threads=False
                )
                totals = groups.aggregate([("count", "sum")])
                counts = totals["count_sum"].to_numpy()
                if len(counts) > capacity:
                    counts = counts - np.partition(counts, -capacity - 1)[-capacity - 1]
                summaries = [
                    pa.table([totals[item_col], counts], [item_col, "count"]).filter(
                        counts > 0
                    )
                ]
            for summary in summaries:
                yield from summary.to_batches()

        schema = StructType([*items.schema, StructField("count", LongType())])
        partials_df = items.mapInArrow(summarise_partition, schema)
        return self.merge(
            partials_df if previous is None else partials_df.unionByName(previous),
            item_col,
        )

    def merge(self, summaries: DataFrame, item_col: str) -> DataFrame:
        """Merge the rows of several summaries into a single summary."""
        merged_df = summaries.groupBy(item_col).agg(F.sum("count").alias("count"))
        top_items = merged_df.orderBy(desc("count"), item_col).limit(self.counters + 1)
        unbounded_window = Window.orderBy(desc("count")).rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        cutoff_count = nth_value("count", self.counters + 1).over(unbounded_window)
        adjusted_count = col("count") - coalesce(cutoff_count, lit(0))
        return top_items.withColumn("count", adjusted_count).filter("count > 0")
