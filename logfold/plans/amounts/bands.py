"""Streaming account counts per balance band: a two-level aggregation maintained with retractions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, explode, from_json, lit, when
from pyspark.sql.streaming import StreamingQuery

from logfold.functions.json import to_json_object
from logfold.functions.numbers import widen
from logfold.operators.aggregates import count, total
from logfold.plans.amounts.records import TOTALS, decode_amounts, total_measure
from logfold.sources.envelope import NUMBER_LOG_SCHEMA
from logfold.sources.logs import open_log, open_output
from logfold.sources.pace import CATCH_UP, Pace
from logfold.sources.tables import TableSpec
from logfold.streaming.publishing import PARTITIONS, Changelog, get_latest_published
from logfold.streaming.runner import MicroBatch, start
from logfold.streaming.state import get_changed_rows, merge_totals, get_signed_deltas

_METRICS_SCHEMA = "account_count bigint, total_sum bigint"
_BAND_METRICS = TableSpec(f"band string, {_METRICS_SCHEMA}", key=["band"])


@dataclass(frozen=True)
class Bands:
    """Named ranges of totals. Each bound is the inclusive lower bound of the next band."""

    names: Sequence[str] = ("overdrawn", "low", "middle", "high")
    bounds: Sequence[int] = (0, 1000, 10000)

    def __post_init__(self) -> None:
        if len(self.names) != len(self.bounds) + 1 or list(self.bounds) != sorted(
            set(self.bounds)
        ):
            raise ValueError("Bands need rising bounds, and one name more than bounds")

    def of(self, amount: Column) -> Column:
        """Return the name of the band that contains `amount`."""
        cases = (
            when(amount < bound, name) for name, bound in zip(self.names, self.bounds)
        )
        return coalesce(*cases, lit(self.names[-1]))


def start_balance_bands(
    spark: SparkSession,
    source: str,
    output: str,
    state: str,
    bands: Bands = Bands(),
    pace: Pace = CATCH_UP,
    partitions: int = PARTITIONS,
) -> StreamingQuery:
    """Publish, as JSON, the account count and sum of each band that a batch changes.

    The first batch publishes every band, including empty ones. Amounts may arrive in any order.
    """
    changelog = Changelog(open_output(spark, output), partitions)
    totals_table = TOTALS.at(spark, f"{state}/totals")
    metrics_table = _BAND_METRICS.at(spark, f"{state}/bands")
    all_bands_df = spark.range(1).select(
        explode(lit(list(bands.names))), lit(0).alias("total"), lit(0).alias("delta")
    )
    delta = col("delta")
    measures = {
        "account_count": count(delta),
        "total_sum": total(widen(col("total")) * delta),
    }

    def process_batch(batch: MicroBatch) -> None:
        merge_totals(totals_table, batch.rows, total_measure(), batch.label)
        deltas_df = get_signed_deltas(totals_table, batch.label)
        band_deltas_df = deltas_df.select(
            bands.of(col("total")).alias("band"), "total", "delta"
        )
        merge_totals(
            metrics_table, band_deltas_df.union(all_bands_df), measures, batch.label
        )
        changed_df = get_changed_rows(metrics_table, batch.label)
        changelog.publish(
            changed_df, batch.label, col("band"), to_json_object(*measures)
        )

    amounts = decode_amounts(
        open_log(spark, source, NUMBER_LOG_SCHEMA).stream(pace)
    ).accepted
    return start(amounts.select("account", "amount"), state, pace, process_batch)


def published_bands(spark: SparkSession, output: str) -> DataFrame:
    """Return each band's latest metrics from the output log of `start_balance_bands`."""
    metrics = from_json("record_value", _METRICS_SCHEMA)
    latest_df = get_latest_published(open_log(spark, output), "band", figures=metrics)
    return latest_df.select("band", "figures.*")
