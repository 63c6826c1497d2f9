"""Queries that run the market jobs on a dataset's `market_updates` and `order_records` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from logfold.functions.instants import utc_week
from logfold.plans.dataset import TRAINING_END, read_log, table_path
from logfold.plans.markets import batch, forecast, streams
from logfold.plans.markets.records import (
    ENTRY_FIELDS,
    MARKET_KEY,
    decode_markets,
    decode_orders,
)
from logfold.sources.logs import open_log
from logfold.sources.workspace import allocate_locations
from logfold.streaming.replay import replay

_ORDERS = "order_records"
_MARKETS = "market_updates"


def market_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the updates into the stored market table, and scan it."""
    table, *other_locations = allocate_locations(
        spark, "markets", "new_keys", "quarantine", "state"
    )
    source = table_path(data_dir, _MARKETS)
    streams.start_market_table(
        spark, source, table, *other_locations
    ).awaitTermination()
    entries = streams.scan_market_table(spark, table)
    return entries.select(*MARKET_KEY, "log_offset", "market_value", *ENTRY_FIELDS)


def stream_new_market_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay market updates in weekly batches and return the entries each batch inserts."""
    locations = allocate_locations(
        spark, "updates", "markets", "new_keys", "quarantine", "state"
    )
    source, _, new_keys, _, _ = locations
    updates = read_log(spark, data_dir, _MARKETS)
    replay(
        {source: updates},
        lambda pace: streams.start_market_table(spark, *locations, pace),
    )
    inserted = open_log(spark, new_keys).read(spread=False)
    return inserted.select(
        utc_week(col("record_time")).alias("week_start"),
        col("record_key").alias("market_key"),
        col("record_value").alias("market_value"),
    )


def order_market_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the order stream to the current market table and return the matched orders."""
    output, *other_locations = allocate_locations(
        spark, "enriched", "bad_orders", "bad_markets", "state"
    )
    streams.start_order_market(
        spark, *_get_source_paths(data_dir), output, *other_locations
    ).awaitTermination()
    return streams.read_enriched(spark, output)


def stream_order_market_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both logs in weekly batches and join each order to its entry as of that batch."""
    locations = allocate_locations(
        spark, "orders", "markets", "enriched", "quarantine", "state"
    )
    orders, markets, output, _, _ = locations
    inputs = {
        orders: read_log(spark, data_dir, _ORDERS),
        markets: read_log(spark, data_dir, _MARKETS),
    }
    replay(
        inputs, lambda pace: streams.start_order_market_refresh(spark, *locations, pace)
    )
    return streams.read_enriched(spark, output)


def stream_orders_per_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed orders per manufacturer and model, and return the latest published counts."""
    output, state = allocate_locations(spark, "counts", "state")
    streams.start_orders_per_model(
        spark, *_get_source_paths(data_dir), output, state
    ).awaitTermination()
    return streams.read_model_counts(spark, output)


def new_market_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries added in each daily snapshot of the market table."""
    updates = decode_markets(
        read_log(spark, data_dir, _MARKETS), keep_value=True
    ).accepted
    return batch.get_daily_new_entries(updates)


def entries_per_manufacturer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active entries and their distinct models per manufacturer."""
    return batch.count_by_manufacturer(_read_market_updates(spark, data_dir))


def order_market_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to the market entry that was valid when it was placed."""
    return batch.enrich_orders_as_of(
        _read_orders(spark, data_dir), _read_market_updates(spark, data_dir)
    )


def order_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily orders per market key for the week after the training period."""
    return forecast.forecast_demand(_read_orders(spark, data_dir), TRAINING_END.date())


def _get_source_paths(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, _ORDERS), table_path(data_dir, _MARKETS)


def _read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_orders(read_log(spark, data_dir, _ORDERS)).accepted


def _read_market_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_markets(read_log(spark, data_dir, _MARKETS)).accepted
