"""Batch jobs that build market tables and enrich orders from stored logs.

`orders` and `updates` are the rows accepted by the order and market decoders.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, isnotnull

from logfold.operators.changelog import (
    build_snapshot,
    daily_changes,
    get_latest_records,
)
from logfold.operators.joins import TemporalTable, Lookup
from logfold.plans.markets.records import ENTRY_FIELDS, MARKET_KEY
from logfold.sources.envelope import LOG_ORDER, POSITION_COLUMNS
from logfold.sources.workspace import materialize


def build_market_lookup(updates: DataFrame) -> Lookup:
    """Build a lookup table of the current market entries."""
    return Lookup(
        build_snapshot(updates, MARKET_KEY).select(*MARKET_KEY, *ENTRY_FIELDS),
        "market_key",
    )


def get_daily_new_entries(updates: DataFrame) -> DataFrame:
    """Return the entries in each UTC end-of-day snapshot that are absent from the previous one."""
    changes = daily_changes(updates, MARKET_KEY, "market_value")
    inserted = changes.filter("old_value IS NULL AND new_value IS NOT NULL")
    return inserted.selectExpr("snapshot_day", *MARKET_KEY, "new_value AS market_value")


def count_by_manufacturer(updates: DataFrame) -> DataFrame:
    """Count active entries and their distinct models per manufacturer.

    Manufacturers that appear in the changelog but have no active entries get counts of 0.
    """
    projected = updates.select(
        *MARKET_KEY, *LOG_ORDER, "manufacturer_text", "model_text"
    )
    deduplicated = materialize(
        get_latest_records(projected, [*MARKET_KEY, "manufacturer_text"])
    )
    all_manufacturers = deduplicated.select("manufacturer_text")
    return (
        get_latest_records(deduplicated, MARKET_KEY)
        .unionByName(all_manufacturers, allowMissingColumns=True)
        .filter(isnotnull("manufacturer_text"))
        .groupBy("manufacturer_text")
        .agg(
            count("market_key").alias("entry_count"),
            count_distinct("model_text").alias("model_count"),
        )
    )


def enrich_orders_as_of(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Join each order to its market entry as of the order time. Unmatched orders are dropped."""
    matched = (
        TemporalTable(updates, "market_key")
        .join(orders, "entry")
        .filter("NOT entry.is_delete")
    )
    entry_columns = (f"entry.{name}" for name in ENTRY_FIELDS)
    return matched.select(*POSITION_COLUMNS, *MARKET_KEY, "order_text", *entry_columns)
