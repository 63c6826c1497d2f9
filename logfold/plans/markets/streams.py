"""Streaming jobs that maintain the market table and use it to enrich orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, json_tuple
from pyspark.sql.streaming import StreamingQuery

from logfold.functions.binary import encode_long
from logfold.functions.json import to_json_object
from logfold.operators.aggregates import count
from logfold.operators.changelog import (
    build_snapshot,
    drop_tombstones,
    find_inserted_rows,
)
from logfold.operators.joins import Lookup
from logfold.operators.records import transform_records
from logfold.plans.markets.records import (
    ENTRY_FIELDS,
    MARKET_KEY,
    decode_markets,
    decode_orders,
)
from logfold.sources.envelope import LOG_ORDER, NUMBER_LOG_SCHEMA, METADATA_SCHEMA
from logfold.sources.logs import open_log, open_output, open_quarantine
from logfold.sources.pace import CATCH_UP, Pace
from logfold.sources.tables import TableSpec, open_quarantine_table
from logfold.sources.workspace import cached
from logfold.streaming.publishing import (
    PARTITIONS,
    Changelog,
    read_latest_counts,
    read_published_json,
)
from logfold.streaming.runner import MicroBatch, start
from logfold.streaming.screening import start_validated_stream
from logfold.streaming.state import (
    get_before_and_after,
    get_changed_rows,
    get_extent_label,
    build_live_lookup,
    merge_latest,
    merge_totals,
    persist_lookup,
)

MODEL_KEY = ("manufacturer_text", "model_text")

_UPDATE_SCHEMA = (
    f"market_key string, {METADATA_SCHEMA}, is_delete boolean,"
    " manufacturer_text string, model_text string, submodel_text string"
)
_LATEST_UPDATES = TableSpec(_UPDATE_SCHEMA, MARKET_KEY, LOG_ORDER)
MARKET_TABLE = TableSpec(
    f"{_UPDATE_SCHEMA}, market_value string", MARKET_KEY, LOG_ORDER
)
_MODEL_COUNTS = TableSpec(
    "manufacturer_text string, model_text string, order_count bigint", MODEL_KEY
)


def start_market_table(
    spark: SparkSession,
    source: str,
    table: str,
    new_keys: str,
    quarantine: str,
    state: str,
    pace: Pace = CATCH_UP,
    name: str | None = None,
) -> StreamingQuery:
    """Apply a market changelog to a stored table, and log the entries that each batch inserts.

    Other sessions can query the active entries by `name`, if one is given.
    """
    market_table = MARKET_TABLE.at(spark, table).served_as(name)
    output_log = open_output(spark, new_keys)
    quarantine_log = open_quarantine(spark, quarantine)

    def upsert_batch(updates: DataFrame, batch_label: str) -> None:
        merge_latest(market_table, updates, batch_label)
        before, after = get_before_and_after(market_table, batch_label)
        inserted = find_inserted_rows(
            drop_tombstones(after), drop_tombstones(before), MARKET_KEY
        )
        records = transform_records(
            inserted, key=col("market_key"), value=col("market_value")
        )
        output_log.append(records, batch_label)

    decoded = decode_markets(open_log(spark, source).stream(pace), keep_value=True)
    return start_validated_stream([decoded], quarantine_log, state, pace, upsert_batch)


def scan_market_table(
    spark: SparkSession, table: str, name: str = "markets"
) -> DataFrame:
    """Return the active entries as of the last committed batch, registered as temp view `name`.

    The result is an immutable snapshot, so `find_inserted_rows` on two scans returns the keys
    added between them.
    """
    entries = drop_tombstones(MARKET_TABLE.at(spark, table).read())
    entries.createOrReplaceTempView(name)
    return entries


def start_order_market(
    spark: SparkSession,
    orders: str,
    markets: str,
    output: str,
    order_quarantine: str,
    market_quarantine: str,
    state: str,
    pace: Pace = CATCH_UP,
) -> StreamingQuery:
    """Publish each order with its market entry, using a table snapshot taken at job start."""
    output_log = open_output(spark, output)
    quarantine_log = open_quarantine(spark, order_quarantine)
    with decode_markets(open_log(spark, markets).read()).held() as updates:
        extent_label = get_extent_label(updates.rows)
        open_quarantine_table(spark, market_quarantine).replace(
            updates.rejected, extent_label
        )
        lookup = _persist_market_lookup(updates.accepted, state, extent_label)

    def enrich_batch(batch_orders: DataFrame, batch_label: str) -> None:
        output_log.append(_to_enriched_records(lookup.join(batch_orders)), batch_label)

    decoded = decode_orders(open_log(spark, orders).stream(pace))
    return start_validated_stream([decoded], quarantine_log, state, pace, enrich_batch)


def start_order_market_refresh(
    spark: SparkSession,
    orders: str,
    markets: str,
    output: str,
    quarantine: str,
    state: str,
    pace: Pace = CATCH_UP,
) -> StreamingQuery:
    """Publish each order with its market entry, applying a batch's market updates first."""
    output_log = open_output(spark, output)
    market_table = _LATEST_UPDATES.at(spark, f"{state}/markets")

    def enrich_batch(
        batch_orders: DataFrame, updates: DataFrame, batch_label: str
    ) -> None:
        merge_latest(market_table, updates, batch_label)
        output_log.append(
            _to_enriched_records(
                build_live_lookup(market_table, batch_orders).join(batch_orders)
            ),
            batch_label,
        )

    inputs = [
        decode_orders(open_log(spark, orders).stream(pace)),
        decode_markets(open_log(spark, markets).stream(pace.with_all_files())),
    ]
    return start_validated_stream(
        inputs, open_quarantine(spark, quarantine), state, pace, enrich_batch
    )


def start_orders_per_model(
    spark: SparkSession,
    orders: str,
    markets: str,
    output: str,
    state: str,
    pace: Pace = CATCH_UP,
    partitions: int = PARTITIONS,
) -> StreamingQuery:
    """Publish the order counts that each batch changes, keyed by manufacturer and model as JSON.

    Orders are pre-aggregated by market key to avoid skew from hot keys in the lookup join.
    """
    output_log = Changelog(open_output(spark, output, NUMBER_LOG_SCHEMA), partitions)
    counts_table = _MODEL_COUNTS.at(spark, f"{state}/counts")
    changelog = open_log(spark, markets).read()
    lookup = _persist_market_lookup(
        decode_markets(changelog).accepted, state, get_extent_label(changelog)
    )

    def update_counts(batch: MicroBatch) -> None:
        key_counts = decode_orders(batch.rows).accepted.groupBy(*MARKET_KEY).count()
        with cached(
            lookup.join(key_counts, spread_by=MARKET_KEY).dropna(subset=MODEL_KEY)
        ) as enriched:
            merge_totals(
                counts_table,
                enriched,
                {"order_count": count(col("count"))},
                batch.label,
            )
        changed = get_changed_rows(counts_table, batch.label)
        output_log.publish(
            changed,
            batch.label,
            to_json_object(*MODEL_KEY),
            encode_long(col("order_count")),
        )

    return start(open_log(spark, orders).stream(pace), state, pace, update_counts)


def read_enriched(spark: SparkSession, output: str) -> DataFrame:
    """Read all orders published by `start_order_market` or `start_order_market_refresh`."""
    value_schema = ", ".join(f"`{name}` string" for name in ("order", *ENTRY_FIELDS))
    enriched = read_published_json(spark, output, "market_key", value_schema)
    return enriched.drop("record_time").withColumnRenamed("order", "order_text")


def read_model_counts(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest count per model published by `start_orders_per_model`."""
    model_columns = json_tuple("model", *MODEL_KEY).alias(*MODEL_KEY)
    return read_latest_counts(spark, output, "model", "order_count").select(
        model_columns, "order_count"
    )


def _persist_market_lookup(updates: DataFrame, state: str, extent_label: str) -> Lookup:
    entries = build_snapshot(updates, MARKET_KEY).select(*MARKET_KEY, *ENTRY_FIELDS)
    return persist_lookup(entries, "market_key", f"{state}/markets", extent_label)


def _to_enriched_records(df: DataFrame) -> DataFrame:
    value = to_json_object(col("order_text").alias("order"), *ENTRY_FIELDS)
    return transform_records(df, key=col("market_key"), value=value)
