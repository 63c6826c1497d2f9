"""Queries that run the user jobs on a dataset's `user_updates` and `user_purchases`."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from logfold.functions.binary import decode_long
from logfold.functions.instants import utc_week
from logfold.operators.changelog import drop_tombstones
from logfold.plans.colours.choices import parse_valid_choices
from logfold.plans.dataset import SNAPSHOT_TIME, read_log, table_path
from logfold.plans.markets.records import decode_markets
from logfold.plans.users import batch, sessions, streams
from logfold.plans.users.records import PROFILE_FIELDS, USER_KEY, decode_users
from logfold.sources.envelope import NUMBER_LOG_SCHEMA
from logfold.sources.logs import open_log
from logfold.sources.workspace import allocate_locations
from logfold.streaming.publishing import read_latest_counts
from logfold.streaming.replay import replay, split_by_period

_USERS = "user_updates"
_PURCHASES = "user_purchases"


def purchase_user_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the purchase stream to the user table and union the inner and left join outputs."""
    inner, left, state = allocate_locations(spark, "inner", "left", "state")
    sources = table_path(data_dir, _PURCHASES), table_path(data_dir, _USERS)
    streams.start_purchase_user(spark, *sources, inner, left, state).awaitTermination()
    return streams.read_enriched(spark, inner, left)


def stream_purchase_user_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both logs in weekly batches and enrich purchases with the user data seen so far."""
    locations = allocate_locations(
        spark, "purchases", "users", "inner", "left", "state"
    )
    purchases, users, inner, left, _ = locations
    inputs = {
        purchases: _read_purchases(spark, data_dir),
        users: read_log(spark, data_dir, _USERS),
    }
    replay(
        inputs,
        lambda pace: streams.start_purchase_user_refresh(spark, *locations, pace),
    )
    return streams.read_enriched(spark, inner, left)


def stream_purchase_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the purchase stream by user and return the stored session table."""
    table, state = allocate_locations(spark, "sessions", "state")
    source = table_path(data_dir, _PURCHASES)
    sessions.start_purchase_sessions(spark, source, table, state).awaitTermination()
    return sessions.read_sessions(spark, table)


def key_partitioned_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay updates by week and return each city count change with its partition and offset."""
    source, output, state = allocate_locations(spark, "users", "counts", "state")
    job = partial(
        streams.start_users_per_city, spark, source, output, state, only_changes=True
    )
    replay({source: read_log(spark, data_dir, _USERS)}, job)
    changes = open_log(spark, output, NUMBER_LOG_SCHEMA).read(spread=False)
    return changes.select(
        utc_week(col("record_time")).alias("week_start"),
        col("record_key").alias("city"),
        decode_long(col("record_value")).alias("user_count"),
        col("log_partition").alias("out_partition"),
        col("log_offset").alias("out_offset"),
    )


def stream_users_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the user updates and return the latest published user count per city."""
    output, state = allocate_locations(spark, "counts", "state")
    source = table_path(data_dir, _USERS)
    streams.start_users_per_city(spark, source, output, state).awaitTermination()
    return read_latest_counts(spark, output, "city", "user_count")


def user_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge weekly deliveries of updates into a stored table and return the current users."""
    deliveries, table, quarantine = allocate_locations(
        spark, "deliveries", "users", "quarantine"
    )
    split_by_period(read_log(spark, data_dir, _USERS), deliveries)
    batch.run_user_merge(spark, deliveries, table, quarantine)
    return drop_tombstones(batch.USERS.at(spark, table).read()).select(
        *USER_KEY, "log_offset", *PROFILE_FIELDS
    )


def user_table_at_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user table as of `SNAPSHOT_TIME`."""
    return batch.get_users_as_of(_read_user_updates(spark, data_dir), SNAPSHOT_TIME)


def user_city_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the signed per-city count deltas for each user update."""
    return batch.compute_city_deltas(_read_user_updates(spark, data_dir))


def purchase_user_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every purchase with its buyer's current profile."""
    return batch.join_purchases_with_users(
        _read_purchases(spark, data_dir), _read_user_updates(spark, data_dir)
    )


def purchase_market_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each purchase to the market entry referenced in its payload."""
    markets = decode_markets(read_log(spark, data_dir, "market_updates")).accepted
    return batch.join_purchases_with_entries(_read_purchases(spark, data_dir), markets)


def daily_spend_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily spend by the buyer's city at purchase time."""
    return batch.aggregate_daily_city_spend(
        _read_purchases(spark, data_dir), _read_user_updates(spark, data_dir)
    )


def spend_per_favourite_colour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend by the buyer's current favourite colour."""
    choices = parse_valid_choices(read_log(spark, data_dir, "colour_choices"))
    return batch.aggregate_colour_spend(_read_purchases(spark, data_dir), choices)


def _read_user_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_users(read_log(spark, data_dir, _USERS)).accepted


def _read_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log(spark, data_dir, _PURCHASES)
