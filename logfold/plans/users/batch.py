"""Batch jobs that build user tables and purchase reports from stored logs.

`updates` holds the accepted rows of a decoded changelog, and `purchases` holds raw log records.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, isnotnull, lit

from logfold.functions.instants import timestamp_literal, utc_day
from logfold.functions.numbers import exact_sum, narrow, widen
from logfold.operators.changelog import build_snapshot
from logfold.operators.joins import TemporalTable, Lookup
from logfold.operators.records import drop_copies
from logfold.operators.retractions import compute_group_deltas
from logfold.plans.colours.batch import user_colours
from logfold.plans.markets.batch import build_market_lookup
from logfold.plans.markets.records import ENTRY_FIELDS
from logfold.plans.users.records import (
    PROFILE_FIELDS,
    USER_KEY,
    decode_users,
    extract_purchase_amounts,
    extract_purchase_fields,
)
from logfold.sources.envelope import (
    LOG_ORDER,
    POSITION_COLUMNS,
    METADATA_COLUMNS,
    METADATA_SCHEMA,
    TIME_ORDER,
)
from logfold.sources.folders import Folder
from logfold.sources.logs import open_log, open_quarantine
from logfold.sources.tables import TableSpec
from logfold.streaming.state import merge_latest

USERS = TableSpec(
    f"user_key string, {METADATA_SCHEMA}, is_delete boolean,"
    " user_name string, city string, tier string",
    key=USER_KEY,
    order=LOG_ORDER,
)


def get_users_as_of(updates: DataFrame, as_of: datetime) -> DataFrame:
    """Return a snapshot of the user table at event time `as_of`."""
    snapshot = build_snapshot(
        updates.filter(col("record_time") <= timestamp_literal(as_of)),
        USER_KEY,
        TIME_ORDER,
    )
    return snapshot.select(
        *USER_KEY, col("record_time").alias("updated_at"), *PROFILE_FIELDS
    )


def compute_city_deltas(updates: DataFrame) -> DataFrame:
    """Return a delta per update and affected city: -1 for leaving, 1 for entering, 0 for staying."""
    user_cities = drop_copies(updates.select(*POSITION_COLUMNS, *USER_KEY, "city"))
    return compute_group_deltas(user_cities, USER_KEY, LOG_ORDER, "city").select(
        *POSITION_COLUMNS, "city", *USER_KEY, "delta"
    )


def join_purchases_with_users(purchases: DataFrame, updates: DataFrame) -> DataFrame:
    """Left join purchases to current user profiles, flagging matches with `user_found`."""
    users = build_snapshot(updates, USER_KEY).select(
        *USER_KEY, lit(True).alias("user_found"), *PROFILE_FIELDS
    )
    joined = Lookup(users, "user_key").join(
        extract_purchase_fields(purchases, "purchase_id"), "left"
    )
    flagged = joined.fillna({"user_found": False})
    return flagged.select(
        *POSITION_COLUMNS, *USER_KEY, "purchase_id", "user_found", *PROFILE_FIELDS
    )


def join_purchases_with_entries(
    purchases: DataFrame, market_updates: DataFrame
) -> DataFrame:
    """Inner join purchases to current market entries on `market_key`. Rows stay keyed by user."""
    parsed = extract_purchase_fields(purchases, "purchase_id", "market_key")
    return (
        build_market_lookup(market_updates)
        .join(parsed)
        .select(*parsed.columns, *ENTRY_FIELDS)
    )


def aggregate_daily_city_spend(purchases: DataFrame, updates: DataFrame) -> DataFrame:
    """Aggregate purchases, buyers and spend by UTC day and the buyer's city at purchase time."""
    history = TemporalTable(
        updates.select(*METADATA_COLUMNS, *USER_KEY, "city"), "user_key"
    )
    with_city = history.join(extract_purchase_amounts(purchases), "home").filter(
        isnotnull("home.city")
    )
    day = utc_day(col("record_time")).alias("purchase_day")
    return with_city.groupBy(day, col("home.city").alias("city")).agg(
        count("*").alias("purchase_count"),
        count_distinct("user_key").alias("buyer_count"),
        exact_sum(col("amount")).alias("spend"),
    )


def aggregate_colour_spend(purchases: DataFrame, choices: DataFrame) -> DataFrame:
    """Aggregate purchases, buyers and spend by current favourite colour, defaulting to `none`.

    Purchases are pre-aggregated per buyer, so the join has one row per key on both sides.
    """
    total_spend = F.sum(widen(col("amount"))).alias("spent")
    buyer_totals = (
        extract_purchase_amounts(purchases)
        .groupBy(*USER_KEY)
        .agg(count("*").alias("bought"), total_spend)
    )
    with_colour = buyer_totals.join(user_colours(choices), USER_KEY, "left")
    return with_colour.groupBy(coalesce("colour", lit("none")).alias("colour")).agg(
        F.sum("bought").alias("purchase_count"),
        count("*").alias("buyer_count"),
        narrow(F.sum("spent")).alias("spend"),
    )


def run_user_merge(
    spark: SparkSession, deliveries: str, table: str, quarantine: str
) -> None:
    """Merge each unprocessed subfolder of `deliveries` into the user table.

    Deliveries may overlap or arrive out of order. The table retains tombstones; filter them out
    on read with `drop_tombstones`.
    """
    users = USERS.at(spark, table)
    quarantine_log = open_quarantine(spark, quarantine)
    folder = Folder(spark, deliveries)
    merged_labels = set(users.labels())
    for name in folder.names():
        label = name.replace("=", "-")
        if label not in merged_labels:
            with decode_users(
                open_log(spark, folder.child(name)).read()
            ).held() as decoded:
                quarantine_log.append(decoded.rejected, label)
                merge_latest(users, decoded.accepted, label)
