"""Streaming jobs for purchase enrichment and user counts per city."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from logfold.functions.binary import encode_long
from logfold.operators.aggregates import count, totals
from logfold.operators.changelog import build_snapshot
from logfold.operators.decoding import decode_changelog
from logfold.plans.users.records import USER_KEY, decode_users
from logfold.sources.envelope import (
    LOG_ORDER,
    NUMBER_LOG_SCHEMA,
    POSITION_COLUMNS,
    METADATA_COLUMNS,
    METADATA_SCHEMA,
    TEXT_LOG_SCHEMA,
)
from logfold.sources.logs import Log, open_log, open_output
from logfold.sources.pace import CATCH_UP, Pace
from logfold.sources.tables import TableSpec
from logfold.sources.workspace import cached
from logfold.streaming.publishing import PARTITIONS, Changelog
from logfold.streaming.runner import MicroBatch, filter_by_input, start, union_inputs
from logfold.streaming.state import (
    get_changed_rows,
    get_extent_label,
    build_live_lookup,
    merge_latest,
    merge_totals,
    persist_lookup,
    get_signed_deltas,
)

# The original purchase record plus the raw value of the matching user record.
ENRICHED_PURCHASES_SCHEMA = f"{TEXT_LOG_SCHEMA}, user_value string"

_BUYERS = TableSpec(
    f"record_key string, {METADATA_SCHEMA}, is_delete boolean, user_value string",
    key=["record_key"],
    order=LOG_ORDER,
)
_USER_CITIES = TableSpec(
    "user_key string, log_partition int, log_offset bigint, city string",
    USER_KEY,
    LOG_ORDER,
)
_CITY_COUNTS = TableSpec("city string, user_count bigint", key=["city"])


def start_purchase_user(
    spark: SparkSession,
    purchases: str,
    users: str,
    inner_output: str,
    left_output: str,
    state: str,
    pace: Pace = CATCH_UP,
) -> StreamingQuery:
    """Publish purchases enriched from a snapshot of the user table taken at job start.

    All purchases go to `left_output`. Those with a matching user also go to `inner_output`.
    """
    outputs = [
        open_output(spark, location, ENRICHED_PURCHASES_SCHEMA)
        for location in (inner_output, left_output)
    ]
    changelog = open_log(spark, users)
    extent_label = get_extent_label(changelog.read(spread=False))
    snapshot = build_snapshot(
        _decode_user_values(changelog.read()), ["record_key"]
    ).drop(*METADATA_COLUMNS)
    user_lookup = persist_lookup(snapshot, "record_key", f"{state}/users", extent_label)

    def enrich(batch: MicroBatch) -> None:
        # Skip key filtering for the first batch: it is the backlog, so it references most users.
        batch_lookup = (
            user_lookup.narrowed_to(batch.rows) if batch.number else user_lookup
        )
        _publish_join_outputs(
            batch_lookup.join_with_copies(batch.rows, "left"), *outputs, batch.label
        )

    purchase_stream = (
        open_log(spark, purchases).stream(pace).filter(isnotnull("record_value"))
    )
    return start(purchase_stream, state, pace, enrich)


def start_purchase_user_refresh(
    spark: SparkSession,
    purchases: str,
    users: str,
    inner_output: str,
    left_output: str,
    state: str,
    pace: Pace = CATCH_UP,
) -> StreamingQuery:
    """Publish purchases enriched with user data, applying each batch's user updates first.

    All purchases go to `left_output`. Those with a matching user also go to `inner_output`.
    """
    outputs = [
        open_output(spark, location, ENRICHED_PURCHASES_SCHEMA)
        for location in (inner_output, left_output)
    ]
    user_table = _BUYERS.at(spark, f"{state}/users")

    def enrich(batch: MicroBatch) -> None:
        with cached(batch.rows):
            merge_latest(
                user_table,
                _decode_user_values(filter_by_input(batch.rows, 1)),
                batch.label,
            )
            batch_purchases = filter_by_input(batch.rows, 0).filter(
                isnotnull("record_value")
            )
            joined = build_live_lookup(user_table, batch_purchases).join_with_copies(
                batch_purchases, "left"
            )
            _publish_join_outputs(joined, *outputs, batch.label)

    updates = open_log(spark, users).stream(pace.with_all_files())
    return start(
        union_inputs([open_log(spark, purchases).stream(pace), updates]),
        state,
        pace,
        enrich,
    )


def read_enriched(
    spark: SparkSession, inner_output: str, left_output: str
) -> DataFrame:
    """Union the inner and left output logs of either enrichment job, tagged with `join_kind`."""

    def read_output(join_kind: str, location: str) -> DataFrame:
        records = open_log(spark, location, ENRICHED_PURCHASES_SCHEMA).read(
            spread=False
        )
        return records.select(
            lit(join_kind).alias("join_kind"),
            *POSITION_COLUMNS,
            col("record_key").alias("user_key"),
            col("record_value").alias("purchase_value"),
            "user_value",
        )

    return read_output("inner", inner_output).union(read_output("left", left_output))


def start_users_per_city(
    spark: SparkSession,
    source: str,
    output: str,
    state: str,
    pace: Pace = CATCH_UP,
    partitions: int = PARTITIONS,
    only_changes: bool = False,
) -> StreamingQuery:
    """Publish the per-city user counts changed by each batch. Updates may arrive out of order.

    Counts are stamped with the batch's latest event time. Unless `only_changes` is set, a city is
    published as soon as an update references it, with a count of 0 if that update never applied.
    """
    changelog = Changelog(open_output(spark, output, NUMBER_LOG_SCHEMA), partitions)
    user_cities = _USER_CITIES.at(spark, f"{state}/residences")
    city_counts = _CITY_COUNTS.at(spark, f"{state}/cities")
    net_count = count(col("delta"))

    def update_counts(batch: MicroBatch) -> None:
        decoded = decode_users(batch.rows).accepted.select(
            *user_cities.columns, "record_time"
        )
        with cached(decoded) as updates:
            merge_latest(user_cities, updates, batch.label)
            deltas = get_signed_deltas(user_cities, batch.label).select("city", "delta")
            if only_changes:
                deltas = totals(deltas, ["city"], {"delta": net_count}).filter(
                    "delta <> 0"
                )
            else:
                deltas = deltas.union(updates.select("city", lit(0)))
            merge_totals(
                city_counts, deltas.dropna(), {"user_count": net_count}, batch.label
            )
            [latest_micros] = updates.agg(F.max(unix_micros("record_time"))).first()
        value = encode_long(col("user_count"))
        record_time = timestamp_micros(lit(latest_micros).cast("bigint"))
        changelog.publish(
            get_changed_rows(city_counts, batch.label),
            batch.label,
            col("city"),
            value,
            record_time,
        )

    return start(open_log(spark, source).stream(pace), state, pace, update_counts)


def _decode_user_values(changelog: DataFrame) -> DataFrame:
    return decode_changelog(
        changelog, "users", "record_key", {}, value="user_value"
    ).accepted


def _publish_join_outputs(
    joined: DataFrame, inner_log: Log, left_log: Log, label: str
) -> None:
    """Write both outputs, deriving inner from the stored left rows so they agree after a crash."""
    stored = left_log.append_and_read(joined, label)
    inner_log.append(stored.filter(isnotnull("user_value")), label)
