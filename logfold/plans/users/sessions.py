"""Per-user purchase sessionization that stays exact for arbitrarily late data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, expr, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from logfold.functions.numbers import narrow, widen
from logfold.operators.changelog import drop_tombstones
from logfold.plans.users.records import USER_KEY, extract_purchase_amounts
from logfold.sources.logs import open_log
from logfold.sources.pace import CATCH_UP, Pace
from logfold.sources.tables import TableSpec
from logfold.sources.workspace import cached, materialize
from logfold.streaming.runner import MicroBatch, start
from logfold.streaming.state import SEEN_OFFSETS, merge_seen

_SESSIONS = TableSpec(
    "user_key string, session_start timestamp_ltz, session_end timestamp_ltz,"
    " purchase_count bigint, spend bigint, is_delete boolean",
    key=[*USER_KEY, "session_start"],
    found_by=USER_KEY,
)


def start_purchase_sessions(
    spark: SparkSession,
    source: str,
    table: str,
    state: str,
    pace: Pace = CATCH_UP,
    gap_seconds: int = 1800,
) -> StreamingQuery:
    """Maintain a table of per-user purchase sessions, split at gaps longer than `gap_seconds`.

    There is no watermark. A late purchase can extend a past session or merge two into one.
    """
    sessions = _SESSIONS.at(spark, table)
    seen_offsets = SEEN_OFFSETS.at(spark, f"{state}/seen")
    gap_micros = gap_seconds * 1_000_000

    def upsert_sessions(batch: MicroBatch) -> None:
        with cached(extract_purchase_amounts(batch.rows)) as purchases:
            buckets = materialize(
                _aggregate_time_buckets(
                    merge_seen(seen_offsets, purchases, batch.label), gap_micros
                )
            )
        existing = drop_tombstones(sessions.lookup(buckets, before=batch.label))
        sessions.upsert(
            _compute_session_changes(existing, buckets, gap_micros), batch.label
        )

    return start(open_log(spark, source).stream(pace), state, pace, upsert_sessions)


def read_sessions(spark: SparkSession, table: str) -> DataFrame:
    """Read the current sessions of a running or stopped `start_purchase_sessions` query."""
    return drop_tombstones(_SESSIONS.at(spark, table).read())


def _aggregate_time_buckets(purchases: DataFrame, gap_micros: int) -> DataFrame:
    """Pre-aggregate each user's purchases into time buckets too short to span two sessions.

    This bounds the rows per user by the time range, regardless of purchase volume.
    """
    bucket_start = expr(
        f"unix_micros(record_time) - pmod(unix_micros(record_time), {gap_micros + 1})"
    )
    totals = purchases.groupBy(*USER_KEY, bucket_start.alias("stretch")).agg(
        F.min("record_time").alias("session_start"),
        F.max("record_time").alias("session_end"),
        count("*").alias("purchase_count"),
        F.sum(widen(col("amount"))).alias("spend"),
    )
    return totals.drop("stretch")


def _compute_session_changes(
    existing: DataFrame, buckets: DataFrame, gap_micros: int
) -> DataFrame:
    """Return sessions containing a new bucket, plus tombstones for the sessions merged into them."""
    intervals = existing.withColumn("is_new", lit(False))
    intervals = intervals.unionByName(buckets.withColumn("is_new", lit(True)))
    user_window = Window.partitionBy(*USER_KEY).orderBy("session_start", "is_new")
    max_prev_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = max_prev_end.isNull() | (
        unix_micros("session_start") - unix_micros(max_prev_end) > gap_micros
    )
    flagged = intervals.withColumn("opens", is_session_start)
    numbered = flagged.withColumn("number", count_if("opens").over(user_window))

    session_window = Window.partitionBy(*USER_KEY, "number")
    merged = numbered.withColumns(
        {
            "is_changed": bool_or("is_new").over(session_window),
            "session_end": F.max("session_end").over(session_window),
            "purchase_count": F.sum("purchase_count").over(session_window),
            "spend": narrow(F.sum("spend").over(session_window)),
            "is_delete": ~col("opens"),
        }
    )
    return merged.filter("is_changed AND (opens OR NOT is_new)")
