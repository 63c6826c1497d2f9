"""Batch jobs for balances and reports. `transactions` are the rows accepted by the log's decoder."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    equal_null,
    greatest,
    least,
    lit,
    percentile_approx,
    unix_millis,
    when,
)

from logfold.functions.instants import (
    EPOCH,
    format_timestamp,
    timestamp_literal,
    utc_day,
)
from logfold.functions.numbers import narrow, widen
from logfold.operators.aggregates import max_measure, with_running_aggregates, totals
from logfold.plans.transactions.records import (
    ACCOUNT_KEY,
    ACCOUNT_ORDER,
    BALANCES,
    SKIP_REASONS,
    balance_measures,
    decode_transactions,
)
from logfold.sources.envelope import TEXT_LOG_SCHEMA
from logfold.sources.logs import open_log
from logfold.sources.tables import TableSpec, open_quarantine_table

TYPED_TRANSACTIONS = TableSpec(
    "log_offset bigint, account string, amount bigint, event_time timestamp_ltz, time_text string,"
    " payer_name string, name_matches boolean, event_day date",
    partition_by=["event_day"],
)
EXCLUDED_RECORDS = TableSpec(f"{TEXT_LOG_SCHEMA}, reason string, outcome string")

_DELAY_QUANTILES = {"p50_millis": 0.5, "p95_millis": 0.95, "p99_millis": 0.99}

# The relative rank error of `percentile_approx` is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


class RejectedRecordsError(ValueError):
    """Raised when strict validation finds malformed records."""


def balances(transactions: DataFrame) -> DataFrame:
    """Return each account's transaction count, balance and latest event time."""
    return totals(transactions, ACCOUNT_KEY, balance_measures())


def compute_running_balances(transactions: DataFrame) -> DataFrame:
    """Return the account's running count, balance and latest event time after each transaction."""
    measures = balance_measures()
    running_totals = with_running_aggregates(
        transactions, ACCOUNT_KEY, ACCOUNT_ORDER, measures
    )
    return running_totals.select("log_offset", "account", "amount", *measures)


def find_late_arrivals(transactions: DataFrame) -> DataFrame:
    """Return transactions whose event time precedes the latest already seen for their account."""
    measures = {"newest": max_measure(col("event_time"))}
    with_prior_max = with_running_aggregates(
        transactions, ACCOUNT_KEY, ACCOUNT_ORDER, measures, include_own=False
    )
    return (
        with_prior_max.withColumn(
            "stored_time", greatest("newest", timestamp_literal(EPOCH))
        )
        .withColumn(
            "late_millis", unix_millis("stored_time") - unix_millis("event_time")
        )
        .filter("late_millis > 0")
        .select("log_offset", "account", "event_time", "stored_time", "late_millis")
    )


def build_daily_statements(transactions: DataFrame) -> DataFrame:
    """Compute credits, debits, and opening and closing balances per account and UTC event date."""
    day = utc_day(col("event_time")).alias("statement_day")
    daily_totals = transactions.groupBy("account", day).agg(
        count("*").alias("txn_count"),
        F.sum(widen(greatest("amount", lit(0)))).alias("credits"),
        (-F.sum(widen(least("amount", lit(0))))).alias("debits"),
    )
    net_amount = col("credits") - col("debits")
    # With one row per account and day, window partition size is bounded by the number of days.
    statements = daily_totals.withColumn(
        "closing",
        F.sum(net_amount).over(Window.partitionBy("account").orderBy("statement_day")),
    )
    amounts = {
        "credits": col("credits"),
        "debits": col("debits"),
        "opening_balance": col("closing") - net_amount,
        "closing_balance": col("closing"),
    }
    return statements.withColumns(
        {name: narrow(value) for name, value in amounts.items()}
    ).drop("closing")


def estimate_delay_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate quantiles of the delay from event time to record time, per UTC record date."""
    delay_millis = unix_millis("record_time") - unix_millis("event_time")
    quantiles = percentile_approx(
        delay_millis, list(_DELAY_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    daily_stats = transactions.groupBy(
        utc_day(col("record_time")).alias("record_day")
    ).agg(count("*").alias("txn_count"), quantiles.alias("quantiles"))
    quantile_columns = (
        col("quantiles")[i].alias(name) for i, name in enumerate(_DELAY_QUANTILES)
    )
    return daily_stats.select("record_day", "txn_count", *quantile_columns)


def run_balance_backfill(
    spark: SparkSession, source: str, table: str, quarantine: str
) -> None:
    """Recompute the balance table from the full transaction log."""
    with decode_transactions(open_log(spark, source).read()).held() as decoded:
        open_quarantine_table(spark, quarantine).replace(decoded.rejected)
        BALANCES.at(spark, table).replace(balances(decoded.accepted))


def run_transaction_ingest(
    spark: SparkSession,
    source: str,
    table: str,
    quarantine: str,
    file_format: str | None = None,
) -> None:
    """Load a transaction log into a typed table partitioned by UTC day. Reruns overwrite it."""
    records = open_log(spark, source, file_format=file_format).read()
    with decode_transactions(records, with_payer=True).held() as decoded:
        open_quarantine_table(spark, quarantine).replace(decoded.rejected)
        with_event_day = decoded.accepted.withColumn(
            "event_day", utc_day(col("event_time"))
        )
        # Rebalance to write few files per day while still splitting skewed days across tasks.
        typed_transactions = with_event_day.hint("rebalance", "event_day").withColumns(
            {
                "time_text": format_timestamp(col("event_time")),
                "name_matches": equal_null("payer_name", "account"),
            }
        )
        TYPED_TRANSACTIONS.at(spark, table).replace(typed_transactions)


def run_transaction_validation(
    spark: SparkSession, source: str, quarantine: str, strict: bool = False
) -> None:
    """Quarantine records excluded from the balances. If `strict`, then raise on malformed ones."""
    excluded = decode_transactions(
        open_log(spark, source).read(), list_skipped=True
    ).rejected
    outcome = when(col("reason").isin(*SKIP_REASONS), "skipped").otherwise("rejected")
    quarantine_table = EXCLUDED_RECORDS.at(spark, quarantine)
    quarantine_table.replace(excluded.withColumn("outcome", outcome))
    if strict and (
        rejected_count := quarantine_table.read().filter("outcome = 'rejected'").count()
    ):
        raise RejectedRecordsError(
            f"{rejected_count} records were rejected; see {quarantine}"
        )
