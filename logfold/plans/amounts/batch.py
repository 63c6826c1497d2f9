"""Batch totals and folds over a stored log. `amounts` holds the valid rows from `decode_amounts`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, max_by, when

from logfold.functions.binary import encode_long
from logfold.functions.numbers import exact_sum
from logfold.operators.fold import Fold, fold_by_key
from logfold.plans.amounts.records import ACCOUNT_ORDER, decode_amounts
from logfold.sources.envelope import NUMBER_LOG_SCHEMA
from logfold.sources.file_log import FileLog
from logfold.sources.logs import open_log
from logfold.sources.tables import open_quarantine_table


def build_total_records(amounts: DataFrame) -> DataFrame:
    """Build one record per account with its 8-byte total, at the log position of its last amount.

    This is equivalent to compacting the log of running totals.
    """
    return amounts.groupBy(col("account").alias("record_key")).agg(
        max_by("log_partition", "log_offset").alias("log_partition"),
        F.max("log_offset").alias("log_offset"),
        max_by("record_time", "log_offset").alias("record_time"),
        encode_long(exact_sum(col("amount"))).alias("record_value"),
    )


def summarize_fold_outcomes(amounts: DataFrame, fold: Fold) -> DataFrame:
    """Return each account's balance after `fold`, with counts of applied and declined amounts."""
    declined = col("declined")
    folded_df = fold_by_key(
        amounts.select("log_offset", "account", "amount"),
        "account",
        ACCOUNT_ORDER,
        "amount",
        fold,
    )
    return folded_df.groupBy("account").agg(
        max_by("state", "log_offset").alias("balance"),
        count_if(~declined).alias("applied_count"),
        count_if(declined).alias("declined_count"),
        F.min(when(declined, col("log_offset"))).alias("first_declined_offset"),
    )


def run_amount_totals(
    spark: SparkSession, source: str, target: str, quarantine: str
) -> None:
    """Write each account's total as a compacted log at the new location `target`."""
    with decode_amounts(
        open_log(spark, source, NUMBER_LOG_SCHEMA).read()
    ).held() as decoded:
        open_quarantine_table(spark, quarantine, NUMBER_LOG_SCHEMA).replace(
            decoded.rejected
        )
        FileLog(spark, target, NUMBER_LOG_SCHEMA).write(
            build_total_records(decoded.accepted)
        )
