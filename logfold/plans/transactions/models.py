"""Account segmentation and outlier detection. `transactions` are the decoder's accepted rows."""

from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    lit,
    log,
    log1p,
    stddev_samp,
    try_divide,
)

from logfold.functions.instants import timestamp_literal
from logfold.operators.joins import Lookup
from logfold.sources.workspace import materialize


def segment_accounts(
    transactions: DataFrame, num_segments: int = 4, seed: int = 1
) -> DataFrame:
    """Cluster accounts with k-means by transaction count and typical absolute amount.

    Both features are log-scaled so that a few very large accounts do not dominate the clusters.
    """
    account_features = materialize(
        transactions.groupBy("account").agg(
            log(count("*")).alias("activity"),
            avg(log1p(F.abs(col("amount").cast("double")))).alias("amount_level"),
        )
    )
    feature_array = array("activity", "amount_level")
    [has_variance] = account_features.agg(
        F.min(feature_array) != F.max(feature_array)
    ).first()
    if not has_variance:
        return account_features.withColumn("segment", lit(0))
    training_df = account_features.withColumn(
        "features", array_to_vector(feature_array)
    )
    # One initialization step per segment finds k distinct points even when nearly all are equal.
    kmeans = KMeans(
        k=num_segments,
        seed=seed,
        initSteps=num_segments,
        maxIter=100,
        predictionCol="segment",
    )
    return kmeans.fit(training_df).transform(training_df).drop("features")


def detect_amount_outliers(
    transactions: DataFrame,
    training_end: datetime,
    min_samples: int = 10,
    threshold: float = 3.0,
) -> DataFrame:
    """Return transactions sent at or after `training_end` with outlier amounts for their account.

    An outlier is more than `threshold` standard deviations from the account's training mean.
    Accounts with fewer than `min_samples` training transactions, or zero variance, are skipped.
    """
    is_training = col("record_time") < timestamp_literal(training_end)
    account_stats = (
        transactions.filter(is_training)
        .groupBy("account")
        .agg(
            avg("amount").alias("usual_amount"),
            stddev_samp("amount").alias("spread"),
            ((count("*") >= min_samples) & (F.min("amount") < F.max("amount"))).alias(
                "judged"
            ),
        )
        .filter("judged")
        .drop("judged")
    )
    z_score = try_divide(col("amount") - col("usual_amount"), "spread")
    return (
        Lookup(account_stats, "account")
        .join(transactions.filter(~is_training))
        .select(
            "log_offset",
            "account",
            "amount",
            "usual_amount",
            "spread",
            z_score.alias("score"),
        )
        .filter(F.abs("score") > threshold)
    )
