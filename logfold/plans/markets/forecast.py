"""Forecast daily orders per market key.

Most keys have too few orders to model individually, so weekly seasonality and trend are
estimated across all keys, and only the level is estimated per key.
"""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, isnotnull, lit, struct, when

from logfold.functions.instants import utc_day
from logfold.plans.markets.records import MARKET_KEY
from logfold.sources.workspace import materialize

_DAYS_PER_WEEK = 7

# Pseudocount added to each weekday's orders, to reduce noise in its factor when data is sparse.
_PRIOR_ORDERS = 10

# Fraction of the fitted trend applied to the forecast.
_TREND_DAMPING = 0.8


def forecast_demand(
    orders: DataFrame, start_date: date, horizon_days: int = _DAYS_PER_WEEK
) -> DataFrame:
    """Forecast daily orders for `horizon_days` from `start_date`, for each key with prior orders.

    Each row includes the actual count and, as a baseline, the key's mean over all training days.
    """
    day = col("day")
    keyed_orders = orders.filter(isnotnull("market_key"))
    daily_counts = materialize(
        keyed_orders.groupBy(
            *MARKET_KEY, utc_day(col("record_time")).alias("day")
        ).count()
    )
    is_training = day < lit(start_date)

    # Only one total per day is collected to the driver.
    daily_totals = dict(
        daily_counts.filter(is_training).groupBy("day").agg(F.sum("count")).collect()
    )
    training_days = (start_date - min(daily_totals)).days if daily_totals else 1
    horizon = [start_date + timedelta(days=offset) for offset in range(horizon_days)]

    def build_forecast_struct(forecast_day: date, factor: float) -> Column:
        return struct(
            lit(forecast_day).alias("forecast_day"),
            F.sum(when(day == lit(forecast_day), col("count")).otherwise(0)).alias(
                "actual_orders"
            ),
            lit(factor).alias("factor"),
        )

    per_key = daily_counts.groupBy(*MARKET_KEY).agg(
        (F.sum(when(is_training, col("count"))) / training_days).alias(
            "baseline_orders"
        ),
        array(
            *map(
                build_forecast_struct,
                horizon,
                forecast_day_factors(daily_totals, horizon),
            )
        ).alias("outlooks"),
    )
    exploded = per_key.filter(isnotnull("baseline_orders")).select(
        "*", inline("outlooks")
    )
    forecast = (col("baseline_orders") * col("factor")).alias("forecast_orders")
    return exploded.select(
        *MARKET_KEY, "forecast_day", "actual_orders", "baseline_orders", forecast
    )


def forecast_day_factors(
    daily_totals: Mapping[date, int], horizon: Sequence[date]
) -> list[float]:
    """Forecast the volume of each consecutive `horizon` day relative to the historical daily mean."""
    if not daily_totals:
        return [1.0] * len(horizon)
    training_start = min(daily_totals)
    counts = np.zeros((horizon[0] - training_start).days)
    counts[[(day - training_start).days for day in daily_totals]] = list(
        daily_totals.values()
    )
    past_days = np.arange(len(counts))
    future_days = np.arange(len(horizon)) + len(counts)

    # Differencing at a one-week lag removes weekly seasonality and isolates the trend.
    slope = (
        (counts[_DAYS_PER_WEEK:] - counts[:-_DAYS_PER_WEEK]).mean() / _DAYS_PER_WEEK
        if len(counts) >= 2 * _DAYS_PER_WEEK
        else 0.0
    )

    def estimate_level(days: np.ndarray, damping: float) -> np.ndarray:
        return np.maximum(
            counts.mean() + damping * slope * (days - past_days.mean()), 0.0
        )

    observed = np.bincount(past_days % _DAYS_PER_WEEK, counts, _DAYS_PER_WEEK)
    expected = np.bincount(
        past_days % _DAYS_PER_WEEK, estimate_level(past_days, 1.0), _DAYS_PER_WEEK
    )
    seasonality = (observed + _PRIOR_ORDERS) / (expected + _PRIOR_ORDERS)
    return (
        estimate_level(future_days, _TREND_DAMPING)
        * seasonality[future_days % _DAYS_PER_WEEK]
        / counts.mean()
    ).tolist()
