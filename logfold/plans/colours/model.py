"""Prediction of a user's next colour from their previous and most frequent colours."""

from collections import Counter
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    greatest,
    isnotnull,
    lit,
    map_from_arrays,
    struct,
    when,
)

from logfold.functions.instants import timestamp_literal
from logfold.operators.aggregates import Measure, count, last, with_running_aggregates
from logfold.plans.colours.choices import CHOICE_ORDER, COLOURS, USER_KEY
from logfold.sources.workspace import materialize

# Maps (previous colour, most frequent colour) to probabilities in COLOURS order.
Model = dict[tuple[str, str], list[float]]

# Smoothing strength: above this many examples, a context's counts outweigh the previous-colour prior.
_PRIOR_EXAMPLES = 50


def predict_next_colours(choices: DataFrame, training_end: datetime) -> DataFrame:
    """Train on choices with an event time before `training_end` and predict the rest.

    Each prediction uses only the model and the user's choices at lower offsets, so a user's first
    choice has no prediction. To avoid leakage, training never uses choices at or after
    `training_end`, even as features.
    """
    is_training = col("record_time") < timestamp_literal(training_end)
    measures = _history_measures("trained", is_training) | _history_measures(
        "seen", lit(True)
    )
    with_history = with_running_aggregates(
        choices, USER_KEY, CHOICE_ORDER, measures, include_own=False
    )
    context = when(is_training, _context_features("trained")).otherwise(
        _context_features("seen")
    )
    examples = materialize(
        with_history.withColumns({"trains": is_training, "context": context})
        .select("log_offset", "user_key", "colour", "trains", "context.*")
        .filter(isnotnull("previous"))
    )

    model = fit(examples.filter("trains"))
    model_map = map_from_arrays(
        lit([" ".join(key) for key in model]), lit(list(model.values()))
    )
    probabilities = model_map[concat_ws(" ", "previous", "usual")]
    return examples.filter("NOT trains").select(
        "log_offset",
        "user_key",
        col("colour").alias("actual_colour"),
        *(
            probabilities[index].alias(f"p_{colour}")
            for index, colour in enumerate(COLOURS)
        ),
    )


def fit(examples: DataFrame) -> Model:
    """Fit the model on `previous`, `usual` and `colour`, collecting at most 27 rows to the driver."""
    count_rows = examples.groupBy("previous", "usual", "colour").count().collect()
    counts = Counter(
        {
            (previous, most_frequent, colour): n
            for previous, most_frequent, colour, n in count_rows
        }
    )
    model = {}
    for previous in COLOURS:
        prior = _normalize_weights(
            [
                1 + sum(counts[previous, c, colour] for c in COLOURS)
                for colour in COLOURS
            ]
        )
        for most_frequent in COLOURS:
            model[previous, most_frequent] = _normalize_weights(
                [
                    counts[previous, most_frequent, c] + _PRIOR_EXAMPLES * p
                    for c, p in zip(COLOURS, prior)
                ]
            )
    return model


def _normalize_weights(weights: list[float]) -> list[float]:
    return [weight / sum(weights) for weight in weights]


def _history_measures(prefix: str, condition: Column) -> dict[str, Measure]:
    colour = col("colour")
    count_measures = {
        f"{prefix}_{c}": count(condition & (colour == c)) for c in COLOURS
    }
    return count_measures | {f"{prefix}_last": last(CHOICE_ORDER, colour, condition)}


def _context_features(prefix: str) -> Column:
    counts = [
        struct(col(f"{prefix}_{c}").alias("n"), lit(c).alias("colour")) for c in COLOURS
    ]
    return struct(
        col(f"{prefix}_last.value").alias("previous"),
        greatest(*counts)["colour"].alias("usual"),
    )
