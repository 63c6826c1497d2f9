"""Queries that run the colour jobs on a dataset's `colour_choices` log."""

from pyspark.sql import DataFrame, SparkSession

from logfold.plans.colours import batch, model, streams
from logfold.plans.colours.choices import as_choices, parse_valid_choices
from logfold.plans.dataset import TRAINING_END, read_log, table_path
from logfold.sources.logs import open_log
from logfold.sources.workspace import allocate_locations

_LOG_NAME = "colour_choices"


def favourite_colour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming colour count and return every update it publishes."""
    choices, output, state = allocate_locations(spark, "choices", "counts", "state")
    source = table_path(data_dir, _LOG_NAME)
    streams.start_favourite_colours(
        spark, source, choices, output, state
    ).awaitTermination()
    return streams.read_count_updates(spark, output)


def stream_clean_colour_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw lines into a log of valid choices keyed by user, and return its records."""
    output, state = allocate_locations(spark, "choices", "state")
    source = table_path(data_dir, _LOG_NAME)
    streams.start_clean_choices(spark, source, output, state).awaitTermination()
    return as_choices(open_log(spark, output).read(spread=False))


def user_colour_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each user's current colour to a lookup table and return its rows."""
    [table] = allocate_locations(spark, "user_colours")
    batch.run_user_colour_table(
        spark, table_path(data_dir, _LOG_NAME), table, "logfold_user_colours"
    )
    return batch.USER_COLOURS.at(spark, table).read()


def colour_counts_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the user count per current colour from the full log."""
    return batch.count_users_by_colour(_read_choices(spark, data_dir))


def colour_count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log in batch and return the user count per colour after each choice."""
    return batch.build_count_changelog(_read_choices(spark, data_dir))


def daily_colour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per colour at the end of each day."""
    return batch.daily_counts(_read_choices(spark, data_dir))


def colour_switch_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count user transitions between each pair of colours."""
    return batch.build_transition_matrix(_read_choices(spark, data_dir))


def next_colour_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict colour probabilities for the choices made after the training period."""
    return model.predict_next_colours(_read_choices(spark, data_dir), TRAINING_END)


def _read_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_valid_choices(read_log(spark, data_dir, _LOG_NAME))
