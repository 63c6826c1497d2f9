"""Batch colour counts over a stored log. `choices` is the output of `parse_valid_choices`."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    get,
    isnotnull,
    lit,
    max_by,
    when,
)

from logfold.operators.aggregates import (
    Measures,
    count,
    with_running_aggregates,
    with_previous,
)
from logfold.operators.changelog import daily_changes
from logfold.operators.retractions import changes_to_deltas, compute_group_deltas
from logfold.plans.colours.choices import (
    CHOICE_ORDER,
    COLOURS,
    USER_KEY,
    colour_index,
    parse_valid_choices,
)
from logfold.sources.logs import open_log
from logfold.sources.tables import TableSpec
from logfold.sources.workspace import materialize

USER_COLOURS = TableSpec(
    "user_key string, colour string, log_offset bigint, record_time timestamp_ltz",
    key=USER_KEY,
)


def user_count() -> Measures:
    """Return the measure that counts a group's users from signed `delta` rows."""
    return {"user_count": count(col("delta"))}


def user_colours(choices: DataFrame) -> DataFrame:
    """Return the latest choice for each user."""
    # Aggregating the colour index keeps all buffers fixed-width, avoiding a sort-based aggregation.
    latest_colour_index = max_by(colour_index(col("colour")), "log_offset")
    return choices.groupBy(*USER_KEY).agg(
        get(lit(list(COLOURS)), latest_colour_index).alias("colour"),
        F.max("log_offset").alias("log_offset"),
        max_by("record_time", "log_offset").alias("record_time"),
    )


def count_users_by_colour(choices: DataFrame) -> DataFrame:
    """Count users by current colour. A previously chosen colour with no current users gets 0."""
    max_offset_exprs = [
        F.max(when(col("colour") == colour, col("log_offset"))).alias(colour)
        for colour in COLOURS
    ]
    user_offsets = choices.groupBy(*USER_KEY).agg(
        F.max("log_offset").alias("newest"), *max_offset_exprs
    )
    colour_offsets = user_offsets.unpivot(
        "newest", COLOURS, "colour", "chosen"
    ).dropna()
    is_current = col("chosen") == col("newest")
    return colour_offsets.groupBy("colour").agg(
        count_if(is_current).alias("user_count")
    )


def build_count_changelog(choices: DataFrame) -> DataFrame:
    """Return the `delta` and resulting `user_count` for each choice and each colour it affects."""
    deltas = materialize(
        compute_group_deltas(
            choices.drop("record_time"), USER_KEY, CHOICE_ORDER, "colour"
        )
    )
    running_counts = with_running_aggregates(
        deltas, ["colour"], CHOICE_ORDER, user_count()
    )
    return running_counts.select(
        "log_offset", "colour", "user_key", "delta", "user_count"
    )


def daily_counts(choices: DataFrame) -> DataFrame:
    """Count users per colour at the end of each UTC day that has at least one choice."""
    changes = daily_changes(choices, USER_KEY, "colour", CHOICE_ORDER)
    deltas = changes_to_deltas(changes, "old_value", "new_value", "colour")
    net_deltas = (
        deltas.groupBy("snapshot_day")
        .pivot("colour", list(COLOURS))
        .sum("delta")
        .fillna(0)
    )
    # An unpartitioned window is acceptable here because there is only one row per day.
    running_window = Window.orderBy("snapshot_day")
    running_counts = net_deltas.withColumns(
        {colour: F.sum(colour).over(running_window) for colour in COLOURS}
    )
    return running_counts.unpivot("snapshot_day", COLOURS, "colour", "user_count")


def build_transition_matrix(choices: DataFrame) -> DataFrame:
    """Count transitions and distinct users for each pair of consecutively chosen colours."""
    transitions = with_previous(
        choices, USER_KEY, CHOICE_ORDER, "colour", "from_colour"
    )
    return (
        transitions.filter(isnotnull("from_colour"))
        .groupBy("from_colour", col("colour").alias("to_colour"))
        .agg(
            F.count("*").alias("pair_count"),
            count_distinct("user_key").alias("user_count"),
        )
    )


def run_user_colour_table(
    spark: SparkSession, source: str, table: str, name: str
) -> None:
    """Write each user's current colour to a table and register it in the catalog as `name`."""
    output_table = USER_COLOURS.at(spark, table)
    output_table.replace(
        user_colours(parse_valid_choices(open_log(spark, source).read()))
    )
    output_table.publish_as(name)
