import math
from collections import Counter
from statistics import mean

import pytest

from logfold.plans.colours import batch, queries, sql, streams
from logfold.plans.colours.choices import COLOURS, parse_valid_choices
from logfold.plans.colours.model import predict_next_colours
from logfold.plans.dataset import TRAINING_END
from logfold.sources.logs import open_log
from tests.support import (
    at,
    append_parquet_file,
    make_dataframe,
    make_records,
    record,
    run_sql,
    collect_tuples,
)

LINES = ["ana,blue", "bo,green", "ana,red", "cy,red"]
EXPECTED_COUNTS = {"blue": 0, "green": 1, "red": 2}


def as_records(lines):
    return make_records((None, line) for line in lines)


def test_colour_change_retracts_previous_colour(spark, places):
    source, choices, output, state = places("lines", "choices", "counts", "state")
    append_parquet_file(source, as_records([*LINES, "bo,teal", "bo,green"]))
    streams.start_favourite_colours(
        spark, source, choices, output, state
    ).awaitTermination()

    assert sorted(collect_tuples(streams.read_count_updates(spark, output))) == [
        (0, "blue", 1),
        (1, "green", 1),
        (2, "blue", 0),
        (2, "red", 1),
        (3, "red", 2),
        (5, "green", 1),
    ]
    assert (
        dict(collect_tuples(streams.read_colour_counts(spark, state)))
        == EXPECTED_COUNTS
    )
    assert record(2, "ana", "red") in collect_tuples(open_log(spark, choices).read())


@pytest.mark.parametrize(
    "more, changed",
    [
        (["BO,Red"], {"green": 0, "red": 3}),
        ([",red", "di,red,x"], {"red": 4}),
        (["bo,yellow", "bo, red", "bo", "bo,", ",", "red", None], {}),
    ],
)
def test_keeps_zero_counts_and_ignores_invalid_choices(spark, more, changed):
    choices_df = parse_valid_choices(make_dataframe(spark, as_records(LINES + more)))
    assert (
        dict(collect_tuples(batch.count_users_by_colour(choices_df)))
        == EXPECTED_COUNTS | changed
    )


def test_counts_omit_colours_never_chosen(spark):
    choices_df = parse_valid_choices(make_dataframe(spark, as_records(LINES[:1])))
    assert collect_tuples(batch.count_users_by_colour(choices_df)) == [("blue", 1)]


def test_colour_table_can_be_queried_by_name(spark, places):
    source, table = places("lines", "table")
    batch.run_user_colour_table(
        spark, append_parquet_file(source, as_records(LINES)), table, "favourites"
    )
    assert collect_tuples(
        spark.sql("SELECT colour FROM favourites WHERE user_key = 'ana'")
    ) == [("red",)]


def test_held_out_log_loss_is_within_tolerance_of_markov_baseline(spark, sample):
    transition_counts = Counter()
    last_training_colour = {}
    last_colour = {}
    held_out = {}
    for offset, time, user, colour in sorted(
        collect_tuples(run_sql(sql.VALID_CHOICES, sample))
    ):
        if time < TRAINING_END:
            transition_counts[last_training_colour.get(user), colour] += 1
            last_training_colour[user] = colour
        elif user in last_colour:
            held_out[offset] = last_colour[user], colour
        last_colour[user] = colour
    baseline_log_loss = mean(
        -math.log(
            (transition_counts[a, b] + 1)
            / sum(transition_counts[a, c] + 1 for c in COLOURS)
        )
        for a, b in held_out.values()
    )

    predictions = queries.next_colour_model(spark, str(sample)).collect()
    assert sorted(row.log_offset for row in predictions) == list(held_out)
    assert all(
        min(row[3:]) > 0 and sum(row[3:]) == pytest.approx(1) for row in predictions
    )
    assert (
        mean(-math.log(row[f"p_{row.actual_colour}"]) for row in predictions)
        <= baseline_log_loss + 0.02
    )


def test_held_out_label_does_not_leak_into_its_prediction(spark, either_plan):
    def predict(colour):
        records = [
            record(n, None, f"ana,{COLOURS[n % 5 % 3]}", 0)
            for n in range(60)
            if n != 30
        ]
        choices_df = parse_valid_choices(
            make_dataframe(spark, [*records, record(30, None, f"ana,{colour}", 100)])
        )
        [row] = predict_next_colours(choices_df, at(50)).drop("actual_colour").collect()
        return row

    assert predict("red") == predict("blue")
