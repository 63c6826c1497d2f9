import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from logfold.llm import language_id, queries
from logfold.llm.language_id import fit_language_model, identify_languages
from tests.llm.support import (
    documents,
    preserves_input_columns,
    generate_text,
    add_conflicting_columns,
)
from tests.support import (
    collect_multiset,
    make_dataframe,
    get_physical_plan,
    collect_tuples,
)

LABELLED_SCHEMA = "text string, lang string"

# Synthetic languages, distinguished by their letter frequencies.
LETTERS = {"aa": "aaabbcdeé", "bb": "abcccddeß", "cc": "abcdeeeññ"}


def generate_samples(seed, count, max_words):
    rng = random.Random(seed)
    langs = rng.choices(list(LETTERS), (6, 2, 1), k=count)
    return [
        (generate_text(rng, rng.randint(1, max_words), LETTERS[lang]), lang)
        for lang in langs
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, "zz"), ("", "zz"), ("12 !", "zz"), ("unlabelled", None)]
    return fit_language_model(
        make_dataframe(
            spark, generate_samples(1, 2000, 30) + invalid_rows, LABELLED_SCHEMA
        )
    )


def test_scores_are_calibrated_probabilities(spark, model):
    predictions = identify_languages(
        make_dataframe(spark, generate_samples(2, 4000, 3), LABELLED_SCHEMA), model
    )
    outcomes = collect_tuples(
        predictions.selectExpr("lang = lang_pred", "score", "rejected")
    )
    correct, score, rejected = np.array(outcomes).T

    assert correct.mean() > 0.8 and abs(score.mean() - correct.mean()) < 0.06
    assert correct[score > 0.95].mean() > 0.95
    assert correct[rejected == 1].mean() < 0.7 < correct[rejected == 0].mean()


def test_edge_case_rows(spark, model):
    rng = random.Random(3)
    aa_text, bb_text = (
        generate_text(rng, 2000, LETTERS[lang]) for lang in ("aa", "bb")
    )
    texts = [
        None,
        "",
        " \n",
        "12 + 3 €",
        aa_text,
        aa_text.upper(),
        aa_text + f" {bb_text}" * 150,
    ]
    rows = [
        *enumerate(texts),
        (None, aa_text),
        (7, "совсем другой язык, не из обучения"),
    ] * 2
    docs = add_conflicting_columns(documents(spark, rows), "Score", "lang")
    predictions = identify_languages(docs, model)

    assert model.languages == list(LETTERS)
    assert (
        preserves_input_columns(predictions)
        and len(predictions.columns) == len(docs.columns) + 2
    )
    assert (
        collect_tuples(predictions.filter("doc_id = 7").select("rejected"))
        == [(True,)] * 2
    )
    other_predictions = predictions.filter("doc_id IS DISTINCT FROM 7")
    assert collect_multiset(
        other_predictions.selectExpr("lang_pred", "round(score)", "rejected")
    ) == {
        ("und", 0, True): 8,
        ("aa", 1, False): 6,
        ("bb", 1, False): 2,
    }


def test_filter_on_prediction_evaluates_udf_once_without_shuffle(spark, model):
    docs = make_dataframe(spark, [("a", "a")], LABELLED_SCHEMA)
    plan = get_physical_plan(identify_languages(docs, model).filter("rejected"))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_empty_or_single_language_training_set(spark):
    docs = documents(spark, [(1, "word"), (2, "?")])
    for examples, expected in (
        ([], ("und", 0, False)),
        ([("only", "aa")] * 9, ("aa", 1, False)),
    ):
        fitted_model = fit_language_model(
            make_dataframe(spark, examples, LABELLED_SCHEMA)
        )
        predictions = identify_languages(docs, fitted_model).drop("text")
        assert sorted(collect_tuples(predictions)) == [
            (1, *expected),
            (2, "und", 0, True),
        ]
        assert (
            collect_tuples(identify_languages(documents(spark, []), fitted_model)) == []
        )


def test_sample_is_bounded_and_balanced_despite_duplicate_texts(spark):
    rows = generate_samples(4, 2000, 30) + [("a hot text", "aa")] * 200
    examples = language_id._sample_examples(
        make_dataframe(spark, rows, LABELLED_SCHEMA), max_examples=300, seed=0
    )
    counts = (
        examples.group_by("lang")
        .aggregate([([], "count_all")])["count_all"]
        .to_pylist()
    )
    assert sum(counts) <= 300 and min(counts) > 60


def test_predicts_held_out_documents_without_label_leakage(spark, datasets, tmp_path):
    docs = spark.read.parquet(str(datasets / "sf0.01/documents.parquet"))
    true_labels = dict(collect_tuples(docs.select("doc_id", "lang")))
    predictions = queries.document_languages(spark, str(datasets / "sf0.01"))
    held_out = predictions.filter("held_out").collect()
    assert {row.doc_id for row in held_out} == {
        n for n in true_labels if zlib.crc32(b"%d" % n) % 4 == 2
    }
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out]) > 0.98
    )
    assert np.mean([row.rejected for row in held_out]) < 0.02

    is_held_out = col("doc_id").isin([row.doc_id for row in held_out])
    mislabelled = docs.withColumn(
        "lang", when(is_held_out, "xx").otherwise(col("lang"))
    )
    mislabelled.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_multiset(
        queries.document_languages(spark, str(tmp_path))
    ) == collect_multiset(predictions)
