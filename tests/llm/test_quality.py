import math
import random
from collections import Counter

import numpy as np
import pytest

from logfold.llm import queries
from logfold.llm.quality import (
    fit_log_ratios,
    kth_greatest,
    resample,
    resample_by_labels,
    add_importance_weights,
)
from tests.llm.support import (
    documents,
    preserves_input_columns,
    add_conflicting_columns,
    words,
)
from tests.support import collect_multiset, make_dataframe, collect_tuples

WEIGHTED_DOCUMENTS_SCHEMA = "doc_id bigint, text string, log_weight double"
LABELS_SCHEMA = "doc_id bigint, good boolean"


def ngrams(text):
    tokens = text.split()
    return [
        *tokens,
        *("doubled" if a == b else (a, b) for a, b in zip([None, *tokens], tokens)),
    ]


def test_importance_weight_is_target_to_raw_likelihood_ratio(spark):
    rng = random.Random(1)
    target = [" ".join(rng.choices("abc", (5, 3, 1), k=30)) for _ in range(20)]
    raw = target + [" ".join(rng.choices("bc$", k=30)) for _ in range(20)]
    target_counts, raw_counts = (
        Counter(sum(map(ngrams, texts), [])) for texts in (target, raw)
    )

    docs = documents(spark, enumerate(raw))
    log_ratios = fit_log_ratios(docs.filter("doc_id < 20"), docs, buckets=1 << 20)
    for _, text, log_weight in add_importance_weights(docs, log_ratios).collect():
        ratios = (
            (target_counts[ngram] + 4) / ((raw_counts[ngram] - 1) / 2 + 4)
            for ngram in ngrams(text)
        )
        assert log_weight == pytest.approx(sum(map(math.log, ratios)))


def test_kth_greatest_is_exact_with_ties_and_outliers(spark):
    values = [
        *np.random.default_rng(0).normal(0, 1e-6, 500).tolist(),
        *[0.0] * 300,
        1e12,
        -1e9,
    ]
    df = make_dataframe(spark, [(value,) for value in values], "value double")
    descending = [np.inf, *sorted(values, reverse=True), -np.inf]
    for k in (0, 1, 2, 77, 400, 801, 802, 803):
        assert kth_greatest(df, "value", k) == descending[k]


def test_resample_selects_k_rows_in_proportion_to_weight(spark):
    docs = make_dataframe(
        spark,
        [(n, "", math.log(1 + 2 * (n % 2))) for n in range(40_000)],
        WEIGHTED_DOCUMENTS_SCHEMA,
    )
    sampled = resample(docs, 1000).filter("selected")
    counts_by_parity = Counter(row.doc_id % 2 for row in sampled.collect())
    assert counts_by_parity.total() == 1000 and 700 < counts_by_parity[1] < 800
    assert collect_multiset(
        resample(docs.repartition(5), 1000).filter("selected")
    ) == collect_multiset(sampled)
    assert collect_multiset(
        resample(docs, 1000, seed=1).filter("selected")
    ) != collect_multiset(sampled)


def test_edge_case_rows(spark):
    rng = random.Random(2)
    vocabulary = words(rng, 40)
    clean_texts = [" ".join(rng.choices(vocabulary, k=200)) for _ in range(60)]
    # Deliberately corrupt some texts to create low-quality examples.
    corrupted_texts = [text.replace(" ", "$$$ ") for text in clean_texts[:30]]
    good_rows = [
        (100, clean_texts[0]),
        (100, clean_texts[0]),
        (None, clean_texts[1]),
        (101, " ".join(clean_texts * 20)),
    ]
    bad_rows = [(102, None), (103, ""), (104, " \n"), (None, corrupted_texts[0])]
    rows = [*enumerate(clean_texts + corrupted_texts), *good_rows, *bad_rows]
    labels = [(n, n not in range(60, 90)) for n in (*range(0, 90, 2), 101)]
    labels += [(None, True), (1, None), (999, False)] * 2
    docs = add_conflicting_columns(
        documents(spark, rows), "selected", "log_weight", "good"
    )
    result = resample_by_labels(docs, make_dataframe(spark, labels, LABELS_SCHEMA))

    assert result.count() == len(rows) and preserves_input_columns(result)
    assert collect_multiset(
        result.filter("selected").select("doc_id", "text")
    ) == Counter(rows[:60] + good_rows)
    without_labels = resample_by_labels(docs, make_dataframe(spark, [], LABELS_SCHEMA))
    assert collect_multiset(
        without_labels.filter("NOT selected").select("doc_id", "text")
    ) == Counter(bad_rows[:3])


def test_empty_input(spark):
    labels = make_dataframe(spark, [(1, True)], LABELS_SCHEMA)
    assert collect_tuples(resample_by_labels(documents(spark, []), labels)) == []


def test_predicts_held_out_labels(spark, datasets):
    dataset = str(datasets / "sf0.1")
    docs = queries.read_table(spark, dataset, "documents")
    labels = queries.read_quality_labels(spark, dataset)
    result = resample_by_labels(docs, labels.filter("doc_id % 2 = 0"))
    held_out = result.join(labels.filter("doc_id % 2 = 1"), "doc_id").selectExpr(
        "good", "int(selected)"
    )
    selection_rates = dict(collect_tuples(held_out.groupBy("good").avg()))
    assert selection_rates[True] > 0.97 and selection_rates[False] < 0.1


def test_query_classifies_every_document(spark, datasets):
    result = queries.quality_selection(spark, str(datasets / "sf0.01"))
    selection_counts = Counter(row.kept for row in result.collect())
    assert selection_counts.total() == 1000 and 800 < selection_counts[True] < 920
