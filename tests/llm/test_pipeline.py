from collections import Counter

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from logfold.llm.queries import END_OF_DOCUMENT, WORD_TOKENIZER
from logfold.llm.tokens import pack_ids, tokenizer_path
from logfold.sources.workspace import materialize
from tests.llm.support import (
    documents,
    preserves_input_columns,
    add_conflicting_columns,
)
from tests.support import (
    collect_multiset,
    make_dataframe,
    get_physical_plan,
    collect_tuples,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_each_stage_drops_expected_rows_and_leaves_others_unchanged(spark, datasets):
    dataset = datasets / "sf0.01"
    source_rows = collect_tuples(pq.read_table(dataset / "documents.parquet"))
    high_quality_ids = {
        n
        for n, quality, _ in collect_tuples(pq.read_table(dataset / "labels.parquet"))
        if quality
    }
    english_rows = [(n, text) for n, text, lang, _, _ in source_rows if lang == "en"]
    clean_texts = [
        text for n, text in english_rows if n in high_quality_ids and len(text) > 3000
    ]
    # Synthetic rows based on the clean texts, keyed by the stage that must drop them.
    expected_drops = {
        "language_id": [
            (2000, None),
            (2001, ""),
            (2002, "12 345"),
            (2003, "другой язык " * 9),
        ],
        "quality": [(2010, clean_texts[0].replace(" ", "$$$ "))],
        "exact_dedup": [
            (2020, clean_texts[1].replace(" ", "\t ")),
            *[(None, clean_texts[1])] * 2,
        ],
        "near_dedup": [(2030, clean_texts[2] + " the end")],
    }
    long_row = (2040, "\n".join(clean_texts))
    injected_rows = [
        (*row, None, None, None)
        for row in [*sum(expected_drops.values(), []), long_row, long_row]
    ]
    docs = make_dataframe(spark, source_rows + injected_rows, DOCUMENTS_SCHEMA)
    docs = add_conflicting_columns(
        docs, "score", "rejected", "selected", "kept", "token_ids"
    )

    *filter_stages, (_, final_stage) = corpus_pipeline.STAGES
    assert [name for name, _ in filter_stages] == list(expected_drops)
    for name, stage in filter_stages:
        filtered = materialize(stage(spark, docs, str(dataset)))
        before, after = collect_multiset(docs), collect_multiset(filtered)
        assert (
            filtered.dtypes == docs.dtypes
            and after <= before
            and preserves_input_columns(filtered)
        )
        assert after.total() > 0.8 * before.total()
        dropped = {row[:2] for row in before if row not in after and row[3] is None}
        assert dropped == set(expected_drops[name])
        docs = filtered

    assert docs.filter("doc_id = 2040").count() == 1
    first_pieces = final_stage(spark, docs, str(dataset)).filter("start = 0")
    assert collect_multiset(first_pieces.select("doc_id")) == collect_multiset(
        docs.select("doc_id")
    )


@pytest.mark.parametrize("name", ["exact_dedup", "near_dedup"])
def test_dedup_avoids_sort_and_shuffle_with_few_duplicates(spark, configure, name):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    docs = materialize(documents(spark, [(1, "a b"), (2, "a  b"), (3, "c")]))
    deduplicated = dict(corpus_pipeline.STAGES)[name](spark, docs, "")
    plan = get_physical_plan(deduplicated)
    assert [
        operator
        for operator in ("Sort", "Exchange hashpartitioning", "sha2")
        if operator in plan
    ] == []
    assert sorted(collect_tuples(deduplicated)) == [(1, "a b"), (3, "c")]


def test_every_stage_handles_empty_input(spark, datasets):
    for _, stage in corpus_pipeline.STAGES:
        assert (
            collect_tuples(
                stage(
                    spark,
                    make_dataframe(spark, [], DOCUMENTS_SCHEMA),
                    str(datasets / "sf0.001"),
                )
            )
            == []
        )


def test_pipeline_packs_each_retained_text_once(spark, datasets):
    table = pq.read_table(
        datasets / "sf0.001/documents.parquet", columns=["doc_id", "text"]
    )
    texts = dict(collect_tuples(table))
    first_pieces = corpus_pipeline.run(spark, str(datasets / "sf0.001")).filter(
        "start = 0"
    )
    text_counts = Counter(texts[row.doc_id] for row in first_pieces.collect())
    assert set(text_counts.values()) == {1} and 0.6 * len(texts) < len(
        text_counts
    ) < len(texts)


def test_cli_writes_token_ids(spark, datasets, tmp_path, monkeypatch):
    dataset = datasets / "sf0.001"
    output_path = tmp_path / "pieces"
    monkeypatch.setattr(
        "sys.argv", ["corpus_pipeline.py", str(dataset), str(output_path)]
    )
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda _: spark)
    corpus_pipeline.main()

    pieces = collect_tuples(
        pq.read_table(output_path, columns=["doc_id", "start", "token_ids"])
    )
    token_ids_by_doc = {}
    for doc_id, _, ids in sorted(pieces):
        token_ids_by_doc[doc_id] = token_ids_by_doc.get(doc_id, b"") + ids
    texts = dict(
        collect_tuples(
            pq.read_table(dataset / "documents.parquet", columns=["doc_id", "text"])
        )
    )
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    assert len(token_ids_by_doc) > 0.6 * len(texts)
    for doc_id, ids in token_ids_by_doc.items():
        expected = tokenizer.encode(texts[doc_id], add_special_tokens=False).ids
        assert ids == pack_ids([*expected, END_OF_DOCUMENT])
