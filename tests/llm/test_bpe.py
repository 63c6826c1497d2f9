import random
import sys
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from logfold.llm import bpe, queries
from logfold.llm.tokens import unpack_token_ids, pack_ids, tokenize, tokenizer_path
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

PARTS = [
    *(
        "'",
        "'s",
        "'t",
        "'re",
        "'ve",
        "'m",
        "'ll",
        "'d",
        "'S",
        "'l",
        "s",
        "e",
        "the",
        "ing",
        "12",
    ),
    *(
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\r\n",
        "\v",
        "\x1c",
        "\x85",
        "\u00a0",
        "\u2003",
        "\u3000",
        "\0",
    ),
    *("é", "e\u0301", "\u0301", "İ", "Σ", "語", "½", "٣", "\U0001f600", "\U00031350"),
    *("...", "!", "<|endoftext|>", "<|endof", "text|>", "<|startoftext|>"),
]
tricky_texts = st.lists(
    st.lists(st.sampled_from(PARTS)).map("".join) | st.text(), min_size=1
)


@pytest.fixture(scope="module")
def codec():
    return bpe.ByteBpe(tokenizer_path(queries.BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path(queries.BYTE_TOKENIZER))


def encode_with_reference(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_encoding_matches_reference(codec, tokenizer, texts):
    expected = [pack_ids(encode_with_reference(tokenizer, text)) for text in texts]
    assert codec.encode(pa.array(texts, pa.string())).to_pylist() == expected


@settings(max_examples=500)
@given(tricky_texts)
def test_token_ids_match_reference_tokenizer(codec, library, texts):
    assert_encoding_matches_reference(codec, library, texts)


def test_encoding_matches_reference_across_unicode_scripts(codec, library):
    code_points = [*range(0x3100), *range(0xE000, sys.maxunicode, 211)]
    assert_encoding_matches_reference(
        codec, library, [f"a{chr(c)}'s {chr(c)}1  {chr(c) * 2}." for c in code_points]
    )


def test_forced_boundaries_never_split_a_token(library, tmp_path):
    no_regex_tokenizer = Tokenizer.from_str(library.to_str())
    no_regex_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=False
    )
    no_regex_tokenizer.save(str(tmp_path / "unsplit.json"))
    codec = bpe.ByteBpe(str(tmp_path / "unsplit.json"))
    rng = random.Random(1)

    assert_encoding_matches_reference(
        codec,
        no_regex_tokenizer,
        ["".join(rng.choices(PARTS, k=60)) for _ in range(300)],
    )
    boundaries = codec.forced_boundaries(np.frombuffer(b"one two\nthree", np.uint8))
    assert np.flatnonzero(boundaries).tolist() == [0, 3, 7, 8, 13]


def test_edge_case_rows_round_trip(spark, codec, library):
    long_word = "".join(random.Random(2).choices("etaoin", k=200_000))
    texts = [
        None,
        "",
        " ",
        "a" * 100_000,
        long_word,
        "many words " * 250_000,
        "".join(PARTS),
    ]
    rows = [*enumerate(texts), (None, "no id"), (9, "twice"), (9, "twice")]
    encoded_df = bpe.encode(
        add_conflicting_columns(documents(spark, rows), "token_ids"), codec
    )
    decoded_df = bpe.decode(encoded_df.drop("text"), codec)
    round_trip_df = bpe.round_trip(documents(spark, rows), codec)

    assert preserves_input_columns(decoded_df)
    assert collect_multiset(round_trip_df.drop("text")) == collect_multiset(
        decoded_df.select("doc_id", "token_ids", "text")
    )
    assert collect_multiset(
        decoded_df.select("doc_id", "text", "token_ids")
    ) == Counter(
        (doc_id, text or "", pack_ids(encode_with_reference(library, text)))
        for doc_id, text in rows
    )
    assert (
        collect_tuples(bpe.decode(bpe.encode(documents(spark, []), codec), codec)) == []
    )


def test_decoding_arbitrary_ids_matches_reference(spark, codec, library):
    rng = random.Random(3)
    id_sequences = [
        rng.choices([*range(90, 260), 50_256, 70_000], k=n % 9) for n in range(300)
    ]
    encoded_df = make_dataframe(
        spark,
        [(pack_ids(ids),) for ids in id_sequences] + [(None,)],
        "token_ids binary",
    )
    decoded_df = bpe.decode(encoded_df, codec).select(
        unpack_token_ids("token_ids"), "text"
    )
    expected = [
        (ids, library.decode(ids, skip_special_tokens=False))
        for ids in [*id_sequences, []]
    ]
    assert collect_tuples(decoded_df) == expected


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.ByteBpe(tokenizer_path(queries.WORD_TOKENIZER))


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER])
def test_tokenize_matches_reference_for_each_tokenizer(spark, name):
    rng, path = random.Random(4), tokenizer_path(name)
    texts = [None, "", *("".join(rng.choices(PARTS, k=n % 40)) for n in range(600))]
    result_df = tokenize(documents(spark, enumerate(texts)), path, end_id=1).drop(
        "text"
    )
    tokenizer = Tokenizer.from_file(path)
    expected = [
        pack_ids([*encode_with_reference(tokenizer, text), 1]) for text in texts
    ]
    assert sorted(collect_tuples(result_df)) == list(enumerate(expected))


def test_round_trip_query_returns_digests_without_shuffle(spark, datasets, library):
    docs = pq.read_table(
        datasets / "sf0.001/documents.parquet", columns=["doc_id", "text"]
    )
    result_df = queries.token_round_trip(spark, str(datasets / "sf0.001"))
    assert "Exchange" not in get_physical_plan(result_df)
    assert collect_multiset(result_df) == Counter(
        (
            doc_id,
            len(ids),
            sha256(pack_ids(ids)).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in collect_tuples(docs)
        for ids in [encode_with_reference(library, text)]
    )
