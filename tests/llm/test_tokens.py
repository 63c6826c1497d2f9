import random
from unittest.mock import Mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from logfold.llm import queries, tokens
from logfold.llm.tokens import PieceCache, pack_ids, tokenizer_path
from tests.llm.support import generate_text

# Synthetic edge cases: control characters, isolated combining marks and truncated special tokens.
TEXT_FRAGMENTS = [
    *(
        "the",
        "Ing",
        "'s",
        "'",
        "12",
        "...",
        "İ",
        "Σ",
        "語",
        "e\u0301",
        "\u0301",
        "\U0001f600",
    ),
    *(
        " ",
        " ",
        "\n",
        "\x85",
        "\u00a0",
        "\0",
        "\x01",
        " \x01 ",
        "<|endoftext|>",
        "<|endof",
    ),
]
edge_case_texts = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text() | st.none()
)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path(queries.WORD_TOKENIZER))


@pytest.fixture(scope="module")
def encoder():
    return tokens._LibraryEncoder(tokenizer_path(queries.WORD_TOKENIZER))


def assert_encoding_matches_reference(encoder, reference_tokenizer, texts):
    expected = [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == [
        *map(pack_ids, expected)
    ]


def test_uncached_words_are_batched_into_few_tokenizer_inputs(
    encoder, library, monkeypatch
):
    tokenizer_spy = Mock(wraps=library)
    rng = random.Random(1)
    monkeypatch.setattr(encoder, "_tokenizer", tokenizer_spy)
    assert_encoding_matches_reference(
        encoder, library, [generate_text(rng, 100) for _ in range(50)]
    )
    assert (
        0
        < sum(
            len(call.args[0]) for call in tokenizer_spy.encode_batch_fast.call_args_list
        )
        < 50
    )


@settings(max_examples=300)
@given(edge_case_texts)
def test_batched_encoding_matches_reference_tokenizer(encoder, library, texts):
    assert_encoding_matches_reference(encoder, library, texts)


def test_separator_inside_word_does_not_misalign_token_ids(encoder, library):
    rng = random.Random(2)
    texts = [
        generate_text(rng, 1) + ("\x01x" if n % 200 == 50 else "") for n in range(600)
    ]
    assert_encoding_matches_reference(encoder, library, texts)


@pytest.mark.parametrize("drops_the_mark", [False, True])
def test_handles_stripped_or_out_of_vocabulary_separator(tmp_path, drops_the_mark):
    tokenizer = Tokenizer(
        models.WordPiece({"?": 0, "a": 1, "b": 2, "##b": 3}, unk_token="?")
    )
    tokenizer.normalizer = normalizers.BertNormalizer(clean_text=drops_the_mark)
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(str(tmp_path / "small.json"))
    encoder = tokens._LibraryEncoder(str(tmp_path / "small.json"))
    for texts in (["a ab", " b "], ["abb c", "bb d a"]):
        assert_encoding_matches_reference(encoder, tokenizer, texts)


def test_cache_stores_short_pieces_until_full_and_reencodes_misses(monkeypatch):
    monkeypatch.setattr(tokens, "_MOST_CACHED_PIECES", 3)
    cache, long_piece = PieceCache(), "x" * 33

    def encode_and_get_misses(*pieces):
        mock_encode = Mock(side_effect=lambda misses: map(str.encode, misses))
        encoded = cache.encode(pa.array(pieces, pa.string()), mock_encode)
        assert encoded.to_pylist() == [piece.encode() for piece in pieces]
        return mock_encode.call_args.args[0]

    assert encode_and_get_misses("a", long_piece, "", "a") == ["a", long_piece, ""]
    assert encode_and_get_misses("b", "", "c", "a", long_piece) == [
        "b",
        "c",
        long_piece,
    ]
    assert encode_and_get_misses("c", "b", "a", "c") == ["c"]
    assert encode_and_get_misses() == []
