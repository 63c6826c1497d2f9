import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from logfold.llm.arrays import chunks, flatten_bytes, group_sums, hash_words

NOT_SPACE = np.array([byte != 32 for byte in range(256)], np.uint8)


@settings(max_examples=300)
@given(st.lists(st.none() | st.text("aaaaab\0é ", max_size=60)))
def test_hashes_match_iff_words_are_equal(texts):
    hashes, offsets = hash_words(
        *flatten_bytes(pa.array(["x", *texts], pa.string())[1:]), NOT_SPACE
    )
    words_per_text = [re.findall("[^ ]+", text or "") for text in texts]
    all_words = [word for words in words_per_text for word in words]
    assert np.diff(offsets).tolist() == list(map(len, words_per_text))
    assert len(set(zip(all_words, hashes))) == len(set(all_words)) == len(set(hashes))


def test_long_word_hash_depends_on_block_order_and_suffix():
    a, b = "a" * 8, "b" * 8
    texts = [a + b, b + a, a + a + b, a + b + a, a * 999 + "x", a * 999 + "y"]
    hashes, _ = hash_words(*flatten_bytes(pa.array(texts)), NOT_SPACE)
    assert len(set(hashes)) == len(texts)


def test_chunks_preserves_all_values_without_splitting_them():
    values = ["abc", None, "", "x" * 50, "de", "fgh", "ijk", "l"]
    actual_chunks = [chunk.to_pylist() for chunk in chunks(pa.array(values), 5)]
    assert len(actual_chunks) > 2 and sum(actual_chunks, []) == values
    assert list(chunks(pa.array([], pa.string()))) == []


def test_empty_groups_sum_to_zero():
    assert group_sums(np.arange(4.0), np.array([0, 0, 3, 3, 4, 4])).tolist() == [
        0,
        3,
        0,
        3,
        0,
    ]
    assert group_sums(np.zeros(0), np.array([0, 0])).tolist() == [0]
