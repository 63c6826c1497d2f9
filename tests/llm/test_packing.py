import zlib
from collections import Counter
from itertools import accumulate, combinations, groupby

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import concat
from tokenizers import Tokenizer

from logfold.llm import queries
from logfold.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    solve_subset_sum,
    pack_pieces,
    pack_tightly,
    plan_windows,
)
from logfold.llm.tokens import unpack_token_ids, pack_ids, tokenizer_path
from tests.llm.support import (
    documents,
    preserves_input_columns,
    add_conflicting_columns,
)
from tests.support import collect_multiset, make_dataframe, collect_tuples

CHUNKS_SCHEMA = "doc_id bigint, start bigint, length bigint"
TOKENIZED_SCHEMA = "doc_id bigint, token_ids binary"


def get_sequence_lengths(packed, capacity):
    """Return each sequence's token count, asserting that sequence IDs and offsets are contiguous."""
    placements = sorted(
        collect_tuples(packed.select("sequence_id", "offset", "length"))
    )
    sequence_lengths = []
    for sequence_id, pieces in groupby(placements, key=lambda placement: placement[0]):
        _, offsets, lengths = zip(*pieces)
        *expected_offsets, total = accumulate(lengths, initial=0)
        assert (
            sequence_id == len(sequence_lengths)
            and list(offsets) == expected_offsets
            and total <= capacity
        )
        sequence_lengths.append(total)
    return sequence_lengths


@settings(max_examples=300)
@given(st.lists(st.integers(1, 20), max_size=10), st.integers(0, 60))
def test_subset_sum_is_optimal(lengths, capacity):
    sums = (
        sum(subset)
        for n in range(len(lengths) + 1)
        for subset in combinations(lengths, n)
    )
    selected = solve_subset_sum(Counter(lengths), capacity)
    assert selected <= Counter(lengths)
    assert sum(selected.elements()) == max(total for total in sums if total <= capacity)


def test_packing_plan_covers_all_pieces_and_stays_compact_for_large_corpus():
    histogram = {length: 10**11 // (length + 50) for length in range(1, 2049)}
    windows = list(plan_windows(histogram, 2048))
    planned_counts = Counter()
    for window, repeats in windows:
        planned_counts.update(
            {length: count * repeats for length, count in window.items()}
        )
    total_tokens = sum(length * count for length, count in histogram.items())
    assert planned_counts == histogram and len(windows) < 3 * 2048
    assert sum(repeats for _, repeats in windows) * 2048 < 1.0001 * total_tokens


def test_fills_windows_where_greedy_packing_is_suboptimal(spark):
    rows = [(n, 0, length) for n, length in enumerate([5, 4, 3, 3, 3, 2] * 500)]
    packed = pack_pieces(make_dataframe(spark, rows, CHUNKS_SCHEMA), capacity=10)
    assert get_sequence_lengths(packed, 10).count(10) >= 990
    assert collect_multiset(
        pack_pieces(
            make_dataframe(spark, rows[::-1], CHUNKS_SCHEMA).repartition(3), capacity=10
        )
    ) == collect_multiset(packed)


def test_sequences_contain_each_token_once_and_are_padded_unless_length_is_power_of_two(
    spark,
):
    def build_sequences(*lengths):
        rows = [(n, pack_ids([n + 1] * length)) for n, length in enumerate(lengths)] + [
            (9, None)
        ]
        packed = pack_pieces(
            split_into_pieces(make_dataframe(spark, rows, TOKENIZED_SCHEMA), 8), 8
        )
        assembled = assemble_sequences(packed, pad_id=0, capacity=8).orderBy(
            "sequence_id"
        )
        return collect_tuples(
            assembled.select(unpack_token_ids("token_ids"), "doc_ids", "lengths")
        )

    assert build_sequences(13, 3, 0, 7, 4) == [
        ([1] * 8, [0], [8]),
        ([4] * 7 + [0], [3], [7]),
        ([1] * 5 + [2] * 3, [0, 1], [5, 3]),
        ([5] * 4, [4], [4]),
    ]
    assert build_sequences() == []


def test_pack_tightly_splits_only_poorly_fitting_pieces(spark):
    lengths = [7, 3] * 5 + [6] * 41
    rows = [
        (n, pack_ids([*range(10 * n, 10 * n + length)]))
        for n, length in enumerate(lengths)
    ]
    pieces = split_into_pieces(make_dataframe(spark, rows, TOKENIZED_SCHEMA), 10)
    packed = pack_tightly(
        add_conflicting_columns(pieces, "part", "position"), capacity=10
    )
    assert get_sequence_lengths(packed, 10) == [10] * 29 + [
        6
    ] and preserves_input_columns(packed)

    parts = sorted(
        collect_tuples(packed.select("doc_id", "start", "length", "token_ids"))
    )
    for doc_id, start, length, ids in parts:
        assert ids == pack_ids(
            [*range(10 * doc_id + start, 10 * doc_id + start + length)]
        )
    assert b"".join(ids for *_, ids in parts) == b"".join(ids for _, ids in rows)
    parts_per_doc = Counter(doc_id for doc_id, *_ in parts)
    assert max(parts_per_doc.values()) == 2 and all(
        parts_per_doc[n] == 1 for n in range(10)
    )


def test_duplicate_texts_over_half_capacity_pack_without_padding(spark):
    text = " ".join(f"a {n % 7} b" for n in range(400))
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.WORD_TOKENIZER))
    ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
    packed = queries.packed_checksums(
        documents(spark, [(n, text) for n in (None, 0, *range(28))])
    )
    num_full_sequences, remainder = divmod(30 * len(ids), 2048)
    assert get_sequence_lengths(packed, 2048) == [2048] * num_full_sequences + [
        remainder
    ]
    for start, length, checksum in collect_tuples(
        packed.select("start", "length", "ids_crc32")
    ):
        assert checksum == zlib.crc32(pack_ids(ids[start : start + length]))


def test_checksums_are_computed_from_packed_token_ids(spark, monkeypatch):
    def pack_and_repeat_ids(pieces, **options):
        packed = pack_tightly(pieces, **options)
        return packed.withColumn("token_ids", concat("token_ids", "token_ids"))

    monkeypatch.setattr(queries, "pack_tightly", pack_and_repeat_ids)
    [piece] = queries.packed_checksums(documents(spark, [(1, "")])).collect()
    assert piece.ids_crc32 == zlib.crc32(pack_ids([queries.END_OF_DOCUMENT] * 2))


def test_edge_case_rows(spark):
    rows = [(None, None, 3), (None, None, 3), *[(1, 0, 2)] * 400]
    packed = pack_pieces(
        add_conflicting_columns(
            make_dataframe(spark, rows, CHUNKS_SCHEMA), "offset", "rank"
        ),
        capacity=8,
    )
    assert collect_multiset(packed.select("doc_id", "start", "length")) == Counter(rows)
    assert len(get_sequence_lengths(packed, 8)) == 101 and preserves_input_columns(
        packed
    )
    for length in (None, 0, 9):
        with pytest.raises(ValueError, match="1 pieces have no length"):
            pack_pieces(
                make_dataframe(spark, [(1, 0, length)], CHUNKS_SCHEMA), capacity=8
            )

    texts = [(1, None), (2, ""), (2, ""), (None, "a"), (3, "a " * 500_000)]
    packed = queries.packed_checksums(
        add_conflicting_columns(documents(spark, texts), "length")
    )
    assert sum(get_sequence_lengths(packed, 2048)) == 1 + 1 + 1 + 2 + 500_001


def test_query_packs_all_tokens_with_low_padding_overhead(spark, datasets):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.WORD_TOKENIZER))
    docs = pq.read_table(
        datasets / "sf0.01/documents.parquet", columns=["doc_id", "text"]
    )
    expected = Counter(
        (doc_id, start, len(piece), zlib.crc32(pack_ids(piece)), len(ids))
        for doc_id, text in collect_tuples(docs)
        for ids in [[*tokenizer.encode(text, add_special_tokens=False).ids, 1]]
        for start in range(0, len(ids), 2048)
        for piece in [ids[start : start + 2048]]
    )
    packed = queries.packed_documents(spark, str(datasets / "sf0.01"))
    assert collect_multiset(packed.drop("sequence_id", "offset")) == expected
    sequence_lengths = get_sequence_lengths(packed, 2048)
    assert sum(sequence_lengths) > 0.995 * 2048 * len(sequence_lengths)
