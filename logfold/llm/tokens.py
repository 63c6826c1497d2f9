"""Token ids, kept as trainers read them: little-endian unsigned 32-bit integers, end to end."""

import os
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, pairwise
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, lit, octet_length, struct
from tokenizers import Tokenizer

from logfold.llm.arrays import flatten_bytes, concat_groups
from logfold.llm.frames import make_chunked_udf, broadcast_model, with_struct_fields

ID_BYTES = 4

# Each distinct piece of a chunk is looked up once, so larger chunks cost less.
TOKEN_CHUNK_BYTES = 2 << 20

_MOST_CACHED_PIECES = 500_000
_LONGEST_CACHED_PIECE = 32
_ENCODING_BATCH_SIZE = 1024

# Setting up an encoding costs about as much as a word does, so words share one, parted by a mark.
_WORDS_PER_ENCODING = 128
_WORD_SEPARATOR = " \x01 "

# A tokenizer that heeds white space in any way encodes this differently from its words.
_SPACING_PROBE = " The  cat's\tmat,\n\n12 .\r\n\x0b\x0cé "


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer's file in `folder`, by default the one that TOKENIZER_DIR names."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(folder, name))


def pack_ids(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


def count_token_ids(packed: Column | str) -> Column:
    """The number of packed ids."""
    return (octet_length(packed) / ID_BYTES).cast("bigint")


def unpack_token_ids(packed: Column | str) -> Column:
    """Packed ids as an array of integers. Null is empty."""

    def unpack(values: pa.Array) -> pa.Array:
        data, bounds = flatten_bytes(values)
        return pa.ListArray.from_arrays(bounds // ID_BYTES, data.view("<i4"))

    return make_chunked_udf(unpack, "array<int>")(packed)


class PieceCache:
    """The packed ids of a bounded number of short pieces: the first met, so mostly the frequent."""

    def __init__(self):
        self._pieces = self._ids = pa.array([], pa.large_binary())

    def encode(
        self, pieces: pa.Array, encode_new: Callable[[list], Iterable[bytes]]
    ) -> pa.Array:
        """The packed ids of each piece. Only distinct, unknown pieces go to `encode_new`."""
        coded = pieces.dictionary_encode()
        distinct = coded.dictionary.cast(pa.large_binary())
        # Every call builds a hash table of the second argument, which is mostly the smaller.
        places = pc.index_in(self._pieces, distinct)
        known = places.drop_null().to_numpy()
        unknown = np.delete(np.arange(len(distinct)), known)
        new = coded.dictionary.take(unknown).to_numpy(zero_copy_only=False).tolist()
        new_ids = pa.array(encode_new(new), pa.large_binary())

        packed = pa.concat_arrays([self._ids.filter(places.is_valid()), new_ids])
        in_packed = np.empty(len(distinct), np.int32)
        in_packed[np.concatenate([known, unknown])] = np.arange(len(distinct))
        self._remember(new, new_ids)
        return packed.take(in_packed.take(coded.indices.to_numpy()))

    def _remember(self, pieces: list, ids: pa.Array) -> None:
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        room = _MOST_CACHED_PIECES - len(self._pieces)
        kept = np.flatnonzero(lengths <= _LONGEST_CACHED_PIECE)[:room]
        if len(kept):
            added = pa.array(pieces, pa.large_binary()).take(kept)
            self._pieces = pa.concat_arrays([self._pieces, added])
            self._ids = pa.concat_arrays([self._ids, ids.take(kept)])


class _LibraryEncoder:
    """A tokenizer of the tokenizers library, applied word by word if it ignores white space."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = PieceCache()
        mark, whole, *words = (
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in (_WORD_SEPARATOR, _SPACING_PROBE, *_SPACING_PROBE.split())
        )
        self._by_word = whole == [each for ids in words for each in ids]
        self._mark_id = mark[0] if len(mark) == 1 else None

    def encode(self, texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        if not self._by_word:
            return pa.array(self._encode_each(texts.to_pylist()), pa.binary())
        words = pc.ascii_split_whitespace(texts)
        encode_new = (
            self._encode_each if self._mark_id is None else self._encode_together
        )
        encoded = self._cache.encode(words.flatten(), encode_new)
        return concat_groups(encoded, words.offsets.to_numpy())

    def _encode_together(self, words: list[str]) -> Iterator[bytes]:
        """Encode many words as one text, or singly if one of them also yields the mark's id."""
        for some in batched(words, _WORDS_PER_ENCODING):
            [packed] = self._encode_each([_WORD_SEPARATOR.join(some) + _WORD_SEPARATOR])
            ends = (
                np.flatnonzero(np.frombuffer(packed, "<u4") == self._mark_id) * ID_BYTES
            )
            if len(ends) == len(some):
                marks = pairwise([-ID_BYTES, *ends.tolist()])
                yield from [packed[before + ID_BYTES : end] for before, end in marks]
            else:
                yield from self._encode_each(some)

    def _encode_each(self, texts: Iterable[str]) -> Iterator[bytes]:
        # A task has one core; the library would start a thread for every core of the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for some in batched(texts, _ENCODING_BATCH_SIZE):
            for encoding in self._tokenizer.encode_batch_fast(
                some, add_special_tokens=False
            ):
                yield pack_ids(encoding.ids)


def tokenize(docs: DataFrame, tokenizer: str, end_id: int | None = None) -> DataFrame:
    """Add `token_ids`: the whole text by the tokenizer in that file, then `end_id` if given.

    A null text is empty. The file is read on the driver only.
    """
    encoder = broadcast_model(docs.sparkSession, _LibraryEncoder(tokenizer))
    ids = make_chunked_udf(
        lambda texts: encoder.value.encode(texts), "binary", TOKEN_CHUNK_BYTES
    )("text")
    ended = ids if end_id is None else concat(ids, lit(pack_ids([end_id])))
    return with_struct_fields(docs, struct(ended.alias("token_ids")))
