"""Byte-level BPE encoding, using forced-boundary splitting, and decoding.

If a pair of adjacent bytes does not occur in any vocabulary token, no merge can join them, so the
text can safely be split there. These forced boundaries and the pre-tokenizer's word boundaries are
computed for a whole batch at once. The resulting fragments are short and mostly repeated, so each
distinct fragment is encoded once, independently, and the results are concatenated.
"""

import json
import re
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from logfold.llm.arrays import split_bytes, flatten_bytes, concat_groups
from logfold.llm.frames import make_chunked_udf, broadcast_model, with_struct_fields
from logfold.llm.tokens import ID_BYTES, TOKEN_CHUNK_BYTES, PieceCache, pack_ids
from logfold.llm.word_boundaries import WordBoundaryDetector

# Vocabulary files map printable bytes to themselves, and the rest to code points from U+0100 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_CODEPOINT_TO_BYTE = dict(enumerate(_UNPRINTABLE_BYTES, 0x100))


def encode(docs: DataFrame, tokenizer: "ByteBpe") -> DataFrame:
    """Add a `token_ids` column with the full text's packed ids, matching the tokenizers library.

    Null and empty texts produce no ids. Special tokens in the text are recognized, but none are
    added. Rows are encoded independently, so duplicates are preserved and there is no shuffle.
    """
    broadcast = broadcast_model(docs.sparkSession, tokenizer)
    ids = make_chunked_udf(
        lambda texts: broadcast.value.encode(texts), "binary", TOKEN_CHUNK_BYTES
    )("text")
    return with_struct_fields(docs, struct(ids.alias("token_ids")))


def decode(df: DataFrame, tokenizer: "ByteBpe") -> DataFrame:
    """Add a `text` column decoded from `token_ids`, including special tokens.

    Null decodes to an empty string, unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    broadcast = broadcast_model(df.sparkSession, tokenizer.spellings)
    text = make_chunked_udf(
        lambda ids: _decode_token_ids(ids, broadcast.value), "string"
    )("token_ids")
    return with_struct_fields(df, struct(text.alias("text")))


def round_trip(docs: DataFrame, tokenizer: "ByteBpe") -> DataFrame:
    """Add `token_ids` as in `encode` and their `decoded` text, using a single Python worker."""
    broadcast = broadcast_model(docs.sparkSession, tokenizer)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = broadcast.value.encode(texts)
        decoded = _decode_token_ids(ids, broadcast.value.spellings)
        return pa.StructArray.from_arrays([ids, decoded], ["token_ids", "decoded"])

    schema = "struct<token_ids: binary, decoded: string>"
    return with_struct_fields(
        docs, make_chunked_udf(encode_and_decode, schema, TOKEN_CHUNK_BYTES)("text")
    )


class ByteBpe:
    """Byte-level BPE tokenizer with vocabulary and merges loaded from a tokenizers library file."""

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _check_supported(config)
        vocab = config["model"]["vocab"]
        merges = config["model"]["merges"]
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        self._ranks = {
            (vocab[left], vocab[right]): rank
            for rank, (left, right) in enumerate(pairs)
        }
        self._merged = [vocab[left + right] for left, right in pairs]

        token_to_id = {
            name.translate(_CODEPOINT_TO_BYTE).encode("latin-1"): id_
            for name, id_ in vocab.items()
        }
        self._specials = {
            t["content"].encode(): t["id"] for t in config["added_tokens"]
        }
        self._byte_ids = [token_to_id[bytes([byte])] for byte in range(256)]
        self._never_joined = np.ones(1 << 16, bool)
        self._never_joined[
            [a << 8 | b for token in token_to_id for a, b in pairwise(token)]
        ] = False

        id_to_token = {
            id_: token for token, id_ in (*token_to_id.items(), *self._specials.items())
        }
        # All unknown ids map to an extra empty entry at the end.
        self.spellings = pa.array(
            [id_to_token.get(id_, b"") for id_ in range(max(id_to_token) + 2)]
        )
        self._words = (
            WordBoundaryDetector() if config["pre_tokenizer"]["use_regex"] else None
        )
        self._cache = PieceCache()

    def forced_boundaries(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the offsets, from 0 to `len(data)` inclusive, that no merge can span."""
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._never_joined.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        return is_boundary

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids."""
        data, offsets = flatten_bytes(texts)
        special_spans = self._find_specials(data, offsets)
        segment_offsets = np.union1d(offsets, special_spans)
        is_boundary = self.forced_boundaries(data)
        is_boundary[
            self._words.find(data, segment_offsets) if self._words else segment_offsets
        ] = True
        for start, end in special_spans:
            is_boundary[start + 1 : end] = False
        fragment_offsets = np.flatnonzero(is_boundary)
        encoded = self._cache.encode(
            split_bytes(data, fragment_offsets),
            lambda uncached: map(self._merge, uncached),
        )
        return concat_groups(encoded, np.searchsorted(fragment_offsets, offsets))

    def _find_specials(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the (start, end) span of every special token, preferring the longest match."""
        longest_first = sorted(self._specials, key=len, reverse=True)
        pattern = re.compile(b"|".join(map(re.escape, longest_first)))
        text_spans = pairwise(offsets.tolist()) if self._specials else ()
        spans = [
            match.span()
            for text_span in text_spans
            for match in pattern.finditer(data, *text_span)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _merge(self, fragment: bytes) -> bytes:
        """Apply merges by rank, leftmost first. A heap keeps this near linear on long fragments."""
        if fragment in self._specials:
            return pack_ids([self._specials[fragment]])
        get_rank = self._ranks.get
        # Doubly linked list whose trailing sentinel is also the predecessor of the first token.
        ids = [*map(self._byte_ids.__getitem__, fragment), None]
        prev_pos = [*range(-1, len(fragment))]
        next_pos = [*range(1, len(ids)), -1]
        ranks = enumerate(map(get_rank, pairwise(ids)))
        heap = [(rank, pos) for pos, rank in ranks if rank is not None]
        heapify(heap)
        while heap:
            rank, pos = heappop(heap)
            right = next_pos[pos]
            if get_rank((ids[pos], ids[right])) != rank:
                continue
            ids[pos], ids[right] = self._merged[rank], None
            next_pos[pos] = next_pos[right]
            prev_pos[next_pos[pos]] = pos
            for left in (prev_pos[pos], pos):
                if (rank := get_rank((ids[left], ids[next_pos[left]]))) is not None:
                    heappush(heap, (rank, left))
        return pack_ids([id_ for id_ in ids if id_ is not None])


def _decode_token_ids(packed_ids: pa.Array, id_to_token: pa.Array) -> pa.Array:
    data, offsets = flatten_bytes(packed_ids)
    ids = np.minimum(data.view("<u4"), len(id_to_token) - 1)
    text_bytes = concat_groups(id_to_token.take(ids), offsets // ID_BYTES)
    try:
        return text_bytes.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [text.decode(errors="replace") for text in text_bytes.to_pylist()]
        )


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or any(map(model.get, unsupported_options))
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ValueError(
            "Only plain byte-level BPE, without normalization, is supported"
        )
