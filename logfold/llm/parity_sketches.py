"""Shingle sets and their parity sketches.

Conceptually, a set is a very long bit vector in which each shingle flips the bit indexed by its
hash. Shared shingles cancel when two vectors are XORed, so their Hamming distance is a lower bound
on the size of the sets' symmetric difference. The bound still holds after XOR-folding, and two
folded forms are used:

- *Block keys*: the vector is split into blocks, each XOR-reduced to a 64-bit key. Sets that differ
  in d shingles differ in at most d blocks, so by the pigeonhole principle at least one of any d + 1
  blocks matches.
- *Sketches*: fixed-size vectors whose Hamming distance can prune a pair without reading its sets.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from logfold.llm.arrays import (
    GOLDEN_GAMMA,
    flatten_bytes,
    hash_words,
    mix64,
    owners,
    find_run_starts,
)

SKETCH_BITS = 2048
_MIN_BLOCKS = 32
_COMPARISON_BATCH_ROWS = 16

_BYTE_KINDS = np.array([byte not in b" \t\n\v\f\r" for byte in range(256)], np.uint8)

# Within a band, `spare` is the maximum number of a set's keys that a similar set can be missing.
_BAND_TYPE = pa.struct(
    {"band": pa.int32(), "spare": pa.int64(), "keys": pa.list_(pa.int64())}
)
SIGNATURE_TYPE = pa.struct({"size": pa.int64(), "bands": pa.list_(_BAND_TYPE)})
FEATURES_TYPE = pa.struct(
    [
        *SIGNATURE_TYPE,
        ("sketch", pa.list_(pa.int64())),
        ("shingles", pa.list_(pa.int64())),
    ]
)


@dataclass(frozen=True)
class JaccardSimilarity:
    """Jaccard similarity over `width`-word shingles. Texts match at or above `threshold`.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    `width` words has one shingle, and a text with no words has none. Shingles are represented by
    64-bit hashes.
    """

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Expected a positive width, and a threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so that pairs exactly at the threshold match."""
        return Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()

    def outline(self, texts: pa.Array) -> pa.Array:
        """Return each text's signature: its shingle set size and block keys."""
        ratio = self.ratio
        return pa.array(
            [(len(s), _compute_band_keys(s, *ratio)) for s in self.shingle_sets(texts)],
            SIGNATURE_TYPE,
        )

    def describe(self, texts: pa.Array) -> pa.Array:
        """Return each text's signature, sketch and sorted shingles."""
        ratio, sets = self.ratio, self.shingle_sets(texts)
        rows = [
            (len(s), _compute_band_keys(s, *ratio), sketch(s), s.view(np.int64))
            for s in sets
        ]
        return pa.array(rows, FEATURES_TYPE)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        word_hashes, offsets = hash_words(
            *flatten_bytes(pc.ascii_lower(texts)), _BYTE_KINDS
        )
        words_remaining = offsets[1:][owners(offsets)] - np.arange(len(word_hashes))
        shingles = word_hashes
        for step in range(1, self.width):
            shingles = shingles * GOLDEN_GAMMA + np.roll(word_hashes, -step) * (
                step < words_remaining
            )
        shingles = mix64(shingles)
        return [
            _deduplicate_sorted(
                shingles[start : max(end - self.width + 1, min(start + 1, end))]
            )
            for start, end in pairwise(offsets.tolist())
        ]

    def may_link(self, distance, size, other_size):
        """Return whether sets of these sizes can match if they differ in `distance` shingles."""
        numerator, denominator = self.ratio
        return distance * (denominator + numerator) <= (size + other_size) * (
            denominator - numerator
        )


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Build a sketch in which each bit is the parity of the number of shingles hashed to it."""
    counts = np.bincount((shingles % SKETCH_BITS).view(np.int64), minlength=SKETCH_BITS)
    return np.packbits(counts & 1).view(np.int64)


def hamming_distances(sketches: np.ndarray, other_sketches: np.ndarray) -> np.ndarray:
    """Return the pairwise Hamming distances between `sketches` and `other_sketches`."""
    distances = np.empty((len(sketches), len(other_sketches)), np.int64)
    for start in range(0, len(sketches), _COMPARISON_BATCH_ROWS):
        batch = slice(start, start + _COMPARISON_BATCH_ROWS)
        distances[batch] = np.bitwise_count(
            (sketches[batch, None] ^ other_sketches).view(np.uint64)
        ).sum(2)
    return distances


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[find_run_starts(values)]


def _compute_band_keys(
    shingles: np.ndarray, numerator: int, denominator: int
) -> list[tuple[int, int, np.ndarray]]:
    """Return a sorted shingle set's block keys for each size band in which it could match.

    Band b covers set sizes with bit length b, and a pair is compared in the band of its smaller
    set. Empty blocks are identical across sets, so they get no key. Two similar sets can lack a
    common key only if neither has more non-empty blocks than the allowed number of mismatches, so
    such sets get a shared sentinel key.
    """
    size, bands = len(shingles), []
    min_match_size = -(-size * numerator // denominator)
    for band in range(max(min_match_size.bit_length(), 1), size.bit_length() + 1):
        max_size = (1 << band) - 1
        max_mismatches = min(size, max_size) * (denominator - numerator) // numerator
        n_blocks = max(
            _MIN_BLOCKS, max_size * (denominator - numerator) * 5 // (numerator * 4)
        )
        keys = np.bitwise_xor.reduceat(
            shingles, find_run_starts((shingles >> 32) * n_blocks >> 32)
        )
        if len(keys) <= max_mismatches:
            keys = np.append(keys, np.uint64(0))
        bands.append((band, max_mismatches, (keys + band).view(np.int64)))
    return bands
