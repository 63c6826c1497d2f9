r"""Vectorized word boundary detection for byte-level BPE pre-tokenization.

Boundaries fall between consecutive matches of
`'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+`.
"""

import sys

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

# Suffixes that can follow the apostrophe in a contraction.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_UNKNOWN, _LETTER, _NUMBER, _SYMBOL, _SPACE = range(5)
_SAMPLE_CHAR_BY_CLASS = {_LETTER: "a", _NUMBER: "1", _SYMBOL: "!"}


class WordBoundaryDetector:
    """Finds word boundaries, caching the character class of each code point seen."""

    def __init__(self):
        self._kinds = np.full(sys.maxunicode + 1, _UNKNOWN, np.uint8)

    def find(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return word boundary byte offsets in UTF-8 `data`, split into texts at `text_offsets`."""
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        byte_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        char_classes = self._kinds_of(code_points)
        is_text_boundary = np.zeros(len(byte_offsets), bool)
        is_text_boundary[np.searchsorted(byte_offsets, text_offsets)] = True
        is_word_boundary = is_text_boundary.copy()
        is_word_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]

        # Split off the last whitespace character before a word; if it is a space, it joins the word.
        is_space = char_classes == _SPACE
        leading_spaces = np.flatnonzero(
            is_space[:-1] & ~is_space[1:] & ~is_text_boundary[1:-1]
        )
        is_word_boundary[leading_spaces] = True
        is_word_boundary[leading_spaces + 1] = code_points[leading_spaces] != ord(" ")

        apostrophes = np.flatnonzero((code_points == ord("'")) & is_word_boundary[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for step, letter in enumerate(suffix, 1):
                matches = matches[~is_text_boundary[matches + step]]
                matches = matches[code_points[matches + step] == ord(letter)]
            is_word_boundary[matches + 1] = False
            is_word_boundary[matches + 1 + len(suffix)] = True
        return byte_offsets[is_word_boundary]

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        char_classes = self._kinds.take(code_points)
        uncached = np.unique(code_points[char_classes == _UNKNOWN])
        self._kinds[uncached] = [
            _classify_character(chr(code_point)) for code_point in uncached
        ]
        return self._kinds.take(code_points) if len(uncached) else char_classes


def _classify_character(character: str) -> int:
    """Classify a character using `tokenizers`, whose Unicode version may differ from Python's."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    matching_classes = (
        char_class
        for char_class, sample in _SAMPLE_CHAR_BY_CLASS.items()
        if len(pre_tokenize(sample + character)) == 1
    )
    return next(matching_classes, _SPACE)
