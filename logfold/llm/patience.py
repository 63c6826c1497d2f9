"""Align the lines of two documents with patience diff and find their common blocks."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple


class Lines(NamedTuple):
    """A subset of a document's lines. Lines with consecutive `places` are adjacent in it."""

    hashes: Sequence[int]
    places: Sequence[int]
    sizes: Sequence[int]

    def continues(self, index: int) -> bool:
        """Return whether the line at `index` directly follows the previous entry in the document."""
        return (
            0 < index < len(self.places)
            and self.places[index] == self.places[index - 1] + 1
        )

    def between(self, first: int, last: int) -> tuple[int, ...]:
        """Return the hashes from index `first` to `last`, inclusive."""
        return tuple(self.hashes[first : last + 1])


def find_patience_anchors(
    left: Sequence[int], right: Sequence[int]
) -> list[tuple[int, int]]:
    """Return index pairs of matching items, in increasing order in both sequences.

    Matches the items that occur exactly once in each sequence and keeps the longest increasing
    subsequence of those matches. The gaps between them are then aligned in the same way.
    """
    anchors = []
    stack = [((-1, -1), (len(left), len(right)))]
    while stack:
        lower, upper = stack.pop()
        left_unique = _unique_items(left, lower[0] + 1, upper[0])
        right_unique = _unique_items(right, lower[1] + 1, upper[1])
        matches = [
            (left_unique[item], index)
            for item, index in right_unique.items()
            if item in left_unique
        ]
        if new_anchors := _longest_increasing_subsequence(matches):
            anchors += new_anchors
            gaps = pairwise([lower, *new_anchors, upper])
            stack += [(a, b) for a, b in gaps if b[0] > a[0] + 1 and b[1] > a[1] + 1]
    return sorted(anchors)


def find_common_blocks(
    earlier: Lines, later: Lines, min_size: int
) -> Iterator[tuple[int, int]]:
    """Yield the first and last index of each block in `later` that also occurs in `earlier`.

    Each anchor is extended in both directions while the lines match. A diff preserves line order,
    so unmatched lines are then tried against their first occurrence in `earlier` to detect moved
    and repeated blocks. Finally, minimal blocks covering any remaining lines are looked up among
    those of `earlier`, so no line of a common block is missed, however often it occurs in either
    text.
    """
    first_index = {
        line: index for index, line in reversed(list(enumerate(earlier.hashes)))
    }
    fallback_anchors = [
        (first_index[line], i)
        for i, line in enumerate(later.hashes)
        if line in first_index
    ]
    matched = [False] * len(later.hashes)

    def can_extend(index: int, offset: int, new_index: int) -> bool:
        is_contiguous = later.continues(index) and earlier.continues(index + offset)
        return (
            is_contiguous
            and later.hashes[new_index] == earlier.hashes[new_index + offset]
        )

    for source, anchor in (
        find_patience_anchors(earlier.hashes, later.hashes) + fallback_anchors
    ):
        if matched[anchor]:
            continue
        offset, first, last, size = source - anchor, anchor, anchor, later.sizes[anchor]
        # Extend into already matched lines only while the block is below the minimum size.
        while can_extend(last + 1, offset, last + 1) and (
            size < min_size or not matched[last + 1]
        ):
            last += 1
            size += later.sizes[last]
        while can_extend(first, offset, first - 1) and (
            size < min_size or not matched[first - 1]
        ):
            first -= 1
            size += later.sizes[first]
        if size >= min_size:
            matched[first : last + 1] = [True] * (last + 1 - first)
            yield first, last

    if all(matched[i] for _, i in fallback_anchors):
        return
    earlier_blocks = {
        earlier.between(*block) for block in find_minimal_blocks(earlier, min_size)
    }
    for first, last in sorted(find_minimal_blocks(later, min_size)):
        if (
            not all(matched[first : last + 1])
            and later.between(first, last) in earlier_blocks
        ):
            yield first, last


def find_minimal_blocks(lines: Lines, min_size: int) -> set[tuple[int, int]]:
    """Return the shortest blocks of at least `min_size` that start or end at each line.

    Blocks are (first, last) index pairs. Every line of a block shared by two documents lies in a
    minimal block that is also shared.
    """
    blocks = set()
    for start in range(len(lines.hashes)):
        for step in (1, -1):
            end, size = start, lines.sizes[start]
            while size < min_size and lines.continues(max(end, end + step)):
                end += step
                size += lines.sizes[end]
            if size >= min_size:
                blocks.add((min(start, end), max(start, end)))
    return blocks


def _unique_items(items: Sequence[int], start: int, end: int) -> dict[int, int]:
    counts = Counter(items[start:end])
    return {
        items[index]: index for index in range(start, end) if counts[items[index]] == 1
    }


def _longest_increasing_subsequence(
    matches: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest increasing subsequence, using patience sorting with back-pointers."""
    pile_tops: list[tuple[int, int]] = []
    predecessors = {}
    for match in matches:
        pile = bisect_left(pile_tops, match)
        predecessors[match] = pile_tops[pile - 1] if pile else None
        pile_tops[pile : pile + 1] = [match]
    subsequence = pile_tops[-1:]
    while subsequence and predecessors[subsequence[-1]]:
        subsequence.append(predecessors[subsequence[-1]])
    return subsequence[::-1]
