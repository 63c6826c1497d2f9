"""Pack documents into training sequences using the minimum bin slack heuristic.

Follows Gupta and Ho, "A new heuristic algorithm for the one-dimensional bin-packing problem"
(1999), seeding each window with the longest remaining piece, as in Fleszar and Hindi (2002).

Pieces of equal length are interchangeable, so the plan is built from the length histogram of the
whole corpus. The sizes of the histogram and plan are bounded by the window capacity, regardless of
data volume. Each piece's position is then derived from its rank among pieces of the same length.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    when,
)

from logfold.llm.frames import wrap_rows, find_balanced_slices, unwrap_rows
from logfold.llm.tokens import ID_BYTES, count_token_ids, pack_ids
from logfold.operators.aggregates import count, with_running_aggregates
from logfold.sources.workspace import materialize

DEFAULT_SEQUENCE_LENGTH = 2048
MAX_PADDING_RATIO = 0.005

# A run places equal-length pieces with consecutive ranks, `each` per window. Positions are global
# token offsets across all sequences, including padding.
_RUN_FIELDS = ("length", "first_rank", "last_rank", "each", "first_position", "stride")


class _PackingPattern(NamedTuple):
    """A window's piece counts by length, repeated every `stride` positions."""

    window: Counter
    repeats: int
    stride: int


def split_into_pieces(
    tokenized_df: DataFrame, capacity: int = DEFAULT_SEQUENCE_LENGTH
) -> DataFrame:
    """Split each document's `token_ids` into pieces of `capacity` tokens plus a remainder.

    Documents that fit in one window are not split. Each piece has `doc_id`, `start`, `length`,
    `doc_tokens` and `token_ids`. Documents with null or empty token ids produce no pieces.
    """
    sized_df = tokenized_df.select(
        "doc_id", "token_ids", count_token_ids("token_ids").alias("doc_tokens")
    )
    starts = sequence(lit(0), col("doc_tokens") - 1, lit(capacity))
    pieces_df = sized_df.withColumn(
        "start", explode(when(col("doc_tokens") > 0, starts))
    )
    ids = substring(
        "token_ids", (col("start") * ID_BYTES + 1).cast("int"), capacity * ID_BYTES
    )
    length = least(col("doc_tokens") - col("start"), lit(capacity)).alias("length")
    return pieces_df.select(
        "doc_id", "start", length, "doc_tokens", ids.alias("token_ids")
    )


def pack_pieces(
    pieces_df: DataFrame, capacity: int = DEFAULT_SEQUENCE_LENGTH
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within it, both zero-based with no gaps.

    Each piece must have a `doc_id`, a `start` and a `length` from 1 to `capacity`; any other length
    raises ValueError. Pieces are not split further. All rows are packed, including duplicates and
    rows with null ids. Pieces of equal length are ordered by id and start.
    """
    return _place(*_plan_packing(pieces_df, capacity), capacity)


def pack_tightly(
    pieces_df: DataFrame,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    max_padding_ratio: float = MAX_PADDING_RATIO,
) -> DataFrame:
    """Pack like `pack_pieces`, splitting some pieces in two to reduce padding. Requires `token_ids`.

    Some length distributions cannot fill a window, e.g. when most pieces are just over half the
    capacity. Windows whose padding ratio exceeds `max_padding_ratio` are concatenated and split at
    sequence boundaries, but only if this reduces the sequence count by more than that ratio.
    """
    wrapped_df, patterns = _plan_packing(pieces_df, capacity)
    compacted = _compact_patterns(patterns, (1 - max_padding_ratio) * capacity)
    if _count_sequences(compacted, capacity) >= (
        1 - max_padding_ratio
    ) * _count_sequences(patterns, capacity):
        return _place(wrapped_df, patterns, capacity)
    return _split_overflowing_pieces(_place(wrapped_df, compacted, capacity), capacity)


def assemble_sequences(
    packed_df: DataFrame, pad_id: int, capacity: int = DEFAULT_SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per `sequence_id` with its `token_ids` and its pieces' `doc_ids` and `lengths`.

    Token ids are padded to `capacity` unless the token count is a power of two.
    """
    piece = struct("offset", "doc_id", "length", "token_ids")
    sequences_df = packed_df.groupBy("sequence_id").agg(
        sort_array(collect_list(piece)).alias("pieces"), F.sum("length").alias("filled")
    )
    ids = aggregate("pieces.token_ids", lit(b""), lambda acc, x: concat(acc, x))
    padded_length = when(bit_count("filled") == 1, col("filled")).otherwise(capacity)
    return sequences_df.select(
        "sequence_id",
        rpad(
            ids, (padded_length * ID_BYTES).cast("int"), lit(pack_ids([pad_id]))
        ).alias("token_ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )


def plan_windows(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield windows covering all pieces, as (piece counts by length, repeat count) pairs."""
    remaining = dict(sorted(histogram.items(), reverse=True))
    while remaining:
        longest = next(iter(remaining))
        window = solve_subset_sum(
            remaining | {longest: remaining[longest] - 1}, capacity - longest
        )
        window[longest] += 1
        repeats = min(
            remaining[length] // per_window for length, per_window in window.items()
        )
        for length, per_window in window.items():
            remaining[length] -= per_window * repeats
            if not remaining[length]:
                del remaining[length]
        yield window, repeats


def solve_subset_sum(available: Mapping[int, int], max_sum: int) -> Counter:
    """Return the piece counts by length that maximize total length without exceeding `max_sum`.

    Bit s of the `reachable` bitset is set if some subset sums to s. Each length's pieces are added
    in groups of 1, 2, 4 and so on (binary splitting), which can represent any count. Lengths listed
    earlier are preferred.
    """
    reachable, mask, steps = 1, (2 << max_sum) - 1, []
    for length, n_pieces in available.items():
        if reachable >> max_sum:
            break
        n_usable = min(n_pieces, max_sum // length)
        group_size = 1
        while n_usable:
            steps.append((reachable, length, group_size))
            reachable |= (reachable << length * group_size) & mask
            n_usable -= group_size
            group_size = min(2 * group_size, n_usable)

    selected = Counter()
    remaining_sum = reachable.bit_length() - 1
    for prev_reachable, length, group_size in reversed(steps):
        if not prev_reachable >> remaining_sum & 1:
            selected[length] += group_size
            remaining_sum -= length * group_size
    return selected


def _materialize_pieces(pieces_df: DataFrame) -> DataFrame:
    return materialize(
        wrap_rows(
            pieces_df,
            length=col("length").cast("bigint"),
            origin=struct("doc_id", "start"),
            serial=monotonically_increasing_id(),
        )
    )


def _plan_packing(
    pieces_df: DataFrame, capacity: int
) -> tuple[DataFrame, list[_PackingPattern]]:
    """Return the materialized pieces and packing patterns that use one sequence per window."""
    wrapped_df = _materialize_pieces(pieces_df)
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(wrapped_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    return wrapped_df, [
        _PackingPattern(*planned, capacity)
        for planned in plan_windows(histogram, capacity)
    ]


def _compact_patterns(
    patterns: Sequence[_PackingPattern], min_tokens: float
) -> list[_PackingPattern]:
    """Return patterns with at least `min_tokens` tokens, then the rest with their padding removed."""
    full, underfilled = [], []
    for pattern in patterns:
        n_tokens = sum(
            length * per_window for length, per_window in pattern.window.items()
        )
        if n_tokens >= min_tokens:
            full.append(pattern)
        else:
            underfilled.append(pattern._replace(stride=n_tokens))
    return full + underfilled


def _count_sequences(patterns: Sequence[_PackingPattern], capacity: int) -> int:
    return -(-sum(repeats * stride for _, repeats, stride in patterns) // capacity)


def _place(
    wrapped_df: DataFrame, patterns: Sequence[_PackingPattern], capacity: int
) -> DataFrame:
    """Add the `sequence_id` and `offset` at which each materialized piece starts."""
    run_type = pa.struct(dict.fromkeys(_RUN_FIELDS, pa.int64()))
    plan = pa.Table.from_struct_array(
        pa.array(_iter_placement_runs(patterns), run_type)
    )

    order_by = ["origin", "serial"]
    slices = find_balanced_slices(wrapped_df, ["length"], order_by)
    ranked_df = with_running_aggregates(
        wrapped_df, ["length"], order_by, {"rank": count()}, slices=slices
    )
    joined_df = ranked_df.join(
        broadcast(wrapped_df.sparkSession.createDataFrame(plan)), "length"
    )
    position = expr(
        "first_position + (rank - first_rank) DIV each * stride"
        " + (rank - first_rank) % each * length"
    )
    return unwrap_rows(
        joined_df.filter("rank BETWEEN first_rank AND last_rank").withColumn(
            "position", position
        ),
        sequence_id=expr(f"position DIV {capacity}"),
        offset=col("position") % capacity,
    )


def _split_overflowing_pieces(packed_df: DataFrame, capacity: int) -> DataFrame:
    """Split pieces at sequence boundaries, moving the overflow to the start of the next sequence."""
    start = col("start")
    length = col("length")
    ids = col("token_ids")
    sequence_id = col("sequence_id")
    offset = col("offset")
    field_names = ("start", "length", "token_ids", "sequence_id", "offset")

    def slice_piece(
        first_token: Column, n_tokens: Column, *placement: Column
    ) -> Column:
        first_byte = (first_token * ID_BYTES + 1).cast("int")
        n_bytes = (n_tokens * ID_BYTES).cast("int")
        fields = (
            start + first_token,
            n_tokens,
            substring(ids, first_byte, n_bytes),
            *placement,
        )
        return struct(*(field.alias(name) for field, name in zip(fields, field_names)))

    head_length = least(length, capacity - offset)
    zero = lit(0).cast("bigint")
    head = slice_piece(zero, head_length, sequence_id, offset)
    tail = slice_piece(head_length, length - head_length, sequence_id + 1, zero)
    parts_df = wrap_rows(packed_df, part=explode(array(head, tail))).filter(
        "part.length > 0"
    )
    return unwrap_rows(parts_df, **{name: col("part")[name] for name in field_names})


def _iter_placement_runs(
    patterns: Sequence[_PackingPattern],
) -> Iterator[tuple[int, ...]]:
    placed_counts, pattern_start = Counter(), 0
    for window, repeats, stride in patterns:
        position = pattern_start
        for length, per_window in sorted(window.items(), reverse=True):
            first_rank = placed_counts[length] + 1
            placed_counts[length] += per_window * repeats
            yield length, first_rank, placed_counts[
                length
            ], per_window, position, stride
            position += per_window * length
        pattern_start += repeats * stride
