"""Decode streaming micro-batches and quarantine rejected records."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from logfold.operators.decoding import Decoded
from logfold.sources.logs import Log
from logfold.sources.pace import Pace
from logfold.sources.workspace import cached
from logfold.streaming.runner import MicroBatch, filter_by_input, start, union_inputs


def start_validated_stream(
    inputs: Sequence[Decoded],
    quarantine: Log,
    state_dir: str,
    pace: Pace,
    step: Callable[..., None],
) -> StreamingQuery:
    """For each batch, call `step` with the accepted rows of every input, followed by the label.

    The inputs are unioned into one stream, so they advance together. Each record is decoded once.
    """

    def process_batch(batch: MicroBatch) -> None:
        with _quarantine_and_split(
            batch.rows, inputs, quarantine, batch.label
        ) as accepted_dfs:
            step(*accepted_dfs, batch.label)

    return start(
        union_inputs([decoded.rows for decoded in inputs]),
        state_dir,
        pace,
        process_batch,
    )


@contextmanager
def screened(
    inputs: Sequence[Decoded], quarantine: Log, label: str, is_held: bool = False
) -> Iterator[list[DataFrame]]:
    """Quarantine a batch's rejected records and yield the accepted rows of each input.

    Rows are cached for the duration of the block, so they are decoded only once. Set `is_held` to
    skip caching when the decoded rows are already cached or stored.
    """
    rows = union_inputs([decoded.rows for decoded in inputs])
    with _quarantine_and_split(
        rows, inputs, quarantine, label, is_held
    ) as accepted_dfs:
        yield accepted_dfs


@contextmanager
def _quarantine_and_split(
    rows: DataFrame,
    inputs: Sequence[Decoded],
    quarantine: Log,
    label: str,
    is_held: bool = False,
) -> Iterator[list[DataFrame]]:
    with nullcontext() if is_held else cached(rows):
        quarantine.append(Decoded(rows).rejected, label)
        yield [
            Decoded(filter_by_input(rows, index).select(*decoded.rows.columns)).accepted
            for index, decoded in enumerate(inputs)
        ]
