"""Trigger and rate limit settings for streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Pace:
    """Trigger interval and batch size limits. By default, process all available input and stop.

    every: the trigger interval, such as "10 seconds". If set, the job keeps running.
    max_files, max_bytes: per-batch limits for a file log, read oldest file first. `max_files` takes
        precedence. Files may interleave, so order-dependent jobs use `max_records` instead.
    max_records: the approximate batch size for order-dependent jobs and Kafka topics.
    accept_disorder: let order-dependent jobs process out-of-order records instead of failing.
    after_batch: called after each batch is written, before the job polls for more input.
    """

    every: str | None = None
    max_files: int | None = None
    max_bytes: int | None = 64 << 30
    max_records: int = 1_000_000_000
    accept_disorder: bool = False
    after_batch: Callable[[], None] | None = None

    @property
    def keeps_running(self) -> bool:
        return self.every is not None

    def with_all_files(self) -> "Pace":
        """Return a copy without file or byte limits, for when partial input changes the result."""
        return replace(self, max_files=None, max_bytes=None)


CATCH_UP = Pace()
