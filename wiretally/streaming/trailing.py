"""Paged state storage for the ticks within a host's lookback windows.

A period can span a year while batches run every second, so each batch reads and writes only a
buffer of the newest ticks. Older ticks are stored as pages in map state and summarized in a page
directory. A page is loaded only when the start of a window falls inside it.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql.streaming.stateful_processor import MapState

TICKS_PER_PAGE = 1024
PAGE_KEY_SCHEMA = "last_ms bigint"
PAGE_SCHEMA = "ticks binary"

_INT64 = np.dtype("<i8")
# A directory row is `last_ms, bytes, packets, first_ms`, so its first three columns form one aggregated tick.
_TIME, _FIRST_TIME = 0, 3


def _unpack(packed: bytes, num_columns: int) -> np.ndarray:
    return np.frombuffer(packed, _INT64).reshape(-1, num_columns)


def _pack(rows: np.ndarray) -> bytes:
    return rows.astype(_INT64).tobytes()


def _merge_by_time(*arrays: np.ndarray) -> np.ndarray:
    rows = np.concatenate(arrays)
    return rows.take(rows[:, _TIME].argsort(kind="stable"), axis=0)


class TrailingTicks:
    """A paged history of `tick_ms, bytes, packets` rows, restored from the output of `save`."""

    def __init__(
        self,
        pages: MapState,
        page_size: int,
        directory: bytes = b"",
        buffer: bytes = b"",
    ):
        self._pages = pages
        self._page_size = page_size
        self._directory = _unpack(directory, 4)
        self._newest = _unpack(buffer, 3)

    @property
    def last_ms(self) -> int | None:
        """The timestamp of the latest retained tick, or None if there are none."""
        rows = self._newest if len(self._newest) else self._directory
        return int(rows[-1, _TIME]) if len(rows) else None

    def add(self, ticks: np.ndarray) -> None:
        """Add ticks to the buffer. They must be later than all ticks already stored in pages."""
        self._newest = _merge_by_time(self._newest, ticks)

    def totals(
        self, tick_ms: np.ndarray, lookbacks_ms: Sequence[int]
    ) -> list[np.ndarray]:
        """For each lookback, sum bytes and packets over `[t - lookback, t]` at each `t` in ascending `tick_ms`."""
        window_starts = [tick_ms - lookback_ms for lookback_ms in lookbacks_ms]
        rows = self._with_pages(window_starts) if len(self._directory) else self._newest
        prefix_sums = np.zeros((len(rows) + 1, 2), np.int64)
        rows[:, 1:].cumsum(axis=0, out=prefix_sums[1:])
        timestamps = rows[:, _TIME]
        end_sums = prefix_sums.take(timestamps.searchsorted(tick_ms, "right"), axis=0)
        return [
            (end_sums - prefix_sums.take(timestamps.searchsorted(starts), axis=0)).T
            for starts in window_starts
        ]

    def _with_pages(self, window_starts: list[np.ndarray]) -> np.ndarray:
        """Return the full history, using one summary row per page unless a window start splits that page."""
        first_ms = self._directory[:, _FIRST_TIME]
        last_ms = self._directory[:, _TIME]
        is_split = np.zeros(len(self._directory), bool)
        for starts in window_starts:
            is_split |= starts.searchsorted(first_ms, "right") < starts.searchsorted(
                last_ms, "right"
            )
        loaded_pages = (
            _unpack(self._pages.getValue((key,))[0], 3)
            for key in last_ms[is_split].tolist()
        )
        return _merge_by_time(
            self._directory[~is_split, :3], *loaded_pages, self._newest
        )

    def forget_until(self, cutoff_ms: float) -> None:
        """Evict buffered ticks and whole pages that end at or before `cutoff_ms`."""
        if len(self._directory):
            is_expired = self._directory[:, _TIME] <= cutoff_ms
            for key in self._directory[is_expired, _TIME].tolist():
                self._pages.removeKey((key,))
            self._directory = self._directory[~is_expired]
        self._newest = self._newest[
            self._newest[:, _TIME].searchsorted(cutoff_ms, "right") :
        ]

    def fill_pages(self) -> None:
        """Flush full pages of ticks to map state, leaving the remainder in the buffer."""
        while len(self._newest) >= self._page_size:
            page, self._newest = np.split(self._newest, [self._page_size])
            first_ms, last_ms = page[[0, -1], _TIME].tolist()
            self._pages.updateValue((last_ms,), (_pack(page),))
            summary = [last_ms, *page[:, 1:].sum(axis=0), first_ms]
            self._directory = np.vstack([self._directory, summary])

    def save(self) -> tuple[bytes, bytes]:
        """Serialize the page directory and buffered ticks. Pages are already stored in map state."""
        return _pack(self._directory), _pack(self._newest)
