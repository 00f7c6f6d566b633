"""Stateful processing of ticks, keyed by host.

Packets are aggregated into ticks upstream, so Python sees at most one row per host per second,
regardless of traffic volume. Spark converts each column separately for each host, which costs more
than the processing itself, so each input tick and output row is serialized as a single string.
"""

from __future__ import annotations

import json
import math
from abc import abstractmethod
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from typing import TYPE_CHECKING, NamedTuple

import numpy as np
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import array, concat_ws, from_json, inline
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from wiretally.streaming.event_time import EVENT_TIME_OFFSET_MS, END_OF_TIME_MS

if TYPE_CHECKING:
    import pandas as pd

TICK_COLUMNS = ("tick_ms", "bytes", "packets")

Columns = dict[str, np.ndarray]


class HostInput(NamedTuple):
    """A host's new `ticks` sorted by time, and its first input chunk, which provides the pass-through columns."""

    ticks: np.ndarray
    first_chunk: Columns


class StepResult(NamedTuple):
    """Output rows, the new state (None to clear it), and an optional timer that fires even if the host is idle."""

    rows: list[tuple]
    state: tuple | None
    wake_ms: int | None = None


def _pack_and_group_by_host(ticks: DataFrame) -> GroupedData:
    packed_df = ticks.withColumn("tick", concat_ws(" ", *TICK_COLUMNS)).drop(
        *TICK_COLUMNS
    )
    return packed_df.groupBy("host_ip")


def _to_column_arrays(chunk: pd.DataFrame) -> Columns:
    """Convert to NumPy arrays. Building a Series per column costs more than reading the few rows most hosts have."""
    return dict(zip(chunk.columns.tolist(), chunk.to_numpy().T))


def collect_sorted_ticks(chunks: Iterable[Columns | pd.DataFrame]) -> np.ndarray:
    """Collect the `TICK_COLUMNS` of a processor's input into one array, sorted by time.

    Chunks are parsed and released one at a time, so a backlog takes 24 bytes per tick and is never held as text.
    """
    parsed_chunks = [
        np.fromstring(" ".join(chunk["tick"].tolist()), np.int64, sep=" ")
        for chunk in chunks
    ]
    ticks = np.concatenate(parsed_chunks).reshape(-1, len(TICK_COLUMNS))
    return ticks.take(ticks[:, 0].argsort(), axis=0)


def _to_pandas_frame(json_rows: list[str]) -> pd.DataFrame:
    # Import lazily so pandas is not loaded by the process that Spark starts only to plan the query.
    import pandas as pd
    import pyarrow as pa

    # An object-dtype column would be scanned for dates and nulls, then copied to Arrow anyway.
    return pd.DataFrame(pd.arrays.ArrowExtensionArray(pa.array(json_rows, pa.string())))


class HostProcessor(StatefulProcessor):
    """Base processor with one value state and at most one timer per host. Subclasses implement `step`.

    `output_columns` maps the names of the columns after `host_ip` to their types.
    """

    state_schema: str
    output_columns: dict[str, str]

    @abstractmethod
    def step(
        self, state: tuple | None, host_input: HostInput | None, watermark_ms: float
    ) -> StepResult:
        """Process a host's new rows, if any. After this call, all ticks up to `watermark_ms` have been seen."""

    @property
    def output_schema(self) -> str:
        columns = {"host_ip": "string", **self.output_columns}
        return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())

    def apply_to(
        self, ticks: DataFrame, initial_state: DataFrame | None = None
    ) -> DataFrame:
        """Run the processor on a stream of finalized ticks. Extra columns are passed through to `step`."""
        json_df = _pack_and_group_by_host(ticks).transformWithStateInPandas(
            self,
            "json string",
            outputMode="append",
            timeMode="EventTime",
            initialState=(
                None
                if initial_state is None
                else _pack_and_group_by_host(initial_state)
            ),
        )
        return json_df.select(inline(array(from_json("json", self.output_schema))))

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle = handle
        self._saved = handle.getValueState("host", f"timer bigint, {self.state_schema}")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        chunks = map(_to_column_arrays, rows)
        first = next(chunks)
        return self._step_and_emit(
            key,
            HostInput(collect_sorted_ticks(chain([first], chunks)), first),
            timerValues,
        )

    def handleExpiredTimer(
        self, key, timerValues, expiredTimerInfo
    ) -> Iterator[pd.DataFrame]:
        return self._step_and_emit(key, None, timerValues)

    def update(
        self, update_fn: Callable[[tuple | None], StepResult], woken: bool = False
    ) -> list[tuple]:
        """Apply `update_fn` to the current host's state and return the rows that it emits."""
        # Spark logs a warning whenever missing state is read. A host with a timer always has state.
        saved_state = self._saved.get() if woken or self._saved.exists() else None
        timer_ms = saved_state[0] if saved_state and not woken else None
        rows, state, expiry_ms = update_fn(saved_state[1:] if saved_state else None)

        # Keep an existing timer that is earlier than requested: it registers the next one when it fires.
        requested_timer_ms = (
            None
            if expiry_ms is None
            else int(min(expiry_ms, END_OF_TIME_MS)) + EVENT_TIME_OFFSET_MS
        )
        if timer_ms is not None and (
            requested_timer_ms is None or requested_timer_ms < timer_ms
        ):
            self._handle.deleteTimer(timer_ms)
            timer_ms = None
        if timer_ms is None and requested_timer_ms is not None:
            self._handle.registerTimer(timer_ms := requested_timer_ms)

        if state is None and saved_state:
            self._saved.clear()
        elif state is not None and (timer_ms, *state) != saved_state:
            self._saved.update((timer_ms, *state))
        return rows

    def _step_and_emit(
        self, key, host_input: HostInput | None, timer_values
    ) -> Iterator[pd.DataFrame]:
        watermark_ms = timer_values.getCurrentWatermarkInMs() - EVENT_TIME_OFFSET_MS
        if watermark_ms >= END_OF_TIME_MS:
            watermark_ms = math.inf
        rows = self.update(
            lambda state: self.step(state, host_input, watermark_ms),
            woken=host_input is None,
        )
        column_names = ["host_ip", *self.output_columns]
        json_rows = [json.dumps(dict(zip(column_names, (*key, *row)))) for row in rows]
        return iter([_to_pandas_frame(json_rows)] if json_rows else [])
