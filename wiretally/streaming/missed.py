"""Record late packets that a streaming query read after their window had closed.

Spark drops these packets from an aggregation and reports only a count. A second query could not identify
them, since its micro-batch boundaries would differ. However, the checkpoint records the input files and
watermark of each batch, so any batch that dropped rows is replayed to recover them.
"""

import json
import logging
import re
import time
import uuid
from collections.abc import Callable
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wiretally.functions.clock import window_end_ms
from wiretally.storage.files import Files
from wiretally.streaming.event_time import EVENT_TIME_OFFSET_MS
from wiretally.streaming.runs import StreamRun

_log = logging.getLogger(__name__)

_SAVE_INTERVAL_S = 30
_NO_OFFSET = "-"
_GLOB_METACHARACTER = re.compile(r"[\\\[\]{}*?]")


class BatchReplayRun(NamedTuple):
    """A `StreamRun` substitute that lets a feed re-read `files` as a batch DataFrame."""

    spark: SparkSession
    files: list[str]

    def read(
        self, path: str, schema: str, file_format: str = "parquet", times=None
    ) -> DataFrame:
        reader = self.spark.read.format(file_format).schema(schema)
        fs = Files(self.spark, path)
        if fs.exists(path) and not fs.is_file(path):
            reader = reader.option("basePath", path)
        return reader.load(
            [_GLOB_METACHARACTER.sub(r"\\\g<0>", file) for file in self.files]
        )

    def set_aside(self, name: str, df: DataFrame) -> None:
        """Do nothing, since the original run has already quarantined these rows."""


class _BatchPosition(NamedTuple):
    """The last file source log offset that a batch read, and the batch's watermark in unshifted time."""

    listing: int
    closed_ms: int


class DroppedPacketRecorder:
    """Records the packets dropped as late by the query `name`, whose windows are `width_s` seconds wide.

    `packets` rebuilds the query's input from a `BatchReplayRun`. Rows go to the `missed_packets` Parquet table
    in the run's side folder, with `name` as the `output` partition. Every batch is checked unless Spark reported
    no dropped rows, so the next run catches up if this one is killed. No batch is written twice.
    """

    def __init__(
        self,
        run: StreamRun,
        name: str,
        packets: Callable[[BatchReplayRun], DataFrame],
        width_s: int,
    ):
        self._spark = run.spark
        self._packets = packets
        self._width_s = width_s
        self._checkpoint = f"{run.checkpoint}/{name}"
        self._query_id = run.queries[name].id
        self._notes = f"{run.checkpoint}/examined/{name}"
        self._table = f"{run.side_folder}/missed_packets/output={name}"
        self._files = Files(run.spark, run.checkpoint)
        self._examined = self._noted = self._last_number_in(self._notes)
        self._next_note = time.monotonic() + _SAVE_INTERVAL_S
        self.batch_ended(
            self._last_number_in(f"{self._checkpoint}/commits"), dropped=None
        )

    def batch_ended(self, batch_id: int, dropped: int | None) -> None:
        """Process all pending batches through `batch_id`. `dropped` is its count of dropped aggregate rows, if known."""
        for pending_id in range(self._examined + 1, batch_id + 1):
            if pending_id < batch_id or dropped != 0:
                self._examine(pending_id)
            self._examined = pending_id
        if time.monotonic() >= self._next_note:
            self.save()

    def save(self) -> None:
        """Save the last processed batch ID so the next run resumes after it."""
        if self._examined > self._noted:
            self._files.create_text(f"{self._notes}/{self._examined}", "")
        self._noted, self._next_note = (
            self._examined,
            time.monotonic() + _SAVE_INTERVAL_S,
        )

    def _last_number_in(self, directory: str) -> int:
        return max(
            (int(name) for name in self._files.names_in(directory) if name.isdigit()),
            default=-1,
        )

    def _examine(self, batch_id: int) -> None:
        target_path = f"{self._table}/batch={self._query_id}-{batch_id}"
        fs = Files(self._spark, self._table)
        if batch_id == 0 or fs.exists(target_path):
            return
        previous = self._position(batch_id - 1)
        current = self._position(batch_id)
        if previous is None or current is None:
            _log.warning(
                "%s no longer says what batch %d read", self._checkpoint, batch_id
            )
            return
        files = [
            file
            for offset in range(previous.listing, current.listing)
            for file in self._listed(offset + 1)
        ]
        if files:
            packets = self._packets(BatchReplayRun(self._spark, files))
            staging_path = f"{self._table}/_draft-{uuid.uuid4().hex}"
            packets.where(
                window_end_ms("ts", self._width_s) <= previous.closed_ms
            ).write.parquet(staging_path)
            fs.publish(staging_path, target_path)

    def _position(self, batch_id: int) -> _BatchPosition | None:
        path = f"{self._checkpoint}/offsets/{batch_id}"
        if not self._files.exists(path):
            return None
        _, metadata_json, offset_json, *_ = self._files.read_text(path).splitlines()
        log_offset = (
            -1 if offset_json == _NO_OFFSET else json.loads(offset_json)["logOffset"]
        )
        return _BatchPosition(
            log_offset,
            json.loads(metadata_json)["batchWatermarkMs"] - EVENT_TIME_OFFSET_MS,
        )

    def _listed(self, log_offset: int) -> list[str]:
        """Return the files at `log_offset` that still exist. Its log file may be compacted with all earlier ones."""
        path = f"{self._checkpoint}/sources/0/{log_offset}"
        path = path if self._files.exists(path) else f"{path}.compact"
        entries = self._spark.read.schema("path string, batchId bigint").json(path)
        files = [
            unquote(entry.path)
            for entry in entries.where(col("batchId") == log_offset).collect()
        ]
        existing = [file for file in files if Files(self._spark, file).exists(file)]
        if len(existing) < len(files):
            _log.warning(
                "%d files were removed before their late packets could be kept",
                len(files) - len(existing),
            )
        return existing
