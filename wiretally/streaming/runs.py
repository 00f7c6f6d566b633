"""Lifecycle management for a job's streaming queries."""

import logging
import threading
import time
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count
from typing import Protocol

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wiretally.functions.clock import SECOND_MS
from wiretally.sinks.tables import FolderTable, FolderWriter
from wiretally.storage.files import Files
from wiretally.storage.workspace import is_local_mode
from wiretally.streaming.backlog import EventTimes, compute_backlog_watermarks
from wiretally.streaming.event_time import END_OF_TIME_MS, EventClock

_log = logging.getLogger(__name__)
_start_lock = threading.Lock()

_POLL_INTERVAL_S = 0.2
_RETRY_DELAY_S = 2
_REPLAY_FILES_PER_BATCH = 1000
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# On a local disk, Hadoop's default rename spawns a process for every checkpoint file.
_LOCAL_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    )
}


class LateDataError(RuntimeError):
    """Packets were dropped because they arrived for a time range already declared complete."""


class BatchListener(Protocol):
    """Receives each batch's count of dropped late aggregates, and saves its progress when the run stops."""

    def batch_ended(self, batch_id: int, dropped: int) -> None: ...

    def save(self) -> None: ...


@dataclass(frozen=True)
class Pace:
    """Trigger and watermark settings. They may change between runs of the same job.

    every_s: the trigger interval; None processes the available input and then stops.
    wait_s: the watermark delay for out-of-order packets; None waits for an explicit watermark.
    files_per_batch: the maximum files per batch, to spread a backlog over several batches.
    complete_until_ms: declares that all packets before this timestamp have already arrived.
    heartbeat_s: how often to advance the watermark from the wall clock while the source is idle.
    wall_clock: returns the current time on the source's clock, in epoch seconds.
    """

    every_s: float | None = 1
    wait_s: int | None = 60
    files_per_batch: int | None = None
    complete_until_ms: int | None = None
    heartbeat_s: float | None = None
    wall_clock: Callable[[], float] = time.time

    def __post_init__(self):
        if self.heartbeat_s is not None and self.wait_s is None:
            raise ValueError("heartbeats need a waiting time")


def replay_until(epoch_ms: int | None) -> Pace:
    """Return a policy that replays the input, closes windows up to `epoch_ms` and stops. No packet is late."""
    return Pace(
        every_s=None,
        wait_s=None,
        files_per_batch=_REPLAY_FILES_PER_BATCH,
        complete_until_ms=epoch_ms,
    )


LIVE = Pace()
# Arrival times are ordered and follow the wall clock, so a one-second watermark delay is enough.
BY_ARRIVAL = Pace(wait_s=1, heartbeat_s=1)
REPLAY = replay_until(END_OF_TIME_MS)


@contextmanager
def _apply_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` the user has not set. A query keeps the config it starts with."""
    with _start_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


class StreamRun:
    """Manages a job's queries, which share a checkpoint directory, trigger policy and event clock.

    Exiting a `with` block waits for the queries to terminate, or stops them on error.
    `dropped_as_late` counts aggregates that arrived after their window closed. Input excluded from
    metering goes to side output tables under `side_folder`, by default `set_aside` in the checkpoint.
    """

    def __init__(
        self,
        spark: SparkSession,
        checkpoint: str,
        pace: Pace = LIVE,
        side_folder: str | None = None,
    ):
        self.spark = spark
        self.checkpoint = checkpoint
        self.pace = pace
        self.side_folder = side_folder or f"{checkpoint}/set_aside"
        self.clock = EventClock(spark, f"{checkpoint}/marks", pace.wait_s)
        self.queries: dict[str, StreamingQuery] = {}
        self.watchers: dict[str, BatchListener] = {}
        self.dropped_as_late = 0
        self._last_seen_batch: dict[str, int] = {}
        self._marked = False
        self._closing_times: dict[int, int] | None = None
        self._new_batches: Counter[str] = Counter()
        self._downstream: set[str] = set()
        self._deliveries: dict[str, Callable[[], DataStreamWriter | FolderWriter]] = {}
        self._next_retry = self._next_heartbeat = 0.0

    def __enter__(self) -> "StreamRun":
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        if error is None:
            self.wait()
        else:
            self.stop()

    def read(
        self,
        path: str,
        schema: str,
        file_format: str = "parquet",
        times: EventTimes | None = None,
    ) -> DataFrame:
        """Read the directory or single file at `path` as a stream.

        A replay with more files than fit in one batch is read incrementally. Given its event `times`, each
        step closes the windows that no unread file contributes to, so state does not grow with the backlog.
        """
        # By default, Spark skips files that are a week older than the newest it has seen.
        reader = (
            self.spark.readStream.format(file_format)
            .schema(schema)
            .option("maxFileAge", "36500d")
        )
        if files_per_batch := self.pace.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch and self.pace.complete_until_ms is not None:
            backlog_df = self.spark.read.format(file_format).schema(schema).load(path)
            if len(backlog_df.inputFiles()) > files_per_batch:
                if self._marked or self._closing_times is not None:
                    raise ValueError("a run can read only its first recording in steps")
                self._closing_times = (
                    compute_backlog_watermarks(backlog_df, times, files_per_batch)
                    if times
                    else {}
                )
                # Files left over from a cached listing would produce an undersized batch.
                reader = reader.option("maxCachedFiles", 0)
        # File streams need a directory or glob, so convert a file path to a glob matching only that file.
        if Files(self.spark, path).is_file(path):
            folder, slash, name = path.rpartition("/")
            path = f"{folder}{slash}{{{name}}}"
        return reader.load(path)

    def start(self, name: str, writer: DataStreamWriter | FolderWriter) -> None:
        """Start a query, resuming from its checkpoint if one exists for `name`."""
        if isinstance(writer, FolderWriter):
            self._require_own_folder(name, writer.folder)
            writer = writer.writer.option("path", writer.folder)
        if self._closing_times is None:
            self._declare_complete()
        elif Files(self.spark, self.checkpoint).names_in(
            f"{self.checkpoint}/{name}/offsets"
        ):
            # The first batch may be recovered from an earlier run and be of any size, so don't count it.
            self._new_batches[name] = -1
        if self._ends_by_itself():
            writer = writer.trigger(availableNow=True)
        else:
            interval_ms = round((self.pace.every_s or _POLL_INTERVAL_S) * SECOND_MS)
            writer = writer.trigger(processingTime=f"{interval_ms} milliseconds")
        with _apply_conf_defaults(self.spark, self._default_settings()):
            self.queries[name] = writer.start(
                checkpointLocation=f"{self.checkpoint}/{name}"
            )

    def start_downstream(
        self, name: str, writer: DataStreamWriter | FolderWriter
    ) -> None:
        """Start a query that consumes the output of upstream queries, ensuring it misses none of it."""
        if self._ends_by_itself():
            self.wait()
        self._downstream.add(name)
        self.start(name, writer)

    def start_delivery(
        self, name: str, writer_factory: Callable[[], DataStreamWriter | FolderWriter]
    ) -> None:
        """Start a downstream query whose sink may be unavailable. It restarts on failure while the others run."""
        self.start_downstream(name, writer_factory())
        if not self._ends_by_itself():
            self._deliveries[name] = writer_factory

    def set_aside(self, name: str, df: DataFrame) -> None:
        """Append `df` unchanged to the Parquet side output table `name` under `side_folder`."""
        self.start(name, FolderTable(df, f"{self.side_folder}/{name}").appending())

    def catch_up(self, deliveries: bool = True) -> None:
        """Block until a running job has processed all available input and, optionally, delivered the results."""
        self._read_in_steps()
        for name in self.queries:
            if name not in self._deliveries:
                self.queries[name].processAllAvailable()
            elif deliveries:
                self._deliver_all(name)
        self._count_late_rows()

    def watch(self, until: Callable[[], bool] = lambda: False) -> bool:
        """Emit heartbeats and retry failed deliveries until all queries end, or return True once `until()` is true."""
        self._read_in_steps()
        while not self._poll():
            if until():
                return True
            if (
                self.pace.heartbeat_s
                and time.monotonic() >= self._next_heartbeat
                and self._is_idle()
            ):
                self.clock.advance_to(
                    int((self.pace.wall_clock() - self.pace.wait_s) * SECOND_MS)
                )
                self._next_heartbeat = time.monotonic() + self.pace.heartbeat_s
        return False

    def wait(self, until: Callable[[], bool] = lambda: False) -> bool:
        """Block until all queries terminate, or stop them and return True once `until()` is true.

        If a query fails, the others are stopped and its error is raised.
        """
        interrupted = False
        try:
            if self.pace.every_s is None and not self._ends_by_itself():
                self.catch_up()
            else:
                interrupted = self.watch(until)
        finally:
            self.stop()
        if self.dropped_as_late and self.pace.wait_s is None:
            raise LateDataError(
                f"{self.checkpoint} had closed windows that new packets belong to"
            )
        return interrupted

    def stop(self) -> None:
        """Stop all queries immediately. Open windows and rule state remain in the checkpoint."""
        for query in self.queries.values():
            query.stop()
        self._count_late_rows()
        for listener in self.watchers.values():
            listener.save()

    def _ends_by_itself(self) -> bool:
        return self.pace.every_s is None and self._closing_times is None

    def _declare_complete(self) -> None:
        if self.pace.complete_until_ms is not None and not self._marked:
            self.clock.advance_to(self.pace.complete_until_ms)
            self._marked = True

    def _readers(self) -> dict[str, StreamingQuery]:
        return {
            name: query
            for name, query in self.queries.items()
            if name not in self._downstream
        }

    def _read_in_steps(self) -> None:
        """Advance to each backlog watermark only after every source query has read the files it covers."""
        if self._closing_times is None or self._marked:
            return
        for batches, watermark_ms in self._closing_times.items():
            while (
                is_lagging := any(
                    self._new_batches[n] < batches for n in self._readers()
                )
            ) and not self._is_idle():
                if self._poll():
                    return
            if is_lagging:
                break
            self.clock.advance_to(min(watermark_ms, self.pace.complete_until_ms))
        for query in self._readers().values():
            query.processAllAvailable()
        if all(query.isActive for query in self._readers().values()):
            self._declare_complete()

    def _poll(self) -> bool:
        """Wait briefly on the non-delivery queries, raising any failure. Return True once all have terminated."""
        self._resume_deliveries()
        core_queries = [
            query
            for name, query in self.queries.items()
            if name not in self._deliveries
        ]
        all_terminated = all(
            [
                query.awaitTermination(_POLL_INTERVAL_S / len(core_queries))
                for query in core_queries
            ]
        )
        self._count_late_rows()
        return all_terminated

    def _resume_deliveries(self) -> None:
        for name, writer_factory in self._deliveries.items():
            if time.monotonic() >= self._next_retry and not self.queries[name].isActive:
                _log.warning(
                    "resuming %s, which has failed: %.300s",
                    name,
                    self.queries[name].exception(),
                )
                self.start(name, writer_factory())
                self._next_retry = time.monotonic() + _RETRY_DELAY_S

    def _deliver_all(self, name: str) -> None:
        while True:
            try:
                self.queries[name].processAllAvailable()
                return
            except StreamingQueryException:
                self._poll()

    def _require_own_folder(self, name: str, folder: str) -> None:
        """Reject a sink written from another checkpoint, as Spark silently skips batch IDs already logged there."""
        sink_log = f"{folder}/_spark_metadata"
        offset_log = f"{self.checkpoint}/{name}/offsets"
        if Files(self.spark, sink_log).names_in(sink_log) and not Files(
            self.spark, offset_log
        ).names_in(offset_log):
            raise ValueError(f"{folder} was filled from another checkpoint")

    def _default_settings(self) -> dict[str, str]:
        if not is_local_mode(self.spark):
            return _ROCKSDB_STATE_CONF
        shuffle_conf = {
            "spark.sql.shuffle.partitions": str(
                self.spark.sparkContext.defaultParallelism
            )
        }
        on_local_disk = Files(self.spark, self.checkpoint).is_local
        return (
            _ROCKSDB_STATE_CONF
            | shuffle_conf
            | (_LOCAL_CHECKPOINT_CONF if on_local_disk else {})
        )

    def _is_idle(self) -> bool:
        statuses = [query.status for query in self._readers().values()]
        return all(
            s["message"].startswith("Waiting") and not s["isDataAvailable"]
            for s in statuses
        )

    def _count_late_rows(self) -> None:
        for name, query in self.queries.items():
            last_batch_id = self._last_seen_batch.get(name, -1)
            if (
                last_progress := query.lastProgress
            ) is None or last_progress.batchId <= last_batch_id:
                continue
            for progress in query.recentProgress:
                if (
                    progress.batchId > last_batch_id
                    and "addBatch" in progress.durationMs
                ):
                    self._last_seen_batch[name] = progress.batchId
                    self._new_batches[name] += 1
                    if late_count := sum(
                        op.numRowsDroppedByWatermark for op in progress.stateOperators
                    ):
                        self.dropped_as_late += late_count
                        _log.warning(
                            "%s: traffic came too late for %d closed windows",
                            name,
                            late_count,
                        )
                    if name in self.watchers:
                        self.watchers[name].batch_ended(progress.batchId, late_count)


def run_with_retries(
    job: Callable[[], object],
    attempts: int | None = None,
    first_pause_s: float = 1,
    max_pause_s: float = 60,
) -> None:
    """Run `job`, retrying so that it resumes after a streaming query failure such as a broker outage.

    Retries use exponential backoff, which resets after a run lasting longer than `max_pause_s`.
    The last error is raised after `attempts` runs.
    """
    backoff_s = first_pause_s
    for attempt in count(1):
        start_time = time.monotonic()
        try:
            job()
            return
        except StreamingQueryException as error:
            if attempt == attempts:
                raise
            if time.monotonic() - start_time > max_pause_s:
                backoff_s = first_pause_s
            _log.warning(
                "run %d failed; resuming in %g s: %s", attempt, backoff_s, error
            )
            time.sleep(backoff_s)
            backoff_s = min(2 * backoff_s, max_pause_s)
