"""Fault injection for the live monitor: replay a recorded feed that goes idle during a topic outage."""

import logging
import time
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, raise_error

from wiretally.functions.clock import SECOND_MS, window_end_ms
from wiretally.functions.messages import message_fields
from wiretally.operators.splits import midpoint_ms, split_at
from wiretally.operators.validation import validate_settings
from wiretally.sinks.tables import FolderWriter
from wiretally.sinks.topics import FolderTopic
from wiretally.sources.packets import clean_packets
from wiretally.storage.files import Files
from wiretally.storage.workspace import materialize_to_parquet
from wiretally.streaming.feeds import packet_arrivals
from wiretally.streaming.monitor import get_outbox, start_monitor
from wiretally.streaming.replays import MonitorWorkspace
from wiretally.streaming.runs import BY_ARRIVAL, StreamRun

_log = logging.getLogger(__name__)

_WIDTH_S = 10


@dataclass
class FaultInjectingTopic:
    """A topic wrapper that fails on every record while `is_down` is true."""

    topic: FolderTopic
    is_down: bool = True

    def publishing(self, df: DataFrame, message: Column) -> FolderWriter:
        error_expr = raise_error("the topic is down").cast("string")
        return self.topic.publishing(df, error_expr if self.is_down else message)


class _FeedReplayer:
    """Replays a recorded feed in parts and provides the monitor with a simulated wall clock."""

    def __init__(self, workspace: MonitorWorkspace):
        self._monitor = workspace
        self._now_ms = self._parts = 0
        self.source = f"{workspace.landing}/*"
        self.pace = replace(
            BY_ARRIVAL, wall_clock=lambda: self._now_ms / SECOND_MS + BY_ARRIVAL.wait_s
        )

    def land(self, records: DataFrame, until_ms: int) -> None:
        """Atomically publish `records` to the landing directory and advance the clock to `until_ms`."""
        self._parts += 1
        staging_path = f"{self._monitor.path}/part_{self._parts}"
        records.write.parquet(staging_path)
        fs = Files(records.sparkSession, staging_path)
        fs.make_folder(self._monitor.landing)
        fs.publish(staging_path, f"{self._monitor.landing}/{self._parts}")
        self._now_ms = until_ms

    def stay_quiet(self, run: StreamRun) -> None:
        """Keep the feed idle until the monitor's heartbeat reaches the simulated time."""
        run.watch(until=lambda: run.clock.marked_ms >= self._now_ms)


def _count_alerts_per_host(messages: DataFrame, count_col: str) -> DataFrame:
    return messages.select(*message_fields(col("value"))).select(
        "host_ip", lit(1).alias(count_col)
    )


def replay_through_outages(records: DataFrame, settings: DataFrame) -> DataFrame:
    """Run one monitor on a feed that pauses halfway, with the topic down until the feed resumes.

    Returns each host's `stored_bytes` and its alert counts: `echoed` to the console, `published` to the topic,
    and `held` in the outbox at the end of the pause. Logs the alert latency after the feed resumes.
    """
    validate_settings(settings)
    spark = records.sparkSession
    arrivals = clean_packets(records, "arrived_at")
    pause_ms = midpoint_ms(arrivals) // (_WIDTH_S * SECOND_MS) * (_WIDTH_S * SECOND_MS)
    (end_ms,) = arrivals.agg(
        coalesce(F.max(window_end_ms("ts", _WIDTH_S)), lit(pause_ms))
    ).first()
    before_pause_df, after_pause_df = split_at(records, pause_ms, "arrived_at")

    workspace = MonitorWorkspace(spark, "outages")
    replayer = _FeedReplayer(workspace)
    topic = FaultInjectingTopic(workspace.topic)
    transcript = f"{workspace.path}/console"
    Files(spark, transcript).make_folder(transcript)
    replayer.land(before_pause_df, pause_ms)
    outputs = workspace.table, topic, workspace.checkpoint
    run = start_monitor(
        spark,
        replayer.source,
        settings,
        *outputs,
        feed=packet_arrivals,
        pace=replayer.pace,
        transcript=transcript,
    )
    try:
        replayer.stay_quiet(run)
        run.catch_up(deliveries=False)
        undelivered_df = (
            get_outbox(workspace.checkpoint)
            .read(spark)
            .exceptAll(workspace.topic.read(spark))
        )
        backlog_df = materialize_to_parquet(undelivered_df, f"{workspace.path}/held")
        replayer.land(after_pause_df, end_ms)
        topic.is_down, resumed_at = False, time.monotonic()
        run.catch_up()
        delay_s = time.monotonic() - resumed_at
        _log.info(
            "alerts were out %.1f s after the feed resumed; a batch is due every %g s",
            delay_s,
            run.pace.every_s,
        )
        replayer.stay_quiet(run)
        run.catch_up()
    finally:
        run.stop()

    console_df = spark.read.schema("value string").parquet(transcript)
    metrics_df = workspace.table.read().select(
        "host_ip", col("traffic_consumed").alias("stored_bytes")
    )
    for name, messages in {
        "echoed": console_df,
        "published": workspace.topic.read(spark),
        "held": backlog_df,
    }.items():
        metrics_df = metrics_df.unionByName(
            _count_alerts_per_host(messages, name), allowMissingColumns=True
        )
    return (
        metrics_df.groupBy("host_ip")
        .agg(*(F.sum(name).alias(name) for name in metrics_df.columns[1:]))
        .fillna(0)
    )
