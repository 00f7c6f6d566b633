"""Streaming metering jobs that replay recorded input to completion."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_millis

from wiretally.functions.clock import SECOND_MS
from wiretally.models.anomalies import detect_anomalous_windows, volume_baselines
from wiretally.sinks.statistics import StatisticsTable
from wiretally.sinks.tables import FolderTable
from wiretally.sinks.topics import FolderTopic
from wiretally.sources.history import read_clean_history
from wiretally.sources.tables import SCHEMAS, read_table, get_table_path
from wiretally.storage.workspace import create_workspace, materialize_to_parquet
from wiretally.streaming import heavy_hosts, metering, quotas, statistics
from wiretally.streaming.event_time import EventClock
from wiretally.streaming.feeds import packet_records
from wiretally.streaming.ingest import AlertArchive, start_alert_ingest
from wiretally.streaming.runs import REPLAY, StreamRun, replay_until


def _create_replay_run(spark: SparkSession, workspace: str) -> StreamRun:
    return StreamRun(spark, f"{workspace}/checkpoint", REPLAY)


def _packets(run: StreamRun, data_dir: str) -> DataFrame:
    return packet_records(run, get_table_path(data_dir, "packets"))


def _table(
    run: StreamRun, data_dir: str, name: str, ts_col: str | None = None
) -> DataFrame:
    return run.read(get_table_path(data_dir, name), SCHEMAS[name], times=ts_col)


def _run_stream_to_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    transform: Callable[[DataFrame, EventClock], DataFrame],
) -> DataFrame:
    """Apply `transform` to the packet stream, append the output to a table, and return its rows."""
    workspace = create_workspace(spark, name)
    with _create_replay_run(spark, workspace) as run:
        table = FolderTable(
            transform(_packets(run, data_dir), run.clock), f"{workspace}/{name}"
        )
        run.start(name, table.appending())
    return table.read()


def stream_traffic_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the packet stream into the statistics table in 10-second windows."""
    workspace = create_workspace(spark, "statistics")
    table = StatisticsTable(spark, f"{workspace}/statistics")
    with _create_replay_run(spark, workspace) as run:
        statistics.start_statistics(run, _packets(run, data_dir), table)
    return table.read()


def stream_packet_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered packets and aggregate the stream into the statistics table."""
    workspace = create_workspace(spark, "statistics_without_copies")
    table = StatisticsTable(spark, f"{workspace}/statistics")
    with _create_replay_run(spark, workspace) as run:
        statistics.start_statistics(
            run, _packets(run, data_dir), table, drop_copies=True
        )
    return table.read()


def stream_late_packet_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate packets that arrived within a minute and route late packets to a side table."""
    workspace = create_workspace(spark, "punctual_statistics")
    table = StatisticsTable(spark, f"{workspace}/statistics")
    with _create_replay_run(spark, workspace) as run:
        packets = _packets(run, data_dir)
        late_table = statistics.start_on_time_statistics(
            run, packets, table, f"{workspace}/late_packets"
        )
    return statistics.with_late_traffic(table.read(), late_table.read())


def stream_sliding_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each host's transfer rate over a one-minute window that slides every 10 seconds."""
    return _run_stream_to_table(
        spark, data_dir, "sliding_rates", metering.sliding_rates
    )


def stream_host_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each host's traffic with a one-minute inactivity gap."""
    return _run_stream_to_table(spark, data_dir, "sessions", metering.sessions)


def stream_device_silence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report capture devices that have been inactive for 15 minutes, leaving hosts unmonitored.

    Event time stops at the last record, so a device that was active shortly before it is not reported.
    """
    (last_ms,) = (
        read_table(spark, data_dir, "packets").agg(unix_millis(F.max("ts"))).first()
    )
    pace = replay_until(
        (last_ms or 0)
        + metering.session_delay_s(metering.DEVICE_SESSION_GAP_S) * SECOND_MS
    )
    workspace = create_workspace(spark, "silent_devices")
    with StreamRun(spark, f"{workspace}/checkpoint", pace) as run:
        inactive_devices = metering.silent_devices(
            _table(run, data_dir, "packets", "ts"), run.clock
        )
        table = FolderTable(inactive_devices, f"{workspace}/silent_devices")
        run.start("silent_devices", table.appending())
    return table.read()


def stream_traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize per-host volume baselines, then flag streaming windows that far exceed them."""
    baselines = volume_baselines(read_clean_history(spark, data_dir))
    baselines = materialize_to_parquet(
        baselines, create_workspace(spark, "volume_baselines")
    )

    def detect_anomalies(packets: DataFrame, clock: EventClock) -> DataFrame:
        return detect_anomalous_windows(
            metering.closed_windows(packets, clock, 10), baselines
        )

    return _run_stream_to_table(spark, data_dir, "anomalies", detect_anomalies)


def stream_daily_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warn once per level when a host exceeds 50%, 80% and 100% of a 500,000-byte daily quota."""
    workspace = create_workspace(spark, "daily_quota")
    topic = FolderTopic(f"{workspace}/topics", "quota_warnings")
    with _create_replay_run(spark, workspace) as run:
        quotas.start_quota_warnings(
            run, _packets(run, data_dir), topic, quota_bytes=500_000
        )
    return quotas.read_published_warnings(spark, topic)


def stream_heavy_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the heavy-hitter hosts in each device's traffic, using 500 counters per device."""
    workspace = create_workspace(spark, "heavy_hosts")
    counters = heavy_hosts.get_counter_table(spark, f"{workspace}/counters")
    with _create_replay_run(spark, workspace) as run:
        heavy_hosts.start_heavy_hosts(run, _packets(run, data_dir), counters)
    return heavy_hosts.heavy_hosts(counters.read())


def stream_alert_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the alerts topic into a typed table, deduplicated to one row per alert."""
    workspace = create_workspace(spark, "alert_archive")
    archive = AlertArchive(spark, workspace)
    with _create_replay_run(spark, workspace) as run:
        start_alert_ingest(run, _table(run, data_dir, "alert_messages"), archive)
    return archive.alerts.read()
