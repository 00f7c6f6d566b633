"""The monitor and its rule watchers, run as streams over recorded traffic from start to end."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, substring_index

from wiretally.operators.rules import RULE_KEY
from wiretally.operators.splits import midpoint_ms
from wiretally.operators.states import ALERT_COLUMNS
from wiretally.sinks.tables import FolderTable
from wiretally.sinks.topics import FolderTopic, KafkaTopic
from wiretally.sources.packets import read_clean_packets
from wiretally.sources.tables import read_table, get_table_path
from wiretally.storage.workspace import create_workspace
from wiretally.streaming import alerts, feeds
from wiretally.streaming.handover import save_bootstrap_state
from wiretally.streaming.monitor import start_monitor
from wiretally.streaming.outages import replay_through_outages
from wiretally.streaming.replays import MonitorWorkspace, replay_with_restart
from wiretally.streaming.reporters import IdleRecoveryReporter
from wiretally.streaming.rules import evaluate_streaming_rules
from wiretally.streaming.runs import REPLAY, StreamRun

BROKERS_CONF = "spark.wiretally.brokers"


def _get_input_paths(data_dir: str, source: str = "packets") -> tuple[str, str]:
    return get_table_path(data_dir, source), get_table_path(data_dir, "host_settings")


def _load_stream_and_settings(
    run: StreamRun, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    packets = feeds.packet_records(run, get_table_path(data_dir, "packets"))
    return packets, read_table(run.spark, data_dir, "host_settings")


def traffic_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full monitor: validate the settings, then write statistics and publish alerts."""
    monitor = MonitorWorkspace(spark, "monitor")
    monitor.run(*_get_input_paths(data_dir), console=True)
    return monitor.outputs()


def arrival_time_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full monitor, assigning packets to one-second windows by arrival time."""
    monitor = MonitorWorkspace(spark, "arrival_monitor")
    monitor.run(*_get_input_paths(data_dir), feed=feeds.packet_arrivals)
    return monitor.outputs()


def traffic_monitor_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full monitor, stopping at the arrival-time midpoint and resuming from its checkpoint."""
    records, settings = (
        read_table(spark, data_dir, name) for name in ("packets", "host_settings")
    )
    return replay_with_restart(
        records, settings, midpoint_ms(records, "arrived_at")
    ).outputs()


def monitor_through_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a single live monitor through an idle feed and a topic outage.

    Return each host's stored bytes and its counts of echoed, buffered and published alerts.
    """
    return replay_through_outages(
        *(read_table(spark, data_dir, name) for name in ("packets", "host_settings"))
    )


def stream_limit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate both rules for each host on a packet stream, and publish an alert for each new breach."""
    monitor = MonitorWorkspace(spark, "limit_alerts", statistics=False)
    monitor.run(*_get_input_paths(data_dir))
    return monitor.alerts().select(*ALERT_COLUMNS, "alert_id", "body")


def stream_frame_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the rules on a stream of raw Ethernet frames."""
    monitor = MonitorWorkspace(spark, "frame_alerts", statistics=False)
    monitor.run(*_get_input_paths(data_dir, "frames"), feed=feeds.frames)
    return monitor.alerts().select(ALERT_COLUMNS)


def stream_capture_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse a stream of rotated pcap files, evaluate the rules and publish alerts."""
    monitor = MonitorWorkspace(spark, "capture_alerts", statistics=False)
    monitor.run(*_get_input_paths(data_dir, "capture_files"), feed=feeds.capture_rows)
    return monitor.alerts().select(ALERT_COLUMNS)


def alert_broker_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish alerts to an outbox, relay them continuously to the broker, and count their `deliveries`.

    Kafka brokers are read from the `spark.wiretally.brokers` session config. If it is unset, a second
    file-backed topic is used instead.
    """
    monitor = MonitorWorkspace(spark, "broker_delivery", statistics=False)
    brokers = spark.conf.get(BROKERS_CONF, None)
    topic = KafkaTopic(brokers) if brokers else FolderTopic(f"{monitor.path}/broker")
    trigger_config = replace(REPLAY, every_s=0.2)
    run = start_monitor(
        spark,
        *_get_input_paths(data_dir),
        None,
        monitor.topic,
        monitor.checkpoint,
        pace=trigger_config,
        console=False,
    )
    try:
        run.start_delivery(
            "delivery",
            lambda: topic.publishing(monitor.topic.subscribe(spark), col("value")),
        )
        run.catch_up()
    finally:
        run.stop()

    delivery_counts = (
        topic.read(spark)
        .groupBy(substring_index("value", " ", 1).alias("alert_id"))
        .count()
    )
    return (
        monitor.alerts()
        .join(delivery_counts, "alert_id", "left")
        .select(
            *ALERT_COLUMNS, "alert_id", coalesce("count", lit(0)).alias("deliveries")
        )
    )


def monitor_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap the rule state from the first half of the packets, then stream the second half."""
    monitor = MonitorWorkspace(spark, "warm_start", statistics=False)
    batch_packets = read_clean_packets(spark, data_dir)
    with StreamRun(spark, monitor.checkpoint, REPLAY) as run:
        packets, settings = _load_stream_and_settings(run, data_dir)
        bootstrap = save_bootstrap_state(
            batch_packets,
            settings,
            midpoint_ms(batch_packets),
            f"{monitor.path}/handover",
        )
        alerts.start_alerts(run, packets, settings, monitor.topic, handover=bootstrap)
    return monitor.alerts().select(ALERT_COLUMNS)


def stream_breach_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of each rule's current breach state and the time it entered that state."""
    work_dir = create_workspace(spark, "breach_board")
    state_table = alerts.breach_board(spark, f"{work_dir}/board")
    with StreamRun(spark, f"{work_dir}/checkpoint", REPLAY) as run:
        alerts.start_breach_board(
            run, *_load_stream_and_settings(run, data_dir), state_table
        )
    return state_table.read()


def stream_idle_recoveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alert and recovery events, closing a breach with an `idle` event when its host times out."""
    work_dir = create_workspace(spark, "idle_recoveries")
    with StreamRun(spark, f"{work_dir}/checkpoint", REPLAY) as run:
        events = evaluate_streaming_rules(
            run, *_load_stream_and_settings(run, data_dir), IdleRecoveryReporter()
        )
        table = FolderTable(events, f"{work_dir}/events")
        run.start("events", table.appending())
    return table.read()


def stream_alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throttle alerts to at most one per rule every 15 minutes, and count the suppressed alerts."""
    monitor = MonitorWorkspace(spark, "alert_cooldown", statistics=False)
    with StreamRun(spark, monitor.checkpoint, REPLAY) as run:
        alert_log = alerts.start_throttled_alerts(
            run,
            *_load_stream_and_settings(run, data_dir),
            monitor.topic,
            f"{monitor.path}/sent",
        )
    return alert_log.read().select(*RULE_KEY, "tick_ms", "fact_value", "held_back")
