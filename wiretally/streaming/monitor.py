"""End-to-end monitoring pipeline that reads a packet feed and writes statistics and alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wiretally.operators.splits import split_at
from wiretally.operators.validation import validate_settings
from wiretally.sinks.console import create_console_writer, show_settings
from wiretally.sinks.statistics import StatisticsTable
from wiretally.sinks.topics import FolderTopic, Topic
from wiretally.sources.settings_files import load_settings
from wiretally.streaming.alerts import start_alerts
from wiretally.streaming.feeds import Feed, packet_arrivals, packet_records
from wiretally.streaming.handover import BootstrapState
from wiretally.streaming.missed import DroppedPacketRecorder, BatchReplayRun
from wiretally.streaming.rules import RETENTION_S
from wiretally.streaming.runs import BY_ARRIVAL, LIVE, Pace, StreamRun
from wiretally.streaming.statistics import is_late_arrival, start_statistics


def get_default_trigger_policy(feed: Feed) -> Pace:
    """Return the default trigger policy for `feed`."""
    return BY_ARRIVAL if feed is packet_arrivals else LIVE


def get_outbox(checkpoint: str) -> FolderTopic:
    """Return the outbox that buffers a monitor's alerts for delivery to a broker."""
    return FolderTopic(checkpoint, "outbox")


def _route_late_packets(
    run: StreamRun | BatchReplayRun, packets: DataFrame, max_delay_s: int | None
) -> DataFrame:
    """Quarantine packet records that took more than `max_delay_s` to arrive, and return the rest."""
    if max_delay_s is None or "arrived_at" not in packets.columns:
        return packets
    run.set_aside("late_packets", packets.where(is_late_arrival(max_delay_s)))
    return packets.where(~is_late_arrival(max_delay_s).eqNullSafe(True))


def _register_dropped_packet_recorder(
    run: StreamRun,
    feed: Feed,
    source: str,
    width_s: int,
    handover: BootstrapState | None,
) -> None:
    def read_packets(replay_run: BatchReplayRun) -> DataFrame:
        return _route_late_packets(
            replay_run, feed(replay_run, source), run.pace.wait_s
        )

    def read_alert_input(replay_run: BatchReplayRun) -> DataFrame:
        return (
            read_packets(replay_run)
            if handover is None
            else split_at(read_packets(replay_run), handover.cut_ms)[1]
        )

    if "statistics" in run.queries:
        run.watchers["statistics"] = DroppedPacketRecorder(
            run, "statistics", read_packets, width_s
        )
    run.watchers["alerts"] = DroppedPacketRecorder(
        run, "alerts", read_alert_input, width_s=1
    )


def start_monitor(
    spark: SparkSession,
    source: str,
    settings: str | DataFrame,
    table: StatisticsTable | None,
    topic: Topic,
    checkpoint: str,
    *,
    feed: Feed = packet_records,
    pace: Pace | None = None,
    width_s: int = 10,
    include_recoveries: bool = False,
    handover: BootstrapState | None = None,
    retention_s: int = RETENTION_S,
    side_folder: str | None = None,
    console: bool = True,
    transcript: str | None = None,
) -> StreamRun:
    """Start the monitor on files arriving in `source`, or resume it from `checkpoint`.

    `settings` is a DataFrame or a location for `load_settings`. Settings are reloaded on every start;
    if their defaults are invalid, `InvalidSettings` is raised before anything is written.
    If `table` is None, only the rules are evaluated. If `handover` is given, rule evaluation starts
    from that bootstrap state at its cutoff. Call `wait` or `stop` on the returned run.

    Alerts for a broker go through an outbox, so table and console output continue during a broker outage.
    Malformed lines and packet records delayed by more than the watermark delay are quarantined unchanged
    in `bad_lines` and `late_packets` under `side_folder`. Any other packet that the statistics or alerts query
    reads after its window has closed (e.g. from a late file) is written to `missed_packets` in the same folder.
    """
    if isinstance(settings, str):
        settings = load_settings(spark, settings)
    validate_settings(settings)
    if console:
        show_settings(settings)

    run = StreamRun(
        spark, checkpoint, pace or get_default_trigger_policy(feed), side_folder
    )
    folder_topic = topic if isinstance(topic, FolderTopic) else get_outbox(checkpoint)
    try:
        packets = _route_late_packets(run, feed(run, source), run.pace.wait_s)
        if table is not None:
            start_statistics(run, packets, table, width_s)
        start_alerts(
            run,
            packets,
            settings,
            folder_topic,
            include_recoveries,
            handover,
            retention_s,
        )
        if run.pace.wait_s is not None:
            _register_dropped_packet_recorder(run, feed, source, width_s, handover)
        if console:
            run.start_downstream(
                "console",
                create_console_writer(folder_topic.subscribe(spark), transcript),
            )
        if folder_topic is not topic:
            run.start_delivery(
                "delivery",
                lambda: topic.publishing(folder_topic.subscribe(spark), col("value")),
            )
    except BaseException:
        run.stop()
        raise
    return run
