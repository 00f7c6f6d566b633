"""End-to-end streaming tests for the monitor: live runs, restarts and failure recovery."""

import math
import time
from dataclasses import dataclass, field
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit

from tests import worked_example as example
from tests.building import (
    SECOND,
    capture,
    delete_last_commit,
    frame,
    land,
    with_setting_ids,
    packet,
    collect_sorted_rows,
    table,
)
from wiretally.functions.messages import alert_message
from wiretally.operators.validation import InvalidSettings
from wiretally.sinks.statistics import StatisticsTable
from wiretally.sinks.topics import (
    FolderTopic,
    KafkaTopic,
    read_published_alerts,
    to_topic_records,
)
from wiretally.streaming import feeds
from wiretally.streaming.alerts import relay
from wiretally.streaming.heavy_hosts import get_counter_table, start_heavy_hosts
from wiretally.streaming.monitor import start_monitor
from wiretally.streaming.reloading import SettingsReloader
from wiretally.streaming.replays import MonitorWorkspace, replay_with_settings_change
from wiretally.streaming.reporters import TransitionReporter
from wiretally.streaming.rules import evaluate_streaming_rules
from wiretally.streaming.runs import (
    REPLAY,
    LateDataError,
    Pace,
    StreamRun,
    replay_until,
)
from wiretally.streaming.statistics import start_statistics

NO_WAIT_PACE = Pace(every_s=None, wait_s=0)


@pytest.fixture
def monitor(spark) -> MonitorWorkspace:
    return MonitorWorkspace(spark, "test")


@pytest.fixture
def example_settings(spark):
    return table(spark, "host_settings", example.SETTINGS)


def test_restarts_and_batch_replays_are_idempotent(monitor, example_settings, tmp_path):
    """The first restart happens mid-tick; the second happens mid-window with two breaches open."""
    source = land(tmp_path, "packets", example.PACKETS[:4])
    monitor.run(source, example_settings, pace=NO_WAIT_PACE)
    assert monitor.outputs().isEmpty()

    land(tmp_path, "packets", example.PACKETS[4:9])
    monitor.run(source, example_settings, pace=NO_WAIT_PACE)
    assert collect_sorted_rows(monitor.alerts(), *example.CHANGE_COLUMNS) == [
        a for a in example.EXPECTED_ALERTS if a[2] <= 6000
    ]

    land(tmp_path, "packets", example.PACKETS[9:])
    monitor.run(source, example_settings)
    messages = collect_sorted_rows(monitor.topic.read(monitor.spark))
    for query in ("statistics", "alerts"):
        delete_last_commit(Path(monitor.checkpoint, query))
    for _ in range(2):
        monitor.run(source, example_settings, pace=NO_WAIT_PACE)
        assert collect_sorted_rows(monitor.topic.read(monitor.spark)) == messages
        assert (
            collect_sorted_rows(monitor.alerts(), *example.CHANGE_COLUMNS)
            == example.EXPECTED_ALERTS
        )
        assert collect_sorted_rows(monitor.table.read()) == example.EXPECTED_STATISTICS


def test_task_retries_do_not_lose_or_duplicate_alerts(
    spark, example_settings, tmp_path
):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a lost task, made up for the test")

    topic = FolderTopic(str(tmp_path))
    for records, trigger in (
        (example.PACKETS[:9], NO_WAIT_PACE),
        (example.PACKETS[9:], REPLAY),
    ):
        with StreamRun(spark, f"{tmp_path}/checkpoint", trigger) as run:
            packets = feeds.packet_records(run, land(tmp_path, "packets", records))
            packets = packets.mapInArrow(fail_first_attempt, packets.schema)
            transitions = evaluate_streaming_rules(
                run, packets, example_settings, TransitionReporter()
            )
            transitions = transitions.mapInArrow(fail_first_attempt, transitions.schema)
            run.start("alerts", topic.publishing(transitions, alert_message()))
    assert (
        collect_sorted_rows(
            read_published_alerts(spark, topic), *example.CHANGE_COLUMNS
        )
        == example.EXPECTED_ALERTS
    )


def test_running_monitor_reloads_valid_settings_and_ignores_invalid_edits(
    spark, monitor, tmp_path
):
    limits_path = tmp_path / "limits.json"
    source = land(tmp_path, "packets", [])
    template = '{"limitType": 1, "value": 1e9, "period": 0}\n{"limitType": 2, "value": %s, "period": 60}'
    limits_path.write_text(template % 1000)
    reloader = SettingsReloader(spark, str(limits_path), every_s=0)
    limits_path.write_text(template % "half-typed")
    assert not reloader.refresh()

    seconds = iter((0, 1))

    def start_run(settings) -> StreamRun:
        """Start the monitor. The first run is live, and the limit is lowered after its first tick closes."""
        second = next(seconds)
        land(tmp_path, "packets", [packet(second * SECOND, "h", 80)])
        trigger = REPLAY if second else Pace(0.1, None, complete_until_ms=1000)
        run = start_monitor(
            spark,
            source,
            settings,
            None,
            monitor.topic,
            monitor.checkpoint,
            pace=trigger,
        )
        if not second:
            run.catch_up()
            limits_path.write_text(template % 50)
        return run

    reloader.follow(start_run)
    assert collect_sorted_rows(
        monitor.alerts(), "tick_ms", "fact_value", "limit_value"
    ) == [(2000, 160, 50.0)]


def test_live_monitor_publishes_to_topic_and_console(
    spark, monitor, example_settings, tmp_path, capsys
):
    source = land(tmp_path, "packets", example.PACKETS[:6])
    outputs = monitor.table, monitor.topic, monitor.checkpoint
    options = {
        "pace": Pace(0.1, 0),
        "include_recoveries": True,
        "transcript": f"{tmp_path}/console",
    }
    run = start_monitor(spark, source, example_settings, *outputs, **options)
    try:
        run.catch_up()
        assert collect_sorted_rows(monitor.alerts(), "tick_ms") == [(1000,)] * 4
        land(tmp_path, "packets", example.PACKETS[6:])
        run.clock.advance_to(70_000)
        run.catch_up()
        assert run.dropped_as_late == 0
        land(tmp_path, "packets", [packet(0, example.A, 9999)])
        run.catch_up()
        assert run.dropped_as_late == 2
    finally:
        run.stop()

    assert (
        collect_sorted_rows(monitor.alerts(), *example.CHANGE_COLUMNS)
        == example.EXPECTED_CHANGES
    )
    assert collect_sorted_rows(monitor.table.read()) == example.EXPECTED_STATISTICS
    dropped = spark.read.parquet(f"{run.side_folder}/missed_packets")
    assert collect_sorted_rows(dropped, "output", "wire_len") == [
        ("alerts", 9999),
        ("statistics", 9999),
    ]
    console_output = capsys.readouterr().out
    assert "10.0.0.2|2         |300.0      |5" in console_output
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/console")
    ) == collect_sorted_rows(monitor.topic.read(spark))


def test_invalid_settings_fail_before_any_output_is_written(spark, monitor, tmp_path):
    with pytest.raises(InvalidSettings):
        monitor.run(str(tmp_path), table(spark, "host_settings", example.SETTINGS[1:]))
    assert not Path(monitor.path).exists()


def test_settings_change_preserves_traffic_and_breach_state(spark):
    """One host exceeds the new limit only when its earlier traffic is included; the other is already in breach."""
    lengths_by_host = {"newly over": (40, 20), "already over": (200, 200)}
    records = [
        packet(n * SECOND, host, lengths[n])
        for host, lengths in lengths_by_host.items()
        for n in (0, 1)
    ]
    old_settings, new_settings = (
        table(
            spark,
            "host_settings",
            with_setting_ids((None, 1, 1e9, 0), (None, 2, limit, 60)),
        )
        for limit in (100.0, 50.0)
    )
    published = replay_with_settings_change(
        table(spark, "packets", records), old_settings, new_settings, cut_ms=1000
    )
    assert collect_sorted_rows(
        published, "host_ip", "tick_ms", "fact_value", "limit_value"
    ) == [
        ("already over", 1000, 200, 100.0),
        ("newly over", 2000, 60, 50.0),
    ]


def test_extreme_rule_values_round_trip_through_stream_and_messages(
    spark, monitor, tmp_path
):
    rules = {
        "a": (-math.inf, 2**63 - 1),
        "b": (math.inf, 0),
        "c": (math.nan, 0),
        "d": (5e-324, -(2**63)),
    }
    rows = with_setting_ids(
        (None, 1, 1e9, 0),
        (None, 2, 1e9, 0),
        *((host, 2, *rule) for host, rule in rules.items()),
    )
    source = land(tmp_path, "packets", [packet(0, host, 2**20 + 1) for host in rules])
    monitor.run(source, table(spark, "host_settings", rows))
    published = collect_sorted_rows(
        monitor.alerts(), "host_ip", "limit_value", "period_s"
    )
    assert published == [("a", *rules["a"]), ("d", *rules["d"])]


def test_monitor_streams_capture_files_from_directory(
    monitor, example_settings, tmp_path
):
    records = [
        (ts, length, frame(host))
        for ts, host, version, length, *_ in example.PACKETS
        if version == 4
    ]
    (tmp_path / "1.pcap").write_bytes(capture(records[:5]))
    (tmp_path / "2.pcap").write_bytes(capture(records[5:], ">", nanoseconds=True))
    (tmp_path / "notes.txt").write_text(
        "This is no capture, and is made up for the test."
    )
    monitor.run(str(tmp_path), example_settings, feed=feeds.capture_folder)
    assert (
        collect_sorted_rows(monitor.alerts(), *example.CHANGE_COLUMNS)
        == example.EXPECTED_ALERTS
    )
    assert collect_sorted_rows(monitor.table.read()) == example.EXPECTED_STATISTICS


def test_future_timestamp_does_not_make_other_packets_late(spark, tmp_path):
    statistics = StatisticsTable(spark, f"{tmp_path}/statistics")
    year_3000 = 32_503_680_000
    for seconds, trigger in (
        ([0, year_3000], NO_WAIT_PACE),
        ([1, 10], NO_WAIT_PACE),
        ([], REPLAY),
    ):
        source = land(
            tmp_path, "packets", [packet(second * SECOND, "h", 1) for second in seconds]
        )
        with StreamRun(spark, f"{tmp_path}/checkpoint", trigger) as run:
            start_statistics(run, feeds.packet_records(run, source), statistics)
    totals = collect_sorted_rows(statistics.read(), "time_stamp", "traffic_consumed")
    assert totals == [("10000", 2), ("20000", 1), (f"{year_3000 + 10}000", 1)]


def test_backlog_is_read_in_batches_and_finalized_checkpoint_raises_on_late_data(
    spark, tmp_path
):
    statistics = StatisticsTable(spark, f"{tmp_path}/statistics")

    def run_statistics(trigger: Pace) -> list:
        with StreamRun(spark, f"{tmp_path}/checkpoint", trigger) as run:
            start_statistics(
                run,
                feeds.packet_records(run, f"{tmp_path}/packets.parquet"),
                statistics,
            )
        return run.queries["statistics"].recentProgress

    for start in (10, 5, 0):
        land(tmp_path, "packets", example.PACKETS[start : start + 5])
    assert len(run_statistics(Pace(every_s=None, wait_s=None, files_per_batch=1))) == 3
    run_statistics(REPLAY)
    assert collect_sorted_rows(statistics.read()) == example.EXPECTED_STATISTICS

    land(tmp_path, "packets", example.PACKETS)
    with pytest.raises(LateDataError):
        run_statistics(REPLAY)


def test_sink_rejects_writes_from_different_checkpoint(spark, tmp_path):
    source = land(tmp_path, "packets", example.PACKETS)
    statistics = StatisticsTable(spark, f"{tmp_path}/table")
    counters = get_counter_table(spark, f"{tmp_path}/counters")

    def run_with_checkpoint(checkpoint: str, start_query, *args) -> None:
        with StreamRun(spark, f"{tmp_path}/{checkpoint}", REPLAY) as run:
            start_query(run, feeds.packet_records(run, source), *args)

    for job in ((start_statistics, statistics, 11), (start_heavy_hosts, counters)):
        run_with_checkpoint("first", *job)
        with pytest.raises(
            (ValueError, StreamingQueryException),
            match="filled from another checkpoint",
        ):
            run_with_checkpoint("second", *job)
    assert {row.time_stamp for row in statistics.read().collect()} == {"11000", "66000"}


def test_heartbeats_close_last_window_of_idle_source(spark, tmp_path):
    source = land(tmp_path, "packets", [packet(int(time.time() * SECOND), "h", 60)])
    statistics = StatisticsTable(spark, f"{tmp_path}/statistics")
    run = StreamRun(
        spark, f"{tmp_path}/checkpoint", Pace(every_s=0.2, wait_s=1, heartbeat_s=0.5)
    )
    start_statistics(run, feeds.packet_records(run, source), statistics, width_s=1)
    deadline = time.monotonic() + 60
    run.wait(
        until=lambda: time.monotonic() > deadline or not statistics.read().isEmpty()
    )
    assert collect_sorted_rows(statistics.read(), "host_ip", "traffic_consumed") == [
        ("h", 60)
    ]


@dataclass
class FlakyBroker:
    """Fake broker that fails `outages` times, each time after accepting the first record of a batch."""

    outages: int
    received: list[str] = field(default_factory=list)

    def publishing(self, df, message):
        def send(batch_df, _):
            for record in batch_df.orderBy("value").collect():
                self.received.append(record.value)
                if self.outages:
                    self.outages -= 1
                    raise ConnectionError("the broker is down")

        return to_topic_records(df, message).writeStream.foreachBatch(send)


def test_relay_delivers_at_least_once_across_outages_and_restarts(spark, tmp_path):
    outbox = FolderTopic(str(tmp_path))
    broker = FlakyBroker(outages=3)
    to_topic_records(spark.range(3), col("id").cast("string")).write.parquet(
        outbox.path
    )

    def run_relay() -> None:
        relay(
            spark,
            outbox,
            broker,
            f"{tmp_path}/relay",
            replay_until(None),
            attempts=2,
            first_pause_s=0,
        )

    with pytest.raises(StreamingQueryException, match="the broker is down"):
        run_relay()
    for _ in range(2):
        run_relay()
        assert broker.received == ["0", "0", "0", "0", "1", "2"]


def test_kafka_producer_uses_keyless_text_records_and_requires_acks(spark):
    record = to_topic_records(spark.range(1), lit("text")).first()
    assert record.asDict() == {"topic": "alerts", "value": "text"}
    assert KafkaTopic(client={"client.id": "monitor"}).producer_options() == {
        "kafka.bootstrap.servers": "localhost:9092",
        "kafka.client.id": "monitor",
        "kafka.acks": "all",
        "kafka.enable.idempotence": "true",
    }
