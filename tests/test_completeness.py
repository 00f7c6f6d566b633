"""Tests that streams process all input with bounded work per batch. Expected values are computed by hand."""

import os
import time
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, unix_micros

from tests.building import (
    SECOND,
    make_alert_message,
    land,
    with_setting_ids,
    packet,
    collect_sorted_rows,
    table,
    write_tables,
)
from wiretally.plans.feeds import capture_gaps
from wiretally.plans.history import published_limit_drift
from wiretally.plans.streams import stream_device_silence
from wiretally.sinks.console import printed
from wiretally.sinks.statistics import StatisticsTable
from wiretally.sources.lines import format_log_lines
from wiretally.storage.change_log import ChangeLog
from wiretally.streaming import feeds
from wiretally.streaming.monitor import start_monitor
from wiretally.streaming.outages import FaultInjectingTopic
from wiretally.streaming.replays import MonitorWorkspace, replay_with_settings_change
from wiretally.streaming.runs import REPLAY, Pace, StreamRun
from wiretally.streaming.statistics import start_line_statistics, start_statistics

MINUTE = 60 * SECOND


def make_byte_limit_settings(spark, limit_value: float, period_s: int):
    return table(
        spark,
        "host_settings",
        with_setting_ids((None, 1, 1e9, 0), (None, 2, limit_value, period_s)),
    )


def test_prints_every_message_in_batch(capsys):
    messages = [f"alert {i}" for i in range(150)]
    list(printed(iter([pa.record_batch({"value": messages})])))
    assert capsys.readouterr().out.splitlines() == messages


def test_idle_feed_is_flushed_to_table_and_console_during_topic_outage(spark, tmp_path):
    workspace = MonitorWorkspace(spark, "test")
    settings_df = make_byte_limit_settings(spark, 10.0, 5)
    source = land(
        tmp_path,
        "packets",
        [packet(int(time.time() * SECOND), f"h{n}", 60) for n in range(150)],
    )
    topic = FaultInjectingTopic(workspace.topic)
    console_dir = tmp_path / "console"
    deadline = time.monotonic() + 90

    def is_done() -> bool:
        console_row_count = sum(
            pq.read_metadata(path).num_rows for path in console_dir.glob("*.parquet")
        )
        return console_row_count == 150 and workspace.table.read().count() == 150

    options = {
        "feed": feeds.packet_arrivals,
        "width_s": 1,
        "transcript": str(console_dir),
    }
    run = start_monitor(
        spark,
        source,
        settings_df,
        workspace.table,
        topic,
        workspace.checkpoint,
        **options,
    )
    try:
        run.watch(until=lambda: is_done() or time.monotonic() > deadline)
        assert is_done() and workspace.alerts().isEmpty()
        topic.is_down = False
        run.catch_up()
    finally:
        run.stop()
    assert collect_sorted_rows(workspace.topic.read(spark)) == collect_sorted_rows(
        spark.read.parquet(str(console_dir))
    )


def test_live_run_reads_eight_day_old_file(spark, tmp_path):
    statistics_table = StatisticsTable(spark, f"{tmp_path}/statistics")
    old_mtime = time.time() - 8 * 86_400
    (old_file,) = Path(
        land(
            tmp_path / "elsewhere",
            "packets",
            [packet(1, "h", 2), packet(MINUTE, "h", 4)],
        )
    ).iterdir()
    os.utime(old_file, (old_mtime, old_mtime))
    source = land(tmp_path, "packets", [packet(0, "h", 1)])
    run = StreamRun(spark, f"{tmp_path}/checkpoint", Pace(every_s=0.1, wait_s=5))
    try:
        start_statistics(run, feeds.packet_records(run, source), statistics_table)
        run.catch_up()
        old_file.rename(Path(source, old_file.name))
        run.catch_up()
    finally:
        run.stop()
    assert collect_sorted_rows(statistics_table.read()) == [("10000", "h", 3, 1.5)]


def test_incremental_replay_evicts_window_state_without_dropping_late_packets(
    spark, tmp_path
):
    """For each of 50 hosts, file `i` has one packet in window `i` and a late one from two windows earlier."""
    for i in range(20):
        size_by_ts = {10 * i * SECOND: 100, 10 * max(i - 2, 0) * SECOND + 1: 1}
        source = land(
            tmp_path,
            "packets",
            [
                packet(ts, f"h{n}", size)
                for ts, size in size_by_ts.items()
                for n in range(50)
            ],
        )
        time.sleep(0.02)
    statistics_table = StatisticsTable(spark, f"{tmp_path}/statistics")
    for _ in range(2):
        with StreamRun(
            spark, f"{tmp_path}/checkpoint", replace(REPLAY, files_per_batch=1)
        ) as run:
            start_statistics(run, feeds.packet_records(run, source), statistics_table)
        traffic_counts = collect_sorted_rows(
            statistics_table.read().groupBy("traffic_consumed").count()
        )
        assert traffic_counts == [(100, 2 * 50), (101, 17 * 50), (103, 50)]
        data_batches = [
            batch
            for batch in run.queries["statistics"].recentProgress
            if batch.numInputRows >= 100
        ]
        if data_batches:
            assert len(data_batches) == 20
            assert (
                sum(batch.stateOperators[0].numRowsRemoved for batch in data_batches)
                >= 12 * 50
            )


def test_device_inactivity_is_reported_only_after_timeout(spark, tmp_path):
    minutes_by_device = {
        "ipv6 only": range(0, 61, 10),
        "active at the end": range(0, 51, 10),
        "died": [30, 44],
        "came back": [0, 5, 40, 50],
    }
    records = [
        packet(
            minute * MINUTE,
            "h",
            60,
            6 if device == "ipv6 only" and minute else 4,
            device,
        )
        for device, active_minutes in minutes_by_device.items()
        for minute in active_minutes
    ]
    data_dir = write_tables(tmp_path, packets=records)
    inactivity_events = collect_sorted_rows(
        stream_device_silence(spark, data_dir), "device", unix_micros("silent_since")
    )
    assert inactivity_events == [("came back", 5 * MINUTE), ("died", 44 * MINUTE)]
    assert (
        collect_sorted_rows(
            capture_gaps(spark, data_dir), "device", unix_micros("gap_start")
        )
        == inactivity_events[:1]
    )


def test_log_line_with_embedded_newline_is_quarantined_unchanged(spark, tmp_path):
    malformed_lines = ["", " ", "h,1\nh,2", "h,1\r"]
    lines_df = table(
        spark,
        "packet_lines",
        [(-1, line) for line in ["größe %0A,7", *malformed_lines]],
    )
    format_log_lines(lines_df).write.text(f"{tmp_path}/log")
    statistics_table = StatisticsTable(spark, f"{tmp_path}/statistics")
    with StreamRun(
        spark, f"{tmp_path}/checkpoint", replace(REPLAY, files_per_batch=2)
    ) as run:
        quarantine = start_line_statistics(
            run,
            feeds.read_log_lines(run, f"{tmp_path}/log"),
            statistics_table,
            f"{tmp_path}/bad",
        )
    assert collect_sorted_rows(statistics_table.read()) == [("0", "größe %0A", 7, 7.0)]
    assert collect_sorted_rows(
        quarantine.read(), "line", unix_micros("received_at")
    ) == [(line, -1) for line in malformed_lines]


def test_increased_period_includes_traffic_from_before_restart(spark):
    packets_df = table(
        spark, "packets", [packet(0, "h", 80), packet(30 * SECOND, "h", 80)]
    )
    alerts_df = replay_with_settings_change(
        packets_df,
        make_byte_limit_settings(spark, 100.0, 5),
        make_byte_limit_settings(spark, 100.0, 60),
        20_000,
    )
    assert collect_sorted_rows(alerts_df, "tick_ms", "fact_value") == [(31_000, 160)]


def test_small_upserts_do_not_rewrite_full_table(spark, tmp_path):
    def get_latest_records(df):
        return df.groupBy("id").agg(F.max("n").alias("n"))

    change_log = ChangeLog(spark, str(tmp_path), "id bigint, n int", get_latest_records)
    change_log.upsert(spark.range(10_000).withColumn("n", lit(0)))
    for version in range(1, 21):
        change_log.upsert(
            spark.range(version, version + 5, numPartitions=1).withColumn(
                "n", lit(version)
            )
        )
    assert collect_sorted_rows(change_log.read().where("n > 0")) == [
        (key, min(key, 20)) for key in range(1, 25)
    ]
    assert (
        sum(pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet"))
        < 10_000 + 20 * 5 * 3
    )
    assert len(change_log.parts.folders()) <= 5


def test_limit_drift_counts_comparable_alerts_with_mixed_periods(spark, tmp_path):
    payloads = [
        make_alert_message("h", 1000, fact=9),
        make_alert_message("h", 2000, fact=20),
        make_alert_message("h", 3000, fact=20)[:-2] + "60",
    ]
    messages = [(offset, 0, 0, payload) for offset, payload in enumerate(payloads)]
    data_dir = write_tables(
        tmp_path,
        alert_messages=messages,
        host_settings=with_setting_ids((None, 2, 10.0, -5)),
    )
    drift_df = published_limit_drift(spark, data_dir)
    assert collect_sorted_rows(
        drift_df, "alerts", "comparable_alerts", "alerts_still_over"
    ) == [(3, 2, 1)]
