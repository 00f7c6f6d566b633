"""Tests that a live monitor records packets arriving after their window closes. Expected values are hand-computed."""

from pyspark.sql.functions import unix_micros

from tests.building import (
    SECOND,
    capture,
    frame,
    land,
    with_setting_ids,
    packet,
    collect_sorted_rows,
    table,
)
from wiretally.sinks.statistics import StatisticsTable
from wiretally.streaming import feeds
from wiretally.streaming.missed import DroppedPacketRecorder
from wiretally.streaming.replays import MonitorWorkspace
from wiretally.streaming.runs import Pace, StreamRun
from wiretally.streaming.statistics import start_statistics


def test_each_output_records_packets_dropped_from_late_capture_file(spark, tmp_path):
    """The first file advances the watermark to 15 s, closing one statistics window and fifteen ticks."""
    monitor = MonitorWorkspace(spark, "test")
    settings = table(
        spark, "host_settings", with_setting_ids((None, 1, 1e9, 0), (None, 2, 1e9, 0))
    )
    files = {
        "first.pcap": {1: 1, 15: 2},
        "late [100%].pcap": {9: 4, 10: 8, 14: 16, 15: 32, 20: 64},
    }
    for name, lengths in files.items():
        (tmp_path / name).write_bytes(
            capture(
                (s * SECOND, length, frame("10.0.0.1")) for s, length in lengths.items()
            )
        )
        monitor.run(
            str(tmp_path),
            settings,
            feed=feeds.capture_folder,
            pace=Pace(every_s=None, wait_s=0),
        )

    assert collect_sorted_rows(
        monitor.table.read(), "time_stamp", "traffic_consumed"
    ) == [("10000", 1), ("20000", 2 + 8 + 16 + 32)]
    dropped = spark.read.parquet(f"{monitor.checkpoint}/set_aside/missed_packets")
    assert collect_sorted_rows(dropped, "output", "wire_len") == [
        ("alerts", 4),
        ("alerts", 8),
        ("alerts", 16),
        ("statistics", 4),
    ]


def test_recorder_backfills_unprocessed_batches_exactly_once(spark, tmp_path):
    """Twelve single-file batches trigger source log compaction. Every file but the first has a late packet."""
    statistics = StatisticsTable(spark, f"{tmp_path}/statistics")
    source = land(tmp_path, "packets", [])
    run = StreamRun(
        spark, f"{tmp_path}/checkpoint", Pace(every_s=None, wait_s=0, files_per_batch=1)
    )
    run.clock.advance_to(10_000)
    for lengths in ((), range(1, 12)):
        for length in lengths:
            land(
                tmp_path,
                "packets",
                [packet(0, "h", length), packet(10 * SECOND, "h", 100)],
            )
        start_statistics(run, feeds.packet_records(run, source), statistics)
        run.wait()

    for _ in range(2):
        DroppedPacketRecorder(
            run,
            "statistics",
            lambda replay: feeds.packet_records(replay, source),
            width_s=10,
        )
        dropped = spark.read.parquet(f"{run.side_folder}/missed_packets")
        assert collect_sorted_rows(dropped, unix_micros("ts"), "wire_len") == [
            (0, length) for length in range(1, 12)
        ]
    assert run.dropped_as_late == 11
