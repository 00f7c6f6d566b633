"""Tests for the command-line interface."""

import pytest

from tests import worked_example as example
from tests.building import SECOND, capture, frame, land, packet, collect_sorted_rows
from wiretally.cli import main, discover_queries
from wiretally.sinks.statistics import StatisticsTable
from wiretally.sinks.topics import FolderTopic, read_published_alerts


@pytest.fixture(autouse=True)
def in_the_test_session(spark, monkeypatch):
    monkeypatch.setattr("wiretally.cli.build_session", lambda master: spark)


def build_monitor_args(base_dir, settings) -> list[str]:
    return (
        f"monitor --replay --quiet --source {land(base_dir, 'packets', example.PACKETS)} "
        f"--settings {land(base_dir, 'host_settings', settings)} --table {base_dir}/statistics "
        f"--topic-folder {base_dir} --checkpoint {base_dir}/checkpoint"
    ).split()


def test_monitor(spark, tmp_path):
    assert (
        main(
            [
                *build_monitor_args(tmp_path, example.SETTINGS),
                "--table-name=from_the_command_line",
            ]
        )
        == 0
    )
    statistics_df = spark.sql(
        "SELECT timeStamp, HostIP, TrafficConsumed, AverageSpeed FROM from_the_command_line"
    )
    assert collect_sorted_rows(statistics_df) == example.EXPECTED_STATISTICS
    alerts_df = read_published_alerts(spark, FolderTopic(str(tmp_path)))
    assert (
        collect_sorted_rows(alerts_df, *example.CHANGE_COLUMNS)
        == example.EXPECTED_ALERTS
    )


def test_monitor_does_not_duplicate_alerts_after_handover(spark, tmp_path):
    """Five rules are in breach at the cutover, and a later evaluation depends on pre-cutover traffic."""
    monitor_args = build_monitor_args(tmp_path, example.SETTINGS)
    input_args = f"--source {tmp_path}/packets.parquet --settings {tmp_path}/host_settings.parquet"
    main(f"handover {input_args} --cut 2 --output {tmp_path}/state".split())
    main([*monitor_args, "--handover", f"{tmp_path}/state"])
    alerts_df = read_published_alerts(spark, FolderTopic(str(tmp_path)))
    assert collect_sorted_rows(alerts_df, *example.CHANGE_COLUMNS) == [
        alert for alert in example.EXPECTED_ALERTS if alert[2] > 2000
    ]


def test_monitor_exits_with_error_when_default_settings_are_missing(tmp_path, capsys):
    assert main(build_monitor_args(tmp_path, [])) == 2
    assert "DEFAULT" in capsys.readouterr().err


def test_late_packets_and_malformed_lines_are_quarantined(spark, tmp_path):
    live_args = [
        arg.replace("--replay", "--once")
        for arg in build_monitor_args(tmp_path, example.SETTINGS)
    ]
    land(
        tmp_path,
        "packets",
        [
            packet(0, "late", 77, delay=60 * SECOND + 1),
            packet(0, "h", 1, delay=60 * SECOND),
        ],
    )
    main([*live_args, f"--set-aside={tmp_path}/aside"])
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/aside/late_packets"), "host_ip", "wire_len"
    ) == [("late", 77)]

    for line in ("h,5", "h;5"):
        source = land(tmp_path, "packet_lines", [(0, line)])
    replay_args = build_monitor_args(tmp_path / "lines", example.SETTINGS)
    main(
        [*replay_args, "--feed=line-rows", f"--source={source}", "--files-per-batch=1"]
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/lines/checkpoint/set_aside/bad_lines"), "line"
    ) == [("h;5",)]
    assert collect_sorted_rows(
        StatisticsTable(spark, f"{tmp_path}/lines/statistics").read()
    ) == [("10000", "h", 5, 5.0)]
    assert (tmp_path / "lines/checkpoint/bad_lines/commits/1").exists()


def test_backfill(spark, tmp_path):
    source = land(tmp_path, "packets", example.PACKETS)
    main(
        f"backfill --source {source} --table {tmp_path}/statistics --days 1970-01-01".split()
    )
    assert (
        collect_sorted_rows(StatisticsTable(spark, f"{tmp_path}/statistics").read())
        == example.EXPECTED_STATISTICS
    )


def test_captures(spark, tmp_path, capsys):
    (tmp_path / "archive").mkdir()
    # The second record is intentionally truncated.
    (tmp_path / "archive/1.pcap").write_bytes(
        capture([(0, 90, frame("10.0.0.1"))] * 2)[:-1]
    )
    main(
        f"captures --source {tmp_path}/archive --table {tmp_path}/table --report {tmp_path}/report".split()
    )
    assert collect_sorted_rows(StatisticsTable(spark, f"{tmp_path}/table").read()) == [
        ("10000", "10.0.0.1", 90, 90.0)
    ]
    assert "1.pcap|truncated" in capsys.readouterr().out


def test_lists_and_runs_queries(spark, tmp_path, capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == sorted(
        discover_queries()
    )
    land(tmp_path, "packets", example.PACKETS)
    main(["query", "traffic_stats", str(tmp_path), "--output", f"{tmp_path}/result"])
    assert (
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/result"))
        == example.EXPECTED_STATISTICS
    )
