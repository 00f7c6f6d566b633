"""Restart tests: each streaming job resumed from a checkpoint matches the reference SQL over the full input."""

import random
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from tests import odd_tables as odd
from tests.building import SECOND, delete_last_commit, land, packet, collect_sorted_rows
from tests.comparing import assert_matches_sql
from wiretally.operators.states import ALERT_COLUMNS
from wiretally.plans import monitor_sql, streams_sql
from wiretally.sinks.statistics import StatisticsTable
from wiretally.sinks.tables import FolderTable
from wiretally.sinks.topics import FolderTopic, read_published_alerts
from wiretally.sources.alert_records import get_malformed_records
from wiretally.sources.lines import bad_lines
from wiretally.sources.packets import clean_packets, read_clean_packets
from wiretally.sources.tables import SCHEMAS, read_table
from wiretally.streaming import alerts, feeds, metering, quotas, statistics
from wiretally.streaming.handover import save_bootstrap_state
from wiretally.streaming.ingest import AlertArchive, start_alert_ingest
from wiretally.streaming.reporters import IdleRecoveryReporter
from wiretally.streaming.rules import evaluate_streaming_rules
from wiretally.streaming.runs import REPLAY, StreamRun, replay_until

CUTOVER_S = 3


@pytest.fixture
def in_two_runs(spark, odd_tables, tmp_path) -> Callable:
    """Run a job twice. The first run gets all rows before the cutover and about half of the later ones.

    The second run must replay each query's last micro-batch before processing the remaining rows.
    """

    def run_with_restart(
        start_job: Callable[[StreamRun, DataFrame], object], table_name: str = "packets"
    ):
        rng = random.Random(0)
        first_rows = []
        remaining_rows = []
        for row in odd.generate_table_rows(table_name):
            is_before_cutover = (
                table_name != "alert_messages" and (row[0] or 0) < CUTOVER_S * SECOND
            )
            (
                first_rows
                if is_before_cutover or rng.random() < 0.5
                else remaining_rows
            ).append(row)
        for rows, run_mode in (
            (first_rows, replay_until(CUTOVER_S * 1000)),
            (remaining_rows, REPLAY),
        ):
            with StreamRun(spark, f"{tmp_path}/checkpoint", run_mode) as run:
                stream = run.read(land(tmp_path, table_name, rows), SCHEMAS[table_name])
                result = start_job(
                    run, clean_packets(stream) if table_name == "packets" else stream
                )
            for query_name in run.queries:
                delete_last_commit(tmp_path / "checkpoint" / query_name)
        return result

    return run_with_restart


@pytest.fixture
def settings(spark, odd_tables) -> DataFrame:
    return read_table(spark, odd_tables, "host_settings")


@pytest.fixture
def table(spark, tmp_path) -> StatisticsTable:
    return StatisticsTable(spark, f"{tmp_path}/statistics")


def append_to_folder_table(run: StreamRun, df: DataFrame, folder: Path) -> FolderTable:
    sink = FolderTable(df, f"{folder}/rows")
    run.start("rows", sink.appending())
    return sink


def test_packets_are_deduplicated_across_restart(in_two_runs, table, odd_tables):
    in_two_runs(
        lambda run, packets: statistics.start_statistics(
            run, packets, table, drop_copies=True
        )
    )
    assert_matches_sql(table.read(), streams_sql.DEDUPLICATED_STATISTICS, odd_tables)


def test_late_packets_are_routed_to_separate_table(
    in_two_runs, table, odd_tables, tmp_path
):
    late_table = in_two_runs(
        lambda *args: statistics.start_on_time_statistics(
            *args, table, f"{tmp_path}/late"
        )
    )
    combined = statistics.with_late_traffic(table.read(), late_table.read())
    assert_matches_sql(combined, streams_sql.ON_TIME_AND_LATE_TRAFFIC, odd_tables)


def test_lines_are_metered_or_quarantined(
    spark, in_two_runs, table, odd_tables, tmp_path
):
    quarantine = in_two_runs(
        lambda *args: statistics.start_line_statistics(*args, table, f"{tmp_path}/bad"),
        "packet_lines",
    )
    assert_matches_sql(table.read(), streams_sql.LINE_STATISTICS, odd_tables)
    assert collect_sorted_rows(quarantine.read()) == collect_sorted_rows(
        bad_lines(read_table(spark, odd_tables, "packet_lines"))
    )


def test_text_lines_use_file_modification_time_as_event_time(spark, table, tmp_path):
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed/1.txt").write_text(
        "größe,100\r\n\ngröße,50\naddress,length\n", encoding="utf-8"
    )
    window_end_ms = (int((tmp_path / "feed/1.txt").stat().st_mtime) // 10 + 1) * 10_000
    with StreamRun(spark, f"{tmp_path}/checkpoint", REPLAY) as run:
        lines = feeds.read_text_lines(run, f"{tmp_path}/feed")
        quarantine = statistics.start_line_statistics(
            run, lines, table, f"{tmp_path}/bad"
        )
    assert collect_sorted_rows(table.read()) == [
        (str(window_end_ms), "größe", 150, 75.0)
    ]
    assert collect_sorted_rows(quarantine.read(), "line") == [
        ("",),
        ("address,length",),
    ]


def test_sliding_windows_stay_open_across_restart(in_two_runs, odd_tables, tmp_path):
    rates = in_two_runs(
        lambda run, packets: append_to_folder_table(
            run, metering.sliding_rates(packets, run.clock), tmp_path
        )
    )
    assert_matches_sql(rates.read(), streams_sql.SLIDING_RATES, odd_tables)


def test_late_packets_are_merged_into_sessions(in_two_runs, odd_tables, tmp_path):
    def start_job(run, packets):
        return append_to_folder_table(
            run, metering.sessions(packets, run.clock), tmp_path
        )

    assert_matches_sql(
        in_two_runs(start_job).read(), streams_sql.HOST_SESSIONS, odd_tables
    )


def test_session_stays_open_while_packet_is_buffered_in_pane(spark, tmp_path):
    timestamps = [0, 60 * SECOND, 120 * SECOND + 1]
    source = land(tmp_path, "packets", [packet(ts, "h", 1) for ts in timestamps])
    closed_sessions = []
    for now_s in (61, 89, 90, 150):
        with StreamRun(
            spark, f"{tmp_path}/checkpoint", replay_until(now_s * 1000)
        ) as run:
            packets = feeds.packet_records(run, source)
            sessions = append_to_folder_table(
                run, metering.sessions(packets, run.clock), tmp_path
            )
        closed_sessions.append(collect_sorted_rows(sessions.read(), "packets"))
    assert closed_sessions == [[], [], [], [(2,)]]


def test_quota_warnings_are_published_once(spark, in_two_runs, odd_tables, tmp_path):
    topic = FolderTopic(str(tmp_path), "warnings")
    in_two_runs(
        lambda *args: quotas.start_quota_warnings(*args, topic, quota_bytes=500_000)
    )
    assert_matches_sql(
        quotas.read_published_warnings(spark, topic),
        streams_sql.QUOTA_WARNINGS,
        odd_tables,
    )


def test_bootstrap_state_is_applied_only_once(
    spark, in_two_runs, settings, odd_tables, tmp_path
):
    bootstrap_state = save_bootstrap_state(
        read_clean_packets(spark, odd_tables), settings, -2000, f"{tmp_path}/state"
    )
    topic = FolderTopic(str(tmp_path))
    in_two_runs(
        lambda *args: alerts.start_alerts(
            *args, settings, topic, handover=bootstrap_state
        )
    )
    published = read_published_alerts(spark, topic).select(
        *ALERT_COLUMNS, "alert_id", "body"
    )
    assert_matches_sql(
        published, f"{monitor_sql.PUBLISHED_ALERTS} AND tick_ms > -2000", odd_tables
    )


def test_breach_board_upserts_latest_rule_states(
    spark, in_two_runs, settings, odd_tables, tmp_path
):
    board = alerts.breach_board(spark, f"{tmp_path}/board")
    in_two_runs(lambda *args: alerts.start_breach_board(*args, settings, board))
    assert_matches_sql(board.read(), monitor_sql.LATEST_RULE_STATES, odd_tables)


def test_timers_and_paged_tick_state_survive_restart(
    in_two_runs, settings, odd_tables, tmp_path
):
    def start_job(run, packets):
        return append_to_folder_table(
            run,
            evaluate_streaming_rules(
                run, packets, settings, IdleRecoveryReporter(), page_size=2
            ),
            tmp_path,
        )

    assert_matches_sql(
        in_two_runs(start_job).read(), monitor_sql.EVENTS_WITH_IDLE_TIMEOUT, odd_tables
    )


def test_cooldowns_suppress_alerts_across_restart(
    spark, in_two_runs, settings, odd_tables, tmp_path
):
    topic = FolderTopic(str(tmp_path))
    alert_columns = ["host_ip", "limit_type", "tick_ms", "fact_value"]
    alert_log = in_two_runs(
        lambda *args: alerts.start_throttled_alerts(
            *args, settings, topic, f"{tmp_path}/log"
        )
    )
    assert_matches_sql(
        alert_log.read().select(*alert_columns, "held_back"),
        monitor_sql.THROTTLED_ALERTS,
        odd_tables,
    )
    assert collect_sorted_rows(
        read_published_alerts(spark, topic), *alert_columns
    ) == collect_sorted_rows(alert_log.read(), *alert_columns)


def test_redelivered_alerts_are_upserted(spark, in_two_runs, odd_tables, tmp_path):
    archive = AlertArchive(spark, f"{tmp_path}/archive")
    in_two_runs(lambda *args: start_alert_ingest(*args, archive), "alert_messages")
    assert_matches_sql(archive.alerts.read(), streams_sql.DISTINCT_ALERTS, odd_tables)
    malformed = get_malformed_records(read_table(spark, odd_tables, "alert_messages"))
    assert (
        collect_sorted_rows(spark.read.parquet(archive.quarantine))
        == collect_sorted_rows(malformed)
        != []
    )
