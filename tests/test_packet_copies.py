"""Tests for packet deduplication on a stream with at-least-once delivery."""

import pytest

from tests.building import SECOND, land, packet, collect_sorted_rows, write_tables
from wiretally.plans.streams import stream_packet_dedup
from wiretally.sinks.statistics import StatisticsTable
from wiretally.streaming.feeds import packet_records
from wiretally.streaming.runs import REPLAY, Pace, StreamRun
from wiretally.streaming.statistics import start_statistics


@pytest.fixture
def table(spark, tmp_path) -> StatisticsTable:
    return StatisticsTable(spark, f"{tmp_path}/statistics")


@pytest.fixture
def meter(spark, table, tmp_path):
    def run_statistics(records: list[tuple], trigger: Pace = REPLAY) -> StreamRun:
        with StreamRun(spark, f"{tmp_path}/checkpoint", trigger) as run:
            start_statistics(
                run,
                packet_records(run, land(tmp_path, "packets", records)),
                table,
                drop_copies=True,
            )
        return run

    return run_statistics


def test_plan_does_not_buffer_individual_packets_in_aggregates_or_sorts(meter, capsys):
    meter([packet(0, "h", 60)]).queries["statistics"].explain()
    plan_lines = capsys.readouterr().out.splitlines()
    buffering_operators = [
        line for line in plan_lines if "Aggregate(" in line or "Sort [" in line
    ]
    assert buffering_operators and not any(
        "device" in line for line in buffering_operators
    )


def test_deduplicates_edge_case_records_and_drops_invalid_ones(meter, table):
    valid_records = [
        packet(-1, "", 0),
        packet(0, "h", 10),
        packet(0, "h", 20),
        packet(0, "h", 10, device=None),
        packet(10 * SECOND - 1, "h", 10),
        packet(10 * SECOND, "h", 10),
    ]
    invalid_records = [
        packet(None, "h", 1),
        packet(0, None, 1),
        packet(0, "h", None),
        packet(0, "h", -1),
    ]
    meter([*valid_records, *invalid_records] * 2 + [packet(0, "h", 10, delay=SECOND)])
    assert collect_sorted_rows(table.read()) == [
        ("0", "", 0, 0.0),
        ("10000", "h", 50, 12.5),
        ("20000", "h", 10, 10.0),
    ]


def test_packets_are_accepted_and_deduplicated_until_window_closes(meter, table):
    no_wait_trigger = Pace(every_s=None, wait_s=0)
    first = packet(SECOND, "h", 1)
    out_of_order = packet(2 * SECOND, "h", 2)
    meter([first, packet(10 * SECOND - 1, "h", 6)], no_wait_trigger)
    assert (
        meter(
            [first, out_of_order, packet(10 * SECOND, "h", 16)], no_wait_trigger
        ).dropped_as_late
        == 0
    )
    assert collect_sorted_rows(table.read()) == [("10000", "h", 9, 3.0)]
    assert (
        meter([first, packet(20 * SECOND, "h", 32)], no_wait_trigger).dropped_as_late
        == 1
    )
    assert collect_sorted_rows(table.read()) == [
        ("10000", "h", 9, 3.0),
        ("20000", "h", 16, 16.0),
    ]


def test_empty_source_returns_no_rows(spark, tmp_path):
    assert stream_packet_dedup(spark, write_tables(tmp_path)).isEmpty()
