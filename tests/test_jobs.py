"""Tests that batch jobs can be interrupted and rerun without data loss or duplicates."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

import pyarrow.orc
import pytest

from tests.building import (
    DAY,
    HOUR,
    SECOND,
    capture,
    frame,
    land,
    packet,
    collect_sorted_rows,
    table,
)
from tests.comparing import assert_matches_sql
from wiretally.jobs import intake, upkeep
from wiretally.jobs.backfill import backfill_alerts, backfill_statistics, meter_captures
from wiretally.jobs.instalments import incremental_statistics_table, load_instalments
from wiretally.operators.history import rollup
from wiretally.plans.history_sql import TIERED_HISTORY
from wiretally.plans.traffic_sql import STATISTICS_WITH_LOAD_COUNTS
from wiretally.sinks.statistics import StatisticsTable, to_statistics_rows
from wiretally.sources.history import clean_history
from wiretally.sources.packets import clean_packets, read_clean_packets
from wiretally.sources.tables import SCHEMAS, read_table
from wiretally.storage.files import Files
from wiretally.storage.versioned import VersionedTable
from wiretally.streaming.feeds import line_rows
from wiretally.streaming.runs import REPLAY, StreamRun
from wiretally.streaming.statistics import start_statistics


class SimulatedFailure(Exception):
    """A failure that is made up for the test."""


@contextmanager
def power_cut(after_changes: int) -> Iterator[None]:
    """Allow `after_changes` table commits, then fail the next one after its data files are written."""
    original_publish = Files.publish
    allowed_commits = iter(range(after_changes))

    def publish_or_fail(*args):
        if next(allowed_commits, None) is None:
            raise SimulatedFailure
        original_publish(*args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(Files, "publish", publish_or_fail)
        yield


def make_counted_packets(spark, length: int, *timestamps: int):
    return clean_packets(
        table(spark, "packets", [packet(ts, "h", length) for ts in timestamps])
    )


def test_ingestion_counts_match_written_rows_after_rerun(spark, odd_tables, tmp_path):
    records = read_table(spark, odd_tables, "packets")
    output_dir = str(tmp_path)
    intake.ingest_records(records, output_dir, load="monday")
    summary = intake.ingest_records(records, output_dir, load="monday")
    written = dict(
        collect_sorted_rows(
            intake.quarantine_table(spark, output_dir).read().groupBy("outcome").count()
        )
    )
    written["kept"] = intake.clean_table(spark, output_dir).read().count()
    assert written == dict(
        collect_sorted_rows(summary.groupBy("outcome").sum("records"))
    )
    assert sum(written.values()) == records.count()

    intake.ingest_records(
        table(spark, "packets", [packet(0, "h", 1)]), output_dir, load="tuesday 1/2"
    )
    assert intake.clean_table(spark, output_dir).read().count() == written["kept"] + 1


def test_backfill_overwrites_only_requested_days(spark, tmp_path):
    statistics = StatisticsTable(spark, str(tmp_path / "it's here"))
    backfill_statistics(
        make_counted_packets(spark, 1, DAY - 1, DAY, 2 * DAY), statistics, 3600
    )
    rerun_days = [date(1970, 1, 2), date(1970, 1, 3)]
    backfill_statistics(
        make_counted_packets(spark, 5, DAY - 1, DAY, 3 * DAY),
        statistics,
        3600,
        rerun_days,
    )
    assert collect_sorted_rows(statistics.read()) == [
        ("86400000", "h", 1, 1.0),
        ("90000000", "h", 5, 5.0),
    ]

    orc_table = pyarrow.orc.read_table(next(tmp_path.rglob("*.orc")))
    assert orc_table.schema.names == [
        "timeStamp",
        "HostIP",
        "TrafficConsumed",
        "AverageSpeed",
    ]


def test_backfill_fully_rebuilds_window_spanning_midnight(spark, tmp_path):
    statistics = StatisticsTable(spark, str(tmp_path))
    packets = make_counted_packets(spark, 1, 20 * HOUR, 21 * HOUR, 27 * HOUR)
    backfill_statistics(packets, statistics, 7 * 3600, [date(1970, 1, 2)])
    assert collect_sorted_rows(statistics.read()) == [("100800000", "h", 2, 1.0)]


def test_backfilled_data_survives_drop_table(spark, tmp_path):
    statistics = StatisticsTable(spark, str(tmp_path))
    backfill_statistics(make_counted_packets(spark, 1, 0), statistics)
    spark.sql(f"DROP TABLE {statistics.name}")
    assert collect_sorted_rows(StatisticsTable(spark, str(tmp_path)).read()) == [
        ("10000", "h", 1, 1.0)
    ]


def test_compacted_streaming_output_is_readable_by_reports(spark, tmp_path):
    streamed, archive = (
        StatisticsTable(spark, f"{tmp_path}/{name}") for name in ("streamed", "archive")
    )
    lines = [
        (day * DAY + minute * 60 * SECOND, "h,5")
        for day in (0, 1)
        for minute in range(60)
    ]
    with StreamRun(spark, f"{tmp_path}/checkpoint", REPLAY) as run:
        start_statistics(
            run, line_rows(run, land(tmp_path, "packet_lines", lines)), streamed
        )
    streamed.compact_into(archive, [date(1970, 1, 2)])
    assert len(list((tmp_path / "archive").rglob("*.orc"))) == 1
    report = collect_sorted_rows(
        rollup(clean_history(archive.read())), "grain", "start_ms", "bytes", "packets"
    )
    assert report == [("day", 86_400_000, 300, 60), ("hour", 86_400_000, 300, 60)]
    with pytest.raises(ValueError, match="a stream appends"):
        archive.compact_into(streamed, [date(1970, 1, 2)])


def test_backfill_rejects_table_name_registered_at_another_location(spark, tmp_path):
    StatisticsTable(spark, f"{tmp_path}/one", "taken").create_if_absent()
    with pytest.raises(ValueError, match="not as an external table at"):
        backfill_statistics(
            make_counted_packets(spark, 1, 0),
            StatisticsTable(spark, f"{tmp_path}/other", "taken"),
        )


def test_meter_captures_is_idempotent(spark, tmp_path):
    content = capture([(0, 100, frame("10.0.0.1")), (1, 50, frame("10.0.0.1"))])
    archive = enumerate([content, content[:-1], b""])
    files = table(
        spark,
        "capture_files",
        [(file_id, "eth0", 0, file_bytes) for file_id, file_bytes in archive],
    )
    statistics = StatisticsTable(spark, str(tmp_path / "statistics"))
    for _ in range(2):
        report = meter_captures(files, statistics, str(tmp_path / "report"))
        assert collect_sorted_rows(report) == [(1, "truncated"), (2, "too_short")]
        assert collect_sorted_rows(statistics.read()) == [
            ("10000", "10.0.0.1", 250, 250 / 3)
        ]


def test_overlapping_archives_accumulate_across_failures_and_reruns(spark, tmp_path):
    """The second file starts with a packet just before midnight, in a window shared with the first file."""
    first = capture([(HOUR, 70, frame("10.0.0.1")), (DAY - 2, 100, frame("10.0.0.1"))])
    second = capture([(DAY - 1, 50, frame("10.0.0.1")), (DAY, 60, frame("10.0.0.1"))])
    statistics = StatisticsTable(spark, str(tmp_path / "statistics"))

    def meter_files(*file_ids: int) -> None:
        files = table(
            spark,
            "capture_files",
            [(n, "eth0", 0, (first, second)[n]) for n in file_ids],
        )
        meter_captures(files, statistics, str(tmp_path / "report"))

    meter_files(0)
    with power_cut(after_changes=0):
        meter_files(1)
    for file_ids in ([1], [0, 1]):
        meter_files(*file_ids)
        assert collect_sorted_rows(statistics.read().drop("host_ip")) == [
            ("3610000", 70, 70.0),
            ("86400000", 150, 75.0),
            ("86410000", 60, 60.0),
        ]


def test_sample_is_independent_of_file_layout(spark, tmp_path):
    records = [packet(n // 2, "h", 60) for n in range(2000)]
    land(tmp_path / "one", "packets", records)
    for part in (records[:999], records[:998:-1]):
        land(tmp_path / "two", "packets", part)
    samples = []
    for name in ("one", "two"):
        intake.save_sample(
            read_clean_packets(spark, f"{tmp_path}/{name}"), f"{tmp_path}/sample"
        )
        samples.append(
            collect_sorted_rows(
                VersionedTable(spark, f"{tmp_path}/sample", SCHEMAS["packets"]).read()
            )
        )
    assert samples[0] == samples[1] != []


def test_alert_backfill_ids_are_stable_and_unique(spark, odd_tables, tmp_path):
    inputs = read_clean_packets(spark, odd_tables), read_table(
        spark, odd_tables, "host_settings"
    )
    first, second = (
        collect_sorted_rows(
            backfill_alerts(*inputs, str(tmp_path)), "alert_id", "message"
        )
        for _ in range(2)
    )
    assert first == second
    assert len(dict(first)) == len(first) > 0


def test_incremental_load_resumes_at_first_uncommitted_batch(
    spark, odd_tables, tmp_path
):
    def load(until_ms: int | None = None) -> list[int]:
        statistics = incremental_statistics_table(spark, str(tmp_path))
        return load_instalments(
            read_clean_packets(spark, odd_tables), statistics, until_ms
        )

    # Three commits succeed: table creation and the batches ending 24 and 18 hours before the epoch.
    with power_cut(after_changes=3):
        load()
    assert load(until_ms=1000) == [-12 * HOUR // 1000, -6 * HOUR // 1000, 0]
    assert load()[0] == 6 * HOUR // 1000
    assert load() == []
    result = to_statistics_rows(
        incremental_statistics_table(spark, str(tmp_path)).read(), "packets", "loads"
    )
    assert_matches_sql(result, STATISTICS_WITH_LOAD_COUNTS, odd_tables)


def test_repair_quarantines_invalid_rows_unchanged(spark, tmp_path):
    invalid = [
        (None, "h", 5, 1.0),
        ("1e3", "h", 5, 1.0),
        ("7", "h", 0, 0.0),
        ("7", "h", 0, 0.0),
    ]
    repairable = [("7", "h", -4, -2.0), ("7", "h", -4, -2.0), ("007", "h", 8, 4.0)]
    history = table(spark, "stats_history", repairable + invalid)
    for _ in range(2):
        repaired = upkeep.repair_history(history, f"{tmp_path}/new", f"{tmp_path}/bad")
        assert collect_sorted_rows(repaired) == [
            (7, "h", 2**32 + 4, 4, 2**30 + 1.0, True)
        ]
        assert (
            collect_sorted_rows(
                VersionedTable(
                    spark, f"{tmp_path}/bad", SCHEMAS["stats_history"]
                ).read()
            )
            == invalid
        )


def test_retention_rollup_is_atomic_and_idempotent(spark, odd_tables, tmp_path):
    tiered = upkeep.tiered_statistics(spark, str(tmp_path))
    history = read_table(spark, odd_tables, "stats_history")
    upkeep.copy_detail(history, tiered)
    detail_rows = collect_sorted_rows(tiered.read())
    with power_cut(after_changes=0):
        upkeep.roll_up_old_detail(tiered)
    assert collect_sorted_rows(tiered.read()) == detail_rows

    for _ in range(2):
        upkeep.copy_detail(history, tiered)
        upkeep.roll_up_old_detail(tiered)
        assert tiered.version == 2
    assert_matches_sql(tiered.read(), TIERED_HISTORY, odd_tables)
