"""Tests for byte-exact capture file round trips and flow aggregation."""

from pathlib import Path

from pyspark.sql.functions import unix_micros

from tests.building import (
    DAY,
    HOUR,
    SECOND,
    capture,
    frame,
    with_setting_ids,
    collect_sorted_rows,
    table,
)
from wiretally.jobs.archives import CaptureArchive, save_evidence
from wiretally.operators.flows import build_flow_records
from wiretally.sources.captures import read_capture_folder, parse_records_with_errors
from wiretally.storage.versioned import VersionedTable

HOST_FRAME = frame("10.0.0.1")


def collect_capture_records(spark, path: str) -> list[tuple]:
    records_df = parse_records_with_errors(read_capture_folder(spark, path)).orderBy(
        "record_no"
    )
    return [(row.ts_ns, row.wire_len, bytes(row.frame)) for row in records_df.collect()]


def test_incremental_adds_merge_by_hour_and_are_idempotent(spark, tmp_path):
    first_capture = capture([(5, 1, b"a"), (HOUR, 2, b"")])
    # The third file is intentionally truncated.
    contents = [
        first_capture,
        capture([(4, 3, b"c")], ">", nanoseconds=True),
        capture([(5, 4, b"d")] * 2)[:-1],
        first_capture,
        b"",
    ]
    files_df = table(
        spark,
        "capture_files",
        [(file_id, "eth/0", 0, content) for file_id, content in enumerate(contents)],
    )
    archive = CaptureArchive(spark, str(tmp_path))
    archive.add(files_df.where("file_id = 0"))
    archive.add(files_df)
    written_paths = sorted(tmp_path.rglob("*"))
    archive.add(files_df)
    assert sorted(tmp_path.rglob("*")) == written_paths

    first_hour, second_hour = archive.index.read().orderBy("hour_ms").collect()
    assert (first_hour.source_files, second_hour.source_files) == (3, 1)
    assert collect_capture_records(spark, first_hour.path) == [
        (4999, 3, b"c"),
        (5000, 1, b"a"),
        (5000, 4, b"d"),
    ]
    findings = collect_sorted_rows(archive.sources().dropna(), "file_id", "finding")
    assert findings == [(2, "truncated"), (3, "copy"), (4, "too_short")]


def test_alert_after_midnight_references_evidence_from_both_days(spark, tmp_path):
    frames_df = table(
        spark,
        "frames",
        [(DAY + second * SECOND, 60, HOST_FRAME) for second in (-9, -2, 1, 30)],
    )
    settings_df = table(spark, "host_settings", with_setting_ids((None, 2, 100.0, 5)))
    for _ in range(2):
        paths = [
            row.path
            for row in save_evidence(frames_df, settings_df, str(tmp_path))
            .orderBy("utc_day")
            .collect()
        ]
        assert sorted(Path(path).name for path in paths) == sorted(
            path.name for path in tmp_path.glob("captures/*")
        )
    assert [collect_capture_records(spark, path) for path in paths] == [
        [((DAY + s * SECOND) * 1000, 60, HOST_FRAME)] for s in (-2, 1)
    ]
    index_df = VersionedTable(
        spark, f"{tmp_path}/alerts", "tick_ms bigint, path string"
    ).read()
    assert collect_sorted_rows(index_df) == [
        (86_402_000, path) for path in sorted(paths)
    ]


def test_flows_end_on_idle_or_active_timeout_across_batches(spark):
    tcp_frame = HOST_FRAME + bytes.fromhex("c35001bb")
    timestamps = [*range(0, 130 * SECOND + 1, 5000), 145 * SECOND, 160 * SECOND + 1]
    flows_df = build_flow_records(
        table(
            spark,
            "frames",
            [
                (0, 9, HOST_FRAME),
                (0, 9, b"cut"),
                *((ts, 2, tcp_frame) for ts in timestamps),
            ],
        )
    )
    assert collect_sorted_rows(
        flows_df,
        "sender_port",
        "host_port",
        *map(unix_micros, ("first_ts", "last_ts")),
        "bytes",
    ) == [
        (-1, -1, 0, 0, 9),
        (50_000, 443, 0, 60 * SECOND - 5000, 24_000),
        (50_000, 443, 60 * SECOND, 120 * SECOND - 5000, 24_000),
        (50_000, 443, 120 * SECOND, 145 * SECOND, 4004),
        (50_000, 443, 160 * SECOND + 1, 160 * SECOND + 1, 2),
    ]
