"""Tests for parsing capture files, frames, text lines and topic records. Corrupt inputs are synthetic."""

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit, timestamp_seconds, unix_micros

from tests.building import (
    SECOND,
    make_alert_message,
    capture,
    frame,
    collect_sorted_rows,
    table,
)
from wiretally.sources import captures
from wiretally.sources.alert_records import (
    from_kafka,
    parse_records,
    get_malformed_records,
)
from wiretally.sources.frames import frame_packets
from wiretally.sources.lines import bad_lines, line_packets

TRUNCATED_FRAME_PCAP = bytes.fromhex(
    "d4c3b2a10200040000000000000000000000010001000000"
    "0100000020a1070022000000ea050000"
    "0200000000020200000000010800450005dc0000000040060000c0a800010a000002"
)


def test_frame_wire_length_is_attributed_to_destination_host(spark, tmp_path):
    (tmp_path / "eth0.pcap").write_bytes(TRUNCATED_FRAME_PCAP)
    packets = frame_packets(
        captures.capture_records(captures.read_capture_folder(spark, str(tmp_path)))
    )
    decoded = collect_sorted_rows(packets.withColumn("ts", unix_micros("ts")))
    assert decoded == [(1_500_000, "10.0.0.2", 1514, "192.168.0.1")]


def test_only_complete_ipv4_headers_are_decoded(spark):
    valid_frames = [
        frame("0.0.0.0"),
        frame("255.128.0.255", "255.255.255.255"),
        frame("10.0.0.3", tags=[0x8100]),
        frame("10.0.0.4", tags=[0x88A8, 0x8100] * 8000),
    ]
    invalid_frames = [
        None,
        b"",
        frame("10.0.0.5")[:-1],
        frame("10.0.0.6", tags=[0x8100])[:-1],
        frame("10.0.0.7", tags=[0x9100]),
        frame("10.0.0.8", tags=[0x8100, 0x8100], ether_type=0x86DD),
        frame("10.0.0.9", ether_type=0x0806),
    ]
    rows = [(0, 60, content) for content in valid_frames + invalid_frames] + [
        (None, 60, valid_frames[0]),
        (0, -1, valid_frames[0]),
    ]
    hosts = collect_sorted_rows(frame_packets(table(spark, "frames", rows)), "host_ip")
    assert hosts == [("0.0.0.0",), ("10.0.0.3",), ("10.0.0.4",), ("255.128.0.255",)]


records = st.lists(
    st.tuples(
        st.integers(0, 2**32 * SECOND - 1),
        st.integers(0, 2**32 - 1),
        st.binary(max_size=40),
    ),
    max_size=5,
)


@given(
    st.lists(
        st.tuples(records, st.sampled_from("<>"), st.booleans(), st.integers(0, 60)),
        min_size=1,
    )
)
def test_records_round_trip_up_to_truncation_point(files):
    contents = [b"not part of the batch"]
    expected = []
    for file_id, (input_records, byte_order, nanoseconds, missing_bytes) in enumerate(
        files, 1
    ):
        full_pcap = capture(input_records, byte_order, nanoseconds)
        contents.append(full_pcap[: max(0, len(full_pcap) - missing_bytes)])
        complete_record_numbers = [
            n
            for n in range(1, len(input_records) + 1)
            if len(capture(input_records[:n])) <= len(contents[-1])
        ]
        records_ns = [
            (ts * 1000 + 999 * nanoseconds, *rest) for ts, *rest in input_records
        ]
        expected += [
            (file_id, None, record_no, *records_ns[record_no - 1])
            for record_no in complete_record_numbers
        ]

    batch = pa.record_batch(
        {"file_id": range(len(contents)), "file_bytes": contents}
    ).slice(1)
    rows = [
        row
        for output_batch in captures._split_files_into_records([batch])
        for row in output_batch.to_pylist()
    ]
    assert [tuple(row.values()) for row in rows if row["damage"] is None] == expected


def test_large_file_is_emitted_in_batches(spark):
    count = 250_000
    content = capture((n, n, n.to_bytes(3, "big")) for n in range(1, count + 1))
    parsed = captures.capture_records(
        table(spark, "capture_files", [(7, "eth0", 0, content)])
    )
    matches_input = "record_no = wire_len and record_no = unix_micros(ts) and record_no = conv(hex(frame), 16, 10)"
    assert parsed.where(matches_input).count() == count


@pytest.mark.parametrize(
    "content, status, count",
    [
        (b"", "too_short", 0),
        (b"\x0a\x0d\x0d\x0a" + bytes(40), "not_pcap", 0),
        (capture([(0, 60, b"x")], link_type=101), "not_ethernet", 0),
        (capture([], ">", nanoseconds=True), "ok", 0),
        (TRUNCATED_FRAME_PCAP + b"\x00", "truncated", 1),
        (TRUNCATED_FRAME_PCAP[:-1], "truncated", 0),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_corrupt_captures_are_reported_without_failing(spark, content, status, count):
    files = table(spark, "capture_files", [(1, "eth0", 0, content)])
    assert collect_sorted_rows(
        captures.summarise_captures(files), "status", "records"
    ) == [(status, count)]
    corrupt_files = captures.get_corrupt_captures(
        captures.parse_records_with_errors(files)
    )
    assert collect_sorted_rows(corrupt_files) == (
        [] if status == "ok" else [(1, status)]
    )


def test_every_line_is_parsed_as_packet_or_rejected(spark):
    malformed = [
        "",
        ",5",
        "10.0.0.2,abc",
        "a,5 ",
        "a,5\n",
        "a,5,6",
        "a,٥",
        "a,12345678901",
    ]
    lines = table(
        spark,
        "packet_lines",
        [(0, line) for line in ["10.0.0.2,1514", " x,0009", *malformed]],
    )
    assert collect_sorted_rows(line_packets(lines), "host_ip", "wire_len") == [
        (" x", 9),
        ("10.0.0.2", 1514),
    ]
    assert collect_sorted_rows(bad_lines(lines), "line") == [
        (line,) for line in sorted(malformed)
    ]


def test_kafka_records_are_parsed_as_alerts_or_rejected(spark):
    values = [
        make_alert_message("10.0.0.2", 1000, "ThresholdNorm").encode(),
        b"\xff\xfe",
        None,
    ]
    kafka_records = spark.createDataFrame(
        list(enumerate(values)), "offset long, value binary"
    ).withColumns({"partition": lit(3), "timestamp": timestamp_seconds(lit(2))})
    records = from_kafka(kafka_records)
    assert records.dtypes == table(spark, "alert_messages", []).dtypes
    fields = collect_sorted_rows(
        parse_records(records),
        "host_ip",
        "limit_type",
        "breached",
        "limit_value",
        "period_s",
    )
    assert fields == [("10.0.0.2", 1, False, 1.25e7, -5)]
    assert collect_sorted_rows(
        get_malformed_records(records), "topic_partition", "record_offset"
    ) == [(3, 1), (3, 2)]
