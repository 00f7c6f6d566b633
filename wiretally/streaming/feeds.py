"""Input feeds for the monitor. Each returns a packet stream with columns `ts, host_ip, wire_len`."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from wiretally.sources.captures import as_capture_files, capture_records
from wiretally.sources.frames import frame_packets
from wiretally.sources.lines import bad_lines, line_packets, logged_lines, stamped_lines
from wiretally.sources.packets import clean_packets
from wiretally.sources.tables import SCHEMAS
from wiretally.streaming.runs import StreamRun

Feed = Callable[[StreamRun, str], DataFrame]

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def packet_records(run: StreamRun, path: str) -> DataFrame:
    """Stream packet records from Parquet, using capture time as event time."""
    return clean_packets(run.read(path, SCHEMAS["packets"], times="ts"))


def packet_arrivals(run: StreamRun, path: str) -> DataFrame:
    """Stream packet records from Parquet, using arrival time at the monitor as event time."""
    records = run.read(path, SCHEMAS["packets"], times="arrived_at")
    return clean_packets(records, clock="arrived_at").drop("arrived_at")


def frames(run: StreamRun, path: str) -> DataFrame:
    """Stream packets from Parquet files of raw Ethernet frames."""
    return frame_packets(run.read(path, SCHEMAS["frames"], times="ts"))


def capture_rows(run: StreamRun, path: str) -> DataFrame:
    """Stream packets from Parquet files that contain one capture file per row."""
    return frame_packets(
        capture_records(run.read(path, SCHEMAS["capture_files"], times=capture_records))
    )


def capture_folder(run: StreamRun, path: str) -> DataFrame:
    """Stream packets from a directory into which a capture tool moves each pcap file after closing it."""

    def extract_timestamps(binary_files: DataFrame) -> DataFrame:
        return capture_records(binary_files.withColumnRenamed("content", "file_bytes"))

    capture_files = as_capture_files(
        run.read(path, _BINARY_FILE_SCHEMA, "binaryFile", extract_timestamps)
    )
    return frame_packets(capture_records(capture_files))


def _parse_valid_lines(run: StreamRun, lines: DataFrame) -> DataFrame:
    run.set_aside("bad_lines", bad_lines(lines))
    return line_packets(lines)


def _read_text_stream(
    run: StreamRun, path: str, add_timestamps: Callable[..., DataFrame]
) -> DataFrame:
    def extract_timestamps(text_df: DataFrame) -> DataFrame:
        return add_timestamps(text_df, "file_id").withColumnRenamed("received_at", "ts")

    return add_timestamps(run.read(path, "value string", "text", extract_timestamps))


def line_rows(run: StreamRun, path: str) -> DataFrame:
    """Parquet files of `address,length` lines, each with the time at which it was received."""
    return _parse_valid_lines(
        run, run.read(path, SCHEMAS["packet_lines"], times="received_at")
    )


def read_text_lines(run: StreamRun, path: str) -> DataFrame:
    """Read `received_at, line` from UTF-8 text files, timestamping each line with its file's arrival time."""
    return _read_text_stream(run, path, stamped_lines)


def read_log_lines(run: StreamRun, path: str) -> DataFrame:
    """Read `received_at, line` from UTF-8 text files in which each line starts with a timestamp."""
    return _read_text_stream(run, path, logged_lines)


def text_folder(run: StreamRun, path: str) -> DataFrame:
    """Text files of `address,length` lines. As in all feeds of lines, bad ones are set aside as `bad_lines`."""
    return _parse_valid_lines(run, read_text_lines(run, path))


def log_folder(run: StreamRun, path: str) -> DataFrame:
    """Text files of `address,length` lines with their times in front."""
    return _parse_valid_lines(run, read_log_lines(run, path))


FEEDS: dict[str, Feed] = {
    "packets": packet_records,
    "arrivals": packet_arrivals,
    "frames": frames,
    "capture-rows": capture_rows,
    "pcap": capture_folder,
    "line-rows": line_rows,
    "text": text_folder,
    "log": log_folder,
}
