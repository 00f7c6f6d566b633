"""Readers for rotated capture files in the classic pcap format.

Each record's offset depends on the previous record's length, so files are not splittable:
Spark distributes whole files across tasks, and each file is scanned once for record offsets.
Header fields and frames are then extracted from the Arrow buffer with vectorised operations.
Frames are decoded downstream with built-in expressions.
"""

import struct
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, length, sha2, timestamp_micros

STATUS_OK = "ok"

# Maps a file's first four bytes to its byte order and timestamp units per microsecond.
_MAGIC_NUMBERS = {
    bytes.fromhex("a1b2c3d4"): (">", 1),
    bytes.fromhex("d4c3b2a1"): ("<", 1),
    bytes.fromhex("a1b23c4d"): (">", 1000),
    bytes.fromhex("4d3cb2a1"): ("<", 1000),
}
_FILE_HEADER_BYTES = 24
_LINK_TYPE_OFFSET = 20
_ETHERNET = 1
_RECORD_HEADER_BYTES = 16
_CAPTURED_LEN_OFFSET = 8
_RECORDS_PER_BATCH = 100_000


def _find_record_offsets(content: memoryview, offsets: array) -> str:
    """Append the byte offset of each complete record to `offsets` and return the file's status."""
    size = len(content)
    if size < _FILE_HEADER_BYTES:
        return "too_short"
    if (magic := bytes(content[:4])) not in _MAGIC_NUMBERS:
        return "not_pcap"
    unpack_uint32 = struct.Struct(f"{_MAGIC_NUMBERS[magic][0]}I").unpack_from
    if unpack_uint32(content, _LINK_TYPE_OFFSET) != (_ETHERNET,):
        return "not_ethernet"

    offset = _FILE_HEADER_BYTES
    while offset + _RECORD_HEADER_BYTES <= size:
        (captured_len,) = unpack_uint32(content, offset + _CAPTURED_LEN_OFFSET)
        next_offset = offset + _RECORD_HEADER_BYTES + captured_len
        if next_offset > size:
            break
        offsets.append(offset)
        offset = next_offset
    return STATUS_OK if offset == size else "truncated"


class _PcapRecords:
    """The complete records in a batch of files, stored as arrays with one entry per record."""

    def __init__(self, files: pa.Array):
        files = files.cast(pa.large_binary())
        _, offsets_buffer, self._buffer = files.buffers()
        file_offsets = np.frombuffer(
            offsets_buffer, np.int64, len(files) + 1, 8 * files.offset
        )
        buffer_view = memoryview(self._buffer)

        self.statuses = []
        record_offsets = array("q")
        cumulative_counts = [0]
        formats = []
        for start, end in zip(file_offsets[:-1].tolist(), file_offsets[1:].tolist()):
            content = buffer_view[start:end]
            self.statuses.append(_find_record_offsets(content, record_offsets))
            cumulative_counts.append(len(record_offsets))
            formats.append(_MAGIC_NUMBERS.get(bytes(content[:4]), ("<", 1)))

        self.per_file = np.diff(cumulative_counts)
        self.file_index = np.repeat(np.arange(len(files)), self.per_file)
        self.record_no = np.arange(1, len(record_offsets) + 1) - np.take(
            cumulative_counts, self.file_index
        )
        record_starts = (
            np.frombuffer(record_offsets, np.int64) + file_offsets[self.file_index]
        )
        byte_orders, units_per_us = (np.take(f, self.file_index) for f in zip(*formats))
        seconds, subseconds, captured_len, self.wire_len = self._headers(
            record_starts, byte_orders == ">"
        )
        self.ts_ns = seconds * 10**9 + subseconds * (1000 // units_per_us)
        frame_starts = record_starts + _RECORD_HEADER_BYTES
        self._frame_bounds = np.column_stack(
            [frame_starts, frame_starts + captured_len]
        )

    def _headers(
        self, record_starts: np.ndarray, is_big_endian: np.ndarray
    ) -> np.ndarray:
        if not len(record_starts):
            return np.empty((4, 0), np.int64)
        raw_bytes = np.frombuffer(self._buffer, np.uint8)
        headers = np.lib.stride_tricks.sliding_window_view(
            raw_bytes, _RECORD_HEADER_BYTES
        )[record_starts]
        fields = np.where(
            is_big_endian[:, None], headers.view(">u4"), headers.view("<u4")
        )
        return fields.astype(np.int64).T

    def frames(self, record_slice: slice) -> pa.Array:
        """Return the captured bytes of the selected records, skipping the gaps between frames."""
        offsets = self._frame_bounds[record_slice].ravel()
        buffers = [None, pa.py_buffer(offsets), self._buffer]
        frames_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )
        return frames_and_gaps.take(np.arange(0, len(frames_and_gaps), 2))


def _split_files_into_records(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        file_ids = batch["file_id"]
        frame_type = batch["file_bytes"].type
        records = _PcapRecords(batch["file_bytes"])
        numeric_columns = {
            name: getattr(records, name) for name in ("record_no", "ts_ns", "wire_len")
        }
        for start in range(0, len(records.ts_ns), _RECORDS_PER_BATCH):
            record_slice = slice(start, start + _RECORDS_PER_BATCH)
            record_file_ids = file_ids.take(records.file_index[record_slice])
            yield pa.record_batch(
                {
                    "file_id": record_file_ids,
                    "damage": pa.nulls(len(record_file_ids), pa.string()),
                }
                | {
                    name: values[record_slice]
                    for name, values in numeric_columns.items()
                }
                | {"frame": records.frames(record_slice).cast(frame_type)}
            )
        if corrupt_indices := [
            index
            for index, status in enumerate(records.statuses)
            if status != STATUS_OK
        ]:
            yield pa.record_batch(
                {"file_id": file_ids, "damage": records.statuses}
                | {name: pa.nulls(len(batch), pa.int64()) for name in numeric_columns}
                | {"frame": pa.nulls(len(batch), frame_type)}
            ).take(corrupt_indices)


def _summarise_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        records = _PcapRecords(batch["file_bytes"])
        first_us = np.full(len(batch), np.iinfo(np.int64).max)
        last_us = np.zeros(len(batch), np.int64)
        np.minimum.at(first_us, records.file_index, records.ts_ns // 1000)
        np.maximum.at(last_us, records.file_index, records.ts_ns // 1000)
        yield pa.record_batch(
            {
                "file_id": batch["file_id"],
                "digest": batch["digest"],
                "status": records.statuses,
                "records": records.per_file,
                "first_us": pa.array(first_us, mask=records.per_file == 0),
                "last_us": pa.array(last_us, mask=records.per_file == 0),
            }
        )


def _get_file_id_type(files: DataFrame) -> str:
    return files.schema["file_id"].dataType.simpleString()


def read_capture_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files in a folder as `file_id, file_bytes`, using each path as the ID."""
    return as_capture_files(spark.read.format("binaryFile").load(folder))


def as_capture_files(binary_files_df: DataFrame) -> DataFrame:
    """Map batch or streaming rows from Spark's `binaryFile` source to `file_id, file_bytes`."""
    return binary_files_df.select(
        col("path").alias("file_id"), col("content").alias("file_bytes")
    )


def parse_records_with_errors(files: DataFrame) -> DataFrame:
    """Return `capture_records` with `ts_ns`, plus an error row (only `file_id` and `damage`) per invalid file."""
    schema = (
        f"file_id {_get_file_id_type(files)}, damage string, record_no long, ts_ns long, wire_len long, "
        "frame binary"
    )
    return (
        files.select("file_id", "file_bytes")
        .mapInArrow(_split_files_into_records, schema)
        .select(
            "file_id",
            "record_no",
            timestamp_micros(expr("ts_ns DIV 1000")).alias("ts"),
            "wire_len",
            length("frame").cast("bigint").alias("captured_len"),
            "frame",
            "ts_ns",
            "damage",
        )
    )


def filter_complete_records(parsed_df: DataFrame) -> DataFrame:
    """Return the complete records from the output of `parse_records_with_errors`."""
    return parsed_df.where(col("damage").isNull()).drop("ts_ns", "damage")


def get_corrupt_captures(parsed_df: DataFrame) -> DataFrame:
    """Return `file_id, damage` for each invalid file reported by `parse_records_with_errors`."""
    return parsed_df.where(col("damage").isNotNull()).select("file_id", "damage")


def capture_records(files: DataFrame) -> DataFrame:
    """Return one row per complete record in each readable Ethernet capture, skipping other files."""
    return filter_complete_records(parse_records_with_errors(files))


def summarise_captures(files: DataFrame) -> DataFrame:
    """Return one row per file with its status, complete record count, time range and SHA-256.

    The status is `too_short`, `not_pcap`, `not_ethernet`, `truncated` or `ok`.
    """
    schema = (
        f"file_id {_get_file_id_type(files)}, digest string, status string, records long, "
        "first_us long, last_us long"
    )
    return (
        files.select("file_id", sha2("file_bytes", 256).alias("digest"), "file_bytes")
        .mapInArrow(_summarise_files, schema)
        .select(
            "file_id",
            "status",
            "records",
            timestamp_micros("first_us").alias("first_ts"),
            timestamp_micros("last_us").alias("last_ts"),
            "digest",
        )
    )
