"""Write frames as classic pcap files (little-endian, nanosecond timestamps, Ethernet link type)."""

import hashlib
import struct
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import from_json, to_json

from wiretally.storage.files import Files

# Magic number, version 2.4, zeroed time zone and accuracy fields, default snap length, Ethernet link type.
_FILE_HEADER = struct.pack("<IHHiIII", 0xA1B23C4D, 2, 4, 0, 0, 262_144, 1)
_FILE_STATS_SCHEMA = "path string, records bigint, wire_bytes bigint, first_ns bigint, last_ns bigint, body_sha256 string"


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    if location.startswith("file:"):
        return LocalFileSystem(), location.removeprefix("file:")
    return FileSystem.from_uri(location)


def _encode_records(batch: pa.RecordBatch) -> pa.Buffer:
    frames = batch["frame"].cast(pa.large_binary())
    header_fields = [
        *np.divmod(batch["ts_ns"].to_numpy(), 10**9),
        pc.binary_length(frames),
        batch["wire_len"],
    ]
    headers = np.column_stack(header_fields).astype("<u4")
    headers = pa.Array.from_buffers(
        pa.binary(16), len(headers), [None, pa.py_buffer(headers)]
    )
    encoded = pc.binary_join_element_wise(
        headers.cast(frames.type), frames, pa.scalar(b"", frames.type)
    )
    return encoded.buffers()[2][: encoded.total_values_length]


def _write_file(batches: Iterable[pa.RecordBatch], key: str, output_dir: str) -> dict:
    """Write a pcap file and return its stats, using a temporary name so failed tasks expose no partial file."""
    fs, directory = _resolve_filesystem(output_dir)
    tmp_path = f"{directory}/_draft-{uuid.uuid4().hex}"
    hasher = hashlib.sha256()
    stats = {"records": 0, "wire_bytes": 0}
    with fs.open_output_stream(tmp_path) as stream:
        stream.write(_FILE_HEADER)
        for batch in batches:
            stream.write(encoded := _encode_records(batch))
            hasher.update(encoded)
            stats["records"] += len(batch)
            stats["wire_bytes"] += pc.sum(batch["wire_len"]).as_py()
            stats.setdefault("first_ns", batch["ts_ns"][0].as_py())
            stats["last_ns"] = batch["ts_ns"][-1].as_py()
    filename = hashlib.sha256(key.encode() + hasher.digest()).hexdigest()[:32] + ".pcap"
    if fs.get_file_info(f"{directory}/{filename}").type == FileType.NotFound:
        fs.move(tmp_path, f"{directory}/{filename}")
    else:
        fs.delete_file(tmp_path)
    return {
        "key": key,
        "path": f"{output_dir}/{filename}",
        **stats,
        "body_sha256": hasher.hexdigest(),
    }


def write_captures(
    records: DataFrame, key_cols: list[str], tiebreak_cols: list[str], output_dir: str
) -> DataFrame:
    """Write `ts_ns, wire_len, frame` records to one pcap file per key, sorted by time and then `tiebreak_cols`.

    Files are written lazily, when the returned DataFrame is evaluated. It contains each file's `key_cols`,
    `path` and stats. File names are derived from the key and content, so writes are idempotent.
    A single task streams each file to disk, holding only one batch in memory at a time.
    """
    files = Files(records.sparkSession, output_dir)
    files.make_folder(output_dir := files.absolute(output_dir))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def split_by_key() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                run_ends = pc.run_end_encode(batch["key"]).run_ends.to_pylist()
                yield from (
                    batch[start:end] for start, end in zip([0, *run_ends], run_ends)
                )

        for key, key_batches in groupby(
            split_by_key(), lambda chunk: chunk["key"][0].as_py()
        ):
            yield pa.RecordBatch.from_pylist(
                [_write_file(key_batches, key, output_dir)]
            )

    return (
        records.withColumn("key", to_json(F.struct(*key_cols)))
        .repartition("key")
        .sortWithinPartitions("key", "ts_ns", *tiebreak_cols)
        .select("key", "ts_ns", "wire_len", "frame")
        .mapInArrow(write_partition, f"key string, {_FILE_STATS_SCHEMA}")
        .withColumn("key", from_json("key", records.select(*key_cols).schema))
        .select("key.*", "*")
        .drop("key")
    )


def with_file_bytes(file_listing: DataFrame) -> DataFrame:
    """Read the files in a `file_id, path` listing on the executors and return `file_id, file_bytes`."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
            fs, path = _resolve_filesystem(row["path"][0].as_py())
            with fs.open_input_stream(path) as stream:
                yield pa.record_batch(
                    {"file_id": row["file_id"], "file_bytes": [stream.read()]}
                )

    return file_listing.mapInArrow(
        read_partition,
        f"file_id {file_listing.schema['file_id'].dataType.simpleString()}, file_bytes binary",
    )
