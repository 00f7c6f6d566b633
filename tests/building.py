"""Helpers for building small test inputs. Timestamps are in microseconds since the epoch."""

import struct
import uuid
from collections.abc import Iterable, Sequence
from ipaddress import IPv4Address
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wiretally.sources.tables import SCHEMAS

MILLISECOND = 1_000
SECOND = 1_000_000
HOUR = 3_600 * SECOND
DAY = 24 * HOUR

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def arrow_table(name: str, rows: Iterable[tuple]) -> pa.Table:
    fields = (column.split() for column in SCHEMAS[name].split(","))
    row_type = pa.struct(
        [(field, _ARROW_TYPES[data_type]) for field, data_type in fields]
    )
    return pa.Table.from_struct_array(pa.array(list(rows), row_type))


def table(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, rows))


def write_tables(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write every table to `data_dir` as Parquet. Omitted tables are written with no rows."""
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def land(data_dir: Path, name: str, rows: Iterable[tuple]) -> str:
    """Atomically add one Parquet file to table `name` in `data_dir` and return the table's path."""
    path = data_dir / f"{name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(name, rows), path / "_landing")
    (path / "_landing").rename(path / f"{uuid.uuid4().hex}.parquet")
    return str(path)


def delete_last_commit(checkpoint: Path) -> None:
    """Simulate a streaming query failing after writing its last batch but before committing it."""
    last_batch_id = max(
        int(path.name)
        for path in (checkpoint / "commits").iterdir()
        if path.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (checkpoint / "commits" / name).unlink(missing_ok=True)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first."""
    rows = map(tuple, df.select(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def packet(
    ts: int | None,
    host: str | None,
    length: int | None,
    version: int | None = 4,
    device: str = "eth0",
    delay: int = 0,
) -> tuple:
    return ts, host, version, length, device, (ts or 0) + delay


def with_setting_ids(*settings: tuple) -> list[tuple]:
    """Prepend a 1-based `setting_id` to each `(host_ip, limit_type, limit_value, period_s)` row."""
    return [(setting_id, *row) for setting_id, row in enumerate(settings, 1)]


def frame(
    dst_ip: str,
    src_ip: str = "192.0.2.1",
    tags: Sequence[int] = (),
    ether_type: int = 0x0800,
) -> bytes:
    """Build an Ethernet frame truncated after its IP header, which declares a total length of 1500."""
    vlan_headers = b"".join(struct.pack(">HH", tag, 0x0800) for tag in tags)
    ip_header = bytes.fromhex("450005dc0000000040060000")
    addresses = IPv4Address(src_ip).packed + IPv4Address(dst_ip).packed
    return (
        bytes(12) + vlan_headers + struct.pack(">H", ether_type) + ip_header + addresses
    )


def capture(
    records: Iterable[tuple[int, int, bytes]],
    byte_order: str = "<",
    nanoseconds: bool = False,
    link_type: int = 1,
) -> bytes:
    """Build a classic pcap file from `(ts, wire_len, frame)` records."""
    magic = 0xA1B23C4D if nanoseconds else 0xA1B2C3D4
    parts = [struct.pack(f"{byte_order}IHHiIII", magic, 2, 4, 0, 0, 65536, link_type)]
    for ts, wire_len, frame_bytes in records:
        seconds, fraction = divmod(ts, SECOND)
        fraction = fraction * 1000 + 999 if nanoseconds else fraction
        parts += [
            struct.pack(
                f"{byte_order}4I", seconds, fraction, len(frame_bytes), wire_len
            ),
            frame_bytes,
        ]
    return b"".join(parts)


def make_alert_message(
    host: str,
    tick_ms: int,
    label: str = "LimitExceeded",
    fact: int = 9,
    alert_id: int = 0,
) -> str:
    """Build an alert message in the legacy monitor's format, with a synthetic UUID."""
    return (
        f"{uuid.UUID(int=alert_id)} {label} for {host} {tick_ms} ms "
        f"FactValue={fact}, ThresholdValue=1.25E7, Period = -5"
    )
