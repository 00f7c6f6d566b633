"""Aggregate frames into flow records, similar to a router's flow export."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, lag, lit, timestamp_micros, unix_micros

from wiretally.functions import ethernet
from wiretally.functions.clock import SECOND_US
from wiretally.functions.evaluation import once
from wiretally.sources.frames import filter_ipv4_frames

FLOW_KEY = ["sender_ip", "host_ip", "protocol", "sender_port", "host_port"]


def _find_flow_starts(
    is_burst_start: np.ndarray, time_us: np.ndarray, active_us: int
) -> np.ndarray:
    """Return the start index of each flow, followed by the batch length.

    Each flow's start depends on the previous one, so the loop is vectorized across the batch's bursts.
    """
    elapsed_us = np.cumsum(
        np.where(is_burst_start, active_us, np.diff(time_us, prepend=0))
    )
    is_boundary = np.append(is_burst_start, True)
    current_starts = np.flatnonzero(is_burst_start)
    while len(current_starts):
        next_starts = elapsed_us.searchsorted(elapsed_us[current_starts] + active_us)
        current_starts = next_starts[~is_boundary[next_starts]]
        is_boundary[current_starts] = True
    return np.flatnonzero(is_boundary)


def _split_flows(
    batches: Iterator[pa.RecordBatch], active_us: int
) -> Iterator[pa.RecordBatch]:
    """Aggregate sorted packet batches into flows.

    The last flow of a batch may be incomplete, so it is carried over as the first row of the next batch.
    """
    carryover = []
    for batch in batches:
        rows = pa.concat_batches([*carryover, batch])
        is_burst_start = np.append(
            True, rows["after_silence"].to_numpy(zero_copy_only=False)[1:]
        )
        boundaries = _find_flow_starts(
            is_burst_start, rows["first_us"].to_numpy(), active_us
        )
        flows = {name: rows[name].take(boundaries[:-1]) for name in rows.schema.names}
        flows["last_us"] = rows["last_us"].take(boundaries[1:] - 1)
        flows |= {
            name: np.add.reduceat(rows[name].to_numpy(), boundaries[:-1])
            for name in ("packets", "bytes")
        }
        flows = pa.record_batch(flows, rows.schema)
        carryover = [flows[-1:]]
        yield flows[:-1]
    yield from carryover


def build_flow_records(
    frames: DataFrame, idle_timeout_s: int = 15, active_timeout_s: int = 60
) -> DataFrame:
    """Aggregate IPv4 frames into flows with the `FLOW_KEY` columns and `first_ts, last_ts, packets, bytes`.

    A packet starts a new flow after more than `idle_timeout_s` seconds of inactivity, or once the flow has
    lasted `active_timeout_s` seconds. Each boundary depends on the previous one, so a key's packets stream
    through a single task in time order, in batches of narrow rows. A high-volume host is still distributed
    across partitions by sender and port.
    """
    transport = col("transport")
    time_us = col("first_us")
    gap_us = time_us - lag(time_us).over(Window.partitionBy(*FLOW_KEY).orderBy(time_us))
    packets = (
        filter_ipv4_frames(frames)
        .withColumn("transport", once(ethernet.extract_ip_and_ports(col("frame"))))
        .withColumns(
            {"protocol": ethernet.protocol(transport), "first_us": unix_micros("ts")}
        )
        .withColumns(
            dict(zip(("sender_port", "host_port"), ethernet.extract_ports(transport)))
        )
        .select(
            *FLOW_KEY,
            time_us,
            time_us.alias("last_us"),
            lit(1).cast("bigint").alias("packets"),
            col("wire_len").alias("bytes"),
            coalesce(gap_us > idle_timeout_s * SECOND_US, lit(True)).alias(
                "after_silence"
            ),
        )
        .sortWithinPartitions(*FLOW_KEY, time_us)
    )
    return packets.mapInArrow(
        partial(_split_flows, active_us=active_timeout_s * SECOND_US), packets.schema
    ).select(
        *FLOW_KEY,
        timestamp_micros("first_us").alias("first_ts"),
        timestamp_micros("last_us").alias("last_ts"),
        "packets",
        "bytes",
    )
