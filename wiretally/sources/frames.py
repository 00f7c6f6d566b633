"""Decode raw Ethernet frames into packets."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wiretally.functions import ethernet
from wiretally.functions.evaluation import once


def with_addresses(frames_df: DataFrame) -> DataFrame:
    """Add `addresses` and the derived `host_ip` and `sender_ip`. All are null for non-IPv4 frames."""
    addresses = col("addresses")
    return (
        frames_df.withColumn("header", once(ethernet.network_header(col("frame"))))
        .withColumn("addresses", once(ethernet.ipv4_addresses(col("header"))))
        .withColumn("host_ip", ethernet.destination_address(addresses))
        .withColumn("sender_ip", ethernet.source_address(addresses))
        .drop("header")
    )


def filter_ipv4_frames(frames_df: DataFrame) -> DataFrame:
    """Return valid IPv4 frames with all input columns plus those added by `with_addresses`."""
    valid_df = frames_df.where(col("ts").isNotNull() & (col("wire_len") >= 0))
    return with_addresses(valid_df).where(col("addresses").isNotNull())


def frame_packets(frames_df: DataFrame) -> DataFrame:
    """Return `ts, host_ip, wire_len, sender_ip` for each IPv4 frame in batch or streaming input.

    A frame's full wire length is attributed to its destination, regardless of how much was
    captured. Null, too-short and non-IPv4 frames are silently dropped.
    """
    return filter_ipv4_frames(frames_df).select(
        "ts", "host_ip", "wire_len", "sender_ip"
    )
