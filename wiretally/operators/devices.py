"""Data quality reports for capture devices: gaps, late data, and corrupt or duplicate files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    inline,
    lag,
    lit,
    nullif,
    struct,
    unix_micros,
    when,
)

from wiretally.functions.clock import SECOND_US, bucket_index
from wiretally.operators.skew import join_summary
from wiretally.operators.spreading import spread
from wiretally.storage.workspace import checkpoint_reliably

_ARRIVAL_BUCKET_US = 60 * SECOND_US


def find_capture_gaps(records: DataFrame, threshold_s: int = 900) -> DataFrame:
    """Find gaps longer than `threshold_s` between consecutive records from a device.

    No such gap fits inside a time slot of that length, so each slot is first aggregated to its
    earliest and latest timestamp and only the slots are sorted.
    """
    threshold_us = threshold_s * SECOND_US
    slot = bucket_index(unix_micros("ts"), threshold_us).alias("slot")
    return (
        records.where(col("ts").isNotNull())
        .groupBy("device", slot)
        .agg(F.min("ts").alias("gap_end"), F.max("ts").alias("last_ts"))
        .withColumn(
            "gap_start",
            lag("last_ts").over(Window.partitionBy("device").orderBy("slot")),
        )
        .withColumn("gap_us", unix_micros("gap_end") - unix_micros("gap_start"))
        .where(col("gap_us") > threshold_us)
        .select("device", "gap_start", "gap_end", "gap_us")
    )


def _with_prior_max_event_time(arrivals: DataFrame) -> DataFrame:
    """Add the maximum event time among strictly earlier arrivals from the same device.

    The running maximum is computed separately within and across one-minute buckets, so a
    high-volume device is distributed over as many tasks as there are buckets. Packets are shuffled once.
    """
    bucket_key = ["block", "device"]
    arrivals = arrivals.withColumn(
        "block", bucket_index("arrived_us", _ARRIVAL_BUCKET_US)
    )

    def prior_max(window):
        return F.max("ts_us").over(window.rangeBetween(Window.unboundedPreceding, -1))

    bucket_summary = (
        arrivals.groupBy(*bucket_key)
        .agg(F.max("ts_us").alias("ts_us"))
        .select(
            *bucket_key,
            prior_max(Window.partitionBy("device").orderBy("block")).alias("carry_us")
        )
    )
    max_within_bucket = prior_max(Window.partitionBy(*bucket_key).orderBy("arrived_us"))
    joined = spread(arrivals, *bucket_key).join(bucket_summary, bucket_key)
    return joined.withColumn(
        "newest_before_us", greatest(max_within_bucket, "carry_us")
    )


def profile_lateness(
    packets: DataFrame, watermark_delays_s: Sequence[int] = (1, 10, 60, 600, 3600)
) -> DataFrame:
    """Measure the traffic that would be dropped as late, per device and watermark delay."""
    arrivals = packets.select(
        "device",
        unix_micros("arrived_at").alias("arrived_us"),
        unix_micros("ts").alias("ts_us"),
        "wire_len",
    )

    def aggregate_late_traffic(delay_s: int):
        is_late = col("newest_before_us") - col("ts_us") > delay_s * SECOND_US
        return struct(
            lit(delay_s).alias("wait_s"),
            count("*").alias("packets"),
            count_if(is_late).alias("late_packets"),
            F.sum(when(is_late, col("wire_len")).otherwise(0)).alias("late_bytes"),
        )

    return (
        _with_prior_max_event_time(arrivals)
        .groupBy("device")
        .agg(array(*map(aggregate_late_traffic, watermark_delays_s)).alias("losses"))
        .select("device", inline("losses"))
    )


def audit_captures(summaries: DataFrame) -> DataFrame:
    """Flag duplicate files with `copy_of`: the lowest file ID with the same digest, null for the original."""
    summaries = checkpoint_reliably(summaries)
    originals = summaries.groupBy("digest").agg(F.min("file_id").alias("original"))
    return (
        join_summary(summaries, originals, ["digest"])
        .withColumn("copy_of", nullif(col("original"), col("file_id")))
        .drop("digest", "original")
    )
