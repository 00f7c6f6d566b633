"""Per-host traffic aggregations over metered packets.

A *tick* is one host's byte and packet totals for one second, labelled with the end of that second.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    count,
    desc,
    explode,
    first,
    get,
    greatest,
    lit,
    percentile_approx,
    row_number,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    unix_millis,
    when,
)

from wiretally.functions.clock import (
    HOUR_MS,
    floor_to_multiple,
    bucket_index,
    window_end_ms,
)
from wiretally.operators.skew import explode_time_buckets, range_sum

# Lower bounds of the standard Ethernet size bins, in bytes. The last bin holds jumbo frames.
SIZE_BINS = (0, 65, 128, 256, 512, 1024, 1519)

_BURSTS_PER_BUCKET = 50


def packet_aggregates() -> list[Column]:
    """Return the `bytes` and `packets` aggregate expressions for packet-level rows."""
    return [F.sum("wire_len").alias("bytes"), count("wire_len").alias("packets")]


def rollup_aggregates() -> list[Column]:
    """Return the `bytes` and `packets` aggregate expressions for pre-aggregated rows."""
    return [F.sum("bytes").alias("bytes"), F.sum("packets").alias("packets")]


def aggregate_by_window(packets: DataFrame, width_s: int) -> DataFrame:
    """Return `host_ip, end_ms, bytes, packets` for each non-empty, epoch-aligned tumbling window."""
    end_ms = window_end_ms("ts", width_s).alias("end_ms")
    return packets.groupBy("host_ip", end_ms).agg(*packet_aggregates())


def ticks(packets: DataFrame) -> DataFrame:
    """Aggregate packets into `host_ip, tick_ms, bytes, packets`, omitting seconds with no traffic.

    Packets are partially aggregated before the shuffle, and even the busiest host ends up
    with at most one row per second.
    """
    return aggregate_by_window(packets, 1).withColumnRenamed("end_ms", "tick_ms")


def rank_hosts_per_hour(packets: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` hosts by bytes received per UTC hour, with their share of the hourly total."""
    hour_ms = floor_to_multiple(unix_millis("ts"), HOUR_MS).alias("hour_ms")
    host_totals = packets.groupBy(hour_ms, "host_ip").agg(*packet_aggregates())
    # Include the hourly total as a row with a null host, which always ranks first. Spark
    # applies the rank filter in every task before shuffling by hour.
    with_hourly_total = (
        host_totals.withColumn("host_ip", explode(array("host_ip", lit(None))))
        .groupBy("hour_ms", "host_ip")
        .agg(*rollup_aggregates())
    )
    rank_window = Window.partitionBy("hour_ms").orderBy(
        desc("bytes"), asc_nulls_first("host_ip")
    )
    return (
        with_hourly_total.withColumn("rank", row_number().over(rank_window))
        .where(col("rank") <= top_n + 1)
        .withColumn("share", try_divide("bytes", first("bytes").over(rank_window)))
        .withColumn("place", col("rank") - 1)
        .where(col("place") > 0)
        .select("hour_ms", "place", "host_ip", "bytes", "packets", "share")
    )


def find_peak_bursts(packets: DataFrame, burst_us: int = 100_000) -> DataFrame:
    """Find each host's interval `(burst_end - burst_us, burst_end]` with the most bytes.

    Ties go to the earliest interval. Traffic is aggregated per microsecond and partitioned into
    short time buckets, which bounds the rows a task must sort together at any packet rate.
    """
    bucket_us = burst_us * _BURSTS_PER_BUCKET
    bucket_window = Window.partitionBy("block", "host_ip").orderBy("at_us")
    bursts = (
        packets.groupBy("host_ip", unix_micros("ts").alias("at_us"))
        .agg(*packet_aggregates())
        .withColumn(
            "block", explode_time_buckets("at_us", bucket_us, after=burst_us - 1)
        )
        .withColumns(
            {
                metric: range_sum(metric, bucket_window, 1 - burst_us, 0)
                for metric in ("bytes", "packets")
            }
        )
        .where(col("block") == bucket_index("at_us", bucket_us))
    )
    peak_burst = F.max(struct("bytes", (-col("at_us")).alias("earliness"), "packets"))
    return (
        bursts.groupBy("host_ip")
        .agg(peak_burst.alias("best"))
        .select(
            "host_ip",
            timestamp_micros(-col("best.earliness")).alias("burst_end"),
            "best.bytes",
            "best.packets",
        )
    )


def compute_size_histogram(
    packets: DataFrame, bins: tuple[int, ...] = SIZE_BINS
) -> DataFrame:
    """Compute a packet size histogram per host, with each bin's share of the host's packets."""
    bin_start = greatest(
        lit(0), *(when(col("wire_len") >= edge, edge) for edge in bins)
    )
    host_packet_count = F.sum("packets").over(Window.partitionBy("host_ip"))
    return (
        packets.groupBy("host_ip", bin_start.alias("size_from"))
        .agg(*packet_aggregates())
        .withColumn("share", col("packets") / host_packet_count)
        .select("host_ip", "size_from", "packets", "bytes", "share")
    )


def estimate_size_quantiles(
    packets: DataFrame, relative_error: float = 0.002
) -> DataFrame:
    """Estimate each host's median, 90th and 99th percentile packet size using mergeable sketches."""
    percentiles = (50, 90, 99)
    size_quantiles = percentile_approx(
        "wire_len", [p / 100 for p in percentiles], int(1 / relative_error)
    )
    return (
        packets.groupBy("host_ip")
        .agg(count("*").alias("packets"), size_quantiles.alias("sizes"))
        .withColumns(
            {
                f"p{percentile}": get("sizes", i)
                for i, percentile in enumerate(percentiles)
            }
        )
        .drop("sizes")
    )


def aggregate_by_feed(feeds: dict[str, DataFrame]) -> DataFrame:
    """Aggregate per host into one `<feed>_bytes` column per feed and a total `packets` count."""
    tagged_feeds = (
        packets.select("host_ip", "wire_len", lit(name).alias("feed"))
        for name, packets in feeds.items()
    )
    feed_bytes = (
        F.sum(when(col("feed") == name, col("wire_len")).otherwise(0)).alias(
            f"{name}_bytes"
        )
        for name in feeds
    )
    all_packets = reduce(DataFrame.unionByName, tagged_feeds)
    return all_packets.groupBy("host_ip").agg(*feed_bytes, count("*").alias("packets"))
