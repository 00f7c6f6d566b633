"""Track each device's heavy-hitter hosts using a fixed number of counters.

Uses the Misra-Gries summary, merged as in Agarwal et al., "Mergeable Summaries" (2012). With
`k` counters, it never overestimates, and underestimates by at most `1 / (k + 1)` of the
device's bytes, regardless of packet order or batching.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    desc,
    explode,
    lit,
    row_number,
    when,
)

from wiretally.sinks.tables import create_upsert_writer
from wiretally.storage.versioned import VersionedTable
from wiretally.streaming.runs import StreamRun


def get_counter_table(spark: SparkSession, location: str) -> VersionedTable:
    """Return the table of per-device counters. Rows with a null `host_ip` hold each device's exact total."""
    return VersionedTable(
        spark, location, "device string, host_ip string, bytes bigint"
    )


def _aggregate_counters(packets: DataFrame) -> DataFrame:
    host_totals = packets.groupBy("device", "host_ip").agg(
        F.sum("wire_len").alias("bytes")
    )
    return host_totals.withColumn("host_ip", explode(array("host_ip", lit(None))))


def merge_counters(rows: DataFrame, counters: int) -> DataFrame:
    """Sum the counts, keep each device's top `counters` hosts, and subtract the largest evicted count from each.

    The device total always ranks first. Spark applies the rank filter before shuffling by device.
    """
    device_window = Window.partitionBy("device")
    rank = row_number().over(
        device_window.orderBy(desc("bytes"), asc_nulls_first("host_ip"))
    )
    max_evicted_bytes = F.max(
        when(col("rank") == counters + 2, col("bytes")).otherwise(0)
    )
    is_total = col("host_ip").isNull()
    decrement = when(is_total, 0).otherwise(max_evicted_bytes.over(device_window))
    return (
        rows.groupBy("device", "host_ip")
        .agg(F.sum("bytes").alias("bytes"))
        .withColumn("rank", rank)
        .where(col("rank") <= counters + 2)
        .select("device", "host_ip", (col("bytes") - decrement).alias("bytes"))
        .where(col("bytes") > 0)
    )


def start_heavy_hosts(
    run: StreamRun, packets: DataFrame, table: VersionedTable, counters: int = 500
) -> None:
    """Start a query that merges each micro-batch of packets into a table from `get_counter_table`."""
    merge_fn = partial(merge_counters, counters=counters)
    projected_df = packets.select("device", "host_ip", "wire_len")
    run.start(
        "heavy_hosts",
        create_upsert_writer(
            projected_df, table, merge_fn, reduce_batch=_aggregate_counters
        ),
    )


def heavy_hosts(counters: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Return the hosts whose `est_bytes` is at least `min_share` of their `device_bytes`."""
    device_bytes = F.max("bytes").over(Window.partitionBy("device"))
    return (
        counters.withColumn("device_bytes", device_bytes)
        .where(
            col("host_ip").isNotNull()
            & (col("bytes") >= col("device_bytes") * min_share)
        )
        .withColumnRenamed("bytes", "est_bytes")
    )
