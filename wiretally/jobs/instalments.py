"""Incremental statistics loads that handle late-arriving packets.

Packets are batched by arrival time and loaded oldest first. Each batch is merged into the
event-time windows it affects and committed together with a high-water mark.
"""

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_millis

from wiretally.functions.clock import HOUR_MS, floor_to_multiple, window_end_ms
from wiretally.operators.traffic import packet_aggregates, rollup_aggregates
from wiretally.storage.versioned import VersionedTable
from wiretally.storage.workspace import create_workspace, materialize_to_parquet

_SCHEMA = "host_ip string, end_ms bigint, bytes bigint, packets bigint, loads bigint"
_PARTITION_MS = 6 * HOUR_MS
_LOADED_UNTIL = "loaded_until_ms"


def _partition() -> Column:
    return floor_to_multiple(col("end_ms") - 1, _PARTITION_MS)


def _aggregate_windows(windows: DataFrame) -> DataFrame:
    return windows.groupBy("host_ip", "end_ms").agg(
        *rollup_aggregates(), F.sum("loads").alias("loads")
    )


def incremental_statistics_table(spark: SparkSession, location: str) -> VersionedTable:
    """Return the table of window totals, where `loads` counts the batches that contributed to each window."""
    return VersionedTable(spark, location, _SCHEMA, _partition(), "orc")


def load_instalments(
    packets: DataFrame,
    table: VersionedTable,
    until_ms: int | None,
    batch_interval_s: int = 6 * 3600,
    width_s: int = 10,
) -> list[int]:
    """Upsert pending batches into `table` and return their end times.

    Each batch is loaded only once, so `until_ms` must be a time up to which arrivals are complete.
    Batches ending after it are deferred to a later run. Pass None only if no more packets will arrive.
    """
    table.create_if_absent()
    batch_end = window_end_ms("arrived_at", batch_interval_s)
    if (loaded_until_ms := table.notes().get(_LOADED_UNTIL)) is not None:
        packets = packets.where(
            col("arrived_at") >= timestamp_millis(lit(loaded_until_ms))
        )
    if until_ms is not None:
        packets = packets.where(batch_end <= until_ms)

    # Aggregate all batches in one pass over the packets; each upsert then reads only its own totals.
    totals = packets.groupBy(
        "host_ip",
        window_end_ms("ts", width_s).alias("end_ms"),
        batch_end.alias("instalment"),
    ).agg(*packet_aggregates(), lit(1).alias("loads"))
    pending = materialize_to_parquet(
        totals, create_workspace(table.spark, "instalments"), partition_by="instalment"
    )
    partitions_by_batch = defaultdict(list)
    for end_ms, partition in (
        pending.select("instalment", _partition()).distinct().collect()
    ):
        partitions_by_batch[end_ms].append(str(partition))

    for end_ms in sorted(partitions_by_batch):
        batch = pending.where(col("instalment") == end_ms)
        table.upsert(
            batch,
            _aggregate_windows,
            partitions_by_batch[end_ms],
            notes={_LOADED_UNTIL: end_ms},
        )
    return sorted(partitions_by_batch)
