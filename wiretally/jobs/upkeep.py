"""Maintenance jobs for stored statistics: legacy table repair and hourly rollups to limit table size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from wiretally.functions.clock import (
    DAY_MS,
    HOUR_MS,
    SECOND_MS,
    floor_to_multiple,
    bucket_index,
)
from wiretally.operators.history import merge_partial_windows
from wiretally.operators.traffic import rollup_aggregates
from wiretally.sources.history import filter_invalid_history, clean_history
from wiretally.storage.versioned import VersionedTable, published

DETAIL_S = 10
HOURLY_S = HOUR_MS // SECOND_MS

_TIERED_SCHEMA = (
    "width_s int, end_ms bigint, host_ip string, bytes bigint, packets bigint"
)
_HISTORY_COPIED_KEY = "history_copied"


def repair_history(
    history: DataFrame, location: str, quarantine_location: str
) -> DataFrame:
    """Migrate legacy statistics to an ORC table with 64-bit totals and packet counts."""
    published(filter_invalid_history(history), quarantine_location)
    return published(
        merge_partial_windows(clean_history(history)), location, file_format="orc"
    )


def tiered_statistics(spark: SparkSession, location: str) -> VersionedTable:
    """Return the table of mixed-granularity window totals, partitioned by window width and UTC day."""
    partition = concat_ws("_", "width_s", bucket_index(col("end_ms") - 1, DAY_MS))
    return VersionedTable(spark, location, _TIERED_SCHEMA, partition, "orc")


def _aggregate_windows(windows: DataFrame) -> DataFrame:
    return windows.groupBy("width_s", "end_ms", "host_ip").agg(*rollup_aggregates())


def copy_detail(history: DataFrame, table: VersionedTable) -> None:
    """Upsert valid history rows into a `tiered_statistics` table, unless they were already copied."""
    if _HISTORY_COPIED_KEY not in table.notes():
        detail = clean_history(history).withColumn("width_s", lit(DETAIL_S))
        table.upsert(detail, _aggregate_windows, notes={_HISTORY_COPIED_KEY: True})


def roll_up_old_detail(table: VersionedTable, retention_days: int = 2) -> None:
    """Roll up all but the latest `retention_days` of a `tiered_statistics` table into hourly totals.

    Only days that still have detail rows are read. The hourly totals replace those rows atomically,
    so the table's totals stay correct if the job is interrupted.
    """
    partitions = [tuple(map(int, name.split("_"))) for name in table.folders()]
    cutoff_day = max((day for _, day in partitions), default=0) - retention_days
    days = [
        day for width_s, day in partitions if width_s == DETAIL_S and day <= cutoff_day
    ]
    if not days:
        return
    affected_partitions = [
        f"{width_s}_{day}" for day in days for width_s in (DETAIL_S, HOURLY_S)
    ]
    hourly_windows = table.read(affected_partitions).withColumns(
        {
            "width_s": lit(HOURLY_S),
            "end_ms": floor_to_multiple(col("end_ms") - 1, HOUR_MS) + HOUR_MS,
        }
    )
    table.replace(_aggregate_windows(hourly_windows), drop=affected_partitions)
