"""Read and clean the statistics table written by legacy monitors.

Those monitors used 32-bit totals that can overflow, stored no packet count and wrote
duplicate rows when replaying a batch.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, floor, try_divide, when

from wiretally.sources.tables import read_table

_MAX_PACKETS = 10**12
_WRAP_BYTES = 2**32


def _unrounded_packet_count() -> Column:
    return try_divide("traffic_consumed", "average_speed")


def _is_valid_row() -> Column:
    packet_count = _unrounded_packet_count()
    return (
        col("host_ip").isNotNull()
        & (packet_count >= 0.5)
        & (packet_count < _MAX_PACKETS + 0.5)
        & col("time_stamp").rlike(r"\A[0-9]{1,13}\z")
    )


def clean_history(history_df: DataFrame, keep_replays: bool = False) -> DataFrame:
    """Return `host_ip, end_ms, instant_ms, bytes, packets, wrapped` for each valid row.

    `instant_ms` is the window's last millisecond, used to assign it to an hour or day.
    Set `keep_replays` to skip the deduplication shuffle when duplicates cannot affect the result.
    """
    valid_df = history_df.where(_is_valid_row())
    if not keep_replays:
        valid_df = valid_df.distinct()
    end_ms = col("time_stamp").try_cast("bigint")
    total_bytes = col("traffic_consumed").cast("bigint")
    return valid_df.select(
        "host_ip",
        end_ms.alias("end_ms"),
        (end_ms - 1).alias("instant_ms"),
        when(total_bytes < 0, total_bytes + _WRAP_BYTES)
        .otherwise(total_bytes)
        .alias("bytes"),
        floor(_unrounded_packet_count() + 0.5).alias("packets"),
        (total_bytes < 0).alias("wrapped"),
    )


def filter_invalid_history(history_df: DataFrame) -> DataFrame:
    """Return the rows rejected by `clean_history`, unchanged."""
    return history_df.where(~_is_valid_row().eqNullSafe(True))


def read_clean_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `stats_history` from `data_dir` and apply `clean_history`."""
    return clean_history(read_table(spark, data_dir, "stats_history"))
