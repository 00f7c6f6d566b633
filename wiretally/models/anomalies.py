"""Detect windows whose traffic volume is far above the host's baseline."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
    when,
)


def volume_baselines(
    history: DataFrame, min_windows: int = 30, min_stddev: float = 0.1
) -> DataFrame:
    """Compute the `mean` and standard `deviation` of `ln(1 + bytes)` per host with at least `min_windows` windows.

    The row with a null `host_ip` is the global baseline over all windows, used as a fallback for other hosts.
    """
    log_bytes = log1p("bytes")
    return (
        history.rollup("host_ip")
        .agg(
            avg(log_bytes).alias("mean"),
            greatest(stddev_pop(log_bytes), lit(min_stddev)).alias("deviation"),
            count("*").alias("windows"),
        )
        .where(
            col("windows") >= when(col("host_ip").isNull(), 1).otherwise(min_windows)
        )
    )


def detect_anomalous_windows(
    windows: DataFrame, baselines: DataFrame, z_threshold: float = 2.0
) -> DataFrame:
    """Return the batch or streaming `windows` whose z-score exceeds `z_threshold`.

    `baselines` should be a stored table, so that Spark broadcasts it only while it is small.
    """
    global_baseline = baselines.where(col("host_ip").isNull()).first()
    mean, stddev = (
        coalesce(name, lit(global_baseline[name] if global_baseline else None))
        for name in ("mean", "deviation")
    )
    return (
        windows.join(baselines, "host_ip", "left")
        .select(
            "host_ip",
            "end_ms",
            "bytes",
            col("mean").isNotNull().alias("own_baseline"),
            ((log1p("bytes") - mean) / stddev).alias("score"),
        )
        .where(col("score") > z_threshold)
    )
