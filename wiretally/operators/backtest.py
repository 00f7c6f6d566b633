"""Backtest byte limits against stored statistics when the raw packets are no longer available."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, greatest, lit, when

from wiretally.functions.clock import SECOND_MS, utc_day
from wiretally.functions.limits import LIMIT, reach_ms
from wiretally.operators.rules import with_rules
from wiretally.operators.spreading import estimate_num_partitions
from wiretally.operators.states import repartition_by_host


def backtest_limits(
    history: DataFrame, settings: DataFrame, window_s: int = 10
) -> DataFrame:
    """Classify each host and UTC day against the byte limit as `breached`, `possible` or `clear`.

    A window does not record which second its bytes arrived in, so the peak can only be bounded.
    `peak_low` sums the windows fully contained in a period, and `peak_high` all that can overlap it.
    Each window is added to a running sum at its timestamp and subtracted when it expires, so the
    cost does not depend on the period length.
    """
    margin_ms = (window_s - 1) * SECOND_MS
    lookbacks = {
        "peak_low": greatest(reach_ms() - margin_ms, lit(-1)),
        "peak_high": reach_ms() + margin_ms,
    }
    expires_from = col("expires_from")
    offset_ms = coalesce(
        *(when(expires_from == name, ms + 1) for name, ms in lookbacks.items()), lit(0)
    )

    def rolling_sum(name: str) -> Column:
        sign = when(expires_from.isNull(), 1).when(expires_from == name, -1)
        return F.sum(col("bytes") * sign).over(
            Window.partitionBy("host_ip").orderBy("instant_ms")
        )

    limit = col("limit_value")
    verdict = when(col("peak_low") > limit, "breached").when(
        col("peak_high") > limit, "possible"
    )
    windows = history.groupBy("host_ip", "instant_ms").agg(
        F.sum("bytes").alias("bytes")
    )
    num_partitions = estimate_num_partitions(windows)
    return (
        with_rules(
            repartition_by_host(windows, num_partitions), settings, num_partitions
        )
        .where(col("limit_type") == LIMIT)
        .withColumn("expires_from", explode(lit([None, *lookbacks])))
        .withColumn("instant_ms", col("instant_ms") + offset_ms)
        .withColumns({name: rolling_sum(name) for name in lookbacks})
        .where(expires_from.isNull())
        .groupBy("host_ip", utc_day("instant_ms").alias("utc_day"), limit)
        .agg(*(F.max(name).alias(name) for name in lookbacks))
        .select(
            "host_ip",
            "utc_day",
            *lookbacks,
            verdict.otherwise("clear").alias("verdict")
        )
    )
