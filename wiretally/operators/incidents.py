"""Reports on rule states. They reuse the existing partitioning by host and add no shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from wiretally.functions.clock import SECOND_MS, utc_day
from wiretally.functions.limits import is_alert
from wiretally.operators.rules import RULE_KEY
from wiretally.operators.skew import range_sum
from wiretally.operators.states import rule_window, cumulative_window


def _first_peak_ms(value_col: str) -> Column:
    """Return the earliest `tick_ms` at which `value_col` reaches its maximum."""
    return max_by("tick_ms", struct(value_col, -col("tick_ms")))


def find_breach_episodes(states: DataFrame) -> DataFrame:
    """Return one row per run of consecutive breached ticks, with its recovery tick, if any."""

    def when_breached(column: str) -> Column:
        return when(col("breached"), col(column))

    return (
        states.where(col("breached") | col("changed"))
        .withColumn(
            "start_ms",
            F.max(when(is_alert(), col("tick_ms"))).over(
                cumulative_window(rule_window())
            ),
        )
        .groupBy(*RULE_KEY, "start_ms")
        .agg(
            F.max(when_breached("tick_ms")).alias("last_ms"),
            F.max(when(~col("breached"), col("tick_ms"))).alias("recovered_ms"),
            count_if("breached").alias("ticks"),
            F.max(when_breached("fact_value")).alias("peak_fact"),
            F.sum(when_breached("bytes")).alias("bytes"),
        )
    )


def compute_rule_headroom(states: DataFrame) -> DataFrame:
    """Compute each rule's breach counts and the ratio of its peak observed value to its limit."""
    limit = F.max("limit_value")
    return states.groupBy(*RULE_KEY).agg(
        count("*").alias("ticks"),
        count_if("breached").alias("breached_ticks"),
        count_if(is_alert()).alias("alerts"),
        F.max("fact_value").alias("peak_fact"),
        _first_peak_ms("fact_value").alias("peak_ms"),
        try_divide(F.max("fact_value"), when(limit > 0, limit)).alias("peak_ratio"),
    )


def find_flapping_rules(
    states: DataFrame, window_s: int = 600, min_alerts: int = 3
) -> DataFrame:
    """Find rules that raised at least `min_alerts` alerts within `window_s` seconds (bounds inclusive)."""
    return (
        states.where(is_alert())
        .withColumn("one", lit(1))
        .withColumn(
            "cluster", range_sum("one", rule_window(), -window_s * SECOND_MS, 0)
        )
        .groupBy(*RULE_KEY)
        .agg(
            F.max("cluster").alias("worst_cluster"),
            _first_peak_ms("cluster").alias("worst_ms"),
            count("*").alias("alerts"),
        )
        .where(col("worst_cluster") >= min_alerts)
    )


def compute_daily_compliance(states: DataFrame) -> DataFrame:
    """Compute how many active seconds and bytes were in breach of any limit, per UTC day and host."""
    is_over_limit = col("is_over")
    return (
        states.groupBy("host_ip", "tick_ms", "bytes")
        .agg(bool_or("breached").alias("is_over"), count_if(is_alert()).alias("alerts"))
        .groupBy(utc_day(col("tick_ms") - 1).alias("utc_day"), "host_ip")
        .agg(
            count("*").alias("active_s"),
            count_if(is_over_limit).alias("breached_s"),
            F.sum("bytes").alias("bytes"),
            F.sum(when(is_over_limit, col("bytes")).otherwise(0)).alias(
                "breached_bytes"
            ),
            F.sum("alerts").alias("alerts"),
        )
    )
