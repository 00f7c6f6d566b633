"""Choosing limits and waiting times from recorded traffic."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    get,
    inline,
    lit,
    max_by,
    percentile_approx,
    posexplode_outer,
    struct,
    unix_millis,
    when,
)

from wiretally.functions.clock import SECOND_MS, window_end_ms
from wiretally.functions.limits import (
    LIMIT_TYPES,
    explode_limit_types,
    is_alert,
    lookback_s,
)
from wiretally.operators.rules import RULE_KEY, is_complete, rule_of_type, with_settings
from wiretally.operators.spreading import estimate_num_partitions
from wiretally.operators.states import (
    alerts,
    repartition_by_host,
    evaluate,
    evaluate_rules,
    cumulative_window,
)
from wiretally.operators.traffic import packet_aggregates
from wiretally.storage.workspace import checkpoint_reliably


def _explode_literals(values: Sequence[int]) -> Column:
    return explode(lit(list(values)))


def simulate_limit_scenarios(
    ticks: DataFrame,
    settings: DataFrame,
    value_percents: Sequence[int] = (50, 100, 200, 400),
    period_factors: Sequence[int] = (1, 4),
) -> DataFrame:
    """Count alerts for every combination of limit percentage and period factor.

    Totals for all periods are computed in one pass. `fact_value` does not depend on the limit,
    so additional `value_percents` only add comparisons.
    """
    scenario_key = ["value_percent", "period_factor", "limit_type"]
    factors, rules = [], []
    for factor, rule in product(period_factors, map(rule_of_type, LIMIT_TYPES)):
        factors.append(factor)
        period_s = when(rule.period_s.isNotNull(), lookback_s(rule.period_s) * factor)
        rules.append(rule._replace(period_s=period_s))

    def count_alerts_and_breaches(value_percent: int) -> Column:
        scaled_limit = col("limit_value") * (value_percent / 100)
        is_breached = col("fact_value") > scaled_limit
        was_breached = (col("previous_fact") > scaled_limit).eqNullSafe(True)
        return struct(
            lit(value_percent).alias("value_percent"),
            count_if(is_breached & ~was_breached).alias("alerts"),
            count_if(is_breached).alias("breached_ticks"),
        )

    # Each factor adds copies of every tick to the sort, so scale the partition count to match.
    num_partitions = estimate_num_partitions(ticks) * len(period_factors)
    host_counts = (
        evaluate(
            with_settings(
                repartition_by_host(ticks, num_partitions), settings, num_partitions
            ),
            rules,
        )
        .select("host_ip", posexplode_outer("states").alias("rule_no", "state"))
        .select(
            "host_ip", get(lit(factors), "rule_no").alias("period_factor"), "state.*"
        )
        .where(is_complete())
        .groupBy(*RULE_KEY, "period_factor")
        .agg(array(*map(count_alerts_and_breaches, value_percents)).alias("counts"))
        .select("limit_type", "period_factor", inline("counts"))
    )
    zero_counts = (
        ticks.sparkSession.range(1, numPartitions=1)
        .select(
            explode_limit_types(),
            lit(0).alias("alerts"),
            lit(0).alias("breached_ticks"),
        )
        .withColumn("value_percent", _explode_literals(value_percents))
        .withColumn("period_factor", _explode_literals(period_factors))
    )
    return (
        host_counts.unionByName(zero_counts)
        .groupBy(*scenario_key)
        .agg(
            F.sum("alerts").alias("alerts"),
            count_if(col("alerts") > 0).alias("alerted_hosts"),
            F.sum("breached_ticks").alias("breached_ticks"),
        )
    )


def find_limit_for_alert_budget(states: DataFrame, max_alerts: int = 3) -> DataFrame:
    """Find each rule's lowest integer limit at and above which it raises at most `max_alerts` alerts.

    An increase between consecutive ticks raises an alert for exactly the limits in
    `[previous_fact, fact_value)`. A sweep line over those interval endpoints gives the alert
    count for every possible limit in one pass.
    """

    def build_endpoint(limit_col: str, delta: int, is_current_alert: Column) -> Column:
        return struct(
            col(limit_col).alias("limit"),
            lit(delta).alias("step"),
            is_current_alert.alias("now"),
        )

    endpoints = array(
        build_endpoint("previous_fact", 1, is_alert()),
        build_endpoint("fact_value", -1, lit(False)),
    )
    limit_window = cumulative_window(Window.partitionBy(*RULE_KEY).orderBy("limit"))
    # Keep unchanged values too, so every rule gets an endpoint at limit 0 from its first tick.
    alerts_by_limit = (
        states.fillna(0, "previous_fact")
        .where(col("fact_value") >= col("previous_fact"))
        .select(*RULE_KEY, inline(endpoints))
        .groupBy(*RULE_KEY, "limit")
        .agg(F.sum("step").alias("step"), count_if("now").alias("alerts_now"))
        .withColumn("alerts", F.sum("step").over(limit_window))
    )
    previous_exceeds_budget = col("alerts") - col("step") > max_alerts
    candidate_limit = when(previous_exceeds_budget | (col("limit") == 0), col("limit"))
    return alerts_by_limit.groupBy(*RULE_KEY).agg(
        F.max(candidate_limit).alias("tight_limit"),
        max_by("alerts", candidate_limit).alias("alerts_then"),
        F.sum("alerts_now").alias("alerts_now"),
    )


def suggested_limits(
    states: DataFrame, quantile: float = 0.99, relative_error: float = 0.001
) -> DataFrame:
    """Suggest a limit for each rule using the approximate `quantile` of its `fact_value`."""
    return states.groupBy(*RULE_KEY).agg(
        F.max("period_s").alias("period_s"),
        count("*").alias("ticks"),
        percentile_approx("fact_value", quantile, int(1 / relative_error)).alias(
            "suggested_limit"
        ),
    )


def find_alerts_changed_by_lateness(
    packets: DataFrame, settings: DataFrame, allowed_lateness_s: int = 60
) -> DataFrame:
    """Find alerts that differ if each tick closes `allowed_lateness_s` after its end and drops late packets.

    An alert is `missed` if only the complete traffic raises it, and `spurious` if only the on-time
    traffic does. `fact_value` comes from whichever evaluation raised the alert.
    """
    tick_ms = window_end_ms("ts", 1)
    is_on_time = unix_millis("arrived_at") < tick_ms + allowed_lateness_s * SECOND_MS
    on_time_length = when(is_on_time, col("wire_len"))
    on_time_totals = struct(
        F.sum(on_time_length).alias("bytes"), count(on_time_length).alias("packets")
    )
    all_ticks = checkpoint_reliably(
        packets.groupBy("host_ip", tick_ms.alias("tick_ms")).agg(
            *packet_aggregates(),
            when(bool_or(is_on_time), on_time_totals).alias("in_time")
        )
    )
    on_time_ticks = all_ticks.where(col("in_time").isNotNull()).select(
        "host_ip", "tick_ms", "in_time.*"
    )

    def get_tagged_alerts(ticks: DataFrame, effect: str) -> DataFrame:
        return alerts(evaluate_rules(ticks, settings)).withColumn("effect", lit(effect))

    return (
        get_tagged_alerts(all_ticks, "missed")
        .unionByName(get_tagged_alerts(on_time_ticks, "spurious"))
        .groupBy(*RULE_KEY, "tick_ms")
        .agg(
            count("*").alias("raised"),
            *(F.max(name).alias(name) for name in ("effect", "fact_value"))
        )
        .where(col("raised") == 1)
        .drop("raised")
    )
