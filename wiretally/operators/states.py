"""Rule evaluation over stored ticks.

At each of a host's ticks, a rule aggregates that tick and those up to `period_s` seconds older.
It is breached if `fact_value` exceeds `limit_value`. State does not change while a host is idle.

Each window partition covers a single host, which has at most one tick per second however
skewed the packet volume is. The windows share one shuffle by host, with a partition count
that scales with input size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline_outer,
    lag,
    lit,
    when,
)

from wiretally.functions.limits import LIMIT_TYPES, fact_value, is_alert, reach_ms
from wiretally.operators.rules import (
    RULE_KEY,
    Rule,
    is_complete,
    rule_of_type,
    with_settings,
)
from wiretally.operators.spreading import spread, estimate_num_partitions

ALERT_COLUMNS = [*RULE_KEY, "tick_ms", "fact_value", "limit_value", "period_s"]

_TOTAL_COLUMNS = ("bytes", "packets")
_TICK_COLUMNS = ("host_ip", "tick_ms", *_TOTAL_COLUMNS)


def rule_window() -> WindowSpec:
    """Return a window partitioned by rule and ordered by tick time."""
    return Window.partitionBy(*RULE_KEY).orderBy("tick_ms")


def cumulative_window(window_spec: WindowSpec) -> WindowSpec:
    """Return `window_spec` with a frame from the first row through the current row."""
    return window_spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def repartition_by_host(
    ticks: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Repartition by host while rows are still narrow, so later joins and windows share one shuffle."""
    return spread(ticks, "host_ip", tasks=num_partitions)


def _with_trailing_totals(ticks: DataFrame, period_cols: Sequence[str]) -> DataFrame:
    """Add the trailing totals `bytes_<n>` and `packets_<n>` for the n-th column in `period_cols`.

    Window frame bounds cannot come from a column. Instead, a running sum adds each tick at its
    timestamp, and one copy per period subtracts it just after it expires. The cost is independent
    of the period length. Sorting the ticks before exploding them makes the window's own sort
    much cheaper, cutting total runtime by about a third.
    """
    expires_from = col("expires_from")
    is_tick = expires_from.isNull()
    running_window = cumulative_window(Window.partitionBy("host_ip").orderBy("tick_ms"))
    expiry_offsets, totals = [], {}
    for index, period_col in enumerate(period_cols):
        expiry_offsets.append(when(expires_from == index, reach_ms(period_col) + 1))
        sign = when(is_tick, 1).when(expires_from == index, -1)
        totals |= {
            f"{metric}_{index}": F.sum(col(metric) * sign).over(running_window)
            for metric in _TOTAL_COLUMNS
        }
    return (
        ticks.sortWithinPartitions("host_ip", "tick_ms")
        .withColumn("expires_from", explode(lit([None, *range(len(period_cols))])))
        .withColumn("tick_ms", col("tick_ms") + coalesce(*expiry_offsets, lit(0)))
        .withColumns(totals)
        .where(is_tick)
    )


def evaluate(ticks: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each tick with a `states` array of one state per rule. Rules must be constant per host."""
    host_window = Window.partitionBy("host_ip").orderBy("tick_ms")
    rule_fields = []
    facts = {}
    previous_facts = {}
    states = []
    for index, rule in enumerate(rules):
        value_col, period_col, fact_col, previous_col = (
            f"{prefix}_{index}" for prefix in ("value", "period", "fact", "last")
        )
        win_bytes, win_packets = (col(f"{metric}_{index}") for metric in _TOTAL_COLUMNS)
        rule_fields += [
            rule.limit_value.alias(value_col),
            rule.period_s.alias(period_col),
        ]
        facts[fact_col] = fact_value(lit(rule.limit_type), win_bytes, win_packets)
        previous_facts[previous_col] = lag(fact_col).over(host_window)
        is_breached = col(fact_col) > col(value_col)
        was_breached = (col(previous_col) > col(value_col)).eqNullSafe(True)
        states.append(
            Rule(rule.limit_type, col(value_col), col(period_col)).as_struct(
                win_bytes.alias("win_bytes"),
                win_packets.alias("win_packets"),
                col(fact_col).alias("fact_value"),
                col(previous_col).alias("previous_fact"),
                is_breached.alias("breached"),
                (is_breached != was_breached).alias("changed"),
            )
        )
    period_cols = [f"period_{index}" for index in range(len(rules))]
    return (
        _with_trailing_totals(ticks.select(*_TICK_COLUMNS, *rule_fields), period_cols)
        .withColumns(facts)
        .withColumns(previous_facts)
        .select(*_TICK_COLUMNS, array(*states).alias("states"))
    )


def evaluate_rules(
    ticks: DataFrame, settings: DataFrame, limit_types: Sequence[int] = LIMIT_TYPES
) -> DataFrame:
    """Return one row per tick and rule, with the rule's fields, trailing totals and breach status.

    `changed` is true if `breached` differs from the rule's previous tick. On the first tick it
    equals `breached`.
    """
    rules = [rule_of_type(limit_type) for limit_type in limit_types]
    num_partitions = estimate_num_partitions(ticks)
    evaluated = evaluate(
        with_settings(
            repartition_by_host(ticks, num_partitions), settings, num_partitions
        ),
        rules,
    )
    return evaluated.select(*_TICK_COLUMNS, inline_outer("states")).where(is_complete())


def evaluate_per_tick_rules(ticks_with_rules: DataFrame) -> DataFrame:
    """Evaluate rules that can vary between ticks, given one row per tick and rule.

    With varying periods, a tick has no single expiry time. Instead, a probe copy of each tick is
    sorted just before the start of its period to look up the running totals to subtract.
    """
    is_probe = col("is_probe")
    sort_key = col("tick_ms") - when(is_probe, reach_ms() + 1).otherwise(0)
    expired_window = cumulative_window(Window.partitionBy(*RULE_KEY).orderBy(sort_key))

    def sum_within_period(metric: str) -> Column:
        expired_total = F.sum(when(is_probe, 0).otherwise(col(metric))).over(
            expired_window
        )
        return col(f"win_{metric}") - expired_total

    return (
        ticks_with_rules.withColumns(
            {
                f"win_{metric}": F.sum(metric).over(cumulative_window(rule_window()))
                for metric in _TOTAL_COLUMNS
            }
        )
        .withColumn("is_probe", explode(lit([False, True])))
        .withColumns(
            {f"win_{metric}": sum_within_period(metric) for metric in _TOTAL_COLUMNS}
        )
        .where(is_probe & is_complete())
        .withColumn(
            "fact_value",
            fact_value(*map(col, ("limit_type", "win_bytes", "win_packets"))),
        )
        .withColumn("breached", col("fact_value") > col("limit_value"))
        .withColumn(
            "changed", col("breached") != lag("breached", 1, False).over(rule_window())
        )
        .drop("is_probe")
    )


def alerts(states: DataFrame, include_recoveries: bool = False) -> DataFrame:
    """Return the states where a rule became breached and, optionally, those where it recovered."""
    condition = col("changed") if include_recoveries else is_alert()
    return states.where(condition).select(*ALERT_COLUMNS, "breached")
