"""Attribute limit breaches to senders. Input packets must have a `sender_ip` column."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lead,
    length,
    lit,
    row_number,
    sequence,
    struct,
    unix_millis,
    when,
)

from wiretally.functions.clock import HOUR_MS, floor_to_multiple, window_end_ms
from wiretally.functions.limits import is_alert, reach_ms
from wiretally.operators.components import least_connected
from wiretally.operators.rules import RULE_KEY
from wiretally.operators.skew import join_summary
from wiretally.operators.states import rule_window, evaluate_rules, cumulative_window
from wiretally.operators.traffic import packet_aggregates, rollup_aggregates
from wiretally.storage.workspace import checkpoint_reliably

_TICK_KEY = ["host_ip", "tick_ms"]


def find_covering_alerts(states: DataFrame) -> DataFrame:
    """Return each tick in an alert's period with the range of alerts `[from_no, to_no)` covering it.

    A rule's alerts are numbered from 0 in time order. Their periods have equal length, so the
    alerts covering a tick are consecutive: those whose period has started but not yet ended.
    For a tick that raises an alert, `from_no` is that alert's number.
    """
    is_start = col("is_start")
    start_flags = when(is_alert(), lit([False, True])).otherwise(lit([False]))
    running_window = cumulative_window(rule_window())
    return (
        states.withColumn("is_start", explode(start_flags))
        .select(
            *RULE_KEY,
            (col("tick_ms") - when(is_start, reach_ms() + 1).otherwise(0)).alias(
                "tick_ms"
            ),
            "is_start",
            (is_alert() & ~is_start).alias("alerts"),
        )
        .withColumns(
            {
                "from_no": count_if("alerts").over(running_window)
                - col("alerts").cast("int"),
                "to_no": count_if(is_start).over(running_window),
            }
        )
        .where(~is_start & (col("from_no") < col("to_no")))
        .drop("is_start")
    )


def _get_alerts_and_traffic(
    packets: DataFrame, settings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the numbered alerts and the per-sender traffic for the ticks they cover."""
    tick_ms = window_end_ms("ts", 1).alias("tick_ms")
    sender_ticks = checkpoint_reliably(
        packets.groupBy("host_ip", tick_ms, "sender_ip").agg(*packet_aggregates())
    )
    ticks = sender_ticks.groupBy(*_TICK_KEY).agg(*rollup_aggregates())
    covered_ticks = checkpoint_reliably(
        find_covering_alerts(evaluate_rules(ticks, settings))
    )
    alerts = covered_ticks.where("alerts").select(
        *RULE_KEY, "tick_ms", col("from_no").alias("alert_no")
    )
    return alerts, sender_ticks.join(covered_ticks, _TICK_KEY)


def _find_constant_byte_runs(traffic: DataFrame) -> DataFrame:
    """Find the runs of alerts `[from_no, to_no)` over which each sender's `bytes` total is constant."""

    def build_delta(alert_no_col: str, sign: int) -> Column:
        return struct(
            col(alert_no_col).alias("from_no"),
            (col("bytes") * sign).alias("bytes"),
            lit(sign).alias("ticks"),
        )

    sender_key = [*RULE_KEY, "sender_ip"]
    sender_window = Window.partitionBy(*sender_key).orderBy("from_no")
    return (
        traffic.select(
            *sender_key,
            inline(array(build_delta("from_no", 1), build_delta("to_no", -1))),
        )
        .groupBy(*sender_key, "from_no")
        .agg(F.sum("bytes").alias("bytes"), F.sum("ticks").alias("ticks"))
        .withColumns(
            {
                "bytes": F.sum("bytes").over(cumulative_window(sender_window)),
                "ticks": F.sum("ticks").over(cumulative_window(sender_window)),
                "to_no": lead("from_no").over(sender_window),
            }
        )
        .where(col("ticks") > 0)
    )


def _explode_levels(alert_count: Column) -> Column:
    """Generate one row for each tree `level` where `2 ** level <= alert_count`."""
    return explode(sequence(lit(0), length(F.bin(alert_count)) - 1))


def _block_index(alert_no: Column) -> Column:
    return call_function("shiftright", alert_no, col("level"))


def _split_runs_into_blocks(runs: DataFrame) -> DataFrame:
    """Split each run into aligned blocks of `2 ** level` alerts, at most two per level."""
    first_block = _block_index(col("from_no") - 1) + 1
    last_block = _block_index(col("to_no")) - 1
    # If a block's sibling is also in the run, their parent covers both.
    unpaired_blocks = array(
        when(first_block.bitwiseAND(1) == 1, first_block),
        when(last_block.bitwiseAND(1) == 0, last_block),
    )
    return (
        runs.withColumn("level", _explode_levels(col("to_no") - col("from_no")))
        .where(first_block <= last_block)
        .withColumn("block", explode(unpaired_blocks))
        .where(col("block").isNotNull())
    )


def _top_n_by_bytes(df: DataFrame, partition_cols: list[str], top_n: int) -> DataFrame:
    rank_window = Window.partitionBy(*partition_cols).orderBy(
        desc("bytes"), "sender_ip"
    )
    return df.select(
        *partition_cols,
        row_number().over(rank_window).alias("place"),
        "sender_ip",
        "bytes",
    ).where(col("place") <= top_n)


def rank_top_senders(
    packets: DataFrame, settings: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the `top_n` senders by bytes in each alert's trailing period.

    With long periods, many alerts cover the same traffic, so joining alerts to packets would
    be quadratic. Instead, each rule's alerts form a segment tree: each sender's total is
    assigned to a logarithmic number of blocks, each block keeps its top senders, and each
    alert ranks the candidates from the blocks that contain it. The result is exact.
    """
    alerts, traffic = _get_alerts_and_traffic(packets, settings)
    block_key = [*RULE_KEY, "level", "block"]
    block_top_senders = _top_n_by_bytes(
        _split_runs_into_blocks(_find_constant_byte_runs(traffic)), block_key, top_n
    )
    alert_blocks = (
        alerts.withColumn("count", count("*").over(Window.partitionBy(*RULE_KEY)))
        .withColumn("level", _explode_levels(col("count")))
        .withColumn("block", _block_index(col("alert_no")))
    )
    return _top_n_by_bytes(
        alert_blocks.join(block_top_senders, block_key), [*RULE_KEY, "tick_ms"], top_n
    )


def group_hosts_by_shared_sender(packets: DataFrame, settings: DataFrame) -> DataFrame:
    """Find connected components of alerted hosts that share a sender during their alert periods.

    `group_ip` is the lexicographically smallest host in the component. Each host gets an edge
    only to the smallest host of each of its senders, which avoids generating all host pairs.
    """
    alerts, traffic = _get_alerts_and_traffic(packets, settings)
    sender_host_pairs = traffic.select("sender_ip", "host_ip").distinct()
    min_hosts = sender_host_pairs.groupBy("sender_ip").agg(
        F.min("host_ip").alias("least_host")
    )
    edges = join_summary(sender_host_pairs, min_hosts, ["sender_ip"]).select(
        "host_ip", "least_host"
    )
    roots = least_connected(edges).withColumnRenamed("node", "host_ip")
    return (
        alerts.select("host_ip")
        .distinct()
        .join(roots, "host_ip", "left")
        .select("host_ip", coalesce("root", "host_ip").alias("group_ip"))
    )


def estimate_distinct_senders(packets: DataFrame, sketch_bits: int = 12) -> DataFrame:
    """Return exact traffic totals and an approximate distinct sender count per host and UTC hour.

    The HyperLogLog sketch grows with sender cardinality up to `2 ** sketch_bits` buckets.
    At 12 bits its standard error is 1.6%.
    """
    hour_ms = floor_to_multiple(unix_millis("ts"), HOUR_MS).alias("hour_ms")
    sender_count = hll_sketch_estimate(hll_sketch_agg("sender_ip", sketch_bits))
    return (
        packets.groupBy("host_ip", hour_ms)
        .agg(*packet_aggregates(), sender_count.alias("senders"))
        .select("host_ip", "hour_ms", "packets", "bytes", "senders")
    )
