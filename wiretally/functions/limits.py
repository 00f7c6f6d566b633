"""Column expressions for evaluating Threshold and Limit rules."""

from pyspark.sql import Column
from pyspark.sql.functions import col, explode, greatest, least, lit, when

from wiretally.functions.clock import SECOND_MS, integer_divide

# Values of `limit_type`: a Threshold applies to mean packet size, and a Limit to total bytes.
THRESHOLD = 1
LIMIT = 2
LIMIT_TYPES = (THRESHOLD, LIMIT)

# Exceeds the full timestamp range, but does not overflow when converted to milliseconds.
MAX_PERIOD_S = 9 * 10**15


def explode_limit_types() -> Column:
    """Explode each row into one row per `limit_type`."""
    return explode(lit(list(LIMIT_TYPES))).alias("limit_type")


def lookback_s(period_s: Column | str = "period_s") -> Column:
    """Return a rule's inclusive lookback in seconds: its period, clamped to `[0, MAX_PERIOD_S]`."""
    return least(greatest(period_s, lit(0)), lit(MAX_PERIOD_S))


def reach_ms(period_s: Column | str = "period_s") -> Column:
    """Return `lookback_s` in milliseconds."""
    return lookback_s(period_s) * SECOND_MS


def fact_value(limit_type: Column, win_bytes: Column, win_packets: Column) -> Column:
    """Return the metric a rule compares with its limit: integer mean packet size, or total bytes."""
    mean_size = integer_divide(win_bytes, greatest(win_packets, lit(1)))
    return when(limit_type == THRESHOLD, mean_size).otherwise(win_bytes)


def is_alert() -> Column:
    """Return whether a rule state marks the start of a breach."""
    return col("changed") & col("breached")
