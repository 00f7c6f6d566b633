"""Split a DataFrame at a cutoff timestamp."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_millis, unix_micros

from wiretally.functions.clock import SECOND_MS, SECOND_US


def midpoint_ms(df: DataFrame, time_col: str = "ts") -> int:
    """Return the midpoint of the `time_col` range in epoch ms, floored to a second, or 0 if empty."""
    earliest_us, latest_us = df.agg(
        *(unix_micros(agg_func(time_col)) for agg_func in (F.min, F.max))
    ).first()
    return (
        0
        if earliest_us is None
        else (earliest_us + latest_us) // (2 * SECOND_US) * SECOND_MS
    )


def split_at(
    df: DataFrame, cutoff_ms: int, time_col: str = "ts"
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows before the cutoff and all remaining rows, including null timestamps."""
    cutoff = timestamp_millis(lit(cutoff_ms))
    return df.where(col(time_col) < cutoff), df.where(
        (col(time_col) >= cutoff) | col(time_col).isNull()
    )
