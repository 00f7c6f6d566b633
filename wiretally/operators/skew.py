"""Data skew helpers that prevent a hot key from overloading a single task."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, sequence, struct

from wiretally.functions.clock import bucket_index


def join_summary(
    df: DataFrame, summary: DataFrame, join_keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a summary with one row per key, using null-safe key equality.

    Adaptive query execution splits a skewed partition only if both sides of the join come
    directly from a shuffle, and an aggregate already partitioned by the join keys does not.
    Packing the join keys into a struct forces a separate shuffle of the summary.
    """
    keyed_summary = summary.withColumn("summary_key", struct(*join_keys)).drop(
        *join_keys
    )
    return df.join(keyed_summary, struct(*join_keys) == col("summary_key"), how).drop(
        "summary_key"
    )


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for the next join of `df`, regardless of either side's estimated size.

    Spark chooses a broadcast based on compressed input file size and ignores generators, so a
    large DataFrame exploded from a small file can be mistaken for a small table.
    """
    return df.hint("merge")


def explode_time_buckets(
    time_col: str, bucket_width: int, before: int = 0, after: int = 0
) -> Column:
    """Generate one row per time bucket overlapping `[time_col - before, time_col + after]`.

    Replicating rows near a boundary into the adjacent bucket lets a range window be
    partitioned by bucket as well as by key.
    """
    first_bucket = bucket_index(col(time_col) - before, bucket_width)
    return explode(
        sequence(first_bucket, bucket_index(col(time_col) + after, bucket_width))
    )


def range_sum(
    column: Column | str, window_spec: WindowSpec, start: int, end: int
) -> Column:
    """Sum `column` over `window_spec.rangeBetween(start, end)` in linear time, or return 0 if empty.

    Spark recomputes a sliding frame for every row but updates an expanding frame incrementally,
    so this takes the difference of two cumulative sums.
    """

    def cumulative_sum(offset: int) -> Column:
        frame = window_spec.rangeBetween(Window.unboundedPreceding, offset)
        return coalesce(F.sum(column).over(frame), lit(0))

    return cumulative_sum(end) - cumulative_sum(start - 1)
