"""The text feed: one `address,length` line per packet."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    regexp_extract,
    replace,
    substr,
    substring_index,
    timestamp_micros,
    unix_micros,
    when,
)

_ESCAPES = {"%": "%25", "\n": "%0A", "\r": "%0D"}


def _is_packet_line() -> Column:
    return col("line").rlike(r"\A[^,]+,[0-9]{1,10}\z")


def stamped_lines(text: DataFrame, *more: str) -> DataFrame:
    """Map rows from Spark's text source to `received_at, line`, using the file modification time."""
    return text.select(
        col("_metadata.file_modification_time").alias("received_at"),
        col("value").alias("line"),
        *more,
    )


def format_log_lines(lines_df: DataFrame) -> DataFrame:
    """Format `received_at, line` as epoch microseconds, a space, and the line with line breaks escaped."""
    line = col("line")
    for character, escape in _ESCAPES.items():
        line = replace(line, lit(character), lit(escape))
    return lines_df.select(
        concat_ws(" ", unix_micros("received_at"), line).alias("value")
    )


def logged_lines(text: DataFrame, *more: str) -> DataFrame:
    """Parse `format_log_lines` output. Lines with no timestamp are kept as is and use the file modification time."""
    ts_prefix = regexp_extract("value", r"\A(-?[0-9]{1,18}) ", 1)
    line = substr("value", length(ts_prefix) + 2)
    for character, escape in reversed(_ESCAPES.items()):
        line = replace(line, lit(escape), lit(character))
    received_at = coalesce(
        timestamp_micros(ts_prefix.try_cast("bigint")),
        "_metadata.file_modification_time",
    )
    line = when(ts_prefix != "", line).otherwise(col("value"))
    return text.select(received_at.alias("received_at"), line.alias("line"), *more)


def line_packets(lines_df: DataFrame) -> DataFrame:
    """Parse lines that exactly match `address,length` into `ts, host_ip, wire_len`."""
    return lines_df.where(_is_packet_line()).select(
        col("received_at").alias("ts"),
        substring_index("line", ",", 1).alias("host_ip"),
        substring_index("line", ",", -1).try_cast("bigint").alias("wire_len"),
    )


def bad_lines(lines_df: DataFrame) -> DataFrame:
    """Return the lines rejected by `line_packets`, unchanged."""
    return lines_df.where(~_is_packet_line().eqNullSafe(True))
