"""Epoch time arithmetic, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    lit,
    pmod,
    unix_millis,
)

SECOND_MS = 1_000
HOUR_MS = 3_600 * SECOND_MS
HOURS_PER_DAY = 24
DAY_MS = HOURS_PER_DAY * HOUR_MS
SECOND_US = 1_000_000


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def integer_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Perform integer division that is exact over the full 64-bit range."""
    return call_function("div", _to_column(dividend), _to_column(divisor))


def floor_to_multiple(value: Column | str, step: int) -> Column:
    """Round `value` down to a multiple of `step`. Negative values round toward negative infinity."""
    return _to_column(value) - pmod(value, lit(step))


def bucket_index(value: Column | str, width: int) -> Column:
    """Return the index of the fixed-width bucket containing `value`, counting from the epoch."""
    return integer_divide(floor_to_multiple(value, width), lit(width))


def window_end_ms(timestamp: Column | str, width_s: int) -> Column:
    """Return the exclusive end, in epoch milliseconds, of the epoch-aligned window containing `timestamp`."""
    width_ms = width_s * SECOND_MS
    return floor_to_multiple(unix_millis(timestamp), width_ms) + width_ms


def utc_day(epoch_ms: Column | str) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return date_from_unix_date(bucket_index(epoch_ms, DAY_MS).cast("int"))


def hour_of_day(epoch_ms: Column | str) -> Column:
    """Extract the UTC hour (0 to 23) from epoch milliseconds."""
    return bucket_index(pmod(epoch_ms, lit(DAY_MS)), HOUR_MS).cast("int")
