"""Event-time and watermark handling for streaming windows.

Spark closes a window once it sees a packet that is past the window end by the watermark delay.
That alone would leave the last windows of an idle or finished feed open indefinitely, so the watermark
can also be advanced by *markers*: small files declaring that all data before a timestamp has been delivered.
"""

import math
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    unix_millis,
    when,
)

from wiretally.functions.clock import DAY_MS, SECOND_MS
from wiretally.storage.files import Files

EVENT_TIME = "event_time"

# The initial watermark is 1970, which would drop packets from devices whose clock was never set.
# Event time is therefore shifted forward by exactly 10,000 calendar years; progress reports show 2025 as 12025.
EVENT_TIME_OFFSET_MS = 3_652_425 * DAY_MS
END_OF_TIME_MS = 5 * EVENT_TIME_OFFSET_MS

_UNBOUNDED_DELAY_MS = END_OF_TIME_MS + EVENT_TIME_OFFSET_MS


def as_event_time(timestamp_col: str, later_by_s: int = 0) -> Column:
    """Convert a timestamp column to the shifted event time used by the watermark."""
    return timestamp_micros(
        unix_micros(timestamp_col)
        + (EVENT_TIME_OFFSET_MS + later_by_s * SECOND_MS) * 1000
    )


def window(time_col: Column | str, width_s: int, slide_s: int | None = None) -> Column:
    """Build event-time windows aligned to the Unix epoch in unshifted time."""
    slide_s = slide_s or width_s
    offset_s = EVENT_TIME_OFFSET_MS // SECOND_MS % slide_s
    return F.window(
        time_col, f"{width_s} seconds", f"{slide_s} seconds", f"{offset_s} seconds"
    )


def end_ms() -> Column:
    """Return the exclusive end of the `window` column in unshifted epoch milliseconds."""
    return (unix_millis("window.end") - EVENT_TIME_OFFSET_MS).alias("end_ms")


class EventClock:
    """Manages the watermark delay and the markers in `marker_dir`. With `wait_s=None`, only markers close windows."""

    def __init__(self, spark: SparkSession, marker_dir: str, wait_s: int | None):
        self._spark = spark
        self._folder = marker_dir
        self._wait_ms = _UNBOUNDED_DELAY_MS if wait_s is None else wait_s * SECOND_MS
        self._files = Files(spark, marker_dir)
        self._files.make_folder(marker_dir)
        self.marked_ms = -math.inf

    def advance_to(self, epoch_ms: int) -> None:
        """Write a marker declaring that all packets before `epoch_ms` have arrived."""
        if epoch_ms > self.marked_ms:
            self._files.create_text(
                f"{self._folder}/{epoch_ms}-{uuid.uuid4().hex}", str(epoch_ms)
            )
            self.marked_ms = epoch_ms

    def watermarked(self, packets: DataFrame) -> DataFrame:
        """Add a watermarked `event_time` column. Each marker adds a row whose other columns are null.

        Future-dated packets are kept but do not advance the watermark. Otherwise a single
        bad timestamp would cause all subsequent traffic to be treated as late.
        """
        marker_ms = col("value").cast("bigint") + (EVENT_TIME_OFFSET_MS + self._wait_ms)
        markers = self._spark.readStream.text(self._folder).select(
            timestamp_millis(marker_ms).alias("seen")
        )
        event_time = as_event_time("ts")
        watermarked_df = (
            packets.withColumn(
                "seen", when(col("ts") <= current_timestamp(), event_time)
            )
            .unionByName(markers, allowMissingColumns=True)
            .withWatermark("seen", f"{self._wait_ms} milliseconds")
        )
        event_time_col = coalesce("seen", event_time).alias(
            EVENT_TIME, metadata=watermarked_df.schema["seen"].metadata
        )
        return watermarked_df.select(*packets.columns, event_time_col)
