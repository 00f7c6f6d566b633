"""Watermark bounds for processing a file backlog a few files per batch."""

from bisect import bisect_left
from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, unix_millis

# The name of a feed's event-time column, or a function that extracts `file_id, ts` from its rows.
EventTimes = str | Callable[[DataFrame], DataFrame]


def compute_backlog_watermarks(
    backlog_df: DataFrame, event_times: EventTimes, files_per_batch: int
) -> dict[int, int]:
    """Map each completed batch count to the minimum event time in the files that may still be unread.

    Spark reads files in modification time order. Where the order is unknown (files with equal
    modification times or no timestamped rows), the worst case is assumed.
    """
    file_id = struct(
        unix_millis("_metadata.file_modification_time").alias("landed_ms"),
        "_metadata.file_path",
    )
    events_df = backlog_df.withColumn("file_id", file_id)
    events_df = (
        events_df.withColumn("ts", col(event_times))
        if isinstance(event_times, str)
        else event_times(events_df)
    )
    file_stats = events_df.groupBy("file_id").agg(
        unix_millis(F.min("ts")).alias("least_ms")
    )
    file_stats = sorted(
        file_stats.select("file_id.landed_ms", "least_ms").dropna().collect()
    )

    modification_times = [row.landed_ms for row in file_stats]
    suffix_min_ms = list(
        accumulate((row.least_ms for row in reversed(file_stats)), min)
    )[::-1]
    min_read_counts = range(
        len(file_stats) - len(backlog_df.inputFiles()), len(file_stats), files_per_batch
    )
    return {
        batch_count: suffix_min_ms[
            bisect_left(modification_times, modification_times[read_count])
        ]
        for batch_count, read_count in enumerate(min_read_counts)
        if read_count > 0
    }
