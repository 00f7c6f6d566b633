"""Windowed aggregations over a packet stream. Each result is emitted once, when it is final.

Spark partially aggregates every total here before the shuffle, so even a hot key (a host with
a large share of the packets) sends only a few rows per task to that aggregation's state.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    make_interval,
    session_window,
    unix_micros,
    window_time,
)

from wiretally.functions.clock import SECOND_US
from wiretally.operators.traffic import packet_aggregates, rollup_aggregates
from wiretally.streaming.event_time import (
    EVENT_TIME,
    EventClock,
    as_event_time,
    end_ms,
    window,
)

DEVICE_SESSION_GAP_S = 900
_SESSION_PANE_S = 30


def _aggregate_by_window(watermarked_df: DataFrame, window_col: Column) -> DataFrame:
    # Watermark markers have a null length, so their windows have a packet count of zero.
    return (
        watermarked_df.groupBy("host_ip", window_col)
        .agg(*packet_aggregates())
        .where(col("packets") > 0)
    )


def _select_window_totals(window_totals: DataFrame) -> DataFrame:
    return window_totals.select("host_ip", end_ms(), "bytes", "packets")


def closed_windows(packets: DataFrame, clock: EventClock, width_s: int) -> DataFrame:
    """Return `host_ip, end_ms, bytes, packets` for each non-empty, epoch-aligned tumbling window."""
    return _select_window_totals(
        _aggregate_by_window(clock.watermarked(packets), window(EVENT_TIME, width_s))
    )


def aggregate_ticks(packets: DataFrame, clock: EventClock) -> DataFrame:
    """Return `host_ip, tick_ms, bytes, packets` for each complete second, regardless of micro-batch boundaries."""
    return closed_windows(packets, clock, 1).withColumnRenamed("end_ms", "tick_ms")


def closed_windows_without_copies(
    packets: DataFrame, clock: EventClock, width_s: int
) -> DataFrame:
    """Compute `closed_windows` after deduplicating packets by device, timestamp, host and length.

    A packet stays in the deduplication state until its window closes. Duplicates arriving after that
    are dropped as late, so they are not counted either. Packets are looked up in the state store
    individually, so a task holds only the window totals.
    """
    dedup_keys = ["host_ip", "device", "ts", "wire_len"]
    windowed_df = clock.watermarked(packets).select(
        window(EVENT_TIME, width_s), *dedup_keys
    )
    # Use the window's last instant as event time, so a packet is neither late nor evicted while its window is open.
    deduplicated_df = windowed_df.select(
        window_time("window").alias(EVENT_TIME), *dedup_keys
    ).dropDuplicates()
    return _select_window_totals(
        _aggregate_by_window(deduplicated_df, window(EVENT_TIME, width_s))
    )


def sliding_rates(
    packets: DataFrame, clock: EventClock, width_s: int = 60, slide_s: int = 10
) -> DataFrame:
    """Compute each host's totals and `bytes_per_second` over `width_s`-second windows sliding every `slide_s`.

    Packets are pre-aggregated per slide interval, so only those sums are expanded into overlapping windows.
    """
    if width_s % slide_s:
        raise ValueError("the width must be a multiple of the slide")
    slide_totals = _aggregate_by_window(
        clock.watermarked(packets), window(EVENT_TIME, slide_s)
    )
    window_totals = slide_totals.groupBy(
        "host_ip", window("window", width_s, slide_s)
    ).agg(*rollup_aggregates())
    return _select_window_totals(window_totals).withColumn(
        "bytes_per_second", col("bytes") / width_s
    )


def sessions(
    packets: DataFrame, clock: EventClock, silence_s: int = 60, key: str = "host_ip"
) -> DataFrame:
    """Sessionize traffic by `key`, ending a session after more than `silence_s` seconds of inactivity.

    A session window alone would shuffle individual packets by key, so they are pre-aggregated into panes too
    short to contain a session gap. Each pane becomes one span from its first packet to its last. Spans are shifted
    forward by the pane width, which keeps a session open until all panes that could extend it have been emitted.
    """
    pane_s = session_delay_s(silence_s)
    panes = (
        clock.watermarked(packets)
        .groupBy(key, window(EVENT_TIME, pane_s))
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            *packet_aggregates()
        )
        .where(col("packets") > 0)
    )
    span_start = as_event_time("first_ts", later_by_s=pane_s)
    spans = panes.select(
        "*", span_start.alias("start", metadata=panes.schema["window"].metadata)
    ).drop("window")
    active_s = (unix_micros("last_ts") - unix_micros("first_ts")).cast(
        "decimal(12)"
    ) / SECOND_US
    return (
        spans.groupBy(
            key, session_window("start", make_interval(secs=active_s + silence_s))
        )
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            *rollup_aggregates()
        )
        .select(key, "first_ts", "last_ts", "packets", "bytes")
    )


def session_delay_s(silence_s: int) -> int:
    """Return the delay in seconds between a session's gap expiring and the session being emitted."""
    return min(silence_s, _SESSION_PANE_S)


def silent_devices(
    records: DataFrame, clock: EventClock, silence_s: int = DEVICE_SESSION_GAP_S
) -> DataFrame:
    """Emit a row when a capture device has been inactive for more than `silence_s` seconds.

    Any record with a timestamp counts as activity, whether or not it is metered. The row is emitted
    without waiting for the device to resume.
    """
    activity_df = records.where(col("ts").isNotNull()).select(
        "device", "ts", lit(0).alias("wire_len")
    )
    return sessions(activity_df, clock, silence_s, "device").select(
        "device",
        col("first_ts").alias("active_since"),
        col("last_ts").alias("silent_since"),
    )
