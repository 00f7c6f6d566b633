"""Streaming jobs that aggregate traffic into the statistics table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, unix_micros

from wiretally.functions.clock import SECOND_US
from wiretally.operators.traffic import aggregate_by_window
from wiretally.sinks.statistics import StatisticsTable
from wiretally.sinks.tables import FolderTable
from wiretally.sources.lines import bad_lines, line_packets
from wiretally.streaming.metering import closed_windows, closed_windows_without_copies
from wiretally.streaming.runs import StreamRun


def start_statistics(
    run: StreamRun,
    packets: DataFrame,
    table: StatisticsTable,
    width_s: int = 10,
    drop_copies: bool = False,
) -> None:
    """Append each host's bytes and mean packet size to `table` as each window closes."""
    aggregate_fn = closed_windows_without_copies if drop_copies else closed_windows
    run.start("statistics", table.appending(aggregate_fn(packets, run.clock, width_s)))


def start_line_statistics(
    run: StreamRun,
    lines: DataFrame,
    table: StatisticsTable,
    quarantine_path: str,
    width_s: int = 10,
) -> FolderTable:
    """Aggregate a stream of `received_at, line`, appending invalid lines unchanged to `quarantine_path`."""
    start_statistics(run, line_packets(lines), table, width_s)
    quarantine_table = FolderTable(bad_lines(lines), quarantine_path)
    run.start("bad_lines", quarantine_table.appending())
    return quarantine_table


def is_late_arrival(allowed_lateness_s: int) -> Column:
    """Return whether a packet record took more than `allowed_lateness_s` seconds to reach the monitor."""
    return (
        unix_micros("arrived_at") - unix_micros("ts") > allowed_lateness_s * SECOND_US
    )


def start_on_time_statistics(
    run: StreamRun,
    packets: DataFrame,
    table: StatisticsTable,
    late_path: str,
    allowed_lateness_s: int = 60,
    width_s: int = 10,
) -> FolderTable:
    """Aggregate packets that arrived within `allowed_lateness_s` and append the rest to `late_path`.

    Lateness is computed from each packet's timestamps, so it is independent of batch boundaries.
    The run's watermark delay should be at least `allowed_lateness_s`.
    """
    is_late = is_late_arrival(allowed_lateness_s)
    start_statistics(run, packets.where(~is_late), table, width_s)
    late_table = FolderTable(packets.where(is_late), late_path)
    run.start("late_packets", late_table.appending())
    return late_table


def with_late_traffic(
    statistics: DataFrame, late_packets: DataFrame, width_s: int = 10
) -> DataFrame:
    """Full outer join the stored statistics with each window's `late_packets` and `late_bytes`."""
    late_totals_df = aggregate_by_window(late_packets, width_s).select(
        col("end_ms").cast("string").alias("time_stamp"),
        "host_ip",
        col("packets").alias("late_packets"),
        col("bytes").alias("late_bytes"),
    )
    joined_df = statistics.join(late_totals_df, ["time_stamp", "host_ip"], "full")
    return joined_df.fillna(0, ["traffic_consumed", "late_packets", "late_bytes"])
