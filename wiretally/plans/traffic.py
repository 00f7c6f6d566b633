"""Queries over the `packets` table that measure inbound traffic per host and network."""

from pyspark.sql import DataFrame, SparkSession

from wiretally.jobs.backfill import backfill_statistics
from wiretally.jobs.instalments import incremental_statistics_table, load_instalments
from wiretally.jobs.intake import save_sample
from wiretally.operators import networks, traffic
from wiretally.sinks.statistics import StatisticsTable, to_statistics_rows
from wiretally.sources.packets import read_clean_packets
from wiretally.storage.workspace import create_workspace


def tick_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bytes and packets per host and second, the base grain for statistics and rules."""
    return traffic.ticks(read_clean_packets(spark, data_dir))


def traffic_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bytes and mean packet size per host and 10-second window without storing the result."""
    return to_statistics_rows(
        traffic.aggregate_by_window(read_clean_packets(spark, data_dir), 10)
    )


def traffic_stats_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the statistics table from stored packets using one-hour windows."""
    table = StatisticsTable(spark, create_workspace(spark, "hourly_statistics"))
    backfill_statistics(read_clean_packets(spark, data_dir), table, width_s=3600)
    return table.read()


def stats_late_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load packets in six-hour batches by arrival time, upserting late data into its windows."""
    table = incremental_statistics_table(
        spark, create_workspace(spark, "corrected_statistics")
    )
    load_instalments(read_clean_packets(spark, data_dir), table, until_ms=None)
    return to_statistics_rows(table.read(), "packets", "loads")


def top_hosts_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's top ten hosts by bytes received, with their share of the hourly total."""
    return traffic.rank_hosts_per_hour(read_clean_packets(spark, data_dir))


def subnet_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily traffic and active host counts for every /8, /16 and /24 subnet."""
    return networks.aggregate_subnet_traffic(read_clean_packets(spark, data_dir))


def heavy_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most specific IP prefixes that each receive at least 1% of all bytes."""
    return networks.find_heavy_hitter_prefixes(read_clean_packets(spark, data_dir))


def host_peak_burst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each host's peak 100-millisecond burst, which is not visible in per-second totals."""
    return traffic.find_peak_bursts(read_clean_packets(spark, data_dir))


def packet_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each host's packet size histogram using the standard Ethernet size buckets."""
    return traffic.compute_size_histogram(read_clean_packets(spark, data_dir))


def approx_packet_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each host's median and upper packet size quantiles to help tune its threshold."""
    return traffic.estimate_size_quantiles(read_clean_packets(spark, data_dir))


def sampled_traffic_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a 5% packet sample and use it to estimate each device's traffic."""
    return save_sample(
        read_clean_packets(spark, data_dir), create_workspace(spark, "packet_sample")
    )
