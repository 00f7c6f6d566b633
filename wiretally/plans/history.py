"""Queries over historical data from legacy monitors: their statistics table and published alerts."""

from pyspark.sql import DataFrame, SparkSession

from wiretally.jobs import upkeep
from wiretally.operators import history
from wiretally.operators.backtest import backtest_limits
from wiretally.operators.published import (
    build_daily_digest,
    detect_limit_drift,
    enrich_alerts_with_traffic,
)
from wiretally.sources.alert_records import parse_records
from wiretally.sources.history import read_clean_history, clean_history
from wiretally.sources.packets import read_clean_packets
from wiretally.sources.tables import read_table
from wiretally.storage.versioned import published
from wiretally.storage.workspace import create_workspace


def stats_history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate legacy statistics: deduplicate replayed rows, fix 32-bit overflow and recover packet counts."""
    work_dir = create_workspace(spark, "history_repair")
    legacy_stats = read_table(spark, data_dir, "stats_history")
    return upkeep.repair_history(
        legacy_stats, f"{work_dir}/repaired", f"{work_dir}/quarantine"
    )


def stats_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a copy of the statistics with the last two days at full granularity and older rows rolled up by hour."""
    table = upkeep.tiered_statistics(
        spark, create_workspace(spark, "tiered_statistics")
    )
    upkeep.copy_detail(read_table(spark, data_dir, "stats_history"), table)
    upkeep.roll_up_old_detail(table)
    return table.read()


def stats_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the cleaned history into hourly and daily traffic per host."""
    return history.rollup(read_clean_history(spark, data_dir))


def host_bandwidth_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each host's 95th-percentile five-minute bandwidth, as used for billing."""
    return history.compute_bandwidth_p95(read_clean_history(spark, data_dir))


def host_growth_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each host's daily bytes and project it one week ahead."""
    return history.fit_growth_trend(read_clean_history(spark, data_dir))


def new_and_vanished_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify hosts as `new` (packets only), `vanished` (history only) or `active` (both)."""
    packets = read_clean_packets(spark, data_dir)
    return history.classify_host_turnover(read_clean_history(spark, data_dir), packets)


def approx_active_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store hourly host sketches and use them to estimate distinct hosts per hour, per day and overall."""
    windows = clean_history(
        read_table(spark, data_dir, "stats_history"), keep_replays=True
    )
    sketches = history.build_hourly_host_sketches(windows)
    return history.estimate_active_hosts(
        published(sketches, create_workspace(spark, "host_sketches"))
    )


def alert_daily_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise published alerts per day and rule, including redeliveries and maximum delivery latency."""
    return build_daily_digest(
        parse_records(read_table(spark, data_dir, "alert_messages"))
    )


def alert_traffic_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each published alert with its host's traffic in the five minutes before and after it."""
    records = parse_records(read_table(spark, data_dir, "alert_messages"))
    return enrich_alerts_with_traffic(records, read_clean_history(spark, data_dir))


def published_limit_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the limits in published alerts with the current limits, and count alerts that still exceed them."""
    records = parse_records(read_table(spark, data_dir, "alert_messages"))
    return detect_limit_drift(records, read_table(spark, data_dir, "host_settings"))


def history_limit_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each host's current byte limit, labelling each day `breached`, `possible` or `clear`."""
    return backtest_limits(
        read_clean_history(spark, data_dir),
        read_table(spark, data_dir, "host_settings"),
    )
