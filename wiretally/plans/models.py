"""Traffic modelling queries: profile clustering, forecasting, level shift detection and breach prediction."""

import logging

from pyspark.sql import DataFrame, SparkSession

from wiretally.models import early_warning, forecast, rhythms
from wiretally.models.level_shifts import detect_level_shifts
from wiretally.plans.traffic import tick_totals
from wiretally.sources.history import read_clean_history
from wiretally.sources.tables import read_table
from wiretally.storage.workspace import (
    checkpoint_reliably,
    create_workspace,
    materialize_to_parquet,
)

_log = logging.getLogger(__name__)


def host_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hosts into five clusters by daily traffic profile, and save the centroids for assigning new hosts."""
    profiles = checkpoint_reliably(
        rhythms.build_daily_profiles(read_clean_history(spark, data_dir))
    )
    clustering = rhythms.cluster_profiles(profiles)
    rhythms.save_centroids(
        spark, clustering.means, create_workspace(spark, "cluster_profiles")
    )
    return clustering.members(profiles).select(
        "host_ip", "windows", "cluster_no", "distance"
    )


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the latest day's hourly traffic from earlier days, and report the error."""
    work_dir = create_workspace(spark, "forecast")
    predictions = forecast.forecast(read_clean_history(spark, data_dir), days_ahead=0)
    predictions = materialize_to_parquet(predictions, f"{work_dir}/hours")
    metrics = materialize_to_parquet(
        forecast.evaluate_forecast(predictions), f"{work_dir}/errors"
    )
    _log.info("mean squared errors of ln(1 + bytes): %s", metrics.first().asDict())
    return predictions.select("host_ip", "hour_ms", "actual_bytes", "predicted_bytes")


def traffic_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the hours with a sustained shift in a host's baseline traffic, a sign that its limits need review."""
    return detect_level_shifts(read_clean_history(spark, data_dir))


def breach_early_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each tick of the latest day with the risk of exceeding a byte limit within one minute."""
    ticks = tick_totals(spark, data_dir)
    settings = read_table(spark, data_dir, "host_settings")
    return early_warning.score_latest_day(
        ticks, settings, create_workspace(spark, "warning_model")
    )
