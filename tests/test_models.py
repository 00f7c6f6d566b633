"""Tests that evaluate the models on held-out data or on synthetic data with known patterns."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit, max_by

from tests.building import (
    DAY,
    SECOND,
    with_setting_ids,
    packet,
    collect_sorted_rows,
    table,
)
from tests.comparing import assert_matches_sql, run_sql
from wiretally.functions.clock import DAY_MS, HOUR_MS
from wiretally.models import early_warning, forecast, rhythms
from wiretally.models.level_shifts import detect_level_shifts
from wiretally.operators.traffic import ticks
from wiretally.plans import models
from wiretally.plans.shared_sql import (
    PACKET_STATES_CTE,
    VALID_HISTORY_CTE,
    floor_to_multiple,
)
from wiretally.plans.traffic import tick_totals
from wiretally.sources.history import read_clean_history
from wiretally.sources.packets import clean_packets
from wiretally.sources.tables import read_table


def load_history_pdf(data_dir: str) -> pd.DataFrame:
    pdf = run_sql(
        f"WITH {VALID_HISTORY_CTE} SELECT * FROM history", data_dir
    ).to_pandas()
    return pdf.assign(day=pdf.instant_ms // DAY_MS, hour=pdf.instant_ms // HOUR_MS % 24)


def windows(spark, rows):
    return spark.createDataFrame(rows, "host_ip string, instant_ms long, bytes long")


def test_clusters_are_compact_and_converged(spark, recorded_tables):
    result = (
        models.host_profile_clusters(spark, recorded_tables)
        .toPandas()
        .set_index("host_ip")
    )
    history = load_history_pdf(recorded_tables)
    counts = pd.crosstab(history.host_ip, history.hour)
    assert result.windows.to_dict() == counts.sum(axis=1).to_dict()
    assert set(result.cluster_no) == set(range(5))

    profiles = counts.div(counts.sum(axis=1), axis=0).loc[result.index]
    centroids = profiles.groupby(result.cluster_no).mean().to_numpy()
    distances = ((profiles.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    np.testing.assert_allclose(
        result.distance, distances[range(len(result)), result.cluster_no], atol=1e-12
    )
    assert (distances.argmin(axis=1) == result.cluster_no).mean() >= 0.98
    assert (
        result.distance.sum()
        <= 0.65 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )


@pytest.mark.parametrize("kinds", [1, 3, 5])
def test_cluster_count_matches_distinct_profile_count(spark, tmp_path, kinds):
    patterns = [[0], [12], [0] * 99 + [1], [0] * 98 + [1], [5]][:kinds]
    rows = [
        (f"{k}.{n}", h * HOUR_MS, 1)
        for k, hours in enumerate(patterns)
        for h in hours
        for n in range(8 - k)
    ]
    profiles = rhythms.build_daily_profiles(windows(spark, rows)).checkpoint()
    clustering = rhythms.cluster_profiles(profiles)
    members = clustering.members(profiles)
    assert {row.cluster_no for row in members.collect()} == set(range(kinds))
    assert members.agg(F.max("distance")).first()[0] == pytest.approx(0)

    rhythms.save_centroids(spark, clustering.means, str(tmp_path))
    assigned = rhythms.assign(profiles, rhythms.load_centroids(spark, str(tmp_path)))
    assert collect_sorted_rows(
        assigned, "host_ip", "cluster_no"
    ) == collect_sorted_rows(members, "host_ip", "cluster_no")


def test_forecast_beats_both_baselines_on_held_out_day(spark, recorded_tables):
    result = (
        models.traffic_forecast(spark, recorded_tables)
        .toPandas()
        .sort_values(["host_ip", "hour_ms"])
    )
    history = load_history_pdf(recorded_tables)
    hosts = sorted(set(history.host_ip[history.day < history.day.max()]))
    grid = pd.MultiIndex.from_product(
        [hosts, range(history.day.min(), history.day.max() + 1), range(24)]
    )
    hourly = (
        history.groupby(["host_ip", "day", "hour"])
        .bytes.sum()
        .reindex(grid, fill_value=0)
    )
    hourly = hourly.to_numpy().reshape(len(hosts), -1, 24)
    assert list(result.actual_bytes) == list(hourly[:, -1].ravel())
    assert list(result.hour_ms[:24]) == [
        history.day.max() * DAY_MS + hour * HOUR_MS for hour in range(24)
    ]
    assert (
        np.isfinite(result.predicted_bytes).all() and result.predicted_bytes.min() >= 0
    )

    log_actual = np.log1p(hourly)
    log_predicted = np.log1p(result.predicted_bytes.to_numpy()).reshape(-1, 24)
    predictions = (
        log_predicted,
        log_actual[:, -2],
        log_actual[:, :-1].mean(axis=(1, 2))[:, None],
    )
    errors = [
        ((prediction - log_actual[:, -1]) ** 2).mean() for prediction in predictions
    ]
    assert errors[0] < 0.8 * min(errors[1:])
    held_out = forecast.forecast(
        read_clean_history(spark, recorded_tables), days_ahead=0
    )
    assert list(forecast.evaluate_forecast(held_out).first()) == pytest.approx(errors)


def test_forecast_is_robust_to_outlier_timestamp(spark, recorded_tables):
    history = read_clean_history(spark, recorded_tables).select(
        "host_ip", "instant_ms", "bytes"
    )
    held_out = forecast.forecast(
        history.union(windows(spark, [("h", 0, 1)])), days_ahead=0
    )
    model_error, *baseline_errors = forecast.evaluate_forecast(held_out).first()
    assert model_error < 0.8 * min(baseline_errors)


def test_held_out_day_does_not_leak_into_forecast(spark, odd_tables):
    history = read_clean_history(spark, odd_tables)
    training_history = history.where(
        col("instant_ms") < int(load_history_pdf(odd_tables).day.max()) * DAY_MS
    )
    held_out, day_ahead = (
        collect_sorted_rows(result, "host_ip", "hour_ms", F.round("predicted_bytes", 4))
        for result in (
            forecast.forecast(history, days_ahead=0),
            forecast.forecast(training_history),
        )
    )
    assert held_out == day_ahead != []


def test_warnings_cover_unbreached_ticks_of_latest_day(spark, data_dir):
    expected_sql = f"""
        WITH {PACKET_STATES_CTE}
        SELECT host_ip, tick_ms, bool_or(breached) OVER (
            PARTITION BY host_ip ORDER BY tick_ms
            RANGE BETWEEN CURRENT ROW AND 60000 FOLLOWING) AS breach_follows
        FROM states WHERE limit_type = 2
        QUALIFY NOT breached AND tick_ms > (SELECT {floor_to_multiple("max(tick_ms) - 1", DAY_MS)} FROM ticks)"""
    result = models.breach_early_warning(spark, data_dir)
    assert (
        assert_matches_sql(
            result.where(col("risk").between(0, 1)).drop("risk"), expected_sql, data_dir
        )
        > 0
    )


def test_saved_model_meets_auc_threshold_without_lookahead(
    spark, recorded_tables, tmp_path
):
    all_ticks = tick_totals(spark, recorded_tables)
    settings = read_table(spark, recorded_tables, "host_settings")
    scored = early_warning.score_latest_day(
        all_ticks, settings, f"{tmp_path}/model"
    ).toPandas()
    num_positive = scored.breach_follows.sum()
    num_negative = (~scored.breach_follows).sum()
    area_under_roc = (
        scored.risk.rank()[scored.breach_follows].mean() - (num_positive + 1) / 2
    ) / num_negative
    assert min(num_positive, num_negative) >= 500
    assert area_under_roc >= 0.78

    cutoff_ms = int(scored.tick_ms.median())
    past_examples = early_warning.build_labeled_examples(
        all_ticks.where(col("tick_ms") <= cutoff_ms), settings
    )
    rescored = early_warning.predict_risk(
        past_examples, PipelineModel.load(f"{tmp_path}/model")
    ).toPandas()
    joined = scored.merge(rescored, on=["host_ip", "tick_ms"])
    assert len(joined) == (scored.tick_ms <= cutoff_ms).sum()
    np.testing.assert_allclose(joined.risk_x, joined.risk_y)


@pytest.mark.parametrize("limit", [0.0, float("inf"), float("nan")])
def test_first_day_without_breaches_gets_neutral_risk(spark, tmp_path, limit):
    packets = table(
        spark, "packets", [packet(DAY + second * SECOND, "h", 0) for second in range(3)]
    )
    settings = table(spark, "host_settings", with_setting_ids((None, 2, limit, 5)))
    scored = early_warning.score_latest_day(
        ticks(clean_packets(packets)), settings, f"{tmp_path}/model"
    )
    assert [row.risk for row in scored.collect()] == pytest.approx([0.5] * 3)


def test_detects_sustained_shifts_and_ignores_transient_spikes(spark):
    hours = np.arange(14 * 24)
    rng = np.random.default_rng(0)
    levels = {
        "up": np.where(hours < 100, 1, 4),
        "down": np.where(hours < 200, 4, 1),
        "appeared": hours >= 60,
        "vanished": hours < 250,
        "up twice": np.select([hours < 100, hours < 220], [1, 4], 16),
        "up and back": np.where((hours >= 120) & (hours < 200), 5, 1),
        "one flood": np.where(hours == 300, 10**6, 1),
        **{f"steady {number}": 1 for number in range(100)},
    }
    seasonality = 1000 * (1.5 + np.sin(hours * 2 * np.pi / 24))
    rows = [
        (host, int(hour) * HOUR_MS, int(num_bytes))
        for host, level in levels.items()
        for hour, num_bytes in zip(
            hours, level * seasonality * rng.lognormal(0, 0.3, len(hours))
        )
        if num_bytes
    ]
    outliers = [("wrong label", -20_000 * DAY_MS, 1), ("steady 0", 15 * DAY_MS - 1, 1)]
    address_scan = spark.range(65_536).select(
        format_string("swept %d", "id"), lit(3 * DAY_MS), lit(60)
    )
    shifts = collect_sorted_rows(
        detect_level_shifts(windows(spark, rows + outliers).union(address_scan))
    )
    assert [
        (host, shift_ms / HOUR_MS, change) for host, shift_ms, change, *_ in shifts
    ] == [
        (host, pytest.approx(hour, abs=6), change)
        for host, hour, change in [
            ("appeared", 60, "appeared"),
            ("down", 200, "down"),
            ("up", 100, "up"),
            ("up twice", 100, "up"),
            ("up twice", 220, "up"),
            ("vanished", 250, "vanished"),
        ]
    ]
    assert shifts[2][3:5] == pytest.approx((37_500, 150_000), rel=0.15)


def test_levels_before_and_after_shift_include_spikes(spark):
    rows = [
        ("h", hour * HOUR_MS, 10 if hour < 96 else 96_100 if hour == 150 else 100)
        for hour in range(192)
    ]
    assert [
        row[1:5] for row in detect_level_shifts(windows(spark, rows)).collect()
    ] == [(96 * HOUR_MS, "up", 240, 26_400)]


def test_forecast_uses_full_month_of_history(spark):
    """Both hosts were last seen 20 days ago, one in the morning and one in the evening."""
    rows = [
        (f"at {hour}", day * DAY_MS + hour * HOUR_MS, 10**6)
        for hour in (6, 18)
        for day in range(10)
    ]
    rows += [("steady", day * DAY_MS, 10) for day in range(30)]
    peak_hours = (
        forecast.forecast(windows(spark, rows))
        .groupBy("host_ip")
        .agg(max_by("hour_ms", "predicted_bytes"))
    )
    assert collect_sorted_rows(peak_hours)[:2] == [
        (f"at {hour}", 30 * DAY_MS + hour * HOUR_MS) for hour in (18, 6)
    ]
