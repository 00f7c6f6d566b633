"""Day-ahead forecast of each host's hourly traffic, modelled as `ln(1 + bytes)`.

A host's mean for a given hour of the day is based on only a few days and is noisy. The forecast
therefore starts from the host's exponentially weighted mean over all earlier days (ten-day half-life)
and adds a weighted sum of four deviations from it: for the same hour, the hours one away, the hours
two away, and the most recent days. The four weights are shared by all hosts and are fitted by
forecasting the last observed day.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    explode,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    map_from_entries,
    pmod,
    sequence,
    struct,
    try_element_at,
    when,
)

from wiretally.functions.clock import DAY_MS, HOUR_MS, HOURS_PER_DAY
from wiretally.operators.history import aggregate_hourly_traffic
from wiretally.storage.workspace import checkpoint_reliably

# The weights used without training data, and the strength of the regularization towards them.
_PRIOR_WEIGHTS = {"same_hour": 0.3, "one_away": 0.4, "two_away": 0.1, "lately": 0.5}
_PRIOR_STRENGTH = 500.0
_BASELINE_HALF_LIFE_DAYS = 10
_RECENT_HALF_LIFE_DAYS = 1
_MAX_VOLUME = 50.0


def _build_features(hourly: DataFrame, days: list[int], target_day: int) -> DataFrame:
    """Build one feature row per hour of `target_day` for each host seen before that day."""
    history_days = [day for day in days if day < target_day] or [target_day - 1]
    span_days = target_day - history_days[0]
    age_days = target_day - col("day")
    log_bytes = log1p("bytes")

    def decay_weight(half_life: int) -> Column:
        """Return an exponential decay weight, normalized to sum to 1 over the days that have data."""
        total_weight = sum(
            0.5 ** ((history_days[-1] - day) / half_life) for day in history_days
        )
        return (
            F.pow(lit(0.5), (history_days[-1] - col("day")) / half_life) / total_weight
        )

    def sum_if(value: Column, condition: Column) -> Column:
        return F.sum(when(condition, value))

    def get_hourly_value(hour_offset: int, field: str) -> Column:
        hour = pmod(col("hour") + hour_offset, lit(HOURS_PER_DAY))
        return coalesce(try_element_at("hours", hour)[field], lit(0))

    level = col("level")
    hour_entries = collect_list(struct("hour", struct("usual", "day_before", "actual")))
    return (
        hourly.groupBy("host_ip", "hour")
        .agg(
            sum_if(log_bytes / span_days, age_days > 0).alias("ever"),
            sum_if(
                log_bytes * decay_weight(_BASELINE_HALF_LIFE_DAYS), age_days > 0
            ).alias("usual"),
            sum_if(
                log_bytes * decay_weight(_RECENT_HALF_LIFE_DAYS), age_days > 0
            ).alias("recent"),
            sum_if(log_bytes, age_days == 1).alias("day_before"),
            sum_if(col("bytes"), age_days == 0).alias("actual"),
        )
        .groupBy("host_ip")
        .agg(
            (F.sum("ever") / HOURS_PER_DAY).alias("host_mean"),
            coalesce(F.sum("usual") / HOURS_PER_DAY, lit(0)).alias("level"),
            (F.sum("recent") / HOURS_PER_DAY).alias("recent_mean"),
            map_from_entries(hour_entries).alias("hours"),
        )
        .where(col("host_mean").isNotNull())
        .withColumn("hour", explode(sequence(lit(0), lit(HOURS_PER_DAY - 1))))
        .select(
            "host_ip",
            (col("hour").cast("bigint") * HOUR_MS + target_day * DAY_MS).alias(
                "hour_ms"
            ),
            get_hourly_value(0, "actual").alias("actual_bytes"),
            get_hourly_value(0, "day_before").alias("day_before"),
            "host_mean",
            level,
            (get_hourly_value(0, "usual") - level).alias("same_hour"),
            (
                (get_hourly_value(-1, "usual") + get_hourly_value(1, "usual")) / 2
                - level
            ).alias("one_away"),
            (
                (get_hourly_value(-2, "usual") + get_hourly_value(2, "usual")) / 2
                - level
            ).alias("two_away"),
            (col("recent_mean") - level).alias("lately"),
        )
    )


def _fit_weights(features: DataFrame) -> dict[str, float]:
    """Fit a ridge regression that shrinks towards the prior weights, from one row of summed cross-products."""
    names = list(_PRIOR_WEIGHTS)
    prior = np.array(list(_PRIOR_WEIGHTS.values()))
    columns = [*map(col, names), log1p("actual_bytes") - col("level")]
    sums = features.agg(
        *(F.sum(col(name) * column) for name in names for column in columns)
    ).first()
    moments = np.array([value or 0.0 for value in sums]).reshape(
        len(names), len(columns)
    )
    weights = np.linalg.solve(
        moments[:, :-1] + _PRIOR_STRENGTH * np.eye(len(names)),
        moments[:, -1] + _PRIOR_STRENGTH * prior,
    )
    return dict(zip(names, weights.round(6).tolist()))


def forecast(history: DataFrame, days_ahead: int = 1) -> DataFrame:
    """Forecast the day after `history` ends, returning `host_ip, hour_ms, actual_bytes, predicted_bytes`.

    With `days_ahead=0`, the last day is held out and forecast from the days before it.
    The baseline columns `day_before` and `host_mean` are included for `evaluate_forecast`.
    """
    hourly = checkpoint_reliably(aggregate_hourly_traffic(history))
    days = sorted(day for (day,) in hourly.select("day").distinct().collect())
    last_day = days[-1] if days else 0
    target_day = last_day + days_ahead
    weights = _fit_weights(_build_features(hourly, days, min(target_day - 1, last_day)))
    log_prediction = col("level") + sum(
        col(name) * weight for name, weight in weights.items()
    )
    clipped = least(greatest(log_prediction, lit(0.0)), lit(_MAX_VOLUME))
    return (
        _build_features(hourly, days, target_day)
        .withColumn("predicted_bytes", expm1(clipped))
        .select(
            "host_ip",
            "hour_ms",
            "actual_bytes",
            "predicted_bytes",
            "day_before",
            "host_mean",
        )
    )


def evaluate_forecast(holdout: DataFrame) -> DataFrame:
    """Return one row with the log-scale mean squared error of the forecast and of both baselines."""
    predictions = {
        "forecast": log1p("predicted_bytes"),
        "day_before": col("day_before"),
        "host_mean": col("host_mean"),
    }
    actual = log1p("actual_bytes")
    return holdout.agg(
        *(
            avg((prediction - actual) ** 2).alias(f"{name}_error")
            for name, prediction in predictions.items()
        )
    )
