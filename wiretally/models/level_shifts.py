"""Detect persistent level shifts in each host's traffic.

Each host's hourly bytes are rank-transformed for robustness to bursts, and each hour is compared
only with the same hour on other days to remove daily seasonality. Binary segmentation then
recursively splits the series where the ranks before and after differ most. Spark aggregates the
windows by hour and distributes the hosts across tasks, so a task sees one value per host and hour.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, struct, when

from wiretally.functions.clock import HOUR_MS, HOURS_PER_DAY
from wiretally.operators.history import aggregate_hourly_traffic
from wiretally.storage.workspace import checkpoint_reliably

_SHIFT_FIELDS = {
    "host_ip": pa.string(),
    "shift_ms": pa.int64(),
    "daily_bytes_before": pa.float64(),
    "daily_bytes_after": pa.float64(),
    "score": pa.float64(),
}
_SHIFT_SCHEMA = (
    "host_ip string, shift_ms bigint, daily_bytes_before double, daily_bytes_after double, "
    "score double"
)


def _compute_split_scores(series: np.ndarray, hour_of_day: np.ndarray) -> np.ndarray:
    """Return the absolute z-score of the cumulative rank sum for a split after each hour.

    The null variance is that of permuting the days independently for each hour of the day.
    """
    sorted_values = np.sort(series)
    ranks = (
        sorted_values.searchsorted(series) + sorted_values.searchsorted(series, "right")
    ) / 2
    day_index = hour_of_day.argsort(kind="stable").argsort() - np.sort(
        hour_of_day
    ).searchsorted(hour_of_day)
    day_counts = np.bincount(hour_of_day)[hour_of_day]
    centred_ranks = ranks - np.bincount(hour_of_day, ranks)[hour_of_day] / day_counts
    variance_of_mean = np.bincount(hour_of_day, centred_ranks**2)[hour_of_day] / (
        day_counts * np.maximum(day_counts - 1, 1)
    )
    variance = np.cumsum(variance_of_mean * (day_counts - 2 * day_index - 1))
    return np.abs(np.cumsum(centred_ranks)) / np.sqrt(np.maximum(variance, 1e-6))


def _find_change_points(
    series: np.ndarray, hour_of_day: np.ndarray, start: int, end: int, min_score: float
) -> Iterator[tuple[int, float]]:
    """Yield the index and score of each change point in time order. Segments are at least one day long."""
    if end - start < 2 * HOURS_PER_DAY:
        return
    scores = _compute_split_scores(series[start:end], hour_of_day[start:end])[
        HOURS_PER_DAY - 1 : -HOURS_PER_DAY
    ]
    if scores.max() >= min_score:
        split_index = start + HOURS_PER_DAY + int(scores.argmax())
        yield from _find_change_points(
            series, hour_of_day, start, split_index, min_score
        )
        yield split_index, float(scores.max())
        yield from _find_change_points(series, hour_of_day, split_index, end, min_score)


def _estimate_daily_bytes(segment: np.ndarray, hour_of_day: np.ndarray) -> float:
    """Estimate daily bytes by summing the mean of each hour of the day."""
    return float(
        (
            np.bincount(hour_of_day, segment) / np.maximum(np.bincount(hour_of_day), 1)
        ).sum()
    )


def _clip_outliers(segment: np.ndarray) -> np.ndarray:
    return (
        np.minimum(segment, np.quantile(segment[segment > 0], 0.95, method="lower"))
        if segment.any()
        else segment
    )


def _find_persistent_shifts(
    series: np.ndarray, hour_of_day: np.ndarray, min_score: float, min_ratio: float
) -> Iterator[tuple]:
    """Yield change points where all later levels are above, or all below, every earlier one by over `min_ratio` times.

    Outlier hours are clipped when comparing levels, but are included in the reported bytes.
    """
    change_points = list(
        _find_change_points(series, hour_of_day, 0, len(series), min_score)
    )
    if not change_points:
        return
    boundaries = [split_index for split_index, _ in change_points]
    segments = list(
        zip(np.split(series, boundaries), np.split(hour_of_day, boundaries))
    )
    levels = [
        _estimate_daily_bytes(_clip_outliers(segment), hours)
        for segment, hours in segments
    ]
    for i, (split_index, score) in enumerate(change_points, 1):
        before, after = levels[:i], levels[i:]
        if min(after) > min_ratio * max(before) or min(before) > min_ratio * max(after):
            yield split_index, _estimate_daily_bytes(
                *segments[i - 1]
            ), _estimate_daily_bytes(*segments[i]), score


def detect_level_shifts(
    history: DataFrame, min_score: float = 3.75, min_ratio: float = 1.5
) -> DataFrame:
    """Return one row per level shift, with the first hour of the new level and the daily bytes before and after.

    `change` is `appeared`, `vanished`, `up` or `down`. Changes that later revert are not reported.
    At the default `min_score`, the false positive rate is about one in 500 stable hosts per week.

    No rows are filtered out. A host's missing hour counts as zero traffic if other hosts have rows for
    that hour. Hours with no rows at all are treated as monitoring outages and skipped, so a row with a
    bad timestamp adds only one hour, which is too short to form a level.
    """
    hourly = checkpoint_reliably(aggregate_hourly_traffic(history))
    epoch_hour = (col("day") * HOURS_PER_DAY + col("hour")).alias("hour")
    observed_hours = np.sort(
        hourly.select(epoch_hour).distinct().toArrow()["hour"].to_numpy()
    )

    def detect_in_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host_ip, activity in zip(batch["host_ip"].to_pylist(), batch["active"]):
                active_hours, hourly_bytes = (
                    field.to_numpy() for field in activity.values.flatten()
                )
                series = np.bincount(
                    observed_hours.searchsorted(active_hours),
                    hourly_bytes,
                    len(observed_hours),
                )
                for split_index, *shift_stats in _find_persistent_shifts(
                    series, observed_hours % HOURS_PER_DAY, min_score, min_ratio
                ):
                    rows.append(
                        (host_ip, observed_hours[split_index] * HOUR_MS, *shift_stats)
                    )
            yield pa.RecordBatch.from_struct_array(
                pa.array(rows, pa.struct(_SHIFT_FIELDS))
            )

    active_hour = struct(epoch_hour, "bytes")
    before = col("daily_bytes_before")
    after = col("daily_bytes_after")
    change_type = (
        when(before == 0, "appeared")
        .when(after == 0, "vanished")
        .when(after > before, "up")
        .otherwise("down")
    )
    return (
        hourly.groupBy("host_ip")
        .agg(collect_list(active_hour).alias("active"))
        .mapInArrow(detect_in_batches, _SHIFT_SCHEMA)
        .select(
            "host_ip", "shift_ms", change_type.alias("change"), before, after, "score"
        )
    )
