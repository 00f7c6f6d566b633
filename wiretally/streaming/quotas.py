"""Emit warnings when a host's usage crosses thresholds of its daily byte quota."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, struct, to_json

from wiretally.functions.clock import DAY_MS, utc_day
from wiretally.sinks.topics import Topic
from wiretally.streaming.metering import aggregate_ticks
from wiretally.streaming.per_host import HostProcessor, StepResult
from wiretally.streaming.runs import StreamRun

_WARNING_SCHEMA = (
    "host_ip string, utc_day date, level_percent int, tick_ms bigint, used_bytes bigint"
)


class QuotaProcessor(HostProcessor):
    """Tracks each host's byte total for the current UTC day and clears the state when the day ends."""

    state_schema = "day bigint, used_bytes bigint"
    output_columns = {
        "level_percent": "int",
        "tick_ms": "bigint",
        "used_bytes": "bigint",
    }

    def __init__(self, quota_bytes: int, threshold_percents: Sequence[int]):
        self._levels = {
            percent: quota_bytes * percent // 100 for percent in threshold_percents
        }

    def step(self, state, host_input, watermark_ms) -> StepResult:
        warnings = []
        if host_input:
            ticks = host_input.ticks
            days, start_indices = np.unique(
                (ticks[:, 0] - 1) // DAY_MS, return_index=True
            )
            for day, day_ticks in zip(
                days.tolist(), np.split(ticks, start_indices[1:])
            ):
                previous_bytes = state[1] if state and state[0] == day else 0
                cumulative_bytes = previous_bytes + np.cumsum(day_ticks[:, 1])
                for percent, threshold_bytes in self._levels.items():
                    if previous_bytes <= threshold_bytes < cumulative_bytes[-1]:
                        crossing_idx = cumulative_bytes.searchsorted(
                            threshold_bytes, "right"
                        )
                        warnings.append(
                            (
                                percent,
                                int(day_ticks[crossing_idx, 0]),
                                int(cumulative_bytes[crossing_idx]),
                            )
                        )
                state = (day, int(cumulative_bytes[-1]))
        if state is None or (midnight_ms := (state[0] + 1) * DAY_MS) <= watermark_ms:
            return StepResult(warnings, None)
        return StepResult(warnings, state, midnight_ms)


def start_quota_warnings(
    run: StreamRun,
    packets: DataFrame,
    topic: Topic,
    quota_bytes: int,
    threshold_percents: Sequence[int] = (50, 80, 100),
) -> None:
    """Publish a JSON warning for the second in which a host's daily usage first exceeds each quota threshold."""
    warnings = QuotaProcessor(quota_bytes, threshold_percents).apply_to(
        aggregate_ticks(packets, run.clock)
    )
    warnings_with_day = warnings.withColumn("utc_day", utc_day(col("tick_ms") - 1))
    run.start(
        "quota_warnings", topic.publishing(warnings_with_day, to_json(struct("*")))
    )


def read_published_warnings(spark: SparkSession, topic: Topic) -> DataFrame:
    """Read the warnings in `topic` and parse them into typed columns."""
    return (
        topic.read(spark)
        .select(from_json("value", _WARNING_SCHEMA).alias("w"))
        .select("w.*")
    )
