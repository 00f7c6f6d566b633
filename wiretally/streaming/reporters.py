"""Reporters that convert rule evaluations into output rows.

Reporter instances are stateless. Their per-rule state is a short list of integers that is
updated in place and persisted with the host's state.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from wiretally.functions.clock import SECOND_MS

ReporterState = list[int | None]


class RuleEvaluations(NamedTuple):
    """A rule's parameters and its evaluation results at one or more consecutive ticks."""

    limit_value: float
    period_s: int
    reach_ms: int
    tick_ms: np.ndarray
    fact_value: np.ndarray
    breached: np.ndarray
    changed: np.ndarray

    @property
    def is_alert(self) -> np.ndarray:
        return self.changed & self.breached

    def where(self, selector: np.ndarray | slice) -> Iterator[tuple[int, int, bool]]:
        """Return `(tick_ms, fact_value, breached)` for each selected tick."""
        return zip(
            *(
                arr[selector].tolist()
                for arr in (self.tick_ms, self.fact_value, self.breached)
            )
        )


class Reporter(ABC):
    """Converts evaluations into rows of `columns`, which follow `host_ip` and `limit_type` in the output."""

    columns: dict[str, str]
    blank_memory: tuple[int | None, ...] = ()

    @abstractmethod
    def on_ticks(
        self, state: ReporterState, evaluations: RuleEvaluations
    ) -> Iterator[tuple]:
        """Return the output rows for new evaluations."""

    def due_ms(self, state: ReporterState) -> int | None:
        """Return the time at which to call `on_due` if no tick arrives first."""
        return None

    def on_due(self, state: ReporterState) -> Iterator[tuple]:
        """Return the rows to emit when no tick has arrived by `due_ms`."""
        return iter(())


class TransitionReporter(Reporter):
    """Emits every alert and, optionally, every recovery."""

    columns = {
        "tick_ms": "bigint",
        "fact_value": "bigint",
        "breached": "boolean",
        "limit_value": "double",
        "period_s": "bigint",
    }

    def __init__(self, include_recoveries: bool = False):
        self.include_recoveries = include_recoveries

    def on_ticks(self, state, evaluations):
        for tick in evaluations.where(
            evaluations.changed if self.include_recoveries else evaluations.is_alert
        ):
            yield *tick, evaluations.limit_value, evaluations.period_s


class CooldownReporter(Reporter):
    """Emits alerts at least `cooldown_s` apart. `held_back` counts those suppressed since the last one."""

    columns = TransitionReporter.columns | {"held_back": "bigint"}
    blank_memory = (None, 0)

    def __init__(self, cooldown_s: int = 900):
        self.cooldown_ms = cooldown_s * SECOND_MS

    def on_ticks(self, state, evaluations):
        last_sent_ms, suppressed_count = state
        for tick_ms, fact_value, _ in evaluations.where(evaluations.is_alert):
            if last_sent_ms is None or tick_ms - last_sent_ms >= self.cooldown_ms:
                yield tick_ms, fact_value, True, evaluations.limit_value, evaluations.period_s, suppressed_count
                last_sent_ms, suppressed_count = tick_ms, 0
            else:
                suppressed_count += 1
        state[:] = last_sent_ms, suppressed_count


class LatestStateReporter(Reporter):
    """Emits a rule's latest state, that state's start time and the running alert count after each batch."""

    columns = {
        "tick_ms": "bigint",
        "fact_value": "bigint",
        "breached": "boolean",
        "since_ms": "bigint",
        "alerts": "bigint",
    }
    blank_memory = (None, 0)

    def on_ticks(self, state, evaluations):
        since_ms, alert_count = state
        if evaluations.changed.any():
            since_ms = evaluations.tick_ms[evaluations.changed][-1]
        elif since_ms is None:
            since_ms = evaluations.tick_ms[0]
        state[:] = int(since_ms), alert_count + int(evaluations.is_alert.sum())
        (latest,) = evaluations.where(slice(-1, None))
        yield *latest, *state


class IdleRecoveryReporter(Reporter):
    """Emits `alert` when a breach starts, and `recovery` when it ends or `idle` when it times out.

    A breach times out once its last tick falls outside the trailing period. The host can then alert again.
    """

    columns = {"at_ms": "bigint", "event": "string"}
    blank_memory = (None,)

    def on_ticks(self, state, evaluations):
        tick_ms = evaluations.tick_ms
        breached = evaluations.breached
        timeout_ms = tick_ms + evaluations.reach_ms + SECOND_MS
        (pending_timeout_ms,) = state
        was_breached = np.append(pending_timeout_ms is not None, breached[:-1])
        prev_timeout_ms = np.append(pending_timeout_ms or 0, timeout_ms[:-1])
        timed_out = was_breached & (prev_timeout_ms < tick_ms)
        was_open = was_breached & ~timed_out
        state[0] = int(timeout_ms[-1]) if breached[-1] else None
        events = {
            "idle": prev_timeout_ms[timed_out],
            "alert": tick_ms[breached & ~was_open],
            "recovery": tick_ms[was_open & ~breached],
        }
        return (
            (at_ms, event)
            for event, timestamps in events.items()
            for at_ms in timestamps.tolist()
        )

    def due_ms(self, state):
        return state[0]

    def on_due(self, state):
        timeout_ms, state[0] = state[0], None
        yield timeout_ms, "idle"
