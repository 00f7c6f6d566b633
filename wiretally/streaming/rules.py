"""Streaming rule evaluation. Results match `wiretally.operators.states` at every tick."""

import json
import logging
import uuid

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, to_json

from wiretally.functions.clock import SECOND_MS
from wiretally.functions.limits import LIMIT_TYPES, MAX_PERIOD_S, THRESHOLD
from wiretally.operators.rules import rules_by_host
from wiretally.storage.files import Files
from wiretally.storage.workspace import materialize_to_parquet
from wiretally.streaming.metering import aggregate_ticks
from wiretally.streaming.per_host import HostProcessor, StepResult, collect_sorted_ticks
from wiretally.streaming.reporters import Reporter, RuleEvaluations
from wiretally.streaming.runs import StreamRun
from wiretally.streaming.trailing import (
    PAGE_KEY_SCHEMA,
    PAGE_SCHEMA,
    TICKS_PER_PAGE,
    TrailingTicks,
)

_log = logging.getLogger(__name__)

# Minimum tick retention, so a period can be increased up to this value without missing an alert.
RETENTION_S = 900


class _HostState:
    """One host's trailing ticks, plus the breach flag and reporter state for each of its rules."""

    SCHEMA = (
        "reach_ms bigint, breached array<boolean>, memories array<array<bigint>>, "
        "directory binary, newest binary"
    )

    def __init__(self, processor: "RuleProcessor", state: tuple | None):
        self._reporter = processor.reporter
        self._retention_ms = processor.retention_s * SECOND_MS
        self._blank = list(self._reporter.blank_memory)
        default_state = (
            0,
            [False for _ in LIMIT_TYPES],
            [self._blank for _ in LIMIT_TYPES],
        )
        self.reach_ms, breached, reporter_states, *serialized_ticks = (
            state or default_state
        )
        self.breached = dict(zip(LIMIT_TYPES, breached))
        self.memories = dict(zip(LIMIT_TYPES, map(list, reporter_states)))
        self.trailing = TrailingTicks(
            processor.pages, processor.page_size, *serialized_ticks
        )

    def evaluate(self, new_ticks: np.ndarray, rules: dict[str, dict]) -> list[tuple]:
        """Evaluate `rules` on `new_ticks` and return the reporter's rows, prefixed with `limit_type`."""
        self.trailing.add(new_ticks)
        tick_ms = new_ticks[:, 0]
        lookbacks_ms = [
            min(max(rule["period_s"], 0), MAX_PERIOD_S) * SECOND_MS
            for rule in rules.values()
        ]
        self.reach_ms, rows = max([self._retention_ms, *lookbacks_ms]), []
        per_rule = zip(
            map(int, rules),
            rules.values(),
            lookbacks_ms,
            self.trailing.totals(tick_ms, lookbacks_ms),
        )
        for limit_type, rule, lookback_ms, totals in per_rule:
            evaluations = self._verdicts(
                tick_ms, totals, lookback_ms, limit_type, **rule
            )
            self.breached[limit_type] = bool(evaluations.breached[-1])
            reporter_rows = self._reporter.on_ticks(
                self.memories[limit_type], evaluations
            )
            rows += [(limit_type, *row) for row in reporter_rows]
        return rows

    def _verdicts(
        self,
        tick_ms,
        totals,
        lookback_ms: int,
        limit_type: int,
        limit_value: float | str,
        period_s: int,
    ) -> RuleEvaluations:
        limit_value = float(limit_value)
        win_bytes, win_packets = totals
        fact_value = win_bytes // win_packets if limit_type == THRESHOLD else win_bytes
        breached = fact_value > limit_value
        changed = breached != np.concatenate(
            ([self.breached[limit_type]], breached[:-1])
        )
        return RuleEvaluations(
            limit_value, period_s, lookback_ms, tick_ms, fact_value, breached, changed
        )

    def pass_time(self, now_ms: float) -> list[tuple]:
        """Evict ticks that no future window can include, and return the rows for expired reporter timers."""
        self.trailing.forget_until(now_ms - self.reach_ms)
        self.trailing.fill_pages()
        return [
            (limit_type, *row)
            for limit_type, reporter_state in self.memories.items()
            if (due_ms := self._reporter.due_ms(reporter_state)) is not None
            and due_ms <= now_ms
            for row in self._reporter.on_due(reporter_state)
        ]

    def outcome(self, rows: list[tuple]) -> StepResult:
        """Build the step result. An idle host keeps its flags and reporter state, or is evicted if all are unset."""
        last_ms = self.trailing.last_ms
        reporter_states = list(self.memories.values())
        breached = list(self.breached.values())
        if (
            last_ms is None
            and not any(breached)
            and all(s == self._blank for s in reporter_states)
        ):
            return StepResult(rows, None)
        expiry_ms = None if last_ms is None else last_ms + self.reach_ms
        timers_ms = [
            ms
            for ms in (expiry_ms, *map(self._reporter.due_ms, reporter_states))
            if ms is not None
        ]
        state = (self.reach_ms, breached, reporter_states, *self.trailing.save())
        return StepResult(rows, state, min(timers_ms, default=None))


class RuleProcessor(HostProcessor):
    """Evaluates ticks against their host's JSON `rules` column and passes the results to a reporter.

    Null `rules` fall back to `default_rules`, which keeps rows small for hosts without settings.
    """

    state_schema = _HostState.SCHEMA

    def __init__(
        self,
        reporter: Reporter,
        page_size: int = TICKS_PER_PAGE,
        retention_s: int = 0,
        default_rules: str = "{}",
    ):
        self.reporter = reporter
        self.default_rules = default_rules
        self.retention_s = retention_s
        self.page_size = page_size
        self.output_columns = {"limit_type": "int", **reporter.columns}

    def init(self, handle) -> None:
        super().init(handle)
        self.pages = handle.getMapState("pages", PAGE_KEY_SCHEMA, PAGE_SCHEMA)

    def step(self, state, batch, now_ms) -> StepResult:
        host, rows = _HostState(self, state), []
        if batch:
            rules = batch.first_chunk["rules"][0]
            rows = host.evaluate(
                batch.ticks,
                json.loads(rules if isinstance(rules, str) else self.default_rules),
            )
        return host.outcome(rows + host.pass_time(now_ms))

    def handleInitialState(self, key, initialState, timerValues) -> None:
        """Merge a chunk of a host's `BootstrapState` rows into its state. Rows may arrive in any order."""

        def merge_initial_state(state: tuple | None) -> StepResult:
            host = _HostState(self, state)
            host.trailing.add(collect_sorted_ticks([initialState]))
            host.reach_ms = max(host.reach_ms, int(initialState["reach_ms"].max()))
            for limit_type in LIMIT_TYPES:
                host.breached[limit_type] |= bool(
                    initialState[f"open_{limit_type}"].any()
                )
            return host.outcome([])

        if len(initialState):
            self.update(merge_initial_state)


def _snapshot_rules(run: StreamRun, settings: DataFrame) -> tuple[DataFrame, str]:
    """Snapshot the rules for this run and return the per-host `rules` and the defaults, encoded as JSON.

    The snapshot is materialized so that Spark knows its size and broadcasts it only when it is small.
    """
    rules = rules_by_host(settings).withColumn("rules", to_json("rules"))
    rules = materialize_to_parquet(rules, f"{run.checkpoint}/rules/{uuid.uuid4().hex}")
    defaults = rules.where(col("host_ip").isNull()).collect()
    return rules, defaults[0].rules if defaults else "{}"


def evaluate_streaming_rules(
    run: StreamRun,
    packets: DataFrame,
    settings: DataFrame,
    reporter: Reporter,
    initial_state: DataFrame | None = None,
    page_size: int = TICKS_PER_PAGE,
    retention_s: int = RETENTION_S,
) -> DataFrame:
    """Evaluate both rules for every host and return the output of `reporter` as a stream.

    A resumed run applies the new `settings` and preserves trailing traffic and breach flags. Ticks
    are retained for the maximum of `retention_s` and the host's two periods. A period increased
    beyond that starts with incomplete history, so a resumed run logs a warning.
    `initial_state` comes from a `BootstrapState` and is read only on a checkpoint's first run.
    """
    is_resumed = Files(run.spark, run.checkpoint).exists(f"{run.checkpoint}/rules")
    if is_resumed and not settings.where(col("period_s") > retention_s).isEmpty():
        _log.warning(
            "some periods exceed the retention of %d s; any that were raised start incomplete",
            retention_s,
        )
    rules, default_rules = _snapshot_rules(run, settings)
    ticks_with_rules = aggregate_ticks(packets, run.clock).join(
        rules, "host_ip", "left"
    )
    return RuleProcessor(reporter, page_size, retention_s, default_rules).apply_to(
        ticks_with_rules, initial_state
    )
