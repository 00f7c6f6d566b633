"""Tests that per-host stateful processors match naive implementations for arbitrary micro-batch boundaries."""

import json
import math
import weakref
from types import SimpleNamespace

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from wiretally.operators.rules import RULE_FIELDS
from wiretally.streaming.event_time import EVENT_TIME_OFFSET_MS, END_OF_TIME_MS
from wiretally.streaming.quotas import QuotaProcessor
from wiretally.streaming.reporters import (
    CooldownReporter,
    IdleRecoveryReporter,
    LatestStateReporter,
    TransitionReporter,
)
from wiretally.streaming.rules import RuleProcessor


class SingleHostHarness:
    """In-memory fake of Spark's state store and timers for a single host."""

    def __init__(self, processor, rules: dict[int, tuple[float, int]] | None = None):
        self.value = None
        self.pages = {}
        self.timers = set()
        self.pages_read = 0
        self.rules = {
            limit_type: dict(zip(RULE_FIELDS, rule))
            for limit_type, rule in (rules or {}).items()
        }
        self._processor = processor
        value_state = SimpleNamespace(
            exists=lambda: self.value is not None,
            get=lambda: self.value,
            update=self._save,
            clear=lambda: self._save(None),
        )
        map_state = SimpleNamespace(
            getValue=self._read,
            updateValue=self.pages.__setitem__,
            removeKey=self.pages.pop,
        )
        processor.init(
            SimpleNamespace(
                getValueState=lambda *_: value_state,
                getMapState=lambda *_: map_state,
                registerTimer=self.timers.add,
                deleteTimer=self.timers.remove,
            )
        )

    def _save(self, value: tuple | None) -> None:
        self.value = value

    def _read(self, key: tuple) -> tuple:
        self.pages_read += 1
        return self.pages[key]

    def batch(
        self, ticks: list[tuple[int, int, int]], watermark_ms: int
    ) -> list[tuple]:
        """Process finalized `ticks` and expired timers at `watermark_ms`, and return the emitted rows."""
        timer_values = SimpleNamespace(
            getCurrentWatermarkInMs=lambda: watermark_ms + EVENT_TIME_OFFSET_MS
        )
        output_pdfs = []
        if ticks:
            encoded_ticks = [" ".join(map(str, tick)) for tick in reversed(ticks)]
            input_pdf = pd.DataFrame(
                {"tick": encoded_ticks, "rules": json.dumps(self.rules)}
            )
            output_pdfs += self._processor.handleInputRows(
                ("h",), iter([input_pdf[:1], input_pdf[1:]]), timer_values
            )
        for timer in [
            timer
            for timer in self.timers
            if timer <= watermark_ms + EVENT_TIME_OFFSET_MS
        ]:
            output_pdfs += self._processor.handleExpiredTimer(
                ("h",), timer_values, None
            )
            self.timers.remove(timer)
        assert len(self.timers) <= 1
        return [
            tuple(json.loads(row_json).values())[1:]
            for pdf in output_pdfs
            for row_json in pdf[0]
        ]

    def play(
        self, ticks: list[tuple[int, int, int]], batch_boundaries_s: set[int]
    ) -> list[tuple[int, tuple]]:
        """Replay `ticks` in micro-batches and pair each emitted row with the watermark before its batch."""
        batch_ends_ms = [
            *(1000 * boundary_s for boundary_s in sorted(batch_boundaries_s)),
            END_OF_TIME_MS,
        ]
        return [
            (start, row)
            for start, end in zip([-math.inf, *batch_ends_ms], batch_ends_ms)
            for row in self.batch(
                [tick for tick in ticks if start < tick[0] <= end], end
            )
        ]


def naive_rule_states(ticks, limit_type: int, limit_value: float, period_s: int):
    """Yield `(tick_ms, fact_value, breached, changed)` per tick, recomputing each rolling window from scratch."""
    was_breached = False
    for tick_ms, _, _ in ticks:
        window_ticks = [
            tick for tick in ticks if 0 <= tick_ms - tick[0] <= max(period_s, 0) * 1000
        ]
        _, total_bytes, packet_count = map(sum, zip(*window_ticks))
        fact_value = total_bytes // packet_count if limit_type == 1 else total_bytes
        yield tick_ms, fact_value, fact_value > limit_value, (
            fact_value > limit_value
        ) != was_breached
        was_breached = fact_value > limit_value


def run_processor(processor, rules, ticks, batch_boundaries_s) -> list[tuple]:
    return sorted(
        row
        for _, row in SingleHostHarness(processor, rules).play(
            ticks, batch_boundaries_s
        )
    )


seconds = st.integers(-20, 60)
traffic = st.dictionaries(
    seconds, st.tuples(st.integers(0, 300), st.integers(1, 3)), min_size=1, max_size=40
)
ticks_strategy = traffic.map(
    lambda totals: [(1000 * second, *totals[second]) for second in sorted(totals)]
)
period_strategy = st.sampled_from([-5, 0, 1, 3, 10, 30, 10**13])
rule_strategy = st.tuples(
    st.sampled_from([-1.0, 0.0, 60.5, 100.0, 400.0]), period_strategy
)
rules_by_type_strategy = st.dictionaries(st.sampled_from([1, 2]), rule_strategy)
page_size_strategy = st.sampled_from([1, 3, 1024])
hypothesis_settings = settings(max_examples=300, deadline=None, database=None)


@hypothesis_settings
@given(rules_by_type_strategy, ticks_strategy, st.sets(seconds), page_size_strategy)
def test_transitions(rules, ticks, batch_boundaries_s, page_size):
    expected = [
        (limit_type, tick_ms, fact_value, breached, *rule)
        for limit_type, rule in sorted(rules.items())
        for tick_ms, fact_value, breached, changed in naive_rule_states(
            ticks, limit_type, *rule
        )
        if changed
    ]
    assert (
        run_processor(
            RuleProcessor(TransitionReporter(True), page_size),
            rules,
            ticks,
            batch_boundaries_s,
        )
        == expected
    )


@hypothesis_settings
@given(rules_by_type_strategy, ticks_strategy, st.sets(seconds))
def test_cooldown(rules, ticks, batch_boundaries_s):
    expected = []
    for limit_type, rule in sorted(rules.items()):
        cooldown_end_ms, suppressed_count = -math.inf, 0
        for tick_ms, fact_value, breached, changed in naive_rule_states(
            ticks, limit_type, *rule
        ):
            if breached and changed and tick_ms >= cooldown_end_ms:
                expected.append(
                    (limit_type, tick_ms, fact_value, True, *rule, suppressed_count)
                )
                cooldown_end_ms = tick_ms + 10_000
                suppressed_count = 0
            elif breached and changed:
                suppressed_count += 1
    assert (
        run_processor(
            RuleProcessor(CooldownReporter(10)), rules, ticks, batch_boundaries_s
        )
        == expected
    )


@hypothesis_settings
@given(rule_strategy, ticks_strategy, st.sets(seconds))
def test_latest_state(rule, ticks, batch_boundaries_s):
    states = list(naive_rule_states(ticks, 2, *rule))
    since_ms = max(
        (tick_ms for tick_ms, _, _, changed in states if changed), default=ticks[0][0]
    )
    alert_count = sum(breached and changed for _, _, breached, changed in states)
    latest_state = run_processor(
        RuleProcessor(LatestStateReporter()), {2: rule}, ticks, batch_boundaries_s
    )[-1]
    assert latest_state == (2, *states[-1][:3], since_ms, alert_count)


@hypothesis_settings
@given(rules_by_type_strategy, ticks_strategy, st.sets(seconds), page_size_strategy)
def test_idle_breaches_close_in_batch_where_timeout_expires(
    rules, ticks, batch_boundaries_s, page_size
):
    expected = []
    for limit_type, (limit_value, period_s) in rules.items():
        idle_deadline_ms = None
        sentinel = (math.inf, 0, False, False)
        for tick_ms, _, breached, _ in [
            *naive_rule_states(ticks, limit_type, limit_value, period_s),
            sentinel,
        ]:
            if idle_deadline_ms is not None and idle_deadline_ms < tick_ms:
                expected.append((limit_type, idle_deadline_ms, "idle"))
                idle_deadline_ms = None
            if breached == (idle_deadline_ms is None):
                expected.append(
                    (limit_type, tick_ms, "alert" if breached else "recovery")
                )
            idle_deadline_ms = (
                tick_ms + 1000 * max(period_s + 1, 1) if breached else None
            )

    harness = SingleHostHarness(RuleProcessor(IdleRecoveryReporter(), page_size), rules)
    results = harness.play(ticks, batch_boundaries_s)
    assert sorted(row for _, row in results) == sorted(expected)
    assert all(
        previous_watermark_ms < event_ms
        for previous_watermark_ms, (_, event_ms, _) in results
    )
    assert not harness.pages and not harness.timers


@hypothesis_settings
@given(ticks_strategy, st.sets(seconds))
def test_quota_warnings_reset_at_midnight(ticks, batch_boundaries_s):
    expected = {}
    for tick_ms, _, _ in ticks:
        used_bytes = sum(
            num_bytes
            for other_ms, num_bytes, _ in ticks
            if other_ms <= tick_ms and (other_ms > 0) == (tick_ms > 0)
        )
        for percent in (50, 80, 100):
            if used_bytes * 100 > 333 * percent:
                expected.setdefault(
                    (tick_ms > 0, percent), (percent, tick_ms, used_bytes)
                )
    assert run_processor(
        QuotaProcessor(333, (50, 80, 100)), None, ticks, batch_boundaries_s
    ) == sorted(expected.values())


def test_backlog_is_read_in_chunks_with_default_rules():
    processor = RuleProcessor(
        TransitionReporter(),
        default_rules=json.dumps({2: dict(zip(RULE_FIELDS, (495.0, 60)))}),
    )
    SingleHostHarness(processor)
    chunk_refs = []

    def generate_backlog():
        for second in range(50, 0, -1):
            assert sum(chunk_ref() is not None for chunk_ref in chunk_refs) <= 2
            input_pdf = pd.DataFrame(
                {"tick": [f"{1000 * second} 10 1"], "rules": [None]}
            )
            chunk_refs.append(weakref.ref(input_pdf))
            yield input_pdf

    timer_values = SimpleNamespace(
        getCurrentWatermarkInMs=lambda: 50_000 + EVENT_TIME_OFFSET_MS
    )
    (output_pdf,) = processor.handleInputRows(("h",), generate_backlog(), timer_values)
    assert [tuple(json.loads(row_json).values()) for row_json in output_pdf[0]] == [
        ("h", 2, 50_000, 500, True, 495.0, 60)
    ]


def test_idle_host_state_is_evicted_unless_in_breach():
    within_limit, in_breach = (
        SingleHostHarness(
            RuleProcessor(TransitionReporter(), page_size=1), {2: (100.0, 5)}
        )
        for _ in range(2)
    )
    for harness, num_bytes in ((within_limit, 100), (in_breach, 101)):
        harness.batch([(1000, num_bytes, 1)], 5000)
        assert harness.pages
        harness.batch([], 6000)
        assert not harness.pages and not harness.timers
    assert within_limit.value is None
    assert in_breach.batch([(10**9, 101, 1)], 10**9) == []


def test_unchanged_state_is_not_rewritten():
    harness = SingleHostHarness(RuleProcessor(TransitionReporter()), {2: (100.0, 5)})
    assert len(harness.batch([(1000, 101, 1)], 60_000)) == 1
    saved_state = harness.value
    assert harness.batch([(61_000, 101, 1)], 120_000) == []
    assert harness.value is saved_state
    harness.batch([(121_000, 100, 1)], 180_000)
    assert harness.value is None


def test_page_is_read_once_for_both_rules():
    harness = SingleHostHarness(
        RuleProcessor(LatestStateReporter(), page_size=100, retention_s=900),
        {1: (1e9, 140), 2: (1e9, 150)},
    )
    harness.batch([(1000 * second, 60, 1) for second in range(200)], 199_000)
    assert [row[:3] for row in harness.batch([(200_000, 201, 1)], 200_000)] == [
        (1, 200_000, 61),
        (2, 200_000, 9201),
    ]
    assert harness.pages_read == 1


def test_null_rules_fall_back_to_defaults_and_malformed_addresses_are_preserved():
    processor = RuleProcessor(
        TransitionReporter(),
        default_rules=json.dumps({2: dict(zip(RULE_FIELDS, (-1.0, 0)))}),
    )
    timer_values = SimpleNamespace(getCurrentWatermarkInMs=lambda: EVENT_TIME_OFFSET_MS)
    # The malformed addresses are synthetic test data.
    for address in ("", " 10.0.0.1", "2025-03-11", 'grö"ße\n'):
        for rules, expected in (
            (None, [(address, 2, -1000, 0, True, -1.0, 0)]),
            ("{}", []),
        ):
            SingleHostHarness(processor)
            input_pdf = pd.DataFrame(
                {"host_ip": [address], "rules": [rules], "tick": ["-1000 0 1"]}
            )
            output_pdfs = processor.handleInputRows(
                (address,), iter([input_pdf, input_pdf[:0]]), timer_values
            )
            assert [
                tuple(json.loads(row_json).values())
                for pdf in output_pdfs
                for row_json in pdf[0]
            ] == expected


def test_batch_reads_at_most_one_page_per_rule_regardless_of_period():
    harness = SingleHostHarness(
        RuleProcessor(TransitionReporter(), page_size=100),
        {1: (1e9, 3_600), 2: (1e9, 86_400)},
    )
    harness.batch([(1000 * second, 60, 1) for second in range(100_000)], 99_999_000)
    assert len(harness.pages) == 864
    for second in range(100_000, 100_200):
        harness.pages_read = 0
        harness.batch([(1000 * second, 60, 1)], 1000 * second)
        assert harness.pages_read <= 2
