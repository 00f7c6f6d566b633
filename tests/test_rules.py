"""Tests for batch statistics, rule evaluation and alert messages."""

import uuid

import pytest
from pyspark.sql.functions import col

from tests import worked_example as example
from tests.building import SECOND, with_setting_ids, packet, collect_sorted_rows, table
from wiretally.functions.messages import (
    alert_id,
    alert_message,
    is_well_formed,
    message_fields,
)
from wiretally.operators.changes import evaluate_versioned_rules
from wiretally.operators.states import ALERT_COLUMNS, alerts, evaluate_rules
from wiretally.operators.traffic import ticks, aggregate_by_window
from wiretally.operators.tuning import find_limit_for_alert_budget
from wiretally.sinks.statistics import to_statistics_rows
from wiretally.sources.packets import clean_packets


def compute_rule_states(spark, packets, settings):
    valid_packets = clean_packets(table(spark, "packets", packets))
    return evaluate_rules(ticks(valid_packets), table(spark, "host_settings", settings))


@pytest.fixture(scope="module")
def example_states(spark):
    return compute_rule_states(spark, example.PACKETS, example.SETTINGS)


def test_statistics_use_window_end_and_per_packet_average(spark):
    totals = aggregate_by_window(
        clean_packets(table(spark, "packets", example.PACKETS)), 10
    )
    assert (
        collect_sorted_rows(to_statistics_rows(totals)) == example.EXPECTED_STATISTICS
    )


def test_rule_states_match_worked_example(example_states):
    assert (
        collect_sorted_rows(example_states, *example.STATE_COLUMNS)
        == example.EXPECTED_STATES
    )


def test_recoveries_are_reported_only_when_enabled(example_states):
    assert (
        collect_sorted_rows(alerts(example_states), *example.CHANGE_COLUMNS)
        == example.EXPECTED_ALERTS
    )
    assert (
        collect_sorted_rows(alerts(example_states, True), *example.CHANGE_COLUMNS)
        == example.EXPECTED_CHANGES
    )


def test_messages_match_format_expected_by_subscribers(example_states):
    messages = [
        text
        for (text,) in alerts(example_states, True).select(alert_message()).collect()
    ]
    ids, bodies = zip(*(message.split(" ", 1) for message in messages))
    assert len({uuid.UUID(text) for text in ids}) == len(example.EXPECTED_CHANGES)
    assert {uuid.UUID(text).version for text in ids} == {3}
    assert {
        "ThresholdExceeded for 10.0.0.1 2000 ms FactValue=166, ThresholdValue=100.0, Period = 5",
        "LimitExceeded for 10.0.0.2 1000 ms FactValue=400, ThresholdValue=300.0, Period = 5",
        "LimitNorm for 10.0.0.1 7000 ms FactValue=419, ThresholdValue=500.0, Period = 5",
    } <= set(bodies)


def test_messages_round_trip_for_any_host_address(spark):
    rows = [
        ("10.0.0.1", 1, 1000, 5, 1e7, 30, True),
        ("", 2, -1000, 0, -0.00025, -5, False),
        (" a  for b ms FactValue=1, ", 2, 0, 2**62, 880.25, 2**62, True),
    ]
    formatted = spark.createDataFrame(rows, [*ALERT_COLUMNS, "breached"]).select(
        alert_message().alias("message"), alert_id().alias("written_id")
    )
    message = col("message")
    parsed = formatted.select(
        "*", *message_fields(message), is_well_formed(message).alias("strict")
    )
    assert collect_sorted_rows(parsed, *ALERT_COLUMNS, "breached") == sorted(rows)
    assert all(row.alert_id == row.written_id for row in parsed.collect())
    (well_formed_row,) = parsed.where("strict").collect()
    assert "ThresholdValue=1.0E7," in well_formed_row.message


def test_totals_do_not_overflow_at_32_bits(spark):
    packets = [packet(1, "h", 2_000_000_000), packet(2, "h", 2_000_000_000)]
    states = compute_rule_states(
        spark, packets, with_setting_ids((None, 1, 2e9, 0), (None, 2, 3e9, 0))
    )
    assert collect_sorted_rows(states, "fact_value", "breached") == [
        (2_000_000_000, False),
        (4_000_000_000, True),
    ]


@pytest.mark.parametrize(
    "period_s, totals", [(-(2**63), [1, 2, 4]), (1, [1, 3, 4]), (2**63 - 1, [1, 3, 7])]
)
def test_rule_evaluation_handles_extreme_periods(spark, period_s, totals):
    packets = [
        packet(0, "h", 1),
        packet(SECOND, "h", 2),
        packet(2 * 10**11 * SECOND, "h", 4),
    ]
    states = compute_rule_states(
        spark, packets, with_setting_ids((None, 2, 0.0, period_s))
    )
    assert [
        total for _, total in collect_sorted_rows(states, "tick_ms", "win_bytes")
    ] == totals


def test_settings_change_applies_to_ticks_ending_after_it(spark):
    valid_packets = clean_packets(
        table(spark, "packets", [packet(s * SECOND, "h", 10) for s in range(4)])
    )
    settings = table(spark, "host_settings", with_setting_ids((None, 2, 15.0, 0)))
    changes = [
        (1, 2 * SECOND, "h", 2, None, 60, False),
        (2, 4 * SECOND - 1, "h", 2, None, None, True),
    ]
    states = evaluate_versioned_rules(
        ticks(valid_packets), settings, table(spark, "settings_changes", changes)
    )
    assert collect_sorted_rows(states, "tick_ms", "fact_value", "changed") == [
        (1000, 10, False),
        (2000, 10, False),
        (3000, 30, True),
        (4000, 10, True),
    ]


def test_tightest_limit_requires_all_higher_limits_to_meet_alert_budget(spark):
    sizes = [50, 90, 50, 80, 50, 70, 50, 60]
    packets = [packet(second * SECOND, "h", size) for second, size in enumerate(sizes)]
    states = compute_rule_states(spark, packets, with_setting_ids((None, 2, 10.0, 0)))
    assert collect_sorted_rows(
        find_limit_for_alert_budget(states), "tight_limit", "alerts_then", "alerts_now"
    ) == [(60, 3, 1)]
