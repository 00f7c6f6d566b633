"""Tests that compare every built-in query with an exact result against its DuckDB reference SQL."""

import random
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests import odd_tables as odd
from tests.building import with_setting_ids, write_tables
from tests.comparing import assert_matches_sql
from wiretally.operators.validation import InvalidSettings
from wiretally.plans import (
    alerts,
    alerts_sql,
    feeds,
    feeds_sql,
    history,
    history_sql,
    models,
    monitor,
    monitor_sql,
    senders,
    senders_sql,
    settings,
    settings_sql,
    streams,
    streams_sql,
    traffic,
    traffic_sql,
)

REFERENCE_SQL = {
    monitor.traffic_monitor: monitor_sql.MONITOR_OUTPUTS,
    monitor.traffic_monitor_restart: monitor_sql.MONITOR_OUTPUTS,
    monitor.arrival_time_monitor: monitor_sql.MONITOR_OUTPUTS_BY_ARRIVAL,
    monitor.monitor_through_outages: monitor_sql.TOTALS_WITH_OUTAGES,
    monitor.stream_capture_alerts: monitor_sql.CAPTURE_ALERTS,
    monitor.stream_limit_alerts: monitor_sql.PUBLISHED_ALERTS,
    monitor.stream_frame_alerts: monitor_sql.FRAME_ALERTS,
    monitor.alert_broker_delivery: monitor_sql.EXACTLY_ONCE_ALERTS,
    monitor.monitor_warm_start: monitor_sql.ALERTS_AFTER_MIDPOINT,
    monitor.stream_breach_board: monitor_sql.LATEST_RULE_STATES,
    monitor.stream_idle_recoveries: monitor_sql.EVENTS_WITH_IDLE_TIMEOUT,
    monitor.stream_alert_cooldown: monitor_sql.THROTTLED_ALERTS,
    streams.stream_traffic_stats: traffic_sql.TEN_SECOND_STATISTICS,
    streams.stream_packet_dedup: streams_sql.DEDUPLICATED_STATISTICS,
    streams.stream_late_packet_split: streams_sql.ON_TIME_AND_LATE_TRAFFIC,
    streams.stream_sliding_rate: streams_sql.SLIDING_RATES,
    streams.stream_host_sessions: streams_sql.HOST_SESSIONS,
    streams.stream_device_silence: streams_sql.DEVICE_SILENCES,
    streams.stream_traffic_anomalies: streams_sql.ANOMALOUS_WINDOWS,
    streams.stream_daily_quota: streams_sql.QUOTA_WARNINGS,
    streams.stream_alert_ingest: streams_sql.DISTINCT_ALERTS,
    feeds.packet_intake: feeds_sql.RECORD_OUTCOMES,
    feeds.frame_decode: feeds_sql.DECODED_FRAMES,
    feeds.capture_file_scan: feeds_sql.CAPTURED_FRAMES,
    feeds.capture_file_stats: feeds_sql.CAPTURE_STATISTICS,
    feeds.capture_compaction: feeds_sql.HOURLY_CAPTURES,
    feeds.capture_file_audit: feeds_sql.CAPTURE_AUDIT,
    feeds.all_source_traffic: feeds_sql.TRAFFIC_BY_FEED,
    feeds.capture_gaps: feeds_sql.CAPTURE_GAPS,
    feeds.late_packet_profile: feeds_sql.LATENESS_PROFILE,
    traffic.tick_totals: traffic_sql.TICK_TOTALS,
    traffic.traffic_stats: traffic_sql.TEN_SECOND_STATISTICS,
    traffic.traffic_stats_backfill: traffic_sql.HOURLY_STATISTICS,
    traffic.stats_late_upsert: traffic_sql.STATISTICS_WITH_LOAD_COUNTS,
    traffic.top_hosts_per_hour: traffic_sql.TOP_HOSTS_PER_HOUR,
    traffic.subnet_traffic: traffic_sql.SUBNET_TRAFFIC,
    traffic.heavy_prefixes: traffic_sql.HEAVY_HITTER_PREFIXES,
    traffic.host_peak_burst: traffic_sql.PEAK_BURSTS,
    traffic.packet_size_histogram: traffic_sql.SIZE_HISTOGRAM,
    settings.settings_json_scan: settings_sql.SETTINGS_LINES,
    settings.settings_validation: settings_sql.FILE_VALIDATION_RESULTS,
    settings.settings_start_up: settings_sql.STARTUP_RULES,
    settings.settings_inherited: settings_sql.INHERITED_SETTINGS,
    settings.host_rules: settings_sql.PIVOTED_RULES,
    settings.effective_rules: settings_sql.EFFECTIVE_RULES,
    settings.settings_audit: settings_sql.SETTINGS_AUDIT,
    settings.settings_merge: settings_sql.MERGED_RULES,
    settings.settings_timeline: settings_sql.RULE_VERSIONS,
    alerts.rule_states: alerts_sql.RULE_STATES,
    alerts.limit_alerts: alerts_sql.ALERTS_WITH_MESSAGES,
    alerts.alert_backfill: alerts_sql.ALERTS_AND_RECOVERIES,
    alerts.breach_episodes: alerts_sql.BREACH_EPISODES,
    alerts.rule_headroom: alerts_sql.RULE_HEADROOM,
    alerts.flapping_rules: alerts_sql.FLAPPING_RULES,
    alerts.host_daily_compliance: alerts_sql.DAILY_COMPLIANCE,
    alerts.limit_what_if: alerts_sql.ALERTS_PER_SCENARIO,
    alerts.limit_for_alert_budget: alerts_sql.TIGHTEST_LIMITS,
    alerts.alerts_under_changing_rules: alerts_sql.VERSIONED_RULE_ALERTS,
    alerts.settings_change_impact: alerts_sql.CHANGE_IMPACT,
    alerts.late_packet_alert_impact: alerts_sql.ALERTS_CHANGED_BY_LATENESS,
    senders.alert_top_senders: senders_sql.TOP_SENDERS,
    senders.alert_sender_groups: senders_sql.SENDER_GROUPS,
    senders.flow_records: senders_sql.FLOWS,
    senders.alert_evidence_captures: senders_sql.ALERT_EVIDENCE,
    history.history_limit_backtest: history_sql.LIMIT_BACKTEST,
    history.stats_history_repair: history_sql.REPAIRED_HISTORY,
    history.stats_retention: history_sql.TIERED_HISTORY,
    history.stats_rollup: history_sql.HOURLY_AND_DAILY_TRAFFIC,
    history.host_bandwidth_p95: history_sql.BANDWIDTH_P95,
    history.host_growth_trend: history_sql.GROWTH_TRENDS,
    history.new_and_vanished_hosts: history_sql.HOST_TURNOVER,
    history.alert_daily_digest: history_sql.DAILY_DIGEST,
    history.alert_traffic_context: history_sql.TRAFFIC_AROUND_ALERTS,
    history.published_limit_drift: history_sql.LIMIT_DRIFT,
}


def named(query) -> str:
    return query.__name__


@pytest.fixture(scope="module")
def broken_defaults(tmp_path_factory) -> str:
    """Limit type 1 has no default. Type 2 has two, and the one that takes precedence has a null period."""
    host_rows = [
        row[1:] for row in odd.host_settings(random.Random(2)) if row[1] is not None
    ]
    rows = with_setting_ids(
        (None, 2, 2000.0, None), (None, 2, 1.0, 1), (None, None, 1.0, 1), *host_rows
    )
    return odd.write_edge_case_tables(
        tmp_path_factory.mktemp("broken_defaults"), seed=2, host_settings=rows
    )


@pytest.fixture(scope="module")
def no_traffic(tmp_path_factory) -> str:
    defaults = with_setting_ids((None, 1, 1.0, 1), (None, 2, 1.0, 1))
    return write_tables(tmp_path_factory.mktemp("no_traffic"), host_settings=defaults)


@pytest.fixture(scope="module")
def comparisons(request, spark) -> Iterator[dict[tuple, Future]]:
    """Run the selected comparisons four at a time, since small queries spend most of their time waiting."""

    def compare(query, data_dir: str) -> int:
        return assert_matches_sql(
            query(spark, data_dir), REFERENCE_SQL[query], data_dir
        )

    selected = (
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    )
    cases = [
        (case["query"], request.getfixturevalue(case["data_dir"])) for case in selected
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(compare, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=named)
def test_query_matches_reference_sql(comparisons, data_dir, query):
    assert comparisons[query, data_dir].result() > 0


@pytest.mark.parametrize(
    "query",
    [
        alerts.rule_states,
        alerts.limit_what_if,
        alerts.alerts_under_changing_rules,
        alerts.settings_change_impact,
        settings.settings_inherited,
        settings.host_rules,
        settings.effective_rules,
        settings.settings_audit,
        monitor.stream_breach_board,
    ],
    ids=named,
)
def test_incomplete_rules_are_skipped(spark, broken_defaults, query):
    assert (
        assert_matches_sql(
            query(spark, broken_defaults), REFERENCE_SQL[query], broken_defaults
        )
        > 0
    )


@pytest.mark.parametrize(
    "query",
    [
        monitor.traffic_monitor,
        monitor.traffic_monitor_restart,
        monitor.arrival_time_monitor,
        monitor.stream_limit_alerts,
        monitor.stream_frame_alerts,
        monitor.stream_capture_alerts,
        monitor.alert_broker_delivery,
        monitor.monitor_through_outages,
    ],
    ids=named,
)
def test_monitor_rejects_invalid_defaults(spark, broken_defaults, query):
    with pytest.raises(InvalidSettings):
        query(spark, broken_defaults)


@pytest.mark.parametrize(
    "query",
    [
        alerts.suggested_limits,
        feeds.capture_compaction,
        feeds.capture_file_stats,
        history.stats_retention,
        models.breach_early_warning,
        models.host_profile_clusters,
        models.traffic_forecast,
        models.traffic_level_shifts,
        monitor.traffic_monitor,
        senders.alert_evidence_captures,
        senders.alert_sender_groups,
        senders.flow_records,
        streams.stream_heavy_hosts,
        streams.stream_traffic_anomalies,
        traffic.heavy_prefixes,
        traffic.sampled_traffic_estimate,
        traffic.stats_late_upsert,
    ],
    ids=named,
)
def test_empty_tables_return_empty_result(spark, no_traffic, query):
    assert query(spark, no_traffic).collect() == []


def test_global_aggregates_are_returned_without_traffic(spark, no_traffic):
    assert history.approx_active_hosts(spark, no_traffic).collect() == [("all", 0, 0)]
    result = alerts.limit_what_if(spark, no_traffic)
    assert assert_matches_sql(result, alerts_sql.ALERTS_PER_SCENARIO, no_traffic) == 16
