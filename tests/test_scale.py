"""Tests that query plans scale to large and skewed data."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, unix_micros

from tests.building import with_setting_ids, collect_sorted_rows, table
from wiretally.operators.components import least_connected
from wiretally.operators.senders import group_hosts_by_shared_sender, rank_top_senders
from wiretally.operators.skew import join_summary
from wiretally.operators.traffic import find_peak_bursts
from wiretally.operators.validation import check_defaults
from wiretally.plans import alerts, feeds, history, settings, traffic


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def configure(spark):
    """Set Spark session configs for the duration of one test."""
    overridden_keys = []

    def set_conf(overrides: dict[str, str]) -> None:
        overridden_keys.extend(overrides)
        for key, value in overrides.items():
            spark.conf.set(key, value)

    set_conf({"spark.sql.maxMetadataStringLength": "1000"})
    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.mark.parametrize(
    "query",
    [
        alerts.alerts_under_changing_rules,
        alerts.breach_episodes,
        alerts.limit_for_alert_budget,
        alerts.limit_what_if,
        alerts.settings_change_impact,
        feeds.frame_decode,
        history.alert_traffic_context,
        history.host_bandwidth_p95,
        settings.settings_audit,
        settings.settings_timeline,
        settings.settings_validation,
        traffic.host_peak_burst,
        traffic.subnet_traffic,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_python_udfs_or_cartesian_joins(spark, odd_tables, query):
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop",
        get_executed_plan(query(spark, odd_tables)),
    )


def test_packet_scan_uses_predicate_pushdown_and_column_pruning(
    spark, odd_tables, configure
):
    plan = get_executed_plan(traffic.tick_totals(spark, odd_tables))
    assert "EqualTo(ip_version,4)" in plan and "GreaterThanOrEqual(wire_len,0)" in plan
    assert (
        "ReadSchema: struct<ts:timestamp,host_ip:string,ip_version:int,wire_len:bigint>"
        in plan
    )


def test_large_settings_join_shares_shuffle_with_window_functions(
    spark, odd_tables, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_executed_plan(alerts.rule_headroom(spark, odd_tables))
    assert "Broadcast" not in plan
    assert plan.count("packets.parquet") == 1
    assert plan.count("Exchange hashpartitioning") == len(
        ["packets to ticks", "ticks", "settings"]
    )


def test_ranking_applies_window_group_limit_before_shuffle(spark, odd_tables):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_executed_plan(traffic.top_hosts_per_hour(spark, odd_tables)),
    )


def test_summary_join_splits_skewed_partition(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "64",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        }
    )
    df = spark.range(0, 90_000, 1, 8).withColumn("key", expr("if(id % 3 = 0, 0, id)"))
    joined = join_summary(
        df, df.groupBy("key").agg(F.min("id").alias("least")), ["key"]
    )
    assert len(joined.collect()) == 90_000
    assert "skew=true" in get_executed_plan(joined)


def test_duplicate_defaults_are_counted_without_join_explosion(spark):
    defaults = spark.range(1_000_000).selectExpr(
        "string(null) AS host_ip",
        "1 AS limit_type",
        "1.0 AS limit_value",
        "id AS period_s",
    )
    assert check_defaults(defaults).first()[:2] == (10**12, 10**12)


def test_burst_detection_runs_in_linear_time_on_dense_traffic(spark):
    dense_packets = spark.range(600_000).selectExpr(
        "timestamp_micros(id) AS ts", "'h' AS host_ip", "1L AS wire_len"
    )
    assert collect_sorted_rows(
        find_peak_bursts(dense_packets), unix_micros("burst_end"), "bytes"
    ) == [(99_999, 100_000)]


def test_alerts_with_long_periods_are_not_joined_to_all_their_packets(spark):
    duration_s = 20_000
    flapping_traffic = spark.range(duration_s).selectExpr(
        "timestamp_seconds(id) AS ts",
        "'h' AS host_ip",
        "if(id % 2 = 0, 200000L, 0L) AS wire_len",
        f"lpad({duration_s} - id, 5, '0') AS sender_ip",
    )
    rules = table(spark, "host_settings", with_setting_ids((None, 1, 100_000.0, 10**9)))
    top_senders = rank_top_senders(flapping_traffic, rules)
    is_ranked_latest_first = expr(
        f"int(sender_ip) = {duration_s} - tick_ms / 1000 + 2 * place - 1"
    )
    # A zero-byte sender ranks among the top senders only for the second alert.
    assert collect_sorted_rows(
        top_senders.groupBy("bytes", is_ranked_latest_first).count()
    ) == [
        (0, False, 1),
        (200_000, True, 3 * duration_s // 2 - 3),
    ]


def test_sender_shared_by_all_hosts_does_not_cause_pairwise_join(spark):
    scanner_packets = spark.range(100_000, 130_000).selectExpr(
        "timestamp_seconds(0) AS ts",
        "string(id) AS host_ip",
        "60L AS wire_len",
        "'scanner' AS sender_ip",
    )
    groups = group_hosts_by_shared_sender(
        scanner_packets,
        table(spark, "host_settings", with_setting_ids((None, 2, 1.0, 0))),
    )
    assert collect_sorted_rows(groups.groupBy("group_ip").count()) == [
        ("100000", 30_000)
    ]


def test_connected_components_label_long_chains_with_minimum_node_id(spark):
    def node_id(index: int) -> int:
        return index * 37 % 400

    edges = [
        (node_id(index), node_id(index + 1)) for index in range(399) if index != 199
    ] + [(500, 500)]
    chains = [
        [node_id(index) for index in indices]
        for indices in (range(200), range(200, 400))
    ]
    expected = sorted(
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    )
    assert (
        collect_sorted_rows(
            least_connected(spark.createDataFrame(edges, "a long, b long"))
        )
        == expected
    )


def test_connected_components_size_estimate_does_not_compound_across_iterations(spark):
    roots = least_connected(spark.range(8).selectExpr("id", "id + 1 AS next"))
    assert collect_sorted_rows(roots) == [(node, 0) for node in range(1, 9)]
    assert roots._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 10**6
