"""Tests that traffic sorts scale with input size by adding partitions rather than growing them."""

import uuid

import pytest
from pyspark.sql.functions import col

from tests.building import (
    SECOND,
    with_setting_ids,
    packet,
    collect_sorted_rows,
    table,
    write_tables,
)
from wiretally.operators.states import repartition_by_host
from wiretally.operators.tuning import simulate_limit_scenarios
from wiretally.plans import alerts, feeds, history, traffic
from wiretally.sources.tables import read_table
from wiretally.storage.workspace import checkpoint_reliably

BYTES_PER_TASK_KEY = "spark.wiretally.inputBytesPerTask"


@pytest.fixture
def allow_per_task(spark):
    yield lambda num_bytes: spark.conf.set(BYTES_PER_TASK_KEY, str(num_bytes))
    spark.conf.unset(BYTES_PER_TASK_KEY)


@pytest.fixture
def no_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def collect_rows_and_max_tasks(spark, query, data_dir: str) -> tuple[list[tuple], int]:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        rows = collect_sorted_rows(query(spark, data_dir))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    return rows, max(
        stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage
    )


@pytest.fixture
def assert_spreads(spark, tmp_path, allow_per_task):
    """Assert that a query uses more tasks and returns the same rows when its input is 20x the per-task size."""
    folder = tmp_path / "recorded traffic"
    data_dir = write_tables(
        folder,
        packets=[
            packet(
                n * SECOND,
                f"192.0.2.{n % 50}",
                n * 37 % 1500,
                device=f"eth{n % 3}",
                delay=n % 7 * 15 * SECOND,
            )
            for n in range(2_000)
        ],
        host_settings=with_setting_ids((None, 1, 800.0, 100), (None, 2, 2_000.0, 100)),
        settings_changes=[(1, 900 * SECOND, "192.0.2.7", 2, 500.0, 10, False)],
    )

    def assert_parallelism_scales(query) -> None:
        expected, baseline_tasks = collect_rows_and_max_tasks(spark, query, data_dir)
        allow_per_task((folder / "packets.parquet").stat().st_size // 20)
        actual, scaled_tasks = collect_rows_and_max_tasks(spark, query, data_dir)
        assert expected and actual == expected
        assert baseline_tasks < 10 <= scaled_tasks

    return assert_parallelism_scales


@pytest.fixture(scope="module")
def steady_traffic(spark, tmp_path_factory) -> str:
    """Write 20,000 packets (one per second for each of 200 hosts) that compress to a few kilobytes."""
    data_dir = str(tmp_path_factory.mktemp("steady"))
    defaults = with_setting_ids((None, 1, 100.0, 5), (None, 2, 600.0, 5))
    table(spark, "host_settings", defaults).write.parquet(
        f"{data_dir}/host_settings.parquet"
    )
    spark.range(0, 20_000, 1, 1).selectExpr(
        "timestamp_seconds(id div 200) AS ts",
        "concat('192.0.2.', id % 200) AS host_ip",
        "4 AS ip_version",
        "60 + id div 200 * 37 % 90 AS wire_len",
    ).write.parquet(f"{data_dir}/packets.parquet")
    return data_dir


@pytest.mark.parametrize(("count", "tasks"), [(1_000, 5), (4_000, 20)])
def test_partition_count_uses_row_count_without_input_files(
    spark, allow_per_task, count, tasks
):
    allow_per_task(3_200)
    ticks = checkpoint_reliably(
        spark.range(count).select(col("id").cast("string").alias("host_ip"))
    )
    assert repartition_by_host(ticks).rdd.getNumPartitions() == tasks


def test_row_count_handles_special_characters_in_paths(spark, tmp_path, allow_per_task):
    allow_per_task(16_000)
    df = spark.range(0, 20_000, 1, 1).selectExpr(
        "'h' AS host_ip", "if(id < 5, 'eth0:1', 'a b+c') AS device"
    )
    df.write.parquet(
        str(tmp_path / "site [1] {a,b} 5%" / "traffic"), partitionBy="device"
    )
    assert (
        repartition_by_host(
            spark.read.parquet(f"{tmp_path}/*/traffic")
        ).rdd.getNumPartitions()
        == 10
    )


def test_partition_count_uses_file_size_for_non_parquet_input(
    spark, tmp_path, allow_per_task
):
    allow_per_task(100)
    (tmp_path / "hosts.csv").write_text("192.0.2.1\n" * 70)
    assert (
        repartition_by_host(
            spark.read.csv(str(tmp_path), "host_ip string")
        ).rdd.getNumPartitions()
        == 7
    )


def test_late_packet_alert_impact_parallelism_scales(assert_spreads):
    assert_spreads(alerts.late_packet_alert_impact)


def test_late_packet_profile_parallelism_scales(assert_spreads):
    assert_spreads(feeds.late_packet_profile)


def test_alerts_under_changing_rules_parallelism_scales(assert_spreads):
    assert_spreads(alerts.alerts_under_changing_rules)


def test_rule_headroom_parallelism_scales(assert_spreads):
    assert_spreads(alerts.rule_headroom)


@pytest.mark.parametrize(
    "query",
    [
        alerts.rule_headroom,
        alerts.limit_what_if,
        alerts.settings_change_impact,
        feeds.late_packet_profile,
    ],
    ids=lambda query: query.__name__,
)
def test_traffic_parallelism_is_preserved_in_shuffle_join(
    assert_spreads, no_broadcasts, query
):
    assert_spreads(query)


def test_stored_statistics_parallelism_is_preserved_in_shuffle_join(
    spark, tmp_path, allow_per_task, no_broadcasts
):
    data_dir = write_tables(
        tmp_path,
        stats_history=[
            (str(n * 10_000), f"192.0.2.{n % 50}", n, float(n)) for n in range(1, 1_000)
        ],
        host_settings=with_setting_ids((None, 2, 500.0, 100)),
    )
    expected = collect_sorted_rows(history.history_limit_backtest(spark, data_dir))
    allow_per_task((tmp_path / "stats_history.parquet").stat().st_size // 10)
    actual, max_tasks = collect_rows_and_max_tasks(
        spark, history.history_limit_backtest, data_dir
    )
    assert expected and actual == expected
    assert max_tasks >= 10


def test_limit_for_alert_budget_parallelism_scales(assert_spreads):
    assert_spreads(alerts.limit_for_alert_budget)


def test_limit_for_alert_budget_parallelism_scales_regardless_of_compression(
    spark, steady_traffic, allow_per_task
):
    expected = collect_sorted_rows(alerts.limit_for_alert_budget(spark, steady_traffic))
    allow_per_task(16_000)
    actual, max_tasks = collect_rows_and_max_tasks(
        spark, alerts.limit_for_alert_budget, steady_traffic
    )
    assert len(expected) == 400 and actual == expected
    assert max_tasks == 10


def test_limit_scenarios_parallelism_scales(assert_spreads):
    assert_spreads(alerts.limit_what_if)


@pytest.mark.parametrize("factors", [(1, 4), (1, 2, 4)])
def test_parallelism_scales_with_number_of_period_factors(
    spark, steady_traffic, allow_per_task, no_broadcasts, factors
):
    def build_scenarios(spark, data_dir):
        settings = read_table(spark, data_dir, "host_settings")
        return simulate_limit_scenarios(
            traffic.tick_totals(spark, data_dir), settings, period_factors=factors
        )

    expected = collect_sorted_rows(build_scenarios(spark, steady_traffic))
    allow_per_task(32_000)
    actual, max_tasks = collect_rows_and_max_tasks(
        spark, build_scenarios, steady_traffic
    )
    assert len(expected) == 8 * len(factors) and actual == expected
    assert max_tasks >= 5 * len(factors)
