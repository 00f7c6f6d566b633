"""Tests that approximate results match exact results within their documented error bounds."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.building import delete_last_commit, land, packet, collect_sorted_rows
from tests.comparing import run_sql
from wiretally.jobs.intake import save_sample
from wiretally.operators.history import (
    estimate_active_hosts_between,
    build_hourly_host_sketches,
)
from wiretally.operators.senders import estimate_distinct_senders
from wiretally.plans import alerts, history, senders, streams, traffic
from wiretally.plans.shared_sql import (
    VALID_PACKETS_CTE,
    PACKET_STATES_CTE,
    VALID_HISTORY_CTE,
    decode_frames_cte,
    floor_to_multiple,
    window_start,
)
from wiretally.sources.packets import read_clean_packets
from wiretally.streaming import heavy_hosts
from wiretally.streaming.feeds import packet_records
from wiretally.streaming.runs import REPLAY, StreamRun


def get_exact_results(
    query: str, data_dir: str, num_key_columns: int
) -> dict[tuple, tuple]:
    rows = zip(*(column.to_pylist() for column in run_sql(query, data_dir).columns))
    return {row[:num_key_columns]: row[num_key_columns:] for row in rows}


def pair_with_exact_results(
    result_df, exact_results: dict[tuple, tuple]
) -> list[tuple]:
    """Assert that the keys match, then return each row's non-key values followed by the exact values."""
    num_key_columns = len(next(iter(exact_results)))
    rows = collect_sorted_rows(result_df)
    assert [row[:num_key_columns] for row in rows] == sorted(exact_results)
    return [
        (*row[num_key_columns:], *exact_results[row[:num_key_columns]]) for row in rows
    ]


def assert_is_quantile(
    estimate: int, values: list[int], quantile: float, rank_error: float
) -> None:
    values = np.array(values)
    assert estimate in values
    assert (values < estimate).sum() <= (quantile + rank_error) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - rank_error) * len(values) - 1


def assert_heavy_hitters_found(result_df, data_dir: str) -> None:
    host_bytes_sql = (
        "SELECT device, host_ip, sum(wire_len)::BIGINT FROM counted GROUP BY ALL"
    )
    exact_results = get_exact_results(
        f"WITH {VALID_PACKETS_CTE} {host_bytes_sql}", data_dir, 2
    )
    device_totals = defaultdict(int)
    for (device, _), (host_bytes,) in exact_results.items():
        device_totals[device] += host_bytes
    reported = {row[:2]: row[2:] for row in collect_sorted_rows(result_df)}
    assert reported.keys() >= {
        key
        for key, (host_bytes,) in exact_results.items()
        if host_bytes >= 0.02 * device_totals[key[0]] > 0
    }
    for key, (estimate, device_bytes) in reported.items():
        assert device_bytes == device_totals[key[0]] > 0
        assert exact_results[key][0] >= 0.01 * device_bytes
        assert 0 <= exact_results[key][0] - estimate <= 0.005 * device_bytes


def test_packet_size_quantiles(spark, data_dir):
    packet_sizes_sql = f"WITH {VALID_PACKETS_CTE} SELECT host_ip, list(wire_len) FROM counted GROUP BY 1"
    exact_results = get_exact_results(packet_sizes_sql, data_dir, 1)
    for packet_count, *estimates, sizes in pair_with_exact_results(
        traffic.approx_packet_size_quantiles(spark, data_dir), exact_results
    ):
        assert packet_count == len(sizes)
        assert estimates == sorted(estimates)
        for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99)):
            assert_is_quantile(estimate, sizes, quantile, 0.01)


def test_suggested_limits(spark, data_dir):
    observed_values_sql = "SELECT host_ip, limit_type, period_s, list(fact_value) FROM states GROUP BY ALL"
    exact_results = get_exact_results(
        f"WITH {PACKET_STATES_CTE} {observed_values_sql}", data_dir, 3
    )
    for tick_count, suggested_limit, values in pair_with_exact_results(
        alerts.suggested_limits(spark, data_dir), exact_results
    ):
        assert tick_count == len(values)
        assert_is_quantile(suggested_limit, values, 0.99, 0.005)


def test_active_hosts(spark, data_dir):
    grains = {
        "hour": floor_to_multiple("instant_ms", 3_600_000),
        "day": floor_to_multiple("instant_ms", 86_400_000),
        "all": "0",
    }
    counts_sql = " UNION ALL ".join(
        f"SELECT '{grain}', {start_expr}, count(DISTINCT host_ip) FROM history GROUP BY ALL"
        for grain, start_expr in grains.items()
    )
    exact_results = get_exact_results(
        f"WITH {VALID_HISTORY_CTE} {counts_sql}", data_dir, 2
    )
    for estimate, exact_count in pair_with_exact_results(
        history.approx_active_hosts(spark, data_dir), exact_results
    ):
        assert estimate == pytest.approx(exact_count, rel=0.05, abs=2)


def test_hourly_sketches_estimate_distinct_hosts_over_hour_range(spark):
    windows_df = spark.range(400_000).selectExpr(
        "(id div 100000) * 3600000 AS instant_ms",
        "string(id - (id div 100000) * 50000) AS host_ip",
    )
    (estimate,) = estimate_active_hosts_between(
        build_hourly_host_sketches(windows_df), 3_600_000, 3 * 3_600_000
    ).first()
    assert estimate == pytest.approx(150_000, rel=0.05)


def test_distinct_senders(spark, data_dir):
    counts_sql = f"""
        WITH {decode_frames_cte("ipv4", "frames")}
        SELECT host_ip, {window_start(3600)}, count(*), sum(wire_len)::BIGINT, count(DISTINCT sender_ip)
        FROM ipv4 GROUP BY ALL"""
    for row in pair_with_exact_results(
        senders.approx_distinct_senders(spark, data_dir),
        get_exact_results(counts_sql, data_dir, 2),
    ):
        assert row[:2] == row[3:5]
        assert 1 <= row[2] == pytest.approx(row[5], rel=0.1, abs=2)


def test_distinct_senders_at_high_cardinality(spark):
    packets_df = spark.range(300_000).selectExpr(
        "timestamp_micros(id) AS ts",
        "'h' AS host_ip",
        "60 AS wire_len",
        "string(id div 2) AS sender_ip",
    )
    assert estimate_distinct_senders(packets_df).first().senders == pytest.approx(
        150_000, rel=0.1
    )


def test_sampled_traffic(spark, data_dir):
    moments_sql = f"""
        WITH {VALID_PACKETS_CTE}
        SELECT device, count(*), sum(wire_len)::BIGINT, sum(wire_len ** 2), max(wire_len)
        FROM counted GROUP BY 1"""
    rows = pair_with_exact_results(
        traffic.sampled_traffic_estimate(spark, data_dir),
        get_exact_results(moments_sql, data_dir, 1),
    )
    for (
        sample_size,
        estimate,
        packet_count,
        total_bytes,
        sum_of_squares,
        max_wire_len,
    ) in rows:
        assert abs(sample_size - packet_count / 20) <= 5 + 1.2 * packet_count**0.5
        assert (
            abs(estimate - total_bytes) <= 20 * max_wire_len + 25 * sum_of_squares**0.5
        )


def test_sampling_is_deterministic_per_seed_and_samples_duplicates_independently(
    spark, tmp_path
):
    duplicates = [packet(0, "h", 10)] * 20_000
    land(
        tmp_path,
        "packets",
        duplicates + [packet(n, "g", n, device="b") for n in range(2000)],
    )
    packets_df = read_clean_packets(spark, str(tmp_path))
    baseline, same_seed_result, other_seed_result = (
        collect_sorted_rows(save_sample(packets_df, f"{tmp_path}/sample", seed=n))
        for n in (1, 1, 2)
    )
    assert baseline == same_seed_result != other_seed_result
    assert baseline[1][1] == pytest.approx(1000, abs=150)


def test_heavy_hitters(spark, data_dir):
    assert_heavy_hitters_found(streams.stream_heavy_hosts(spark, data_dir), data_dir)


def test_heavy_hitters_respect_error_bounds_and_counter_limit_across_failures(
    spark, tmp_path
):
    counter_table = heavy_hosts.get_counter_table(spark, f"{tmp_path}/counters")
    for batch_index in range(3):
        background_packets = [
            packet(0, f"{batch_index}.{n}", 50 + n % 100) for n in range(3000)
        ]
        heavy_hitter_packets = [
            packet(0, "steady", 7000),
            packet(0, f"burst {batch_index}", 12_000 * batch_index),
        ]
        source = land(
            tmp_path,
            "packets",
            [
                *background_packets,
                *heavy_hitter_packets,
                packet(0, "h", 0, device="idle"),
            ],
        )
        with StreamRun(spark, f"{tmp_path}/checkpoint", REPLAY) as run:
            heavy_hosts.start_heavy_hosts(
                run, packet_records(run, source), counter_table
            )
        assert counter_table.read().where(col("host_ip").isNotNull()).count() <= 500
        assert_heavy_hitters_found(
            heavy_hosts.heavy_hosts(counter_table.read()), str(tmp_path)
        )
        delete_last_commit(tmp_path / "checkpoint/heavy_hosts")
