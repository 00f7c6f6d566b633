"""DuckDB SQL equivalents of the queries in `wiretally.plans.streams`."""

from wiretally.plans.shared_sql import (
    VALID_PACKETS_CTE,
    LINE_PACKETS_CTE,
    PUBLISHED_RECORDS_CTE,
    VALID_HISTORY_CTE,
    floor_to_multiple,
    build_statistics_query,
    utc_day,
    window_end,
    window_start,
)

DEDUPLICATED_STATISTICS = f"""
WITH {VALID_PACKETS_CTE}, once AS (SELECT DISTINCT device, ts, host_ip, wire_len FROM counted)
{build_statistics_query("once")}"""

LINE_STATISTICS = f"WITH {LINE_PACKETS_CTE} {build_statistics_query('line_packets')}"

ON_TIME_AND_LATE_TRAFFIC = f"""
WITH {VALID_PACKETS_CTE}, sorted AS (
    SELECT *, epoch_us(arrived_at) - epoch_us(ts) > 60000000 AS is_late FROM counted
)
SELECT {window_end(10)}::VARCHAR AS time_stamp, host_ip,
       sum(if(is_late, 0, wire_len))::BIGINT AS traffic_consumed,
       sum(wire_len) FILTER (NOT is_late) / count(*) FILTER (NOT is_late) AS average_speed,
       count(*) FILTER (is_late) AS late_packets, sum(if(is_late, wire_len, 0))::BIGINT AS late_bytes
FROM sorted GROUP BY 1, 2"""

SLIDING_RATES = f"""
WITH {VALID_PACKETS_CTE}, copied AS (
    SELECT *, {window_end(10)} + 10000 * unnest(range(6)) AS end_ms FROM counted
)
SELECT host_ip, end_ms, sum(wire_len)::BIGINT AS bytes, count(*) AS packets,
       sum(wire_len) / 60 AS bytes_per_second
FROM copied GROUP BY 1, 2"""

HOST_SESSIONS = f"""
WITH {VALID_PACKETS_CTE}, spaced AS (
    SELECT *, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY host_ip ORDER BY ts) AS gap_us
    FROM counted
), numbered AS (
    SELECT *, count(*) FILTER (gap_us > 60000000) OVER (PARTITION BY host_ip ORDER BY ts) AS session_no
    FROM spaced
)
SELECT host_ip, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS packets,
       sum(wire_len)::BIGINT AS bytes
FROM numbered GROUP BY host_ip, session_no"""

DEVICE_SILENCES = f"""
WITH spaced AS (
    SELECT *, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY device ORDER BY ts) AS gap_us
    FROM (SELECT DISTINCT device, ts FROM packets WHERE ts IS NOT NULL)
), numbered AS (
    SELECT *, count(*) FILTER (gap_us > 900000000) OVER (PARTITION BY device ORDER BY ts) AS stretch_no
    FROM spaced
)
SELECT device, min(ts) AS active_since, max(ts) AS silent_since FROM numbered GROUP BY device, stretch_no
HAVING epoch_us(max(ts)) + 900000000 <= (SELECT {floor_to_multiple("epoch_us(max(ts))", 1000)} FROM packets)"""

ANOMALOUS_WINDOWS = f"""
WITH {VALID_PACKETS_CTE}, {VALID_HISTORY_CTE}, baselines AS (
    SELECT host_ip, avg(ln(1 + bytes)) AS mean, stddev_pop(ln(1 + bytes)) AS deviation
    FROM history GROUP BY 1 HAVING count(*) >= 30
), windows AS (
    SELECT host_ip, {window_end(10)} AS end_ms, sum(wire_len)::BIGINT AS bytes
    FROM counted GROUP BY 1, 2
)
SELECT host_ip, end_ms, bytes, mean IS NOT NULL AS own_baseline,
       (ln(1 + bytes) - coalesce(mean, (SELECT avg(ln(1 + bytes)) FROM history)))
       / greatest(coalesce(deviation, (SELECT stddev_pop(ln(1 + bytes)) FROM history)), 0.1) AS score
FROM windows LEFT JOIN baselines USING (host_ip) WHERE score > 2"""

QUOTA_WARNINGS = f"""
WITH {VALID_PACKETS_CTE}, seconds AS (
    SELECT host_ip, {utc_day(window_start(1))} AS utc_day, {window_end(1)} AS tick_ms,
           sum(wire_len) AS bytes
    FROM counted GROUP BY ALL
), running AS (
    SELECT *, (sum(bytes) OVER (PARTITION BY host_ip, utc_day ORDER BY tick_ms))::BIGINT AS used
    FROM seconds
)
SELECT host_ip, utc_day, level_percent, min(tick_ms) AS tick_ms, min(used) AS used_bytes
FROM (SELECT *, unnest([50, 80, 100]) AS level_percent FROM running)
WHERE used > 5000 * level_percent GROUP BY 1, 2, 3"""

DISTINCT_ALERTS = f"""
WITH {PUBLISHED_RECORDS_CTE}
SELECT * EXCLUDE (topic_partition, record_offset), count(*) OVER alert AS deliveries
FROM records WINDOW alert AS (PARTITION BY host_ip, limit_type, tick_ms, breached)
QUALIFY row_number() OVER (alert ORDER BY sent_at, topic_partition, record_offset) = 1"""
