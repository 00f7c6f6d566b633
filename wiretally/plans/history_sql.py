"""DuckDB SQL equivalents of the queries in `wiretally.plans.history`."""

from wiretally.plans.shared_sql import (
    VALID_PACKETS_CTE,
    PUBLISHED_RECORDS_CTE,
    ACTIVE_SETTINGS_CTE,
    VALID_HISTORY_CTE,
    floor_to_multiple,
    utc_day,
)

_HOUR = floor_to_multiple("instant_ms", 3_600_000)
_DAY = floor_to_multiple("instant_ms", 86_400_000)

REPAIRED_HISTORY = f"""
WITH {VALID_HISTORY_CTE}
SELECT end_ms, host_ip, sum(bytes)::BIGINT AS bytes, sum(packets)::BIGINT AS packets,
       sum(bytes) / sum(packets) AS average_speed, bool_or(wrapped) AS wrapped
FROM history GROUP BY 1, 2"""

TIERED_HISTORY = f"""
WITH {VALID_HISTORY_CTE}, aged AS (
    SELECT *, {_DAY} >= max({_DAY}) OVER () - 86400000 AS is_recent FROM history
)
SELECT if(is_recent, 10, 3600) AS width_s, if(is_recent, end_ms, {_HOUR} + 3600000) AS end_ms,
       host_ip, sum(bytes)::BIGINT AS bytes, sum(packets)::BIGINT AS packets
FROM aged GROUP BY 1, 2, 3"""

HOURLY_AND_DAILY_TRAFFIC = f"""
WITH {VALID_HISTORY_CTE}, grained AS (
    SELECT 'hour' AS grain, {_HOUR} AS start_ms, 3600 AS seconds, * FROM history
    UNION ALL
    SELECT 'day', {_DAY}, 86400, * FROM history
)
SELECT grain, start_ms, host_ip, sum(bytes)::BIGINT AS bytes, sum(packets)::BIGINT AS packets,
       sum(bytes) / sum(packets) AS mean_packet_size, sum(bytes) / seconds AS bytes_per_second
FROM grained GROUP BY grain, start_ms, host_ip, seconds"""


def _gap_filled_slots_cte(slot_ms: int) -> str:
    """Build CTEs for bytes per host and time slot over the full history, zero-filling slots with no traffic."""
    return f"""{VALID_HISTORY_CTE}, active AS (
    SELECT host_ip, {floor_to_multiple("instant_ms", slot_ms)} // {slot_ms} AS slot, sum(bytes) AS bytes
    FROM history GROUP BY 1, 2
), filled AS (
    SELECT host_ip, slot, coalesce(bytes, 0) AS bytes, bytes IS NOT NULL AS is_active
    FROM (SELECT host_ip, unnest((SELECT generate_series(min(slot), max(slot)) FROM active)) AS slot
          FROM (SELECT DISTINCT host_ip FROM active))
    LEFT JOIN active USING (host_ip, slot)
)"""


BANDWIDTH_P95 = f"""
WITH {_gap_filled_slots_cte(300_000)}
SELECT host_ip, list_sort(list(bytes))[(count(*) * 95 + 99) // 100] * 8 / 300 AS p95_bps,
       max(bytes) * 8 / 300 AS peak_bps, count(*) FILTER (is_active) AS active_slots,
       sum(bytes)::BIGINT AS bytes
FROM filled GROUP BY 1"""

GROWTH_TRENDS = f"""
WITH {_gap_filled_slots_cte(86_400_000)}, fitted AS (
    SELECT host_ip, avg(bytes) AS mean_bytes,
           coalesce((count(*) * sum(bytes * slot) - sum(bytes) * sum(slot))
                    / nullif(count(*) * sum(slot * slot) - sum(slot) * sum(slot), 0), 0) AS gradient,
           mean_bytes + gradient * (max(slot) + 7 - avg(slot)) AS projected
    FROM filled GROUP BY 1
)
SELECT host_ip, mean_bytes, if(abs(gradient) <= 0.001, 0, gradient) AS slope,
       if(projected <= 0.001, 0, projected) AS projected_bytes
FROM fitted"""

HOST_TURNOVER = f"""
WITH {VALID_HISTORY_CTE}, {VALID_PACKETS_CTE}, earlier AS (
    SELECT host_ip, sum(bytes) AS bytes, min(instant_ms) AS first_ms, max(instant_ms) AS last_ms
    FROM history GROUP BY 1
), present AS (
    SELECT host_ip, sum(wire_len) AS bytes, min(ms) AS first_ms, max(ms) AS last_ms
    FROM (SELECT *, {floor_to_multiple("epoch_us(ts)", 1000)} // 1000 AS ms FROM counted) GROUP BY 1
)
SELECT host_ip,
       CASE WHEN e.bytes IS NULL THEN 'new' WHEN p.bytes IS NULL THEN 'vanished'
            ELSE 'active' END AS status,
       coalesce(e.bytes, 0)::BIGINT AS bytes_before, coalesce(p.bytes, 0)::BIGINT AS bytes_now,
       least(e.first_ms, p.first_ms) AS first_ms, greatest(e.last_ms, p.last_ms) AS last_ms
FROM earlier e FULL JOIN present p USING (host_ip)"""

DAILY_DIGEST = f"""
WITH {PUBLISHED_RECORDS_CTE}, timed AS (
    SELECT *, min(epoch_us(sent_at)) OVER (PARTITION BY host_ip, limit_type, tick_ms) AS first_us
    FROM records WHERE breached
)
SELECT {utc_day("tick_ms")} AS utc_day, host_ip, limit_type, count(DISTINCT tick_ms) AS alerts,
       count(*) AS deliveries, max(fact_value) AS worst_fact,
       max({floor_to_multiple("first_us", 1000)} // 1000 - tick_ms) AS max_delay_ms
FROM timed GROUP BY 1, 2, 3"""

TRAFFIC_AROUND_ALERTS = f"""
WITH {PUBLISHED_RECORDS_CTE}, {VALID_HISTORY_CTE}
SELECT host_ip, limit_type, tick_ms,
       sum(if(instant_ms - tick_ms BETWEEN -300000 AND -1, bytes, 0))::BIGINT AS bytes_before,
       sum(if(instant_ms - tick_ms BETWEEN 0 AND 299999, bytes, 0))::BIGINT AS bytes_after
FROM (SELECT DISTINCT host_ip, limit_type, tick_ms FROM records WHERE breached)
LEFT JOIN history USING (host_ip) GROUP BY 1, 2, 3"""

LIMIT_DRIFT = f"""
WITH {PUBLISHED_RECORDS_CTE}, {ACTIVE_SETTINGS_CTE}, beside AS (
    SELECT r.*, coalesce(o.limit_value, d.limit_value) AS value_now,
           coalesce(o.period_s, d.period_s) AS period_now,
           row_number() OVER (ORDER BY tick_ms, sent_at, topic_partition, record_offset) AS place
    FROM records r
    LEFT JOIN own o ON o.host_ip = r.host_ip AND o.limit_type = r.limit_type
    LEFT JOIN defaults d ON d.limit_type = r.limit_type
    WHERE breached
    QUALIFY row_number() OVER (PARTITION BY r.host_ip, r.limit_type, tick_ms
                               ORDER BY sent_at DESC, topic_partition DESC, record_offset DESC) = 1
)
SELECT host_ip, limit_type, value_now AS limit_value, period_now AS period_s,
       arg_max(b.limit_value, place) AS published_limit_value,
       arg_max(b.period_s, place) AS published_period_s, count(DISTINCT tick_ms) AS alerts,
       count(*) FILTER (b.period_s = period_now) AS comparable_alerts,
       count(*) FILTER (b.period_s = period_now AND fact_value > value_now) AS alerts_still_over
FROM beside b WHERE value_now IS NOT NULL AND period_now IS NOT NULL GROUP BY 1, 2, 3, 4"""

LIMIT_BACKTEST = f"""
WITH {VALID_HISTORY_CTE}, {ACTIVE_SETTINGS_CTE}, ruled AS (
    SELECT h.host_ip, instant_ms, bytes, coalesce(o.limit_value, d.limit_value) AS bound,
           coalesce(o.period_s, d.period_s) AS period, least(greatest(period, 0), 1000000000000) AS p
    FROM history h
    LEFT JOIN own o ON o.host_ip = h.host_ip AND o.limit_type = 2
    LEFT JOIN defaults d ON d.limit_type = 2
), summed AS (
    SELECT *, sum(bytes) OVER (PARTITION BY host_ip ORDER BY instant_ms
                               RANGE (p + 9) * 1000 PRECEDING) AS high,
           if(p < 9, 0, sum(bytes) OVER (PARTITION BY host_ip ORDER BY instant_ms
                                         RANGE greatest(p - 9, 0) * 1000 PRECEDING)) AS low
    FROM ruled WHERE bound IS NOT NULL AND period IS NOT NULL
)
SELECT host_ip, {utc_day("instant_ms")} AS utc_day, max(low)::BIGINT AS peak_low, max(high)::BIGINT AS peak_high,
       CASE WHEN peak_low > bound THEN 'breached' WHEN peak_high > bound THEN 'possible' ELSE 'clear' END AS verdict
FROM summed GROUP BY host_ip, 2, bound"""
