"""DuckDB SQL equivalents of the queries in `wiretally.plans.monitor`."""

from wiretally.plans.alerts_sql import ALERT_BODY, ALERT_ID
from wiretally.plans.shared_sql import (
    ALERT_FIELDS,
    CAPTURE_RECORDS_CTE,
    FRAME_STATES_CTE,
    PACKET_STATES_CTE,
    RULE_STATES_CTE,
    decode_frames_cte,
    floor_to_multiple,
    window_end,
)

_COMBINED_OUTPUTS = f"""
SELECT 'alert' AS kind, host_ip, limit_type, tick_ms AS end_ms, fact_value AS amount,
       NULL::DOUBLE AS average_speed
FROM states WHERE alerted
UNION ALL
SELECT 'stats', host_ip, 0, {window_end(10)}, sum(wire_len)::BIGINT, sum(wire_len) / count(*)
FROM counted GROUP BY 2, 4"""

MIDPOINT_MS = f"""(
    SELECT {floor_to_multiple("epoch_us(min(ts)) + epoch_us(max(ts))", 2_000_000)} // 2000 FROM counted)"""

MONITOR_OUTPUTS = f"WITH {PACKET_STATES_CTE} {_COMBINED_OUTPUTS}"

_ARRIVAL_STATES_CTE = f"""counted AS (
    SELECT arrived_at AS ts, host_ip, wire_len FROM packets
    WHERE ip_version = 4 AND wire_len >= 0 AND host_ip IS NOT NULL
), {RULE_STATES_CTE}"""

MONITOR_OUTPUTS_BY_ARRIVAL = f"WITH {_ARRIVAL_STATES_CTE} {_COMBINED_OUTPUTS}"

TOTALS_WITH_OUTAGES = f"""
WITH {_ARRIVAL_STATES_CTE}
SELECT host_ip, stored_bytes, count(tick_ms) AS echoed, count(tick_ms) AS published,
       count(*) FILTER (tick_ms <= {floor_to_multiple(MIDPOINT_MS, 10_000)}) AS held
FROM (SELECT host_ip, sum(wire_len)::BIGINT AS stored_bytes FROM counted GROUP BY 1)
LEFT JOIN (SELECT host_ip, tick_ms FROM states WHERE alerted) USING (host_ip) GROUP BY 1, 2"""

CAPTURE_ALERTS = f"""
WITH RECURSIVE {CAPTURE_RECORDS_CTE}, {decode_frames_cte("counted", "captured", "hex_frame")}, {RULE_STATES_CTE}
SELECT {ALERT_FIELDS} FROM states WHERE alerted"""

PUBLISHED_ALERTS = f"""
WITH {PACKET_STATES_CTE}
SELECT {ALERT_FIELDS}, {ALERT_ID} AS alert_id, {ALERT_BODY} AS body FROM states WHERE alerted"""

EXACTLY_ONCE_ALERTS = f"""
WITH {PACKET_STATES_CTE}
SELECT {ALERT_FIELDS}, {ALERT_ID} AS alert_id, 1::BIGINT AS deliveries FROM states WHERE alerted"""

FRAME_ALERTS = (
    f"WITH {FRAME_STATES_CTE} SELECT {ALERT_FIELDS} FROM states WHERE alerted"
)

ALERTS_AFTER_MIDPOINT = f"""
WITH {PACKET_STATES_CTE} SELECT {ALERT_FIELDS} FROM states WHERE alerted AND tick_ms > {MIDPOINT_MS}"""

LATEST_RULE_STATES = f"""
WITH {PACKET_STATES_CTE}
SELECT host_ip, limit_type, max(tick_ms) AS tick_ms, arg_max(fact_value, tick_ms) AS fact_value,
       arg_max(breached, tick_ms) AS breached,
       coalesce(max(tick_ms) FILTER (changed), min(tick_ms)) AS since_ms,
       count(*) FILTER (alerted) AS alerts
FROM states GROUP BY 1, 2"""

EVENTS_WITH_IDLE_TIMEOUT = f"""
WITH {PACKET_STATES_CTE}, timed AS (
    SELECT *, tick_ms + (greatest(period_s, 0) + 1) * 1000 AS idle_ms,
           breached AND coalesce(lead(tick_ms) OVER in_time > idle_ms, true) AS goes_idle
    FROM states WINDOW in_time AS (PARTITION BY host_ip, limit_type ORDER BY tick_ms)
), opened AS (
    SELECT *, lag(breached AND NOT goes_idle, 1, false) OVER in_time AS was_open
    FROM timed WINDOW in_time AS (PARTITION BY host_ip, limit_type ORDER BY tick_ms)
)
SELECT host_ip, limit_type, tick_ms AS at_ms, if(breached, 'alert', 'recovery') AS event
FROM opened WHERE breached <> was_open
UNION ALL
SELECT host_ip, limit_type, idle_ms, 'idle' FROM opened WHERE goes_idle"""

THROTTLED_ALERTS = f"""
WITH RECURSIVE {PACKET_STATES_CTE}, numbered AS (
    SELECT *, row_number() OVER (PARTITION BY host_ip, limit_type ORDER BY tick_ms) AS alert_no
    FROM states WHERE alerted
), sent(host_ip, limit_type, tick_ms, fact_value, alert_no, held_back) AS (
    SELECT host_ip, limit_type, tick_ms, fact_value, alert_no, 0::BIGINT
    FROM numbered WHERE alert_no = 1
    UNION ALL
    SELECT s.host_ip, s.limit_type, min(n.tick_ms), arg_min(n.fact_value, n.tick_ms),
           min(n.alert_no), min(n.alert_no - s.alert_no - 1)
    FROM sent s JOIN numbered n USING (host_ip, limit_type)
    WHERE n.tick_ms >= s.tick_ms + 900000 GROUP BY 1, 2
)
SELECT host_ip, limit_type, tick_ms, fact_value, held_back FROM sent"""
