"""DuckDB SQL equivalents of the queries in `wiretally.plans.senders`."""

from wiretally.plans.shared_sql import (
    FRAME_STATES_CTE,
    decode_frames_cte,
    utc_day,
    window_end,
)

_ALERT_TRAFFIC_CTE = f"""{FRAME_STATES_CTE}, covered AS (
    SELECT s.host_ip, limit_type, tick_ms, sender_ip, sum(wire_len)::BIGINT AS bytes
    FROM states s JOIN counted c ON c.host_ip = s.host_ip
    WHERE alerted AND (tick_ms - {window_end(1)}) // 1000 BETWEEN 0 AND greatest(period_s, 0)
    GROUP BY ALL
)"""

TOP_SENDERS = f"""
WITH {_ALERT_TRAFFIC_CTE}
SELECT host_ip, limit_type, tick_ms,
       (row_number() OVER (PARTITION BY host_ip, limit_type, tick_ms
                           ORDER BY bytes DESC, sender_ip))::INT AS place,
       sender_ip, bytes
FROM covered QUALIFY place <= 3"""

SENDER_GROUPS = f"""
WITH RECURSIVE {_ALERT_TRAFFIC_CTE}, contacts AS (
    SELECT DISTINCT host_ip, sender_ip FROM covered
), links AS (
    SELECT DISTINCT a.host_ip AS one, b.host_ip AS other
    FROM contacts a JOIN contacts b USING (sender_ip)
), reached(host_ip, other) AS (
    SELECT one, other FROM links
    UNION
    SELECT r.host_ip, l.other FROM reached r JOIN links l ON l.one = r.other
)
SELECT host_ip, min(other) AS group_ip FROM reached GROUP BY 1"""

ALERT_EVIDENCE = f"""
WITH {FRAME_STATES_CTE}, timed AS (SELECT *, {window_end(1)} AS second_ms FROM counted)
SELECT host_ip, {utc_day("second_ms - 1")} AS utc_day, count(*) AS packets, sum(wire_len)::BIGINT AS bytes,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM timed t
WHERE EXISTS (SELECT 1 FROM states s WHERE s.host_ip = t.host_ip AND alerted
              AND (tick_ms - second_ms) // 1000 BETWEEN 0 AND greatest(period_s, 0))
GROUP BY 1, 2"""

_IP_PACKET = (
    ", regexp_extract(hex(frame), '^.{24}(?:8100....|88A8....)*0800(.*)', 1) AS packet"
)

FLOWS = f"""
WITH RECURSIVE {decode_frames_cte("ipv4", "frames", more=_IP_PACKET)}, keyed AS (
    SELECT *, try_cast('0x' || packet[19:20] AS INT) AS protocol, 8 * try_cast('0x' || packet[2] AS INT) AS digits,
           protocol IN (6, 17) AND digits >= 40 AND length(packet) >= digits + 8
               AND try_cast('0x' || packet[13:16] AS INT) % 8192 = 0 AS has_ports,
           if(has_ports, try_cast('0x' || substr(packet, digits + 1, 4) AS INT), -1) AS sender_port,
           if(has_ports, try_cast('0x' || substr(packet, digits + 5, 4) AS INT), -1) AS host_port
    FROM ipv4
), spaced AS MATERIALIZED (
    SELECT *, epoch_us(ts) AS us, coalesce(us - lag(us) OVER (PARTITION BY flow ORDER BY ts) > 15000000, true) AS idle
    FROM (SELECT *, concat_ws(' ', sender_ip, host_ip, protocol, sender_port, host_port) AS flow FROM keyed)
), starts(flow, start_us) AS (
    SELECT flow, us FROM spaced WHERE idle
    UNION
    SELECT flow, min(us) FROM starts JOIN spaced USING (flow) WHERE us >= start_us + 60000000 GROUP BY flow, start_us
    HAVING min(us) < coalesce(
        (SELECT min(us) FROM spaced n WHERE n.flow = starts.flow AND idle AND us > start_us), 1e18)
)
SELECT sender_ip, host_ip, protocol, sender_port, host_port, min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) AS packets, sum(wire_len)::BIGINT AS bytes
FROM spaced p ASOF JOIN starts s ON p.flow = s.flow AND us >= start_us GROUP BY 1, 2, 3, 4, 5, start_us"""
