"""DuckDB SQL equivalents of the queries in `wiretally.plans.feeds`."""

from wiretally.plans.shared_sql import (
    CAPTURE_RECORDS_CTE,
    VALID_PACKETS_CTE,
    LINE_PACKETS_CTE,
    decode_frames_cte,
    build_statistics_query,
)

RECORD_OUTCOMES = """
SELECT device,
       CASE WHEN ip_version IS DISTINCT FROM 4 THEN 'not_ipv4'
            WHEN ts IS NULL THEN 'no_time'
            WHEN host_ip IS NULL THEN 'no_host'
            WHEN wire_len IS NULL OR wire_len < 0 THEN 'bad_length'
            ELSE 'kept' END AS outcome,
       count(*) AS records, sum(if(wire_len > 0, wire_len, 0))::BIGINT AS bytes
FROM packets GROUP BY ALL"""

DECODED_FRAMES = (
    f"WITH {decode_frames_cte('ipv4', 'frames')} SELECT ts, host_ip, wire_len FROM ipv4"
)

CAPTURED_FRAMES = f"""
WITH RECURSIVE {CAPTURE_RECORDS_CTE}
SELECT file_id, record_no, ts, wire_len, captured_len, unhex(hex_frame) AS frame FROM captured"""

CAPTURE_STATISTICS = f"""
WITH RECURSIVE {CAPTURE_RECORDS_CTE}, {decode_frames_cte("ipv4", "captured", "hex_frame")}
{build_statistics_query("ipv4")}"""

CAPTURE_AUDIT = f"""
WITH RECURSIVE {CAPTURE_RECORDS_CTE}
SELECT file_id, coalesce(refusal, if(read_until = size, 'ok', 'truncated')) AS status,
       coalesce(records, 0) AS records, first_ts, last_ts,
       nullif(min(file_id) OVER (PARTITION BY digits), file_id) AS copy_of
FROM files
LEFT JOIN (SELECT file_id, max(ends) AS read_until FROM walk GROUP BY 1) USING (file_id)
LEFT JOIN (SELECT file_id, count(*) AS records, min(ts) AS first_ts, max(ts) AS last_ts
           FROM captured GROUP BY 1) USING (file_id)"""

TRAFFIC_BY_FEED = f"""
WITH RECURSIVE {VALID_PACKETS_CTE}, {LINE_PACKETS_CTE}, {CAPTURE_RECORDS_CTE},
{decode_frames_cte("frame_packets", "frames")}, {decode_frames_cte("capture_packets", "captured", "hex_frame")},
feeds AS (
    SELECT host_ip, wire_len AS p, 0::BIGINT AS f, 0::BIGINT AS c, 0::BIGINT AS l FROM counted
    UNION ALL SELECT host_ip, 0, wire_len, 0, 0 FROM frame_packets
    UNION ALL SELECT host_ip, 0, 0, wire_len, 0 FROM capture_packets
    UNION ALL SELECT host_ip, 0, 0, 0, wire_len FROM line_packets
)
SELECT host_ip, sum(p)::BIGINT AS packet_bytes, sum(f)::BIGINT AS frame_bytes,
       sum(c)::BIGINT AS capture_bytes, sum(l)::BIGINT AS line_bytes, count(*) AS packets
FROM feeds GROUP BY 1"""

CAPTURE_GAPS = """
SELECT device, lag(ts) OVER (PARTITION BY device ORDER BY ts) AS gap_start, ts AS gap_end,
       epoch_us(gap_end) - epoch_us(gap_start) AS gap_us
FROM packets WHERE ts IS NOT NULL QUALIFY gap_us > 900000000"""

LATENESS_PROFILE = f"""
WITH {VALID_PACKETS_CTE}, lagged AS (
    SELECT device, wire_len, max(epoch_us(ts)) OVER earlier - epoch_us(ts) AS lag_us
    FROM counted
    WINDOW earlier AS (PARTITION BY device ORDER BY epoch_us(arrived_at)
                       RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), waited AS (
    SELECT *, unnest([1, 10, 60, 600, 3600]) AS wait_s FROM lagged
)
SELECT device, wait_s, count(*) AS packets,
       count(*) FILTER (lag_us > wait_s::BIGINT * 1000000) AS late_packets,
       sum(if(lag_us > wait_s::BIGINT * 1000000, wire_len, 0))::BIGINT AS late_bytes
FROM waited GROUP BY 1, 2"""


def _little_endian(number: str) -> str:
    return rf"regexp_replace(printf('%08X', {number}), '(..)(..)(..)(..)', '\4\3\2\1')"


_RECORD_FIELDS = (
    "ts_ns // 1000000000 % 4294967296",
    "ts_ns % 1000000000",
    "captured_len",
    "wire_len",
)

HOURLY_CAPTURES = f"""
WITH RECURSIVE {CAPTURE_RECORDS_CTE}
SELECT device, ts_ns // 3600000000000 * 3600000 AS hour_ms, count(DISTINCT file_id) AS source_files,
       count(*) AS records, sum(wire_len)::BIGINT AS wire_bytes,
       sha256(unhex(string_agg({" || ".join(map(_little_endian, _RECORD_FIELDS))} || hex_frame, ''
                               ORDER BY ts_ns, file_id, record_no))) AS body_sha256
FROM captured
JOIN (SELECT device, min(file_id) AS file_id FROM capture_files GROUP BY device, file_bytes) USING (file_id)
GROUP BY 1, 2"""
