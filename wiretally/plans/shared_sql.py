"""CTEs and SQL helpers shared by the DuckDB queries."""

VALID_PACKETS_CTE = """counted AS (
    SELECT * FROM packets
    WHERE ip_version = 4 AND wire_len >= 0 AND ts IS NOT NULL AND host_ip IS NOT NULL
)"""

LINE_PACKETS_CTE = """line_packets AS (
    SELECT received_at AS ts, split_part(line, ',', 1) AS host_ip,
           try_cast(split_part(line, ',', 2) AS BIGINT) AS wire_len
    FROM packet_lines WHERE regexp_full_match(line, '[^,]+,[0-9]{1,10}')
)"""

VALID_HISTORY_CTE = """history AS (
    SELECT host_ip, try_cast(time_stamp AS BIGINT) AS end_ms, end_ms - 1 AS instant_ms,
           traffic_consumed < 0 AS wrapped,
           traffic_consumed::BIGINT + if(wrapped, 4294967296, 0) AS bytes,
           try_cast(floor(traffic_consumed / average_speed + 0.5) AS BIGINT) AS packets
    FROM (SELECT DISTINCT * FROM stats_history)
    WHERE regexp_full_match(time_stamp, '[0-9]{1,13}') AND host_ip IS NOT NULL
      AND floor(traffic_consumed / average_speed + 0.5) BETWEEN 1 AND 1e12
)"""

PUBLISHED_RECORDS_CTE = r"""matched AS (
    SELECT *, regexp_extract(
        message,
        '^([0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}) (Threshold|Limit)(Exceeded|Norm) '
        || 'for ([^ ]+) (-?[0-9]{1,13}) ms FactValue=(-?[0-9]{1,13}), '
        || 'ThresholdValue=(-?[0-9]+\.[0-9]+(?:E-?[0-9]+)?), Period = (-?[0-9]{1,13})$',
        ['id', 'kind', 'edge', 'host', 'tick', 'fact', 'bound', 'period']) AS m
    FROM (SELECT DISTINCT * FROM alert_messages)
), records AS (
    SELECT m.host AS host_ip, if(m.kind = 'Threshold', 1, 2) AS limit_type,
           try_cast(m.tick AS BIGINT) AS tick_ms, m.edge = 'Exceeded' AS breached, m.id AS alert_id,
           try_cast(m.fact AS BIGINT) AS fact_value, try_cast(m.bound AS DOUBLE) AS limit_value,
           try_cast(m.period AS BIGINT) AS period_s, sent_at, topic_partition, record_offset
    FROM matched WHERE m.id <> ''
)"""

ACTIVE_SETTINGS_CTE = """defaults AS (
    SELECT * FROM host_settings WHERE host_ip IS NULL
    QUALIFY setting_id = min(setting_id) OVER (PARTITION BY limit_type)
), own AS (
    SELECT * FROM host_settings WHERE host_ip IS NOT NULL AND limit_type IN (1, 2)
    QUALIFY setting_id = max(setting_id) OVER (PARTITION BY host_ip, limit_type)
)"""

SETTINGS_CHANGES_CTE = """edits AS (
    SELECT DISTINCT * FROM settings_changes WHERE host_ip IS NOT NULL AND limit_type IN (1, 2)
), last_edits AS (
    SELECT * FROM edits
    QUALIFY row_number() OVER (
        PARTITION BY host_ip, limit_type ORDER BY changed_at DESC, change_id DESC) = 1
)"""

ALERT_FIELDS = "host_ip, limit_type, tick_ms, fact_value, limit_value, period_s"


def floor_to_multiple(value: str, step: int) -> str:
    """Return SQL that floors `value` to a multiple of `step`, including for negative values."""
    return f"(({value}) - (({value}) % {step} + {step}) % {step})"


def window_start(width_s: int, ts_col: str = "ts") -> str:
    """Return SQL for the start of the tumbling window containing `ts_col`, in epoch milliseconds."""
    return f"({floor_to_multiple(f'epoch_us({ts_col})', width_s * 1_000_000)} // 1000)"


def window_end(width_s: int, ts_col: str = "ts") -> str:
    return f"({window_start(width_s, ts_col)} + {width_s * 1000})"


def utc_day(epoch_ms: str) -> str:
    return f"epoch_ms({epoch_ms})::DATE"


def build_statistics_query(
    packets_table: str, width_s: int = 10, more: str = ""
) -> str:
    """Build a query that aggregates packets into statistics table rows."""
    return f"""
SELECT {window_end(width_s)}::VARCHAR AS time_stamp, host_ip,
       sum(wire_len)::BIGINT AS traffic_consumed, sum(wire_len) / count(*) AS average_speed{more}
FROM {packets_table} GROUP BY 1, 2"""


def decode_frames_cte(
    cte_name: str, frames_table: str, hex_frame: str = "hex(frame)", more: str = ""
) -> str:
    """Build a CTE named `cte_name` that decodes the IPv4 packets in `frames_table`."""

    def decode_address(start: int) -> str:
        octets = (
            f"try_cast('0x' || substr(ip, {start + 2 * i}, 2) AS INT)" for i in range(4)
        )
        return f"concat_ws('.', {', '.join(octets)})"

    return f"""{cte_name} AS (
    SELECT ts, {decode_address(33)} AS host_ip, wire_len, {decode_address(25)} AS sender_ip{more}
    FROM (SELECT *, regexp_extract({hex_frame}, '^.{{24}}(?:8100....|88A8....)*0800(.{{40}})', 1) AS ip
          FROM {frames_table})
    WHERE ip <> '' AND ts IS NOT NULL AND wire_len >= 0
)"""


def _read_uint_at(offset: str) -> str:
    octets = [f"substr(f.digits, 2 * ({offset} + {i}) + 1, 2)" for i in range(4)]
    big_endian = " || ".join(octets)
    little_endian = " || ".join(reversed(octets))
    return f"try_cast('0x' || if(f.digits LIKE 'A1%', {big_endian}, {little_endian}) AS BIGINT)"


CAPTURE_RECORDS_CTE = f"""files AS (
    SELECT f.*, CASE
        WHEN size < 24 THEN 'too_short'
        WHEN left(digits, 8) NOT IN ('A1B2C3D4', 'D4C3B2A1', 'A1B23C4D', '4D3CB2A1') THEN 'not_pcap'
        WHEN {_read_uint_at("20")} <> 1 THEN 'not_ethernet' END AS refusal,
        if(left(digits, 8) IN ('A1B23C4D', '4D3CB2A1'), 1000, 1) AS per_us
    FROM (SELECT file_id, hex(file_bytes) AS digits, octet_length(file_bytes) AS size
          FROM capture_files) f
), walk(file_id, record_no, starts, ends) AS (
    SELECT file_id, 0::BIGINT, 0::BIGINT, 24::BIGINT FROM files WHERE refusal IS NULL
    UNION ALL
    SELECT w.file_id, record_no + 1, ends, ends + 16 + {_read_uint_at("ends + 8")}
    FROM walk w JOIN files f USING (file_id)
    WHERE ends + 16 <= size AND ends + 16 + {_read_uint_at("ends + 8")} <= size
), captured AS (
    SELECT file_id, record_no,
           make_timestamptz({_read_uint_at("starts")} * 1000000
                            + {_read_uint_at("starts + 4")} // per_us) AS ts,
           {_read_uint_at("starts")} * 1000000000 + {_read_uint_at("starts + 4")} * (1000 // per_us) AS ts_ns,
           {_read_uint_at("starts + 12")} AS wire_len, ends - starts - 16 AS captured_len,
           substr(digits, 2 * (starts + 16) + 1, 2 * (ends - starts - 16)) AS hex_frame
    FROM walk JOIN files f USING (file_id) WHERE record_no > 0
)"""


def evaluate_rules_cte(
    cte_name: str, ticks_with_rules: str, partition_by: str = "host_ip, limit_type"
) -> str:
    """Build the CTEs that evaluate `ticks_with_rules` and expose the rule states as `cte_name`."""
    return f"""{cte_name}_facts AS (
    SELECT *, (sum(bytes) OVER period)::BIGINT AS win_bytes,
           (sum(packets) OVER period)::BIGINT AS win_packets,
           if(limit_type = 1, win_bytes // win_packets, win_bytes) AS fact_value,
           fact_value > limit_value AS breached
    FROM {ticks_with_rules}
    WINDOW period AS (PARTITION BY {partition_by} ORDER BY tick_ms RANGE BETWEEN
                      least(greatest(period_s, 0), 1000000000000) * 1000 PRECEDING AND CURRENT ROW)
), {cte_name} AS (
    SELECT *, breached <> lag(breached, 1, false) OVER (PARTITION BY {partition_by} ORDER BY tick_ms) AS changed,
           breached AND changed AS alerted
    FROM {cte_name}_facts WHERE limit_value IS NOT NULL AND period_s IS NOT NULL
)"""


TICKS_WITH_RULES_CTE = f"""{ACTIVE_SETTINGS_CTE}, ticks AS (
    SELECT host_ip, {window_end(1)} AS tick_ms, sum(wire_len)::BIGINT AS bytes, count(*) AS packets
    FROM counted GROUP BY ALL
), rules AS (
    SELECT h.host_ip, h.limit_type, coalesce(o.limit_value, d.limit_value) AS limit_value,
           coalesce(o.period_s, d.period_s) AS period_s, o.setting_id
    FROM (SELECT DISTINCT host_ip, unnest([1, 2]) AS limit_type FROM ticks) h
    LEFT JOIN own o ON o.host_ip = h.host_ip AND o.limit_type = h.limit_type
    LEFT JOIN defaults d ON d.limit_type = h.limit_type
), ruled AS (
    SELECT * FROM ticks JOIN rules USING (host_ip)
)"""

RULE_STATES_CTE = f"{TICKS_WITH_RULES_CTE}, {evaluate_rules_cte('states', 'ruled')}"
PACKET_STATES_CTE = f"{VALID_PACKETS_CTE}, {RULE_STATES_CTE}"
FRAME_STATES_CTE = f"{decode_frames_cte('counted', 'frames')}, {RULE_STATES_CTE}"
