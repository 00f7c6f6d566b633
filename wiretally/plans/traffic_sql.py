"""DuckDB SQL equivalents of the queries in `wiretally.plans.traffic`."""

from wiretally.plans.shared_sql import (
    VALID_PACKETS_CTE,
    build_statistics_query,
    utc_day,
    window_end,
    window_start,
)

TICK_TOTALS = f"""
WITH {VALID_PACKETS_CTE}
SELECT host_ip, {window_end(1)} AS tick_ms, sum(wire_len)::BIGINT AS bytes, count(*) AS packets
FROM counted GROUP BY ALL"""

TEN_SECOND_STATISTICS = f"WITH {VALID_PACKETS_CTE} {build_statistics_query('counted')}"

HOURLY_STATISTICS = (
    f"WITH {VALID_PACKETS_CTE} {build_statistics_query('counted', 3600)}"
)

_LOAD_COUNT_COLUMNS = f", count(*) AS packets, count(DISTINCT {window_start(21600, 'arrived_at')}) AS loads"

STATISTICS_WITH_LOAD_COUNTS = f"WITH {VALID_PACKETS_CTE} {build_statistics_query('counted', more=_LOAD_COUNT_COLUMNS)}"

TOP_HOSTS_PER_HOUR = f"""
WITH {VALID_PACKETS_CTE}, hours AS (
    SELECT {window_start(3600)} AS hour_ms, host_ip, sum(wire_len)::BIGINT AS bytes,
           count(*) AS packets
    FROM counted GROUP BY ALL
)
SELECT hour_ms, (row_number() OVER (PARTITION BY hour_ms ORDER BY bytes DESC, host_ip))::INT AS place,
       host_ip, bytes, packets, bytes / nullif(sum(bytes) OVER (PARTITION BY hour_ms), 0) AS share
FROM hours QUALIFY place <= 10"""

_PARSED_OCTETS_CTE = f"""{VALID_PACKETS_CTE}, parsed AS (
    SELECT *, [try_cast(part AS UTINYINT)::BIGINT FOR part IN string_split(host_ip, '.')] AS o,
           coalesce(len(o) = 4 AND array_to_string(o, '.') = host_ip, false) AS is_valid
    FROM counted
)"""

SUBNET_TRAFFIC = f"""
WITH {_PARSED_OCTETS_CTE}, placed AS (
    SELECT *, unnest(if(is_valid, [concat(o[1], '.0.0.0/8'), concat(o[1], '.', o[2], '.0.0/16'),
                                   concat(o[1], '.', o[2], '.', o[3], '.0/24')],
                        ['invalid'])) AS subnet
    FROM parsed
)
SELECT {utc_day(window_start(1))} AS utc_day, subnet, count(DISTINCT host_ip) AS hosts,
       count(*) AS packets, sum(wire_len)::BIGINT AS bytes
FROM placed GROUP BY ALL"""

HEAVY_HITTER_PREFIXES = f"""
WITH RECURSIVE {_PARSED_OCTETS_CTE}, hosts AS (
    SELECT ((o[1] * 256 + o[2]) * 256 + o[3]) * 256 + o[4] AS network, sum(wire_len) AS bytes
    FROM parsed WHERE is_valid GROUP BY ALL
), prefixes(bits, network, own_bytes, all_bytes, total) AS (
    SELECT 32, network, bytes, bytes, sum(bytes) OVER () FROM hosts
    UNION ALL
    SELECT bits - 1, (network >> (33 - bits)) << (33 - bits),
           sum(if(own_bytes * 100 >= total, 0, own_bytes)), sum(all_bytes), total
    FROM prefixes WHERE bits > 0 GROUP BY 1, 2, 5
)
SELECT concat(network >> 24, '.', (network >> 16) & 255, '.', (network >> 8) & 255, '.',
              network & 255, '/', bits) AS prefix,
       own_bytes::BIGINT AS own_bytes, all_bytes::BIGINT AS all_bytes
FROM prefixes WHERE own_bytes > 0 AND own_bytes * 100 >= total"""

PEAK_BURSTS = f"""
WITH {VALID_PACKETS_CTE}, bursts AS (
    SELECT host_ip, ts AS burst_end, (sum(wire_len) OVER burst)::BIGINT AS bytes,
           count(*) OVER burst AS packets
    FROM counted
    WINDOW burst AS (PARTITION BY host_ip ORDER BY epoch_us(ts) RANGE 99999 PRECEDING)
)
SELECT * FROM bursts
QUALIFY row_number() OVER (PARTITION BY host_ip ORDER BY bytes DESC, burst_end) = 1"""

SIZE_HISTOGRAM = f"""
WITH {VALID_PACKETS_CTE}, classes AS (
    SELECT host_ip, list_max([s FOR s IN [0, 65, 128, 256, 512, 1024, 1519] IF s <= wire_len]) AS size_from,
           count(*) AS packets, sum(wire_len)::BIGINT AS bytes
    FROM counted GROUP BY 1, 2
)
SELECT *, packets / sum(packets) OVER (PARTITION BY host_ip) AS share FROM classes"""
