"""DuckDB SQL equivalents of the queries in `wiretally.plans.settings`."""

from wiretally.plans.shared_sql import (
    VALID_PACKETS_CTE,
    SETTINGS_CHANGES_CTE,
    TICKS_WITH_RULES_CTE,
    ACTIVE_SETTINGS_CTE,
)

# DuckDB's JSON parser accepts trailing commas, NaN and Infinity, so a separate check rejects
# them when they appear outside string literals.
_LINES_CTE = r"""split AS (
    SELECT file_id, unnest(parts) AS line, generate_subscripts(parts, 1)::INT AS line_no
    FROM (SELECT file_id, regexp_split_to_array(file_text, '\r?\n') AS parts FROM settings_files)
), objects AS (
    SELECT *, if(json_valid(line) AND NOT regexp_matches(
                     regexp_replace(line, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf'),
                 line, 'null') AS j
    FROM split WHERE regexp_matches(line, '[^ \t]')
), checked AS (
    SELECT *, json_type(j) = 'OBJECT'
        AND coalesce(json_type(j, '$.hostIp'), 'NULL') IN ('NULL', 'VARCHAR')
        AND coalesce(json_type(j, '$.value'), 'NULL') IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')
        AND ((j ->> 'limitType') IS NULL OR json_type(j, '$.limitType') LIKE '%BIGINT'
             AND try_cast(j ->> 'limitType' AS INT) IS NOT NULL)
        AND ((j ->> 'period') IS NULL OR json_type(j, '$.period') LIKE '%BIGINT'
             AND try_cast(j ->> 'period' AS BIGINT) IS NOT NULL) AS good
    FROM objects
), lines AS (
    SELECT file_id, line_no, good, if(good, j ->> 'hostIp', NULL) AS host_ip,
           if(good, try_cast(j ->> 'limitType' AS INT), NULL) AS limit_type,
           if(good, try_cast(j ->> 'value' AS DOUBLE), NULL) AS limit_value,
           if(good, try_cast(j ->> 'period' AS BIGINT), NULL) AS period_s
    FROM checked
)"""

SETTINGS_LINES = f"WITH {_LINES_CTE} SELECT * FROM lines"

FILE_VALIDATION_RESULTS = f"""
WITH {_LINES_CTE}, defaults AS (
    SELECT * FROM lines WHERE host_ip IS NULL
), counts AS (
    SELECT f.file_id, count(a.line_no) AS default_rows,
           count(*) FILTER (a.limit_type IN (1, 2)
                            AND coalesce(a.limit_value, b.limit_value) IS NOT NULL
                            AND coalesce(a.period_s, b.period_s) IS NOT NULL) AS valid_defaults
    FROM settings_files f
    LEFT JOIN defaults a ON a.file_id = f.file_id
    LEFT JOIN defaults b ON b.file_id = a.file_id AND b.limit_type = a.limit_type
    GROUP BY 1
)
SELECT *, CASE WHEN default_rows <> 2 THEN 'Table should always has two DEFAULT parameters'
               WHEN valid_defaults <> 2 THEN 'Invalid default settings'
               ELSE 'ok' END AS verdict
FROM counts"""

STARTUP_RULES = f"""
WITH {_LINES_CTE}, accepted AS (
    SELECT file_id FROM lines GROUP BY 1
    HAVING bool_and(good) AND list_sort(list(limit_type) FILTER (host_ip IS NULL)) = [1, 2]
       AND bool_and(host_ip IS NOT NULL OR limit_value IS NOT NULL AND period_s IS NOT NULL)
), winners AS (
    SELECT * FROM lines QUALIFY line_no = max(line_no) OVER (PARTITION BY file_id, host_ip, limit_type)
), resolved AS (
    SELECT h.file_id, h.host_ip, d.limit_type, coalesce(w.limit_value, d.limit_value) AS bound,
           coalesce(w.period_s, d.period_s) AS period
    FROM (SELECT DISTINCT file_id, host_ip FROM lines SEMI JOIN accepted USING (file_id)) h
    JOIN (SELECT * FROM lines WHERE host_ip IS NULL) d USING (file_id)
    LEFT JOIN winners w ON (w.file_id, w.limit_type) = (d.file_id, d.limit_type) AND w.host_ip = h.host_ip
)
SELECT file_id, host_ip IS NULL AS is_default, coalesce(host_ip, '') AS host_ip,
       arg_min(bound, limit_type) AS threshold_value, arg_min(period, limit_type) AS threshold_period_s,
       arg_max(bound, limit_type) AS limit_value, arg_max(period, limit_type) AS limit_period_s
FROM resolved GROUP BY 1, 2, 3"""

INHERITED_SETTINGS = """
SELECT s.setting_id, d.setting_id AS default_id, s.host_ip, s.limit_type,
       coalesce(s.limit_value, d.limit_value) AS limit_value,
       coalesce(s.period_s, d.period_s) AS period_s
FROM host_settings s
LEFT JOIN host_settings d ON d.host_ip IS NULL AND d.limit_type = s.limit_type"""

PIVOTED_RULES = f"""
WITH {ACTIVE_SETTINGS_CTE}, resolved AS (
    SELECT h.host_ip, h.limit_type, coalesce(o.limit_value, d.limit_value) AS bound,
           coalesce(o.period_s, d.period_s) AS period,
           if(bound IS NULL OR period IS NULL, NULL, h.limit_type) AS complete_type
    FROM (SELECT DISTINCT host_ip, unnest([1, 2]) AS limit_type FROM host_settings) h
    LEFT JOIN own o ON o.host_ip = h.host_ip AND o.limit_type = h.limit_type
    LEFT JOIN defaults d ON d.limit_type = h.limit_type
)
SELECT host_ip, max(bound) FILTER (complete_type = 1) AS threshold_value,
       max(period) FILTER (complete_type = 1) AS threshold_period_s,
       max(bound) FILTER (complete_type = 2) AS limit_value,
       max(period) FILTER (complete_type = 2) AS limit_period_s
FROM resolved GROUP BY 1"""

EFFECTIVE_RULES = f"""
WITH {VALID_PACKETS_CTE}, {TICKS_WITH_RULES_CTE}
SELECT * FROM rules WHERE limit_value IS NOT NULL AND period_s IS NOT NULL"""

SETTINGS_AUDIT = f"""
WITH {VALID_PACKETS_CTE}, {ACTIVE_SETTINGS_CTE}, traffic AS (
    SELECT host_ip, count(*) AS packets, sum(wire_len)::BIGINT AS bytes FROM counted GROUP BY 1
)
SELECT setting_id,
       CASE WHEN coalesce(limit_type, 0) NOT IN (1, 2) THEN 'unknown_type'
            WHEN setting_id IN (SELECT setting_id FROM defaults) THEN 'default'
            WHEN setting_id NOT IN (SELECT setting_id FROM own) THEN 'superseded'
            WHEN traffic.packets IS NULL THEN 'no_traffic'
            ELSE 'active' END AS finding,
       coalesce(traffic.packets, 0) AS packets, coalesce(traffic.bytes, 0) AS bytes
FROM host_settings LEFT JOIN traffic USING (host_ip)"""

MERGED_RULES = f"""
WITH {ACTIVE_SETTINGS_CTE}, {SETTINGS_CHANGES_CTE}
SELECT host_ip, limit_type, limit_value, period_s, change_id FROM last_edits WHERE NOT removed
UNION ALL
SELECT host_ip, limit_type, limit_value, period_s, NULL
FROM own ANTI JOIN last_edits USING (host_ip, limit_type)"""

RULE_VERSIONS = f"""
WITH {ACTIVE_SETTINGS_CTE}, {SETTINGS_CHANGES_CTE}, versions AS (
    SELECT host_ip, limit_type, changed_at AS valid_from, limit_value, period_s, removed FROM edits
    QUALIFY change_id = max(change_id) OVER (PARTITION BY host_ip, limit_type, changed_at)
    UNION ALL
    SELECT host_ip, limit_type, NULL, limit_value, period_s, false FROM own
), spans AS (
    SELECT *, lead(valid_from) OVER in_time AS valid_to,
           (count(*) FILTER (NOT removed) OVER in_time)::INT AS version_no
    FROM versions
    WINDOW in_time AS (PARTITION BY host_ip, limit_type ORDER BY valid_from NULLS FIRST)
)
SELECT host_ip, limit_type, version_no, valid_from, valid_to, limit_value, period_s
FROM spans WHERE NOT removed"""
