"""DuckDB SQL equivalents of the queries in `wiretally.plans.alerts`."""

from wiretally.plans.shared_sql import (
    ALERT_FIELDS,
    SETTINGS_CHANGES_CTE,
    PACKET_STATES_CTE,
    evaluate_rules_cte,
    utc_day,
    window_end,
)

_LABEL = "if(limit_type = 1, 'Threshold', 'Limit') || if(breached, 'Exceeded', 'Norm')"

# Match the JVM, which formats doubles in scientific notation at magnitudes >= 1e7 or < 1e-3.
_LIMIT_TEXT = r"""if(limit_value = 0 OR abs(limit_value) >= 1e-3 AND abs(limit_value) < 1e7,
    limit_value::VARCHAR,
    regexp_replace(printf('%.14E', limit_value), '(\.[0-9]+?)0*E\+?(-?)0*', '\1E\2'))"""

ALERT_BODY = f"""concat({_LABEL}, ' for ', host_ip, ' ', tick_ms, ' ms FactValue=', fact_value,
    ', ThresholdValue=', {_LIMIT_TEXT}, ', Period = ', period_s)"""

ALERT_ID = """list_transform([md5(concat_ws('|', limit_type, tick_ms, host_ip))],
    lambda d: concat_ws('-', d[1:8], d[9:12], '3' || d[14:16], '8' || d[18:20], d[21:32]))[1]"""

RULE_STATES = f"""
WITH {PACKET_STATES_CTE}
SELECT {ALERT_FIELDS}, win_bytes, win_packets, breached, changed FROM states"""

ALERTS_WITH_MESSAGES = f"""
WITH {PACKET_STATES_CTE}
SELECT {ALERT_FIELDS}, {ALERT_ID} AS alert_id, {ALERT_ID} || ' ' || {ALERT_BODY} AS message
FROM states WHERE alerted"""

ALERTS_AND_RECOVERIES = f"""
WITH {PACKET_STATES_CTE} SELECT {ALERT_FIELDS}, {_LABEL} AS label FROM states WHERE changed"""

BREACH_EPISODES = f"""
WITH {PACKET_STATES_CTE}, runs AS (
    SELECT *, count(*) FILTER (changed) OVER in_time AS run_no, lead(tick_ms) OVER in_time AS next_ms
    FROM states WINDOW in_time AS (PARTITION BY host_ip, limit_type ORDER BY tick_ms)
)
SELECT host_ip, limit_type, min(tick_ms) AS start_ms, max(tick_ms) AS last_ms,
       arg_max_null(next_ms, tick_ms) AS recovered_ms, count(*) AS ticks,
       max(fact_value) AS peak_fact, sum(bytes)::BIGINT AS bytes
FROM runs WHERE breached GROUP BY host_ip, limit_type, run_no"""

RULE_HEADROOM = f"""
WITH {PACKET_STATES_CTE}
SELECT host_ip, limit_type, count(*) AS ticks, count(*) FILTER (breached) AS breached_ticks,
       count(*) FILTER (alerted) AS alerts, max(fact_value) AS peak_fact,
       first(tick_ms ORDER BY fact_value DESC, tick_ms) AS peak_ms,
       if(limit_value > 0, max(fact_value) / limit_value, NULL) AS peak_ratio
FROM states GROUP BY host_ip, limit_type, limit_value"""

FLAPPING_RULES = f"""
WITH {PACKET_STATES_CTE}, clusters AS (
    SELECT *, count(*) OVER (PARTITION BY host_ip, limit_type ORDER BY tick_ms
                             RANGE 600000 PRECEDING) AS size
    FROM states WHERE alerted
)
SELECT host_ip, limit_type, max(size) AS worst_cluster,
       first(tick_ms ORDER BY size DESC, tick_ms) AS worst_ms, count(*) AS alerts
FROM clusters GROUP BY 1, 2 HAVING max(size) >= 3"""

DAILY_COMPLIANCE = f"""
WITH {PACKET_STATES_CTE}, breaches AS (
    SELECT host_ip, tick_ms, count(*) FILTER (alerted) AS raised FROM states WHERE breached GROUP BY ALL
)
SELECT {utc_day("tick_ms - 1")} AS utc_day, host_ip, count(*) AS active_s, count(raised) AS breached_s,
       sum(bytes)::BIGINT AS bytes, sum(if(raised IS NULL, 0, bytes))::BIGINT AS breached_bytes,
       coalesce(sum(raised), 0)::BIGINT AS alerts
FROM ticks LEFT JOIN breaches USING (host_ip, tick_ms) GROUP BY 1, 2"""

ALERTS_PER_SCENARIO = f"""
WITH {PACKET_STATES_CTE}, scenarios AS (
    SELECT *, unnest([1, 2]) AS limit_type FROM (
        SELECT *, unnest([1, 4]) AS period_factor FROM (
            SELECT unnest([50, 100, 200, 400]) AS value_percent))
), scaled AS (
    SELECT * REPLACE (limit_value * (value_percent / 100) AS limit_value,
                      least(greatest(period_s, 0), 1000000000000) * period_factor AS period_s)
    FROM ruled JOIN scenarios USING (limit_type) WHERE period_s IS NOT NULL
), {evaluate_rules_cte("trials", "scaled", "host_ip, limit_type, value_percent, period_factor")}
SELECT value_percent, period_factor, limit_type, count(*) FILTER (alerted) AS alerts,
       count(DISTINCT host_ip) FILTER (alerted) AS alerted_hosts,
       count(*) FILTER (breached) AS breached_ticks
FROM scenarios LEFT JOIN trials USING (value_percent, period_factor, limit_type) GROUP BY 1, 2, 3"""

# The alert count only changes when the limit reaches an observed `fact_value`, so the highest limit
# that exceeds the alert budget is always some `fact_value` minus one.
TIGHTEST_LIMITS = f"""
WITH {PACKET_STATES_CTE}, steps AS (
    SELECT *, lag(fact_value, 1, 0) OVER (PARTITION BY host_ip, limit_type ORDER BY tick_ms) AS earlier
    FROM states
), over_budget AS (
    SELECT host_ip, limit_type, tried
    FROM (SELECT DISTINCT host_ip, limit_type, fact_value - 1 AS tried FROM states)
    JOIN steps USING (host_ip, limit_type)
    WHERE earlier <= tried AND fact_value > tried GROUP BY ALL HAVING count(*) > 3
), tight AS (
    SELECT host_ip, limit_type, max(tried) + 1 AS safe FROM over_budget GROUP BY ALL
)
SELECT host_ip, limit_type, coalesce(safe, 0) AS tight_limit,
       count(*) FILTER (earlier <= coalesce(safe, 0) AND fact_value > coalesce(safe, 0)) AS alerts_then,
       count(*) FILTER (alerted) AS alerts_now
FROM steps LEFT JOIN tight USING (host_ip, limit_type) GROUP BY 1, 2, 3"""

_EFFECTIVE_RULE_FIELDS = """coalesce(CASE WHEN e.change_id IS NULL THEN o.limit_value
                         WHEN NOT e.removed THEN e.limit_value END, d.limit_value) AS limit_value,
           coalesce(CASE WHEN e.change_id IS NULL THEN o.period_s
                         WHEN NOT e.removed THEN e.period_s END, d.period_s) AS period_s"""

VERSIONED_RULE_ALERTS = f"""
WITH {PACKET_STATES_CTE}, {SETTINGS_CHANGES_CTE}, instants AS (
    SELECT *, epoch_us(changed_at) AS changed_us FROM edits
    QUALIFY change_id = max(change_id) OVER (PARTITION BY host_ip, limit_type, changed_at)
), edited AS (
    SELECT t.host_ip, t.limit_type, tick_ms, bytes, packets, {_EFFECTIVE_RULE_FIELDS}
    FROM ruled t
    ASOF LEFT JOIN instants e
      ON e.host_ip = t.host_ip AND e.limit_type = t.limit_type AND t.tick_ms * 1000 > e.changed_us
    LEFT JOIN own o ON o.host_ip = t.host_ip AND o.limit_type = t.limit_type
    LEFT JOIN defaults d ON d.limit_type = t.limit_type
), {evaluate_rules_cte("edited_states", "edited")}
SELECT {ALERT_FIELDS} FROM edited_states WHERE alerted"""

CHANGE_IMPACT = f"""
WITH {PACKET_STATES_CTE}, {SETTINGS_CHANGES_CTE}, edited AS (
    SELECT t.host_ip, t.limit_type, tick_ms, bytes, packets, {_EFFECTIVE_RULE_FIELDS}
    FROM ruled t
    JOIN last_edits e ON e.host_ip = t.host_ip AND e.limit_type = t.limit_type
    LEFT JOIN own o ON o.host_ip = t.host_ip AND o.limit_type = t.limit_type
    LEFT JOIN defaults d ON d.limit_type = t.limit_type
), {evaluate_rules_cte("edited_states", "edited")}
SELECT host_ip, limit_type, count(*) FILTER (b.alerted) AS alerts_before,
       count(*) FILTER (a.alerted) AS alerts_after,
       count(*) FILTER (a.alerted AND b.alerted) AS alerts_common
FROM edited
LEFT JOIN states b USING (host_ip, limit_type, tick_ms)
LEFT JOIN edited_states a USING (host_ip, limit_type, tick_ms)
GROUP BY 1, 2"""

ALERTS_CHANGED_BY_LATENESS = f"""
WITH {PACKET_STATES_CTE}, in_time AS (
    SELECT host_ip, limit_type, limit_value, period_s, {window_end(1)} AS tick_ms,
           sum(wire_len) AS bytes, count(*) AS packets
    FROM counted JOIN rules USING (host_ip)
    WHERE epoch_us(arrived_at) < ({window_end(1)} + 60000) * 1000 GROUP BY ALL
), {evaluate_rules_cte("hasty", "in_time")}
SELECT host_ip, limit_type, tick_ms, if(s.alerted, 'missed', 'spurious') AS effect,
       if(s.alerted, s.fact_value, h.fact_value) AS fact_value
FROM states s LEFT JOIN hasty h USING (host_ip, limit_type, tick_ms)
WHERE s.alerted <> coalesce(h.alerted, false)"""
