"""Reports on published alerts. The input comes from `wiretally.sources.alert_records.parse_records`.

Alerts are keyed by rule and tick rather than by ID, because older monitors assigned a new ID
when they replayed an alert.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, min_by, struct, unix_millis

from wiretally.functions.clock import SECOND_MS, bucket_index, utc_day
from wiretally.operators.rules import RULE_FIELDS, RULE_KEY, with_rules
from wiretally.operators.skew import explode_time_buckets, join_summary, range_sum
from wiretally.storage.workspace import checkpoint_reliably

_ALERT_KEY = [*RULE_KEY, "tick_ms"]
_SPANS_PER_BUCKET = 24


def deduplicate_alerts(records: DataFrame) -> DataFrame:
    """Keep the first delivery of each alert or recovery. `records` must not contain duplicate rows."""
    detail_cols = ["alert_id", "fact_value", "limit_value", "period_s", "sent_at"]
    first_delivery = min_by(
        struct(*detail_cols), struct("sent_at", "topic_partition", "record_offset")
    )
    return (
        records.groupBy(*_ALERT_KEY, "breached")
        .agg(first_delivery.alias("first"), count("*").alias("deliveries"))
        .select(*_ALERT_KEY, "breached", "first.*", "deliveries")
    )


def build_daily_digest(records: DataFrame) -> DataFrame:
    """Summarize alerts, deliveries, peak observed value and maximum first-delivery delay per UTC day and rule."""
    return (
        records.where("breached")
        .select(
            *_ALERT_KEY, "fact_value", "sent_at", "topic_partition", "record_offset"
        )
        .distinct()
        .groupBy(*_ALERT_KEY)
        .agg(
            count("*").alias("deliveries"),
            F.max("fact_value").alias("fact_value"),
            (unix_millis(F.min("sent_at")) - col("tick_ms")).alias("delay_ms"),
        )
        .groupBy(utc_day("tick_ms").alias("utc_day"), *RULE_KEY)
        .agg(
            count("*").alias("alerts"),
            F.sum("deliveries").alias("deliveries"),
            F.max("fact_value").alias("worst_fact"),
            F.max("delay_ms").alias("max_delay_ms"),
        )
    )


def enrich_alerts_with_traffic(
    records: DataFrame, history: DataFrame, span_s: int = 300
) -> DataFrame:
    """Return each alert with its host's stored byte totals for the `span_s` seconds before and after it.

    Alerts are unioned with the traffic and sorted within time buckets, and the totals are derived
    from running sums. This avoids a range join between alerts and traffic.
    """
    span_ms = span_s * SECOND_MS
    bucket_ms = span_ms * _SPANS_PER_BUCKET
    alerts = (
        records.where("breached")
        .select(*_ALERT_KEY)
        .distinct()
        .withColumn("block", bucket_index("tick_ms", bucket_ms))
    )
    traffic = (
        history.groupBy("host_ip", col("instant_ms").alias("tick_ms"))
        .agg(F.sum("bytes").alias("bytes"))
        .withColumn(
            "block",
            explode_time_buckets("tick_ms", bucket_ms, before=span_ms, after=span_ms),
        )
    )
    within_bucket = Window.partitionBy("block", "host_ip").orderBy("tick_ms")
    return (
        alerts.unionByName(traffic, allowMissingColumns=True)
        .select(
            *_ALERT_KEY,
            range_sum("bytes", within_bucket, -span_ms, -1).alias("bytes_before"),
            range_sum("bytes", within_bucket, 0, span_ms - 1).alias("bytes_after"),
        )
        .where(col("limit_type").isNotNull())
    )


def detect_limit_drift(records: DataFrame, settings: DataFrame) -> DataFrame:
    """Compare each rule as published in its latest alert with the rule currently in effect.

    Only alerts whose period matches the current one are comparable with the current limit. `comparable_alerts`
    counts those, and `alerts_still_over` counts the subset whose observed value also exceeds that limit.
    """
    message = struct(
        "tick_ms",
        "sent_at",
        "topic_partition",
        "record_offset",
        *RULE_FIELDS,
        "fact_value",
    )
    alerts = checkpoint_reliably(
        records.where("breached")
        .groupBy(*_ALERT_KEY)
        .agg(F.max(message).alias("stated"))
    )
    has_same_period = col("stated.period_s") == col("period_s")
    exceeds_current_limit = has_same_period & (
        col("stated.fact_value") > col("limit_value")
    )
    current_rules = with_rules(alerts.select("host_ip").distinct(), settings)
    return (
        join_summary(alerts, current_rules, RULE_KEY)
        .groupBy(*RULE_KEY, *RULE_FIELDS)
        .agg(
            *(
                F.max("stated")[field].alias(f"published_{field}")
                for field in RULE_FIELDS
            ),
            count("*").alias("alerts"),
            count_if(has_same_period).alias("comparable_alerts"),
            count_if(exceeds_current_limit).alias("alerts_still_over"),
        )
    )
