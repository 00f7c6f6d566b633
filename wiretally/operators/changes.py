"""Process the settings change log.

A change upserts a host's entire rule of one type, including null fields, or deletes it if
`removed` is set. Changes apply in order of `changed_at`, then `change_id`, and may be delivered
more than once. Changes without a host or with an unknown limit type are ignored.
"""

from itertools import starmap

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    last,
    lead,
    lit,
    struct,
    unix_millis,
    when,
)

from wiretally.functions.clock import HOUR_MS, bucket_index, window_end_ms
from wiretally.functions.limits import LIMIT_TYPES, explode_limit_types
from wiretally.operators.rules import (
    RULE_FIELDS,
    RULE_KEY,
    fill_from_defaults,
    is_host_rule,
    pivot_by_limit_type,
    get_host_overrides,
    rule_of_type,
    with_settings,
)
from wiretally.operators.spreading import spread, estimate_num_partitions
from wiretally.operators.states import (
    repartition_by_host,
    evaluate,
    evaluate_per_tick_rules,
    cumulative_window,
)

_VERSION_FIELDS = ["changed_at", "change_id", *RULE_FIELDS, "removed"]


def to_initial_versions(rules: DataFrame) -> DataFrame:
    """Convert rules to the change schema. Their null timestamps sort before every real change."""
    return rules.select(
        *RULE_KEY,
        lit(None).cast("timestamp").alias("changed_at"),
        lit(None).cast("bigint").alias("change_id"),
        *RULE_FIELDS,
        lit(False).alias("removed"),
    )


def latest_versions(versions: DataFrame, *per: Column) -> DataFrame:
    """Return the latest version of each rule, optionally also grouped by `per`. Tombstones are kept."""
    return (
        versions.groupBy(*RULE_KEY, *per)
        .agg(F.max(struct(*_VERSION_FIELDS)).alias("latest"))
        .select("*", "latest.*")
        .drop("latest")
    )


def _union_rule_versions(settings: DataFrame, changes: DataFrame) -> DataFrame:
    host_changes = changes.where(is_host_rule()).select(*RULE_KEY, *_VERSION_FIELDS)
    return to_initial_versions(get_host_overrides(settings)).unionByName(host_changes)


def _override_fields() -> Column:
    """Return a version's host override as a struct. Both fields are null for a tombstone."""
    return struct(
        *(when(~col("removed"), col(field)).alias(field) for field in RULE_FIELDS)
    )


def build_settings_timeline(settings: DataFrame, changes: DataFrame) -> DataFrame:
    """Return every version of each host rule with its version number and validity interval (SCD Type 2).

    Versions are sorted within hourly buckets, which are then linked through one summary row
    each. This avoids skew, as a frequently changed rule does not end up in a single task.
    """
    hour_key = [*RULE_KEY, "hour"]
    sentinel_hour = lit(-(2**62))
    versions = latest_versions(
        _union_rule_versions(settings, changes), col("changed_at").alias("valid_from")
    ).withColumn(
        "hour",
        coalesce(bucket_index(unix_millis("valid_from"), HOUR_MS), sentinel_hour),
    )
    is_upsert = ~col("removed")

    across_hours = Window.partitionBy(*RULE_KEY).orderBy("hour")
    hourly_summary = (
        versions.groupBy(*hour_key)
        .agg(count_if(is_upsert).alias("kept"), F.min("valid_from").alias("first_at"))
        .select(
            *hour_key,
            (F.sum("kept").over(cumulative_window(across_hours)) - col("kept")).alias(
                "kept_earlier"
            ),
            lead("first_at").over(across_hours).alias("first_later_at"),
        )
    )
    within_hour = Window.partitionBy(*hour_key).orderBy("valid_from")
    version_no = col("kept_earlier") + count_if(is_upsert).over(
        cumulative_window(within_hour)
    )
    valid_to = coalesce(lead("valid_from").over(within_hour), "first_later_at")
    return (
        versions.join(hourly_summary, hour_key)
        .withColumns({"version_no": version_no.cast("int"), "valid_to": valid_to})
        .where(is_upsert)
        .select(*RULE_KEY, "version_no", "valid_from", "valid_to", *RULE_FIELDS)
    )


def evaluate_versioned_rules(
    ticks: DataFrame, settings: DataFrame, changes: DataFrame
) -> DataFrame:
    """Compute rule states using the rule version in effect at the end of each tick's second.

    Breach flags persist across changes, and an extended period takes all earlier traffic into account.
    """
    first_tick_ms = window_end_ms("changed_at", 1).alias("tick_ms")
    versions = latest_versions(
        _union_rule_versions(settings, changes), first_tick_ms
    ).select(*RULE_KEY, "tick_ms", _override_fields().alias("own"))
    # Version rows have null `packets`, so they sort before the first tick they apply to.
    as_of_window = cumulative_window(
        Window.partitionBy(*RULE_KEY).orderBy("tick_ms", "packets")
    )
    events = ticks.select("*", explode_limit_types()).unionByName(
        versions, allowMissingColumns=True
    )
    ticks_with_overrides = (
        spread(events, *RULE_KEY, tasks=estimate_num_partitions(ticks))
        .withColumn("own", last("own", ignorenulls=True).over(as_of_window))
        .where(col("packets").isNotNull())
        .select(*ticks.columns, "limit_type", "own.*")
    )
    return evaluate_per_tick_rules(fill_from_defaults(ticks_with_overrides, settings))


def compute_change_impact(
    ticks: DataFrame, settings: DataFrame, changes: DataFrame
) -> DataFrame:
    """Count each changed rule's alerts over all traffic under its original and latest versions."""
    latest_change_aggs = pivot_by_limit_type(
        "edit", _override_fields(), struct("changed_at", "change_id")
    )
    partitions = estimate_num_partitions(ticks)
    edits = (
        repartition_by_host(changes.where(is_host_rule()), partitions)
        .groupBy("host_ip")
        .agg(*latest_change_aggs)
    )
    rules = [
        rule_of_type(limit_type, override_col)
        for limit_type in LIMIT_TYPES
        for override_col in ("own", "edit")
    ]
    states = evaluate(
        with_settings(
            repartition_by_host(ticks, partitions).join(edits, "host_ip"),
            settings,
            partitions,
        ),
        rules,
    )

    def has_alert(rule_index: int) -> Column:
        state = col("states")[rule_index]
        return state["period_s"].isNotNull() & state["breached"] & state["changed"]

    def count_alerts(type_index: int, limit_type: int) -> Column:
        before = has_alert(2 * type_index)
        after = has_alert(2 * type_index + 1)
        return struct(
            lit(limit_type).alias("limit_type"),
            count_if(before).alias("alerts_before"),
            count_if(after).alias("alerts_after"),
            count_if(before & after).alias("alerts_common"),
        )

    return (
        states.groupBy("host_ip")
        .agg(array(*starmap(count_alerts, enumerate(LIMIT_TYPES))).alias("counts"))
        .select("host_ip", inline("counts"))
        .join(changes.select(*RULE_KEY).distinct(), RULE_KEY)
    )
