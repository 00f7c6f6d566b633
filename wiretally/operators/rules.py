"""Resolve settings rows into the effective rules for each host.

The settings schema is `setting_id, host_ip, limit_type, limit_value, period_s`. A row with a
null host is a default. Duplicates of a type resolve to the last row for host overrides and to
the first row for defaults. Value and period fall back to the type's default independently.

The settings table grows with the number of hosts, so only the two default rules get a broadcast hint.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    inline,
    lit,
    map_filter,
    map_from_arrays,
    max_by,
    min_by,
    struct,
    when,
)

from wiretally.functions.limits import LIMIT, LIMIT_TYPES, THRESHOLD
from wiretally.operators.skew import join_summary
from wiretally.operators.spreading import spread
from wiretally.operators.traffic import packet_aggregates

RULE_KEY = ["host_ip", "limit_type"]
RULE_FIELDS = ["limit_value", "period_s"]

# Column names for a host's two rules in wide format.
RULE_COLUMNS = {
    "threshold_value": (THRESHOLD, "limit_value"),
    "threshold_period_s": (THRESHOLD, "period_s"),
    "limit_value": (LIMIT, "limit_value"),
    "limit_period_s": (LIMIT, "period_s"),
}


class Rule(NamedTuple):
    """A rule with a fixed limit type and column expressions for its value and period."""

    limit_type: int
    limit_value: Column
    period_s: Column

    def as_struct(self, *extra_fields: Column) -> Column:
        """Return the rule as a struct column with `extra_fields` appended."""
        return struct(
            *(lit(value).alias(name) for name, value in self._asdict().items()),
            *extra_fields,
        )


def is_host_rule() -> Column:
    """Return whether a row has a host and a valid limit type. The result is never null."""
    return col("host_ip").isNotNull() & col("limit_type").isin(*LIMIT_TYPES).eqNullSafe(
        True
    )


def is_complete() -> Column:
    """Return whether a rule has both the value and the period required for evaluation."""
    return col("limit_value").isNotNull() & col("period_s").isNotNull()


def default_rules(settings: DataFrame) -> DataFrame:
    """Return `limit_type, limit_value, period_s` for the effective defaults (at most two rows)."""
    return (
        settings.where(col("host_ip").isNull() & col("limit_type").isin(*LIMIT_TYPES))
        .groupBy("limit_type")
        .agg(*(min_by(field, "setting_id").alias(field) for field in RULE_FIELDS))
    )


def get_host_overrides(settings: DataFrame) -> DataFrame:
    """Return the latest override for each host and limit type, without applying defaults."""
    return (
        settings.where(is_host_rule())
        .groupBy(*RULE_KEY)
        .agg(*(max_by(field, "setting_id").alias(field) for field in RULE_FIELDS))
    )


def fill_from_defaults(rules: DataFrame, settings: DataFrame) -> DataFrame:
    """Fill nulls in `limit_value` and `period_s` from the default for the limit type."""
    default_names = {field: f"default_{field}" for field in RULE_FIELDS}
    defaults = default_rules(settings).withColumnsRenamed(default_names)
    return (
        rules.join(broadcast(defaults), "limit_type", "left")
        .withColumns(
            {
                field: coalesce(field, default_name)
                for field, default_name in default_names.items()
            }
        )
        .select(rules.columns)
    )


def pivot_by_limit_type(
    prefix: str, value: Column, order_by: Column, agg_func=max_by
) -> list[Column]:
    """Build aggregates `<prefix>_1` and `<prefix>_2` with one `value` per type, by default the last."""
    return [
        agg_func(value, when(col("limit_type") == limit_type, order_by)).alias(
            f"{prefix}_{limit_type}"
        )
        for limit_type in LIMIT_TYPES
    ]


def _pivot_host_overrides(settings: DataFrame) -> DataFrame:
    override = when(col("host_ip").isNotNull(), struct(*RULE_FIELDS, "setting_id"))
    return settings.groupBy("host_ip").agg(
        *pivot_by_limit_type("own", override, col("setting_id"))
    )


def _with_defaults(df: DataFrame, settings: DataFrame) -> DataFrame:
    first_per_type = pivot_by_limit_type(
        "type", struct(*RULE_FIELDS), col("setting_id"), min_by
    )
    defaults = settings.where(col("host_ip").isNull()).agg(struct(*first_per_type))
    return df.withColumn("defaults", defaults.scalar())


def with_settings(
    df: DataFrame, settings: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Add `defaults` and each host's overrides, `own_1` and `own_2`, for use by `rule_of_type`.

    Input already partitioned by host into `num_partitions` keeps that partitioning, even if the
    settings are too large to broadcast.
    """
    host_rules = settings.where(is_host_rule())
    overrides = _pivot_host_overrides(
        host_rules
        if num_partitions is None
        else spread(host_rules, "host_ip", tasks=num_partitions)
    )
    return _with_defaults(df.join(overrides, "host_ip", "left"), settings)


def rule_of_type(kind: int, own: str = "own") -> Rule:
    """Build a rule from the struct column `<own>_<kind>`, filling nulls from `defaults`."""
    fields = (
        coalesce(f"{own}_{kind}.{field}", f"defaults.type_{kind}.{field}")
        for field in RULE_FIELDS
    )
    return Rule(kind, *fields)


def with_rules(
    df: DataFrame, settings: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Explode each row into one row per rule of its `host_ip`, dropping incomplete rules.

    Adds `limit_type, limit_value, period_s` and the `setting_id` of the host's override.
    """
    rules = (
        rule_of_type(limit_type).as_struct(col(f"own_{limit_type}.setting_id"))
        for limit_type in LIMIT_TYPES
    )
    exploded = with_settings(df, settings, num_partitions).select(
        *df.columns, inline(array(*rules))
    )
    return exploded.where(is_complete())


def rules_by_host(settings: DataFrame) -> DataFrame:
    """Return each configured host's complete `rules`, mapping `limit_type` to `(limit_value, period_s)`.

    The row with a null host holds the rules for all other hosts.
    """
    rules = array(
        *(
            rule_of_type(limit_type).as_struct().dropFields("limit_type")
            for limit_type in LIMIT_TYPES
        )
    )
    complete_rules = map_filter(
        map_from_arrays(lit(list(LIMIT_TYPES)), rules),
        lambda _, rule: rule["limit_value"].isNotNull() & rule["period_s"].isNotNull(),
    )
    return _with_defaults(_pivot_host_overrides(settings), settings).select(
        "host_ip", complete_rules.alias("rules")
    )


def apply_settings_inheritance(settings: DataFrame) -> DataFrame:
    """Join each settings row to every default of its type and fill nulls from that default.

    Rows are not validated or dropped, so duplicate defaults produce duplicate output rows.
    """
    defaults = settings.where(col("host_ip").isNull()).select(
        "limit_type",
        col("setting_id").alias("default_id"),
        *(col(field).alias(f"default_{field}") for field in RULE_FIELDS),
    )
    return settings.join(defaults, "limit_type", "left").select(
        "setting_id",
        "default_id",
        *RULE_KEY,
        *(coalesce(field, f"default_{field}").alias(field) for field in RULE_FIELDS),
    )


def audit_settings(settings: DataFrame, packets: DataFrame) -> DataFrame:
    """Classify each settings row by whether it takes effect and add its host's traffic totals."""
    is_default = col("host_ip").isNull()
    effective_id = when(is_default, F.min("setting_id")).otherwise(F.max("setting_id"))
    effective_settings = (
        settings.groupBy(*RULE_KEY)
        .agg(effective_id.alias("setting_id"))
        .select("setting_id", lit(True).alias("in_force"))
    )
    traffic = packets.groupBy("host_ip").agg(*packet_aggregates())
    finding = (
        when(~col("limit_type").isin(*LIMIT_TYPES).eqNullSafe(True), "unknown_type")
        .when(col("in_force").isNull(), "superseded")
        .when(is_default, "default")
        .when(col("packets").isNull(), "no_traffic")
        .otherwise("active")
    )
    flagged_settings = settings.join(effective_settings, "setting_id", "left")
    return join_summary(flagged_settings, traffic, ["host_ip"], "left").select(
        "setting_id",
        finding.alias("finding"),
        *(coalesce(metric, lit(0)).alias(metric) for metric in ("packets", "bytes")),
    )
