"""Validate settings before a monitor starts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, struct, when

from wiretally.functions.limits import LIMIT_TYPES
from wiretally.operators.rules import (
    RULE_COLUMNS,
    RULE_FIELDS,
    pivot_by_limit_type,
    rule_of_type,
)
from wiretally.operators.skew import join_summary

# Existing log searches and runbooks depend on the exact wording of these validation messages.
VERDICT_OK = "ok"
WRONG_DEFAULT_COUNT = "Table should always has two DEFAULT parameters"
INVALID_DEFAULTS = "Invalid default settings"


class InvalidSettings(ValueError):
    """Raised when the defaults are not exactly one complete row per limit type."""


def check_defaults(settings: DataFrame, *group_cols: str) -> DataFrame:
    """Return `default_rows, valid_defaults, verdict` for the settings grouped by `group_cols`.

    The checks apply after inheritance, which joins every default to every default of its type.
    The pairs are counted without materializing that join: `n` defaults give `n ** 2` pairs, and
    a field is null in a pair only if it is null in both rows.
    """
    is_default = col("host_ip").isNull()
    missing_value = col("limit_value").isNull()
    missing_period = col("period_s").isNull()

    def count_pairs(condition):
        return count_if(condition) * count_if(condition)

    pair_count = when(col("limit_type").isNull(), count_if(is_default)).otherwise(
        count_pairs(is_default)
    )
    complete_pair_count = (
        count_pairs(is_default)
        - count_pairs(is_default & missing_value)
        - count_pairs(is_default & missing_period)
        + count_pairs(is_default & missing_value & missing_period)
    )
    verdict = (
        when(col("default_rows") != len(LIMIT_TYPES), WRONG_DEFAULT_COUNT)
        .when(col("valid_defaults") != len(LIMIT_TYPES), INVALID_DEFAULTS)
        .otherwise(VERDICT_OK)
    )
    return (
        settings.groupBy(*group_cols, "limit_type")
        .agg(
            pair_count.alias("default_rows"),
            when(col("limit_type").isin(*LIMIT_TYPES), complete_pair_count).alias(
                "valid_defaults"
            ),
        )
        .groupBy(*group_cols)
        .agg(
            *(
                coalesce(F.sum(name), lit(0)).alias(name)
                for name in ("default_rows", "valid_defaults")
            )
        )
        .withColumn("verdict", verdict)
    )


def validate_settings(settings: DataFrame) -> None:
    """Raise `InvalidSettings` if the default settings fail startup validation."""
    (result,) = check_defaults(settings.where(col("host_ip").isNull())).collect()
    if result.verdict != VERDICT_OK:
        raise InvalidSettings(result.verdict)


def check_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Run `check_defaults` for every file, including empty ones.

    A malformed line is parsed as a row of nulls, so it counts as a default and its file fails validation.
    """
    placeholder_rows = files.select("file_id", lit("").alias("host_ip"))
    return check_defaults(
        lines.unionByName(placeholder_rows, allowMissingColumns=True), "file_id"
    )


def resolve_startup_rules(lines: DataFrame, validation_results: DataFrame) -> DataFrame:
    """Resolve both rules for the defaults and for every configured host in each valid file."""
    last_per_type = pivot_by_limit_type("own", struct(*RULE_FIELDS), col("line_no"))
    host_settings = lines.groupBy("file_id", "host_ip").agg(*last_per_type)
    defaults_struct = struct(
        *(
            col(f"own_{limit_type}").alias(f"type_{limit_type}")
            for limit_type in LIMIT_TYPES
        )
    )
    defaults = (
        host_settings.where(col("host_ip").isNull())
        .join(
            validation_results.where(col("verdict") == VERDICT_OK),
            "file_id",
            "left_semi",
        )
        .select("file_id", defaults_struct.alias("defaults"))
    )
    return join_summary(host_settings, defaults, ["file_id"]).select(
        "file_id",
        col("host_ip").isNull().alias("is_default"),
        coalesce("host_ip", lit("")).alias("host_ip"),
        *(
            getattr(rule_of_type(limit_type), field).alias(name)
            for name, (limit_type, field) in RULE_COLUMNS.items()
        ),
    )
