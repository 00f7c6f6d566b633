"""Jobs that load, update and export settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from wiretally.operators.changes import to_initial_versions, latest_versions
from wiretally.operators.rules import (
    RULE_FIELDS,
    RULE_KEY,
    default_rules,
    is_host_rule,
    get_host_overrides,
)
from wiretally.operators.validation import (
    VERDICT_OK,
    check_files,
    resolve_startup_rules,
)
from wiretally.sources.settings_files import (
    serialize_settings_row,
    parse_settings_lines,
)
from wiretally.sources.tables import SCHEMAS
from wiretally.storage.versioned import VersionedTable, hash_bucket, published
from wiretally.storage.workspace import checkpoint_reliably


def start_up(files: DataFrame, rules_location: str, rejects_location: str) -> DataFrame:
    """Write and return the per-host rules of each settings file that passes the monitor's validation.

    Rejected files are reported with their `error` and their first malformed line, if any.
    """
    lines = checkpoint_reliably(parse_settings_lines(files))
    checks = check_files(files, lines)
    bad_lines = (
        lines.where(~col("good"))
        .groupBy("file_id")
        .agg(F.min("line_no").alias("bad_line"))
    )
    rejected = checks.where(col("verdict") != VERDICT_OK).select(
        "file_id", col("verdict").alias("error")
    )
    published(rejected.join(bad_lines, "file_id", "left"), rejects_location)
    return published(resolve_startup_rules(lines, checks), rules_location)


def export_suggestions(
    suggestions: DataFrame, settings: DataFrame, folder: str
) -> None:
    """Write suggested limits and the current defaults as JSON Lines to a new `folder`."""
    suggested_rules = suggestions.select(
        *RULE_KEY,
        col("suggested_limit").cast("double").alias("limit_value"),
        "period_s",
    )
    rules = suggested_rules.unionByName(
        default_rules(settings), allowMissingColumns=True
    )
    rules.select(serialize_settings_row()).write.text(folder)


class SettingsStore:
    """Persistent settings, updated from a change feed.

    Each rule stores the timestamp and ID of its latest change, and deleted rules are kept as
    tombstones. Merges are therefore idempotent and independent of batching and order.
    A merge rewrites only the affected hash buckets.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 8):
        changes_schema = SCHEMAS["settings_changes"]
        self._defaults = VersionedTable(
            spark, f"{folder}/defaults", SCHEMAS["host_settings"]
        )
        self._rules = VersionedTable(
            spark, f"{folder}/rules", changes_schema, hash_bucket(buckets, *RULE_KEY)
        )
        self._ignored = VersionedTable(spark, f"{folder}/ignored", changes_schema)
        self._layout = {"buckets": buckets}
        if self._rules.version and self._rules.notes() != self._layout:
            raise ValueError(f"{folder} was created with {self._rules.notes()}")

    def create_if_absent(self, settings: DataFrame) -> None:
        """Initialize the store with `settings` if it does not already exist."""
        if not self._rules.version:
            self._defaults.overwrite(settings.where(col("host_ip").isNull()))
            self._rules.replace(
                to_initial_versions(get_host_overrides(settings)), notes=self._layout
            )

    def merge(self, changes: DataFrame) -> None:
        """Upsert a batch of changes, quarantining those with no host or an unknown limit type."""
        self._ignored.upsert(changes.where(~is_host_rule()), lambda df: df.distinct())
        self._rules.upsert(
            changes.where(is_host_rule()), latest_versions, notes=self._layout
        )

    def host_rules(self) -> DataFrame:
        """Return the active host rules with their latest `change_id`, without applying defaults."""
        rules = self._rules.read().where(~col("removed"))
        return rules.select(*RULE_KEY, *RULE_FIELDS, "change_id")

    def settings(self) -> DataFrame:
        """Return the defaults and host rules in the schema the monitor expects."""
        rules = self.host_rules().withColumn(
            "setting_id", coalesce("change_id", lit(0))
        )
        return self._defaults.read().unionByName(rules.drop("change_id"))

    def ignored_changes(self) -> DataFrame:
        """Return the quarantined changes, deduplicated."""
        return self._ignored.read()
