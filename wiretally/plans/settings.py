"""Queries that parse, validate, resolve and update the settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, try_element_at

from wiretally.jobs.settings import SettingsStore, start_up
from wiretally.operators import changes, rules
from wiretally.operators.splits import midpoint_ms, split_at
from wiretally.operators.validation import check_files
from wiretally.sources.packets import read_clean_packets
from wiretally.sources.settings_files import parse_settings_lines
from wiretally.sources.tables import read_table
from wiretally.storage.workspace import create_workspace


def settings_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each settings file into typed rows, flagging malformed lines."""
    return parse_settings_lines(read_table(spark, data_dir, "settings_files"))


def settings_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each settings file against the monitor's two start-up checks."""
    files = read_table(spark, data_dir, "settings_files")
    return check_files(files, parse_settings_lines(files))


def settings_start_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the per-host rules from each valid settings file, and report the rejected files."""
    work_dir = create_workspace(spark, "start_up")
    files = read_table(spark, data_dir, "settings_files")
    return start_up(files, f"{work_dir}/rules", f"{work_dir}/refused")


def settings_inherited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing limit values and periods from the default for their limit type."""
    return rules.apply_settings_inheritance(
        read_table(spark, data_dir, "host_settings")
    )


def host_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monitor's lookup table: both rules per configured host, plus a default row with a null host."""
    return rules.rules_by_host(read_table(spark, data_dir, "host_settings")).select(
        "host_ip",
        *(
            try_element_at("rules", lit(limit_type))[field].alias(name)
            for name, (limit_type, field) in rules.RULE_COLUMNS.items()
        ),
    )


def effective_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the two effective rules for each host seen in traffic, with their source settings rows."""
    hosts = read_clean_packets(spark, data_dir).select("host_ip").distinct()
    return rules.with_rules(hosts, read_table(spark, data_dir, "host_settings"))


def settings_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify settings rows with no effect: unknown limit types, superseded rows and hosts with no traffic."""
    settings = read_table(spark, data_dir, "host_settings")
    return rules.audit_settings(settings, read_clean_packets(spark, data_dir))


def settings_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialise the settings store, then merge the change log into it in two chronological batches."""
    store = SettingsStore(spark, create_workspace(spark, "settings_store"))
    store.create_if_absent(read_table(spark, data_dir, "host_settings"))
    change_log = read_table(spark, data_dir, "settings_changes")
    for batch in split_at(
        change_log, midpoint_ms(change_log, "changed_at"), "changed_at"
    ):
        store.merge(batch)
    return store.host_rules()


def settings_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each host rule with its validity interval."""
    return changes.build_settings_timeline(
        read_table(spark, data_dir, "host_settings"),
        read_table(spark, data_dir, "settings_changes"),
    )
