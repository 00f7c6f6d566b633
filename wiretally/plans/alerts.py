"""Queries that evaluate and tune alert rules against recorded traffic."""

from pyspark.sql import DataFrame, SparkSession

from wiretally.functions.messages import alert_id, alert_message
from wiretally.jobs.backfill import backfill_alerts
from wiretally.jobs.settings import export_suggestions
from wiretally.operators import changes, incidents, states, tuning
from wiretally.operators.states import ALERT_COLUMNS
from wiretally.plans.traffic import tick_totals
from wiretally.sources.packets import read_clean_packets
from wiretally.sources.tables import read_table
from wiretally.storage.workspace import create_workspace, materialize_to_parquet


def _load_ticks_and_settings(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return tick_totals(spark, data_dir), read_table(spark, data_dir, "host_settings")


def _compute_rule_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return states.evaluate_rules(*_load_ticks_and_settings(spark, data_dir))


def rule_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trailing totals, breach flag and state change flag for both rules at every tick."""
    evaluated = _compute_rule_states(spark, data_dir)
    return evaluated.select(
        *ALERT_COLUMNS, "win_bytes", "win_packets", "breached", "changed"
    )


def limit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts the monitor would publish for the recorded packets, with ID and message."""
    return states.alerts(_compute_rule_states(spark, data_dir)).select(
        *ALERT_COLUMNS, alert_id().alias("alert_id"), alert_message().alias("message")
    )


def alert_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the stored history of alerts and recoveries from recorded packets."""
    history = backfill_alerts(
        read_clean_packets(spark, data_dir),
        read_table(spark, data_dir, "host_settings"),
        create_workspace(spark, "alert_history"),
    )
    return history.select(*ALERT_COLUMNS, "label")


def breach_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each breach episode with its start, end, peak and traffic totals."""
    return incidents.find_breach_episodes(_compute_rule_states(spark, data_dir))


def rule_headroom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how close each host came to each of its limits and how often it exceeded them."""
    return incidents.compute_rule_headroom(_compute_rule_states(spark, data_dir))


def flapping_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rules that raised three or more alerts within ten minutes."""
    return incidents.find_flapping_rules(_compute_rule_states(spark, data_dir))


def host_daily_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the active seconds and bytes in breach of either limit, per host and day."""
    return incidents.compute_daily_compliance(_compute_rule_states(spark, data_dir))


def limit_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts the traffic would raise with scaled limits and longer periods."""
    return tuning.simulate_limit_scenarios(*_load_ticks_and_settings(spark, data_dir))


def limit_for_alert_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each rule's lowest limit at and above which it would have raised at most three alerts."""
    return tuning.find_limit_for_alert_budget(_compute_rule_states(spark, data_dir))


def suggested_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the 99th percentile of each rule's `fact_value` as its limit and export it as settings."""
    workspace_dir = create_workspace(spark, "suggested_limits")
    suggestions = materialize_to_parquet(
        tuning.suggested_limits(_compute_rule_states(spark, data_dir)),
        f"{workspace_dir}/suggestions",
    )
    settings = read_table(spark, data_dir, "host_settings")
    export_suggestions(suggestions, settings, f"{workspace_dir}/settings")
    return suggestions


def alerts_under_changing_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts raised when each tick is evaluated against the rule version in effect at that time."""
    settings_changes = read_table(spark, data_dir, "settings_changes")
    evaluated = changes.evaluate_versioned_rules(
        *_load_ticks_and_settings(spark, data_dir), settings_changes
    )
    return states.alerts(evaluated).select(ALERT_COLUMNS)


def settings_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each edited rule's alerts over the recorded traffic, before and after its edits."""
    settings_changes = read_table(spark, data_dir, "settings_changes")
    return changes.compute_change_impact(
        *_load_ticks_and_settings(spark, data_dir), settings_changes
    )


def late_packet_alert_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts a monitor would miss or falsely raise with one minute of allowed lateness."""
    settings = read_table(spark, data_dir, "host_settings")
    return tuning.find_alerts_changed_by_lateness(
        read_clean_packets(spark, data_dir), settings
    )
