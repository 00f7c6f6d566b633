"""Replay recorded packets through a monitor, in a single run or across restarts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_millis

from wiretally.operators.rules import RULE_KEY
from wiretally.operators.splits import split_at
from wiretally.sinks.statistics import StatisticsTable
from wiretally.sinks.topics import FolderTopic, read_published_alerts
from wiretally.sources.packets import clean_packets
from wiretally.storage.workspace import create_workspace
from wiretally.streaming.monitor import start_monitor
from wiretally.streaming.runs import REPLAY, replay_until


class MonitorWorkspace:
    """A new directory for one monitor's statistics table, alert topic and checkpoint."""

    def __init__(self, spark: SparkSession, purpose: str, statistics: bool = True):
        self.spark = spark
        self.path = create_workspace(spark, purpose)
        self.table = (
            StatisticsTable(spark, f"{self.path}/statistics") if statistics else None
        )
        self.topic = FolderTopic(f"{self.path}/topics")
        self.checkpoint = f"{self.path}/checkpoint"
        self.landing = f"{self.path}/landing"

    def run(self, source: str, settings: str | DataFrame, **options) -> None:
        """Run the monitor until it stops. Defaults to a full replay without console output."""
        options = {"pace": REPLAY, "console": False, **options}
        start_monitor(
            self.spark,
            source,
            settings,
            self.table,
            self.topic,
            self.checkpoint,
            **options,
        ).wait()

    def deliver(self, records: DataFrame, settings: str | DataFrame, **options) -> None:
        """Append `records` to the landing directory and run the monitor on that directory."""
        records.write.mode("append").parquet(self.landing)
        self.run(self.landing, settings, **options)

    def alerts(self) -> DataFrame:
        """Read the alerts published to the topic so far."""
        return read_published_alerts(self.spark, self.topic)

    def outputs(self) -> DataFrame:
        """Return the union of published alerts and stored statistics, labeled by `kind`."""
        alerts_df = self.alerts().select(
            lit("alert").alias("kind"),
            *RULE_KEY,
            col("tick_ms").alias("end_ms"),
            col("fact_value").alias("amount"),
        )
        statistics_df = self.table.read().select(
            lit("stats").alias("kind"),
            "host_ip",
            lit(0).alias("limit_type"),
            col("time_stamp").cast("bigint").alias("end_ms"),
            col("traffic_consumed").alias("amount"),
            "average_speed",
        )
        return alerts_df.unionByName(statistics_df, allowMissingColumns=True)


def replay_with_restart(
    records: DataFrame, settings: DataFrame, stop_ms: int
) -> MonitorWorkspace:
    """Run a monitor on records that arrived before `stop_ms`, resume on the rest, then restart again.

    The first run may close only windows that receive no later records, so it leaves windows
    and trailing periods open. The third run has no new input and writes nothing.
    """
    workspace = MonitorWorkspace(records.sparkSession, "restarted_monitor")
    before_df, after_df = split_at(records, stop_ms, "arrived_at")
    (earliest_remaining_ms,) = (
        clean_packets(after_df).agg(unix_millis(F.min("ts"))).first()
    )
    workspace.deliver(before_df, settings, pace=replay_until(earliest_remaining_ms))
    workspace.deliver(after_df, settings)
    workspace.run(workspace.landing, settings, pace=replay_until(None))
    return workspace


def replay_with_settings_change(
    records: DataFrame, settings: DataFrame, new_settings: DataFrame, cut_ms: int
) -> DataFrame:
    """Stop a monitor at `cut_ms` (a whole second), resume it with `new_settings` and return its alerts."""
    workspace = MonitorWorkspace(
        records.sparkSession, "settings_change", statistics=False
    )
    before_df, after_df = split_at(records, cut_ms)
    workspace.deliver(before_df, settings, pace=replay_until(cut_ms))
    workspace.deliver(after_df, new_settings)
    return workspace.alerts()
