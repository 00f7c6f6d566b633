"""Ingest the alerts topic into a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct

from wiretally.operators.published import deduplicate_alerts
from wiretally.operators.rules import RULE_KEY
from wiretally.sinks.tables import FolderTable
from wiretally.sources.alert_records import parse_records, get_malformed_records
from wiretally.storage.change_log import ChangeLog
from wiretally.streaming.runs import StreamRun

_ALERT_FIELDS = (
    "host_ip string, limit_type int, tick_ms bigint, breached boolean, alert_id string, "
    "fact_value bigint, limit_value double, period_s bigint, sent_at timestamp"
)
_ALERT_KEY = [*RULE_KEY, "tick_ms", "breached"]


def _deduplicate_alerts(alerts: DataFrame) -> DataFrame:
    return (
        alerts.groupBy(*_ALERT_KEY)
        .agg(max_by(struct("*"), "deliveries").alias("latest"))
        .select("latest.*")
    )


class AlertArchive:
    """Stores deduplicated deliveries, and deduplicated alerts with their delivery counts.

    Deliveries are tracked in a table rather than in streaming state, so duplicates are detected
    however late they arrive, and merging a batch is idempotent.
    """

    def __init__(self, spark: SparkSession, archive_dir: str):
        delivery_schema = (
            f"{_ALERT_FIELDS}, topic_partition bigint, record_offset bigint"
        )
        self.deliveries = ChangeLog(
            spark,
            f"{archive_dir}/deliveries",
            delivery_schema,
            lambda df: df.distinct(),
        )
        self.alerts = ChangeLog(
            spark,
            f"{archive_dir}/alerts",
            f"{_ALERT_FIELDS}, deliveries bigint",
            _deduplicate_alerts,
        )
        self.quarantine = f"{archive_dir}/unreadable"

    def merge(self, records: DataFrame) -> None:
        """Upsert the output of `parse_records` and update the affected alerts."""
        records = records.persist()
        try:
            min_tick_ms, max_tick_ms = records.agg(
                F.min("tick_ms"), F.max("tick_ms")
            ).first()
            if min_tick_ms is not None:
                self.deliveries.upsert(records)
                in_range_df = self.deliveries.read().where(
                    col("tick_ms").between(min_tick_ms, max_tick_ms)
                )
                self.alerts.upsert(
                    deduplicate_alerts(
                        in_range_df.join(
                            records.select(*_ALERT_KEY).distinct(), _ALERT_KEY, "semi"
                        )
                    )
                )
        finally:
            records.unpersist()


def start_alert_ingest(
    run: StreamRun, records: DataFrame, archive: AlertArchive
) -> None:
    """Merge a stream of topic records into `archive`, quarantining malformed records unchanged."""
    merge_writer = parse_records(records).writeStream.foreachBatch(
        lambda batch_df, _: archive.merge(batch_df)
    )
    run.start("alert_ingest", merge_writer)
    quarantine_table = FolderTable(get_malformed_records(records), archive.quarantine)
    run.start("unreadable_alerts", quarantine_table.appending())
