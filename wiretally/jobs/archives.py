"""Jobs that write capture files: hourly archives of rotated captures, and evidence for alerts."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    explode,
    lit,
    max_by,
    sequence,
    sha2,
    struct,
    unix_micros,
    when,
)

from wiretally.functions.clock import (
    DAY_MS,
    HOUR_MS,
    bucket_index,
    utc_day,
    window_end_ms,
)
from wiretally.operators.rules import RULE_KEY
from wiretally.operators.senders import find_covering_alerts
from wiretally.operators.skew import join_summary
from wiretally.operators.states import evaluate_rules
from wiretally.operators.traffic import ticks
from wiretally.sinks.captures import with_file_bytes, write_captures
from wiretally.sources.captures import get_corrupt_captures, parse_records_with_errors
from wiretally.sources.frames import filter_ipv4_frames
from wiretally.storage.versioned import VersionedTable, published
from wiretally.storage.workspace import (
    checkpoint_reliably,
    create_workspace,
    materialize_to_parquet,
)

_HOUR_KEY = ["device", "hour_ms"]
_INDEX_SCHEMA = (
    "device string, hour_ms bigint, source_files bigint, records bigint, wire_bytes bigint, "
    "body_sha256 string, path string"
)
_LEDGER_SCHEMA = "file_id bigint, device string, digest string, finding string"
_LEDGER = "ledger"


class CaptureArchive:
    """An archive under `folder` with one time-ordered capture file per device and UTC hour.

    `index` points to each hour's current file. Adding records to an hour writes a new file. The index
    and the ledger of ingested files are committed atomically, so an interrupted run is safe to retry.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self.index = VersionedTable(
            spark, f"{folder}/index", _INDEX_SCHEMA, bucket_index("hour_ms", DAY_MS)
        )

    def sources(self) -> DataFrame:
        """Return all ingested files. `finding` is `copy` for a duplicate, the corruption type, or null."""
        if ledger_path := self.index.notes().get(_LEDGER):
            return self._spark.read.schema(_LEDGER_SCHEMA).parquet(
                f"{self._folder}/{ledger_path}"
            )
        return self._spark.createDataFrame([], _LEDGER_SCHEMA).limit(0)

    def add(self, files: DataFrame) -> None:
        """Merge new `files` (`file_id, device, file_bytes`), deduplicating by device and content hash."""
        ingested = self.sources()
        new_files = files.select(
            "file_id", "device", sha2("file_bytes", 256).alias("digest")
        )
        new_files = checkpoint_reliably(new_files.join(ingested, "file_id", "anti"))
        if new_files.isEmpty():
            return
        original_ids = new_files.groupBy("device", "digest").agg(
            F.min("file_id").alias("original")
        )
        original_ids = original_ids.join(
            ingested.select("device", "digest").distinct(), ["device", "digest"], "anti"
        )
        unique_files = files.join(
            original_ids.select(col("original").alias("file_id")), "file_id", "semi"
        )
        records = materialize_to_parquet(
            self._records(unique_files), create_workspace(self._spark, "new_records")
        )

        corrupt_files = get_corrupt_captures(records)
        finding = when(col("file_id") == col("original"), col("damage")).otherwise(
            "copy"
        )
        entries = join_summary(
            new_files, original_ids, ["device", "digest"], "left"
        ).join(corrupt_files, "file_id", "left")
        ledger_path = f"sources/{uuid.uuid4().hex}"
        ingested.union(entries.select(*new_files.columns, finding)).write.parquet(
            f"{self._folder}/{ledger_path}"
        )
        index_updates = self._rewritten_hours(records.where(col("damage").isNull()))
        self.index.upsert(
            checkpoint_reliably(index_updates),
            self._fullest,
            notes={_LEDGER: ledger_path},
        )

    def _rewritten_hours(self, records: DataFrame) -> DataFrame:
        affected_hours = checkpoint_reliably(
            records.groupBy(*_HOUR_KEY)
            .agg(count_distinct("file_id").alias("added"))
            .join(self.index.read(), _HOUR_KEY, "left")
            .select(
                *_HOUR_KEY,
                "path",
                (col("added") + coalesce("source_files", lit(0))).alias("source_files"),
            )
        )
        # Archived records have a null file ID, so they sort before new records with the same timestamp.
        archived = affected_hours.dropna().select(
            col("device").alias("file_id"), "path"
        )
        archived = with_file_bytes(archived).selectExpr(
            "file_id AS device", "bigint(NULL) AS file_id", "file_bytes"
        )
        merged = records.union(self._records(archived).where(col("damage").isNull()))
        written_files = write_captures(
            merged, _HOUR_KEY, ["file_id", "record_no"], f"{self._folder}/captures"
        )
        return written_files.join(affected_hours.drop("path"), _HOUR_KEY)

    @staticmethod
    def _records(files: DataFrame) -> DataFrame:
        records = parse_records_with_errors(
            files.select(struct("device", "file_id").alias("file_id"), "file_bytes")
        )
        hour_ms = (window_end_ms("ts", 3600) - HOUR_MS).alias("hour_ms")
        return records.select(
            "file_id.*", hour_ms, "record_no", "ts_ns", "wire_len", "frame", "damage"
        )

    @staticmethod
    def _fullest(entries: DataFrame) -> DataFrame:
        return (
            entries.groupBy(*_HOUR_KEY)
            .agg(max_by(struct("*"), "records").alias("file"))
            .select("file.*")
        )


def save_evidence(frames: DataFrame, settings: DataFrame, folder: str) -> DataFrame:
    """Write the frames within any alert's period to `folder/captures`, one file per host and UTC day.

    Returns per-file statistics, also stored in `folder/files`. The `folder/alerts` table maps each
    alert to the `path` of every file containing its evidence. Rerunning adds no files.
    """
    packets = filter_ipv4_frames(frames)
    day_key = ["host_ip", "utc_day"]
    covered_ticks = find_covering_alerts(evaluate_rules(ticks(packets), settings))
    covered_ticks = checkpoint_reliably(
        covered_ticks.withColumn("utc_day", utc_day(col("tick_ms") - 1))
    )
    evidence = packets.withColumns(
        {"tick_ms": window_end_ms("ts", 1), "ts_ns": unix_micros("ts") * 1000}
    ).join(covered_ticks.select(*day_key, "tick_ms").distinct(), ["host_ip", "tick_ms"])
    files = published(
        write_captures(evidence, day_key, ["frame", "wire_len"], f"{folder}/captures"),
        f"{folder}/files",
    )

    alert_numbers = explode(sequence(F.min("from_no"), F.max("to_no") - 1)).alias(
        "from_no"
    )
    alert_days = covered_ticks.groupBy(*RULE_KEY, "utc_day").agg(alert_numbers)
    alerts = (
        covered_ticks.where("alerts")
        .select(*RULE_KEY, "tick_ms", "from_no")
        .join(alert_days, [*RULE_KEY, "from_no"])
    )
    published(
        alerts.join(files, day_key).select(*RULE_KEY, "tick_ms", "path"),
        f"{folder}/alerts",
    )
    return files
