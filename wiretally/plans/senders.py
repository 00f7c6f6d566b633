"""Queries that attribute traffic to senders using the source addresses in the `frames` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, timestamp_micros

from wiretally.jobs.archives import save_evidence
from wiretally.operators import flows, senders
from wiretally.sources.frames import frame_packets
from wiretally.sources.tables import read_table
from wiretally.storage.versioned import published
from wiretally.storage.workspace import create_workspace


def _packets(spark: SparkSession, data_dir: str) -> DataFrame:
    return frame_packets(read_table(spark, data_dir, "frames"))


def alert_top_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three senders by bytes in each alert's trailing window."""
    settings = read_table(spark, data_dir, "host_settings")
    return senders.rank_top_senders(_packets(spark, data_dir), settings)


def alert_sender_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group alerted hosts connected by shared senders, which may indicate a common root cause."""
    settings = read_table(spark, data_dir, "host_settings")
    return senders.group_hosts_by_shared_sender(_packets(spark, data_dir), settings)


def approx_distinct_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct senders per host and hour, to distinguish a distributed flood from a single transfer."""
    return senders.estimate_distinct_senders(_packets(spark, data_dir))


def flow_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store each host's flow records, keyed by sender, protocol and ports."""
    return published(
        flows.build_flow_records(read_table(spark, data_dir, "frames")),
        create_workspace(spark, "flows"),
    )


def alert_evidence_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the frames that contributed to alerts as capture files, one per host and day."""
    frames, settings = (
        read_table(spark, data_dir, name) for name in ("frames", "host_settings")
    )
    return save_evidence(frames, settings, create_workspace(spark, "evidence")).select(
        "host_ip",
        "utc_day",
        col("records").alias("packets"),
        col("wire_bytes").alias("bytes"),
        *(
            timestamp_micros(expr(f"{prefix}_ns DIV 1000")).alias(f"{prefix}_ts")
            for prefix in ("first", "last")
        ),
    )
