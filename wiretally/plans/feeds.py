"""Queries that ingest the raw feeds and check the data quality of each capture device."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx

from wiretally.jobs.archives import CaptureArchive
from wiretally.jobs.backfill import meter_captures
from wiretally.jobs.intake import ingest_records
from wiretally.operators import devices
from wiretally.operators.traffic import aggregate_by_feed
from wiretally.sinks.statistics import StatisticsTable
from wiretally.sources.captures import (
    capture_records,
    summarise_captures,
    filter_complete_records,
    get_corrupt_captures,
    parse_records_with_errors,
)
from wiretally.sources.frames import frame_packets
from wiretally.sources.lines import line_packets
from wiretally.sources.packets import read_clean_packets
from wiretally.sources.tables import read_table
from wiretally.storage.versioned import published
from wiretally.storage.workspace import create_workspace, materialize_to_parquet


def packet_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split packet records into clean and quarantine tables, and summarise the outcomes per device."""
    return ingest_records(
        read_table(spark, data_dir, "packets"), create_workspace(spark, "intake")
    )


def frame_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the timestamp, destination and wire length of each IPv4 frame, with or without VLAN tags."""
    return frame_packets(read_table(spark, data_dir, "frames")).select(
        "ts", "host_ip", "wire_len"
    )


def capture_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse capture files into one row per frame, and write a report of the corrupt files."""
    work_dir = create_workspace(spark, "capture_scan")
    parsed = materialize_to_parquet(
        parse_records_with_errors(read_table(spark, data_dir, "capture_files")),
        f"{work_dir}/records",
    )
    published(get_corrupt_captures(parsed), f"{work_dir}/damaged")
    return filter_complete_records(parsed)


def capture_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and compact rotated capture files, in two batches, into one file per device and hour."""
    files = read_table(spark, data_dir, "capture_files")
    archive = CaptureArchive(spark, create_workspace(spark, "archive"))
    (median_file_id,) = files.agg(percentile_approx("file_id", 0.5)).first()
    in_first_batch = col("file_id") <= (median_file_id or 0)
    for batch_filter in (in_first_batch, ~in_first_batch):
        archive.add(files.where(batch_filter))
    return archive.index.read().drop("path")


def capture_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the statistics table from archived capture files, and report the corrupt files."""
    work_dir = create_workspace(spark, "capture_statistics")
    table = StatisticsTable(spark, f"{work_dir}/statistics")
    meter_captures(
        read_table(spark, data_dir, "capture_files"), table, f"{work_dir}/damaged"
    )
    return table.read()


def capture_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each capture file's status, its time range and the file it duplicates, if any."""
    return devices.audit_captures(
        summarise_captures(read_table(spark, data_dir, "capture_files"))
    )


def all_source_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each host's bytes by feed: packet records, raw frames, capture files and text lines."""
    return aggregate_by_feed(
        {
            "packet": read_clean_packets(spark, data_dir),
            "frame": frame_packets(read_table(spark, data_dir, "frames")),
            "capture": frame_packets(
                capture_records(read_table(spark, data_dir, "capture_files"))
            ),
            "line": line_packets(read_table(spark, data_dir, "packet_lines")),
        }
    )


def capture_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than 15 minutes between a device's consecutive records."""
    return devices.find_capture_gaps(read_table(spark, data_dir, "packets"))


def late_packet_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each device's traffic would be dropped as late under five watermark delays."""
    return devices.profile_lateness(read_clean_packets(spark, data_dir))
