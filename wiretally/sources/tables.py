"""The monitor's input tables. Schemas are declared, never inferred."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "packets": (
        "ts timestamp, host_ip string, ip_version int, wire_len bigint, device string, "
        "arrived_at timestamp"
    ),
    "frames": "ts timestamp, wire_len bigint, frame binary",
    "capture_files": "file_id bigint, device string, closed_at timestamp, file_bytes binary",
    "packet_lines": "received_at timestamp, line string",
    "host_settings": (
        "setting_id bigint, host_ip string, limit_type int, limit_value double, period_s bigint"
    ),
    "settings_changes": (
        "change_id bigint, changed_at timestamp, host_ip string, limit_type int, "
        "limit_value double, period_s bigint, removed boolean"
    ),
    "settings_files": "file_id bigint, saved_at timestamp, file_text string",
    "stats_history": "time_stamp string, host_ip string, traffic_consumed int, average_speed double",
    "alert_messages": (
        "record_offset bigint, topic_partition bigint, sent_at timestamp, message string"
    ),
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return a table's path under `data_dir`, which may be a single Parquet file or a folder."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from `data_dir` using its schema in `SCHEMAS`."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))
