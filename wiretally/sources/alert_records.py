"""Parsing for alerts topic records from any producer."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wiretally.functions.messages import is_well_formed, message_fields


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Map batch or streaming rows from Spark's Kafka source to the `alert_messages` schema."""
    return kafka_df.select(
        col("offset").alias("record_offset"),
        col("partition").cast("bigint").alias("topic_partition"),
        col("timestamp").alias("sent_at"),
        col("value").cast("string").alias("message"),
    )


def parse_records(records_df: DataFrame) -> DataFrame:
    """Parse well-formed messages, keeping each record's timestamp, partition and offset."""
    message = col("message")
    return records_df.where(is_well_formed(message)).select(
        *message_fields(message), "sent_at", "topic_partition", "record_offset"
    )


def get_malformed_records(records_df: DataFrame) -> DataFrame:
    """Return the records rejected by `parse_records`, unchanged."""
    return records_df.where(~is_well_formed(col("message")))
