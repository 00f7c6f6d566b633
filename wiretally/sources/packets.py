"""Validate raw packet records for metering and classify rejected records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from wiretally.sources.tables import read_table

KEPT = "kept"


def clean_packets(records_df: DataFrame, clock: str = "ts") -> DataFrame:
    """Keep IPv4 records with a timestamp, destination and valid length. Addresses are left as is.

    `clock` names the column to use as `ts`: the capture time or `arrived_at`.
    """
    valid_df = records_df.where(
        (col("ip_version") == 4)
        & col(clock).isNotNull()
        & col("host_ip").isNotNull()
        & (col("wire_len") >= 0)
    )
    return valid_df.withColumn("ts", col(clock))


def classify_record() -> Column:
    """Return a record's first rejection reason, or `kept` if it is valid."""
    return (
        when(~col("ip_version").eqNullSafe(4), "not_ipv4")
        .when(col("ts").isNull(), "no_time")
        .when(col("host_ip").isNull(), "no_host")
        .when(col("wire_len").isNull() | (col("wire_len") < 0), "bad_length")
        .otherwise(KEPT)
    )


def read_clean_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `packets` from `data_dir` and apply `clean_packets`."""
    return clean_packets(read_table(spark, data_dir, "packets"))
