"""Ingestion jobs that clean and sample landed packet records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    xxhash64,
)

from wiretally.sources.packets import KEPT, clean_packets, classify_record
from wiretally.sources.tables import SCHEMAS
from wiretally.storage.versioned import VersionedTable, published

_COPIES_PER_CHUNK = 65_536


def clean_table(spark: SparkSession, folder: str, load: str = "all") -> VersionedTable:
    """Return the table of valid packets from all loads. Writes go to the `load` partition."""
    schema = "ts timestamp, host_ip string, wire_len bigint"
    return VersionedTable(spark, f"{folder}/clean", schema, load)


def quarantine_table(
    spark: SparkSession, folder: str, load: str = "all"
) -> VersionedTable:
    """Return the table of rejected records, stored unchanged with the rejection reason in `outcome`."""
    schema = f"{SCHEMAS['packets']}, outcome string"
    return VersionedTable(spark, f"{folder}/quarantine", schema, load)


def ingest_records(records: DataFrame, folder: str, load: str = "all") -> DataFrame:
    """Route every record to either the clean table or the quarantine table.

    Re-ingesting a `load` overwrites its previous output without affecting other loads.
    Returns `records` and `bytes` totals per device and outcome.
    """
    spark = records.sparkSession
    classified = records.withColumn("outcome", classify_record())
    rejected = classified.where(col("outcome") != KEPT)
    clean_table(spark, folder, load).replace(clean_packets(records), drop=[load])
    quarantine_table(spark, folder, load).replace(rejected, drop=[load])
    return classified.groupBy("device", "outcome").agg(
        count("*").alias("records"), F.sum(greatest("wire_len", lit(0))).alias("bytes")
    )


def save_sample(
    packets: DataFrame, location: str, one_in_n: int = 20, seed: int = 0
) -> DataFrame:
    """Write a random 1-in-N sample of packets and use it to estimate traffic per device.

    Sampling hashes the seed, the packet's contents and its index among identical packets. Duplicates
    are therefore sampled independently, and the result does not depend on the file layout.
    """
    copy_count = col("count")
    chunk_start = col("first_copy")
    numbered = (
        packets.groupBy(*packets.columns)
        .count()
        .withColumn(
            "first_copy", explode(sequence(lit(1), copy_count, lit(_COPIES_PER_CHUNK)))
        )
        .withColumn(
            "copy",
            explode(
                sequence(
                    chunk_start,
                    least(chunk_start + (_COPIES_PER_CHUNK - 1), copy_count),
                )
            ),
        )
    )
    sample_hash = xxhash64(lit(seed), *packets.columns, "copy")
    hash_threshold = -(2**63) + 2**64 // one_in_n - 1
    sample = published(
        numbered.where(sample_hash <= hash_threshold).select(packets.columns), location
    )
    return (
        sample.select("device", "wire_len")
        .unionByName(packets.select("device"), allowMissingColumns=True)
        .groupBy("device")
        .agg(
            count("wire_len").alias("kept_packets"),
            coalesce(F.sum("wire_len") * one_in_n, lit(0)).alias("est_bytes"),
        )
    )
