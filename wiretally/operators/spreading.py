"""Repartitioning with a partition count that scales with input size.

Adaptive query execution (AQE) coalesces partitions by compressed size. A tick or arrival record
compresses to about ten bytes but takes hundreds once replicated and sorted for a window, so a
seemingly small partition can expand to gigabytes. AQE never coalesces a shuffle with an explicit
partition count.

Input file sizes can be just as misleading: steady traffic compresses to less than one byte per
packet. The estimate therefore also uses row counts.
"""

import re
from math import ceil
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wiretally.storage.files import get_total_bytes

INPUT_BYTES_PER_TASK_CONF = "spark.wiretally.inputBytesPerTask"

_DEFAULT_BYTES_PER_TASK = 4 * 2**20
_STORED_ROW_BYTES = 16
_MIN_ROW_BYTES = 8


def _count_parquet_rows(spark: SparkSession, uris: list[str]) -> int:
    """Count rows in the Parquet files among `uris` from their footers, without reading any columns."""
    escaped_paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))
        for uri in uris
        if uri.endswith(".parquet")
    ]
    # Recursive lookup disables partition discovery, as directory layouts may differ between tables.
    reader = spark.read.schema(StructType()).option("recursiveFileLookup", True)
    return reader.parquet(*escaped_paths).count() if escaped_paths else 0


def _estimate_input_bytes(df: DataFrame) -> int:
    """Estimate input size from the source files of `df`, with a minimum size per stored row.

    If there are no input files, such as after a checkpoint, estimate it from the row count.
    """
    spark, files = df.sparkSession, df.inputFiles()
    if not files:
        return df.count() * _STORED_ROW_BYTES
    return max(
        get_total_bytes(spark, files),
        _count_parquet_rows(spark, files) * _MIN_ROW_BYTES,
    )


def estimate_num_partitions(df: DataFrame) -> int:
    """Estimate the partition count from the input size of `df` and the configured bytes per task."""
    bytes_per_task = int(
        df.sparkSession.conf.get(
            INPUT_BYTES_PER_TASK_CONF, str(_DEFAULT_BYTES_PER_TASK)
        )
    )
    return ceil(_estimate_input_bytes(df) / bytes_per_task)


def spread(df: DataFrame, *partition_cols: str, tasks: int | None = None) -> DataFrame:
    """Repartition by `partition_cols` into `tasks` partitions, by default `estimate_num_partitions(df)`.

    If the input is too small to give every core a task, AQE chooses the partition count.
    A summary joined on the same keys must use the same partition count, or Spark reduces
    this shuffle to the summary's partition count.
    """
    spark = df.sparkSession
    tasks = estimate_num_partitions(df) if tasks is None else tasks
    base_parallelism = min(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return (
        df.repartition(tasks, *partition_cols)
        if tasks > base_parallelism
        else df.repartition(*partition_cols)
    )
