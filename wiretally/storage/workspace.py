"""Working folders and lineage cuts, below the shared folder named by `spark.checkpoint.dir`."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wiretally-"))
    return sc.getCheckpointDir()


def create_workspace(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path for one run's tables and checkpoints."""
    return f"{get_shared_folder(spark)}/wiretally/{prefix}_{uuid.uuid4().hex[:12]}"


def checkpoint_reliably(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to shared storage so that it survives executor loss."""
    sc = df.sparkSession.sparkContext
    folder = get_shared_folder(df.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return df.checkpoint()


def materialize_to_parquet(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write `df` to a new Parquet folder and read it back."""
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)
