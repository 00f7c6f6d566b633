"""SparkSession setup for the CLI and tests."""

from pyspark.sql import SparkSession

_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each streaming query gets its own session; disabling isolation lets them share generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Ticks compress to a few bytes each, so even a small partition has many rows to process.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}


def build_session(
    master: str | None = None, extra_conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, use the one set by `spark-submit`.

    The library works with any session and does not require this configuration.
    """
    builder = SparkSession.builder.appName("wiretally").config(
        map=_SPARK_CONF | (extra_conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
