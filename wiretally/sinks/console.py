"""Console output for settings and alerts."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from wiretally.operators.rules import apply_settings_inheritance

DEFAULT_SHOW_ROWS = 20


def show_settings(settings: DataFrame, num_rows: int = DEFAULT_SHOW_ROWS) -> None:
    """Print up to `num_rows` settings with inherited values applied, defaults first."""
    apply_settings_inheritance(settings).orderBy("host_ip", "setting_id").show(
        num_rows, truncate=False
    )


def printed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Print each batch's `value` column to this process's stdout, then yield the batch unchanged."""
    for batch in batches:
        print(
            "".join(f"{message}\n" for message in batch["value"].to_pylist()),
            end="",
            flush=True,
        )
        yield batch


def create_console_writer(
    messages: DataFrame, transcript_path: str | None = None
) -> DataStreamWriter:
    """Create a writer that prints a header per micro-batch and each message to its executor's stdout.

    Spark's built-in console sink would first collect the whole batch to the driver. If `transcript_path`
    is set, printed messages are also appended there as Parquet.
    """

    def print_batch(batch_df: DataFrame, batch_id: int) -> None:
        print(f"Alerts, batch {batch_id}")
        printed_df = batch_df.mapInArrow(printed, batch_df.schema)
        printed_df.write.save(
            transcript_path, "parquet" if transcript_path else "noop", "append"
        )

    return messages.writeStream.foreachBatch(print_batch)
