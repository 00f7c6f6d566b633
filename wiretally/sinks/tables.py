"""Streaming table writers that apply each micro-batch exactly once."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from wiretally.storage.change_log import ChangeLog
from wiretally.storage.versioned import VersionedTable

_QUERY_ID_PROPERTY = "sql.streaming.queryId"


class FolderWriter(NamedTuple):
    """A streaming file writer and its output folder."""

    writer: DataStreamWriter
    folder: str


class FolderTable:
    """An append-only Parquet table populated from the streaming DataFrame `df`."""

    def __init__(self, df: DataFrame, folder: str):
        self._rows = df
        self._folder = folder

    def appending(self) -> FolderWriter:
        """Return a writer that appends each row exactly once."""
        return FolderWriter(self._rows.writeStream.format("parquet"), self._folder)

    def read(self) -> DataFrame:
        """Read the rows appended so far as a batch DataFrame."""
        return self._rows.sparkSession.read.schema(self._rows.schema).parquet(
            self._folder
        )

    def follow(self) -> DataFrame:
        """Read the appended rows as a new stream."""
        return self._rows.sparkSession.readStream.schema(self._rows.schema).parquet(
            self._folder
        )


def _create_idempotent_writer(
    df: DataFrame, table: VersionedTable, write_batch: Callable[[DataFrame, dict], None]
) -> DataStreamWriter:
    """Create a writer that updates `table` by calling `write_batch(batch_df, commit_metadata)`.

    The batch ID is committed atomically with the data to detect batches that Spark replays
    after a failure. As a result, a table is permanently tied to a single checkpoint.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = table.spark.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY)
        current_commit = {"query": query_id, "batch": batch_id}
        last_commit = table.notes()
        if last_commit and last_commit["query"] != query_id:
            raise RuntimeError(f"{table.root} was filled from another checkpoint")
        if current_commit == last_commit:
            # Upstream stateful operators only commit their state if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_df, current_commit)

    table.create_if_absent()
    return df.writeStream.foreachBatch(process_batch)


def create_upsert_writer(
    df: DataFrame,
    table: VersionedTable,
    merge_fn: Callable[[DataFrame], DataFrame],
    reduce_batch: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> DataStreamWriter:
    """Create a writer that applies `reduce_batch` to each batch and upserts it into `table` using `merge_fn`."""

    def upsert_batch(batch_df: DataFrame, commit_metadata: dict) -> None:
        changes_df = reduce_batch(batch_df).persist()
        try:
            if partitions := table.partitions_of(changes_df):
                table.upsert(changes_df, merge_fn, partitions, commit_metadata)
        finally:
            changes_df.unpersist()

    return _create_idempotent_writer(df, table, upsert_batch)


def create_changelog_writer(df: DataFrame, changelog: ChangeLog) -> DataStreamWriter:
    """Create a writer that upserts each batch into a `ChangeLog`."""
    return _create_idempotent_writer(df, changelog.parts, changelog.upsert)
