"""A keyed table for frequent small upserts, whose cost scales with change size rather than table size."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wiretally.storage.versioned import VersionedTable


class ChangeLog:
    """A merge-on-read log of `VersionedTable` partitions, which `merge_fn` reduces to one row per key.

    Each append compacts the latest partitions into the new one until it reaches a much larger one. This
    keeps both the partition count and the number of rewrites per row logarithmic.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        merge_fn: Callable[[DataFrame], DataFrame],
    ):
        self.parts = VersionedTable(spark, root, schema)
        self._combine = merge_fn

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._combine(self.parts.read())

    def upsert(self, changes_df: DataFrame, notes: dict | None = None) -> None:
        """Commit `changes_df` with the metadata in `notes`. Nothing is written if there are no changes."""
        changes_df = changes_df.select(self.parts.schema.names).persist()
        try:
            if change_count := changes_df.count():
                self._append(changes_df, change_count, notes)
        finally:
            changes_df.unpersist()

    def _append(
        self, changes_df: DataFrame, change_count: int, notes: dict | None
    ) -> None:
        """Write a partition named by version and total change count, compacting recent partitions into it."""
        table, to_compact = self.parts, []
        for name in sorted(table.folders(), reverse=True):
            if (partition_size := int(name.partition("-")[2])) > 2 * change_count:
                break
            to_compact.append(name)
            change_count += partition_size
        merged_df = (
            self._combine(table.read(to_compact).union(changes_df))
            if to_compact
            else changes_df
        )
        writer = VersionedTable(
            table.spark,
            table.root,
            table.schema,
            f"{table.version + 1:012d}-{change_count}",
        )
        writer.replace(merged_df, drop=to_compact, notes=notes)
