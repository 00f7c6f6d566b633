"""A partitioned table with atomic commits.

Overwriting a folder in place loses rows if the job fails midway, and a job cannot
overwrite its own input. Each commit therefore writes its partitions to a new folder and
then publishes a small JSON manifest that maps every partition to its current folder.
A table supports one writer at a time and any number of readers. Files are never deleted.
"""

import json
import uuid
from collections.abc import Callable, Iterable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import StructType

from wiretally.storage.files import Files

_PARTITION_COLUMN = "part"


def hash_bucket(num_buckets: int, *columns: str) -> Column:
    """Return a hash partitioning expression for tables with no time column to partition by.

    It uses Spark's shuffle hash, so after grouping by `columns` each task writes to only a few buckets.
    """
    return pmod(F.hash(*columns), lit(num_buckets))


class VersionedTable:
    """A versioned table stored under `root`. Reads return no rows until the first write.

    `partition` is either a partitioning expression or the name of a single static partition
    to write to. Writes add no shuffle, so each partition, regardless of size, is written in
    parallel by all tasks that hold its rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str | StructType,
        partition: Column | str = "all",
        file_format: str = "parquet",
    ):
        self.spark = spark
        self._files = Files(spark, root)
        self.root = self._files.absolute(root)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._partition = partition
        self._format = file_format
        versions = [
            n for n in self._files.names_in(f"{self.root}/_versions") if n.isdigit()
        ]
        self._known_version = max(map(int, versions), default=0)

    @property
    def version(self) -> int:
        """The latest committed version, or 0 if there are no commits."""
        while self._files.exists(self._version_file(self._known_version + 1)):
            self._known_version += 1
        return self._known_version

    def folders(self) -> dict[str, str]:
        """Return the current folder for each partition."""
        return {
            name: f"{self.root}/{folder}"
            for name, folder in self._state()["folders"].items()
        }

    def notes(self) -> dict:
        """Return the commit metadata recorded by writers, such as the last applied batch."""
        return self._state()["notes"]

    def superseded_folders(self) -> list[str]:
        """List folders not referenced by the current version, for cleanup while no writer is running."""
        all_folders = (
            f"{self.root}/data/{commit_id}/{name}"
            for commit_id in self._files.names_in(f"{self.root}/data")
            for name in self._partition_folders(f"data/{commit_id}")
        )
        return sorted(set(all_folders) - set(self.folders().values()))

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally restricted to `partitions`."""
        folders = self.folders()
        names = (
            folders.keys() if partitions is None else folders.keys() & set(partitions)
        )
        paths = [folders[name] for name in sorted(names)]
        if not paths:
            null_columns = (
                lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            )
            return self.spark.range(0).select(*null_columns)
        return self.spark.read.schema(self.schema).format(self._format).load(paths)

    def create_if_absent(self) -> None:
        """Commit an empty initial version if the table has no commits."""
        if self.version == 0:
            self._files.create_text(self._version_file(1), json.dumps(self._state()))

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table with `df`."""
        self.replace(df, drop=self.folders())

    def replace(
        self, df: DataFrame, drop: Iterable[str] = (), notes: dict | None = None
    ) -> None:
        """Atomically drop the partitions in `drop` and overwrite those present in `df`."""
        next_version = self.version + 1
        manifest = self._state()
        for name in drop:
            manifest["folders"].pop(name, None)
        manifest["folders"].update(self._write(df))
        manifest["notes"].update(notes or {})
        self._files.create_text(self._version_file(next_version), json.dumps(manifest))

    def upsert(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        partitions: Iterable[str] | None = None,
        notes: dict | None = None,
    ) -> None:
        """Rewrite affected partitions by applying `merge_fn` to the union of their rows and `changes_df`.

        Pass `partitions` to avoid the extra scan of `changes_df` needed to find them.
        """
        if partitions is None:
            partitions = self.partitions_of(changes_df) if self.folders() else []
        combined_df = self.read(partitions).unionByName(
            changes_df.select(self.schema.names)
        )
        self.replace(merge_fn(combined_df), notes=notes)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the names of the partitions that `df` would be written to."""
        if isinstance(self._partition, str):
            return [self._partition]
        return [
            row[0] for row in df.select(self._partition_name()).distinct().collect()
        ]

    def _partition_name(self) -> Column:
        return lit(self._partition).cast("string").alias(_PARTITION_COLUMN)

    def _write(self, df: DataFrame) -> dict[str, str]:
        commit_dir = f"data/{uuid.uuid4().hex}"
        typed_columns = (col(field.name).cast(field.dataType) for field in self.schema)
        df = df.select(*typed_columns, self._partition_name())
        df.write.partitionBy(_PARTITION_COLUMN).format(self._format).save(
            f"{self.root}/{commit_dir}"
        )
        return {
            unquote(folder.partition("=")[2]): f"{commit_dir}/{folder}"
            for folder in self._partition_folders(commit_dir)
        }

    def _partition_folders(self, commit_dir: str) -> list[str]:
        names = self._files.names_in(f"{self.root}/{commit_dir}")
        return [name for name in names if name.startswith(f"{_PARTITION_COLUMN}=")]

    def _version_file(self, version: int) -> str:
        return f"{self.root}/_versions/{version:012d}"

    def _state(self) -> dict:
        if version := self.version:
            return json.loads(self._files.read_text(self._version_file(version)))
        return {"folders": {}, "notes": {}}


def published(df: DataFrame, root: str, **options) -> DataFrame:
    """Overwrite the `VersionedTable` at `root` with `df` and read it back."""
    table = VersionedTable(df.sparkSession, root, df.schema, **options)
    table.overwrite(df)
    return table.read()
