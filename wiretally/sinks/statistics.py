"""ORC table of traffic statistics per host and time window."""

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide

from wiretally.functions.clock import utc_day
from wiretally.sinks.tables import FolderWriter
from wiretally.storage.files import Files
from wiretally.storage.versioned import VersionedTable

# Schema expected by downstream readers. `timeStamp` is the window end in epoch
# milliseconds, and `AverageSpeed` is bytes per packet.
STATISTICS_SCHEMA = (
    "timeStamp string, HostIP string, TrafficConsumed bigint, AverageSpeed double"
)

_STORAGE_COLUMN_NAMES = {
    "time_stamp": "timeStamp",
    "host_ip": "HostIP",
    "traffic_consumed": "TrafficConsumed",
    "average_speed": "AverageSpeed",
}
_PARTITION_COLUMN = "utc_day"
_CATALOG_VERSION_PROPERTY = "wiretally.version"


def to_statistics_rows(totals: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert window totals (`host_ip, end_ms, bytes, packets`) to statistics rows with snake_case columns."""
    return totals.select(
        col("end_ms").cast("string").alias("time_stamp"),
        "host_ip",
        col("bytes").alias("traffic_consumed"),
        (col("bytes") / col("packets")).alias("average_speed"),
        *extra_cols,
    )


def _to_storage_schema(totals: DataFrame) -> DataFrame:
    return to_statistics_rows(totals).withColumnsRenamed(_STORAGE_COLUMN_NAMES)


def _merge_window_rows(rows: DataFrame) -> DataFrame:
    """Merge rows per window and host. Packet counts are not stored, so a zero-byte row counts as one packet."""
    packet_count = coalesce(
        F.round(try_divide("TrafficConsumed", "AverageSpeed")), lit(1)
    )
    total_bytes = F.sum("TrafficConsumed")
    grouped = rows.groupBy("timeStamp", "HostIP")
    return grouped.agg(
        total_bytes.alias("TrafficConsumed"),
        (total_bytes / F.sum(packet_count)).alias("AverageSpeed"),
    )


def window_day(end_ms: Column) -> Column:
    """Return a window's partition date, which is the UTC day of its last millisecond."""
    return utc_day(end_ms.cast("bigint") - 1)


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class StatisticsTable:
    """An external catalog table at `location`, partitioned by UTC day.

    A table supports either appends from a single stream or partition rewrites, never both:
    readers of a streaming table see only the files in the stream's metadata log.
    """

    def __init__(self, spark: SparkSession, location: str, name: str | None = None):
        self.spark = spark
        self._files = Files(spark, location)
        self.location = self._files.absolute(location)
        self.name = (
            name
            or f"statistics_{hashlib.sha256(self.location.encode()).hexdigest()[:16]}"
        )

    def create_if_absent(self) -> None:
        """Register the table in the catalog if needed, including any existing data at `location`."""
        if self.spark.catalog.tableExists(self.name):
            details = dict(
                row[:2]
                for row in self.spark.sql(f"DESCRIBE EXTENDED {self.name}").collect()
            )
            is_external = details.get("Type") == "EXTERNAL"
            if (
                not is_external
                or self._files.absolute(details["Location"]) != self.location
            ):
                raise ValueError(
                    f"{self.name} exists, but not as an external table at {self.location}"
                )
            return
        self._files.make_folder(self.location)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({STATISTICS_SCHEMA}, {_PARTITION_COLUMN} date) USING ORC "
            f"PARTITIONED BY ({_PARTITION_COLUMN}) LOCATION {_quote_sql_string(self.location)}"
        )
        self._point_catalog_at(self._days().folders())

    def appending(self, totals: DataFrame) -> FolderWriter:
        """Return a streaming writer that appends each closed window exactly once."""
        if self._days().version:
            raise ValueError(
                f"{self.location} is rebuilt by day; stream into a table of its own"
            )
        self.create_if_absent()
        rows = _to_storage_schema(totals).withColumn(
            _PARTITION_COLUMN, window_day(col("timeStamp"))
        )
        return FolderWriter(
            rows.writeStream.format("orc").partitionBy(_PARTITION_COLUMN), self.location
        )

    def replace_days(self, totals: DataFrame, also_clear: Iterable[date] = ()) -> None:
        """Overwrite the daily partitions covered by `totals` and drop any others listed in `also_clear`.

        Each partition is written to a new directory before its catalog location is updated, so readers
        never see a partial day. If a run fails between these steps, the next run repairs the catalog.
        """
        self._replace(_to_storage_schema(totals), also_clear)

    def add(self, totals: DataFrame, metadata: dict) -> None:
        """Merge `totals` into the stored windows without losing rows, recording `metadata` in the same commit."""
        with self._changing_days() as table:
            if table.folders():
                table.upsert(
                    _to_storage_schema(totals), _merge_window_rows, notes=metadata
                )
            else:
                table.replace(_to_storage_schema(totals), notes=metadata)

    def notes(self) -> dict:
        """Return the commit metadata recorded by `add`."""
        return self._days().notes()

    def compact_into(self, archive: "StatisticsTable", days: Sequence[date]) -> None:
        """Compact the many small files that a stream wrote for `days` into a few large files in `archive`."""
        archive._replace(
            self._rows()
            .where(col(_PARTITION_COLUMN).isin(*days))
            .hint("rebalance", _PARTITION_COLUMN)
        )

    def read(self) -> DataFrame:
        """Read the table with the column names used by `to_statistics_rows`."""
        return self._rows().select(
            *(
                col(stored).alias(alias)
                for alias, stored in _STORAGE_COLUMN_NAMES.items()
            )
        )

    def _rows(self) -> DataFrame:
        self.create_if_absent()
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def _replace(self, rows: DataFrame, also_clear: Iterable[date] = ()) -> None:
        days_to_clear = {day.isoformat() for day in also_clear}
        with self._changing_days() as table:
            table.replace(rows, drop=days_to_clear)
            for day in days_to_clear - table.folders().keys():
                self._alter(f"DROP IF EXISTS PARTITION ({_PARTITION_COLUMN} = '{day}')")

    @contextmanager
    def _changing_days(self) -> Iterator[VersionedTable]:
        """Yield the versioned table, then sync changed partitions to the catalog (all of them if it is stale)."""
        if self._files.exists(f"{self.location}/_spark_metadata"):
            raise ValueError(
                f"a stream appends to {self.location}; rebuild into another table"
            )
        self.create_if_absent()
        table = self._days()
        synced_dirs = table.folders()
        if synced_dirs:
            properties = dict(
                self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()
            )
            synced_dirs = (
                synced_dirs
                if properties.get(_CATALOG_VERSION_PROPERTY) == str(table.version)
                else {}
            )
        yield table
        self._point_catalog_at(dict(table.folders().items() - synced_dirs.items()))
        self._alter(
            f"SET TBLPROPERTIES ('{_CATALOG_VERSION_PROPERTY}' = '{table.version}')"
        )

    def _days(self) -> VersionedTable:
        day = window_day(col("timeStamp"))
        return VersionedTable(self.spark, self.location, STATISTICS_SCHEMA, day, "orc")

    def _point_catalog_at(self, partition_dirs: dict[str, str]) -> None:
        for day, path in partition_dirs.items():
            self._alter(
                f"ADD IF NOT EXISTS PARTITION ({_PARTITION_COLUMN} = '{day}') LOCATION {_quote_sql_string(path)}"
            )
            self._alter(
                f"PARTITION ({_PARTITION_COLUMN} = '{day}') SET LOCATION {_quote_sql_string(path)}"
            )

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} {clause}")
