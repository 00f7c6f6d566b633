"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark supports."""

import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession


class Files:
    """A wrapper around the Hadoop file system for a given path."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def is_local(self) -> bool:
        return self._fs.getScheme() == "file"

    def absolute(self, path: str) -> str:
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def stamp(self, path: str) -> frozenset[tuple[str, int, int]]:
        """Return the name, size and modification time of a file or a folder's entries, for change detection."""
        entries = self._fs.listStatus(self._path(path)) if self.exists(path) else []
        return frozenset(
            (e.getPath().getName(), e.getLen(), e.getModificationTime())
            for e in entries
        )

    def names_in(self, folder: str) -> list[str]:
        """Return the entry names in a folder, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return [
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._path(folder))
        ]

    def make_folder(self, folder: str) -> None:
        self._fs.mkdirs(self._path(folder))

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, staging_path: str, target_path: str) -> None:
        """Rename a staged file or folder to `target_path`, which must not already exist."""
        if self.exists(target_path):
            raise FileExistsError(target_path)
        if not self._fs.rename(self._path(staging_path), self._path(target_path)):
            raise OSError(f"could not rename {staging_path} to {target_path}")

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically, so readers never see a partial write."""
        staging_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._path(staging_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(staging_path, path)


def get_total_bytes(spark: SparkSession, uris: Iterable[str]) -> int:
    """Return the total size of the files listed by `DataFrame.inputFiles`, which may span file systems."""
    java_uri = spark._jvm.java.net.URI
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    paths = (hadoop_path(java_uri(uri)) for uri in uris)
    return sum(
        path.getFileSystem(hadoop_conf).getFileStatus(path).getLen() for path in paths
    )
