"""Reload changed settings while a monitor is running."""

import logging
import time
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from wiretally.operators.validation import InvalidSettings, validate_settings
from wiretally.sources.settings_files import TABLE_PREFIX, load_settings
from wiretally.storage.files import Files
from wiretally.storage.workspace import create_workspace, materialize_to_parquet
from wiretally.streaming.runs import StreamRun

_log = logging.getLogger(__name__)


class SettingsReloader:
    """Tracks the latest valid version of a settings file or directory. Invalid changes are logged and ignored."""

    def __init__(self, spark: SparkSession, path: str, every_s: float = 10):
        if path.startswith(TABLE_PREFIX):
            raise ValueError("only settings in files can be watched")
        self._spark = spark
        self._path = path
        self._every_s = every_s
        self._files = Files(spark, path)
        self._next_look = 0.0
        self._stamp = self._files.stamp(path)
        self.current = self._load()

    def refresh(self) -> bool:
        """Check for changes at most once per polling interval. Return True if `current` was replaced."""
        if time.monotonic() < self._next_look:
            return False
        self._next_look = time.monotonic() + self._every_s
        previous_stamp, self._stamp = self._stamp, self._files.stamp(self._path)
        if self._stamp == previous_stamp:
            return False
        try:
            self.current = self._load()
        except (InvalidSettings, AnalysisException) as error:
            _log.error(
                "going on with the earlier settings, since %s is unusable: %s",
                self._path,
                error,
            )
            return False
        return True

    def follow(self, start_run: Callable[[DataFrame], StreamRun]) -> None:
        """Run `start_run(settings)` to completion, restarting from its checkpoint after each valid change."""
        while start_run(self.current).wait(until=self.refresh):
            _log.info("resuming with the edited settings in %s", self._path)

    def _load(self) -> DataFrame:
        """Snapshot the settings and validate the snapshot, since the source may change again at any time."""
        snapshot = materialize_to_parquet(
            load_settings(self._spark, self._path),
            create_workspace(self._spark, "settings"),
        )
        validate_settings(snapshot)
        return snapshot
