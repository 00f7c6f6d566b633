"""Tests for versioned tables and the shared workspace directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error

from tests.building import collect_sorted_rows
from wiretally.storage.versioned import VersionedTable
from wiretally.storage.workspace import (
    checkpoint_reliably,
    create_workspace,
    get_shared_folder,
)

SCHEMA = "key string, amount bigint"


def make_keyed_table(spark, folder) -> VersionedTable:
    return VersionedTable(spark, str(folder), SCHEMA, col("key"))


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("amount").alias("amount"))


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    totals = make_keyed_table(spark, tmp_path)
    assert collect_sorted_rows(totals.read()) == []
    totals.upsert(spark.createDataFrame([("a/b", 1), ("c", 2)], SCHEMA), add_up)
    folders_before = totals.folders()
    snapshot_before = totals.read()

    make_keyed_table(spark, tmp_path).upsert(
        spark.createDataFrame([("a/b", 5), ("d", 1)], SCHEMA), add_up
    )
    assert collect_sorted_rows(totals.read()) == [("a/b", 6), ("c", 2), ("d", 1)]
    assert collect_sorted_rows(snapshot_before) == [("a/b", 1), ("c", 2)]
    assert totals.folders()["c"] == folders_before["c"]
    assert totals.superseded_folders() == [folders_before["a/b"]]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    totals = make_keyed_table(spark, tmp_path)
    totals.overwrite(spark.createDataFrame([("a", 1)], SCHEMA))
    with pytest.raises(Exception, match="made up for the test"):
        totals.overwrite(
            totals.read().withColumn("amount", raise_error("made up for the test"))
        )
    assert collect_sorted_rows(totals.read()) == [("a", 1)]


def test_workspaces_and_checkpoints_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert create_workspace(spark, "x").startswith(checkpoint_dir)
    checkpoints_before = set(Path(checkpoint_dir).glob("*/rdd-*"))
    assert checkpoint_reliably(spark.range(3)).count() == 3
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) > checkpoints_before


def test_cluster_never_falls_back_to_local_folder():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=fake_context, conf={}))
