"""Tests for loading, validating and resolving settings, and merging changes into them."""

import json
import random

import pytest

from tests import odd_tables as odd
from tests.building import with_setting_ids, collect_sorted_rows, table
from tests.comparing import assert_matches_sql
from wiretally.jobs.settings import SettingsStore, export_suggestions, start_up
from wiretally.operators.rules import with_rules
from wiretally.operators.validation import (
    INVALID_DEFAULTS,
    WRONG_DEFAULT_COUNT,
    InvalidSettings,
    validate_settings,
)
from wiretally.plans.settings_sql import MERGED_RULES
from wiretally.sources.settings_files import load_settings, parse_settings_lines
from wiretally.sources.tables import read_table

HOST = "255.255.255.255"
HOST_RULES = [(HOST, 1, 10.0, 500), (HOST, 2, 20.0, 500)]
DEFAULT_RULES = [(None, 2, 30.0, 500), (None, 1, 40.0, 400)]


def get_effective_rules(spark, settings, host: str) -> list[tuple]:
    hosts = spark.createDataFrame([(host,)], "host_ip string")
    return collect_sorted_rows(
        with_rules(hosts, settings), "limit_type", "limit_value", "period_s"
    )


@pytest.mark.parametrize(
    "defaults, error",
    [
        ([], WRONG_DEFAULT_COUNT),
        (DEFAULT_RULES[:1], WRONG_DEFAULT_COUNT),
        ([(None, 1, 30.0, 500), DEFAULT_RULES[1]], WRONG_DEFAULT_COUNT),
        ([*DEFAULT_RULES, (None, 3, 1.0, 1)], WRONG_DEFAULT_COUNT),
        ([(None, 3, 30.0, 500), DEFAULT_RULES[1]], INVALID_DEFAULTS),
        ([(None, None, 30.0, 500), DEFAULT_RULES[1]], INVALID_DEFAULTS),
        ([(None, 2, None, 500), DEFAULT_RULES[1]], INVALID_DEFAULTS),
        ([(None, 2, 30.0, None), DEFAULT_RULES[1]], INVALID_DEFAULTS),
    ],
)
def test_invalid_defaults_are_rejected(spark, defaults, error):
    with pytest.raises(InvalidSettings, match=error):
        validate_settings(
            table(spark, "host_settings", with_setting_ids(*HOST_RULES, *defaults))
        )


@pytest.mark.parametrize(
    "own, expected",
    [
        (HOST_RULES, [(1, 10.0, 500), (2, 20.0, 500)]),
        ([(f"{HOST} ", 1, 10.0, 500)], [(1, 40.0, 400), (2, 30.0, 500)]),
        ([(HOST, 1, None, 500)], [(1, 40.0, 500), (2, 30.0, 500)]),
        ([(HOST, 1, 10.0, None)], [(1, 10.0, 400), (2, 30.0, 500)]),
        ([*HOST_RULES, (HOST, 1, 11.0, None)], [(1, 11.0, 400), (2, 20.0, 500)]),
        ([(HOST, 3, 1.0, 1)], [(1, 40.0, 400), (2, 30.0, 500)]),
    ],
)
def test_each_field_falls_back_to_its_default(spark, own, expected):
    assert (
        get_effective_rules(
            spark,
            table(spark, "host_settings", with_setting_ids(*own, *DEFAULT_RULES)),
            HOST,
        )
        == expected
    )


def test_settings_load_identically_from_json_parquet_and_catalog(spark, tmp_path):
    rows = [(HOST, 1, 9, 9), (HOST, 1, 10, 500), (None, 2, 30, 500), (None, 1, 40, 400)]
    lines = (
        json.dumps(dict(zip(("hostIp", "limitType", "value", "period"), row)))
        for row in rows
    )
    (tmp_path / "limits.json").write_text("\r\n\n".join(lines))
    json_settings = load_settings(spark, str(tmp_path / "limits.json"))
    json_settings.write.parquet(str(tmp_path / "limits.parquet"))
    json_settings.createOrReplaceTempView("limits")
    for location in (
        tmp_path / "limits.json",
        tmp_path / "limits.parquet",
        "table:limits",
    ):
        settings = load_settings(spark, str(location))
        validate_settings(settings)
        assert get_effective_rules(spark, settings, HOST) == [
            (1, 10.0, 500),
            (2, 30.0, 500),
        ]


def test_only_well_typed_json_objects_are_valid_lines(spark):
    lines = odd.DEFAULT_LINES + odd.VALID_LINES + odd.INVALID_LINES
    parsed = parse_settings_lines(
        table(spark, "settings_files", [(1, 0, "\n".join(lines))])
    )
    assert [
        lines[line_no - 1]
        for (line_no,) in collect_sorted_rows(parsed.where("not good"), "line_no")
    ] == odd.INVALID_LINES


def test_rejected_files_are_reported_with_their_error(spark, tmp_path):
    file_lines = [odd.DEFAULT_LINES, [], [odd.DEFAULT_LINES[0], "", "oops"]]
    files = table(
        spark,
        "settings_files",
        [(n, 0, "\n".join(lines)) for n, lines in enumerate(file_lines)],
    )
    rules = start_up(files, str(tmp_path / "rules"), str(tmp_path / "refused"))
    assert collect_sorted_rows(rules) == [(0, True, "", 600.0, 5, 600.0, -5)]
    rejected = spark.read.option("recursiveFileLookup", True).parquet(
        str(tmp_path / "refused")
    )
    assert collect_sorted_rows(rejected) == [
        (1, WRONG_DEFAULT_COUNT, None),
        (2, INVALID_DEFAULTS, 3),
    ]


def test_exported_suggestions_load_as_settings(spark, tmp_path):
    schema = "host_ip string, limit_type int, period_s long, suggested_limit long"
    suggestions = spark.createDataFrame([('a"\n', 2, -5, 30_000_000)], schema)
    current_settings = table(
        spark, "host_settings", with_setting_ids(*HOST_RULES, *DEFAULT_RULES)
    )
    export_suggestions(suggestions, current_settings, f"{tmp_path}/new")
    settings = load_settings(spark, f"{tmp_path}/new")
    validate_settings(settings)
    assert get_effective_rules(spark, settings, 'a"\n') == [
        (1, 40.0, 400),
        (2, 3e7, -5),
    ]


def test_merge_is_idempotent_and_order_independent(spark, odd_tables, tmp_path):
    settings, changes = (
        read_table(spark, odd_tables, name)
        for name in ("host_settings", "settings_changes")
    )
    batches = changes.randomSplit([1.0, 1.0, 1.0], seed=1)
    for batch in random.Random(1).sample([*batches, batches[0]], 4):
        store = SettingsStore(spark, str(tmp_path), buckets=3)
        store.create_if_absent(settings)
        store.merge(batch)

    assert_matches_sql(store.host_rules(), MERGED_RULES, odd_tables)
    assert collect_sorted_rows(
        store.settings().where("host_ip is null")
    ) == collect_sorted_rows(settings.where("host_ip is null"))
    ignored = changes.where(
        "host_ip is null or coalesce(limit_type, 0) not in (1, 2)"
    ).distinct()
    assert collect_sorted_rows(store.ignored_changes()) == collect_sorted_rows(ignored)
    with pytest.raises(ValueError, match="was created with"):
        SettingsStore(spark, str(tmp_path), buckets=4)
