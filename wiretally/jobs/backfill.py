"""Backfill statistics and alerts from stored traffic."""

import operator
import uuid
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, timestamp_millis, when

from wiretally.functions.clock import DAY_MS, SECOND_MS, window_end_ms
from wiretally.functions.messages import alert_id, alert_label, alert_message
from wiretally.operators.states import alerts, evaluate_rules
from wiretally.operators.traffic import packet_aggregates, ticks, aggregate_by_window
from wiretally.sinks.statistics import StatisticsTable, window_day
from wiretally.sources.captures import get_corrupt_captures, parse_records_with_errors
from wiretally.sources.frames import with_addresses
from wiretally.storage.versioned import published
from wiretally.storage.workspace import checkpoint_reliably, materialize_to_parquet

_EPOCH = date(1970, 1, 1)
_METERED_FILES = "metered_files"


def _day_pushdown_filter(day: date, width_s: int) -> Column:
    """Build a `ts` range filter for predicate pushdown that covers all windows assigned to `day`."""
    start_ms = (day - _EPOCH).days * DAY_MS
    min_ms = start_ms - width_s * SECOND_MS
    max_ms = start_ms + DAY_MS
    return col("ts").between(*(timestamp_millis(lit(ms)) for ms in (min_ms, max_ms)))


def backfill_statistics(
    packets: DataFrame,
    table: StatisticsTable,
    width_s: int = 10,
    days: Sequence[date] | None = None,
) -> None:
    """Rebuild the given UTC `days` of `table` (default: every day with packets), leaving others unchanged."""
    if days is None:
        table.replace_days(aggregate_by_window(packets, width_s))
        return
    pushdown_filter = reduce(
        operator.or_, (_day_pushdown_filter(day, width_s) for day in days), lit(False)
    )
    totals = aggregate_by_window(packets.where(pushdown_filter), width_s)
    table.replace_days(
        totals.where(window_day(col("end_ms")).isin(*days)), also_clear=days
    )


def meter_captures(
    files: DataFrame, table: StatisticsTable, report_location: str, width_s: int = 10
) -> DataFrame:
    """Add traffic from unprocessed capture files to `table`, identifying files by `file_id`.

    Writes and returns `file_id, damage` for all unreadable or truncated files seen so far. Error rows are
    aggregated along with the traffic, so the archive is read only once. The ledger of processed files is
    committed atomically with their rows, so an interrupted run is safe to retry.
    """
    ledger_path = table.notes().get(_METERED_FILES)
    processed = (
        files.sparkSession.read.parquet(f"{table.location}/{ledger_path}")
        if ledger_path
        else None
    )
    if processed is not None:
        files = files.join(processed, "file_id", "anti")
    corrupt_file_id = when(col("damage").isNotNull(), col("file_id")).alias("file_id")
    totals = checkpoint_reliably(
        with_addresses(parse_records_with_errors(files))
        .groupBy(
            "host_ip",
            window_end_ms("ts", width_s).alias("end_ms"),
            corrupt_file_id,
            "damage",
        )
        .agg(*packet_aggregates())
    )
    entries = get_corrupt_captures(totals).unionByName(
        files.select("file_id"), allowMissingColumns=True
    )
    ledger_path = f"_{_METERED_FILES}/{uuid.uuid4().hex}"
    entries = materialize_to_parquet(
        entries if processed is None else entries.union(processed),
        f"{table.location}/{ledger_path}",
    )
    table.add(totals.where(col("host_ip").isNotNull()), {_METERED_FILES: ledger_path})
    return published(entries.dropna(), report_location)


def backfill_alerts(
    packets: DataFrame, settings: DataFrame, location: str
) -> DataFrame:
    """Write and return every alert and recovery triggered by `packets`, with its ID and message.

    IDs are derived from the rule and tick, so they are stable across runs and match the live monitor's.
    """
    history = alerts(
        evaluate_rules(ticks(packets), settings), include_recoveries=True
    ).withColumns(
        {"label": alert_label(), "alert_id": alert_id(), "message": alert_message()}
    )
    return published(history, location)
