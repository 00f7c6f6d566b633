"""Meter network traffic per host and raise alerts when limits are breached."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wiretally import plans
from wiretally.functions.clock import SECOND_MS
from wiretally.jobs.backfill import backfill_statistics, meter_captures
from wiretally.operators.validation import InvalidSettings
from wiretally.session import build_session
from wiretally.sinks.statistics import StatisticsTable
from wiretally.sinks.topics import (
    DEFAULT_BROKERS,
    DEFAULT_TOPIC,
    FolderTopic,
    KafkaTopic,
)
from wiretally.sources.captures import read_capture_folder
from wiretally.sources.packets import clean_packets
from wiretally.sources.settings_files import load_settings
from wiretally.sources.tables import SCHEMAS
from wiretally.streaming.alerts import relay
from wiretally.streaming.feeds import FEEDS
from wiretally.streaming.handover import load_bootstrap_state, save_bootstrap_state
from wiretally.streaming.monitor import get_default_trigger_policy, start_monitor
from wiretally.streaming.reloading import SettingsReloader
from wiretally.streaming.rules import RETENTION_S
from wiretally.streaming.runs import LIVE, REPLAY, Pace, StreamRun, run_with_retries

_SETTINGS_HELP = "JSON lines, a .parquet path, or table:NAME"


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in `wiretally.plans` that take `(spark, data_dir)`, keyed by name."""
    modules = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    return {
        name: function
        for module in (
            importlib.import_module(module_info.name) for module_info in modules
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def _build_pace(options: argparse.Namespace) -> Pace:
    overrides = {"files_per_batch": options.files_per_batch}
    if options.replay:
        policy = REPLAY
    else:
        policy = replace(
            get_default_trigger_policy(FEEDS[options.feed]),
            every_s=None if options.once else options.every,
        )
        overrides |= {
            "wait_s": options.wait,
            "heartbeat_s": 0 if options.once else options.heartbeat,
        }
    return replace(
        policy,
        **{name: value for name, value in overrides.items() if value is not None},
    )


def _build_kafka_topic(options: argparse.Namespace) -> KafkaTopic:
    client_config = dict(pair.partition("=")[::2] for pair in options.kafka)
    return KafkaTopic(options.brokers, options.topic, client_config)


def _monitor(options: argparse.Namespace) -> None:
    spark = build_session(options.master)
    folder = options.topic_folder
    topic = (
        FolderTopic(folder, options.topic) if folder else _build_kafka_topic(options)
    )

    def start(settings: str | DataFrame) -> StreamRun:
        return start_monitor(
            spark,
            options.source,
            settings,
            StatisticsTable(spark, options.table, options.table_name),
            topic,
            options.checkpoint,
            feed=FEEDS[options.feed],
            pace=_build_pace(options),
            width_s=options.width,
            include_recoveries=options.recoveries,
            handover=(
                load_bootstrap_state(spark, options.handover)
                if options.handover
                else None
            ),
            retention_s=options.retention,
            side_folder=options.set_aside,
            console=not options.quiet,
        )

    if options.reload:
        reloader = SettingsReloader(spark, options.settings)
        run_with_retries(lambda: reloader.follow(start), options.attempts)
    else:
        run_with_retries(lambda: start(options.settings).wait(), options.attempts)


def _relay(options: argparse.Namespace) -> None:
    outbox = FolderTopic(options.topic_folder, options.topic)
    topic = _build_kafka_topic(options)
    relay(build_session(options.master), outbox, topic, options.checkpoint)


def _read_stored_packets(spark: SparkSession, path: str) -> DataFrame:
    return clean_packets(spark.read.schema(SCHEMAS["packets"]).parquet(path))


def _handover(options: argparse.Namespace) -> None:
    spark = build_session(options.master)
    packets = _read_stored_packets(spark, options.source)
    settings = load_settings(spark, options.settings)
    save_bootstrap_state(packets, settings, options.cut * SECOND_MS, options.output)


def _backfill(options: argparse.Namespace) -> None:
    spark = build_session(options.master)
    table = StatisticsTable(spark, options.table, options.table_name)
    backfill_statistics(
        _read_stored_packets(spark, options.source), table, options.width, options.days
    )


def _captures(options: argparse.Namespace) -> None:
    spark = build_session(options.master)
    files = read_capture_folder(spark, options.source)
    table = StatisticsTable(spark, options.table, options.table_name)
    meter_captures(files, table, options.report, options.width).show(truncate=False)


def _query(options: argparse.Namespace) -> None:
    result = discover_queries()[options.name](
        build_session(options.master), options.data_dir
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _list(_: argparse.Namespace) -> None:
    for name, query in sorted(discover_queries().items()):
        print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")


def _add_metering_options(parser: argparse.ArgumentParser, source_help: str) -> None:
    parser.add_argument("--source", required=True, help=source_help)
    parser.add_argument(
        "--table", required=True, help="location of the ORC statistics table"
    )
    parser.add_argument("--table-name", help="its name in the catalog")
    parser.add_argument("--width", type=int, default=10, help="window width in seconds")


def _add_topic_options(parser: argparse.ArgumentParser, needs_folder: bool) -> None:
    parser.add_argument("--checkpoint", required=True, help="folder to resume from")
    parser.add_argument("--topic", default=DEFAULT_TOPIC)
    parser.add_argument(
        "--brokers", default=DEFAULT_BROKERS, help="Kafka bootstrap servers"
    )
    parser.add_argument(
        "--kafka", nargs="+", default=[], metavar="KEY=VALUE", help="client properties"
    )
    parser.add_argument(
        "--topic-folder", required=needs_folder, help="folder in place of a broker"
    )


def _add_monitor_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add("--settings", required=True, help=_SETTINGS_HELP)
    add(
        "--reload",
        action="store_true",
        help="take on edits to the settings file while running",
    )
    add("--feed", choices=FEEDS, default="packets", help="what the source's files hold")
    add("--every", type=float, default=LIVE.every_s, help="seconds between batches")
    add(
        "--wait",
        type=int,
        help="seconds to wait for packets out of order; default: 60, or 1 for arrivals",
    )
    add(
        "--heartbeat",
        type=float,
        help="on a quiet feed, close windows every so many seconds; 1 for arrivals",
    )
    add(
        "--retention",
        type=int,
        default=RETENTION_S,
        help="seconds of traffic to keep in case a period is raised",
    )
    add(
        "--set-aside",
        help="folder for late packets and bad lines; default: set_aside in the checkpoint",
    )
    add("--files-per-batch", type=int, help="spread a backlog over several batches")
    add("--recoveries", action="store_true", help="also publish the end of each breach")
    add(
        "--handover",
        help="start the rules from the state that the handover command stored here",
    )
    add("--quiet", action="store_true", help="keep settings and alerts off the console")
    add("--attempts", type=int, default=10, help="give up after this many failed runs")
    run_mode_group = parser.add_mutually_exclusive_group()
    run_mode_group.add_argument(
        "--once", action="store_true", help="stop when the landed files are read"
    )
    run_mode_group.add_argument(
        "--replay",
        action="store_true",
        help="as --once, then close all windows for good",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wiretally", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable, description: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(action=action)
        return subparser

    monitor = add_command(
        "monitor", _monitor, "turn a live feed into statistics and alerts"
    )
    _add_metering_options(monitor, "folder in which the feed's files land")
    _add_topic_options(monitor, needs_folder=False)
    _add_monitor_options(monitor)

    _add_topic_options(
        add_command("relay", _relay, "deliver a topic folder to Kafka"),
        needs_folder=True,
    )

    handover = add_command(
        "handover", _handover, "store the rules' state for a monitor to start from"
    )
    handover.add_argument("--source", required=True, help="Parquet packet records")
    handover.add_argument("--settings", required=True, help=_SETTINGS_HELP)
    handover.add_argument(
        "--cut",
        required=True,
        type=int,
        help="epoch second at which the monitor starts",
    )
    handover.add_argument("--output", required=True, help="location of the state")

    backfill = add_command(
        "backfill", _backfill, "rebuild days of statistics from stored packets"
    )
    _add_metering_options(backfill, "Parquet packet records")
    backfill.add_argument(
        "--days", nargs="+", type=date.fromisoformat, help="default: all"
    )

    captures = add_command(
        "captures",
        _captures,
        "add the pcap files that are not metered yet to the statistics",
    )
    _add_metering_options(captures, "folder of capture files")
    captures.add_argument(
        "--report", required=True, help="location of the list of damaged files"
    )

    query = add_command("query", _query, "run a ready-made query on a folder of tables")
    query.add_argument("name", choices=discover_queries(), metavar="name")
    query.add_argument("data_dir")
    query.add_argument(
        "--output", help="new Parquet folder for the result; default: show it"
    )

    add_command("list", _list, "list the ready-made queries")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wiretally").setLevel(logging.INFO)
    try:
        options.action(options)
    except InvalidSettings as error:
        print(f"refusing to start: {error}", file=sys.stderr)
        return 2
    return 0
