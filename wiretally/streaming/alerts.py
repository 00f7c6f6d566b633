"""Alerting jobs that evaluate rules against a packet stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by

from wiretally.functions.messages import alert_message
from wiretally.operators.rules import RULE_KEY
from wiretally.operators.splits import split_at
from wiretally.sinks.tables import FolderTable, create_changelog_writer
from wiretally.sinks.topics import Topic
from wiretally.storage.change_log import ChangeLog
from wiretally.streaming.handover import BootstrapState
from wiretally.streaming.reporters import (
    CooldownReporter,
    LatestStateReporter,
    TransitionReporter,
)
from wiretally.streaming.rules import (
    RETENTION_S,
    RuleProcessor,
    evaluate_streaming_rules,
)
from wiretally.streaming.runs import LIVE, Pace, StreamRun, run_with_retries


def start_alerts(
    run: StreamRun,
    packets_df: DataFrame,
    settings_df: DataFrame,
    topic: Topic,
    include_recoveries: bool = False,
    handover: BootstrapState | None = None,
    retention_s: int = RETENTION_S,
) -> None:
    """Publish a message to `topic` whenever a rule becomes breached.

    If `handover` is given, packets before its cutoff are skipped because its state already includes them.
    """
    initial_state = None
    if handover is not None:
        initial_state = handover.state
        _, packets_df = split_at(packets_df, handover.cut_ms)
    reporter = TransitionReporter(include_recoveries)
    alerts_df = evaluate_streaming_rules(
        run, packets_df, settings_df, reporter, initial_state, retention_s=retention_s
    )
    run.start("alerts", topic.publishing(alerts_df, alert_message()))


def start_throttled_alerts(
    run: StreamRun,
    packets_df: DataFrame,
    settings_df: DataFrame,
    topic: Topic,
    log_folder: str,
    cooldown_s: int = 900,
) -> FolderTable:
    """Publish at most one alert per rule every `cooldown_s` seconds.

    The message format has no field for the suppressed alert count (`held_back`), so alerts are
    logged with that count in `log_folder` and published from there.
    """
    log = FolderTable(
        evaluate_streaming_rules(
            run, packets_df, settings_df, CooldownReporter(cooldown_s)
        ),
        log_folder,
    )
    run.start("sent_alerts", log.appending())
    run.start_downstream(
        "notifications", topic.publishing(log.follow(), alert_message())
    )
    return log


def breach_board(spark: SparkSession, location: str) -> ChangeLog:
    """Return the table that stores the latest state of each rule."""

    def get_latest_states(states_df: DataFrame) -> DataFrame:
        agg_exprs = (
            max_by(name, "tick_ms").alias(name) for name in LatestStateReporter.columns
        )
        return states_df.groupBy(*RULE_KEY).agg(*agg_exprs)

    return ChangeLog(
        spark,
        location,
        RuleProcessor(LatestStateReporter()).output_schema,
        get_latest_states,
    )


def start_breach_board(
    run: StreamRun,
    packets_df: DataFrame,
    settings_df: DataFrame,
    state_table: ChangeLog,
) -> None:
    """Upsert the latest state of the rules evaluated in each batch into a `breach_board` table."""
    run.start(
        "board",
        create_changelog_writer(
            evaluate_streaming_rules(
                run, packets_df, settings_df, LatestStateReporter()
            ),
            state_table,
        ),
    )


def relay(
    spark: SparkSession,
    outbox: Topic,
    topic: Topic,
    checkpoint_dir: str,
    trigger_policy: Pace = LIVE,
    **retry_options,
) -> None:
    """Deliver each `outbox` record to `topic` at least once, passing `retry_options` to `run_with_retries`.

    Publishing to an outbox folder lets a monitor keep evaluating rules during a broker outage.
    Alerts are buffered in the folder and retain their IDs, so subscribers can deduplicate them.
    """

    def run_relay() -> None:
        with StreamRun(spark, checkpoint_dir, trigger_policy) as run:
            run.start("relay", topic.publishing(outbox.subscribe(spark), col("value")))

    run_with_retries(run_relay, **retry_options)
