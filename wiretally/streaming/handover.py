"""Bootstrap streaming state from a backfill, so the stream starts with full rule periods and open breaches."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lead

from wiretally.functions.clock import SECOND_MS
from wiretally.functions.limits import LIMIT_TYPES, reach_ms
from wiretally.operators.splits import split_at
from wiretally.operators.states import rule_window, evaluate_rules
from wiretally.operators.traffic import ticks
from wiretally.storage.versioned import VersionedTable

_STATE_SCHEMA = (
    "host_ip string, tick_ms bigint, bytes bigint, packets bigint, reach_ms bigint, "
    "open_1 boolean, open_2 boolean"
)
_CUTOFF_KEY = "cut_ms"


class BootstrapState(NamedTuple):
    """Initial state for a stream starting at `cut_ms`, derived from earlier packets.

    `state` holds the ticks still within a rule's lookback window. A host's last tick records which of its
    rules are breached and, if any are, is retained regardless of age.
    """

    state: DataFrame
    cut_ms: int


def save_bootstrap_state(
    packets: DataFrame, settings: DataFrame, cutoff_ms: int, location: str
) -> BootstrapState:
    """Evaluate rules on packets before `cutoff_ms` (a whole second) and save the state without publishing alerts."""
    if cutoff_ms % SECOND_MS:
        raise ValueError("the cut must not split a second")
    history, _ = split_at(packets, cutoff_ms)
    is_last_tick = lead("tick_ms").over(rule_window()).isNull()
    is_open = col("is_open")
    state = (
        evaluate_rules(ticks(history), settings)
        .withColumn("is_open", col("breached") & is_last_tick)
        .where(is_open | (col("tick_ms") > cutoff_ms - reach_ms()))
        .groupBy("host_ip", "tick_ms", "bytes", "packets")
        .agg(
            F.max(reach_ms()).alias("reach_ms"),
            *(
                bool_or(is_open & (col("limit_type") == t)).alias(f"open_{t}")
                for t in LIMIT_TYPES
            ),
        )
    )
    table = VersionedTable(packets.sparkSession, location, _STATE_SCHEMA)
    table.replace(state, drop=table.folders(), notes={_CUTOFF_KEY: cutoff_ms})
    return BootstrapState(table.read(), cutoff_ms)


def load_bootstrap_state(spark: SparkSession, location: str) -> BootstrapState:
    """Load the state that `save_bootstrap_state` wrote to `location`."""
    table = VersionedTable(spark, location, _STATE_SCHEMA)
    if _CUTOFF_KEY not in table.notes():
        raise FileNotFoundError(f"there is no handover at {location}")
    return BootstrapState(table.read(), table.notes()[_CUTOFF_KEY])
