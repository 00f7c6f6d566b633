"""Reports on stored statistics. The input comes from `wiretally.sources.history.clean_history`."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    row_number,
    struct,
    try_divide,
    unix_millis,
    when,
    xxhash64,
)

from wiretally.functions.clock import (
    DAY_MS,
    HOUR_MS,
    SECOND_MS,
    floor_to_multiple,
    hour_of_day,
    bucket_index,
    integer_divide,
)
from wiretally.operators.traffic import rollup_aggregates

_EPSILON = 0.001


def _grain_struct(name: str, start_ms: Column, *extra_fields: Column) -> Column:
    return struct(lit(name).alias("grain"), start_ms.alias("start_ms"), *extra_fields)


def _with_slot_range(df: DataFrame, slot_col: str) -> DataFrame:
    """Add `first_slot` and `slots`, the start and length of the inclusive range of `slot_col` over all rows."""
    slot_range = struct(
        F.min(slot_col).alias("first_slot"),
        (F.max(slot_col) - F.min(slot_col) + 1).alias("slots"),
    )
    return df.withColumn("span", df.agg(slot_range).scalar()).select(
        *df.columns, "span.*"
    )


def _bytes_per_slot(history: DataFrame, slot_ms: int) -> DataFrame:
    """Sum `bytes` per host and active `slot`, and add the table-wide `first_slot` and `slots`."""
    slot = bucket_index("instant_ms", slot_ms).alias("slot")
    return _with_slot_range(
        history.groupBy("host_ip", slot).agg(F.sum("bytes").alias("bytes")), "slot"
    )


def aggregate_hourly_traffic(history: DataFrame) -> DataFrame:
    """Sum `bytes` by `host_ip, day, hour`, where `day` is the number of UTC days since the epoch."""
    day = bucket_index("instant_ms", DAY_MS)
    hour = hour_of_day("instant_ms")
    return history.groupBy("host_ip", day.alias("day"), hour.alias("hour")).agg(
        F.sum("bytes").alias("bytes")
    )


def merge_partial_windows(history: DataFrame) -> DataFrame:
    """Merge the partial aggregates written by different monitors into one row per window and host."""
    return history.groupBy("end_ms", "host_ip").agg(
        *rollup_aggregates(),
        (F.sum("bytes") / F.sum("packets")).alias("average_speed"),
        bool_or("wrapped").alias("wrapped"),
    )


def rollup(history: DataFrame) -> DataFrame:
    """Roll up each host's traffic by UTC hour and day. Daily totals are derived from the hourly ones."""
    grains = (
        _grain_struct(
            name,
            floor_to_multiple("hour_ms", width_ms),
            lit(width_ms // SECOND_MS).alias("seconds"),
        )
        for name, width_ms in (("hour", HOUR_MS), ("day", DAY_MS))
    )
    return (
        history.groupBy(
            "host_ip", floor_to_multiple("instant_ms", HOUR_MS).alias("hour_ms")
        )
        .agg(*rollup_aggregates())
        .select("*", inline(array(*grains)))
        .groupBy("grain", "start_ms", "host_ip")
        .agg(
            *rollup_aggregates(),
            (F.sum("bytes") / F.sum("packets")).alias("mean_packet_size"),
            (F.sum("bytes") / F.max("seconds")).alias("bytes_per_second"),
        )
    )


def compute_bandwidth_p95(history: DataFrame, slot_s: int = 300) -> DataFrame:
    """Compute each host's 95th-percentile and peak bit rate over all slots in the table's time range.

    Empty slots count as zero but are never materialized: the percentile is selected by its
    descending rank, and is zero if that rank exceeds the host's number of active slots.
    """
    num_slots = col("slots")
    p95_rank = num_slots - integer_divide(num_slots * 95 + 99, lit(100)) + 1
    rank = row_number().over(Window.partitionBy("host_ip").orderBy(desc("bytes")))
    bits_per_second = col("bytes") * 8.0 / slot_s
    return (
        _bytes_per_slot(history, slot_s * SECOND_MS)
        .withColumn("rank", rank)
        .groupBy("host_ip")
        .agg(
            F.max(when(col("rank") == p95_rank, bits_per_second).otherwise(0)).alias(
                "p95_bps"
            ),
            F.max(bits_per_second).alias("peak_bps"),
            count("*").alias("active_slots"),
            F.sum("bytes").alias("bytes"),
        )
    )


def fit_growth_trend(history: DataFrame, days_ahead: int = 7) -> DataFrame:
    """Fit a least-squares line to each host's daily bytes and project it `days_ahead` days forward.

    The day index is centred on its midpoint, so days without traffic contribute nothing to
    either sum and count as zero without being materialized.
    """
    num_days = col("slots")
    twice_centred_day = 2 * (col("slot") - col("first_slot")) - (num_days - 1)
    moment = F.sum(col("bytes").cast("decimal(20)") * twice_centred_day).cast("double")
    slope = coalesce(
        try_divide(6 * moment, num_days * (num_days * num_days - 1)), lit(0.0)
    )
    projected = col("mean_bytes") + col("slope") * ((num_days - 1) / 2 + days_ahead)
    return (
        _bytes_per_slot(history, DAY_MS)
        .groupBy("host_ip", "slots")
        .agg((F.sum("bytes") / num_days).alias("mean_bytes"), slope.alias("slope"))
        .select(
            "host_ip",
            "mean_bytes",
            when(F.abs("slope") > _EPSILON, col("slope")).otherwise(0.0).alias("slope"),
            when(projected > _EPSILON, projected)
            .otherwise(0.0)
            .alias("projected_bytes"),
        )
    )


def classify_host_turnover(history: DataFrame, packets: DataFrame) -> DataFrame:
    """Classify each host as `new` (only in `packets`), `vanished` (only in `history`) or `active` (in both)."""
    historical = history.select(
        "host_ip", "instant_ms", col("bytes").alias("bytes_before")
    )
    current = packets.select(
        "host_ip",
        unix_millis("ts").alias("instant_ms"),
        col("wire_len").alias("bytes_now"),
    )
    status = (
        when(F.sum("bytes_before").isNull(), "new")
        .when(F.sum("bytes_now").isNull(), "vanished")
        .otherwise("active")
    )
    return (
        historical.unionByName(current, allowMissingColumns=True)
        .groupBy("host_ip")
        .agg(
            status.alias("status"),
            *(
                coalesce(F.sum(name), lit(0)).alias(name)
                for name in ("bytes_before", "bytes_now")
            ),
            F.min("instant_ms").alias("first_ms"),
            F.max("instant_ms").alias("last_ms"),
        )
    )


def build_hourly_host_sketches(history: DataFrame, precision: int = 14) -> DataFrame:
    """Return `hour_ms, sketch`, a mergeable HyperLogLog sketch of the hosts active in each UTC hour.

    At precision 14, a sketch takes at most 16 KB and has a standard error of 0.8%. Addresses are
    hashed first because the sketch ignores empty strings.
    """
    return history.groupBy(
        floor_to_multiple("instant_ms", HOUR_MS).alias("hour_ms")
    ).agg(hll_sketch_agg(xxhash64("host_ip"), precision).alias("sketch"))


def _estimate_host_count() -> Column:
    return hll_sketch_estimate(hll_union_agg("sketch")).alias("hosts")


def estimate_active_hosts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct hosts per hour, per day and overall, using only the hourly sketches."""
    grains = array(
        _grain_struct("hour", col("hour_ms")),
        _grain_struct("day", floor_to_multiple("hour_ms", DAY_MS)),
    )
    by_grain = sketches.select("sketch", inline(grains)).groupBy("grain", "start_ms")
    overall = sketches.agg(lit("all"), lit(0), _estimate_host_count())
    return by_grain.agg(_estimate_host_count()).union(overall)


def estimate_active_hosts_between(
    sketches: DataFrame, start_ms: int, end_ms: int
) -> DataFrame:
    """Return one row with the estimated distinct `hosts` for the hours starting in `[start_ms, end_ms)`."""
    sketches_in_range = sketches.where(
        (col("hour_ms") >= start_ms) & (col("hour_ms") < end_ms)
    )
    return sketches_in_range.agg(_estimate_host_count())
