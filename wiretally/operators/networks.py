"""Aggregate traffic by network prefix. Packets are pre-aggregated per host before addresses are parsed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    sequence,
    sort_array,
    struct,
    unix_millis,
    when,
)

from wiretally.functions.addresses import (
    ADDRESS_BITS,
    format_prefix,
    network_address,
    parse_address,
)
from wiretally.functions.clock import utc_day
from wiretally.operators.traffic import packet_aggregates
from wiretally.storage.workspace import checkpoint_reliably

INVALID_SUBNET = "invalid"


def aggregate_subnet_traffic(
    packets: DataFrame, prefix_lengths: Sequence[int] = (8, 16, 24)
) -> DataFrame:
    """Count hosts, packets and bytes per UTC day and subnet. Malformed addresses are grouped as `invalid`."""
    address = col("address")
    networks = array(
        *(
            format_prefix(network_address(address, lit(n)), lit(n))
            for n in prefix_lengths
        )
    )
    subnets = when(address.isNull(), lit([INVALID_SUBNET])).otherwise(networks)
    return (
        packets.groupBy(utc_day(unix_millis("ts")).alias("utc_day"), "host_ip")
        .agg(*packet_aggregates())
        .withColumn("address", parse_address(col("host_ip")))
        .withColumn("subnet", explode(subnets))
        .groupBy("utc_day", "subnet")
        .agg(
            count("*").alias("hosts"),
            F.sum("packets").alias("packets"),
            F.sum("bytes").alias("bytes"),
        )
    )


def _discount_nested_prefixes(candidates: Column, min_bytes: int) -> Column:
    """Scan prefixes longest first, keeping those that reach `min_bytes` excluding nested heavy hitters."""

    def append_if_heavy_hitter(heavy_hitters: Column, prefix: Column) -> Column:
        descendants = F.filter(
            heavy_hitters,
            lambda other: network_address(other["network"], prefix["length"])
            == prefix["network"],
        )
        own_bytes = aggregate(
            descendants, prefix["all_bytes"], lambda acc, x: acc - x["own_bytes"]
        )
        appended = array_append(heavy_hitters, prefix.withField("own_bytes", own_bytes))
        return when(own_bytes >= min_bytes, appended).otherwise(heavy_hitters)

    return aggregate(
        sort_array(candidates, asc=False),
        F.slice(candidates, 1, 0),
        append_if_heavy_hitter,
    )


def find_heavy_hitter_prefixes(packets: DataFrame, min_percent: int = 1) -> DataFrame:
    """Find prefixes that receive at least `min_percent` of all bytes, excluding nested heavy hitters.

    Prefixes of equal length are disjoint, so at most `100 / min_percent` can reach the threshold
    for each of the 33 lengths. Only that bounded candidate list is collected to resolve the hierarchy.
    """
    hosts = checkpoint_reliably(
        packets.groupBy("host_ip")
        .agg(F.sum("wire_len").alias("bytes"))
        .select(parse_address(col("host_ip")).alias("address"), "bytes")
    ).where(col("address").isNotNull())
    total_bytes = hosts.agg(F.sum("bytes")).first()[0] or 0
    min_bytes = max(1, -(-total_bytes * min_percent // 100))

    candidate = struct(
        "length", "network", "all_bytes", col("all_bytes").alias("own_bytes")
    )
    return (
        hosts.withColumn("length", explode(sequence(lit(0), lit(ADDRESS_BITS))))
        .groupBy(
            "length", network_address(col("address"), col("length")).alias("network")
        )
        .agg(F.sum("bytes").alias("all_bytes"))
        .where(col("all_bytes") >= min_bytes)
        .agg(collect_list(candidate).alias("candidates"))
        .select(inline(_discount_nested_prefixes(col("candidates"), min_bytes)))
        .select(
            format_prefix(col("network"), col("length")).alias("prefix"),
            "own_bytes",
            "all_bytes",
        )
    )
