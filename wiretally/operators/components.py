"""Compute connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
The number of iterations is polylogarithmic in the size of the graph, regardless of its
diameter, and the edge count never grows. A node's neighbours are aggregated with `min` and joined
back instead of being collected into a list, so high-degree nodes need no special handling.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from wiretally.operators.skew import join_summary, disable_broadcast
from wiretally.storage.workspace import create_workspace, materialize_to_parquet


def _materialize_edges(edges: DataFrame) -> DataFrame:
    """Materialize the edges to Parquet to truncate lineage and reset plan statistics.

    A checkpoint would retain Spark's size estimate, which each join squares: the estimate
    alone would have millions of digits after a dozen iterations.
    """
    return materialize_to_parquet(edges, create_workspace(edges.sparkSession, "edges"))


def _find_min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return disable_broadcast(
        edges.groupBy(col("high").alias(join_key)).agg(F.min("low").alias("least"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = join_summary(edges, _find_min_neighbours(edges, "low"), ["low"], "left")
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = join_summary(edges, _find_min_neighbours(edges, "high"), ["high"])
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    return (
        edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
        .groupBy("node")
        .agg(F.max("is_high").alias("is_high"), count("*").alias("degree"))
        .where((col("is_high") == 1) & (col("degree") > 1))
        .isEmpty()
    )


def least_connected(links: DataFrame) -> DataFrame:
    """Return `node, root` for each non-root node, where `root` is the minimum node in its component.

    `links` must have two columns of the same orderable type. Edge direction and duplicates are ignored.
    """
    src, dst = links.columns
    edges = _materialize_edges(
        links.where(col(src) != col(dst))
        .select(greatest(src, dst).alias("high"), least(src, dst).alias("low"))
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = _materialize_edges(_small_star(_large_star(edges)))
    return edges.select(col("high").alias("node"), col("low").alias("root"))
