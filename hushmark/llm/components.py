"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, least, when

from hushmark.llm.joins import attach
from hushmark.runtime import materialize


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``node`` that is connected to another node to its ``root``, the smallest node in its component.

    ``pairs_df`` is an edge list with two integer columns. No iteration increases the edge count or collects a node's
    adjacency list. A chain of n nodes converges in about log n iterations, each of which is checkpointed.
    """
    endpoint_cols = pairs_df.columns
    edges_df = pairs_df.select(
        greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
    ).filter("high != low")
    while True:
        edges_df = materialize(edges_df.distinct())
        stats = _get_convergence_stats(edges_df)
        if not stats.n_unsettled:
            roots_df = edges_df.select(col("low").alias("high"), "low").distinct()
            return edges_df.unionByName(roots_df).select(
                col("high").alias("node"), col("low").alias("root")
            )
        edges_df = _small_star(_large_star(edges_df, stats.n_edges), stats.n_edges)


def _get_convergence_stats(edges_df: DataFrame) -> Row:
    """Count the edges and the unconverged nodes, which are neither the centre nor a leaf of a single star."""
    endpoints_df = edges_df.unpivot([], ["high", "low"], "side", "node")
    degrees_df = endpoints_df.groupBy("node").agg(
        count_if(col("side") == "high").alias("n_down"), count("*").alias("degree")
    )
    is_unconverged = (col("n_down") > 0) & (col("degree") > 1)
    return degrees_df.agg(
        F.sum("n_down").alias("n_edges"), count_if(is_unconverged).alias("n_unsettled")
    ).first()


def _large_star(edges_df: DataFrame, n_edges: int) -> DataFrame:
    """Replace the low endpoint of each edge with the minimum of that endpoint and its neighbours."""
    min_neighbours_df = (
        edges_df.groupBy("high").agg(F.min("low")).toDF("low", "smallest")
    )
    joined_df = attach(edges_df, min_neighbours_df, ["low"], "high", n_edges)
    return joined_df.select("high", coalesce("smallest", "low").alias("low"))


def _small_star(edges_df: DataFrame, n_edges: int) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours_df = edges_df.groupBy("high").agg(F.min("low").alias("smallest"))
    other_endpoint = when(col("low") == col("smallest"), col("high")).otherwise(
        col("low")
    )
    return (
        attach(edges_df, min_neighbours_df, ["high"], "low", n_edges)
        .select(other_endpoint, "smallest")
        .toDF("high", "low")
    )
