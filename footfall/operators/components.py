"""Join-based connected components.

Each iteration is checkpointed to shared scratch storage, so losing an executor recomputes only one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.joins import join_lookup
from footfall.storage.scratch import iterate_until_converged


def connected_components(undirected_edges: DataFrame) -> DataFrame:
    """Given edges ``(node, other)``, return each ``node`` with ``root``, the smallest node in its component.

    Root nodes are omitted. Uses the alternating large-star/small-star algorithm of Kiveris et al. (2014), which
    takes a logarithmic number of iterations even on a long chain and never increases the number of edges.
    """
    initial_edges = _orient_edges(undirected_edges, "node", "other").distinct()
    return iterate_until_converged(
        initial_edges,
        lambda edges: _small_star(_large_star(edges)),
        _is_star_forest,
        "edges",
    ).toDF("node", "root")


def _orient_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    oriented = edges.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    return oriented.filter(F.col("high") != F.col("low"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = join_lookup(
        edges, _min_neighbours(edges).withColumnRenamed("high", "low"), "low", "left"
    )
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    joined = join_lookup(edges, _min_neighbours(edges), "high")
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg((F.bool_or("is_high") & (F.count("*") > 1)).alias("busy"))
        .filter("busy")
        .isEmpty()
    )
