"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). Long chains shrink
geometrically, and the number of edges never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.skew import lookup
from tillbook.storage.publish import materialize


def find_connected_components(
    edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component."""
    current_edges = materialize(
        edges.filter(F.col(src_col) != F.col(dst_col))
        .select(
            F.greatest(src_col, dst_col).alias("node"),
            F.least(src_col, dst_col).alias("other"),
        )
        .distinct()
    )
    while not _has_converged(current_edges):
        current_edges = _small_star(_large_star(current_edges))
    return current_edges.withColumnRenamed("other", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = edges.groupBy(F.col("node").alias("other")).agg(
        F.min("other").alias("least")
    )
    joined = lookup(edges, min_neighbours, "other")
    return materialize(
        joined.select("node", F.coalesce("least", "other").alias("other"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("other").alias("least"))
    larger = F.when(F.col("other") == F.col("least"), F.col("node")).otherwise(
        F.col("other")
    )
    joined = lookup(edges, min_neighbours, "node", "inner")
    return materialize(
        joined.select(larger.alias("node"), F.col("least").alias("other")).distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "other")).alias("side", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.count("*").alias("links"), F.min("side").alias("side")
    )
    return degrees.filter((F.col("side") == 0) & (F.col("links") > 1)).isEmpty()
