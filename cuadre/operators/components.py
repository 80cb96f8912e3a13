"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of edges
never grows, and long chains converge in a logarithmic number of iterations.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.operators.joins import skew_join
from cuadre.sources.workspace import discard, materialize


def link_by_shared_value(
    df: DataFrame, node_col: str, join_keys: Sequence[str]
) -> DataFrame:
    """Build edges (`high`, `low`) from each node to the minimum node with the same `join_keys` values.

    This connects all nodes that share a key with one edge per node instead of one per pair.
    """
    min_nodes = df.groupBy(*join_keys).agg(F.min(node_col).alias("low"))
    edges = skew_join(df, min_nodes, join_keys, "inner").select(
        F.col(node_col).alias("high"), "low"
    )
    return edges.filter(F.col("high") != F.col("low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with its component's minimum node (`component`), omitting the minimum nodes themselves.

    Every edge must have `high` greater than `low`.
    """
    edges = materialize(edges.distinct(), "edges")
    while not _is_star_forest(edges):
        prev_edges = edges
        edges = materialize(_small_star(_large_star(edges)), "edges")
        discard(prev_edges)
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("points_down", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("edges"), F.max("points_down").alias("points_down")
    )
    return degrees.filter((F.col("points_down") == 1) & (F.col("edges") > 1)).isEmpty()


def _min_neighbours(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_alias)).agg(
        F.min("low").alias("least")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = skew_join(edges, _min_neighbours(edges, "low"), "low")
    return joined.select("high", F.coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = skew_join(edges, _min_neighbours(edges, "high"), "high", "inner")
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(new_high.alias("high"), F.col("least").alias("low")).distinct()
