"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It takes
O(log^2 n) iterations regardless of graph diameter, and the edge count never exceeds that of the input. A node's
neighbours are only aggregated and joined, never collected into a list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.checkpoints import checkpoint_df
from tillbook.operators.lookups import skew_safe_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with its ``component``, the smallest reachable node.

    Nodes that have only self-loops are excluded.
    """
    endpoint_cols = edges.columns
    stars = edges.select(
        F.greatest(*endpoint_cols).alias("node"),
        F.least(*endpoint_cols).alias("parent"),
    )
    stars = checkpoint_df(stars.filter(F.col("node") != F.col("parent")).distinct())
    while not _has_converged(stars):
        stars = checkpoint_df(_small_star(_large_star(stars)))
    roots = stars.select(F.col("parent").alias("node"), "parent").distinct()
    return stars.unionByName(roots).withColumnRenamed("parent", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    min_parents = _get_min_parent(edges).withColumnRenamed("node", "parent")
    return skew_safe_join(edges, min_parents, ["parent"]).select(
        "node", F.coalesce("smallest", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    child = F.when(F.col("parent") == F.col("smallest"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined = skew_safe_join(edges, _get_min_parent(edges), ["node"])
    return joined.select(
        child.alias("node"), F.col("smallest").alias("parent")
    ).distinct()


def _get_min_parent(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("smallest"))


def _has_converged(edges: DataFrame) -> bool:
    """Check whether the edges form stars: no node has multiple parents, or both a parent and children."""
    by_node = edges.unpivot([], ["node", "parent"], "role", "name").groupBy("name")
    degrees = by_node.agg(
        F.count_if(F.col("role") == "node").alias("parents"),
        F.count("*").alias("links"),
    )
    return degrees.filter((F.col("parents") > 0) & (F.col("links") > 1)).isEmpty()
