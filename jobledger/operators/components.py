"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges
never grows, and even a long chain converges in a logarithmic number of iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobledger.operators.joins import lookup_join
from jobledger.scratch import materialize, temporary_results


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute the connected components of a two-column edge list as (`node`, `root`) rows.

    The root is the smallest node in its component. Roots and isolated nodes have no output row.
    """
    endpoint_cols = edges.columns
    links = edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    with temporary_results() as scope:
        links = materialize(
            links.filter(F.col("node") != F.col("root")).distinct(), "links"
        )
        while not _is_star_forest(links):
            for step in (_large_star, _small_star):
                previous_links, links = links, materialize(step(links), "links")
                scope.release(previous_links)
        return scope.keep(links)


def _min_root_per_node(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Replace the root of each edge with that root's own minimum root, if it has one."""
    parent_roots = _min_root_per_node(links).withColumnRenamed("node", "root")
    joined = lookup_join(links, parent_roots, ["root"])
    return joined.select("node", F.coalesce("least", "root").alias("root")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its other roots to the node's minimum root."""
    with_min_root = lookup_join(links, _min_root_per_node(links), ["node"], "inner")
    child_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return with_min_root.select(
        child_node.alias("node"), F.col("least").alias("root")
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return True if no node has multiple roots and no root has a root of its own."""
    endpoints = links.select("node", F.lit(1).alias("roots")).union(
        links.select("root", F.lit(0))
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("roots").alias("roots"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("roots") > 0) & (F.col("links") > 1)).isEmpty()
