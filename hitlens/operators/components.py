"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlens.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach: (node, component).

    ``links`` has two columns of one orderable type; direction, repeats, self
    links and rows with a null end do not matter. Nodes without a link to
    another node are not returned.

    Alternates the large-star and small-star steps (Kiveris et al., 2014):
    every node hands its neighbours to the smallest of them, so a chain of n
    nodes is flat after about log n rounds. It runs until the links are stars
    around the smallest nodes, whatever number of rounds that takes. Each
    round's links are written to the shared folder, so lost executors cost
    one round at most and the plan never grows.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    edges = stored(
        links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).distinct(),
        "components",
    )
    while not _is_stars(edges):
        edges = stored(_small_star(_large_star(edges)), "components")
    roots = edges.select(F.col("to").alias("node")).distinct()
    return edges.select("node", F.col("to").alias("component")).union(
        roots.select("node", F.col("node").alias("component"))
    )


def _is_stars(edges: DataFrame) -> bool:
    """Whether every node has one link at most and no link leads to a node that has one."""
    ends = edges.select("node", F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        edges.select("to", F.lit(0), F.lit(1))
    )
    per_node = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return per_node.where((F.col("up") > 1) | ((F.col("up") == 1) & (F.col("down") == 1))).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest of its neighbours and itself."""
    both = edges.union(edges.select("to", "node"))
    least = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("least"))
    return (
        both.where(F.col("to") > F.col("node"))
        .join(least, "node")
        .select(F.col("to").alias("node"), F.col("least").alias("to"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("node").agg(F.min("to").alias("least"))
    handed = edges.join(least, "node").where(F.col("to") != F.col("least")).select("to", "least")
    return least.union(handed).toDF("node", "to").distinct()
