"""Alias clusters of vendor and payer spellings: connected components of the
graph whose edges join names at least ``threshold`` similar.

Components are found by contraction: every node joins its smallest neighbour if
that is smaller, pointers are followed to their ends by doubling, and links are
then rewritten between the groups so formed. Links inside a group disappear, so
each round works on fewer of them. Results are checkpointed to the shared
checkpoint folder to keep plans small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitmatch.session import checkpoint_root


def connected_components(edges: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """Components of an undirected graph given as ``(src, dst)`` pairs.

    Returns ``(node, component)`` for every node on a pair, one with itself
    included; ``component`` is the component's smallest node.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.select("src", "dst").checkpoint()
    nodes = edges.select(F.col("src").alias("node")).union(edges.select("dst")).where("node is not null").distinct()
    labels = nodes.select("node", F.col("node").alias("component")).checkpoint()
    links = _downward(edges, F.col("src"), F.col("dst"))
    for _ in range(max_rounds):
        if links.isEmpty():
            return labels
        roots = _roots(links.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("root")))
        above = roots.select(F.col("node").alias("src"), F.col("root").alias("src_root"))
        below = roots.select(F.col("node").alias("dst"), F.col("root").alias("dst_root"))
        links = _downward(links.join(above, "src").join(below, "dst", "left"), F.col("src_root"), F.coalesce("dst_root", "dst"))
        labels = labels.join(roots.withColumnRenamed("node", "component"), "component", "left").select(
            "node", F.coalesce("root", "component").alias("component")).checkpoint()
    raise RuntimeError("connected components did not converge")


def _downward(links: DataFrame, a: Column, b: Column) -> DataFrame:
    """Distinct links from the larger to the smaller of ``a`` and ``b``."""
    return links.where(a != b).select(F.greatest(a, b).alias("src"), F.least(a, b).alias("dst")).distinct().checkpoint()


def _roots(parents: DataFrame) -> DataFrame:
    """``(node, root)`` with every pointer followed to its end."""
    parents = parents.checkpoint()
    while True:
        onward = parents.select(F.col("node").alias("root"), F.col("root").alias("further"))
        ahead = parents.join(onward, "root", "left").select(
            "node", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")).checkpoint()
        parents = ahead.select("node", "root")
        if ahead.where("moved").isEmpty():
            return parents


def alias_clusters(pairs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``(name, cluster_id, cluster_size)`` for every name on an edge."""
    edges = pairs.where(F.col("similarity") >= threshold).select(
        F.col("vendor").alias("src"), F.col("payer_name").alias("dst")
    )
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("name"), F.col("component").alias("cluster_id"), "cluster_size"
    )
