"""Connected components of a graph given by its edges.

Each round first points the larger neighbours of every node to the node's
smallest neighbour, then the node itself and its smaller neighbours; the
edges turn into stars around the smallest node of each component.  The
number of rounds grows with the logarithm of the longest chain.  Every
round is written as a table, which cuts the lineage and survives lost
executors; only row counts reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.sources.sinks import write_table
from wardlens.sources.workspace import work_dir


def _point(edges: DataFrame, larger: bool) -> DataFrame:
    """Edges (node, to) after pointing neighbours to the smallest node around: the larger ones, or the smaller ones."""
    flipped = edges.select(F.col("to").alias("node"), F.col("node").alias("to"))
    around = edges.unionByName(flipped) if larger else edges
    least = around.groupBy("node").agg(F.min("to").alias("least"))
    joined = around.join(least, "node").withColumn("least", F.least("node", "least"))
    if larger:
        moved = joined.where(F.col("to") > F.col("node")).select(F.col("to").alias("node"), F.col("least").alias("to"))
    else:
        others = joined.select(F.col("to").alias("node"), F.col("least").alias("to"))
        moved = others.unionByName(joined.select("node", F.col("least").alias("to")))
    return moved.where(F.col("node") != F.col("to")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges``, whose two columns name nodes; component is the smallest node.

    Edges with a null end and edges from a node to itself connect nothing.
    """
    a, b = (F.col(c) for c in edges.columns[:2])
    folder = work_dir(edges.sparkSession, "components")
    start = edges.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).distinct()
    stars, done, rounds = write_table(start, f"{folder}/round-0"), False, 0
    while not done:
        rounds += 1
        after = write_table(_point(_point(stars, larger=True), larger=False), f"{folder}/round-{rounds}")
        done = after.count() == stars.count() and after.exceptAll(stars).isEmpty()
        stars = after
    roots = stars.select("to").distinct().select(F.col("to").alias("node"), F.col("to").alias("component"))
    return stars.select("node", F.col("to").alias("component")).unionByName(roots)
