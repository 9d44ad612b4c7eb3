"""Connected components of a large graph with DataFrames.

Uses the alternating large-star / small-star method (Kiveris et al.,
"Connected Components in MapReduce and Beyond", SoCC 2014): every round is a
pair of grouped aggregations and joins over the edge list, no node's
neighbourhood is gathered into one task, and the number of rounds grows with
the logarithm of the graph size. Each round's edges are checkpointed to the
shared folder, which cuts the lineage and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.session import shared_dir


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def _large_star(edges: DataFrame) -> DataFrame:
    # Connect every neighbour larger than a node to the smallest node of its neighbourhood.
    sym = _both_ways(edges)
    m = sym.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m"))
    return (sym.join(m, "src").where(F.col("dst") > F.col("src"))
            .select(F.col("dst").alias("src"), F.col("m").alias("dst")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    # Connect a node and its smaller neighbours to the smallest of them.
    oriented = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    m = oriented.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m"))
    joined = oriented.join(m, "src")
    moved = joined.select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    own = m.select("src", F.col("m").alias("dst"))
    return moved.unionByName(own).where(F.col("src") != F.col("dst")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes`` has a column ``id``; ``edges`` has ``src`` and ``dst`` ids of the
    same type. Returns (id, component).
    """
    shared_dir(edges.sparkSession)
    current = edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct()
    current = current.checkpoint()
    for _ in range(max_rounds):
        after = _small_star(_large_star(current)).checkpoint()
        changed = (after.exceptAll(current).limit(1).count() > 0) or (current.exceptAll(after).limit(1).count() > 0)
        current = after
        if not changed:
            break
    else:
        raise RuntimeError("connected components did not converge")
    labels = current.groupBy("src").agg(F.min("dst").alias("component"))
    return (nodes.select("id").distinct().join(labels, nodes["id"] == labels["src"], "left")
            .select("id", F.least(F.coalesce(F.col("component"), F.col("id")), F.col("id")).alias("component")))
