"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.session import shared_dir


def components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the edge table ``(a, b)``; the root is the smallest reachable node.

    Each round every node takes the smallest root among its own and its
    neighbours', then the root of that root, so that chains shorten by half. Minima are
    aggregated on the map side, so a node with very many neighbours costs one
    row per task. Every round is cut off from the ones before by a checkpoint.
    """
    shared_dir(edges.sparkSession)
    both = edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").distinct().checkpoint()
    roots = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near"))
    roots = roots.select("node", F.least("node", "near").alias("root")).checkpoint()
    changed = not roots.isEmpty()
    while changed:
        offered = both.join(roots, both.b == roots.node).select(F.col("a").alias("node"), "root")
        # The root that a node points at learns of the smaller root as well.
        hooked = (
            offered.join(roots.select("node", F.col("root").alias("old")), "node")
            .where("root < old")
            .select(F.col("old").alias("node"), "root")
        )
        lower = roots.union(offered).union(hooked).groupBy("node").agg(F.min("root").alias("root"))
        above = lower.select(F.col("node").alias("up"), F.col("root").alias("top"))
        jumped = lower.join(above, lower.root == above.up).select("node", F.least("root", "top").alias("root"))
        before = roots.withColumnRenamed("root", "old")
        marked = jumped.join(before, "node").select("node", "root", (F.col("root") < F.col("old")).alias("moved"))
        marked = marked.checkpoint()
        changed = not marked.where("moved").isEmpty()
        roots = marked.select("node", "root")
    return roots
