"""Concept taxonomies: transitive closure of child-to-parent edges."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.session import checkpoint_root


def taxonomy_closure(edges: DataFrame, checkpoint_every: int = 1) -> DataFrame:
    """Every ``(concept, ancestor, depth)`` reachable over ``child -> parent`` edges.

    Semi-naive iteration: each round joins only the paths found in the last
    round to the edges, so work follows the number of new paths.  The loop
    stops when a round finds nothing new, however deep the taxonomy; concepts
    on a cycle come out as ancestors of themselves.  Each round's new
    paths are written as a reliable checkpoint (every ``checkpoint_every``
    rounds), so the emptiness test, the next round and later readers reuse
    them instead of recomputing every earlier round, and a lost executor
    costs one round.  The shortest depth is kept per pair.
    """
    checkpoint_root(edges.sparkSession)
    e = edges.select(F.col("child").alias("c"), F.col("parent").alias("p")).where(
        F.col("c").isNotNull() & F.col("p").isNotNull()).distinct()
    e = e.checkpoint()
    paths = e.select(F.col("c").alias("concept"), F.col("p").alias("ancestor"), F.lit(1).alias("depth"))
    frontier = paths
    for depth in count(2):
        step = (frontier.join(e, frontier["ancestor"] == e["c"])
                .select("concept", F.col("p").alias("ancestor"), F.lit(depth).alias("depth")))
        step = step.join(paths, ["concept", "ancestor"], "left_anti").distinct()
        if depth % checkpoint_every == 0:
            step = step.checkpoint()
        if step.isEmpty():
            break
        paths = paths.unionByName(step)
        frontier = step
    return paths.groupBy("concept", "ancestor").agg(F.min("depth").cast("int").alias("depth"))
