"""Connected components of an edge table, labelled by their smallest member."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.session import checkpoint_root

#: Edges that one task hands on, so that a small graph is not written in many tiny files.
TASK_EDGES = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of ``edges`` (``a``, ``b``; both long).

    Alternates two contractions until nothing changes: every node hangs its larger
    neighbours, then its smaller ones, on the smallest neighbour it knows.  That takes
    about log(size) steps for long chains too, and each step ends in a checkpoint.
    """
    checkpoint_root(edges.sparkSession)
    slots = edges.sparkSession.sparkContext.defaultParallelism
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct().checkpoint()
    state = None
    while True:
        seen, state = state, edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if state == seen:
            break
        tasks = max(slots, state[0] // TASK_EDGES)
        edges = edges.coalesce(tasks)
        lowest = edges.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("low"))
        large = edges.join(lowest, "b", "left").select("a", F.coalesce("low", "b").alias("b")).coalesce(tasks).distinct().coalesce(tasks)
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                            F.col("low").alias("b"))
        edges = small.coalesce(tasks).distinct().coalesce(tasks).checkpoint()
    roots = edges.select(F.col("b").alias("node")).distinct()
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(roots.select("node", F.col("node").alias("component"))))
