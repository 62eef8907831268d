"""Incident pattern counts on a zero-filled group by cohort by pattern grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def incident_matrix(incidents: DataFrame, max_levels: int = 100_000) -> DataFrame:
    """Count and within-(group, cohort) share of every pattern, missing cells as 0.

    ``incidents`` has ``grp, cohort, pattern``.  The cohort and pattern levels
    are discovered first (bounded by ``max_levels``) and expanded with
    ``explode`` on the distinct groups, so the grid needs no join of its own.
    """
    cohorts = [r[0] for r in incidents.select("cohort").distinct().limit(max_levels + 1).collect()]
    patterns = [r[0] for r in incidents.select("pattern").distinct().limit(max_levels + 1).collect()]
    if len(cohorts) > max_levels or len(patterns) > max_levels:
        raise ValueError("too many cohort or pattern levels for a dense grid")
    counts = incidents.groupBy("grp", "cohort", "pattern").agg(F.count(F.lit(1)).alias("incidents"))
    grid = (incidents.select("grp").distinct()
            .withColumn("cohort", F.explode(F.array(*[F.lit(c) for c in cohorts])))
            .withColumn("pattern", F.explode(F.array(*[F.lit(p) for p in patterns]))))
    on = [grid[c].eqNullSafe(counts[c]) for c in ("grp", "cohort", "pattern")]
    cells = grid.join(counts, on, "left").select(grid["grp"], grid["cohort"], grid["pattern"],
                                                F.coalesce(counts["incidents"], F.lit(0)).alias("incidents"))
    total = F.sum("incidents").over(Window.partitionBy("grp", "cohort"))
    return cells.withColumn("share", F.when(total == 0, F.lit(0.0)).otherwise(F.col("incidents") / total))
