"""Column profiles computed in one aggregation pass, then reshaped long.

Every profile is one ``agg`` over the input (partial aggregation on the map
side) followed by a ``stack`` of the single result row, so the work is one
scan regardless of the number of columns.
"""

from __future__ import annotations

from itertools import combinations
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _stack(row_exprs: list[list], names: list[str]) -> str:
    parts = ", ".join(", ".join(e) for e in row_exprs)
    return f"stack({len(row_exprs)}, {parts}) as ({', '.join(names)})"


def describe(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles (linear) and max per column.

    The exact quartiles come from ``percentile``, whose state is a count per
    distinct value, so memory follows the number of distinct values, not rows.
    """
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"mean{i}"), F.stddev_samp(x).alias(f"sd{i}"),
                 F.min(x).alias(f"min{i}"), F.percentile(x, [0.25, 0.5, 0.75]).alias(f"q{i}"),
                 F.max(x).alias(f"max{i}")]
    one = df.agg(*aggs)
    rows = [[f"'{c}'", f"n{i}", f"mean{i}", f"sd{i}", f"min{i}", f"q{i}[0]", f"q{i}[1]", f"q{i}[2]",
             f"max{i}"] for i, c in enumerate(cols)]
    return one.selectExpr(_stack(rows, ["column", "n", "mean", "sd", "min", "q1", "median", "q3", "max"]))


def missing_profile(df: DataFrame) -> DataFrame:
    """Per column in table order: nulls, blank strings and their share of rows."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, field in enumerate(df.schema.fields):
        c = F.col(f"`{field.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"nulls{i}"))
        if isinstance(field.dataType, T.StringType):
            aggs.append(F.count_if(F.trim(c) == "").alias(f"blanks{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"blanks{i}"))
    one = df.agg(*aggs)
    rows = [[f"'{f.name}'", f"nulls{i}", f"blanks{i}", f"try_divide(nulls{i} + blanks{i}, __rows)"]
            for i, f in enumerate(df.schema.fields)]
    return one.selectExpr(_stack(rows, ["column", "nulls", "blanks", "share"]))


def crosstab_with_margins(df: DataFrame, row: str, col: str, count_name: str = "n") -> DataFrame:
    """Counts per (row, col) pair with row, column and grand totals, and row shares.

    Totals come from one ``cube``; ``is_total`` marks them.  ``row_share`` divides
    by the row's total (the grand total for the column-total rows).
    """
    cube = df.cube(row, col).agg(F.count(F.lit(1)).alias(count_name),
                                 F.grouping(row).alias("__gr"), F.grouping(col).alias("__gc"))
    # The window runs over the small cube result only.
    denom = F.max(F.when(F.col("__gc") == 1, F.col(count_name))).over(Window.partitionBy(row, "__gr"))
    return cube.select(row, col, ((F.col("__gr") == 1) | (F.col("__gc") == 1)).alias("is_total"),
                       count_name, (F.col(count_name) / denom).alias("row_share"))


def correlations(df: DataFrame, cols: Sequence[str], target: str | None = None) -> DataFrame:
    """Pearson r of every ordered pair of distinct columns, long form.

    Each pair uses the rows where both values are present; r is null when a
    deviation is zero.  With ``target``, ``rank_vs_tip``-style ranking by |r|
    among pairs whose second column is the target is added as ``rank_vs_target``.
    """
    pairs = list(combinations(range(len(cols)), 2))
    one = df.agg(*[F.corr(F.col(cols[i]).cast("double"), F.col(cols[j]).cast("double")).alias(f"r{i}_{j}")
                   for i, j in pairs])
    rows = []
    for i, j in pairs:
        rows.append([f"'{cols[i]}'", f"'{cols[j]}'", f"r{i}_{j}"])
        rows.append([f"'{cols[j]}'", f"'{cols[i]}'", f"r{i}_{j}"])
    long = one.selectExpr(_stack(rows, ["a", "b", "r"])).withColumn("r", F.nanvl("r", F.lit(None)))
    if target is None:
        return long
    on_target = F.col("b") == target
    # Ranking runs over the handful of pair rows.
    rank = F.rank().over(Window.partitionBy(on_target).orderBy(F.abs("r").desc_nulls_last()))
    return long.withColumn("rank_vs_target", F.when(on_target, rank).cast("int"))
