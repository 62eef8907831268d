"""Aggregations: whole-table metrics, grouped metrics with filters, quantiles, counts,
contingency tables with margins, box summaries and time buckets.

All are ``groupBy``/``agg`` plans, so Spark combines partial aggregates on the
map side before shuffling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.operators.joins import join_groups

_METRICS = {
    "count": lambda c: F.count(c), "sum": lambda c: F.sum(c), "min": lambda c: F.min(c),
    "max": lambda c: F.max(c), "mean": lambda c: F.avg(c), "var": lambda c: F.var_samp(c),
    "var_pop": lambda c: F.var_pop(c), "std": lambda c: F.stddev_samp(c), "std_pop": lambda c: F.stddev_pop(c),
    "median": lambda c: F.percentile(c, 0.5), "nunique": lambda c: F.count_distinct(c),
}


def _metric_cols(metrics: dict[str, Sequence[str]]) -> list[Column]:
    return [_METRICS[m](F.col(c)).alias(f"{m}_{c}") for c, ms in metrics.items() for m in ms]


def aggregate(df: DataFrame, metrics: dict[str, Sequence[str]]) -> DataFrame:
    """Whole-table metrics; ``var``/``std`` are sample forms, ``*_pop`` population forms."""
    return df.agg(*_metric_cols(metrics))


def group_aggregate(df: DataFrame, keys: Sequence[str], metrics: dict[str, Sequence[str]],
                    having: Column | str | None = None) -> DataFrame:
    out = df.groupBy(*keys).agg(*_metric_cols(metrics))
    return out.where(having) if having is not None else out


def group_quantiles(df: DataFrame, keys: Sequence[str], col: str, probs: Sequence[float],
                    exact: bool = True, accuracy: int = 10_000) -> DataFrame:
    """Linearly interpolated quantiles per group (``exact``) or ``percentile_approx``."""
    q = (F.percentile(F.col(col), list(probs)) if exact else F.percentile_approx(F.col(col), list(probs), accuracy))
    out = df.groupBy(*keys).agg(q.alias("__q"))
    return out.select(*keys, *[F.col("__q")[i].alias(f"q{int(round(p * 100)):02d}") for i, p in enumerate(probs)])


def count_distinct(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(*[F.count_distinct(c).alias(f"distinct_{c}") for c in cols])


def group_collect(df: DataFrame, keys: Sequence[str], col: str, order: str | None = None,
                  sep: str | None = None) -> DataFrame:
    """Values per key as an ordered list, or joined into a string with ``sep``.

    Each group's list is held in one task, so use it for bounded groups only.
    """
    if order:
        items = F.transform(F.sort_array(F.collect_list(F.struct(F.col(order), F.col(col)))), lambda s: s[col])
    else:
        items = F.sort_array(F.collect_list(col))
    out = df.groupBy(*keys).agg(items.alias(col))
    return out.withColumn(col, F.array_join(col, sep)) if sep is not None else out


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Frequencies, most common first (ties by value)."""
    return df.groupBy(*cols).count().orderBy(F.col("count").desc(), *cols)


def crosstab(df: DataFrame, rows: str, cols: str, normalize: str | None = None,
             levels: Sequence | None = None) -> DataFrame:
    """Zero-filled contingency counts (``groupBy().pivot()``), or row shares with ``normalize='index'``
    (null for a row without any of the levels)."""
    pivot = df.groupBy(rows).pivot(cols, list(levels) if levels else None).count().na.fill(0)
    if normalize != "index":
        return pivot
    value_cols = [c for c in pivot.columns if c != rows]
    total = sum((F.col(f"`{c}`") for c in value_cols), F.lit(0))
    return pivot.select(rows, *[F.try_divide(F.col(f"`{c}`"), total).alias(c) for c in value_cols])


def with_margins(df: DataFrame, keys: Sequence[str], metrics: dict[str, Sequence[str]]) -> DataFrame:
    """Metrics for every subset of keys (``cube``); ``grouping_id`` tells totals apart."""
    return df.cube(*keys).agg(*_metric_cols(metrics), F.grouping_id().alias("grouping_id"))


def box_summary(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers (most extreme values inside the fences), mean and outlier count.

    Rows are first counted by distinct value, so a group with most of the rows weighs no more in
    the join with its quartiles than it has different values.
    """
    keys, x, n = list(by), F.col(col), F.col("__n")
    counted = df.groupBy(*keys, col).agg(F.count(F.lit(1)).alias("__n"))
    q = counted.where(x.isNotNull()).groupBy(*keys).agg(
        F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), n).alias("__q"),
        (F.sum(x * n) / F.sum(n)).alias("mean"))
    q = q.select(*keys, F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("median"),
                 F.col("__q")[2].alias("q3"), "mean")
    lo = F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))
    hi = F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    joined = join_groups(counted, q, keys) if keys else counted.crossJoin(F.broadcast(q))
    inside = (x >= lo) & (x <= hi)
    return joined.groupBy(*keys, "q1", "median", "q3", "mean").agg(
        F.min(F.when(inside, x)).alias("whisker_low"), F.max(F.when(inside, x)).alias("whisker_high"),
        F.sum(F.when(~inside, n).otherwise(0)).alias("outliers"))


def resample(df: DataFrame, ts: str, every: str, by: Sequence[str], metrics: dict[str, Sequence[str]],
             calendar: bool = False) -> DataFrame:
    """Aggregate into fixed windows (``'15 minutes'``) or calendar units (``'month'`` with ``calendar``)."""
    bucket = F.date_trunc(every, F.col(ts)) if calendar else F.window(F.col(ts), every).start
    return df.groupBy(*by, bucket.alias("bucket")).agg(*_metric_cols(metrics))


def with_group_stat(df: DataFrame, col: str, by: Sequence[str], stat: str = "share") -> DataFrame:
    """Share of the group total, group mean or group deviation on every row.

    Computed as a grouped aggregate joined back (partial aggregation, and a
    broadcast when the group table is small), not a window, so a very large
    group is not gathered into one task.
    """
    agg = {"share": F.sum(col), "mean": F.avg(col), "std": F.stddev_samp(col)}[stat]
    # Fresh column identities for the group side, which is derived from ``df``.
    groups = df.groupBy(*by).agg(agg.alias("__g")).select(*[F.col(k).alias(k) for k in by], "__g")
    on = [df[k].eqNullSafe(groups[k]) for k in by]
    joined = df.join(groups, on, "left").select(*[df[c] for c in df.columns], groups["__g"])
    value = F.try_divide(F.col(col), F.col("__g")) if stat == "share" else F.col("__g")
    return joined.withColumn(f"{col}_{stat}", value).drop("__g")


def histogram(df: DataFrame, col: str, bins: int = 30, by: Sequence[str] = (), log: bool = False) -> DataFrame:
    """Equal-width bins from each group's minimum to maximum (the last bin closed).

    Per group and bin: ``lo``, ``hi``, count, density and cumulative share,
    empty bins included, plus ``modal`` marking the fullest bin.  With ``log``
    the bins are equal-width in log10 of positive values.  A constant column
    fills the first bin, and its density is null.
    """
    from pyspark.sql import Window

    keys = list(by)
    x = F.log10(F.col(col)) if log else F.col(col)
    data = df.select(*keys, x.alias("__x")).where(F.col("__x").isNotNull())
    stats = data.groupBy(*keys).agg(F.min("__x").alias("__lo"), F.max("__x").alias("__hi"),
                                    F.count(F.lit(1)).alias("__n"))
    width = (F.col("__hi") - F.col("__lo")) / bins
    joined = join_groups(data, stats, keys) if keys else data.crossJoin(F.broadcast(stats))
    idx = F.least(F.coalesce(F.floor(F.try_divide(F.col("__x") - F.col("__lo"), width)), F.lit(0)).cast("int"), F.lit(bins - 1))
    counts = joined.groupBy(*keys, idx.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = stats.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    cells = join_groups(grid, counts, [*keys, "bin"], "left").withColumn("n", F.coalesce("n", F.lit(0)))
    w = Window.partitionBy(*keys).orderBy("bin")
    lo = F.col("__lo") + F.col("bin") * width
    hi = F.col("__lo") + (F.col("bin") + 1) * width
    out = cells.select(
        *keys, "bin", (F.pow(10.0, lo) if log else lo).alias("lo"), (F.pow(10.0, hi) if log else hi).alias("hi"),
        F.col("n").cast("bigint").alias("count"), F.try_divide("n", F.col("__n") * width).alias("density"),
        (F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, 0)) / F.col("__n")).alias("cumulative_share"),
        (F.col("n") == F.max("n").over(Window.partitionBy(*keys))).alias("modal"))
    return out
