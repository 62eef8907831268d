"""Window computations that stay partitioned at scale.

``global_running_sum`` never uses an unpartitioned window over the data: rows
are cut into ordered range buckets, each bucket is scanned on its own, and a
scan over one row per bucket supplies the offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.operators.joins import join_groups
from lodestar.session import checkpoint_root


def rank_ties_max(partition: Sequence[str | Column], order: Column) -> Column:
    """Rank = number of rows at least as good, so ties share the worst rank.

    ``order`` must be a descending sort; this is a ``count`` over a range frame
    ending at the current value, not ``rank`` (best) or ``dense_rank``.
    """
    w = Window.partitionBy(*partition).orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return F.count(F.lit(1)).over(w)


def _in_ranges(df: DataFrame, order: Sequence[Column], buckets: int | None = None) -> DataFrame:
    """Rows written once in ranges of ``order`` with similar row counts, numbered by ``__range``."""
    checkpoint_root(df.sparkSession)
    return df.repartitionByRange(*([buckets] if buckets else []), *order).withColumn("__range", F.spark_partition_id()).checkpoint()


def global_running_sum(df: DataFrame, order_col: str, sum_cols: Sequence[str], *, descending: bool = False,
                       buckets: int | None = None) -> DataFrame:
    """Inclusive running sums of ``sum_cols`` along ``order_col`` over the whole frame.

    ``order_col`` must have unique values (aggregate first).  Each range of the order is summed on its own
    and moved up by the ranges before it; ``buckets`` sets how many there are.  Adds ``cum_<col>`` columns.
    """
    order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    ranges = _in_ranges(df, [order], buckets)
    totals = ranges.groupBy("__range").agg(*[F.sum(c).alias(f"__t_{c}") for c in sum_cols])
    # One row per range.
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("__range", *[F.coalesce(F.sum(f"__t_{c}").over(before), F.lit(0)).alias(f"__o_{c}")
                                         for c in sum_cols])
    inside = Window.partitionBy("__range").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scanned = ranges.select("*", *[F.sum(c).over(inside).alias(f"__in_{c}") for c in sum_cols])
    return scanned.join(F.broadcast(offsets), "__range").select(
        *df.columns, *[(F.col(f"__in_{c}") + F.col(f"__o_{c}")).alias(f"cum_{c}") for c in sum_cols])


def lag_diff_days(partition: Sequence[str], order: Sequence[Column], date_col: str) -> Column:
    """Days since the previous row's date in the partition; null for the first row."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return F.datediff(F.col(date_col), F.lag(date_col).over(w))


def rank_in_group(df: DataFrame, by: Sequence[str], order: Column, n: int | None = None,
                  ties: str = "max") -> DataFrame:
    """Top-n per group.  ``ties='max'``: rank = rows at least as good (ties share the worst rank,
    and a tie across the cut-off drops whole); ``'first'``: row number."""
    if ties == "max":
        rank = rank_ties_max(by, order)
    else:
        rank = F.row_number().over(Window.partitionBy(*by).orderBy(order))
    out = df.withColumn("rank", rank)
    return out.where(F.col("rank") <= n) if n is not None else out


def row_index(df: DataFrame, order: str, buckets: int | None = None) -> DataFrame:
    """Dense 0-based index along a numeric ``order`` column (unique values), without a global window."""
    counted = df.withColumn("__one", F.lit(1))
    out = global_running_sum(counted, order, ["__one"], buckets=buckets)
    return out.withColumn("row_index", F.col("cum___one") - 1).drop("__one", "cum___one")


def place_in_order(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Number all rows from 1 in a total ``order``, without one window over all of them.

    Rows are written once in ranges of that order; each range is numbered on from the ranges before it.
    """
    ranges = _in_ranges(df, order)
    sizes = ranges.groupBy("__range").agg(F.count(F.lit(1)).alias("__size"))
    # One row per range.
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("__range", F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__start"))
    inside = F.row_number().over(Window.partitionBy("__range").orderBy(*order))
    return ranges.join(F.broadcast(starts), "__range").withColumn(name, F.col("__start") + inside).drop("__range", "__start")


def lag_diff(df: DataFrame, col: str, by: Sequence[str], order: Sequence[str], first: str = "null") -> DataFrame:
    """Difference from the previous row in the group; the first row gets null (or 0 with ``first='zero'``)."""
    w = Window.partitionBy(*by).orderBy(*order)
    diff = F.col(col) - F.lag(col).over(w)
    return df.withColumn(f"{col}_diff", F.coalesce(diff, F.lit(0)) if first == "zero" else diff)


def first_last(df: DataFrame, col: str, by: Sequence[str], order: str) -> DataFrame:
    """First and last value of the group (by ``order``) and their span, on every row."""
    grp = df.groupBy(*by).agg(F.min_by(col, order).alias(f"first_{col}"), F.max_by(col, order).alias(f"last_{col}"))
    out = join_groups(df, grp, by, "left")
    return out.withColumn(f"span_{col}", F.col(f"last_{col}") - F.col(f"first_{col}"))


def running_total(df: DataFrame, col: str, by: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Inclusive cumulative sum per group in ``order`` (a tie-breaking order makes it deterministic)."""
    w = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(f"running_{col}", F.sum(col).over(w))


def rolling_mean(df: DataFrame, col: str, by: Sequence[str], order: Sequence[str], k: int) -> DataFrame:
    """Centred moving average over k rows; null near the edges where the window is incomplete."""
    before, after = (k - 1) // 2, k // 2
    w = Window.partitionBy(*by).orderBy(*order).rowsBetween(-before, after)
    return df.withColumn(f"rolling_{col}", F.when(F.count(F.lit(1)).over(w) == k, F.avg(col).over(w)))


def bucketed_lag(df: DataFrame, key: Sequence[str], order: Sequence[str], value: str, bucket: Column,
                 name: str = "prev") -> DataFrame:
    """The previous row's ``value`` per key under ``order``, without one window per key.

    Rows are cut into (key, bucket) ranges; ``bucket`` must not decrease along
    ``order`` (a year of a date, for example).  Inside a bucket ``lag`` gives
    the answer; the first row of a bucket takes the last row of the nearest
    earlier bucket, found by a scan over one row per (key, bucket).  A hot key
    is spread over its buckets.
    """
    key, order = list(key), list(order)
    b = df.withColumn("__b", bucket)
    inner = Window.partitionBy(*key, "__b").orderBy(*order)
    lagged = b.withColumn(name, F.lag(value).over(inner))
    last = (b.groupBy(*key, "__b").agg(F.max(F.struct(*[F.col(c) for c in order], F.col(value).alias("__v")))
                                       .alias("__last")))
    earlier = Window.partitionBy(*key).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    carry = last.select(*[F.col(k).alias(k) for k in key], F.col("__b").alias("__b"),
                        F.last(F.col("__last.__v"), ignorenulls=True).over(earlier).alias("__carry"))
    on = [lagged[k].eqNullSafe(carry[k]) for k in key] + [lagged["__b"] == carry["__b"]]
    lagged = lagged.withColumn("__first", F.row_number().over(inner) == 1)
    joined = lagged.join(carry, on, "left")
    out = joined.select(*[lagged[c] for c in df.columns], lagged[name], lagged["__first"], carry["__carry"])
    # Only a bucket's first row lacks a previous row inside the bucket.
    out = out.withColumn(name, F.when(F.col("__first"), F.col("__carry")).otherwise(F.col(name)))
    return out.drop("__carry", "__first")
