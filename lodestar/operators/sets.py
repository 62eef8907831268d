"""Set operations and reconciliation of two tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack by column name; columns missing from a frame are null-filled."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def distinct_rows(df: DataFrame, cols: Sequence[str | Column] | None = None) -> DataFrame:
    return df.select(*cols).distinct() if cols else df.distinct()


def dedupe(df: DataFrame, keys: Sequence[str], order: Sequence[str], keep: str = "first") -> DataFrame:
    """One row per key: the first (or last) under ``order``, via ``min``/``max`` of a struct (no sort)."""
    others = [c for c in df.columns if c not in keys and c not in order]
    pick = F.min if keep == "first" else F.max
    best = pick(F.struct(*[F.col(c) for c in list(order) + others])).alias("__b")
    return df.groupBy(*keys).agg(best).select(*keys, "__b.*").select(*df.columns)


def except_rows(left: DataFrame, right: DataFrame, all_rows: bool = False) -> DataFrame:
    """Rows of ``left`` not in ``right`` (set difference, or multiset with ``all_rows``)."""
    return left.exceptAll(right) if all_rows else left.subtract(right)


def intersect_rows(left: DataFrame, right: DataFrame, all_rows: bool = False) -> DataFrame:
    return left.intersectAll(right) if all_rows else left.intersect(right)


def union_distinct(left: DataFrame, right: DataFrame) -> DataFrame:
    return left.unionByName(right).distinct()


def reconcile(actual: DataFrame, expected: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows that differ between two tables: ``side`` is missing, extra or changed (null-safe)."""
    cols = [c for c in expected.columns if c not in keys]
    a = actual.select(*keys, *[F.col(c).alias(f"a__{c}") for c in cols]).withColumn("__a", F.lit(True))
    e = expected.select(*keys, *[F.col(c).alias(f"e__{c}") for c in cols]).withColumn("__e", F.lit(True))
    joined = a.join(e, [a[k].eqNullSafe(e[k]) for k in keys], "full")
    key_cols = [F.coalesce(a[k], e[k]).alias(k) for k in keys]
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"a__{c}").eqNullSafe(F.col(f"e__{c}"))
    side = (F.when(F.col("__a").isNull(), "missing").when(F.col("__e").isNull(), "extra")
            .when(~same, "changed"))
    return joined.select(*key_cols, side.alias("side"), *[F.col(f"a__{c}") for c in cols],
                         *[F.col(f"e__{c}") for c in cols]).where(F.col("side").isNotNull())
