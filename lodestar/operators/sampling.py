"""Sorting, limits, paging and repeatable sampling.

Randomness comes from hashes of a seed and a row key (``md5``/``xxhash64``),
so every draw is repeatable, independent of partitioning, and computable by
other engines; ``randomSplit`` and ``rand`` are avoided for that reason.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.operators.evaluation import hash_order_key, position_in_group
from lodestar.operators.window import row_index


def uniform(seed: int | str, *keys: Column) -> Column:
    """A repeatable uniform number in [0, 1) from a seed and row key."""
    h = F.conv(F.substring(F.md5(F.concat_ws(":", F.lit(str(seed)), *[k.cast("string") for k in keys])), 1, 13), 16, 10)
    return h.cast("double") / float(16 ** 13)


def sort_rows(df: DataFrame, keys: Sequence[tuple[str, bool]]) -> DataFrame:
    """Sort by several keys, ``(name, ascending)``, nulls last."""
    return df.orderBy(*[F.col(k).asc_nulls_last() if asc else F.col(k).desc_nulls_last() for k, asc in keys])


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """First k rows under an ordering (a bounded top-k, planned as TakeOrderedAndProject)."""
    return df.orderBy(*order).limit(k)


def page(df: DataFrame, order: str, offset: int, size: int, step: int = 1) -> DataFrame:
    """Rows ``offset .. offset+size`` of a numeric order column, optionally every ``step``-th."""
    idx = row_index(df, order)
    cond = (F.col("row_index") >= offset) & (F.col("row_index") < offset + size * step)
    if step > 1:
        cond = cond & ((F.col("row_index") - offset) % step == 0)
    return idx.where(cond)


def sample_rows(df: DataFrame, key: str, fraction: float | None = None, n: int | None = None,
                replace: bool = False, seed: int = 42) -> DataFrame:
    """Bernoulli sample by hash threshold, exactly ``n`` rows by hash order, or with replacement.

    With replacement each row appears ``k`` times with ``k`` drawn from a
    Poisson(``fraction``) by inverting its CDF at the row's hash.
    """
    u = uniform(seed, F.col(key))
    if n is not None and not replace:
        return df.orderBy(hash_order_key(seed, F.col(key)), key).limit(n)
    if not replace:
        return df.where(u < fraction)
    if n is not None:
        # Slightly more draws than asked for, then exactly n of them by hash.
        drawn = _poisson_copies(df, u, (n + 8 * math.sqrt(n) + 20) / max(df.count(), 1))
        return drawn.orderBy(F.xxhash64(F.lit(seed), key, "copy"), key, "copy").limit(n)
    return _poisson_copies(df, u, fraction if fraction is not None else 1.0)


def _poisson_draw(u: Column, lam: float) -> Column:
    """Inverse CDF of Poisson(lam) evaluated at u, as far as double precision tells it from 1."""
    max_k = int(lam + 12 * math.sqrt(lam) + 20)
    cdf, p, edges = 0.0, math.exp(-lam), []
    for k in range(max_k):
        cdf += p
        edges.append(cdf)
        p *= lam / (k + 1)
    return F.size(F.filter(F.array(*[F.lit(e) for e in edges]), lambda e: e <= u))


def _poisson_copies(df: DataFrame, u: Column, lam: float) -> DataFrame:
    return df.withColumn("__k", _poisson_draw(u, lam)).where(F.col("__k") > 0).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.col("__k")))).drop("__k")


def sample_stratified(df: DataFrame, key: str, strata: str, n: int, seed: int = 42) -> DataFrame:
    """Exactly ``n`` rows per stratum (all of a smaller stratum), first in hash order."""
    pos = position_in_group(df, [strata], hash_order_key(seed, F.col(key)), key)
    return pos.where(F.col("pos") < n).drop("pos", "group_size")


def balance_classes(df: DataFrame, key: str, label: str, mode: str = "under", seed: int = 42) -> DataFrame:
    """Under-sample every class to the smallest one, or over-sample to the largest (hash-drawn copies)."""
    counts = df.groupBy(label).count()
    target = counts.agg((F.min if mode == "under" else F.max)("count").alias("t"))
    if mode == "under":
        t = target.first()["t"]
        return sample_stratified(df, key, label, int(t), seed)
    sized = df.join(counts, label).crossJoin(F.broadcast(target))
    # Every row is kept once; extra copies are drawn so each class reaches about the target size.
    base = sized.withColumn("copy", F.lit(0))
    extra_rate = (F.col("t") - F.col("count")) / F.col("count")
    u = uniform(seed, F.col(key), F.lit("copy"))
    extra = sized.withColumn("__k", F.floor(extra_rate) + F.when(u < extra_rate - F.floor(extra_rate), 1).otherwise(0))
    extra = extra.where("__k > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("__k").cast("int"))))
    cols = df.columns + ["copy"]
    return base.select(*cols).unionByName(extra.select(*cols))


def split_rows(df: DataFrame, key: str, weights: Sequence[float], strata: str | None = None,
               seed: int = 42) -> DataFrame:
    """Disjoint splits by hash ranges (``split`` = 0, 1, ...), optionally exact per stratum."""
    bounds = [sum(weights[: i + 1]) / sum(weights) for i in range(len(weights))]
    if strata is None:
        u = uniform(seed, F.col(key))
        idx = F.size(F.filter(F.array(*[F.lit(b) for b in bounds[:-1]]), lambda b: b <= u))
        return df.withColumn("split", idx)
    pos = position_in_group(df, [strata], hash_order_key(seed, F.col(key)), key)
    share = (F.col("pos") + 0.5) / F.col("group_size")
    idx = F.size(F.filter(F.array(*[F.lit(b) for b in bounds[:-1]]), lambda b: b <= share))
    return pos.withColumn("split", idx).drop("pos", "group_size")


def split_with_pinned(df: DataFrame, key: str, pinned: DataFrame, share: float, seed: int = 42) -> DataFrame:
    """Keep rows already used in training (``pinned`` keys) in training and fill to ``share`` with new rows.

    The unpinned rows are drawn at ``(share * N - pinned) / (N - pinned)``.
    """
    marked = df.join(pinned.select(key).distinct().withColumn("pinned", F.lit(True)), key, "left") \
        .withColumn("pinned", F.coalesce("pinned", F.lit(False)))
    counts = marked.agg(F.count(F.lit(1)).alias("n"), F.count_if("pinned").alias("p"))
    rate = F.greatest(F.lit(0.0), (F.lit(share) * F.col("n") - F.col("p")) / (F.col("n") - F.col("p")))
    out = marked.crossJoin(F.broadcast(counts))
    train = F.col("pinned") | (uniform(seed, F.col(key)) < rate)
    return out.withColumn("split", F.when(train, "train").otherwise("test")).drop("n", "p")


def bootstrap(df: DataFrame, key: str, replicates: int, fraction: float = 1.0, seed: int = 42) -> DataFrame:
    """Poisson bootstrap: a ``weight`` per row and replicate; weight 0 rows are out of bag."""
    reps = df.withColumn("replicate", F.explode(F.sequence(F.lit(0), F.lit(replicates - 1))))
    u = uniform(seed, F.col(key), F.col("replicate"))
    return reps.withColumn("weight", _poisson_draw(u, fraction)).withColumn("out_of_bag", F.col("weight") == 0)
