"""Classifier evaluation: confusion-based reports, repeatable splits, bootstrap metrics."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def classification_report(df: DataFrame, label: str, prediction: str, classes: Sequence[int]) -> DataFrame:
    """Per class: tp, fp, fn, precision, recall, F1, support, and overall accuracy.

    A null label or prediction never equals a class.  The data is reduced to
    the confusion counts first; everything after that is on a few rows.
    """
    conf = df.groupBy(F.col(label).alias("l"), F.col(prediction).alias("p")).agg(F.count(F.lit(1)).alias("n"))
    hit = F.col("l").eqNullSafe(F.col("p"))
    contrib = conf.select(F.inline(F.array(
        F.struct(F.col("l").alias("class"), F.when(hit, F.col("n")).otherwise(0).alias("tp"),
                 F.lit(0).cast("bigint").alias("fp"), F.when(~hit, F.col("n")).otherwise(0).alias("fn"),
                 F.col("n").alias("support")),
        F.struct(F.col("p").alias("class"), F.lit(0).cast("bigint").alias("tp"),
                 F.when(~hit, F.col("n")).otherwise(0).alias("fp"), F.lit(0).cast("bigint").alias("fn"),
                 F.lit(0).cast("bigint").alias("support")))))
    per = contrib.groupBy("class").agg(*[F.sum(c).cast("bigint").alias(c) for c in ("tp", "fp", "fn", "support")])
    spark = df.sparkSession
    wanted = spark.createDataFrame([(int(c),) for c in classes], "class int")
    acc = conf.agg((F.try_divide(F.sum(F.when(F.col("l") == F.col("p"), F.col("n")).otherwise(0)), F.sum("n"))).alias("accuracy"))
    rows = wanted.join(per, "class", "left").na.fill(0, ["tp", "fp", "fn", "support"]).crossJoin(F.broadcast(acc))
    precision = F.try_divide(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = F.try_divide(F.col("tp"), F.col("tp") + F.col("fn"))
    out = rows.select("class", "tp", "fp", "fn", precision.cast("double").alias("precision"),
                      recall.cast("double").alias("recall"), "support", "accuracy")
    f1 = F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return out.select("class", "tp", "fp", "fn", "precision", "recall", f1.alias("f1"), "support", "accuracy")


def hash_order_key(seed: int | str, key: Column) -> Column:
    """``md5('<seed>:' || key)``: a repeatable pseudo-random order both Spark and SQL engines compute."""
    return F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))


def position_in_group(df: DataFrame, group: Sequence[str], order_key: Column, tiebreak: str,
                      prefix_chars: int = 4) -> DataFrame:
    """0-based position of each row within its group under ``(order_key, tiebreak)``.

    ``order_key`` is a hex digest; its first ``prefix_chars`` characters cut
    each group into up to 16**prefix_chars range buckets.  Rows are numbered
    within a bucket and shifted by the sizes of the earlier buckets, so a
    large group is spread over many tasks instead of one window partition.
    Adds ``pos`` and ``group_size``.
    """
    group = list(group)
    keyed = df.withColumn("__k", order_key).withColumn("__b", F.substring("__k", 1, prefix_chars))
    sizes = keyed.groupBy(*group, "__b").agg(F.count(F.lit(1)).alias("__nb"))
    earlier = Window.partitionBy(*group).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group)
    offsets = sizes.select(*group, "__b", F.coalesce(F.sum("__nb").over(earlier), F.lit(0)).alias("__off"),
                           F.sum("__nb").over(whole).alias("group_size"))
    inner = Window.partitionBy(*group, "__b").orderBy("__k", tiebreak)
    numbered = keyed.withColumn("__i", F.row_number().over(inner) - 1)
    on = [numbered[g].eqNullSafe(offsets[g]) for g in group] + [numbered["__b"] == offsets["__b"]]
    joined = numbered.join(offsets, on)
    return joined.select(*[numbered[c] for c in df.columns],
                         (F.col("__i") + F.col("__off")).alias("pos"), F.col("group_size"))


def stratified_split(df: DataFrame, key: str, stratum: str, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """``split`` = test for the first ``round(test_share * size)`` rows of each stratum in hash order."""
    pos = position_in_group(df, [stratum], hash_order_key(seed, F.col(key)), key)
    is_test = F.col("pos") < F.round(F.lit(test_share) * F.col("group_size"))
    return pos.withColumn("split", F.when(is_test, "test").otherwise("train")).drop("pos", "group_size")


def _replicate_recalls(counts: pd.DataFrame, replicates: int, seed: int) -> np.ndarray:
    tp, fn, n = (int(counts[c].iloc[0]) for c in ("tp", "fn", "n"))
    out = np.empty(replicates)
    probs = np.array([tp, fn, n - tp - fn], dtype=float) / max(n, 1)
    for r in range(replicates):
        rng = np.random.default_rng([seed, r])
        draw = rng.multinomial(n, probs) if n else np.zeros(3, dtype=int)
        pos = draw[0] + draw[1]
        out[r] = draw[0] / pos if pos else 1.0
    return out


def bootstrap_recall(df: DataFrame, label: Column, prediction: Column, replicates: int = 200,
                     probs: Sequence[float] = (0.05, 0.5, 0.95), seed: int = 42) -> DataFrame:
    """Quantiles of recall over bootstrap replicates of the whole table.

    A with-replacement sample of n rows only changes how many rows fall in each
    (label, prediction) cell, so each replicate is one multinomial draw from
    the cell counts: exact bootstrap, with work independent of the row count.
    Recall is 1 for a replicate without positives.
    """
    cells = df.agg(F.count_if(label.eqNullSafe(F.lit(1)) & prediction.eqNullSafe(F.lit(1))).alias("tp"),
                   F.count_if(label.eqNullSafe(F.lit(1)) & ~prediction.eqNullSafe(F.lit(1))).alias("fn"),
                   F.count(F.lit(1)).alias("n"))

    def draw(batches):
        for pdf in batches:
            if len(pdf):
                yield pd.DataFrame({"replicate": np.arange(replicates),
                                    "recall": _replicate_recalls(pdf, replicates, seed)})

    recalls = cells.coalesce(1).mapInPandas(draw, "replicate long, recall double")
    q = recalls.agg(F.percentile("recall", list(probs)).alias("q"))
    return q.select(F.posexplode("q").alias("i", "recall")).select(
        F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("i") + 1).alias("p"), "recall")
