"""Feature preparation: imputation, scaling, label codes, one-hot, assembly, selection, PCA."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import (PCA, RFormula, StandardScaler, StringIndexer, UnivariateFeatureSelector,
                                VarianceThresholdSelector, VectorAssembler)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def impute(train: DataFrame, apply_to: DataFrame, cols: Sequence[str], strategy: str = "mean",
           constant: float | None = None) -> DataFrame:
    """Learn a mean, median or constant per column on ``train`` and fill nulls of ``apply_to``."""
    if strategy == "constant":
        return apply_to.na.fill({c: constant for c in cols})
    agg = F.avg if strategy == "mean" else (lambda c: F.percentile(c, 0.5))
    learned = train.agg(*[agg(F.col(c)).alias(f"__{c}") for c in cols])
    out = apply_to.crossJoin(F.broadcast(learned))
    return out.withColumns({c: F.coalesce(F.col(c), F.col(f"__{c}")) for c in cols}).drop(*[f"__{c}" for c in cols])


def standardize(df: DataFrame, cols: Sequence[str], center: bool = True, ddof: int = 1) -> DataFrame:
    """Scale to unit variance (sample with ``ddof=1``, population with 0), optionally centring.

    A column without spread is only centred.
    """
    sd = F.stddev_samp if ddof == 1 else F.stddev_pop
    m = df.agg(*[F.avg(c).alias(f"__m_{c}") for c in cols], *[sd(c).alias(f"__s_{c}") for c in cols])
    out = df.crossJoin(F.broadcast(m))
    exprs = {c: ((F.col(c) - F.col(f"__m_{c}")) if center else F.col(c)) / F.coalesce(F.nullif(F.col(f"__s_{c}"), F.lit(0.0)), F.lit(1.0)) for c in cols}
    return out.withColumns(exprs).drop(*[f"__m_{c}" for c in cols], *[f"__s_{c}" for c in cols])


def index_labels(df: DataFrame, col: str, order: str = "frequency", first_seen: str | None = None) -> DataFrame:
    """Integer codes by frequency (most common 0), alphabet, or first appearance along ``first_seen``."""
    name = f"{col}_index"
    if order == "frequency":
        return StringIndexer(inputCol=col, outputCol=name, stringOrderType="frequencyDesc",
                             handleInvalid="keep").fit(df).transform(df)
    if order == "alphabet":
        return StringIndexer(inputCol=col, outputCol=name, stringOrderType="alphabetAsc",
                             handleInvalid="keep").fit(df).transform(df)
    from lodestar.operators.joins import time_units
    from lodestar.operators.window import global_running_sum

    first = df.groupBy(col).agg(F.min(first_seen).alias("__first"))
    # Levels sharing a first-seen value are numbered among themselves; the offset is
    # the number of levels seen earlier, from a bucketed running sum (no global window).
    num, _ = time_units(first, "__first")
    per = first.groupBy("__first").agg(F.count(F.lit(1)).alias("__k")).withColumn("__num", num.cast("double"))
    offsets = global_running_sum(per, "__num", ["__k"]).select(
        "__first", (F.col("cum___k") - F.col("__k")).alias("__offset"))
    within = F.row_number().over(Window.partitionBy("__first").orderBy(col)) - 1
    codes = (first.join(offsets, "__first").withColumn(name, (F.col("__offset") + within).cast("double"))
             .select(col, name))
    return df.join(codes, col, "left")


def one_hot(df: DataFrame, col: str, levels: Sequence, drop_first: bool = False) -> DataFrame:
    """Indicator columns for the given levels; an unseen level or null gives all zeros."""
    use = list(levels)[1:] if drop_first else list(levels)
    return df.withColumns({f"{col}_{v}": F.coalesce(F.col(col) == F.lit(v), F.lit(False)).cast("int") for v in use})


def assemble_features(df: DataFrame, numeric: Sequence[str] = (), formula: str | None = None,
                      label: str | None = None) -> DataFrame:
    """A ``features`` vector from numeric columns, or from an R-style formula (``y ~ a + b``)."""
    if formula is not None:
        return RFormula(formula=formula, featuresCol="features", labelCol=label or "label").fit(df).transform(df)
    return VectorAssembler(inputCols=list(numeric), outputCol="features", handleInvalid="keep").transform(df)


def select_by_variance(df: DataFrame, features: str = "features", threshold: float = 0.0) -> DataFrame:
    """Drop constant (or near-constant) features."""
    return VarianceThresholdSelector(featuresCol=features, outputCol="selected",
                                     varianceThreshold=threshold).fit(df).transform(df)


def chi2_scores(df: DataFrame, cols: Sequence[str], label: str) -> DataFrame:
    """Chi-squared score per non-negative feature from per-class sums (observed against expected)."""
    per_class = df.groupBy(label).agg(F.count(F.lit(1)).alias("__n"), *[F.sum(c).alias(c) for c in cols])
    long = per_class.unpivot([label, "__n"], list(cols), "feature", "observed")
    totals = long.groupBy("feature").agg(F.sum("observed").alias("__t"))
    n_all = per_class.agg(F.sum("__n").alias("__rows"))
    j = long.join(totals, "feature").crossJoin(F.broadcast(n_all))
    expected = F.col("__t") * F.col("__n") / F.col("__rows")
    return j.groupBy("feature").agg(F.sum(F.coalesce(F.try_divide(F.pow(F.col("observed") - expected, 2), expected), F.lit(0.0))).alias("chi2"))


def select_k_best(df: DataFrame, cols: Sequence[str], label: str, k: int, score: str = "chi2") -> list[str]:
    """Names of the k best features by chi-squared (sums per class) or ANOVA F."""
    if score == "chi2":
        scores = chi2_scores(df, cols, label)
        return [r["feature"] for r in scores.orderBy(F.col("chi2").desc(), "feature").limit(k).collect()]
    data = VectorAssembler(inputCols=list(cols), outputCol="__f").transform(df)
    sel = UnivariateFeatureSelector(featuresCol="__f", labelCol=label, selectionMode="numTopFeatures",
                                    outputCol="__s").setFeatureType("continuous").setLabelType("categorical") \
        .setSelectionThreshold(k).fit(data)
    return [cols[i] for i in sel.selectedFeatures]


def fit_pca(df: DataFrame, col: str, k: int | None = None, variance: float | None = None) -> tuple[DataFrame, list]:
    """Centre an ``array<double>`` column and project it; ``variance`` picks k by explained share."""
    vec = df.withColumn("__v", array_to_vector(col))
    centred = StandardScaler(inputCol="__v", outputCol="__c", withMean=True, withStd=False).fit(vec).transform(vec)
    dims = len(centred.select("__c").first()[0])
    model = PCA(k=dims if variance is not None else k, inputCol="__c", outputCol="__p").fit(centred)
    explained = [float(x) for x in model.explainedVariance]
    if variance is not None:
        running, k = 0.0, 0
        for e in explained:
            running += e
            k += 1
            if running >= variance:
                break
    out = model.transform(centred).withColumn("pc", F.slice(vector_to_array("__p"), 1, k))
    return out.drop("__v", "__c", "__p"), explained[:k]


def normalize_channels(df: DataFrame, col: str, channels: int, mean: Sequence[float] | None = None,
                       std: Sequence[float] | None = None) -> DataFrame:
    """Standardize each channel of flat channel-major image arrays with given or aggregated moments."""
    if mean is None or std is None:
        size = df.select(F.size(col).alias("s")).first()["s"]
        per = (df.select(F.posexplode(col).alias("i", "x"))
               .withColumn("ch", (F.col("i") / (size // channels)).cast("int")))
        moments = per.groupBy("ch").agg(F.avg("x").alias("m"), F.stddev_pop("x").alias("s")).orderBy("ch").collect()
        mean, std = [r["m"] for r in moments], [r["s"] for r in moments]
    m, s = F.array(*[F.lit(float(v)) for v in mean]), F.array(*[F.lit(float(v) or 1.0) for v in std])
    per_channel = F.size(col) / channels
    return df.withColumn(col, F.transform(col, lambda x, i: (x - m[(i / per_channel).cast("int")])
                                          / s[(i / per_channel).cast("int")]))
