"""MLlib estimators behind one calling convention, plus evaluation and scoring helpers.

Every ``fit_*`` takes a frame with a ``features`` vector and a label, fits on
the executors, and returns the fitted model; ``score_table`` reloads a saved
pipeline to score new rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LogisticRegression,
                                       MultilayerPerceptronClassifier, NaiveBayes, OneVsRest,
                                       RandomForestClassifier)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_linear(df: DataFrame, label: str = "label", reg: float = 0.0, l1_ratio: float = 0.0):
    return LinearRegression(labelCol=label, regParam=reg, elasticNetParam=l1_ratio).fit(df)


def fit_logistic(df: DataFrame, label: str = "label", reg: float = 0.0, l1_ratio: float = 0.0,
                 one_vs_rest: bool = False, weight: str | None = None):
    lr = LogisticRegression(labelCol=label, regParam=reg, elasticNetParam=l1_ratio, maxIter=200)
    if weight:
        lr = lr.setWeightCol(weight)
    return OneVsRest(classifier=lr, labelCol=label).fit(df) if one_vs_rest else lr.fit(df)


def fit_tree(df: DataFrame, label: str = "label", depth: int = 5, seed: int = 42):
    return DecisionTreeClassifier(labelCol=label, maxDepth=depth, seed=seed).fit(df)


def fit_forest(df: DataFrame, label: str = "label", task: str = "classification", trees: int = 100,
               seed: int = 42):
    cls = RandomForestClassifier if task == "classification" else RandomForestRegressor
    return cls(labelCol=label, numTrees=trees, seed=seed).fit(df)


def fit_boosted(df: DataFrame, label: str = "label", iterations: int = 50, seed: int = 42):
    return GBTClassifier(labelCol=label, maxIter=iterations, seed=seed).fit(df)


def fit_naive_bayes(df: DataFrame, label: str = "label", alpha: float = 1.0):
    """Multinomial naive Bayes over non-negative term weights."""
    return NaiveBayes(labelCol=label, smoothing=alpha, modelType="multinomial").fit(df)


def fit_mlp(df: DataFrame, layers: Sequence[int], label: str = "label", seed: int = 42):
    return MultilayerPerceptronClassifier(labelCol=label, layers=list(layers), seed=seed, maxIter=200).fit(df)


def fold_column(key: Column, folds: int, seed: int = 42) -> Column:
    """A repeatable fold number from a hash of the key."""
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(folds)).cast("int")


def cross_validate(df: DataFrame, estimator, folds: int, metric_fn, fold: str = "fold") -> list[float]:
    """Score per fold (fit on the other folds); ``metric_fn(predictions) -> float``."""
    scores = []
    for k in range(folds):
        model = estimator.fit(df.where(F.col(fold) != k))
        scores.append(metric_fn(model.transform(df.where(F.col(fold) == k))))
    return scores


def fit_bagged(df: DataFrame, estimator, replicates: int, fraction: float = 1.0, key: str = "id",
               seed: int = 42) -> list:
    """One model per Poisson bootstrap replicate, using the draw as an instance weight."""
    from lodestar.operators.sampling import bootstrap
    weighted = bootstrap(df, key, replicates, fraction, seed)
    models = []
    for r in range(replicates):
        part = weighted.where((F.col("replicate") == r) & (F.col("weight") > 0)).withColumn(
            "weight", F.col("weight").cast("double"))
        models.append(estimator.copy().setWeightCol("weight").fit(part))
    return models


def save_pipeline(model: PipelineModel, path: str) -> None:
    model.write().save(path)


def score_table(path: str, df: DataFrame, id_col: str) -> DataFrame:
    """Load a saved pipeline and emit id, predicted class and probability of class 1."""
    model = PipelineModel.load(path)
    scored = model.transform(df)
    return scored.select(id_col, F.col("prediction").cast("int").alias("prediction"),
                         vector_to_array("probability")[1].alias("probability"))


def apply_decision_rules(df: DataFrame, score: str, threshold: float, force: Column | None = None,
                         veto: Column | None = None, name: str = "decision") -> DataFrame:
    """Threshold a score, then let rules force (to 1) or veto (to 0) the positive class; veto wins."""
    decision = (F.col(score) >= threshold)
    if force is not None:
        decision = decision | F.coalesce(force, F.lit(False))
    if veto is not None:
        decision = decision & ~F.coalesce(veto, F.lit(False))
    return df.withColumn(name, decision.cast("int"))


def regression_report(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """MSE, RMSE and R squared in one aggregation."""
    resid = F.col(label) - F.col(prediction)
    m = df.agg(F.avg(resid * resid).alias("mse"), F.var_pop(label).alias("__v"))
    return m.select("mse", F.sqrt("mse").alias("rmse"), (1 - F.try_divide(F.col("mse"), F.col("__v"))).alias("r2"))


def with_residuals(df: DataFrame, label: str, prediction: str, name: str = "residual") -> DataFrame:
    """Every row with what the prediction leaves of its label."""
    return df.withColumn(name, F.col(label) - F.col(prediction))
