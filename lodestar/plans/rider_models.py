"""Models of who rides a shared bike: subscribers or casual customers.

Every model learns from trips that started before ``SPLIT`` and is judged on the later ones.
"""

from __future__ import annotations

import json
from functools import partial

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.plans.trips import curve_points
from lodestar.session import new_output_dir
from lodestar.sources.tables import read_table

SPLIT = "2024-07-01"
FOLDS = 5
SETTINGS_PER_MODEL = 3

#: The classifiers, and how their settings are drawn.
CLASSIFIERS = {
    "logistic_regression": (partial(LogisticRegression, maxIter=30), {
        "regParam": lambda draw: float(10 ** draw.uniform(-5, -1)), "elasticNetParam": lambda draw: float(draw.uniform())}),
    "random_forest": (partial(RandomForestClassifier, seed=1), {
        "numTrees": lambda draw: int(draw.integers(10, 31)), "maxDepth": lambda draw: int(draw.integers(4, 10))}),
    "naive_bayes": (NaiveBayes, {"smoothing": lambda draw: float(10 ** draw.uniform(-2, 1))}),
}


def trip_features() -> Pipeline:
    """Features from a trip's own columns; a missing or unseen value is a category of its own."""
    categories = ["start_hour", "start_weekday", "from_terminal", "to_terminal", "minutes"]
    steps = ", ".join(f"string({value}) AS {name}" for name, value in zip(categories, [
        "hour(start_date)", "weekday(start_date)", "start_terminal", "coalesce(end_terminal, -1)",
        "least(floor(log2(1 + greatest(coalesce(duration, 0), 0)) * 2), 40)"]))
    return Pipeline(stages=[
        SQLTransformer(statement=f"SELECT *, {steps} FROM __THIS__"),
        StringIndexer(inputCols=categories, outputCols=[f"{c}_code" for c in categories], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}_code" for c in categories], outputCols=[f"{c}_flags" for c in categories],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=[f"{c}_flags" for c in categories], outputCol="features")])


def with_label(trips: DataFrame) -> DataFrame:
    return trips.withColumn("label", F.coalesce(F.col("subscriber_type") == "Subscriber", F.lit(False)).cast("double"))


def earlier(trips: DataFrame) -> DataFrame:
    return trips.where(F.col("start_date") < F.lit(SPLIT).cast("timestamp_ntz"))


def later(trips: DataFrame) -> DataFrame:
    """All trips that ``earlier`` leaves, also those without a start."""
    return trips.where(F.coalesce(F.col("start_date") >= F.lit(SPLIT).cast("timestamp_ntz"), F.lit(True)))


def save_rider_model(trips: DataFrame, path: str) -> None:
    """Fit the rider type on labelled trips, and save the model with its feature preparation."""
    steps = Pipeline(stages=[*trip_features().getStages(), LogisticRegression(maxIter=50, regParam=1e-4)])
    steps.fit(with_label(trips)).write().save(path)


def score_rides(trips: DataFrame, model_path: str) -> DataFrame:
    """Rider type of every trip by a saved model: trip_id, probability of a subscriber, predicted."""
    scored = PipelineModel.load(model_path).transform(trips.drop("subscriber_type"))
    return scored.select("trip_id", vector_to_array("probability")[1].alias("probability")).withColumn(
        "predicted", F.when(F.col("probability") >= 0.5, "Subscriber").otherwise("Customer"))


def draw_settings(name: str, number: int, seed: int = 1) -> list[dict]:
    """``number`` random settings of a classifier."""
    draw = np.random.default_rng([seed, *name.encode()])
    return [{setting: choose(draw) for setting, choose in CLASSIFIERS[name][1].items()} for _ in range(number)]


def tune_and_compare(trips: DataFrame, out_dir: str) -> DataFrame:
    """ROC and precision-recall points of each kind of classifier on later trips.

    Settings are drawn at random and judged by cross-validation over the same folds for all.  Every tried
    setting goes to ``out_dir/trials``, and the best model with its feature preparation to ``out_dir/best``.
    """
    spark = trips.sparkSession
    known, unseen = with_label(earlier(trips)), with_label(later(trips))
    features = trip_features().fit(known)
    fold = F.pmod(F.xxhash64("trip_id"), F.lit(FOLDS)).cast("int")
    learn = features.transform(known).select("features", "label", fold.alias("fold")).persist()
    test = features.transform(unseen).select("features", "label").persist()
    judge = BinaryClassificationEvaluator()
    trials, fitted, curves = [], {}, []
    for name, (kind, _) in CLASSIFIERS.items():
        classifier = kind()
        settings = draw_settings(name, SETTINGS_PER_MODEL)
        grid = [{classifier.getParam(key): value for key, value in setting.items()} for setting in settings]
        search = CrossValidator(estimator=classifier, estimatorParamMaps=grid, evaluator=judge, numFolds=FOLDS,
                                foldCol="fold", parallelism=4).fit(learn)
        trials += [(name, json.dumps(setting), float(score)) for setting, score in zip(settings, search.avgMetrics)]
        fitted[name] = (max(search.avgMetrics), search.bestModel)
        scored = search.bestModel.transform(test).select("label", vector_to_array("probability")[1].alias("score"))
        points = curve_points(scored, F.col("label") == 1, F.col("score"))
        areas = points.agg(F.sum(F.col("fpr_step") * (F.col("tpr") + F.col("tpr_before")) / 2).alias("auc"),
                           F.sum(F.col("tpr_step") * (F.col("precision") + F.col("precision_before")) / 2).alias("pr_area"))
        curves.append(points.crossJoin(F.broadcast(areas)).select(
            F.lit(name).alias("model"), "threshold", "tpr", "fpr", "precision", "auc", "pr_area"))
    spark.createDataFrame(trials, "model string, settings string, cross_validated_auc double").write.parquet(f"{out_dir}/trials")
    best = max(fitted.values(), key=lambda pair: pair[0])[1]
    PipelineModel([*features.stages, best]).write().save(f"{out_dir}/best")
    union = curves[0]
    for curve in curves[1:]:
        union = union.unionByName(curve)
    return union


def score_new_rides(spark: SparkSession, root: str) -> DataFrame:
    """Fit and save a model on earlier trips, then score the later ones with what was saved."""
    out, trips = new_output_dir(spark, "rider-model"), read_table(spark, root, "bike_trips")
    save_rider_model(earlier(trips), f"{out}/model")
    score_rides(later(trips), f"{out}/model").write.parquet(f"{out}/scores")
    return spark.read.parquet(f"{out}/scores")


def compare_rider_models(spark: SparkSession, root: str) -> DataFrame:
    return tune_and_compare(read_table(spark, root, "bike_trips"), new_output_dir(spark, "rider-comparison"))
