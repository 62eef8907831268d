"""Rider models on trips they have not seen."""

import numpy as np

from lodestar.plans import rider_models as rm
from lodestar.session import new_output_dir
from lodestar.sources.tables import read_table


def test_saved_model_scores_every_new_trip(spark, sf001):
    trips = read_table(spark, sf001, "bike_trips")
    scores = rm.score_new_rides(spark, sf001).toPandas()
    truth = rm.later(trips).select("trip_id", "subscriber_type").toPandas()
    both = scores.merge(truth, on="trip_id")
    assert len(scores) == len(both) == len(truth)
    positive = both["subscriber_type"] == "Subscriber"
    ranks = both["probability"].rank()
    auc = (ranks[positive].sum() - positive.sum() * (positive.sum() + 1) / 2) / (positive.sum() * (~positive).sum())
    assert auc > 0.75


def test_score_depends_on_the_trip_alone(spark, sf0001):
    trips, path = read_table(spark, sf0001, "bike_trips"), new_output_dir(spark, "rider-test")
    rm.save_rider_model(rm.earlier(trips), path)
    odd = spark.createDataFrame([(-1,)], "trip_id long")
    for name, kind in trips.drop("trip_id").dtypes:
        odd = odd.selectExpr("*", f"CAST(NULL AS {kind}) AS {name}")
    some = rm.later(trips).limit(3).unionByName(odd).persist()
    together = {r["trip_id"]: r["probability"] for r in rm.score_rides(some, path).collect()}
    assert len(together) == 4 and None not in together.values()
    for trip in together:
        assert rm.score_rides(some.where(f"trip_id = {trip}"), path).first()["probability"] == together[trip]


def test_areas_follow_from_the_points(spark, sf0001):
    out = new_output_dir(spark, "rider-comparison")
    points = rm.tune_and_compare(read_table(spark, sf0001, "bike_trips"), out).toPandas()
    assert set(points["model"]) == set(rm.CLASSIFIERS)
    for _, curve in points.sort_values("threshold", ascending=False).groupby("model"):
        tpr, fpr = np.append(0, curve["tpr"]), np.append(0, curve["fpr"])
        precision = np.append(curve["precision"].iloc[0], curve["precision"])
        assert np.isclose(np.trapezoid(tpr, fpr), curve["auc"].iloc[0]) and tpr[-1] == fpr[-1] == 1
        assert np.isclose(np.trapezoid(precision, tpr), curve["pr_area"].iloc[0])
    assert spark.read.parquet(f"{out}/trials").count() == len(rm.CLASSIFIERS) * rm.SETTINGS_PER_MODEL
