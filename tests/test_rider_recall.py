"""Many naive Bayes models at once give what separate fits give."""

import numpy as np
import pandas as pd

from lodestar.operators import bagging
from lodestar.plans import rider_recall as rr
from lodestar.plans.rider_models import earlier, later
from lodestar.session import new_output_dir
from lodestar.sources.tables import read_table


def separate_recalls(known: pd.DataFrame, unseen: pd.DataFrame, models: int) -> np.ndarray:
    """Recall of models fitted one by one on plainly resampled trips."""
    random, recalls = np.random.default_rng(5), []
    known, unseen = np.stack(known["cell"]), np.stack(unseen["cell"])
    for _ in range(models):
        sample = known[random.integers(0, len(known), -(-len(known) // 4))]
        odds = np.zeros(len(unseen))
        for label, sign in ((0, -1), (1, 1)):
            own = sample[sample[:, 0] == label]
            odds += sign * np.log(len(own))
            for field in range(1, known.shape[1]):
                seen = dict(zip(*np.unique(own[:, field], return_counts=True)))
                total = len(own) + len(np.unique(known[:, field]))
                odds += sign * np.log([(seen.get(value, 0) + 1) / total for value in unseen[:, field]])
        recalls.append((odds > 0)[unseen[:, 0] == 1].mean())
    return np.array(recalls)


def test_recall_matches_separate_fits(spark, sf001, monkeypatch):
    monkeypatch.setattr(bagging, "BLOCK_CELLS", 300)
    trips, out = read_table(spark, sf001, "bike_trips"), new_output_dir(spark, "recall-test")
    found = rr.recall_of_resampled_models(trips, out, models=1_000).toPandas()
    expected = separate_recalls(rr.with_cell(earlier(trips)).toPandas(), rr.with_cell(later(trips)).toPandas(), 300)
    assert list(found["p"]) == rr.QUANTILES
    assert np.allclose(found["recall"], np.quantile(expected, rr.QUANTILES), atol=0.03)
    shares = spark.read.parquet(f"{out}/wrong_shares").toPandas()
    assert len(shares) == later(trips).count() and shares["wrong_share"].between(0, 1).all()


def test_every_sample_has_its_full_size(spark, sf0001, monkeypatch):
    monkeypatch.setattr(bagging, "BLOCK_CELLS", 20)
    cells = rr.with_cell(read_table(spark, sf0001, "bike_trips")).groupBy("cell").count().withColumnRenamed("count", "n")
    total = cells.groupBy().sum("n").first()[0]
    counts = bagging.sampled_counts(cells, 130, 0.25).where("field = 2").toPandas()
    for _, group in counts.groupby("group"):
        assert (np.stack(group["counts"]).sum(axis=0) == -(-total // 4)).all()


def test_few_trips(spark, odd):
    trips = read_table(spark, odd, "bike_trips")
    for some in (trips, earlier(trips), later(trips), trips.limit(0)):
        found = rr.recall_of_resampled_models(some, new_output_dir(spark, "recall-odd"), models=20).collect()
        assert [row["p"] for row in found] == rr.QUANTILES and all(0 <= row["recall"] <= 1 for row in found)
