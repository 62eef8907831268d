"""Thousands of naive Bayes models on resampled rows, all from one grouped count.

Rows that agree in class and in every field form a cell.  A model's sample is drawn as counts per
cell, block of cells by block: each block works out its own share of the draws by halving the range of
blocks, so no task and no driver ever holds a whole sample.  Sums of those counts are all that a naive
Bayes model needs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_CELLS = 20_000
#: Models that one task handles together.
MODELS_PER_GROUP = 100


def blocked(cells: DataFrame) -> tuple[DataFrame, int]:
    """Cells with a block number, and the number of blocks."""
    blocks = max(1, -(-cells.count() // BLOCK_CELLS))
    return cells.withColumn("block", F.pmod(F.xxhash64("cell"), F.lit(blocks)).cast("int")), blocks


def draws_in_block(block: int, rows_before: np.ndarray, draws: int, models: range, seed: int) -> np.ndarray:
    """How many of each model's ``draws`` fall into a block; over all blocks they add up to ``draws``.

    ``rows_before`` holds the running sum of rows, from 0 to the total.
    """
    counts = np.full(len(models), draws)
    low, high = 0, len(rows_before) - 1
    while high - low > 1:
        middle = (low + high) // 2
        share = (rows_before[middle] - rows_before[low]) / (rows_before[high] - rows_before[low])
        left = np.random.default_rng([seed, models.start, low, high]).binomial(counts, share)
        counts, low, high = (left, low, middle) if block < middle else (counts - left, middle, high)
    return counts


def _sampler(rows_before: np.ndarray, draws: int, models: int, seed: int) -> Callable:
    def sample(cells: pd.DataFrame) -> pd.DataFrame:
        # The same order of cells gives the same sample when a task runs again.
        cells = cells.assign(key=cells["cell"].map(tuple)).sort_values("key")
        values, block, group = np.stack(cells["cell"]), int(cells["block"].iloc[0]), int(cells["group"].iloc[0])
        members = range(group * MODELS_PER_GROUP, min(models, (group + 1) * MODELS_PER_GROUP))
        random = np.random.default_rng([seed, members.start, block])
        share = cells["n"].to_numpy() / cells["n"].sum()
        drawn = random.multinomial(draws_in_block(block, rows_before, draws, members, seed), share)
        parts = []
        for field in range(1, values.shape[1]):
            keys, place = np.unique(values[:, [0, field]], axis=0, return_inverse=True)
            order = np.argsort(place.ravel(), kind="stable")
            starts = np.searchsorted(place.ravel()[order], np.arange(len(keys)))
            sums = np.add.reduceat(drawn[:, order], starts, axis=1).T
            parts.append(pd.DataFrame({"group": group, "field": field, "value": keys[:, 1], "positive": keys[:, 0],
                                       "counts": list(sums.astype(float))}))
        return pd.concat(parts)
    return sample


def sampled_counts(cells: DataFrame, models: int, share: float, seed: int = 1) -> DataFrame:
    """For each group of models, field, value and class: how often the value stands in each model's sample.

    Every sample takes ``share`` of the number of rows (rounded up), with replacement.  ``cells`` has the columns
    ``cell`` (array of the class, 0 or 1, and the fields' values) and ``n`` (rows).
    """
    parts, blocks = blocked(cells)
    sizes = np.zeros(blocks, np.int64)
    for row in parts.groupBy("block").agg(F.sum("n").alias("n")).toLocalIterator():
        sizes[row["block"]] = row["n"]
    rows_before = np.concatenate([[0], np.cumsum(sizes)])
    groups = -(-models // MODELS_PER_GROUP)
    work = parts.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    sampled = work.groupBy("group", "block").applyInPandas(
        _sampler(rows_before, int(np.ceil(rows_before[-1] * share)), models, seed),
        "group int, field int, value long, positive long, counts array<double>")
    return (sampled.groupBy("group", "field", "value", "positive")
            .agg(vector_to_array(Summarizer.sum(array_to_vector("counts"))).alias("counts")))


def log_odds(model: pd.DataFrame, values: np.ndarray) -> np.ndarray:
    """For every row of field values and every model: log odds of the positive class.

    Values count one more than they were drawn; a class that a sample lacks is never predicted.
    """
    counts = np.stack(model["counts"])
    field, positive = model["field"].to_numpy(), model["positive"].to_numpy() == 1
    size = [counts[(field == 1) & of_class].sum(axis=0) for of_class in (~positive, positive)]
    with np.errstate(divide="ignore", invalid="ignore"):
        odds = np.tile(np.log(size[1]) - np.log(size[0]), (len(values), 1))
    for i in range(values.shape[1]):
        mine = field == i + 1
        known, place = np.unique(model["value"].to_numpy()[mine], return_inverse=True)
        at = np.minimum(np.searchsorted(known, values[:, i]), len(known) - 1)
        at = np.where(known[at] == values[:, i], at, len(known))
        for of_class, n, sign in ((~positive[mine], size[0], -1), (positive[mine], size[1], 1)):
            table = np.zeros((len(known) + 1, counts.shape[1]))
            table[place[of_class]] = counts[mine][of_class]
            odds += sign * np.log((table + 1) / (n + len(known)))[at]
    return np.where(np.isnan(odds), -np.inf, odds)


def _judge(model: pd.DataFrame, cells: pd.DataFrame) -> pd.DataFrame:
    if not len(cells) or not len(model):
        return pd.DataFrame({"cell": [], "model": [], "n": []}, dtype=object)
    values, group = np.stack(cells["cell"]), int(cells["group"].iloc[0])
    says_positive = log_odds(model, values[:, 1:]) > 0
    positive = values[:, 0] == 1
    wrong = (says_positive != positive[:, None]).sum(axis=1)
    hits = cells["n"].to_numpy()[positive] @ says_positive[positive]
    return pd.concat([
        pd.DataFrame({"cell": cells["cell"], "model": None, "n": wrong}),
        pd.DataFrame({"cell": None, "model": group * MODELS_PER_GROUP + np.arange(len(hits)), "n": hits})])


def judged(counts: DataFrame, cells: DataFrame, models: int) -> DataFrame:
    """Judge all models on other cells: (cell, null, models that got it wrong) and (null, model, positive rows found).

    Both come in parts, to be summed; without counts there are none.  A model travels to each block of cells through a shuffle, in groups of models.
    """
    parts, blocks = blocked(cells)
    spread = counts.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    work = parts.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(-(-models // MODELS_PER_GROUP) - 1))))
    return spread.groupBy("group", "block").cogroup(work.groupBy("group", "block")).applyInPandas(
        _judge, "cell array<long>, model long, n long")
