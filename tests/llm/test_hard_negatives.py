"""Hard negatives against scores of all pairs."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodestar.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, vector string, rank string"


def brute_force(rows):
    """Every anchor's result by sorting all other rows."""
    usable = [(i, l, [math.floor(256 * x) for x in v]) for i, v, l, *_ in rows
              if i is not None and l is not None and v is not None
              and all(x is not None and math.isfinite(x) and abs(x) < 2 ** 16 for x in v)]
    found = []
    for anchor, label, vector in usable:
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), i, l) for i, l, other in usable if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            window = [(i, -s) for s, i, l in scored if l != label and 80 * -p <= 100 * -s <= 100 * -p][:5]
            found += [(anchor, positive, rank, i, -p, s) for rank, (i, s) in enumerate(window, 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors with ties, repeats, short and unusable ones."""
    rng = random.Random(5)
    found = [(i, [round(rng.uniform(-1, 1), 1) for _ in range(6)], rng.randrange(3)) for i in range(300)]
    found += [(300 + i, found[i][1], found[i][2]) for i in range(0, 60, 3)]
    found += [(400, [0.5, 0.5], 1), (401, [], 1), (410, None, 1), (420, [1.0] * 6, None), (430, [None] * 6, 1),
              (440, [float("nan")] * 6, 0), (450, [float("inf")] * 6, 0), (None, [1.0] * 6, 0), (460, [1e30] * 6, 0),
              (470, [0.0] * 6, 2)]
    return [(*row, "x", "y") for row in found]


def test_matches_all_pairs(spark, rows, monkeypatch):
    expected = brute_force(rows)
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for anchors, others, strip in ((2_048, 16_384, 1_024), (7, 40, 9)):
        monkeypatch.setattr(hard_negatives, "TILE_ANCHORS", anchors)
        monkeypatch.setattr(hard_negatives, "TILE_ROWS", others)
        monkeypatch.setattr(hard_negatives, "STRIP", strip)
        found = hard_negatives.mine_hard_negatives(df, F.col("vec_id") % 10 == 0).collect()
        assert sorted(map(tuple, found)) == expected and expected


def test_empty_table(spark):
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0


def test_products_are_exact_for_every_shape():
    rng = np.random.default_rng(3)
    for rows, inner, columns in ((1, 1, 1), (33, 47, 35), (70, 64, 129), (128, 100, 40)):
        a = rng.integers(-2 ** 24, 2 ** 24, (rows, inner))
        b = rng.integers(-2 ** 24, 2 ** 24, (inner, columns))
        assert (hard_negatives.multiply(a, b) == a @ b).all()


def test_lowest_score_is_exact_for_large_scores():
    scores = [0, 1, -1, 99, 101, 2 ** 62 - 1, -2 ** 62 + 3]
    assert hard_negatives._lowest_scores(np.array(scores)).tolist() == [-(-80 * s // 100) for s in scores]
