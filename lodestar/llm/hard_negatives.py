"""Hard negatives for contrastive training: wrong-label rows that score almost like a positive.

Vectors become whole numbers, and scores are inner products of anchors with every row.  The
products are taken tile by tile with Strassen's recursive multiplication, so sums are exact.
Each tile keeps a short best-first list (heap) per anchor, and the lists of all tiles merge into
the result: first the best rows of the anchor's own label, its positives; then, for every
positive, the best rows of other labels that score between ``FLOOR_PERCENT`` percent of the
positive's score and that score.

Rows without an id, a label or a vector, or with a null or non-finite component, take no part.
Neither do rows with a component of ``LARGEST`` or more, whose scores may not fit 64 bits.  A
vector shorter than others counts as ending in zeros.  Equal scores go to the smaller id.  Of
anchors sharing an id one is used; as candidates, repeated rows count each.  A row is never a
positive of its own id.  Empty tables give empty results, and other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

POSITIVES = 5
NEGATIVES = 5
FLOOR_PERCENT = 80
SCALE = 256
LARGEST = 2.0 ** 16
#: Rows of a tile's two sides; a task holds one tile.
TILE_ANCHORS = 2_048
TILE_ROWS = 16_384
#: Sides up to which blocks are multiplied directly.
LEAF = 32
#: Candidates scored against a tile's anchors at once.
STRIP = 1_024

_NONE = np.iinfo(np.int64).min


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact product of two int64 matrices by Strassen's seven recursive products.

    Odd sides are padded with zeros.  Intermediate sums wrap modulo 2**64, which leaves every
    product that fits 64 bits exact.
    """
    (rows, inner), columns = a.shape, b.shape[1]
    if min(rows, inner, columns) <= LEAF:
        return a @ b
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    r, i, c = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:r, :i], a[:r, i:], a[r:, :i], a[r:, i:]
    b11, b12, b21, b22 = b[:i, :c], b[:i, c:], b[i:, :c], b[i:, c:]
    p1 = multiply(a11 + a22, b11 + b22)
    p2 = multiply(a21 + a22, b11)
    p3 = multiply(a11, b12 - b22)
    p4 = multiply(a22, b21 - b11)
    p5 = multiply(a11 + a12, b22)
    p6 = multiply(a21 - a11, b11 + b12)
    p7 = multiply(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:rows, :columns]


def whole_vectors(rows: DataFrame) -> DataFrame:
    """Usable rows as (vec_id, label, vector), each component the floor of ``SCALE`` times itself."""
    x = F.col("embedding")
    usable = F.forall(x, lambda v: v.isNotNull() & (F.abs(v.cast("double")) < LARGEST))
    return (rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & x.isNotNull() & usable)
            .select("vec_id", F.col("label").cast("long").alias("label"),
                    F.transform(x, lambda v: F.floor(v.cast("double") * SCALE).cast("int")).alias("vector")))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for row, vector in enumerate(vectors):
        out[row, :len(vector)] = vector
    return out


class BestLists:
    """The best ``size`` (score, id) pairs of every row of a tile, merged strip by strip."""

    def __init__(self, rows: int, size: int):
        self.scores = np.full((rows, size), _NONE)
        self.ids = np.zeros((rows, size), np.int64)

    def merge(self, scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray) -> None:
        """Take in a strip of candidates, whose ``ids`` ascend from strip to strip."""
        left = np.where(allowed, scores, _NONE)
        at = np.arange(len(left))
        # Only rows where the strip beats the worst pair kept have anything to merge.
        for _ in range(self.scores.shape[1]):
            best = left[at].argmax(axis=1)
            found = left[at, best]
            better = found > self.scores[at, -1]
            at, best, found = at[better], best[better], found[better]
            if not len(at):
                return
            left[at, best] = _NONE
            self.scores[at, -1], self.ids[at, -1] = found, ids[best]
            # Earlier ids stay in front of equal scores.
            order = np.argsort(~self.scores[at], axis=1, kind="stable")
            self.scores[at] = np.take_along_axis(self.scores[at], order, 1)
            self.ids[at] = np.take_along_axis(self.ids[at], order, 1)

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        row, place = np.nonzero(self.scores != _NONE)
        return row, self.ids[row, place], self.scores[row, place]


def _strips(anchors: pd.DataFrame, rows: pd.DataFrame):
    rows = rows.sort_values("vec_id", kind="stable")
    width = max(anchors["vector"].map(len).max(), rows["vector"].map(len).max())
    left = _matrix(anchors["vector"], width)
    ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
    for first in range(0, len(rows), STRIP):
        strip = slice(first, first + STRIP)
        yield multiply(left, _matrix(rows["vector"].iloc[strip], width).T), ids[strip], labels[strip]


def _tile_positives(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
    own_ids, own_labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
    best = BestLists(len(anchors), POSITIVES)
    for scores, ids, labels in _strips(anchors, rows):
        best.merge(scores, (own_labels[:, None] == labels) & (own_ids[:, None] != ids), ids)
    row, ids, scores = best.pairs()
    return pd.DataFrame({"anchor_id": own_ids[row], "positive_id": ids, "positive_score": scores})


def _lowest_scores(positives: np.ndarray) -> np.ndarray:
    """Smallest whole score that is ``FLOOR_PERCENT`` percent of each positive score, without overflow."""
    hundreds, rest = np.divmod(positives, 100)
    return FLOOR_PERCENT * hundreds - (-FLOOR_PERCENT * rest // 100)


def _tile_negatives(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
    own_ids, own_labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
    positives = _matrix(anchors["positive_ids"], POSITIVES)
    highest = _matrix(anchors["positive_scores"], POSITIVES)
    present = np.arange(POSITIVES) < anchors["positive_ids"].map(len).to_numpy()[:, None]
    lowest = _lowest_scores(highest)
    best = [BestLists(len(anchors), NEGATIVES) for _ in range(POSITIVES)]
    for scores, ids, labels in _strips(anchors, rows):
        other = own_labels[:, None] != labels
        for place, lists in enumerate(best):
            window = (scores <= highest[:, place, None]) & (scores >= lowest[:, place, None])
            lists.merge(scores, other & window & present[:, place, None], ids)
    found = []
    for place, lists in enumerate(best):
        row, ids, scores = lists.pairs()
        found.append(pd.DataFrame({"anchor_id": own_ids[row], "positive_id": positives[row, place],
                                   "positive_place": place, "positive_score": highest[row, place],
                                   "negative_id": ids, "negative_score": scores}))
    return pd.concat(found)


def _over_tiles(anchors: DataFrame, rows: DataFrame, sides: tuple[int, int], tile, schema: str) -> DataFrame:
    """Apply ``tile`` to every block of anchors with every block of rows."""
    across, down = sides

    def cut(df: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        # New aliases, as both sides may come from the same table.
        return (df.select(*[F.col(name).alias(name) for name in df.columns],
                          F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias(own),
                          F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other)))

    left = cut(anchors, "anchor_block", across, "row_block", down)
    right = cut(rows, "row_block", down, "anchor_block", across)

    def apply(a: pd.DataFrame, r: pd.DataFrame) -> pd.DataFrame:
        return tile(a, r) if len(a) and len(r) else pd.DataFrame(columns=[f.split()[0] for f in schema.split(", ")])

    keys = "anchor_block", "row_block"
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(apply, schema)


def _ranked(pairs: DataFrame, keys: list[str], score: str, tie: str, size: int) -> DataFrame:
    """Merge the tiles' lists: the first ``size`` rows of every key, numbered from 1."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), tie)
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column) -> DataFrame:
    """Rows (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``rows`` has vec_id, label and embedding; ``is_anchor`` is a condition on vec_id.
    """
    vectors = whole_vectors(rows)
    anchors = (vectors.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
               .select("vec_id", "row.label", "row.vector"))
    total, chosen = vectors.agg(F.count(F.lit(1)), F.count_if(is_anchor)).first()
    sides = chosen // TILE_ANCHORS + 1, total // TILE_ROWS + 1
    pairs = _over_tiles(anchors, vectors, sides, _tile_positives, "anchor_id long, positive_id long, positive_score long")
    best = _ranked(pairs, ["anchor_id"], "positive_score", "positive_id", POSITIVES)
    lists = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.sort_array(F.collect_list(F.struct("rank", "positive_id", "positive_score"))).alias("best"))
    with_lists = anchors.join(lists, "vec_id").select(
        "vec_id", "label", "vector", F.col("best.positive_id").alias("positive_ids"),
        F.col("best.positive_score").alias("positive_scores"))
    found = _over_tiles(with_lists, vectors, sides, _tile_negatives,
                        "anchor_id long, positive_id long, positive_place int, positive_score long, negative_id long, "
                        "negative_score long")
    return (_ranked(found, ["anchor_id", "positive_place"], "negative_score", "negative_id", NEGATIVES)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
