"""Closest names by edit distance, found without comparing every pair letter by letter.

Both lists are cut into blocks, and a task compares one block of each.  How often each letter
occurs bounds the edit distance of two names from below.  A name is compared with the most
promising names first, and the search ends when no bound left can reach the best scores found,
so the result is that of comparing all pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Names in a block of the right list; a long block ends searches early.
BLOCK_NAMES = 16_384
#: Names in a block of the left list; short blocks make many tasks.
SOUGHT_NAMES = 256
#: Tasks at most, as each costs some time of its own.
MOST_TASKS = 2_000
#: Letters are counted in so many groups, by their code.
LETTER_GROUPS = 64
#: Names compared at once; later steps double.
FIRST_STEP = 16


class NameBlock:
    """Names as padded code arrays with their lengths and letter counts."""

    def __init__(self, names: list[str]):
        self.names = names
        self.sizes = np.array([len(name) for name in names], np.int64)
        self.codes = np.zeros((len(names), self.sizes.max(initial=0)), np.uint32)
        self.letters = np.zeros((len(names), LETTER_GROUPS), np.int32)
        for row, name in enumerate(names):
            codes = _codes(name)
            self.codes[row, :len(codes)] = codes
            self.letters[row] = _letters(codes)

    def distances(self, name: str, rows: np.ndarray) -> np.ndarray:
        """Edit distance from ``name`` to the names at ``rows``, all in step."""
        others, sizes = self.codes[rows], self.sizes[rows]
        others = others[:, :sizes.max(initial=0)]
        place = np.arange(others.shape[1] + 1)
        line = np.broadcast_to(place, (len(rows), len(place)))
        for typed, letter in enumerate(_codes(name), 1):
            changed = np.minimum(line[:, 1:] + 1, line[:, :-1] + (others != letter))
            line = np.concatenate([np.full((len(rows), 1), typed), changed], axis=1)
            # Letters that only the other name has, one after another.
            line = np.minimum.accumulate(line - place, axis=1) + place
        return line[np.arange(len(rows)), sizes]

    def closest(self, name: str, k: int) -> list[tuple[float, str]]:
        """The ``k`` best (score, name), ties in the order of the names."""
        longest = np.maximum(np.maximum(self.sizes, len(name)), 1)
        apart = np.abs(self.letters - _letters(_codes(name))).sum(axis=1)
        at_least = (apart + np.abs(self.sizes - len(name)) + 1) // 2
        bound = 1 - at_least / longest
        order, found, first, step = np.argsort(-bound, kind="stable"), [], 0, FIRST_STEP
        while first < len(order) and (len(found) < k or bound[order[first]] >= found[-1][0]):
            rows = order[first:first + step]
            scores = 1 - self.distances(name, rows) / longest[rows]
            found += [(score, self.names[row]) for score, row in zip(scores.tolist(), rows.tolist())]
            found = sorted(found, key=lambda pair: (-pair[0], pair[1]))[:k]
            first, step = first + step, step * 2
        return found


def _codes(name: str) -> np.ndarray:
    return np.frombuffer(name.encode("utf-32-le", "surrogatepass"), np.uint32)


def _letters(codes: np.ndarray) -> np.ndarray:
    return np.bincount(codes % LETTER_GROUPS, minlength=LETTER_GROUPS).astype(np.int32)


def closest_names(left: DataFrame, right: DataFrame, k: int = 1) -> DataFrame:
    """Rows (name, match, score, rank): the ``k`` names of ``right`` closest to each name of ``left``.

    Both frames have one column, ``name``; nulls are left out and repeats count once.  The score is 1
    minus the edit distance over the length of the longer name, and ties go to the name that sorts
    first.  Without any name in ``right`` there is no row.
    """
    left, right = (df.select("name").where("name is not null").distinct() for df in (left, right))
    sides = [df.count() // size + 1 for df, size in ((left, SOUGHT_NAMES), (right, BLOCK_NAMES))]
    tasks = min(sides[0] * sides[1], MOST_TASKS)

    def cut(df: DataFrame, own: int) -> DataFrame:
        blocks = [F.pmod(F.xxhash64("name"), F.lit(sides[own])).cast("int"),
                  F.explode(F.sequence(F.lit(0), F.lit(sides[1 - own] - 1)))]
        placed = df.select(F.col("name").alias("name"), blocks[own].alias("left_block"), blocks[1 - own].alias("right_block"))
        # Names are few bytes but much work: a fixed number of partitions is not merged by size.
        return placed.repartition(tasks, "left_block", "right_block")

    def compare(names: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        block = NameBlock(others["name"].tolist())
        found = [(name, match, score) for name in names["name"] for score, match in block.closest(name, k)]
        return pd.DataFrame(found, columns=["name", "match", "score"])

    keys = "left_block", "right_block"
    pairs = (cut(left, 0).groupBy(*keys).cogroup(cut(right, 1).groupBy(*keys))
             .applyInPandas(compare, "name string, match string, score double"))
    best = Window.partitionBy("name").orderBy(F.desc("score"), "match")
    return pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
