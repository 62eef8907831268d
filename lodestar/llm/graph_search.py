"""Approximate nearest neighbours by cosine, through robustly pruned graphs, one per shard.

Vectors are dealt to shards by a hash of their id.  In each shard, a greedy search for a vector
proposes its neighbours; pruning then keeps the nearest one and drops those much nearer to it
than to the vector, so the edges that stay point in different directions.  A beam search walks every
shard's graph for each query, and the best results of all shards are merged.

Identical vectors are one node of the graph, so copies neither crowd it nor get lost.  Vectors that
are null, all zero, or hold null or non-finite components take no part; vectors are only compared with
those of their own length.  Scores are cosines in double precision on the original vectors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.sources.tables import read_table

SHARD_VECTORS = 6_000
DEGREE = 32
BEAM = 96
#: Nodes of the beam expanded in one step.
EXPANDED = 4
#: How much nearer to a kept neighbour a candidate must be, in squared distance, to be dropped.
SLACK = 1.2 ** 2
BATCH = 256
PASSES = 1


class NeighborGraph:
    """Directed graph over unit vectors; column 0 is a ring, so every node can be reached."""

    def __init__(self, vectors: np.ndarray, seed: int = 0):
        self.vectors = vectors
        n, random = len(vectors), np.random.default_rng(seed)
        order = random.permutation(n)
        self.edges = np.full((n, DEGREE), -1, np.int64)
        self.edges[order, 0] = np.roll(order, -1)
        if n > 1:
            self.edges[:, 1:DEGREE // 2] = random.integers(0, n, (n, DEGREE // 2 - 1))
        self.entry = int((vectors @ vectors.mean(axis=0)).argmax()) if n else 0
        for _ in range(PASSES):
            for first in range(0, n, BATCH):
                self._connect(order[first:first + BATCH])

    def search(self, queries: np.ndarray, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest nodes met by each query and their cosines, best first; -1 where fewer."""
        rows = np.arange(len(queries))[:, None]
        found = np.full((len(queries), beam), -1, np.int64)
        near = np.full((len(queries), beam), -np.inf, np.float32)
        done = np.ones((len(queries), beam), bool)
        found[:, 0], near[:, 0], done[:, 0] = self.entry, queries @ self.vectors[self.entry], False
        seen = np.zeros((len(queries), len(self.vectors) + 1), bool)  # the last column stands for -1
        seen[:, [self.entry, -1]] = True
        while not done.all():
            at = np.argsort(done, axis=1, kind="stable")[:, :EXPANDED]
            following = np.where(done[rows, at][:, :, None], -1, self.edges[found[rows, at]]).reshape(len(queries), -1)
            done[rows, at] = True
            following = np.where(seen[rows, following], -1, following)
            seen[rows, following] = True
            following.sort(axis=1)
            following[:, 1:][following[:, 1:] == following[:, :-1]] = -1
            cosines = np.einsum("qnd,qd->qn", self.vectors[following], queries)
            cosines[following < 0] = -np.inf
            found = np.concatenate([found, following], axis=1)
            near = np.concatenate([near, cosines], axis=1)
            done = np.concatenate([done, following < 0], axis=1)
            best = np.argsort(-near, axis=1, kind="stable")[:, :beam]
            found, near, done = found[rows, best], near[rows, best], done[rows, best]
        return found, near

    def _prune(self, nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Up to DEGREE - 1 diverse neighbours of each node among its candidates (-1 for none)."""
        rows = np.arange(len(nodes))
        candidates = np.sort(np.where(candidates == nodes[:, None], -1, candidates), axis=1)
        candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
        vectors = self.vectors[candidates]
        far = 1 - np.einsum("ncd,nd->nc", vectors, self.vectors[nodes])
        far[candidates < 0] = np.inf
        kept = np.full((len(nodes), DEGREE - 1), -1, np.int64)
        left = far.copy()
        for i in range(DEGREE - 1):
            nearest = left.argmin(axis=1)
            some = np.isfinite(left[rows, nearest])
            if not some.any():
                break
            kept[some, i] = candidates[rows, nearest][some]
            between = 1 - np.einsum("ncd,nd->nc", vectors, vectors[rows, nearest])
            left[(SLACK * between <= far) & some[:, None]] = np.inf
            left[rows, nearest] = np.inf
        return kept

    def _connect(self, nodes: np.ndarray) -> None:
        found, _ = self.search(self.vectors[nodes])
        self.edges[nodes, 1:] = self._prune(nodes, np.concatenate([found, self.edges[nodes, 1:]], axis=1))
        target = self.edges[nodes, 1:]
        sources = np.broadcast_to(nodes[:, None], target.shape)[target >= 0]
        order = np.argsort(target[target >= 0], kind="stable")
        target, sources = target[target >= 0][order], sources[order]
        heads = np.flatnonzero(np.concatenate([[True], target[1:] != target[:-1]])) if len(target) else target
        counts = np.diff(np.append(heads, len(target)))
        place = np.arange(len(target)) - np.repeat(heads, counts)
        for low in range(0, int(place.max(initial=-1)) + 1, DEGREE):  # back edges, a few per node at a time
            some = (place >= low) & (place < low + DEGREE)
            ends, row = np.unique(target[some], return_inverse=True)
            incoming = np.full((len(ends), DEGREE), -1, np.int64)
            incoming[row, place[some] - low] = sources[some]
            self.edges[ends, 1:] = self._prune(ends, np.concatenate([self.edges[ends, 1:], incoming], axis=1))


def _unit(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))).astype(np.float32)


def _search_shard(neighbors: int):
    def search(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        columns = ["query_id", "vec_id", "score"]
        if rows.empty or queries.empty:
            return pd.DataFrame({c: [] for c in columns})
        rows = rows.sort_values("vec_id")
        vectors, group = np.unique(np.stack(rows["vector"]).astype(np.float64), axis=0, return_inverse=True)
        graph = NeighborGraph(_unit(vectors))
        # The smallest ids of each distinct vector; one more than asked for, as a query leaves itself out.
        ids = np.full((len(vectors), neighbors + 1), -1, np.int64)
        order = np.argsort(group.ravel(), kind="stable")
        groups = group.ravel()[order]
        place = np.arange(len(order)) - np.searchsorted(groups, groups)
        first = place <= neighbors
        ids[groups[first], place[first]] = rows["vec_id"].to_numpy()[order[first]]
        out = []
        for start in range(0, len(queries), BATCH):
            some = queries.iloc[start:start + BATCH]
            asked = np.stack(some["vector"]).astype(np.float64)
            found, _ = graph.search(_unit(asked))
            found = found[:, :4 * neighbors]
            near = vectors[found]
            norms = np.sqrt((near * near).sum(axis=2)) * np.sqrt((asked * asked).sum(axis=1))[:, None]
            scores = (near * asked[:, None, :]).sum(axis=2) / norms
            members = np.where(found[:, :, None] >= 0, ids[found], -1)
            table = pd.DataFrame({
                "query_id": np.repeat(some["query_id"].to_numpy(), members[0].size), "vec_id": members.ravel(),
                "score": np.repeat(scores.ravel(), neighbors + 1)})
            table = table[(table["vec_id"] >= 0) & (table["vec_id"] != table["query_id"])]
            table = table.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
            out.append(table.groupby("query_id").head(neighbors))
        return pd.concat(out)
    return search


def usable_vectors(table: DataFrame) -> DataFrame:
    """vec_id, vector and n_dims of the vectors that have a direction."""
    return table.select("vec_id", F.col("embedding").alias("vector"), F.size("embedding").alias("n_dims")).where(
        "vector is not null and exists(vector, x -> x <> 0) and "
        "forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")


def nearest_vectors(candidates: DataFrame, queries: DataFrame, neighbors: int = 5) -> DataFrame:
    """For each query its nearest candidates other than itself: query_id, rank, vec_id, score.

    Both tables have ``vec_id`` and ``embedding``.  Equal scores rank by the smaller vec_id.
    """
    rows, asked = usable_vectors(candidates), usable_vectors(queries)
    shards = rows.count() // SHARD_VECTORS + 1
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)))
    asked = asked.withColumnRenamed("vec_id", "query_id").withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<long>")))
    found = rows.groupBy("shard", "n_dims").cogroup(asked.groupBy("shard", "n_dims")).applyInPandas(
        _search_shard(neighbors), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbors)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors_job(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth embedding."""
    table = read_table(spark, tables, "embeddings")
    return nearest_vectors(table, table.where("vec_id % 50 = 0"))
