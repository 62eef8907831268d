"""Toxicity scores from character n-grams scaled by naive Bayes log-count ratios.

A text is described by which character n-grams it holds.  Each n-gram's log-count ratio
says how much more often toxic texts hold it than clean ones; a logistic regression over
the features scaled by these ratios then weighs them together.

The model is learned from ``TRAINING_TEXTS`` different labelled texts of each class at most,
chosen by a hash and weighted back to the share of their class, so scores stay probabilities.
Copies of a text count once.  Null text counts as empty and gets the score of a text without
any known n-gram.  If only one class is labelled, every score is that class; without labels it
is 0.  Repeated documents get a row each, other columns are ignored, and texts of any length
are scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.sources.tables import read_table

TRAINING_TEXTS = 5_000
NGRAMS = range(3, 9)
#: N-grams are numbered by a hash; the best ``FEATURES`` numbers enter the regression.
BUCKETS = 1 << 20
FEATURES = 20_000
#: Score from which a text is called toxic.
TOXIC_FROM = 0.3
#: Characters handled at once; a longer text forms a block of its own.
BLOCK_CHARS = 200_000


@dataclass
class ToxicityModel:
    """Log-odds of a text: ``intercept`` plus the weight of every n-gram number it holds."""
    intercept: float
    weights: np.ndarray

    def score(self, texts: pd.Series) -> np.ndarray:
        """Probability that each text is toxic."""
        odds = np.full(len(texts), self.intercept)
        known = self.weights != 0
        for rows, buckets in held_ngrams(texts, known):
            odds += np.bincount(rows, self.weights[buckets], len(texts))
        return 1 / (1 + np.exp(-np.clip(odds, -700, 700)))


def _blocks(texts: pd.Series) -> Iterator[tuple[int, list[str]]]:
    first, block, size = 0, [], 0
    for row, text in enumerate(texts):
        if block and size + len(text or "") > BLOCK_CHARS:
            yield first, block
            first, block, size = row, [], 0
        block.append((text or "").lower())
        size += len(block[-1])
    yield first, block


def held_ngrams(texts: pd.Series, known: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (row, n-gram number), each once, in blocks of rows; only ``known`` numbers if given."""
    for first, block in _blocks(texts):
        codes = np.frombuffer("".join(block).encode("utf-32-le", "surrogatepass"), np.uint32)
        ends = np.cumsum([len(text) for text in block])
        found = []
        hashed = np.zeros(len(codes), np.uint32)
        for n in range(1, max(NGRAMS) + 1):
            if len(codes) < n:
                break
            hashed = hashed[:len(codes) - n + 1] * np.uint32(0x01000193) + codes[n - 1:]
            if n not in NGRAMS:
                continue
            mixed = (hashed ^ (hashed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            buckets = (mixed ^ np.uint32(n * 0x9E37)) >> np.uint32(12)
            at = np.arange(len(buckets)) if known is None else np.flatnonzero(known[buckets])
            rows = np.searchsorted(ends, at, "right")
            inside = at + n <= ends[rows]
            found.append(rows[inside] * BUCKETS + buckets[at[inside]])
        if found:
            pairs = np.unique(np.concatenate(found))
            yield first + pairs // BUCKETS, pairs % BUCKETS


def training_texts(docs: DataFrame, labels: DataFrame, texts: int = TRAINING_TEXTS) -> DataFrame:
    """Different labelled texts (text, toxic, weight), about ``texts`` of each class at most.

    Texts are told apart by a hash, so only the chosen ones are moved.
    """
    known = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    place = F.xxhash64(F.coalesce("text", F.lit("")))
    firsts = (docs.select("doc_id", place.alias("place")).join(known, "doc_id").groupBy("place", "toxic")
              .agg(F.min("doc_id").alias("doc_id")))
    available = {row["toxic"]: row["count"] for row in firsts.groupBy("toxic").count().collect()}
    share = F.lit(1.0)
    for toxic, count in available.items():
        share = F.when(F.col("toxic") == toxic, min(1.0, texts / count)).otherwise(share)
    chosen = (firsts.where(F.pmod("place", F.lit(1_000_000)) < share * 1_000_000)
              .select("doc_id", "toxic", (1 / share).alias("weight")))
    # At most about 2 * texts rows of three numbers.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic", "weight")


def _count_ngrams(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = np.zeros((2, BUCKETS), np.int64)
    for frame in frames:
        toxic = frame["toxic"].to_numpy()
        for rows, buckets in held_ngrams(frame["text"]):
            for side in (0, 1):
                counts[side] += np.bincount(buckets[toxic[rows] == side], minlength=BUCKETS)
    seen = np.flatnonzero(counts.any(axis=0))
    yield pd.DataFrame({"bucket": seen, "clean": counts[0, seen], "toxic": counts[1, seen]})


def log_count_ratios(training: DataFrame) -> pd.DataFrame:
    """The ``FEATURES`` n-gram numbers that tell the classes apart best, with their log-count ratio."""
    counts = (training.mapInPandas(_count_ngrams, "bucket long, clean long, toxic long")
              .groupBy("bucket").agg((F.sum("clean") + 1.0).alias("clean"), (F.sum("toxic") + 1.0).alias("toxic")).persist())
    totals = counts.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).first()
    ratio = F.log(F.col("toxic") / totals["toxic"]) - F.log(F.col("clean") / totals["clean"])
    certainty = F.abs(ratio) / F.sqrt(1 / F.col("toxic") + 1 / F.col("clean"))
    best = counts.select("bucket", ratio.alias("ratio")).orderBy(certainty.desc(), "bucket").limit(FEATURES).toPandas()
    counts.unpersist()
    return best


def fit_toxicity(docs: DataFrame, labels: DataFrame, texts: int = TRAINING_TEXTS) -> ToxicityModel:
    """Learn from documents (doc_id, text) and labels (doc_id, toxic: 0 or 1; other values are ignored)."""
    training = training_texts(docs, labels, texts).repartition(docs.sparkSession.sparkContext.defaultParallelism)
    training = training.persist()
    classes = {row["toxic"] for row in training.select("toxic").distinct().collect()}
    weights = np.zeros(BUCKETS)
    if len(classes) < 2:
        training.unpersist()
        return ToxicityModel(700.0 if classes == {1} else -700.0, weights)
    ratios = log_count_ratios(training)
    known = np.zeros(BUCKETS, bool)
    known[ratios["bucket"]] = True

    def describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            held = [[] for _ in range(len(frame))]
            for rows, buckets in held_ngrams(frame["text"], known):
                for row, bucket in zip(rows.tolist(), buckets.tolist()):
                    held[row].append(str(bucket))
            yield pd.DataFrame({"held": held, "toxic": frame["toxic"].to_numpy(), "weight": frame["weight"].to_numpy()})

    described = training.mapInPandas(describe, "held array<string>, toxic int, weight double")
    steps = Pipeline(stages=[
        CountVectorizerModel.from_vocabulary([str(b) for b in ratios["bucket"]], "held", "present").setBinary(True),
        ElementwiseProduct(scalingVec=Vectors.dense(ratios["ratio"].to_numpy()), inputCol="present", outputCol="features"),
        LogisticRegression(labelCol="toxic", weightCol="weight", regParam=0.0002, elasticNetParam=0.5, maxIter=60,
                           standardization=False)])
    fitted = steps.fit(described).stages[-1]
    training.unpersist()
    weights[ratios["bucket"]] = fitted.coefficients.toArray() * ratios["ratio"].to_numpy()
    return ToxicityModel(float(fitted.intercept), weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row per document: doc_id, score from 0 to 1, and whether it counts as toxic (1 or 0)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = shared.value.score(frame["text"])
            yield pd.DataFrame({"doc_id": frame["doc_id"], "score": found, "predicted": (found >= TOXIC_FROM).astype(int)})

    return docs.select("doc_id", "text").mapInPandas(score, "doc_id long, score double, predicted int")


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, kept away from training."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def document_toxicity_job(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents outside the held-out quarter."""
    docs = read_table(spark, tables, "documents")
    model = fit_toxicity(docs.where(~held_out(F.col("doc_id"))), read_table(spark, tables, "labels"))
    return score_toxicity(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
