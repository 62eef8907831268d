"""Language identification that looks words up first and backs off to character n-grams.

A word known from training scores its log frequency in each language.  An unseen word is
scored by its longest character n-grams that are known, from five characters down to one.
A document takes the language of the best mean score over all its words.

The model is learned from labelled texts: about ``TRAINING_TEXTS`` different texts of each language
at most, chosen by a hash, and the ``VOCABULARY`` most frequent words of each, so it can be broadcast.
Text that is null or has no letter is ``und`` with score 0, as is every text when no labelled
row exists.  Equal scores go to the language first in the alphabet.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.sources.tables import read_table

UNKNOWN = "und"
TRAINING_TEXTS = 5_000
VOCABULARY = 30_000
NGRAMS = range(5, 0, -1)
#: Word scores a task keeps before it starts afresh.
CACHED_WORDS = 200_000

_WORD = re.compile(r"[^\W\d_]+")


def letter_words(text: str | None) -> list[str]:
    """Lower-case words of a text; none if it has no letter."""
    found = _WORD.findall((text or "").lower())
    return found if any(c.isalpha() for word in found for c in word) else []


@dataclass
class ScoreTable:
    """Log frequencies by language (columns) of known strings (rows)."""
    rows: dict[str, int]
    scores: np.ndarray


@dataclass
class LanguageModel:
    """Scores of the known words, and of character n-grams by length."""
    languages: list[str]
    words: ScoreTable
    ngrams: dict[int, ScoreTable]

    def score(self, word: str) -> np.ndarray:
        if (row := self.words.rows.get(word)) is not None:
            return self.words.scores[row]
        padded = f" {word} "
        for n in NGRAMS:
            table = self.ngrams[n]
            found = [row for i in range(len(padded) - n + 1) if (row := table.rows.get(padded[i:i + n])) is not None]
            if found:
                return np.add.reduce(table.scores.take(found, 0)) / len(found)
        return np.zeros(len(self.languages))


class _Scores(dict):
    """Row of each word in a growing score table."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model, self.table = model, np.zeros((1024, len(model.languages)))

    def __missing__(self, word: str) -> int:
        if len(self) == len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        self.table[len(self)] = self.model.score(word)
        self[word] = at = len(self)
        return at


def _score_table(counts: dict[str, Counter], languages: list[str]) -> ScoreTable:
    rows = {key: row for row, key in enumerate(sorted({key for own in counts.values() for key in own}))}
    seen = np.zeros((len(rows), len(languages)))
    for column, language in enumerate(languages):
        own = counts[language]
        seen[np.fromiter(map(rows.get, own), np.int64, len(own)), column] = list(own.values())
    return ScoreTable(rows, np.log(seen + 0.5) - np.log(seen.sum(axis=0) + 0.5 * len(rows) + 1))


def _count_words(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        counts: dict[str, Counter] = defaultdict(Counter)
        for text, language in zip(frame["text"], frame["lang"]):
            counts[language].update(letter_words(text))
        yield pd.DataFrame([(language, word, n) for language, c in counts.items() for word, n in c.items()],
                           columns=["lang", "word", "n"])


def fit_language_model(labelled: DataFrame, texts: int = TRAINING_TEXTS, vocabulary: int = VOCABULARY) -> LanguageModel:
    """Learn word and n-gram frequencies from ``text`` and non-null ``lang``."""
    labelled = labelled.select("text", "lang").where("lang is not null and text is not null")
    # Copies count once: a text that fills most of a language would else be all of its sample, or leave none.
    place = F.xxhash64("text")
    available = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count_distinct(place).alias("n")).collect()}
    languages = sorted(available)
    if not languages:
        return LanguageModel([], _score_table({}, []), {})
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, texts / available[lang]))])
    chosen = labelled.where(F.pmod(place, F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000).distinct()
    counted = chosen.mapInPandas(_count_words, "lang string, word string, n long").groupBy("lang", "word").agg(
        F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    top = counted.withColumn("place", F.row_number().over(order)).where(F.col("place") <= vocabulary)
    words: dict[str, Counter] = defaultdict(Counter)
    for row in top.select("lang", "word", "n").toPandas().itertuples(index=False):
        words[row.lang][row.word] = row.n
    ngrams = {}
    for n in NGRAMS:
        counts: dict[str, Counter] = defaultdict(Counter)
        for language, own in words.items():
            grams: dict[str, int] = defaultdict(int)
            for word, seen in own.items():
                padded = f" {word} "
                for i in range(len(padded) - n + 1):
                    grams[padded[i:i + n]] += seen
            counts[language] = Counter(dict(Counter(grams).most_common(vocabulary)))
        ngrams[n] = _score_table(counts, languages)
    return LanguageModel(languages, _score_table(words, languages), ngrams)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per document: doc_id, lang_pred and a score between 0 and 1."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = shared.value
        scores = _Scores(known)
        for frame in frames:
            found = []
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                words = letter_words(text)
                if not words or not known.languages:
                    found.append((doc_id, UNKNOWN, 0.0))
                    continue
                if len(scores) > CACHED_WORDS:
                    scores = _Scores(known)
                rows = np.fromiter(map(scores.__getitem__, words), np.int64, len(words))
                mean = scores.table[rows].mean(axis=0)
                odds = np.exp(mean - mean.max())
                best = int(odds.argmax())
                found.append((doc_id, known.languages[best], float(odds[best] / odds.sum())))
            yield pd.DataFrame(found, columns=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInPandas(identify, "doc_id long, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, kept away from training."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def document_languages_job(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every document, learned from the labelled documents outside the held-out quarter."""
    docs = read_table(spark, tables, "documents")
    model = fit_language_model(docs.where(~held_out(F.col("doc_id"))))
    return identify_language(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred",
                                                 "score")
