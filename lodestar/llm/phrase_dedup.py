"""Removal of long word sequences that an earlier document already has, found by recompression.

Words are named by hashes.  In rounds, two equal neighbours are renamed as one symbol, and so are
pairs whose left and right names fall into opposite classes.  Names depend on content alone and are the
same in every task, so equal passages get the same interior symbols wherever they stand; only up to
``EDGE`` words at either end can differ.  A symbol's surroundings of ``REACH`` words name the phrase it
stands for; equal phrase names reveal repeats, and the repeats are then verified window by window.

Words are what lies between ASCII white space.  Null, empty and short texts lose nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.repeats import (BLOCKS_SCHEMA, block_rows, compare_blocks, covered, settle_within_batch,
                                  single_windows, smallest_places, with_places)
from lodestar.llm.textblocks import blocks, mix, prefix_sums, span_hash, word_hashes
from lodestar.session import checkpoint_root
from lodestar.sources.tables import read_table

WINDOW_WORDS = 50
PAIR_ROUNDS = 2
#: Words at either end of a passage whose symbols may depend on what surrounds it: 2, then 2 + 2, then 4 + 4.
EDGE = 2 ** (PAIR_ROUNDS + 1)
#: Words before and after a symbol's start that name its phrase.
REACH = (EDGE, 16)
#: Starts among which a window chooses its phrase; each symbol is at most EDGE words long.
CHOICES = WINDOW_WORDS - REACH[0] - REACH[1] + 1
_NONE = np.uint64(2 ** 64 - 1)


def recompress(names: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Positions at which the symbols of the last round begin."""
    at = np.arange(len(names))

    def rename(firsts: np.ndarray, names: np.ndarray, docs: np.ndarray, at: np.ndarray) -> tuple:
        names = names.copy()
        names[firsts] = mix(names[firsts] * np.uint64(3) + names[firsts + 1])
        keep = np.ones(len(names), bool)
        keep[firsts + 1] = False
        return names[keep], docs[keep], at[keep]

    equal = (names[1:] == names[:-1]) & (docs[1:] == docs[:-1])
    alone = equal.copy()  # runs of exactly two; longer ones keep single names
    alone[1:] &= ~equal[:-1]
    alone[:-1] &= ~equal[1:]
    names, docs, at = rename(np.flatnonzero(alone), names, docs, at)
    for turn in range(PAIR_ROUNDS):
        opens = (mix(names + np.uint64(turn)) & np.uint64(1)).astype(bool)
        pairs = np.flatnonzero(opens[:-1] & ~opens[1:] & (docs[1:] == docs[:-1]))
        names, docs, at = rename(pairs, names, docs, at)
    return at


def _phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = []
        ids = batch["doc_id"].to_numpy()
        for block in blocks(batch["text"]):
            names, rows = word_hashes(block)
            n = len(names)
            if n < WINDOW_WORDS:
                continue
            docs = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
            sums = prefix_sums(names)
            at = recompress(names, docs)
            phrases = np.full(n, _NONE)
            phrases[at] = span_hash(sums, np.maximum(at - REACH[0], 0), np.minimum(at + REACH[1], n))
            chosen = smallest_places(phrases, CHOICES)[REACH[0]:]
            parts.append(block_rows(ids[block.first:block.last], phrases, chosen, docs, rows, sums, WINDOW_WORDS))
        if parts:
            yield settle_within_batch(parts, within_documents=False)


def _window_hashes(text: str):
    for block in blocks(pa.array([text]), len(text) * 4 + 1):
        sums = prefix_sums(word_hashes(block)[0])
        return lambda starts: span_hash(sums, starts, starts + WINDOW_WORDS)


def remove_repeated_phrases(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, and ``kept``, the words that stay joined by one space."""
    checkpoint_root(docs.sparkSession)
    found = compare_blocks(docs.select("doc_id", "text").mapInArrow(_phrases, BLOCKS_SCHEMA), False).checkpoint()
    single = single_windows(docs, found.where("open").drop("open"), _window_hashes, within_documents=False)
    repeated = found.where("not open").select("doc_id", "start", "windows").unionByName(single)

    def remove(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc_id, text, places in zip(frame["doc_id"], frame["text"], frame["places"]):
                words = (text or "").encode().split()
                gone = covered(len(words), places, WINDOW_WORDS)
                kept = [word for word, g in zip(words, gone.tolist()) if not g] if gone.any() else words
                rows.append((doc_id, len(words), len(words) - len(kept), b" ".join(kept).decode()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "kept"])

    return with_places(docs, repeated, "left").mapInPandas(
        remove, "doc_id long, n_words long, n_removed long, kept string")


def repeated_phrases_job(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without the 50-word sequences that earlier documents have."""
    return remove_repeated_phrases(read_table(spark, tables, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
