"""Removal of long byte strings that occur earlier in the corpus, through run-length suffix indexes.

Windows of 100 bytes are grouped into blocks by anchors (see ``repeats``); whole blocks that occur
earlier are settled by their content.  Blocks that share an anchor but differ go to an index, with
all blocks of one anchor in the same shard.  A shard's text is sorted by suffixes, compared up to
the match length and then by place, and its Burrows-Wheeler transform is kept as runs with the places
sampled at their ends.  Streaming the runs gives, for each suffix, whether its match with the one
before it reaches the full length; as equal ones stand in order of place, that match is an earlier one.

Texts are UTF-8 bytes, and matches never cross documents.  Null, empty and short texts lose nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.llm.repeats import (BLOCKS_SCHEMA, block_rows, compare_blocks, covered, settle_within_batch,
                                  single_windows, smallest_places, with_places)
from lodestar.llm.textblocks import blocks, byte_sums, span_hash
from lodestar.session import checkpoint_root
from lodestar.sources.tables import read_table

MATCH_BYTES = 100
#: Bytes of an anchor.  Every window holds MATCH_BYTES - ANCHOR_BYTES + 1 of them and takes the smallest.
ANCHOR_BYTES = 32
#: Text of one shard of the index, on average.
SHARD_BYTES = 4_000_000
#: Blocks of one anchor that an index takes; windows of more crowded anchors are compared by hash instead.
ANCHOR_BLOCKS = 10_000


@dataclass
class RunIndex:
    """Run-compressed Burrows-Wheeler transform of a text, bounded at ``MATCH_BYTES`` of context.

    A run holds neighbouring suffixes with the same byte before them and the same first
    ``MATCH_BYTES`` bytes.  ``first`` and ``last`` are the places sampled at its ends.
    """
    symbols: np.ndarray
    lengths: np.ndarray
    first: np.ndarray
    last: np.ndarray
    #: Whether a run's first suffix matches the suffix before it at full length.
    joined: np.ndarray
    #: Places of the suffixes inside runs of three or more, in order.
    inner: np.ndarray

    @classmethod
    def build(cls, text: np.ndarray, windows: np.ndarray) -> RunIndex:
        """Index the suffixes that begin at ``windows``; each has ``MATCH_BYTES`` bytes ahead of it."""
        padded = np.concatenate([text, np.zeros(2 * MATCH_BYTES, np.uint8)]).astype(np.uint64)
        keys = np.zeros(len(text) + MATCH_BYTES, np.uint64)
        for i in range(8):
            keys = keys << np.uint64(8) | padded[i:i + len(keys)]
        depth = 8
        ranks = np.unique(keys, return_inverse=True)[1]
        while depth < MATCH_BYTES:
            step = min(depth, MATCH_BYTES - depth)
            if depth + step == MATCH_BYTES:
                pairs = ranks[windows] * (len(ranks) + 1) + ranks[windows + step]
            else:
                pairs = ranks * (len(ranks) + 1)
                pairs[:-step] += ranks[step:]
            ranks = np.unique(pairs, return_inverse=True)[1]
            depth += step
        order = np.argsort(ranks, kind="stable")
        places, ranks = windows[order], ranks[order]
        before = np.where(places > 0, text[places - 1], 0)
        same = ranks[1:] == ranks[:-1]
        heads = np.flatnonzero(np.concatenate([[True], ~same | (before[1:] != before[:-1])]))
        ends = np.append(heads[1:], len(places)) - 1
        inside = np.ones(len(places), bool)
        inside[heads] = inside[ends] = False
        return cls(before[heads], ends - heads + 1, places[heads], places[ends],
                   np.concatenate([[False], same])[heads], places[inside])

    def earlier_matches(self) -> np.ndarray:
        """Places whose next ``MATCH_BYTES`` bytes also begin at an earlier place."""
        return np.sort(np.concatenate([self.first[self.joined], self.last[self.lengths > 1], self.inner]))


def _anchored_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = []
        ids = batch["doc_id"].to_numpy()
        for block in blocks(batch["text"]):
            n = len(block.data)
            if n < MATCH_BYTES:
                continue
            sums = byte_sums(block.data)
            at = np.arange(n - ANCHOR_BYTES + 1)
            values = span_hash(sums, at, at + ANCHOR_BYTES)
            anchors = smallest_places(values, MATCH_BYTES - ANCHOR_BYTES + 1)
            docs = np.repeat(np.arange(len(block.offsets) - 1), np.diff(block.offsets))
            parts.append(block_rows(ids[block.first:block.last], values, anchors, docs, block.offsets, sums,
                                    MATCH_BYTES))
        if parts:
            yield settle_within_batch(parts, within_documents=True)


def _window_hashes(text: str):
    for block in blocks(pa.array([text]), len(text) * 4 + 1):
        sums = byte_sums(block.data)
        return lambda starts: span_hash(sums, starts, starts + MATCH_BYTES)


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of every open block of a document."""
    for batch in batches:
        rows = []
        for doc_id, text, places in zip(*(batch[name].to_pylist() for name in ("doc_id", "text", "places"))):
            raw = text.encode()
            rows += [(p["shard"], doc_id, p["start"], p["windows"], raw[p["start"]:p["start"] + p["windows"]
                                                                        + MATCH_BYTES - 1]) for p in places]
        columns = list(zip(*rows))
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (
            pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))], ["shard", "doc_id", "start", "windows", "passage"])


def _matches_in_shard(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["doc_id", "start"])
    sizes = rows["windows"].to_numpy()
    begins = np.cumsum(sizes + MATCH_BYTES - 1) - (sizes + MATCH_BYTES - 1)
    first = np.cumsum(sizes) - sizes
    windows = np.repeat(begins - first, sizes) + np.arange(sizes.sum())
    found = RunIndex.build(np.frombuffer(b"".join(rows["passage"]), np.uint8), windows).earlier_matches()
    row = np.searchsorted(begins, found, "right") - 1
    heads = np.flatnonzero(np.concatenate([[True], (found[1:] != found[:-1] + 1) | (row[1:] != row[:-1])])) \
        if len(found) else np.zeros(0, np.int64)
    return pd.DataFrame({"doc_id": rows["doc_id"].to_numpy()[row[heads]],
                         "start": rows["start"].to_numpy()[row[heads]] + found[heads] - begins[row[heads]],
                         "windows": np.diff(np.append(heads, len(found)))})


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Stretches of windows that occur earlier: doc_id, start (in bytes), windows."""
    checkpoint_root(docs.sparkSession)
    found = compare_blocks(docs.select("doc_id", "text").mapInArrow(_anchored_blocks, BLOCKS_SCHEMA), True).checkpoint()
    shared = (found.where("open").drop("open")
              .withColumn("crowd", F.count(F.lit(1)).over(Window.partitionBy("anchor"))))
    text_bytes = found.where("open").agg(F.sum(F.col("windows") + MATCH_BYTES)).first()[0] or 0
    shard = F.pmod(F.xxhash64("anchor"), F.lit(text_bytes // SHARD_BYTES + 1)).alias("shard")
    indexed = (with_places(docs, shared.where(F.col("crowd") <= ANCHOR_BLOCKS)
                           .select("doc_id", "start", "windows", shard), "inner")
               .mapInArrow(_passages, "shard long, doc_id long, start long, windows long, passage binary")
               .groupBy("shard").applyInPandas(_matches_in_shard, "doc_id long, start long, windows long"))
    crowded = shared.where(F.col("crowd") > ANCHOR_BLOCKS).drop("crowd")
    out = found.where("not open").select("doc_id", "start", "windows").unionByName(indexed)
    if crowded.isEmpty():
        return out
    return out.unionByName(single_windows(docs, crowded, _window_hashes, within_documents=True))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans, and ``kept``, the bytes that stay."""
    def remove(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc_id, text, places in zip(frame["doc_id"], frame["text"], frame["places"]):
                raw = (text or "").encode()
                if places is None:
                    rows.append((doc_id, len(raw), 0, 0, raw))
                    continue
                gone = covered(len(raw), places, MATCH_BYTES)
                spans = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
                kept = np.frombuffer(raw, np.uint8)[~gone].tobytes()
                rows.append((doc_id, len(raw), len(raw) - len(kept), spans, kept))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return with_places(docs, repeated_passages(docs), "left").mapInPandas(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_passages_job(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without the 100-byte strings that begin earlier in the corpus."""
    return remove_repeated_passages(read_table(spark, tables, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
