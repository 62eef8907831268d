"""Repeated passages across a corpus: which windows of fixed length occur earlier.

Writing out every window would multiply the corpus.  Instead each window picks an anchor
from its own content, so equal windows pick equal anchors, and neighbouring windows that
share an anchor form one block.  Blocks are compared by anchor and content: an equal block that
came earlier settles all windows of a later one at once.  Only where an anchor stands in blocks
of different content do single windows remain to be compared; those blocks are *open*.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.llm.textblocks import mix, sliding_min, span_hash

BLOCKS_SCHEMA = "anchor long, content long, doc_id long, start long, windows long, repeated boolean"
#: Windows per block, at most; only periodic text comes near it.
BLOCK_WINDOWS = 4096


def smallest_places(values: np.ndarray, width: int) -> np.ndarray:
    """Place of the smallest, then leftmost, of every ``width`` consecutive hashes."""
    bits = np.uint64(len(values).bit_length())
    places = np.arange(len(values), dtype=np.uint64)
    return (sliding_min(values >> bits << bits | places, width) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def cut_blocks(anchors: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and size of each run of neighbouring windows whose anchor is at one place."""
    if not len(windows):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    new = np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (windows[1:] != windows[:-1] + 1)])
    firsts = np.flatnonzero(new)
    sizes = np.diff(np.append(firsts, len(windows)))
    if sizes.max() > BLOCK_WINDOWS:
        parts = -(-sizes // BLOCK_WINDOWS)
        within = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        firsts = np.repeat(firsts, parts) + within * BLOCK_WINDOWS
        sizes = np.minimum(np.repeat(sizes, parts) - within * BLOCK_WINDOWS, BLOCK_WINDOWS)
    return firsts, sizes


def block_rows(doc_ids: np.ndarray, values: np.ndarray, anchors: np.ndarray, docs: np.ndarray, offsets: np.ndarray,
               sums: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Columns of the blocks of a text block.

    ``anchors`` has the place of each window's anchor among ``values``, ``docs`` the row of every
    position, ``offsets`` where rows begin, and ``sums`` the prefix sums that hash content.
    """
    windows = np.flatnonzero(docs[:len(docs) - length + 1] == docs[length - 1:])
    firsts, sizes = cut_blocks(anchors[windows], windows)
    starts = windows[firsts]
    return {"anchor": values[anchors[starts]].view(np.int64),
            "content": span_hash(sums, starts, starts + sizes + length - 1).view(np.int64),
            "doc_id": doc_ids[docs[starts]], "start": starts - offsets[docs[starts]], "windows": sizes}


def settle_within_batch(parts: list[dict[str, np.ndarray]], within_documents: bool) -> pa.RecordBatch:
    """Blocks of one batch, those that repeat an earlier block of the batch marked.

    Marked blocks are settled, so they get an anchor of their own: copies found everywhere
    then reach the shuffle as one row per batch, not as one crowded key.
    """
    rows = {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}
    order = np.lexsort((rows["start"], rows["doc_id"], rows["content"], rows["anchor"]))
    same = np.zeros(len(order), bool)
    for i, name in enumerate(("anchor", "content")):
        values = rows[name][order]
        equal = values[1:] == values[:-1]
        same[1:] = equal if i == 0 else same[1:] & equal
    heads = np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))
    docs = rows["doc_id"][order]
    repeated = np.zeros(len(order), bool)
    repeated[order] = same if within_documents else docs > docs[heads]
    place = mix(rows["doc_id"].astype(np.uint64) * np.uint64(0x9E3779B1) + rows["start"].astype(np.uint64))
    rows["anchor"] = np.where(repeated, place.view(np.int64), rows["anchor"])
    return pa.record_batch({**{name: pa.array(values) for name, values in rows.items()}, "repeated": pa.array(repeated)})


def compare_blocks(blocks: DataFrame, within_documents: bool) -> DataFrame:
    """Blocks that matter: settled ones that occur earlier, and open ones.

    With ``within_documents`` an earlier place in the same document counts; without it only a
    document with a smaller doc_id does.  Returns doc_id, start, windows, anchor and ``open``.
    """
    same_anchor, same_block = Window.partitionBy("anchor"), Window.partitionBy("anchor", "content")
    place = F.struct("doc_id", "start") if within_documents else F.col("doc_id")
    return (blocks
            .withColumn("first", F.min(place).over(same_block))
            .withColumn("mixed", F.min("content").over(same_anchor) != F.max("content").over(same_anchor))
            .withColumn("repeated", F.col("repeated") | (place > F.col("first")))
            .where("repeated or mixed")
            .select("doc_id", "start", "windows", "anchor", (~F.col("repeated")).alias("open")))


def single_windows(docs: DataFrame, open_blocks: DataFrame, hashes: Callable, within_documents: bool) -> DataFrame:
    """Windows of the open blocks that occur earlier, as rows doc_id, start, windows (1).

    ``hashes(text)`` gives a function from window starts to hashes for one text.
    """
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                places = batch["places"][i].values
                counts = places.field("windows").to_numpy()
                starts = np.repeat(places.field("start").to_numpy() - np.cumsum(counts) + counts, counts) \
                    + np.arange(counts.sum())
                yield pa.record_batch({
                    "anchor": pa.array(np.repeat(places.field("anchor").to_numpy(), counts)),
                    "content": pa.array(hashes(batch["text"][i].as_py())(starts).view(np.int64)),
                    "doc_id": pa.array(np.full(len(starts), batch["doc_id"][i].as_py(), np.int64)),
                    "start": pa.array(starts)})

    place = F.struct("doc_id", "start") if within_documents else F.col("doc_id")
    found = with_places(docs, open_blocks, "inner").mapInArrow(
        windows, "anchor long, content long, doc_id long, start long")
    return (found.withColumn("first", F.min(place).over(Window.partitionBy("anchor", "content")))
            .where(place > F.col("first")).select("doc_id", "start", F.lit(1).cast("long").alias("windows")))


def with_places(docs: DataFrame, places: DataFrame, how: str) -> DataFrame:
    """doc_id, text and the document's ``places``: structs of the other columns, in order of start."""
    columns = ["start", *[name for name in places.columns if name not in ("doc_id", "start")]]
    listed = places.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct(*columns))).alias("places"))
    return docs.select("doc_id", "text").join(listed, "doc_id", how)


def covered(size: int, places, length: int) -> np.ndarray:
    """Which of ``size`` positions lie in a window of one of the ``places``."""
    edges = np.zeros(size + 1, np.int64)
    if places is not None and len(places):
        starts = np.array([p["start"] for p in places], np.int64)
        ends = starts + np.array([p["windows"] for p in places], np.int64) + length - 1
        np.add.at(edges, starts, 1)
        np.subtract.at(edges, ends, 1)
    return np.cumsum(edges[:-1]) > 0
