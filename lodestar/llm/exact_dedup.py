"""Exact duplicate documents, found through a sharded cuckoo-filter index of text digests.

Each shard of the index keeps a cuckoo filter of 16-bit fingerprints and, beside it, the
full digests in buckets.  The filter answers most lookups; a hit is verified against the
bucket, so a false positive never merges two texts.  Digests can be inserted and deleted;
a filter that overflows is rebuilt at twice the size from the stored digests.

Texts are equal when they are identical after each run of ASCII white space is replaced by
one space.  Null text counts as empty.  Of equal texts the smallest ``doc_id`` stays; an
empty table gives an empty result; columns other than those named are ignored or passed on.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.textblocks import WORD_SPACE
from lodestar.session import checkpoint_root
from lodestar.sources.tables import read_table

INDEX_SCHEMA = "shard int, digest string, keep_id long, group_size long"
#: Digests held by one shard; the number of shards follows the number of documents.
SHARD_DIGESTS = 50_000
#: Partial groups per digest before the index sees it, so a text copied everywhere is spread.
SALTS = 16


class CuckooIndex:
    """Cuckoo filter over hexadecimal digests, with the digests themselves stored in buckets."""

    SLOTS = 4
    MAX_KICKS = 200

    def __init__(self, buckets: int = 1024):
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self.mask = buckets - 1  # buckets is a power of two
        self.filter = array("H", bytes(2 * self.SLOTS * buckets))
        self.content: dict[int, dict[str, list[int]]] = defaultdict(dict)

    def _places(self, digest: str) -> tuple[int, int, int]:
        mark = int(digest[:4], 16) or 1
        home = int(digest[4:20], 16) & self.mask
        return mark, home, self._other(home, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ (mark * 0x5BD1E995 & self.mask)

    def find(self, digest: str) -> list[int] | None:
        """The stored [keep_id, group_size] of a digest, or None."""
        mark, home, other = self._places(digest)
        for bucket in (home, other):
            if mark in self.filter[bucket * self.SLOTS:(bucket + 1) * self.SLOTS]:
                return self.content[home].get(digest) if home in self.content else None
        return None

    def insert(self, digest: str, keep_id: int, size: int) -> None:
        """Add copies of a text; the smallest id stays."""
        if (known := self.find(digest)) is not None:
            known[0], known[1] = min(known[0], keep_id), known[1] + size
            return
        mark, home, other = self._places(digest)
        self.content[home][digest] = [keep_id, size]
        if not self._place(mark, home, other):
            self._grow()

    def _place(self, mark: int, home: int, other: int) -> bool:
        for bucket in (home, other):
            for slot in range(bucket * self.SLOTS, (bucket + 1) * self.SLOTS):
                if not self.filter[slot]:
                    self.filter[slot] = mark
                    return True
        bucket = other
        for kick in range(self.MAX_KICKS):
            slot = bucket * self.SLOTS + kick % self.SLOTS
            self.filter[slot], mark = mark, self.filter[slot]
            bucket = self._other(bucket, mark)
            for slot in range(bucket * self.SLOTS, (bucket + 1) * self.SLOTS):
                if not self.filter[slot]:
                    self.filter[slot] = mark
                    return True
        return False

    def _grow(self) -> None:
        stored, buckets = list(self.items()), self.mask + 1
        while True:
            buckets *= 2
            self._clear(buckets)
            for digest, value in stored:
                mark, home, other = self._places(digest)
                self.content[home][digest] = value
                if not self._place(mark, home, other):
                    break
            else:
                return

    def delete(self, digest: str) -> bool:
        """Forget a live digest and all its copies; False if it isn't stored."""
        if self.find(digest) is None:
            return False
        mark, home, other = self._places(digest)
        del self.content[home][digest]
        for bucket in (home, other):
            for slot in range(bucket * self.SLOTS, (bucket + 1) * self.SLOTS):
                if self.filter[slot] == mark:
                    self.filter[slot] = 0
                    return True
        return True

    def items(self) -> Iterator[tuple[str, list[int]]]:
        for bucket in self.content.values():
            yield from bucket.items()


def text_digest(text: Column) -> Column:
    """SHA-256 of a text whose runs of ASCII white space are one space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WORD_SPACE + "+", " "), 256)


def _apply_to_shard(rows: pd.DataFrame) -> pd.DataFrame:
    index = CuckooIndex()
    for row in rows.sort_values("step", kind="stable").itertuples(index=False):
        if row.step == 1:
            index.delete(row.digest)
        else:
            index.insert(row.digest, row.keep_id, row.group_size)
    found = [(rows["shard"].iloc[0], digest, *value) for digest, value in index.items()]
    return pd.DataFrame(found, columns=["shard", "digest", "keep_id", "group_size"])


def update_index(added: DataFrame, index: DataFrame | None = None, deleted: DataFrame | None = None,
                 shards: int = 16) -> DataFrame:
    """Index rows (shard, digest, keep_id, group_size) after deletions, then insertions.

    ``added`` has ``digest`` and ``doc_id``; ``deleted`` has ``digest``.  Give the same
    ``shards`` for every update of one index; a shard's digests fit one task.
    """
    shard = F.pmod(F.xxhash64("digest"), F.lit(shards)).cast("int").alias("shard")
    partial = (added.groupBy("digest", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).alias("salt"))
               .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    changes = partial.select(shard, "digest", "keep_id", "group_size", F.lit(2).alias("step"))
    if index is not None:
        changes = changes.unionByName(index.select("shard", "digest", "keep_id", "group_size", F.lit(0).alias("step")))
    if deleted is not None:
        changes = changes.unionByName(deleted.select(
            shard, "digest", F.lit(0).cast("long").alias("keep_id"), F.lit(0).cast("long").alias("group_size"),
            F.lit(1).alias("step")))
    return changes.groupBy("shard").applyInPandas(_apply_to_shard, INDEX_SCHEMA)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256."""
    checkpoint_root(docs.sparkSession)
    digests = docs.select("doc_id", text_digest(F.col("text")).alias("digest")).checkpoint()
    index = update_index(digests, shards=digests.count() // SHARD_DIGESTS + 1)
    return (digests.join(index, "digest")
            .select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
                    F.col("digest").alias("text_sha256")))


def exact_duplicates_job(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents repeat an earlier text exactly, and which document stands for them."""
    return exact_duplicates(read_table(spark, tables, "documents"))


#: The same result by plain grouping.
EXACT_DUPLICATES_SQL = r"""
WITH d AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS h FROM documents)
SELECT doc_id, min(doc_id) OVER (PARTITION BY h) AS keep_id, count(*) OVER (PARTITION BY h) AS group_size,
       doc_id = min(doc_id) OVER (PARTITION BY h) AS kept, h AS text_sha256
FROM d
"""
