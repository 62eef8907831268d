"""Packing tokenized documents into fixed-length training sequences with little padding.

A document longer than a sequence fills whole sequences first.  What is left of it is placed by
the sum-of-squares rule: of all levels to which open sequences are filled, and a new one, it goes
where the sum of the squared counts of open sequences per level becomes smallest.  The counts are
kept in one array by level.  That keeps levels varied, so later documents find a gap of their size.

Each task packs the documents of its own partition, holding only open sequences in memory.  At its
end the open ones are poured together, and the last remainder is cut at powers of two, lengths that
need no padding.  Null and empty texts still have the end-of-document token and are packed like others.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.byte_bpe import PieceCache
from lodestar.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
TOKENIZER = "byte_bpe_50k.json"
#: Distinct words a worker remembers before it starts afresh.
CACHED_WORDS = 1_500_000
WORDS_JOINED = 1_000
#: Documents tokenized at a time.
ENCODED_TOGETHER = 500
PACKED_SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, "
                 "offset long")

#: A space before a visible character always begins a token, so texts can be encoded between them.
_BEFORE_WORD = re.compile(r" (?=\S)")


class Tokenizer:
    """A byte-level tokenizer file, with a cache of the ids of what stands between spaces."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer as Definition
        self.tokenizer = Definition.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))  # one character for each byte
        self.words = PieceCache(self._encode_words)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of new words, each with the space before it, and how many each has."""
        ids, lengths = [], []
        for first in range(0, len(words), WORDS_JOINED):
            some = words[first:first + WORDS_JOINED]
            found = np.array(self.tokenizer.encode_batch_fast([" " + " ".join(some)], add_special_tokens=False)[0].ids, np.int64)
            stops = np.cumsum([len(word.encode()) + 1 for word in some])
            cuts = np.searchsorted(np.cumsum(self.token_bytes[found]), stops) + 1
            ids.append(found)
            lengths.append(np.diff(cuts, prepend=0))
        return np.concatenate(ids), np.concatenate(lengths)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        if len(self.words) > CACHED_WORDS:
            self.words.restart()
        parts = [_BEFORE_WORD.split(text) for text in texts]
        heads = self.tokenizer.encode_batch_fast([words.pop(0) for words in parts], add_special_tokens=False)
        rows = np.cumsum([0, *map(len, parts)])
        numbers = np.fromiter(map(self.words.__getitem__, chain.from_iterable(parts)), np.int64, rows[-1])
        ids, lengths = self.words.gather(numbers)
        cuts = np.concatenate([[0], np.cumsum(lengths)])[rows].tolist()
        return [np.concatenate([np.array(head.ids, np.int32), ids[start:end]])
                for head, start, end in zip(heads, cuts, cuts[1:])]


class SequencePacker:
    """Open sequences by fill level; ``place`` and ``finish`` yield the pieces of closed ones.

    A piece is (doc_id, start, ids, doc_tokens); it is yielded with its sequence and offset.
    """

    def __init__(self, capacity: int = SEQUENCE_TOKENS, first_sequence: int = 0):
        self.capacity, self.next_sequence = capacity, first_sequence
        self.counts = np.zeros(capacity + 1, np.int64)
        self.open: dict[int, list[list]] = defaultdict(list)

    def _close(self, pieces: list) -> Iterator[tuple]:
        offset = 0
        for piece in pieces:
            yield *piece, self.next_sequence, offset
            offset += len(piece[2])
        self.next_sequence += 1

    def _best_level(self, size: int) -> int:
        """The level whose choice minimises the sum of squared counts; the fullest of equals."""
        levels = self.capacity - size + 1
        change = 2 * self.counts[size:] + 1 - 2 * self.counts[:levels] + 1
        change[-1] -= 2 * self.counts[-1] + 1  # a full sequence is no longer open
        change[1:][self.counts[1:levels] == 0] = np.iinfo(np.int64).max
        change[0] -= 1  # a new sequence leaves no level
        return levels - 1 - int(change[::-1].argmin())

    def place(self, doc_id: int, ids: np.ndarray) -> Iterator[tuple]:
        whole = len(ids) - len(ids) % self.capacity
        for start in range(0, whole, self.capacity):
            yield from self._close([(doc_id, start, ids[start:start + self.capacity], len(ids))])
        if size := len(ids) - whole:
            level = self._best_level(size)
            pieces = []
            if level:
                pieces = self.open[level].pop()
                self.counts[level] -= 1
            pieces.append((doc_id, whole, ids[whole:], len(ids)))
            if level + size == self.capacity:
                yield from self._close(pieces)
            else:
                self.open[level + size].append(pieces)
                self.counts[level + size] += 1

    def finish(self) -> Iterator[tuple]:
        """Pour the open sequences together, then cut the remainder at powers of two."""
        left = sum(level * len(found) for level, found in self.open.items())
        room = self.capacity if left >= self.capacity else 1 << max(left, 1).bit_length() - 1
        pieces, filled = [], 0
        for level in sorted(self.open, reverse=True):
            for doc_id, start, ids, total in chain.from_iterable(self.open[level]):
                while len(ids):
                    part = ids[:room - filled]
                    pieces.append((doc_id, start, part, total))
                    filled, start, ids = filled + len(part), start + len(part), ids[len(part):]
                    if filled == room:
                        yield from self._close(pieces)
                        left -= room
                        room = self.capacity if left >= self.capacity else 1 << max(left, 1).bit_length() - 1
                        pieces, filled = [], 0
        self.open.clear()
        self.counts[:] = 0


_tokenizers: dict[int, Tokenizer] = {}


def pack_documents(docs: DataFrame, definition: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece: where it lies in its document and in its sequence, and its ids.

    ``definition`` is the content of a tokenizer file.  ``ids`` are little-endian unsigned
    32-bit numbers; ``capacity`` is a power of two.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key = hash(shared.value)
        if key not in _tokenizers:
            _tokenizers.clear()
            _tokenizers[key] = Tokenizer(shared.value)
        tokenizer = _tokenizers[key]
        packer = SequencePacker(capacity, TaskContext.get().partitionId() << 32)

        def rows(pieces: list[tuple]) -> pd.DataFrame:
            return pd.DataFrame([(doc_id, start, len(ids), ids.astype("<u4").tobytes(), total, sequence, offset)
                                 for doc_id, start, ids, total, sequence, offset in pieces],
                                columns=[c.split()[0] for c in PACKED_SCHEMA.split(", ")])

        for frame in frames:
            for first in range(0, len(frame), ENCODED_TOGETHER):
                some = frame.iloc[first:first + ENCODED_TOGETHER]
                closed = []
                for doc_id, ids in zip(some["doc_id"], tokenizer.encode([text or "" for text in some["text"]])):
                    closed += packer.place(doc_id, np.append(ids, END_OF_DOCUMENT))
                yield rows(closed)
        yield rows(list(packer.finish()))

    return docs.select("doc_id", "text").mapInPandas(pack, PACKED_SCHEMA)


def packed_sequences_job(spark: SparkSession, tables: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        packed = pack_documents(read_table(spark, tables, "documents"), file.read())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")
