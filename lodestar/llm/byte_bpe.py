"""Byte-level BPE encoding and decoding of text columns, without regular expressions.

Code points are mapped to a few classes.  Each class is a function on the states of a small
automaton, and composing such functions is associative, so a vectorised scan finds where every
piece (word, number, punctuation, white space, contraction) begins.  Each distinct piece is merged
once by the vocabulary's ranks and then served from a cache.  The byte offset at which each token ends
is kept, so any stretch of a text can be decoded alone.

Null text encodes like empty text, to no tokens.  Special tokens have no meaning here.
"""

from __future__ import annotations

import base64
import os
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from functools import cache, cached_property
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.textblocks import blocks
from lodestar.sources.tables import read_table

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
#: Distinct pieces a worker remembers before it starts afresh.
CACHED_PIECES = 300_000
SCAN_WIDTH = 256
#: Bytes up to which pieces are merged side by side.
SHORT_PIECE = 24
NO_RANK = np.iinfo(np.int32).max

# Classes of code points.  SHORT and LONG letters can follow an apostrophe as a contraction of
# one letter (s, t, m, d) or begin one of two (re, ve, ll).  White space is INNER unless the next
# character of the text is not white space; then it is a GAP (a space) or a BREAK (any other).
LETTER, SHORT, LONG, NUMBER, OTHER, APOSTROPHE, INNER, GAP, BREAK = range(9)
CLASSES = 9
# States: what the current piece is.
NEW, IN_LETTERS, IN_NUMBER, IN_OTHER, IN_SPACE, AFTER_GAP, AFTER_APOSTROPHE, IN_CONTRACTION = range(8)
STATES = 8


def _step(state: int, kind: int) -> tuple[int, bool]:
    """The next state, and whether this character begins a piece."""
    if kind in (LETTER, SHORT, LONG):
        if state == IN_CONTRACTION or state == AFTER_APOSTROPHE and kind == SHORT:
            return NEW, False
        if state == AFTER_APOSTROPHE and kind == LONG:
            return IN_CONTRACTION, False
        return IN_LETTERS, state not in (IN_LETTERS, AFTER_GAP)
    if kind == NUMBER:
        return IN_NUMBER, state not in (IN_NUMBER, AFTER_GAP)
    if kind in (OTHER, APOSTROPHE):
        begins = state not in (IN_OTHER, AFTER_GAP, AFTER_APOSTROPHE)
        return (AFTER_APOSTROPHE if begins and kind == APOSTROPHE else IN_OTHER), begins
    if kind == INNER:
        return IN_SPACE, state != IN_SPACE
    return (AFTER_GAP if kind == GAP else NEW), True


@cache
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Begin flags by (state, class), the functions' images, their compositions, and each class's function.

    Class ``k`` at the start of a text has its own function, at ``k + CLASSES``.
    """
    begins = np.array([[_step(s, k)[1] for k in range(CLASSES)] for s in range(STATES)])
    functions = [tuple(_step(s, k)[0] for s in range(STATES)) for k in range(CLASSES)]
    functions += [(_step(NEW, k)[0],) * STATES for k in range(CLASSES)]
    number: dict[tuple[int, ...], int] = {}
    for f in functions:
        number.setdefault(f, len(number))
    names = [number[f] for f in functions]
    known = list(number)
    for f in known:  # grows while it is walked, until composition leads nowhere new
        for g in functions:
            if (h := tuple(g[s] for s in f)) not in number:
                number[h] = len(number)
                known.append(h)
    compose = np.array([[number[tuple(g[s] for s in f)] for g in known] for f in known], np.uint8)
    return begins, np.array(known, np.uint8), compose, np.array(names, np.uint8)


@cache
def _classes() -> np.ndarray:
    """Class of every code point, white space being INNER."""
    table = np.full(0x110000, OTHER, np.uint8)
    for point in range(0x110000):
        kind = unicodedata.category(chr(point))[0]
        if kind == "L":
            table[point] = LETTER
        elif kind == "N":
            table[point] = NUMBER
        elif kind == "Z":
            table[point] = INNER
    table[[9, 10, 11, 12, 13, 0x85]] = INNER
    table[[ord(c) for c in "stmd"]] = SHORT
    table[ord("'")] = APOSTROPHE
    return table


def _scan(functions: np.ndarray, compose: np.ndarray, image: np.ndarray) -> np.ndarray:
    """The state before each position, from NEW before the first."""
    n = len(functions)
    if n <= SCAN_WIDTH:
        states, state = np.empty(n, np.uint8), NEW
        for i, f in enumerate(functions.tolist()):
            states[i] = state
            state = image[f, state]
        return states
    rows = -(-n // SCAN_WIDTH)
    table = np.zeros(rows * SCAN_WIDTH, np.uint8)
    table[:n] = functions
    table = table.reshape(rows, SCAN_WIDTH).T.copy()
    for i in range(1, SCAN_WIDTH):
        table[i] = compose[table[i - 1], table[i]]
    entry = _scan(table[-1], compose, image)
    states = np.empty_like(table)
    states[0] = entry
    states[1:] = image[table[:-1], entry]
    return states.T.reshape(-1)[:n]


def piece_starts(points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Positions among code points where a piece begins; ``offsets`` are where texts begin and end."""
    begins, image, compose, names = _automaton()
    kinds = _classes()[points]
    edge = np.zeros(len(points) + 1, bool)
    edge[offsets] = True
    following = np.zeros(len(points), np.uint32)
    following[:-1] = points[1:]
    following[edge[1:]] = 32
    space = kinds == INNER
    last = np.flatnonzero(space)
    last = last[_classes()[following[last]] != INNER]
    kinds[last] = np.where(points[last] == 32, GAP, BREAK)
    for letters, second in (("rv", "e"), ("l", "l")):
        found = np.flatnonzero(following == ord(second))
        kinds[found[np.isin(points[found], [ord(c) for c in letters])]] = LONG
    functions = names[kinds + CLASSES * edge[:-1].astype(np.uint8)]
    states = _scan(functions, compose, image)
    states[edge[:-1]] = NEW
    return np.flatnonzero(begins[states, kinds])


def load_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PieceCache(dict):
    """Numbers pieces as they appear; ``gather`` turns numbered pieces into their token ids."""

    def __init__(self, encode: Callable[[list], tuple[np.ndarray, np.ndarray]]):
        super().__init__()
        self.encode, self.pending = encode, []
        self.ids, self.ends = array("i"), array("q", [0])

    def __missing__(self, piece) -> int:
        self.pending.append(piece)
        self[piece] = number = len(self)
        return number

    def gather(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the pieces end to end, and how many each piece has."""
        if self.pending:
            ids, lengths = self.encode(self.pending)
            self.ends.frombytes((len(self.ids) + np.cumsum(lengths, dtype=np.int64)).tobytes())
            self.ids.frombytes(ids.astype(np.int32).tobytes())
            self.pending = []
        ends = np.frombuffer(self.ends, np.int64)
        lengths = ends[numbers + 1] - ends[numbers]
        if not lengths.any():
            return np.zeros(0, np.int32), lengths
        return ragged(np.frombuffer(self.ids, np.int32), ends[numbers], lengths), lengths

    def restart(self) -> None:
        self.clear()
        self.ids, self.ends = array("i"), array("q", [0])


def ragged(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenation of values[start:start + length] over all rows."""
    before = np.cumsum(lengths) - lengths
    return values[np.repeat(starts - before, lengths) + np.arange(lengths.sum())]


class ByteEncoder:
    """Encodes and decodes with one rank table, keeping its cache between batches."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.pieces = PieceCache(self.merge)
        self.byte_ranks = np.array([ranks.get(bytes([b]), -1) for b in range(256)], np.int32)
        size = max(ranks.values()) + 1
        tokens = [b""] * size
        for token, rank in ranks.items():
            tokens[rank] = token
        self.token_lengths = np.fromiter(map(len, tokens), np.int64, size)
        self.token_starts = np.cumsum(self.token_lengths) - self.token_lengths
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)

    @cached_property
    def _pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted keys of all token pairs that form a token, and its rank.  Decoding doesn't need them."""
        ranks = self.ranks
        pairs = {ranks[token[:cut]] << 32 | ranks[token[cut:]]: rank for token, rank in ranks.items()
                 for cut in range(1, len(token)) if token[:cut] in ranks and token[cut:] in ranks}
        keys = np.array(sorted(pairs), np.int64)
        return keys, np.array([pairs[key] for key in keys.tolist()], np.int32)

    def _rank_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair of tokens forms, or NO_RANK."""
        known, ranks = self._pairs
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        return np.where(known[at] == keys, ranks[at], NO_RANK)

    def _merge_short(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Merge many pieces side by side: each round joins every piece's pair of the lowest rank."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        width = int(sizes.max())
        inside = np.arange(width) < sizes[:, None]
        tokens = np.full((len(pieces), width), -1, np.int32)
        tokens[inside] = self.byte_ranks[np.frombuffer(b"".join(pieces), np.uint8)]
        pairs = np.full((len(pieces), width), NO_RANK, np.int32)
        if width > 1:
            joined = inside[:, 1:]
            pairs[:, :-1][joined] = self._rank_pairs(tokens[:, :-1][joined], tokens[:, 1:][joined])
        rows = np.arange(len(pieces))
        columns = np.arange(width)
        while len(rows):
            at = pairs[rows].argmin(axis=1)
            lowest = pairs[rows, at]
            rows, at, lowest = (x[lowest < NO_RANK] for x in (rows, at, lowest))
            if not len(rows):
                break
            shifted = np.minimum(columns + (columns > at[:, None]), width - 1)
            for table, blank in ((tokens, -1), (pairs, NO_RANK)):
                moved = np.take_along_axis(table[rows], shifted, 1)
                moved[:, -1] = blank
                table[rows] = moved
            tokens[rows, at] = lowest
            sizes[rows] -= 1
            after = at + 1 < sizes[rows]
            pairs[rows, at] = NO_RANK
            r, c = rows[after], at[after]
            pairs[r, c] = self._rank_pairs(tokens[r, c], tokens[r, c + 1])
            r, c = rows[at > 0], at[at > 0]
            pairs[r, c - 1] = self._rank_pairs(tokens[r, c - 1], tokens[r, c])
        return tokens[np.arange(width) < sizes[:, None]], sizes

    def _merge_long(self, piece: bytes) -> list[int]:
        """Merge one long piece through a heap of its pairs, in time n log n."""
        ranks, n = self.ranks, len(piece)
        end = list(range(1, n + 1))  # of the part that begins here; 0 where none begins any more
        before = list(range(-1, n - 1))
        heap = [(rank, i, i + 2) for i in range(n - 1) if (rank := ranks.get(piece[i:i + 2])) is not None]
        heapify(heap)
        while heap:
            _, i, stop = heappop(heap)
            middle = end[i]
            if not middle or middle >= n or end[middle] != stop:
                continue  # one of the two parts has changed since
            end[i], end[middle] = stop, 0
            if stop < n:
                before[stop] = i
                if (rank := ranks.get(piece[i:end[stop]])) is not None:
                    heappush(heap, (rank, i, end[stop]))
            if (left := before[i]) >= 0 and (rank := ranks.get(piece[left:stop])) is not None:
                heappush(heap, (rank, left, stop))
        return [ranks[piece[i:stop]] for i, stop in enumerate(end) if stop]

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the pieces end to end, and how many each has.

        In each piece the adjacent pair of the lowest rank is joined, leftmost first, until no pair is a token.
        """
        found: list = [None if (rank := self.ranks.get(piece)) is None else np.array([rank], np.int32)
                       for piece in pieces]
        short = [i for i, piece in enumerate(pieces) if found[i] is None and len(piece) <= SHORT_PIECE]
        for first in range(0, len(short), 20_000):
            some = short[first:first + 20_000]
            ids, sizes = self._merge_short([pieces[i] for i in some])
            for i, own in zip(some, np.split(ids, np.cumsum(sizes)[:-1])):
                found[i] = own
        for i, piece in enumerate(pieces):
            if found[i] is None:
                found[i] = np.array(self._merge_long(piece), np.int32)
        return np.concatenate(found), np.fromiter(map(len, found), np.int64, len(found))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of texts given as UTF-8 end to end, and each text's offset among them."""
        if len(self.pieces) > CACHED_PIECES:
            self.pieces.restart()
        raw = data.tobytes()
        points = np.frombuffer(raw.decode("utf-8").encode("utf-32-le"), np.uint32)
        if not len(points):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        at = np.flatnonzero((data & 0xC0) != 0x80) if len(points) < len(data) else np.arange(len(data))
        starts = at[piece_starts(points, np.searchsorted(at, offsets))]
        cuts = [*starts.tolist(), len(raw)]
        found = map(self.pieces.__getitem__, [raw[a:b] for a, b in zip(cuts, cuts[1:])])
        ids, lengths = self.pieces.gather(np.fromiter(found, np.int64, len(starts)))
        return ids, np.concatenate([[0], np.cumsum(lengths)])[np.searchsorted(starts, offsets)]

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that token ids stand for."""
        return ragged(self.token_bytes, self.token_starts[ids], self.token_lengths[ids])


_encoders: dict[int, ByteEncoder] = {}


def _encoder(shared) -> ByteEncoder:
    """This worker's encoder for a broadcast rank table."""
    ranks = shared.value
    if id(ranks) not in _encoders:
        _encoders.clear()
        _encoders[id(ranks)] = ByteEncoder(ranks)
    return _encoders[id(ranks)]


def encode_texts(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """One row per document: doc_id, token_ids, and token_ends (the byte at which each token ends)."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared)
        for batch in batches:
            for block in blocks(batch["text"]):
                ids, rows = encoder.encode(block.data, block.offsets)
                ends = np.cumsum(encoder.token_lengths[ids]) - np.repeat(block.offsets[:-1], np.diff(rows))
                yield pa.record_batch({
                    "doc_id": batch["doc_id"].slice(block.first, block.last - block.first),
                    "token_ids": pa.ListArray.from_arrays(rows.astype(np.int32), pa.array(ids)),
                    "token_ends": pa.ListArray.from_arrays(rows.astype(np.int32), pa.array(ends.astype(np.int32)))})

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, token_ids array<int>, token_ends array<int>")


def decode_texts(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Adds ``decoded``, the bytes that each row's tokens stand for, laid out by ``token_ends``."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared)
        for whole in batches:
            for first in range(0, whole.num_rows, 500):
                batch = whole.slice(first, 500)
                ids, ends = batch["token_ids"], batch["token_ends"]
                rows = np.concatenate([[0], np.cumsum(np.diff(ids.offsets.to_numpy()))])
                data = encoder.decode(ids.flatten().to_numpy())
                sizes = np.zeros(len(batch), np.int64)
                full = np.flatnonzero(np.diff(rows))
                sizes[full] = ends.flatten().to_numpy()[rows[full + 1] - 1]
                offsets = np.concatenate([[0], np.cumsum(sizes)])
                binary = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(batch), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])
                yield pa.record_batch([*batch.columns, binary.cast(pa.binary())], [*batch.schema.names, "decoded"])

    schema = ", ".join(f"`{name}` {kind}" for name, kind in encoded.dtypes)
    return encoded.mapInArrow(decode, f"{schema}, decoded binary")


def tokenize_round_trip_job(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts of every document with digests of its ids and of the text decoded from them."""
    ranks = load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS))
    decoded = decode_texts(encode_texts(read_table(spark, tables, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
