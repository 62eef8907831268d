"""Phrase collocations counted with weighted acyclic automata.

Text is cut at punctuation into pieces, and pieces into words.  From every word on, up to
``LONGEST`` words are read.  Each shard of text sorts these sequences and builds a counting
automaton from them: states are shared beginnings, arcs are words, weights are counts.  The
automata are cut into ranges of the sorted order, and every range is united over all shards by
adding weights, so no task sees more than a range however frequent a word is.  A beginning that
continues across a border has a part of its count in each range; the parts are added at the end.

A phrase is as strong as its weakest cut: ``2000000 * a / (l + r)`` for ``a`` occurrences of the
phrase and ``l`` and ``r`` of the two parts.  Counts are exact, and so is the arithmetic.

Only A-Z are lower-cased.  Null text counts as empty, a null language as ``und``; repeated rows
count each.  Equal scores are ordered by count, then by phrase in byte order.  An empty table gives
an empty result, and other columns are ignored.
"""

from __future__ import annotations

import bisect
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.llm.textblocks import blocks
from lodestar.session import checkpoint_root
from lodestar.sources.tables import read_table

LONGEST = 4
LEAST_COUNT = 30
#: A phrase is dropped when a longer one around it has this share of its occurrences.
ABSORBED_PERCENT = 80
TOP = 2_000
UNKNOWN = "und"
#: Word occurrences in one shard's automaton.
SHARD_WORDS = 1_000_000
#: Characters of text that one range stands for.
RANGE_CHARS = 10_000_000
#: Sampled sequences per range from which its borders are chosen, and the text read for them.
BORDER_SAMPLE = 20
BORDER_CHARS = 200_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BREAK, _SPACE = np.zeros(256, bool), np.zeros(256, bool)
_BREAK[list(b".,;:!?\n\x0b\x0c\r")] = True
_SPACE[list(b" \t")] = True
#: Depth 0 is the language, depths 1 to LONGEST are words.
_DEPTHS = LONGEST + 1


def _text_words(texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Per block of a text column: its words, the row of each, and a number of the piece it lies in."""
    for block in blocks(texts):
        data = _LOWER[block.data]
        edge = np.zeros(len(data) + 1, bool)
        edge[block.offsets] = True
        cut = _BREAK[data]
        inside = ~(cut | _SPACE[data])
        starts = inside.copy()
        starts[1:] &= ~inside[:-1] | edge[1:-1]
        starts = np.flatnonzero(starts)
        if not len(starts):
            continue
        sizes = np.add.reduceat(inside, starts, dtype=np.int64)
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        words = pa.Array.from_buffers(pa.large_binary(), len(starts), [
            None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data[inside]))])
        piece = np.cumsum(cut | edge[:-1])[starts]
        yield words, block.first + np.searchsorted(block.offsets, starts, "right") - 1, piece


@dataclass
class CountAutomaton:
    """A deterministic acyclic automaton over word numbers, stored depth by depth.

    ``arcs[d]`` are the words on the arcs into depth ``d`` in sorted order, ``first[d]`` says at
    which arc of the next depth each state's own arcs begin, and ``weights`` are the counts of
    whole sequences.  Word 0 is the end of a piece; other numbers point into ``words``, which
    is sorted, so numbers compare like words.
    """
    words: pa.Array
    arcs: list[np.ndarray]
    first: list[np.ndarray]
    weights: np.ndarray

    @classmethod
    def build(cls, words: pa.Array, columns: list[np.ndarray], weights: np.ndarray) -> CountAutomaton:
        """From sequences (one column per depth) that are sorted and differ from one another."""
        new = np.zeros(len(weights), bool)
        arcs, first, begins = [], [], []
        for column in columns:
            new[:1] = True
            new[1:] |= column[1:] != column[:-1]
            begins.append(np.flatnonzero(new))
            arcs.append(column[begins[-1]])
        for own, below in zip(begins, begins[1:]):
            first.append(np.searchsorted(below, own))
        return cls(words, arcs, first, weights)

    def sequences(self) -> list[np.ndarray]:
        """The sorted sequences again, one column per depth."""
        columns = [self.arcs[-1]]
        repeats = np.ones(len(self.arcs[-1]), np.int64)
        for depth in range(len(self.arcs) - 2, -1, -1):
            repeats = np.add.reduceat(repeats, self.first[depth]) if len(repeats) else repeats
            columns.insert(0, np.repeat(self.arcs[depth], repeats))
        return columns

    def counts(self, depth: int) -> np.ndarray:
        """Weight of every state at ``depth``: how often its beginning occurs."""
        found = self.weights
        for level in range(len(self.arcs) - 2, depth - 1, -1):
            found = np.add.reduceat(found, self.first[level]) if len(found) else found
        return found

    def place(self, border: tuple[bytes | None, ...], columns: list[np.ndarray], words: list[bytes]) -> int:
        """Where the first sequence lies that isn't before ``border``; the end of a piece is None."""
        low, high = 0, len(self.weights)
        for word, column in zip(border, columns):
            number = 0 if word is None else bisect.bisect_left(words, word) + 1
            known = word is None or (number <= len(words) and words[number - 1] == word)
            here = column[low:high]
            low, high = low + np.searchsorted(here, number), low + np.searchsorted(here, number, "right" if known else "left")
            if not known:
                break
        return int(low)

    def part(self, columns: list[np.ndarray], low: int, high: int) -> CountAutomaton:
        """The automaton of sequences ``low`` to ``high``, with only the words it uses."""
        columns = [column[low:high] for column in columns]
        used = np.unique(np.concatenate([np.unique(column) for column in columns]))
        used = used[used > 0]
        numbers = [(np.searchsorted(used, column) + (column > 0)).astype(np.uint32) for column in columns]
        return self.build(self.words.take(pa.array(used.astype(np.int64) - 1)), numbers, self.weights[low:high])


def _united(words: list[pa.Array], numbers: list[list[np.ndarray]], weights: list[np.ndarray]) -> CountAutomaton:
    """One automaton from several lists of sequences, each with its own word list."""
    encoded = pa.concat_arrays(words).dictionary_encode()
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    number = np.empty(len(order), np.uint64)
    number[order] = np.arange(1, len(order) + 1, dtype=np.uint64)
    # As many depths as fit 64 bits form one sort key.
    bits = np.uint64(max(13, len(order).bit_length()))
    depths = [range(d, min(d + 64 // int(bits), _DEPTHS)) for d in range(0, _DEPTHS, 64 // int(bits))]
    keys, first = [np.zeros(sum(map(len, weights)), np.uint64) for _ in depths], 0
    start = 0
    for own, sequences, counted in zip(words, numbers, weights):
        new = np.concatenate([np.zeros(1, np.uint64), number[encoded.indices[first:first + len(own)].to_numpy()]])
        first += len(own)
        for key, together in zip(keys, depths):
            part = key[start:start + len(counted)]
            for depth in together:
                part <<= bits
                part |= new[sequences[depth]]
        start += len(counted)
    at = np.lexsort(keys[::-1]) if len(keys) > 1 else np.argsort(keys[0])
    new = np.zeros(len(at), bool)
    new[:1] = True
    for place, key in enumerate(keys):
        keys[place] = key = key[at]
        new[1:] |= key[1:] != key[:-1]
    begins = np.flatnonzero(new)
    columns = []
    for key, together in zip(keys, depths):
        key = key[begins]
        columns += [(key >> bits * np.uint64(together[-1] - depth) & (np.uint64(1) << bits) - np.uint64(1)).astype(np.uint32)
                    for depth in together]
    return CountAutomaton.build(encoded.dictionary.take(pa.array(order)), columns,
                                np.add.reduceat(np.concatenate(weights)[at], begins))


class _Shard:
    """Words read so far, until they become an automaton."""

    def __init__(self):
        self.languages: dict[bytes, int] = {}
        self.words: list[pa.Array] = []
        self.language: list[np.ndarray] = []
        self.piece: list[np.ndarray] = []
        self.size = self.pieces = 0

    @classmethod
    def read(cls, batches: Iterator[pa.RecordBatch]) -> Iterator[_Shard]:
        """Shards of about ``SHARD_WORDS`` words from batches with text and lang."""
        shard = cls()
        for batch in batches:
            names = [(name if name is not None else UNKNOWN).encode() for name in batch.column("lang").to_pylist()]
            for words, rows, piece in _text_words(batch.column("text")):
                codes = [shard.languages.setdefault(name, len(shard.languages)) for name in names[rows[0]:rows[-1] + 1]]
                shard.words.append(words)
                shard.language.append(np.array(codes)[rows - rows[0]])
                shard.piece.append(piece + shard.pieces)
                shard.pieces = int(shard.piece[-1][-1]) + 1
                shard.size += len(words)
                if shard.size >= SHARD_WORDS:
                    yield shard
                    shard = cls()
                    pa.default_memory_pool().release_unused()
        if shard.size:
            yield shard

    def sequences(self) -> tuple[pa.Array, list[np.ndarray]]:
        """The distinct words, and from every word on its language and up to ``LONGEST`` words."""
        words = pa.concat_arrays([pa.array(list(self.languages), pa.large_binary()), *self.words]).dictionary_encode()
        self.words.clear()
        numbers = words.indices.to_numpy().astype(np.uint32) + np.uint32(1)
        names, numbers = numbers[:len(self.languages)], numbers[len(self.languages):]
        piece = np.concatenate(self.piece)
        columns = [names[np.concatenate(self.language)], numbers]
        for ahead in range(1, LONGEST):
            column = np.zeros_like(numbers)
            column[:-ahead] = np.where(piece[ahead:] == piece[:-ahead], numbers[ahead:], 0)
            columns.append(column)
        return words.dictionary, columns

    def automaton(self) -> CountAutomaton:
        words, columns = self.sequences()
        return _united([words], [columns], [np.ones(len(columns[0]), np.int64)])


def _range_borders(docs: DataFrame, ranges: int, chars: int) -> list[tuple[bytes | None, ...]]:
    """Sequences that cut the sorted order into ``ranges`` parts of similar size.

    They are chosen from a sample, which changes the sizes of the ranges but no result.
    """
    kept = BORDER_SAMPLE * ranges / max(1, min(chars, ranges * BORDER_CHARS) / 6)

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chance = np.random.default_rng(1)
        for shard in _Shard.read(batches):
            words, columns = shard.sequences()
            at = np.flatnonzero(chance.random(shard.size) < kept)
            listed = [words.take(pa.array(np.where(c[at] > 0, c[at].astype(np.int64) - 1, 0), mask=c[at] == 0))
                      for c in columns]
            yield pa.record_batch([column.cast(pa.binary()) for column in listed], names)

    names = [f"w{depth}" for depth in range(_DEPTHS)]
    some = docs.sample(min(1.0, ranges * BORDER_CHARS / max(1, chars)), seed=1)
    found = some.mapInArrow(sample, ", ".join(f"{name} binary" for name in names)).toPandas()
    ordered = sorted((tuple(None if word is None else bytes(word) for word in row) for row in found.itertuples(index=False)),
                     key=lambda row: [(word is not None, word or b"") for word in row])
    return [ordered[len(ordered) * i // ranges] for i in range(1, ranges)] if ordered else []


def phrase_counts(docs: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """Rows (lang, size, phrase, f): every phrase of up to ``LONGEST`` words that occurs ``least`` times.

    Rows of size 0 give the number of all words of a language.
    """
    docs = docs.select("text", "lang")
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    ranges = max(chars // RANGE_CHARS + 1, 4 * docs.sparkSession.sparkContext.defaultParallelism)
    borders = docs.sparkSession.sparkContext.broadcast(_range_borders(docs, ranges, chars))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _Shard.read(batches):
            whole = shard.automaton()
            columns, words = whole.sequences(), whole.words.to_pylist()
            places = [0, *(whole.place(border, columns, words) for border in borders.value), len(whole.weights)]
            for number, (low, high) in enumerate(zip(places, places[1:])):
                if low < high:
                    raw = pickle.dumps(whole.part(columns, low, high))
                    yield pa.record_batch([pa.array([number], pa.int32()), pa.array([len(raw)], pa.int64()),
                                           pa.array([pa.compress(raw, "zstd", asbytes=True)], pa.binary())],
                                          ["part", "size", "automaton"])

    def unite(rows: pd.DataFrame) -> pd.DataFrame:
        parts = [pickle.loads(pa.decompress(raw, size, "zstd", asbytes=True))
                 for raw, size in zip(rows["automaton"], rows["size"])]
        whole = _united([p.words for p in parts], [p.sequences() for p in parts], [p.weights for p in parts])
        found = pd.concat([_frequent(whole, depth, least) for depth in range(_DEPTHS)])
        del parts, whole
        pa.default_memory_pool().release_unused()
        return found

    parts = docs.mapInArrow(build, "part int, size long, automaton binary")
    return (parts.groupBy("part").applyInPandas(unite, "lang string, size int, phrase string, f long")
            .groupBy("lang", "size", "phrase").agg(F.sum("f").alias("f")).where((F.col("f") >= least) | (F.col("size") == 0)))


def _frequent(whole: CountAutomaton, depth: int, least: int) -> pd.DataFrame:
    """Beginnings of ``depth`` words that occur often, or that may go on in a neighbouring range."""
    counts = whole.counts(depth)
    wanted = (counts >= least) | (depth == 0)
    # Only the first and last state of a depth can have another part elsewhere.
    wanted[[0, -1]] = True
    at = np.flatnonzero(wanted & (whole.arcs[depth] > 0))
    names, state = [], at
    for level in range(depth, -1, -1):
        names.insert(0, whole.words.take(pa.array(whole.arcs[level][state].astype(np.int64) - 1)).cast(pa.large_string()))
        if level:
            state = np.searchsorted(whole.first[level - 1], state, "right") - 1
    phrase = pc.binary_join_element_wise(*names[1:], pa.scalar(" ", pa.large_string())) if depth else pa.array([""] * len(at))
    return pd.DataFrame({"lang": names[0].to_pandas(), "size": depth, "phrase": phrase.to_pandas(), "f": counts[at]})


def _whole(number: Column | int) -> Column:
    return (F.lit(number) if isinstance(number, int) else number).cast("decimal(19,0)")


def cut_score(a: Column, left: Column, right: Column) -> Column:
    """2000000 * a / (left + right) without its fraction; exact for all 64-bit counts."""
    product = _whole(2_000_000).cast("decimal(7,0)") * _whole(a)
    return F.call_function("div", product, _whole(left) + _whole(right))


def score_phrases(counts: DataFrame, top: int = TOP) -> DataFrame:
    """The best phrases of each language from ``phrase_counts``: lang, rank, phrase, a, l, r, n, score."""
    words = F.split("phrase", " ")
    phrases = counts.where("size > 1").withColumnRenamed("f", "a")

    def part(first, length):
        return F.array_join(F.slice(words, first, length), " ")

    # Shorter phrases inside each one, with the count of the most frequent phrase around them.
    inner = F.expr("""flatten(transform(sequence(2, size - 1), n -> transform(sequence(1, size - n + 1),
                      i -> array_join(slice(split(phrase, ' '), i, n), ' '))))""")
    around = (phrases.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    standing = (phrases.join(around, ["lang", "phrase"], "left")
                .where(F.col("longer").isNull() | (_whole(F.col("longer")) * 100 < _whole(F.col("a")) * ABSORBED_PERCENT)))
    k = F.col("k")
    cuts = standing.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"), "size")
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), k).alias("left"), part(k + 1, F.col("size") - k).alias("right"))
    known = counts.where("size > 0")
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("f").alias(count)), ["lang", side])
    weakest = (cuts.withColumn("score", cut_score(F.col("a"), F.col("l"), F.col("r")))
               .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = (weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
            .withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top))
    totals = counts.where("size = 0").select("lang", F.col("f").alias("n"))
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def phrase_collocations(docs: DataFrame) -> DataFrame:
    """The first ``TOP`` collocations of each language of documents (text, lang)."""
    checkpoint_root(docs.sparkSession)
    return score_phrases(phrase_counts(docs).checkpoint())


def phrase_collocations_job(spark: SparkSession, tables: str) -> DataFrame:
    """Word sequences that belong together, by language."""
    return phrase_collocations(read_table(spark, tables, "documents"))
