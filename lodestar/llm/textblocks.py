"""Vectorised views of text columns: byte blocks, word boundaries and rolling hashes.

Arrow batches are cut into blocks of a few megabytes, so the working arrays of a
task stay small whatever the batch holds; a longer document forms a block of its own.
Hashes are polynomials modulo 2**64 over random byte values, so any span of a block
is hashed in constant time from prefix sums, and equal spans hash alike everywhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2_000_000
#: Space, tab, line feed, vertical tab, form feed and carriage return.
WORD_SPACE = r"[\x20\x09-\x0D]"

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2 ** 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2 ** 63, 256, dtype=np.uint64)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class Block:
    """Rows ``first`` to ``last`` of a batch: their UTF-8 bytes end to end, and each row's offset."""
    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


def blocks(texts: pa.Array, target: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a text column into blocks of about ``target`` bytes; null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + target, "right")) - 1)
        last = min(last, len(texts))
        yield Block(first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


class _Powers:
    """Powers of the hash base and of its inverse, grown to the longest block seen."""
    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, 2 * len(cls.up))
            for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.cumprod(steps))
        return cls.up[:n], cls.down[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Weighted prefix sums of 64-bit values, from which ``span_hash`` reads any span."""
    up, _ = _Powers.upto(len(values))
    sums = np.empty(len(values) + 1, np.uint64)
    sums[0] = 0
    np.cumsum(values * up, out=sums[1:])
    return sums


def byte_sums(data: np.ndarray) -> np.ndarray:
    return prefix_sums(_BYTE_VALUES[data])


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span [start, end), equal for equal content wherever it lies."""
    _, down = _Powers.upto(len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def words(block: Block, lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte start and end of every word of a block, and each row's offset among the words."""
    space = _IS_SPACE[block.data]
    inside = ~space
    edge = np.zeros(len(inside) + 1, bool)
    edge[block.offsets] = True
    begins, finishes = inside.copy(), inside
    if len(inside):
        begins[1:] &= space[:-1] | edge[1:-1]
        finishes = inside.copy()
        finishes[:-1] &= space[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    return starts, ends, np.searchsorted(starts, block.offsets)


def word_hashes(block: Block, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word (A-Z lower-cased on request) and each row's offset among the words."""
    starts, ends, rows = words(block)
    return span_hash(byte_sums(_LOWER[block.data] if lower else block.data), starts, ends), rows


def window_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive values."""
    at = np.arange(max(0, len(values) - length + 1))
    return span_hash(prefix_sums(values), at, at + length)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of ``width`` consecutive values, in log2(width) passes."""
    if len(values) < width:
        return values[:0]
    out, have = values, 1
    while 2 * have <= width:
        out = np.minimum(out[:-have], out[have:])
        have *= 2
    return out if have == width else np.minimum(out[:len(values) - width + 1], out[width - have:])
