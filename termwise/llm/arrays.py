"""Texts of an Arrow column as flat NumPy arrays: folded bytes, words with 64-bit hashes, shingles.

Everything here works on a whole batch of texts at once. A word is a maximal run of bytes other
than space, tab, line feed, vertical tab, form feed and carriage return; ``A``-``Z`` are lower-cased.
A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are cut into groups of about this many bytes, so a task's arrays stay small.
SLICE_BYTES = 2 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_CODE = np.random.default_rng(20_000_003).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = np.ones(1, dtype=np.uint64)
_inverse = np.ones(1, dtype=np.uint64)


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverse
    if len(_powers) < n:
        size = max(n, SLICE_BYTES + (1 << 18))
        step = np.full(size, _BASE, dtype=np.uint64)
        back = np.full(size, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
        step[0] = back[0] = 1
        _powers, _inverse = np.cumprod(step), np.cumprod(back)
    return _powers, _inverse


@dataclass
class Texts:
    """The bytes of many texts, one after another; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def row_of_byte(self) -> np.ndarray:
        return np.repeat(np.arange(len(self), dtype=np.int32), np.diff(self.offsets))


def texts(column: pa.Array | pa.ChunkedArray) -> Texts:
    """The texts of an Arrow string column; nulls become empty texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return Texts(raw[bounds[0] : bounds[-1]], bounds - bounds[0])


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts hold about ``size`` bytes; no text is cut."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes) // size
        starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
        for a, b in zip(starts, np.r_[starts[1:], batch.num_rows]):
            yield batch.slice(int(a), int(b - a))


@dataclass
class Words:
    """All words of many texts in order: hash, the text each belongs to, and its bytes in ``Texts.data``."""

    hashes: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    n_texts: int

    def per_text(self) -> np.ndarray:
        return np.bincount(self.rows, minlength=self.n_texts)


def words(t: Texts, fold: bool = True) -> Words:
    """Split texts into words and hash each word's bytes, lower-cased unless ``fold`` is false."""
    n = len(t.data)
    inside = ~_SPACE[t.data]
    before = np.r_[False, inside[:-1]] if n else inside
    edges = t.offsets[:-1][(t.offsets[:-1] < n) & (np.diff(t.offsets) > 0)]
    first = inside & ~before
    first[edges] = inside[edges]
    last = inside & ~np.r_[inside[1:], False] if n else inside
    last[edges[1:] - 1] = inside[edges[1:] - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    powers, inverse = _power_tables(n + 1)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODE[_LOWER[t.data] if fold else t.data] * powers[:n], out=sums[1:])
    hashes = mix64((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
    rows = np.searchsorted(t.offsets, starts, side="right") - 1
    return Words(hashes, rows, starts, ends, len(t))


def hash_word(word: str) -> int:
    """The hash that ``words`` gives one word."""
    return int(words(texts(pa.array([word]))).hashes[0])


def shingles(w: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of every ``n`` words in a row, as (text, hash) sorted by both.

    A text with fewer words has its whole word sequence as its only shingle; one without words has none.
    """
    counts = w.per_text()
    size = len(w.hashes)
    spread = [np.uint64(pow(_BASE, 2 * i + 3, 1 << 64)) for i in range(n)]
    at = np.arange(size)
    begin = np.repeat(np.cumsum(counts) - counts, counts)
    left = np.repeat(counts, counts) - (at - begin)
    total = np.zeros(size, dtype=np.uint64)
    for i in range(n):
        step = np.zeros(size, dtype=np.uint64)
        step[: size - i] = w.hashes[i:] if i else w.hashes
        total += np.where(left > i, step * spread[i], np.uint64(i + 1))
    keep = (left >= n) | (at == begin)
    rows, hashes = w.rows[keep], mix64(total[keep])
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    new = np.r_[True, (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])] if len(rows) else np.zeros(0, bool)
    return rows[new], hashes[new]
