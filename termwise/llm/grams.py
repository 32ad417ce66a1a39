"""Character n-grams of whole batches of texts, hashed to a fixed number of buckets."""

from __future__ import annotations

import numpy as np

from termwise.llm.arrays import Texts

# ASCII letters in lower case and every byte of a non-ASCII character stay; all else becomes a space.
_FOLD = np.full(256, 32, dtype=np.uint8)
_FOLD[128:] = np.arange(128, 256)
_FOLD[97:123] = np.arange(97, 123)
_FOLD[65:91] = np.arange(97, 123)


def folded(t: Texts) -> np.ndarray:
    """Bytes with letters in lower case (ASCII and Latin-1) and other ASCII characters as spaces."""
    out = _FOLD[t.data]
    if len(out) > 1:
        after = out[1:]
        capital = (out[:-1] == 0xC3) & (after >= 0x80) & (after <= 0x9E)
        after[capital] += 32
    return out


def hashed_grams(data: np.ndarray, rows: np.ndarray, n: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, bucket) of every ``n`` bytes in a row of one text, for ``n`` up to 8 and up to 32 ``bits``."""
    size = len(data) - n + 1
    if size <= 0:
        return np.zeros(0, np.int32), np.zeros(0, np.uint32)
    kind = np.uint32 if n <= 4 else np.uint64
    code = data[:size].astype(kind)
    for i in range(1, n):
        code |= data[i : i + size].astype(kind) << kind(8 * i)
    if n <= 4:
        code = (code + np.uint32(n)) * np.uint32(0x9E3779B1)
        code = (code ^ (code >> np.uint32(15))) * np.uint32(0x85EBCA77)
        bucket = code >> np.uint32(32 - bits)
    else:
        code = (code + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)
        bucket = (code >> np.uint64(64 - bits)).astype(np.uint32)
    whole = rows[:size] == rows[n - 1 :]
    return rows[:size][whole], bucket[whole]
