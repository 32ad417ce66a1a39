"""A compact n-gram trie: Elias-Fano coded levels with quantised log-probabilities.

Level one holds the words, level two the words seen before each of them. A word's predecessors are
stored relative to its own rank, which makes the whole level one rising sequence; rising pointers
tell where each word's part begins. All levels lie in one file and are memory-mapped.
"""

from __future__ import annotations

import json

import numpy as np

ONE = np.uint64(1)


class EliasFano:
    """A rising sequence of whole numbers: low bits packed, high bits as a unary bit vector."""

    def __init__(self, low: np.ndarray, high: np.ndarray, ones: np.ndarray, size: int, bits: int):
        self.low, self.high, self.ones, self.size, self.bits = low, high, ones, size, bits
        self.zeros = np.arange(len(ones), dtype=np.int64) * 64 - ones

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = values.astype(np.uint64)
        n = len(values)
        top = int(values[-1]) if n else 0
        bits = min(56, max(0, (top // max(n, 1)).bit_length() - 1))
        low = values & np.uint64((1 << bits) - 1)
        # Groups of a multiple of eight values end at whole bytes.
        groups = [low[i : i + 65_536] for i in range(0, n, 65_536)] if bits else []
        fields = [np.packbits(((g[:, None] >> np.arange(bits, dtype=np.uint64)) & ONE).astype(np.uint8), bitorder="little") for g in groups]
        packed = np.concatenate(fields or [np.zeros(0, np.uint8)])
        buckets = (top >> bits) + 2
        unary = np.zeros(-(-(n + buckets) // 64) * 64, dtype=np.uint8)
        unary[(values >> np.uint64(bits)).astype(np.int64) + np.arange(n)] = 1
        high = np.packbits(unary, bitorder="little").view(np.uint64)
        ones = np.r_[0, np.cumsum(np.bitwise_count(high).astype(np.int64))]
        return cls(np.r_[packed, np.zeros(8, np.uint8)], high, ones, n, bits)

    def _select(self, nth: np.ndarray, before: np.ndarray, flip: bool) -> np.ndarray:
        """Place of the nth set bit (or clear bit, if ``flip``) of the unary vector."""
        block = np.searchsorted(before, nth, side="right") - 1
        rest, word = nth - before[block], self.high[block]
        word = ~word if flip else word.copy()
        place = block * 64
        for width in (32, 16, 8, 4, 2, 1):
            count = np.bitwise_count(word & np.uint64((1 << width) - 1)).astype(np.int64)
            skip = rest >= count
            rest -= np.where(skip, count, 0)
            place += np.where(skip, width, 0)
            word = np.where(skip, word >> np.uint64(width), word)
        return place

    def _low(self, at: np.ndarray) -> np.ndarray:
        if not self.bits:
            return np.zeros(len(at), dtype=np.uint64)
        bit = at * self.bits
        byte, out = bit >> 3, np.zeros(len(at), dtype=np.uint64)
        for i in range(8):
            out |= self.low[byte + i].astype(np.uint64) << np.uint64(8 * i)
        return (out >> (bit & 7).astype(np.uint64)) & np.uint64((1 << self.bits) - 1)

    def get(self, at: np.ndarray) -> np.ndarray:
        at = np.asarray(at, dtype=np.int64)
        high = self._select(at, self.ones, False) - at
        return (high.astype(np.uint64) << np.uint64(self.bits)) | self._low(at)

    def find(self, values: np.ndarray, low: np.ndarray | None = None, high: np.ndarray | None = None) -> np.ndarray:
        """Place of each value, or -1; ``low`` and ``high`` bound the places to look at."""
        bucket = (values >> np.uint64(self.bits)).astype(np.int64)
        last = int(self.zeros[-1])
        out = np.full(len(values), -1, dtype=np.int64)
        asked = np.flatnonzero(bucket < last)
        if not self.size or not len(asked):
            return out
        bucket = bucket[asked]
        begin = np.where(bucket > 0, self._select(np.maximum(bucket - 1, 0), self.zeros, True) - (bucket - 1), 0)
        end = self._select(bucket, self.zeros, True) - bucket
        if low is not None:
            begin, end = np.maximum(begin, low[asked]), np.minimum(end, high[asked])
        wanted = values[asked] & np.uint64((1 << self.bits) - 1)
        limit = end.copy()
        open_ = np.flatnonzero(begin < end)
        while len(open_):
            middle = (begin[open_] + end[open_]) >> 1
            less = self._low(middle) < wanted[open_]
            begin[open_[less]] = middle[less] + 1
            end[open_[~less]] = middle[~less]
            open_ = open_[begin[open_] < end[open_]]
        here = np.flatnonzero(begin < limit)
        here = here[self._low(begin[here]) == wanted[here]]
        out[asked[here]] = begin[here]
        return out


def quantise(values: np.ndarray) -> tuple[np.ndarray, float, float]:
    """Values as 16-bit steps between the least and the greatest."""
    low = float(values.min(initial=0.0))
    step = (float(values.max(initial=0.0)) - low) / 65535 or 1.0
    return np.round((values - low) / step).astype(np.uint16), low, step


class NgramTrie:
    """Words with their log weights, and for each word the weights after the predecessors it was seen with."""

    def __init__(self, parts: dict[str, np.ndarray], numbers: dict):
        self.numbers, self.parts = numbers, parts
        self.words, self.pointers, self.contexts = (
            EliasFano(parts[n + ".low"], parts[n + ".high"], parts[n + ".ones"], *numbers[n]) for n in ("words", "pointers", "contexts")
        )

    @classmethod
    def build(cls, words: np.ndarray, alone: np.ndarray, rank: np.ndarray, context: np.ndarray, weight: np.ndarray) -> NgramTrie:
        """From rising 64-bit ``words`` with a weight each, and pairs (rank of the word, 32-bit context) in rising order."""
        starts = np.searchsorted(rank, np.arange(len(words) + 1))
        levels = {"words": words, "pointers": starts, "contexts": (rank.astype(np.uint64) << np.uint64(32)) | context.astype(np.uint64)}
        parts, numbers = {}, {}
        for name, values in levels.items():
            coded = EliasFano.encode(values)
            parts |= {name + ".low": coded.low, name + ".high": coded.high, name + ".ones": coded.ones}
            numbers[name] = [coded.size, coded.bits]
        for name, values in (("alone", alone), ("weight", weight)):
            parts[name], *numbers[name] = quantise(values)
        return cls(parts, numbers)

    def save(self, path: str) -> None:
        places, at = {}, 0
        for name, part in self.parts.items():
            places[name] = [at, len(part), part.dtype.str]
            at += -(-part.nbytes // 8) * 8
        head = json.dumps({"places": places, "numbers": self.numbers}).encode()
        with open(path, "wb") as file:
            file.write(len(head).to_bytes(8, "little") + head + b" " * (-len(head) % 8))
            for part in self.parts.values():
                file.write(part.tobytes() + b"\0" * (-part.nbytes % 8))

    @classmethod
    def open(cls, path: str) -> NgramTrie:
        """Map a saved trie; its levels are read from the file as queries touch them."""
        data = np.memmap(path, dtype=np.uint8, mode="r")
        size = int.from_bytes(data[:8].tobytes(), "little")
        head = json.loads(data[8 : 8 + size].tobytes())
        base = 8 + -(-size // 8) * 8
        parts = {n: data[base + at : base + at + count * np.dtype(kind).itemsize].view(kind) for n, (at, count, kind) in head["places"].items()}
        return cls(parts, head["numbers"])

    def weights(self, words: np.ndarray, contexts: np.ndarray, unseen: float) -> np.ndarray:
        """The weight of each word after its context: of the pair if seen, else of the word alone, else ``unseen``."""
        rank = self.words.find(words)
        out = np.full(len(words), unseen)
        known = np.flatnonzero(rank >= 0)
        if not len(known):
            return out
        rank = rank[known]
        low, step = self.numbers["alone"]
        out[known] = low + step * self.parts["alone"][rank]
        key = (rank.astype(np.uint64) << np.uint64(32)) | contexts[known].astype(np.uint64)
        begin, end = self.pointers.get(rank).astype(np.int64), self.pointers.get(rank + 1).astype(np.int64)
        place = self.contexts.find(key, begin, end)
        seen = place >= 0
        low, step = self.numbers["weight"]
        out[known[seen]] = low + step * self.parts["weight"][place[seen]]
        return out
