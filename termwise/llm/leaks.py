"""Benchmark decontamination: find training texts that hold items of a test set.

The test items form a BM25 inverted index: a posting list for each term, cut into blocks of items of
like length, each with the most the term can add there. Every passage of every training text is a
query. A passage skips each block whose summed maxima stay below the threshold (block-max WAND); in
the others it walks its terms' postings. What scores high enough is verified word by word: runs of
words of both the item's question and its answer must occur in the passage.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termwise.llm.arrays import Words, slices, texts, words
from termwise.llm.samples import read

# Items that one index holds; a larger test set is split over several indexes.
INDEX_ITEMS = 2_048
BLOCKS = 64
# Scores are whole multiples of 1 / SCALE, so that sums and bounds are exact.
SCALE = 1 << 20
# Pairs of a passage and a block whose postings are walked at a time.
WALKED = 16_384

LEAK = T.ArrayType(
    T.StructType([T.StructField("item_id", T.LongType()), T.StructField("score", T.DoubleType()), T.StructField("question_overlap", T.DoubleType()), T.StructField("answer_overlap", T.DoubleType())])
)


def split_item(text: str) -> tuple[str, str]:
    """An item's question and answer: its last line, or else its last sentence, is the answer."""
    text = text.strip()
    cuts = [m.end() for m in re.finditer(r"\n+" if "\n" in text else r"[.?!]\s+", text)]
    return (text[: cuts[-1]], text[cuts[-1] :]) if cuts else (text, "")


def overlap(part: np.ndarray, passage: np.ndarray, run: int = 4) -> float:
    """Share of the part's runs of ``run`` words (or its only, shorter one) that the passage holds; 1 for an empty part."""
    n = min(run, len(part))
    if not n:
        return 1.0
    runs = lambda x: {x[i : i + n].tobytes() for i in range(len(x) - n + 1)}
    own = runs(part)
    return len(own & runs(passage)) / len(own)


def _ranges(begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places of many ranges as (number of the range, place)."""
    size = end - begin
    number = np.repeat(np.arange(len(size)), size)
    return number, np.arange(len(number)) - np.repeat(np.cumsum(size) - size - begin, size)


class ItemIndex:
    """BM25 postings of test items. An item's scores are divided by its own, so 1 means all of its terms."""

    def __init__(self, items: list[tuple[int, str]], k1: float = 1.2, b: float = 0.75):
        split = [(i, *split_item(t or "")) for i, t in items]
        both = words(texts(pa.array([p for _, q, a in split for p in (q, a)], pa.string())))
        ends = np.searchsorted(both.rows, np.arange(2 * len(split) + 1))
        parts = [both.hashes[x:y] for x, y in zip(ends, ends[1:])]
        known = [(i, parts[2 * n], parts[2 * n + 1]) for n, (i, _, _) in enumerate(split) if len(parts[2 * n]) + len(parts[2 * n + 1])]
        known.sort(key=lambda x: (len(x[1]) + len(x[2]), x[0]))
        self.items = known
        lengths = np.array([len(q) + len(a) for _, q, a in known])
        self.longest = int(lengths.max(initial=1))
        terms = [np.unique(np.r_[q, a], return_counts=True) for _, q, a in known]
        self.terms, df = np.unique(np.concatenate([t for t, _ in terms] or [np.zeros(0, np.uint64)]), return_counts=True)
        rarity = np.log1p((len(known) - df + 0.5) / (df + 0.5))
        self.size = -(-len(known) // BLOCKS) if known else 1
        self.blocks = -(-len(known) // self.size)
        term = np.searchsorted(self.terms, np.concatenate([t for t, _ in terms] or [np.zeros(0, np.uint64)]))
        count = np.concatenate([c for _, c in terms] or [np.zeros(0)])
        item = np.repeat(np.arange(len(known)), [len(t) for t, _ in terms])
        gain = rarity[term] * count * (k1 + 1) / (count + k1 * (1 - b + b * lengths[item] / max(1, lengths.mean() if known else 1)))
        gain = np.rint(gain / np.bincount(item, gain)[item] * SCALE).astype(np.int32) if known else np.zeros(0, np.int32)
        # Postings by term and item; a block of a term's list is found by its key.
        order = np.lexsort((item, term))
        self.item, self.gain = item[order], gain[order]
        self.key = term[order] * self.blocks + self.item // self.size
        self.block_max = np.zeros((len(self.terms), self.blocks), dtype=np.int32)
        np.maximum.at(self.block_max.reshape(-1), self.key, self.gain)
        # A first look by the top bits of a hash spares most words the search among the terms.
        self.maybe = np.zeros(1 << 20, dtype=bool)
        self.maybe[self.terms >> np.uint64(44)] = True

    def find(self, w: Words, least: float, held: float) -> dict[int, dict[int, tuple[float, float, float]]]:
        """Per text the items found in it, with score and the overlaps of question and answer."""
        out: dict[int, dict[int, tuple[float, float, float]]] = {}
        if not len(self.terms) or not len(w.hashes):
            return out
        # Passages of two steps begin at every step, so each run of words no longer than a step lies within one.
        step = max(32, self.longest + 4)
        begin = np.searchsorted(w.rows, np.arange(w.n_texts + 1))
        chunks = -(-np.diff(begin) // step)
        base = np.cumsum(chunks) - chunks
        likely = np.flatnonzero(self.maybe[w.hashes >> np.uint64(44)])
        at = np.minimum(np.searchsorted(self.terms, w.hashes[likely]), len(self.terms) - 1)
        exact = self.terms[at] == w.hashes[likely]
        likely, at = likely[exact], at[exact]
        if not len(likely):
            return out
        text = w.rows[likely]
        chunk = base[text] + (likely - begin[text]) // step
        # A term counts once in each step of a text, however often it stands there.
        width = len(self.terms)
        once = np.sort(chunk * width + at)
        once = once[np.r_[True, once[1:] != once[:-1]]]
        chunk, at = once // width, once % width
        starts = np.flatnonzero(np.r_[True, chunk[1:] != chunk[:-1]])
        sums = np.zeros((int(chunks.sum()) + 1, self.blocks), dtype=np.int32)
        sums[chunk[starts]] = np.add.reduceat(self.block_max[at], starts, axis=0)
        owner = np.repeat(np.arange(w.n_texts), chunks)
        both = sums[:-1].copy()
        follows = np.flatnonzero(owner[1:] == owner[:-1])
        both[follows] += sums[follows + 1]
        passages, blocks = np.nonzero(both >= least * SCALE)
        first = np.searchsorted(chunk, np.arange(len(owner) + 1))
        more = np.zeros(len(owner), dtype=np.int64)
        more[follows] = 1
        for i in range(0, len(passages), WALKED):
            p, block = passages[i : i + WALKED], blocks[i : i + WALKED]
            pair, place = _ranges(first[p], first[p + 1 + more[p]])
            pair, term = np.divmod(np.unique(pair * width + at[place]), width)  # a term of both steps counts once
            key = term * self.blocks + block[pair]
            number, posting = _ranges(np.searchsorted(self.key, key), np.searchsorted(self.key, key, side="right"))
            score = np.bincount(pair[number] * self.size + self.item[posting] % self.size, self.gain[posting], minlength=len(p) * self.size)
            for hit in np.flatnonzero(score >= least * SCALE).tolist():
                n, among = divmod(hit, self.size)
                item, question, answer = self.items[int(block[n]) * self.size + among]
                row = int(owner[p[n]])
                start = begin[row] + (p[n] - base[row]) * step
                passage = w.hashes[start : min(start + 2 * step, begin[row + 1])]
                shares = overlap(question, passage), overlap(answer, passage)
                if min(shares) >= held or overlap(np.r_[question, answer], passage) >= 0.8:
                    found = (score[hit] / SCALE, *shares)
                    best = out.setdefault(row, {})
                    best[item] = max(found, best.get(item, found))
        return out


def length_class(text: str) -> int:
    """0 for items of usual length, and one more for every four times that, so that passages fit their items."""
    return max(0, (len(text).bit_length() - 10) // 2)


def find_leaks(docs: DataFrame, items: DataFrame, least: float = 0.5, held: float = 0.5) -> DataFrame:
    """Add ``leaks``: the test items that each text holds, as an array of (item_id, score, overlaps).

    ``items`` has (item_id, text). A passage must reach ``least`` of an item's own BM25 score and hold
    ``held`` of the word runs of its question and of its answer, or four fifths of all its runs. Null
    and empty texts and items match nothing. Repeated rows each get their leaks. Several texts under one
    item_id are one item, reported as its best match. A column ``leaks`` of the input is replaced. A test
    set is read in parts of bounded size; these, and much longer items, have indexes of their own.
    """
    items = items.filter(F.col("item_id").isNotNull() & F.col("text").isNotNull()).select(F.col("item_id").cast("long").alias("item_id"), "text")
    parts = max(1, -(-items.count() // INDEX_ITEMS))
    spread = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    indexes = []
    for p in range(parts):
        part = [tuple(r) for r in items.filter(spread == p).distinct().collect()]
        indexes += [ItemIndex([x for x in part if length_class(x[1]) == c]) for c in sorted({length_class(t) for _, t in part})]
    shared = docs.sparkSession.sparkContext.broadcast(indexes)
    rest = docs.drop("leaks")
    schema = T.StructType([*rest.schema.fields, T.StructField("leaks", LEAK)])
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64()), ("question_overlap", pa.float64()), ("answer_overlap", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            w = words(texts(batch.column("text")))
            found: list[dict[int, tuple]] = [{} for _ in range(batch.num_rows)]
            for index in shared.value:
                for row, hits in index.find(w, least, held).items():
                    found[row] |= {item: max(values, found[row].get(item, values)) for item, values in hits.items()}
            names = ("item_id", "score", "question_overlap", "answer_overlap")
            leaks = pa.array([[dict(zip(names, (item, *values))) for item, values in sorted(f.items())] for f in found], kind)
            yield pa.RecordBatch.from_arrays([*batch.columns, leaks], [*batch.schema.names, "leaks"])

    return rest.mapInArrow(run, schema)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document and benchmark item found in it: doc_id, item_id, score and both overlaps."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    found = find_leaks(docs, read(spark, folder, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
