"""Token counts under a unigram model, by one dynamic programme over a trie of pre-tokens.

A pre-token is a word with a word-start mark before it. Its best split into vocabulary pieces is the
one with the highest summed log-probability. The distinct pre-tokens of a batch form a trie, and the
best score up to a node depends on the path to it alone, so it is computed once for all words that
share the prefix. Nodes of equal depth are computed together. The end of each word stores its count.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from termwise.llm.arrays import slices, texts, words
from termwise.llm.samples import read

MARK = "▁"
# Words up to this many bytes go through the shared trie; longer ones are rare and split one by one.
TRIE_BYTES = 64
BATCH_BYTES = 8 << 20
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Vocabulary:
    """Pieces by length in bytes: sorted hashes and scores (whole numbers, so that ties are exact)."""

    hashes: dict[int, np.ndarray]
    scores: dict[int, np.ndarray]
    pieces: dict[bytes, int]
    unknown: int

    @classmethod
    def of(cls, scores: dict[str, float]) -> Vocabulary:
        """From pieces with log-probabilities. A byte that no piece covers is a token of its own, at a lower score than any piece."""
        pieces = {p.encode(): round(s * 1e6) for p, s in scores.items() if p}
        unknown = min(pieces.values(), default=0) - 10_000_000
        hashes, values = {}, {}
        for n in sorted({len(p) for p in pieces}):
            own = [p for p in pieces if len(p) == n]
            code = _hash(np.frombuffer(b"".join(own), np.uint8).reshape(-1, n))
            order = np.argsort(code)
            hashes[n], values[n] = code[order], np.array([pieces[p] for p in own], dtype=np.int64)[order]
        return cls(hashes, values, pieces, unknown)


def _hash(rows: np.ndarray) -> np.ndarray:
    out = np.zeros(len(rows), dtype=np.uint64)
    for i in range(rows.shape[1]):
        out = out * _MULTIPLIER + rows[:, i] + np.uint64(1)
    return out


def load_vocabulary(path: str) -> Vocabulary:
    """Pieces of a SentencePiece model. Its order, most frequent first, gives each its probability by Zipf's law."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    usual = [model.id_to_piece(i) for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    usual = [p for p in usual if MARK not in p[1:]]
    total = np.log(np.sum(1 / np.arange(2, len(usual) + 2)))
    return Vocabulary.of({p: float(-np.log(i + 2) - total) for i, p in enumerate(usual)})


def count_one(word: bytes, vocabulary: Vocabulary) -> int:
    """Tokens in the best split of one pre-token; of equally good splits, the shortest."""
    longest = max(vocabulary.hashes, default=1)
    best = [(0, 0)]
    for end in range(1, len(word) + 1):
        options = [(best[end - 1][0] + vocabulary.unknown, best[end - 1][1] - 1)]
        for begin in range(max(0, end - longest), end):
            if (score := vocabulary.pieces.get(word[begin:end])) is not None:
                options.append((best[begin][0] + score, best[begin][1] - 1))
        best.append(max(options))
    return -best[-1][1]


def count_sorted(rows: np.ndarray, lengths: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Token counts of pre-tokens given as zero-padded byte rows in ascending order."""
    if not len(rows):
        return np.zeros(0, dtype=np.int64)
    width = rows.shape[1]
    shared = np.zeros(len(rows), dtype=np.int64)
    differ = rows[1:] != rows[:-1]
    shared[1:] = np.where(differ.any(1), differ.argmax(1), width)
    shared[1:] = np.minimum(shared[1:], np.minimum(lengths[1:], lengths[:-1]))
    prefix = np.zeros((len(rows), width + 1), dtype=np.uint64)
    for i in range(width):
        prefix[:, i + 1] = prefix[:, i] * _MULTIPLIER + rows[:, i] + np.uint64(1)
    power = np.cumprod(np.r_[np.uint64(1), np.full(width, _MULTIPLIER)])
    # node[d][w] is the trie node of word w's first d bytes; score and count are kept for each node.
    node = [np.zeros(len(rows), dtype=np.int64)]
    score, count = [np.zeros(1, dtype=np.int64)], [np.zeros(1, dtype=np.int64)]
    result = np.zeros(len(rows), dtype=np.int64)
    for depth in range(1, width + 1):
        fresh = (lengths >= depth) & (shared < depth)
        word = np.flatnonzero(fresh)
        if not len(word):
            break
        node.append(np.cumsum(fresh) - 1)
        above = node[depth - 1][word]
        best, least = score[depth - 1][above] + vocabulary.unknown, count[depth - 1][above] + 1
        for n, codes in vocabulary.hashes.items():
            if n > depth:
                break
            code = prefix[word, depth] - prefix[word, depth - n] * power[n]
            at = np.minimum(np.searchsorted(codes, code), len(codes) - 1)
            hit = np.flatnonzero(codes[at] == code)
            above = node[depth - n][word[hit]]
            new, tokens = score[depth - n][above] + vocabulary.scores[n][at[hit]], count[depth - n][above] + 1
            better = (new > best[hit]) | ((new == best[hit]) & (tokens < least[hit]))
            best[hit[better]], least[hit[better]] = new[better], tokens[better]
        score.append(best)
        count.append(least)
        done = lengths == depth
        result[done] = least[node[depth][done]]
    return result


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_words`` and ``n_tokens``; null, empty and blank texts have 0 of both.

    Columns of these names in the input are replaced. Case counts; text is not normalised.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    rest = docs.drop("n_words", "n_tokens")
    mark = np.frombuffer(MARK.encode(), np.uint8)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=BATCH_BYTES):
            t = texts(batch.column("text"))
            w = words(t, fold=False)
            _, first, number = np.unique(w.hashes, return_index=True, return_inverse=True)
            begin, size = w.starts[first], w.ends[first] - w.starts[first]
            counts = np.zeros(len(first), dtype=np.int64)
            short = np.flatnonzero(size <= TRIE_BYTES - len(mark))
            if len(short):
                spots = begin[short, None] + np.arange(size[short].max())
                rows = np.where(spots < (begin + size)[short, None], t.data[np.minimum(spots, len(t.data) - 1)], 0).astype(np.uint8)
                rows = np.column_stack([np.broadcast_to(mark, (len(rows), len(mark))), rows])
                order = np.argsort(np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel(), kind="stable")
                counts[short[order]] = count_sorted(rows[order], size[short][order] + len(mark), shared.value)
            for i in np.flatnonzero(size > TRIE_BYTES - len(mark)):
                counts[i] = count_one(MARK.encode() + t.data[begin[i] : begin[i] + size[i]].tobytes(), shared.value)
            tokens = np.bincount(w.rows, counts[number], minlength=len(t)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(w.per_text()), pa.array(tokens)], [*batch.schema.names, "n_words", "n_tokens"])

    fields = [*rest.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_tokens", T.LongType())]
    return rest.mapInArrow(run, T.StructType(fields))


def document_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Words and tokens of every document: doc_id, n_words, n_tokens.

    ``vocabulary`` is the path of a SentencePiece model; by default piece_bpe_32k.model in TOKENIZER_DIR.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read(spark, folder, "documents").select("doc_id", "text"), load_vocabulary(path)).select("doc_id", "n_words", "n_tokens")
