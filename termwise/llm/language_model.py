"""Scoring every text with a bigram language model learned from the corpus itself.

The probability of a word w after v is (c(v, w) + m p(w)) / (c(v) + m), p being the add-one unigram
probability. Its logarithm is a sum of terms, each of which one shard of the model can give: words are
dealt to shards by hash, each shard counts its own part of the corpus, builds an n-gram trie and
returns sums per text. Words so frequent that one shard would grow with them are few. A small table
holds their counts; where one follows another, the pair has a shard of its own, or, if it is frequent
too, is scored where the text is read. So no shard gets more than a set number of tokens for one word.
"""

from __future__ import annotations

import math
import os
import tempfile
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termwise.llm.arrays import mix64, slices, texts, words
from termwise.llm.ngram_trie import NgramTrie
from termwise.llm.samples import in_fold, read
from termwise.sources.tables import materialize

END, START = np.uint64(0xE0D), np.uint64(0x57A)
# A word or pair is frequent above this share of all tokens, and always above a quarter of a shard.
FREQUENT_SHARE = 1 / 256
FREQUENT_PAIR_SHARE = 1 / (1 << 22)
SHARD_TOKENS = 2_500_000
SENT_TOKENS = 1_000_000
# Tokens that are looked up in a shard's trie at a time.
ASKED_TOKENS = 250_000
# How a shard sends its sums: the model's score, log10(c + 1), known tokens.
SENT_SUMS = (np.float32, np.float64, np.float32)


def _find(sorted_: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """Place of each value in a rising array, or -1."""
    if not len(sorted_):
        return np.full(len(asked), -1)
    at = np.minimum(np.searchsorted(sorted_, asked), len(sorted_) - 1)
    return np.where(sorted_[at] == asked, at, -1)


@dataclass
class Frequent:
    """Frequent words (rising hashes) and frequent pairs of them (rising codes), each with its counts."""

    words: np.ndarray
    counts: np.ndarray
    pairs: np.ndarray
    times: np.ndarray

    def rank(self, hashes: np.ndarray) -> np.ndarray:
        return _find(self.words, hashes)

    def codes(self, rank: np.ndarray, before: np.ndarray) -> np.ndarray:
        """A code for each frequent word after a frequent one, else -1; the start of a text counts as frequent.

        ``rank`` and ``before`` are those of all tokens of some texts in order.
        """
        width = len(self.words)
        past = np.where(before == START, width, np.r_[-1, rank[:-1]][: len(rank)])
        return np.where((rank >= 0) & (past >= 0), past * width + rank, -1)

    def homes(self, token: np.ndarray, before: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each token's pair among the frequent ones, and for the others (-1) the hash that picks a shard.

        A rare word has one home, and so has what frequent words follow it; two frequent words have one for the pair.
        """
        code = self.codes(rank, before)
        both = np.flatnonzero(code >= 0)
        home = np.where(rank < 0, token, before)
        home[both] = mix64(token[both] + np.uint64(3) * before[both])
        code[both] = _find(self.pairs, code[both])
        return code, home


def tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, token, token before) of all tokens of a batch, each text ending in ``END``."""
    w = words(texts(batch.column("text")))
    ends = np.cumsum(w.per_text())
    token = np.insert(w.hashes, ends, END)
    row = np.insert(w.rows, ends, np.arange(batch.num_rows))
    before = np.r_[START, token[:-1]] if len(token) else token
    before[np.r_[True, row[1:] != row[:-1]]] = START
    return row, token, before


def _counts(docs: DataFrame, keys: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """(key, n): how often the training texts hold each key; ``keys`` gives those of (token, token before)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def merged() -> tuple[np.ndarray, np.ndarray]:
            key, number = np.unique(np.concatenate([k for k, _ in held]), return_inverse=True)
            return key, np.bincount(number, np.concatenate([n for _, n in held])).astype(np.int64)

        def out() -> pa.RecordBatch:
            key, n = merged()
            return pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(n)], ["key", "n"])

        for batch in slices(batches):
            held.append(np.unique(keys(*tokens(batch)[1:]), return_counts=True))
            if sum(len(k) for k, _ in held) > SENT_TOKENS:
                held = [merged()]
                if len(held[0][0]) > SENT_TOKENS // 2:
                    yield out()
                    held = []
        if held:
            yield out()

    return docs.filter(~F.col("held_out")).select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _above(counts: DataFrame, least: float, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """Keys counted more than ``least`` times, rising, with their counts: at most one for every ``least`` tokens."""
    found = counts.filter(F.col("n") > least).toArrow()
    key, n = (found.column(c).to_numpy().astype(np.int64) for c in ("key", "n"))
    order = np.argsort(key.view(kind))
    return key.view(kind)[order], n[order]


def _frequent(docs: DataFrame, counts: DataFrame, total: int) -> Frequent:
    none = np.zeros(0, np.int64)
    found = Frequent(*_above(counts, min(total * FREQUENT_SHARE, SHARD_TOKENS / 4), np.uint64), none, none)

    def pairs(token: np.ndarray, before: np.ndarray) -> np.ndarray:
        code = found.codes(found.rank(token), before)
        return code[code >= 0]

    if not len(found.words):
        return found
    return Frequent(found.words, found.counts, *_above(_counts(docs, pairs), min(total * FREQUENT_PAIR_SHARE, SHARD_TOKENS / 4), np.int64))


def score_texts(docs: DataFrame, prior: float = 500.0) -> DataFrame:
    """Score all rows of ``docs`` (doc_id, text, held_out), learning from those not held out.

    Gives doc_id, held_out, n_tokens (words and one end), n_known (tokens seen in training), train_tokens,
    base_score (add-one unigram log10 probability) and score (the model's log10 probability, rounded to
    16 bits for each token). A null text counts as empty: just an end. ``prior`` is the m above.
    """
    counts = materialize(_counts(docs, lambda token, before: token))
    stats = counts.agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v")).first()
    total, space = stats["n"] or 0, (stats["n"] or 0) + stats["v"] + 1
    trained = docs.filter(~F.col("held_out")).count()
    frequent = _frequent(docs, counts, total)
    shards = max(1, math.ceil(docs.count() * max(1, total / max(1, trained)) / SHARD_TOKENS))
    columns = {"size": np.int64, "token": np.uint64, "repeat": np.uint32, "before": np.uint32, "sender": np.uint32, "train": np.bool_}
    layout = pa.schema([("shard", pa.int64()), ("batch", pa.int64()), *[(c, pa.binary()) for c in columns], ("sums", pa.binary()), ("ids", pa.list_(pa.int64()))])
    spark_layout = "shard long, batch long, " + ", ".join(f"{c} binary" for c in columns) + ", sums binary, ids array<long>"

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number, held, texts_held, tokens_held = TaskContext.get().partitionId(), 0, [], 0, 0

        def pack() -> pa.RecordBatch:
            ids = pa.concat_arrays([b.column("doc_id") for b, *_ in held])
            train = ~np.concatenate([b.column("held_out").to_numpy(zero_copy_only=False) for b, *_ in held])
            row, token, before = (np.concatenate(x) for x in zip(*[t for _, *t in held]))
            size, common = len(train), frequent.rank(token)
            pair, home = frequent.homes(token, before, common)
            sums = np.zeros((4, size))  # score, log10(c + 1), known tokens, tokens
            sums[3] = np.bincount(row, minlength=size)
            known = np.flatnonzero(common >= 0)
            n = frequent.counts[common[known]]
            spend = np.where(token[known] == END, 0.0, np.log10(n + prior))
            sums[0] = -np.bincount(row[known], spend, minlength=size) - np.log10(trained + prior)
            sums[1] = np.bincount(row[known], np.log10(n + 1), minlength=size)
            sums[2] = np.bincount(row[known], minlength=size)
            here = np.flatnonzero(pair >= 0)
            gain = np.log10(frequent.times[pair[here]] + prior * (frequent.counts[common[here]] + 1) / space)
            sums[0] += np.bincount(row[here], gain, minlength=size)
            gone = np.flatnonzero(pair < 0)
            shard = ((home[gone] >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)
            order = np.lexsort((token[gone], shard))
            gone, shard = gone[order], shard[order]
            present, starts = np.unique(shard, return_index=True)
            rows = []
            for at in np.split(gone, starts[1:]) if len(gone) else []:
                word, repeat = np.unique(token[at], return_counts=True)
                rows.append((np.array([size]), word, repeat, before[at] & np.uint64(0xFFFFFFFF), row[at], train))
            key = (task << 24) + number
            blobs = [pa.array([*[r[i].astype(t).tobytes() for r in rows], None], pa.binary()) for i, t in enumerate(columns.values())]
            last = [pa.array([*[None] * len(rows), sums.tobytes()], pa.binary()), pa.array([*[None] * len(rows), ids.to_pylist()], pa.list_(pa.int64()))]
            return pa.RecordBatch.from_arrays([pa.array([*present.tolist(), -1 - key], pa.int64()), pa.array([key] * (len(rows) + 1), pa.int64()), *blobs, *last], schema=layout)

        for batch in slices(batches):
            row, token, before = tokens(batch)
            held.append((batch, row + texts_held, token, before))
            texts_held, tokens_held = texts_held + batch.num_rows, tokens_held + len(token)
            if tokens_held >= SENT_TOKENS:
                yield pack()
                number, held, texts_held, tokens_held = number + 1, [], 0, 0
        if held:
            yield pack()

    def score(table: pa.Table) -> pa.Table:
        if table.column("shard")[0].as_py() < 0:  # sums of frequent words need no shard
            return table.select(["batch", "sums", "ids"])
        parts = {c: [np.frombuffer(x, t) for x in table.column(c).to_pylist()] for c, t in columns.items()}
        sizes = np.concatenate(parts["size"])
        base = np.cumsum(sizes) - sizes
        sender = np.concatenate([(s + b).astype(np.int32) for s, b in zip(parts["sender"], base)])
        token = np.concatenate([np.repeat(t, r) for t, r in zip(parts["token"], parts["repeat"])])
        before, train = np.concatenate(parts["before"]), np.concatenate(parts["train"])[sender]
        words_, rank = np.unique(token, return_inverse=True)
        common = frequent.rank(words_)
        rare = common < 0
        counted = np.bincount(rank[train], minlength=len(words_))
        if len(frequent.words):
            counted = np.where(rare, counted, frequent.counts[common])
        pair, times = np.unique((rank[train].astype(np.uint64) << np.uint64(32)) | before[train], return_counts=True)
        owner = (pair >> np.uint64(32)).astype(np.int64)
        alone = prior * (counted + 1) / space
        trie = NgramTrie.build(words_, np.log10(alone), owner, pair & np.uint64(0xFFFFFFFF), np.log10(times + alone[owner]))
        with tempfile.TemporaryDirectory() as folder:
            trie.save(path := os.path.join(folder, "trie"))
            trie = NgramTrie.open(path)
            asked = range(0, len(token), ASKED_TOKENS)
            gain = np.concatenate([trie.weights(token[i : i + ASKED_TOKENS], before[i : i + ASKED_TOKENS], math.log10(prior / space)) for i in asked])
        own = rare[rank]
        count = counted[rank[own]]
        size = int(sizes.sum())
        total_ = np.zeros((4, size))
        total_[0] = np.bincount(sender, gain, minlength=size) - np.bincount(sender[own], np.where(token[own] == END, 0, np.log10(count + prior)), minlength=size)
        total_[1] = np.bincount(sender[own], np.log10(count + 1), minlength=size)
        total_[2] = np.bincount(sender[own], count > 0, minlength=size)
        sums = [b"".join(x[b : b + s].astype(t).tobytes() for x, t in zip(total_, SENT_SUMS)) for b, s in zip(base, sizes)]
        return pa.table({"batch": table.column("batch"), "sums": pa.array(sums, pa.binary()), "ids": pa.nulls(len(sums), pa.list_(pa.int64()))})

    def add(table: pa.Table) -> pa.Table:
        ids = table.column("ids").to_pylist()
        first = next(i for i, x in enumerate(ids) if x is not None)
        sums = table.column("sums").to_pylist()
        total_ = np.frombuffer(sums[first], np.float64).reshape(4, -1).copy()
        for i, x in enumerate(sums):
            at = 0
            for k, kind in enumerate(SENT_SUMS if i != first else ()):
                total_[k] += np.frombuffer(x, kind, total_.shape[1], at)
                at += total_.shape[1] * np.dtype(kind).itemsize
        return pa.table({"doc_id": pa.array(ids[first], pa.int64()), **dict(zip(("score", "logs", "n_known", "n_tokens"), total_))})

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "held_out")
    sums = source.mapInArrow(send, spark_layout).groupBy("shard").applyInArrow(score, "batch long, sums binary, ids array<long>")
    rows = sums.groupBy("batch").applyInArrow(add, "doc_id long, score double, logs double, n_known double, n_tokens double")
    return rows.select(
        "doc_id",
        F.col("n_tokens").cast("long").alias("n_tokens"),
        F.round("n_known").cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * math.log10(space)).alias("base_score"),
        "score",
    )


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under the model of those outside fold 2 of 7."""
    docs = read(spark, folder, "documents").select("doc_id", "text", in_fold("doc_id", 7, 2).alias("held_out"))
    columns = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return score_texts(docs).select("doc_id", in_fold("doc_id", 7, 2).alias("held_out"), *columns)
