"""Toxicity: a linear classifier on character n-grams scaled by naive Bayes log-count ratios.

Each n-gram counts once per text. Its naive Bayes ratio compares how often toxic and other texts
hold it; the most telling n-grams, multiplied by their ratios, are the inputs of a logistic regression.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termwise.llm.arrays import Texts, slices, texts
from termwise.llm.grams import folded, hashed_grams
from termwise.llm.samples import in_fold, read, sample_of_each_class
from termwise.sources.tables import materialize

BITS = 20
LENGTHS = (4, 6)
# Sorting the n-grams of a short run of texts takes less time and memory than sorting those of a long one.
RUN_BYTES = 128 << 10


def grams(t: Texts, keep: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, n-gram bucket) pairs, only of buckets marked in ``keep`` if given."""
    data, rows = folded(t), t.row_of_byte()
    pairs = []
    for n in LENGTHS:
        at, bucket = hashed_grams(data, rows, n, BITS)
        if keep is not None:
            chosen = keep[bucket]
            at, bucket = at[chosen], bucket[chosen]
        pairs.append((at.astype(np.int64) << BITS) | bucket)
    pairs = np.unique(np.concatenate(pairs))
    return pairs >> BITS, pairs & ((1 << BITS) - 1)


@dataclass
class ToxicityModel:
    """Weights of n-gram buckets (0 for most), already multiplied by their log-count ratios."""

    weights: np.ndarray
    bias: float

    def score(self, t: Texts) -> np.ndarray:
        at, bucket = grams(t, self.weights != 0)
        total = np.bincount(at, self.weights[bucket], minlength=len(t)) + self.bias
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def regress(at: np.ndarray, column: np.ndarray, value: np.ndarray, goal: np.ndarray, width: int, decay: float = 1e-3, steps: int = 400):
    """Logistic regression of ``goal`` on sparse rows, by full-batch Adam; returns weights and bias."""
    weights, bias, n = np.zeros(width), 0.0, max(1, len(goal))
    moment, square = np.zeros(width + 1), np.zeros(width + 1)
    for step in range(1, steps + 1):
        total = np.bincount(at, value * weights[column], minlength=len(goal)) + bias
        error = 1 / (1 + np.exp(-np.clip(total, -500, 500))) - goal
        slope = np.r_[np.bincount(column, value * error[at], minlength=width) / n + decay * weights, error.sum() / n]
        moment = 0.9 * moment + 0.1 * slope
        square = 0.99 * square + 0.01 * slope * slope
        move = 0.1 * (moment / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
        weights, bias = weights - move[:-1], bias - move[-1]
    return weights, bias


def train(sample: DataFrame, features: int = 4096, odds: float | None = None) -> ToxicityModel:
    """Fit on (text, label) rows, label 1 being toxic.

    ``odds``: toxic to other texts where the sample was drawn, if its classes were sampled apart. Spark counts the n-grams of both classes; the driver gets the ``features`` most telling ones and,
    for each text, which of them it holds. Without rows of both classes every text gets their share.
    """
    sample = materialize(sample.select("text", "label").repartition(12))
    sizes = {int(r["label"]): r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, other = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not other:
        return ToxicityModel(np.zeros(1 << BITS), 20.0 if toxic else -20.0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((2, 1 << BITS), dtype=np.int64)
        for batch in slices(batches, size=RUN_BYTES):
            at, bucket = grams(texts(batch.column("text")))
            label = batch.column("label").to_numpy(zero_copy_only=False)[at]
            for k in (0, 1):
                both[k] += np.bincount(bucket[label == k], minlength=1 << BITS)
        seen = np.flatnonzero(both[1])
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(both[1][seen]), pa.array(both[0][seen])], ["bucket", "toxic", "other"])
        rest = np.flatnonzero((both[1] == 0) & (both[0] > 0))
        yield pa.RecordBatch.from_arrays([pa.array(rest), pa.array(both[1][rest]), pa.array(both[0][rest])], ["bucket", "toxic", "other"])

    counts = sample.mapInArrow(count, "bucket long, toxic long, other long").groupBy("bucket").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    ratio = F.log((F.col("toxic") + 1) / (toxic + 2)) - F.log((F.col("other") + 1) / (other + 2))
    # How far the toxic texts with the n-gram exceed what its share in all texts lets one expect, in deviations.
    usual = (F.col("toxic") + F.col("other")) * (toxic / (toxic + other))
    telling = F.abs(F.col("toxic") - usual) / F.sqrt(usual + 1)
    best = counts.select("bucket", ratio.alias("ratio"), telling.alias("telling")).orderBy(F.desc("telling"), "bucket").limit(features).collect()
    buckets = np.array([r["bucket"] for r in best], dtype=np.int64)
    ratios = np.array([r["ratio"] for r in best])
    number = np.full(1 << BITS, -1, dtype=np.int32)
    number[buckets] = np.arange(len(buckets))

    def hold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=RUN_BYTES):
            at, bucket = grams(texts(batch.column("text")), number >= 0)
            ends = np.searchsorted(at, np.arange(batch.num_rows + 1))
            found = number[bucket]
            rows = [found[a:b].tobytes() for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(rows, pa.binary())], ["label", "found"])

    rows = sorted(sample.mapInArrow(hold, "label int, found binary").collect(), key=lambda r: (r["label"], r["found"]))
    held = [np.frombuffer(r["found"], np.int32) for r in rows]
    at = np.repeat(np.arange(len(rows)), [len(h) for h in held])
    column = np.concatenate(held)
    weights, bias = regress(at, column, ratios[column], np.array([r["label"] for r in rows], float), len(buckets))
    out = np.zeros(1 << BITS)
    out[buckets] = weights * ratios
    return ToxicityModel(out, float(bias) + (np.log(odds * other / toxic) if odds else 0.0))


def score_rows(docs: DataFrame, model: ToxicityModel, kept: str = "doc_id long") -> DataFrame:
    """Column ``kept`` (name and type) of every row, and the score of its text."""
    name = kept.split()[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=RUN_BYTES):
            yield pa.RecordBatch.from_arrays([batch.column(name), pa.array(model.score(texts(batch.column("text"))))], [name, "score"])

    return docs.select(F.col(name).cast(kept.split()[1]).alias(name), "text").mapInArrow(run, f"{kept}, score double")


def best_shift(toxic: np.ndarray, other: np.ndarray, threshold: float, blame: float = 4, doubt: float = 30) -> float:
    """What to add to the log-odds of scores so that ``threshold`` parts both kinds best; the least such change.

    Best is where the share of toxic texts below it and ``blame`` times that of other texts from it on are
    smallest together. Few toxic texts say little: with ``doubt`` of them, half of the change is made.
    """
    if not len(toxic) or not len(other):
        return 0.0
    odds = lambda score: np.log(np.clip(score, 1e-12, 1 - 1e-12)) - np.log1p(-np.clip(score, 1e-12, 1 - 1e-12))
    goal, low, high = float(odds(np.array(threshold))), np.sort(odds(toxic)), np.sort(odds(other))
    every = np.unique(np.r_[low, high])
    cuts = np.r_[goal, (every[1:] + every[:-1]) / 2]
    wrong = np.searchsorted(low, cuts) / len(low) + blame * (1 - np.searchsorted(high, cuts) / len(high))
    best = cuts[wrong <= wrong.min() + 1e-12]
    return (goal - float(best[np.abs(best - goal).argmin()])) * len(low) / (len(low) + doubt)


def train_for(sample: DataFrame, threshold: float, odds: float | None = None) -> ToxicityModel:
    """As ``train``, with scores moved so that ``threshold`` parts texts that the model hasn't seen.

    A first model learns from three quarters of the sample (chosen by a hash of the text) and shows on
    the last quarter how far its scores must move; the one returned learns from all.
    """
    sample = materialize(sample.select("text", "label"))
    last = F.pmod(F.xxhash64(F.lit(5), "text"), F.lit(4)) == 0
    tried = score_rows(sample.filter(last), train(sample.filter(~last), odds=odds), "label int").collect()
    toxic, other = (np.array([r["score"] for r in tried if r["label"] == k]) for k in (1, 0))
    model = train(sample, odds=odds)
    return ToxicityModel(model.weights, model.bias + best_shift(toxic, other, threshold))


def document_toxicity(spark: SparkSession, folder: str, per_class: int = 4000, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score (0 to 1) and predicted (1 from ``threshold`` on).

    Learns from at most ``per_class`` labelled documents of each class outside fold 2 of 4; those in
    it are held out. Null and empty texts get the score of a text without any n-gram. Repeated rows are
    scored alike; without labels of both classes, all texts get the share of toxic ones among those there are.
    """
    docs = read(spark, folder, "documents").select("doc_id", "text")
    labelled = read(spark, folder, "labels").filter(~in_fold("doc_id", 4, 2)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sizes = labelled.agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("other")).first()
    odds = (sizes["toxic"] + 0.5) / (sizes["other"] + 0.5)
    scored = score_rows(docs, train_for(sample_of_each_class(docs, labelled, "toxic", per_class), threshold, odds))
    return scored.select("doc_id", in_fold("doc_id", 4, 2).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
