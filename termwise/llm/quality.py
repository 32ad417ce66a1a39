"""Text quality from a linear-chain conditional random field over the lines of a document.

Every line is good or bad. What a line and its neighbours look like scores the line by itself;
transition weights make neighbouring lines agree. The chance that each line is good, given the whole
document, comes from the forward-backward algorithm, and the mean over lines, weighted by their
length, is the quality of the document. All documents of a batch go through the chain together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termwise.llm.arrays import Texts, slices, texts, words
from termwise.llm.samples import in_fold, read, sample_of_each_class

# Kinds of bytes: small letter, capital, digit, space, part of a non-ASCII character, sentence mark, ! and ?, bar, other.
KINDS = 9
_KIND = np.full(256, 8, dtype=np.uint8)
for _kind, _chars in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\v\f\r\n", bytes(range(128, 256)), b".,;:'\"-()", b"!?", b"|")):
    _KIND[np.frombuffer(_chars, np.uint8)] = _kind
FEATURES = 3 * (KINDS + 5) + 3


@dataclass
class Lines:
    """The lines of many texts in order: features, length in bytes and the text each belongs to."""

    features: np.ndarray
    lengths: np.ndarray
    rows: np.ndarray
    n_texts: int


def _repetition(t: Texts, line: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` lines: the share of words equal to the word before, and of words seen earlier in the line."""
    w = words(t)
    at = line[w.starts]
    total = np.maximum(np.bincount(at, minlength=n), 1)
    again = (w.hashes[1:] == w.hashes[:-1]) & (at[1:] == at[:-1])
    # Line number and the upper hash bits in one value, so one plain sort brings equal words together.
    keys = np.sort((at.astype(np.uint64) << np.uint64(40)) | (w.hashes >> np.uint64(24)))
    twice = keys[1:][keys[1:] == keys[:-1]] >> np.uint64(40)
    seen = np.bincount(twice.astype(np.int64), minlength=n)
    return np.column_stack([np.bincount(at[1:][again], minlength=n) / total, np.where(total >= 8, seen / total, 0)])


def lines(t: Texts) -> Lines:
    """Split texts at line feeds and describe each line that holds more than spaces."""
    n = len(t.data)
    begins = np.zeros(n, dtype=bool)
    begins[t.offsets[:-1][np.diff(t.offsets) > 0]] = True
    begins[1:] |= t.data[:-1] == 10
    line = np.cumsum(begins) - 1
    starts = np.flatnonzero(begins)
    kind = _KIND[t.data]
    counts = np.bincount(line * KINDS + kind, minlength=len(starts) * KINDS).reshape(-1, KINDS).astype(np.float64)
    full = counts.sum(1) > counts[:, 3]
    repeats = _repetition(t, line, len(starts))[full]
    counts, starts = counts[full], starts[full]
    rows = np.searchsorted(t.offsets, starts, side="right") - 1
    seen = np.maximum(counts.sum(1) - counts[:, 3], 1)
    own = np.column_stack([counts / seen[:, None], np.log1p(seen) / 8, counts[:, 8] > 0, counts[:, 1] > counts[:, 0], repeats])
    same = rows[1:] == rows[:-1]
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:][same] = own[:-1][same]
    after[:-1][same] = own[1:][same]
    first = np.r_[True, ~same] if len(rows) else np.zeros(0, bool)
    last = np.r_[~same, True] if len(rows) else np.zeros(0, bool)
    return Lines(np.column_stack([own, before, after, first, last, np.ones(len(rows))]), counts.sum(1), rows, len(t))


@dataclass
class QualityModel:
    """Weights of a line's features, of moving from a state to a state (0 bad, 1 good), and the score of an empty text."""

    weights: np.ndarray
    moves: np.ndarray
    empty: float
    slope: float = 1.0
    shift: float = 0.0

    def score(self, t: Texts) -> np.ndarray:
        found = lines(t)
        good, _ = chain(found.features @ self.weights, found.rows, self.moves)
        length = np.bincount(found.rows, found.lengths, minlength=len(t))
        mean = np.bincount(found.rows, found.lengths * good, minlength=len(t)) / np.maximum(length, 1)
        level = 1 / (1 + np.exp(-(self.slope * mean + self.shift)))
        return np.where(length > 0, level, self.empty)


def chain(emit: np.ndarray, rows: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over every text's lines at once.

    ``emit`` is what speaks for good in each line. Gives each line's chance of being good, and the
    expected number of moves between states (2 x 2) over all texts.
    """
    if not len(rows):
        return np.zeros(0), np.zeros((2, 2))
    starts = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
    sizes = np.diff(np.r_[starts, len(rows)])
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[order], sizes[order]
    live = np.searchsorted(-sizes, -np.arange(sizes[0]), side="left")  # texts that have a line at each step
    # Potentials are scaled at every step, so long texts neither overflow nor underflow.
    high = np.maximum(emit, 0)
    local = np.stack([np.exp(-high), np.exp(emit - high)], axis=1)
    step = np.exp(moves)
    forward, backward = np.empty((len(rows), 2)), np.ones((len(rows), 2))
    now = local[starts]
    forward[starts] = now = now / now.sum(1, keepdims=True)
    for i in range(1, sizes[0]):
        at = starts[: live[i]] + i
        now = (now[: live[i]] @ step) * local[at]
        forward[at] = now = now / now.sum(1, keepdims=True)
    for i in range(sizes[0] - 2, -1, -1):
        at = starts[: live[i + 1]] + i
        later = (backward[at + 1] * local[at + 1]) @ step.T
        backward[at] = later / later.sum(1, keepdims=True)
    both = forward * backward
    good = both[:, 1] / both.sum(1)
    pair = np.flatnonzero(rows[1:] == rows[:-1])
    joint = forward[pair][:, :, None] * step * (backward[pair + 1] * local[pair + 1])[:, None, :]
    return good, (joint / joint.sum((1, 2), keepdims=True)).sum(0)


def _fit_chain(found: Lines, states: np.ndarray, weights: np.ndarray, moves: np.ndarray, steps: int, decay: float = 1e-4):
    """Gradient ascent (Adam) on the likelihood of the lines' states."""
    pair = np.flatnonzero(found.rows[1:] == found.rows[:-1])
    seen = np.zeros((2, 2))
    np.add.at(seen, (states[pair], states[pair + 1]), 1)
    value = np.r_[weights, moves.ravel()]
    moment, square = np.zeros_like(value), np.zeros_like(value)
    for step in range(1, steps + 1):
        good, expected = chain(found.features @ value[:-4], found.rows, value[-4:].reshape(2, 2))
        slope = np.r_[found.features.T @ (states - good), (seen - expected).ravel()] / len(states) - decay * value
        moment, square = 0.9 * moment + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        value = value + 0.1 * (moment / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return value[:-4], value[-4:].reshape(2, 2)


def fit(found: Lines, labels: np.ndarray, odds: float = 1.0, rounds: int = 3, steps: int = 80) -> QualityModel:
    """Learn from whole-text labels (1 good, 0 bad).

    Lines start with their text's label. A bad text may hold good lines too: in later rounds its lines
    take the state that the chain gives them, but for its worst one, which stays bad. Last, a logistic
    curve turns a text's mean into the chance of label 1, given ``odds`` of good to bad texts.
    """
    share = odds / (1 + odds)
    weights, moves = np.zeros(FEATURES), np.zeros((2, 2))
    if not len(found.rows) or labels.min() == labels.max():
        return QualityModel(weights, moves, float(labels.mean()) if len(labels) else 0.5, 0.0, float(np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5))))
    states = labels[found.rows].astype(int)
    bad = states == 0
    for _ in range(rounds):
        weights, moves = _fit_chain(found, states, weights, moves, steps)
        good, _ = chain(found.features @ weights, found.rows, moves)
        worst = np.full(found.n_texts, 2.0)
        np.minimum.at(worst, found.rows, good)
        states = np.where(bad & ((good < 0.5) | (good <= worst[found.rows])), 0, 1)
    length = np.bincount(found.rows, found.lengths, minlength=found.n_texts)
    mean = (np.bincount(found.rows, found.lengths * good, minlength=found.n_texts) / np.maximum(length, 1))[length > 0]
    goal = labels[length > 0]
    weight = np.where(goal == 1, share / max(goal.sum(), 1), (1 - share) / max((1 - goal).sum(), 1))
    x, curve = np.column_stack([mean, np.ones(len(mean))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ curve))
        slope = x.T @ (weight * (goal - p)) - 1e-4 * curve
        bend = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(2)
        curve = curve + np.clip(np.linalg.solve(bend, slope), -4, 4)
    return QualityModel(weights, moves, float(share), float(curve[0]), float(curve[1]))


def train(sample: DataFrame, odds: float = 1.0) -> QualityModel:
    """Fit on (text, label) rows. Tasks describe the lines; only their features reach the driver."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = lines(texts(batch.column("text")))
            ends = np.searchsorted(found.rows, np.arange(batch.num_rows + 1))
            table = np.column_stack([found.features, found.lengths]).astype(np.float32)
            rows = [table[a:b].tobytes() for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(rows, pa.binary())], ["label", "lines"])

    rows = sample.select("text", F.col("label").cast("int").alias("label")).mapInArrow(describe, "label int, lines binary").collect()
    rows = sorted(rows, key=lambda r: (r["label"], r["lines"]))
    tables = [np.frombuffer(r["lines"], np.float32).reshape(-1, FEATURES + 1) for r in rows]
    both = np.concatenate(tables or [np.zeros((0, FEATURES + 1))]).astype(np.float64)
    found = Lines(both[:, :-1], both[:, -1], np.repeat(np.arange(len(rows)), [len(t) for t in tables]), len(rows))
    return fit(found, np.array([r["label"] for r in rows], dtype=float), odds)


def document_quality(spark: SparkSession, folder: str, per_class: int = 1500, threshold: float = 0.7) -> DataFrame:
    """Quality of every document: doc_id, held_out, score (0 to 1) and predicted (1 from ``threshold`` on).

    Learns from at most ``per_class`` labelled documents of each class outside fold 2 of 4; those in
    it are held out. Texts that are null, empty or all spaces get the share of good ones among the labels.
    """
    docs = read(spark, folder, "documents").select("doc_id", "text")
    labelled = read(spark, folder, "labels").filter(~in_fold("doc_id", 4, 2)).select("doc_id", F.col("quality").cast("int").alias("quality"))
    odds = labelled.agg(((F.sum("quality") + 0.5) / (F.sum(1 - F.col("quality")) + 0.5)).alias("odds")).first()["odds"]
    model = train(sample_of_each_class(docs, labelled, "quality", per_class), odds or 1.0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(texts(batch.column("text"))))], ["doc_id", "score"])

    scored = docs.mapInArrow(run, "doc_id long, score double")
    return scored.select("doc_id", in_fold("doc_id", 4, 2).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
