"""Language identification with a string kernel.

Two texts are as similar as the character n-grams of one to three bytes that both contain, counted
once each and scaled by the roots of their numbers of n-grams (a blended-spectrum presence kernel).
A Nystroem map over landmark texts turns the kernel into features, on which kernel ridge regression
learns one scorer per language against all others. Since the kernel is a product of presence
vectors, landmarks and ridge weights fold into one matrix, and a batch of texts is scored by one
matrix product.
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

BITS = 14
UNKNOWN = "und"


def presence(t: Texts, bits: int = BITS) -> np.ndarray:
    """One row per text: which n-gram buckets it contains."""
    data, rows = folded(t), t.row_of_byte()
    out = np.zeros((len(t), 1 << bits), dtype=bool)
    for n in (1, 2, 3):
        at, bucket = hashed_grams(data, rows, n, bits)
        out[at, bucket] = True
    return out


def kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Shared n-grams of every pair of presence rows over the roots of both counts; 0 for an empty text."""
    a, b = a.astype(np.float32), b.astype(np.float32)
    scale = np.sqrt(np.outer(a.sum(1), b.sum(1)))
    return (a @ b.T) / np.maximum(scale, 1)


@dataclass
class LanguageModel:
    """``weights`` has one column per language; a text's scores are its scaled presence times it."""

    languages: list[str]
    weights: np.ndarray

    def score(self, found: np.ndarray) -> np.ndarray:
        root = np.sqrt(np.maximum(found.sum(1, keepdims=True), 1))
        return found.astype(np.float32) @ self.weights / root


def fit(found: np.ndarray, labels: list[str], landmarks: int = 256, ridge: float = 1e-2) -> LanguageModel:
    """Kernel ridge regression on Nystroem features, the landmarks being spread over the given texts."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((found.shape[1], 0), np.float32))
    marks = found[np.unique(np.linspace(0, len(found) - 1, min(landmarks, len(found))).astype(int))]
    values, vectors = np.linalg.eigh(kernel(marks, marks).astype(np.float64))
    kept = values > 1e-6 * values.max() if values.max() > 0 else np.zeros(len(values), bool)
    root = vectors[:, kept] / np.sqrt(values[kept])
    features = kernel(found, marks) @ root
    goal = np.where(np.array(labels)[:, None] == np.array(languages)[None, :], 1.0, -1.0)
    gram = features.T @ features + ridge * len(found) * np.eye(features.shape[1]) / 100
    beta = np.linalg.solve(gram, features.T @ goal) if len(gram) else np.zeros((0, len(languages)))
    scaled = marks / np.sqrt(np.maximum(marks.sum(1, keepdims=True), 1))
    return LanguageModel(languages, (scaled.T @ (root @ beta)).astype(np.float32))


def train(sample: DataFrame) -> LanguageModel:
    """Fit on (text, label) rows. Tasks turn texts into packed presence rows; only those reach the driver."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            bits = np.packbits(presence(texts(batch.column("text"))), axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array([r.tobytes() for r in bits], pa.binary())], ["label", "bits"])

    rows = sample.select("text", "label").mapInArrow(pack, "label string, bits binary").collect()
    rows = sorted(rows, key=lambda r: (r["bits"], r["label"]))
    rows = [rows[i] for i in np.random.default_rng(5).permutation(len(rows))]
    found = np.array([np.unpackbits(np.frombuffer(r["bits"], np.uint8)) for r in rows], dtype=bool)
    return fit(found.reshape(len(rows), 1 << BITS), [r["label"] for r in rows])


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1, the winner's margin above all others scaled by softmax).

    A text that is null or has no letter gets ``und`` and 0; so does every text if nothing was
    learned. Columns ``lang_pred`` and ``score`` of the input are replaced.
    """
    rest = docs.drop("lang_pred", "score", "_letters").withColumn("_letters", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    schema = rest.drop("_letters").schema.add("lang_pred", "string").add("score", "double")
    names = rest.drop("_letters").columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned = np.array([*model.languages, UNKNOWN], dtype=object)
        for batch in slices(batches):
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                best, score = np.full(part.num_rows, len(learned) - 1), np.zeros(part.num_rows)
                if model.languages:
                    raw = model.score(presence(texts(part.column("text")))).astype(np.float64)
                    letters = part.column("_letters").to_numpy(zero_copy_only=False)
                    odds = np.exp(4 * (raw - raw.max(1, keepdims=True)))
                    best = np.where(letters, raw.argmax(1), best)
                    score = np.where(letters, 1 / odds.sum(1), 0.0)
                columns = [part.column(c) for c in names] + [pa.array(learned[best], pa.string()), pa.array(score)]
                yield pa.RecordBatch.from_arrays(columns, [*names, "lang_pred", "score"])

    return rest.mapInArrow(run, schema)


def learn_languages(docs: DataFrame, per_language: int = 400) -> LanguageModel:
    """Train on at most ``per_language`` documents of each ``lang`` value, leaving out fold 2 of 4."""
    labelled = docs.select("doc_id", "lang").filter(F.col("doc_id").isNotNull() & ~in_fold("doc_id", 4, 2))
    return train(sample_of_each_class(docs, labelled, "lang", per_language))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, with held_out telling which documents were never learned from."""
    docs = read(spark, folder, "documents")
    model = learn_languages(docs)
    return predict(docs.select("doc_id", "text"), model).select("doc_id", in_fold("doc_id", 4, 2).alias("held_out"), "lang_pred", "score")
