"""Preparing a training corpus: five stages, each reading what the one before wrote."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termwise.llm.languages import UNKNOWN, learn_languages, predict
from termwise.llm.leaks import find_leaks
from termwise.llm.mixing import mixed_documents
from termwise.llm.near_copies import one_of_each
from termwise.llm.samples import read
from termwise.llm.sharding import assign_shards
from termwise.sources.tables import output_path, save_table

SHARDS = 24


def keep_rows(docs: DataFrame, added: tuple[str, ...], choose: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``choose`` keeps, with the columns of ``docs``, also those named like one that it adds."""
    aside = {c: f"_own_{c}" for c in docs.columns if c.lower() in added}
    kept = choose(docs.withColumnsRenamed(aside))
    return kept.select(*[F.col(f"`{aside.get(c, c)}`").alias(c) for c in docs.columns])


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; texts without letters go."""
    model = learn_languages(docs)
    return keep_rows(docs, ("lang_pred", "score"), lambda rows: predict(rows, model).filter(F.col("lang_pred") != UNKNOWN))


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    items = read(spark, folder, "benchmark")
    return keep_rows(docs, ("leaks",), lambda rows: find_leaks(rows, items).filter(F.size("leaks") == 0))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The sources in their target proportions; a document taken twice has two rows."""
    return mixed_documents(docs)


def sharded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document with its shard and its place there; columns of these names are kept as own_shard and own_slot."""
    return assign_shards(docs.withColumnsRenamed({c: f"own_{c.lower()}" for c in docs.columns if c.lower() in ("shard", "slot")}), SHARDS)


STAGES = [
    ("language", known_language),
    ("near_copies", without_near_copies),
    ("benchmark", without_benchmark),
    ("mix", mixed),
    ("shards", sharded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's result is stored in the shared folder.

    Null and empty texts, having no letters, go with the first stage. Of repeated rows one stays. A null source is
    mixed as a source of its own. Other columns pass through all stages. An empty table gives an empty one.
    """
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = save_table(stage(spark, docs, folder), output_path(spark, f"corpus/{name}"))
    return docs
