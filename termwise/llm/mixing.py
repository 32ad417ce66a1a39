"""Mixing sources to target weights from fixed-length blocks of words.

The words of each source's documents are packed one after another and cut into blocks of equal
length. The mix is a sequence of slots, spread over output shards. For each shard the numbers of
slots per source are drawn from a multinomial distribution, conditioned on what each source still
has to give, so the totals come out as planned. Slot k of a source takes the block that a
pseudorandom permutation of the source's block numbers puts at place k; each further pass over a
source uses another permutation. Slots and blocks are joined by (source, block).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from termwise.llm.arrays import mix64, texts, words
from termwise.llm.samples import read
from termwise.sources.tables import materialize

WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixPlan:
    """What the mix takes: ``weights`` repeat over the sources in code point order, a null source last.

    The mix holds ``share`` times all words; no source gives more than ``most_repeats`` times its own.
    """

    weights: tuple[float, ...] = (3, 1, 2)
    share: float = 1.5
    most_repeats: int = 2
    block_words: int = 128
    shard_slots: int = 8192
    seed: int = 7


def targets(sizes: list[int], plan: MixPlan) -> list[float]:
    """Words to take from each source (given in order): by weight, what exceeds a source's limit reshared."""
    weights = [plan.weights[i % len(plan.weights)] for i in range(len(sizes))]
    limits = [plan.most_repeats * n for n in sizes]
    left, free, out = plan.share * sum(sizes), set(range(len(sizes))), [0.0] * len(sizes)
    while free:
        unit = left / sum(weights[i] for i in free)
        full = {i for i in free if unit * weights[i] > limits[i]}
        if not full:
            for i in free:
                out[i] = unit * weights[i]
            break
        for i in full:
            out[i] = float(limits[i])
            left -= limits[i]
        free -= full
    return out


def permuted(places: np.ndarray, size: int, key: np.ndarray) -> np.ndarray:
    """The value at each place of a pseudorandom permutation of 0 to ``size`` - 1, one permutation per key.

    A four-round Feistel network permutes the next power of four; values outside the range are sent
    through again until they fall inside. Nothing is stored, so any place is found on its own.
    """
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    out = places.astype(np.uint64)
    going = np.arange(len(out))
    while len(going):
        low, high = out[going] & mask, out[going] >> np.uint64(half)
        for turn in range(4):
            mixed = mix64(low ^ mix64(key[going] + np.uint64(turn))) & mask
            low, high = high ^ mixed, low
        out[going] = (high << np.uint64(half)) | low
        going = going[out[going] >= np.uint64(size)]
    return out.astype(np.int64)


def _pack(docs: DataFrame, plan: MixPlan) -> tuple[DataFrame, list[dict]]:
    """Add source number, place of the first word in the source's stream, and a row's own number.

    Rows are dealt to small parts by hash; parts are summed, and each starts where the one before
    ends, so that no task holds a whole source. Also gives the sources with their word counts.
    """
    parts = max(1, math.ceil(docs.count() / 50_000))
    dealt = docs.withColumn("_part", F.pmod(F.xxhash64(F.lit(plan.seed), "doc_id", "size"), F.lit(parts)).cast("int"))
    sums = dealt.groupBy("source", "_part").agg(F.sum("size").alias("_words"))
    totals = {r["source"]: r["n"] for r in sums.groupBy("source").agg(F.sum("_words").alias("n")).collect()}
    names = sorted((s for s in totals if s is not None)) + ([None] if None in totals else [])
    sizes = [totals[s] for s in names]
    sources = [
        {"source": s, "words": n, "target": t, "blocks": math.ceil(n / plan.block_words)}
        for s, n, t in zip(names, sizes, targets(sizes, plan))
    ]
    spark = docs.sparkSession
    table = spark.createDataFrame(
        [(s["source"], i, s["words"], s["target"]) for i, s in enumerate(sources)],
        "source string, _source int, source_size long, target double",
    )
    before = Window.partitionBy("source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("source", "_part", F.coalesce(F.sum("_words").over(before), F.lit(0)).alias("_start"))
    starts = starts.join(F.broadcast(table), starts["source"].eqNullSafe(table["source"])).drop(table["source"])
    running = Window.partitionBy("source", "_part").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = dealt.withColumn("_before", F.coalesce(F.sum("size").over(running), F.lit(0)))
    on = placed["source"].eqNullSafe(starts["source"]) & (placed["_part"] == starts["_part"])
    placed = placed.join(starts, on).drop(starts["source"]).drop(starts["_part"])
    return placed.withColumn("_at", F.col("_start") + F.col("_before")).drop("_start", "_before"), sources


def slots(spark: SparkSession, sources: list[dict], plan: MixPlan) -> DataFrame:
    """The mix as rows (shard, slot, source number, pass over the source, block number)."""
    live = [(i, s["blocks"]) for i, s in enumerate(sources) if s["words"]]
    blocks = np.array([b for _, b in live], dtype=np.int64)
    numbers = np.array([i for i, _ in live], dtype=np.int64)
    wanted = np.array([min(plan.most_repeats * b, round(sources[i]["target"] * b / sources[i]["words"])) for i, b in live], dtype=np.int64)
    per_group = 64 * plan.shard_slots
    groups = max(1, math.ceil(int(wanted.sum()) / per_group)) if len(live) else 0

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in (int(g) for batch in batches for g in batch["id"]):
            first = np.array([int(w) * group // groups for w in wanted])
            left = np.array([int(w) * (group + 1) // groups for w in wanted]) - first
            rng = np.random.default_rng([plan.seed, group])
            shard = group * 65
            while left.sum():
                take = rng.multivariate_hypergeometric(left, min(plan.shard_slots, int(left.sum())), method="marginals")
                which = np.repeat(np.arange(len(take)), take)
                nth = np.concatenate([f + np.arange(n) for f, n in zip(first, take)])
                block = np.empty(len(which), dtype=np.int64)
                turn = nth // blocks[which]
                for s in np.flatnonzero(take):
                    mine = which == s
                    key = mix64(np.uint64(plan.seed) + (turn[mine] * 4096 + numbers[s]).astype(np.uint64))
                    block[mine] = permuted(nth[mine] % blocks[s], int(blocks[s]), key)
                order = rng.permutation(len(which))
                yield pd.DataFrame(
                    {"shard": shard, "slot": np.arange(len(which)), "_source": numbers[which][order], "_turn": turn[order], "_block": block[order]}
                )
                first, left, shard = first + take, left - take, shard + 1

    schema = "shard long, slot long, _source int, _turn int, _block long"
    return spark.range(0, groups, 1, max(1, min(groups, 100_000))).mapInPandas(draw, schema)


def mix(docs: DataFrame, plan: MixPlan = MixPlan()) -> tuple[DataFrame, DataFrame]:
    """Mix documents given as (doc_id, source, size in words).

    Gives two tables. ``placed``: the documents with source_size, target and their place (_source,
    _at) in the source's stream. ``pieces``: one row for each piece of a document in a slot of the
    mix, with shard, slot, _turn, _source, _at, first_word and n_words. Documents without words have no pieces;
    repeated rows are packed one by one; an empty table gives an empty mix.
    """
    # Stored once, for three steps read the sizes, and counting words reads every text.
    placed, sources = _pack(materialize(docs.select("doc_id", "source", "size")), plan)
    length = plan.block_words
    last = F.expr(f"(_at + size - 1) div {length}")
    parts = placed.filter(F.col("size") > 0).withColumn("_block", F.explode(F.sequence(F.expr(f"_at div {length}"), last)))
    begin = F.greatest(F.col("_block") * length, F.col("_at"))
    end = F.least((F.col("_block") + 1) * length, F.col("_at") + F.col("size"))
    parts = parts.select("_source", "_block", "_at", (begin - F.col("_at")).alias("first_word"), (end - begin).alias("n_words"))
    # Slots grow with the corpus, though they start from a short range of numbers, which Spark would take for a small table.
    return placed, slots(docs.sparkSession, sources, plan).hint("merge").join(parts, ["_source", "_block"])


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the default mix takes from every document, repeats counted.

    Gives doc_id, size, source_size, target (of the document's source), taken and source.
    """
    docs = read(spark, folder, "documents")
    counted = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    placed, pieces = mix(counted)
    taken = pieces.groupBy("_source", "_at").agg(F.sum("n_words").alias("taken"))
    empty = F.col("size") == 0
    spot = F.when(~empty, F.col("_at"))  # a document without words shares its place with the next one
    out = placed.withColumn("_at", spot).join(taken, ["_source", "_at"], "left")
    return out.select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "source")


def _cut(text: str, starts: np.ndarray, ends: np.ndarray, runs: list[tuple[int, int]]) -> str:
    """The words of each run with what stands between them; runs are joined by line ends."""
    raw = text.encode()
    return "\n".join(raw[starts[a] : ends[a + n - 1]].decode() for a, n in runs)


def mixed_documents(docs: DataFrame, plan: MixPlan = MixPlan()) -> DataFrame:
    """The mix as documents with the input's columns: one row per document and pass that takes words of it.

    A document taken whole keeps its text as it is; of one taken in part, the text holds the taken
    runs of words and n_chars, if there is such a column, their length. Documents without words go.
    """
    full = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row")
    sized = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"), full)
    placed, pieces = mix(sized, plan)
    runs = pieces.groupBy("_source", "_at", "_turn").agg(
        F.sum("n_words").alias("_taken"), F.sort_array(F.collect_list(F.struct("first_word", "n_words"))).alias("_runs")
    )
    keys = placed.filter(F.col("size") > 0).select("doc_id", "source", "size", "_source", "_at")
    # Rows equal in ID, source and size are told apart by their number among equals.
    same = Window.partitionBy("doc_id", "source", "size")
    keys = keys.withColumn("_same", F.row_number().over(same.orderBy("_at"))).join(runs, ["_source", "_at"])
    rows = sized.withColumn("_same", F.row_number().over(same.orderBy(F.xxhash64("_row.text"))))
    on = [rows[c].eqNullSafe(keys[c]) for c in ("doc_id", "source")] + [rows[c] == keys[c] for c in ("size", "_same")]
    both = rows.join(keys, on).select("_row", "_taken", "_runs", rows["size"].alias("_size"))
    part = F.when(F.col("_taken") < F.col("_size"), F.col("_runs"))

    @F.pandas_udf("string")
    def cut(whole: pd.Series, chosen: pd.Series) -> pd.Series:
        out = []
        for text, picked in zip(whole, chosen):
            if picked is None:
                out.append(text)
                continue
            w = words(texts(pa.array([text])))
            merged: list[tuple[int, int]] = []
            for a, n in ((int(p["first_word"]), int(p["n_words"])) for p in picked):
                if merged and sum(merged[-1]) == a:
                    merged[-1] = (merged[-1][0], merged[-1][1] + n)
                else:
                    merged.append((a, n))
            out.append(_cut(text, w.starts, w.ends, merged))
        return pd.Series(out, dtype=object)

    both = both.withColumn("_text", cut("_row.text", part))
    made = {"text": F.col("_text")}
    if "n_chars" in docs.columns:
        made["n_chars"] = F.length("_text").cast(docs.schema["n_chars"].dataType)
    return both.select(*[made.get(c, F.col(f"_row.`{c}`")).alias(c) for c in docs.columns])
