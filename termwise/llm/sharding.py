"""Stable shard numbers by jump consistent hashing, and gapless row numbers within each shard."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from termwise.llm.samples import read

# Rows that one numbering task sorts, on average.
ROWS_PER_PART = 100_000


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each 64-bit key among ``shards``, without a table of shards.

    A key jumps to ever higher shard counts at which it would move; the last jump below ``shards``
    is its shard. Going from n to n + 1 shards moves only keys that land in the new shard n.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), dtype=np.int64)
    going = np.arange(len(state))
    while len(going):
        state[going] = state[going] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = ((state[going] >> np.uint64(33)) + np.uint64(1)).astype(np.float64)
        target = np.floor((shard[going] + 1) * (float(1 << 31) / draw))
        stays = target >= shards
        going = going[~stays]
        shard[going] = target[~stays].astype(np.int64)
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """Shard number 0 to ``shards`` - 1 of a key column of any simple type; a null key has a fixed shard."""

    @F.pandas_udf("int")
    def place(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashes.to_numpy(np.int64), shards).astype(np.int32))

    return place(F.xxhash64(F.lit("shard"), key.cast("string")))


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """Add ``shard`` (from the key and the shard count alone) and ``slot`` (0, 1, ... within the shard).

    A shard's rows are numbered in parts: rows get a part by hash, parts are counted, and each part
    starts where the one before ends, so no task holds a whole shard. Equal keys share a shard and
    differ in slot; null keys share one shard. Columns ``shard`` and ``slot`` of the input are
    replaced. An empty table stays empty.
    """
    placed = docs.drop("shard", "slot").withColumn("shard", shard_of(F.col(key), shards))
    parts = max(1, math.ceil(docs.select(key).count() / (shards * ROWS_PER_PART)))
    content = [c for c in ("text", "size", "text_crc32") if c in docs.columns]
    spread = F.xxhash64(F.lit("part"), key, *content)
    placed = placed.withColumn("_part", F.pmod(spread, F.lit(parts)).cast("int"))
    if parts == 1:
        starts = None
    else:
        sizes = placed.groupBy("shard", "_part").agg(F.count(F.lit(1)).alias("_n"))
        before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
        starts = sizes.select("shard", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    order = Window.partitionBy("shard", "_part").orderBy(F.col(key), *content)
    numbered = placed.withColumn("_nth", F.row_number().over(order).cast("long") - 1)
    if starts is None:
        return numbered.withColumn("slot", F.col("_nth")).drop("_part", "_nth")
    joined = numbered.join(starts, ["shard", "_part"])
    return joined.withColumn("slot", F.col("_start") + F.col("_nth")).drop("_part", "_nth", "_start")


def shard_documents(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Where every document goes among ``shards`` shards, and among one more.

    Gives doc_id, size (UTF-8 bytes plus 8 for the ID), text_crc32, law (``key``: the ID and the shard
    count decide), shard, slot and grown_shard. A null text has size 8 and a null checksum.
    """
    raw = F.col("text").cast("binary")
    rows = read(spark, folder, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(raw).alias("text_crc32"),
    )
    placed = assign_shards(rows, shards).withColumn("grown_shard", shard_of(F.col("doc_id"), shards + 1))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
