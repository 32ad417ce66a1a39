"""Reading documents, and choosing bounded training samples from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def fold_of(key: str, folds: int) -> Column:
    """The fold of a row: CRC-32 of the key written as text, modulo ``folds`` (null for a null key)."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def in_fold(key: str, folds: int, fold: int) -> Column:
    """True for rows of one fold; a null key is in none."""
    return F.coalesce(fold_of(key, folds) == fold, F.lit(False))


def sample_of_each_class(
    docs: DataFrame, labelled: DataFrame, label: str, per_class: int, key: str = "doc_id"
) -> DataFrame:
    """Texts of at most ``per_class`` labelled keys of each class, as (key, text, label).

    Keys are chosen by a hash, so reruns agree. Only their IDs (bounded by ``per_class`` for each
    class) are broadcast to the scan of the texts. Keys or labels that are null take no part; of a
    repeated key one row is kept.
    """
    once = labelled.filter(F.col(key).isNotNull() & F.col(label).isNotNull()).groupBy(key).agg(F.max(label).alias("_label"))
    once = once.withColumn("_hash", F.xxhash64(F.lit(11), key)).withColumn("_range", F.shiftright("_hash", 52))
    # Only the lowest ranges of hashes that together hold enough keys are sorted, so no task sorts a whole class.
    before = Window.partitionBy("_label").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = once.groupBy("_label", "_range").agg(F.count(F.lit(1)).alias("_n")).withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    last = counts.filter(F.col("_before") < per_class).groupBy("_label").agg(F.max("_range").alias("_last"))
    low = once.join(F.broadcast(last), "_label").filter(F.col("_range") <= F.col("_last"))
    order = Window.partitionBy("_label").orderBy("_hash", key)
    chosen = low.withColumn("_nth", F.row_number().over(order)).filter(F.col("_nth") <= per_class)
    rows = docs.select(key, "text").join(F.broadcast(chosen.select(key, "_label")), key)
    return rows.dropDuplicates([key]).withColumnRenamed("_label", "label")
