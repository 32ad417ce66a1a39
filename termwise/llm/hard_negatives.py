"""Mining hard negatives: rows of another label almost as near to an anchor as its own nearest rows."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from termwise.llm.gnat import Gnat, Windows

# Rows under one tree, and anchors that search it together: each side travels once for every block of the other.
TREE_ROWS = 16_384
ANCHOR_ROWS = 16_384


@dataclass(frozen=True)
class NegativePlan:
    """Positives of an anchor, negatives of each, and the products these may have, in percent of the positive's."""

    positives: int = 5
    negatives: int = 3
    least_percent: int = 50
    most_percent: int = 95


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Lists of integers as rows; a shorter one counts as ending in zeros."""
    lists = column.combine_chunks()
    sizes = np.asarray(lists.value_lengths())
    out = np.zeros((len(lists), int(sizes.max(initial=0))), dtype=np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.asarray(lists.flatten())
    return out


def _search(rows: DataFrame, asked: DataFrame, trees: int, parts: int, k: int, plan: NegativePlan | None) -> DataFrame:
    """The ``k`` best rows of each anchor's own label; or, with a plan, of other labels in the window of each positive."""
    deal = lambda n, name: F.pmod(F.xxhash64(F.lit(name), "vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = asked.withColumn("_part", deal(parts, "anchor")).withColumn("_tree", every(trees))
    right = rows.withColumn("_tree", deal(trees, "row")).withColumn("_part", every(parts))

    def search(anchors: pa.Table, held: pa.Table) -> pa.Table:
        ids, labels, vectors = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy(), _matrix(anchors["codes"])
        others = _matrix(held["codes"])
        width = max(vectors.shape[1], others.shape[1])
        vectors, others = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (vectors, others))
        if plan is None:
            anchor, positive, goal = np.arange(len(ids)), np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64)
            low, high = np.full(len(ids), -np.inf), np.full(len(ids), np.inf)
        else:
            lists = anchors["goals"].combine_chunks()
            anchor = np.repeat(np.arange(len(ids)), np.asarray(lists.value_lengths()))
            positive, goal = (np.asarray(lists.flatten().field(name)) for name in ("positive_id", "positive_score"))
            low, high = -(-goal * plan.least_percent // 100), goal * plan.most_percent // 100
        tree = Gnat(held["vec_id"].to_numpy(), held["label"].to_numpy(), others, int(np.abs(vectors).max(initial=0)))
        query, row, score = tree.search(Windows(vectors[anchor], ids[anchor], labels[anchor], low, high), k, plan is None)
        found = [ids[anchor[query]], positive[query], goal[query], tree.ids[row], score]
        return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score", "vec_id", "score"), found)))

    schema = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"
    found = left.groupBy("_tree", "_part").cogroup(right.groupBy("_tree", "_part")).applyInArrow(search, schema)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, anchors: DataFrame, plan: NegativePlan = NegativePlan()) -> DataFrame:
    """The hardest allowed negatives of every anchor and positive.

    Both inputs hold (vec_id long, label, codes array<long>); a row scores its inner product with the anchor, and higher
    scores come first, ties by smaller vec_id. An anchor's positives are its first rows of the same label; the negatives
    of a positive are the first rows of other labels whose score lies between the plan's shares of the
    positive's. A row never meets an anchor of its own ID. Rows with a null ID, label, vector or component take no part;
    a repeated anchor counts once, a repeated row as often as it stands there, and other columns are left out. A shorter
    vector counts as ending in zeros. Scores, times 100, must fit in 64 bits. An anchor without positives, or a
    positive without negatives, has no rows. Gives anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.
    """

    def usable(df: DataFrame) -> DataFrame:
        cast = df.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("codes").cast("array<long>").alias("codes"))
        return cast.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("codes", lambda c: c.isNotNull()))

    rows, anchors = usable(rows), usable(anchors).dropDuplicates(["vec_id"])
    blocks = max(1, math.ceil(rows.count() / TREE_ROWS)), max(1, math.ceil(anchors.count() / ANCHOR_ROWS))
    positives = _search(rows, anchors, *blocks, plan.positives, None)
    goals = positives.groupBy("anchor_id").agg(
        F.collect_list(F.struct(F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))).alias("goals")
    )
    asked = anchors.join(goals, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id")
    found = _search(rows, asked, *blocks, plan.negatives, plan)
    return found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
