"""Exact top-k search by inner product, with MaxScore pruning.

The components of a vector are its terms; a shard of rows keeps one posting list per component. The
extremes of a list bound what a row can gain from it, over the least that any row gets there. Lists
are non-essential while all their gains together can't lift a row to the k-th best score known; the
others are essential and traversed for all rows. The non-essential lists are probed only for rows that
could still reach that score. Every shard gives its own k best rows for each query, and these are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from termwise.llm.samples import read

SHARD_ROWS = 16_384
QUERY_ROWS = 8_192


def _matrix(vectors: pd.Series) -> np.ndarray:
    """Rows of integers; a shorter vector counts as ending in zeros."""
    width = max((len(v) for v in vectors), default=0)
    out = np.zeros((len(vectors), width), dtype=np.int64)
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


def essential_lists(least: np.ndarray, most: np.ndarray, floor: float) -> int:
    """How many lists are essential: a row with the least of each of them can't reach ``floor`` by the rest.

    ``least`` and ``most`` hold what all lists from a place on can give, the list of the widest range first.
    """
    short = np.flatnonzero(least[0] - least + most < floor)
    return int(short[0]) if len(short) else len(least) - 1


class Shard:
    """Posting lists of some rows, one list per component, and the extremes of each list."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, largest_query: int):
        order = np.argsort(ids, kind="stable")
        self.ids, rows = ids[order], rows[order]
        # Integer sums stay exact in the narrowest type that holds the largest possible score.
        reach = int(np.abs(rows).max(initial=0)) * largest_query * max(1, rows.shape[1])
        self.kind = np.float32 if reach < 1 << 24 else np.float64 if reach < 1 << 53 else np.int64
        self.lists = np.ascontiguousarray(rows.T.astype(self.kind))
        self.low, self.high = rows.min(0), rows.max(0)

    def search(self, query: np.ndarray, own: int, k: int, step: int = 8) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best rows but ``own`` as (positions, scores), best first, ties to the smaller ID."""
        width = min(len(query), len(self.lists))
        q = query[:width].astype(self.kind)
        ends = np.sort([query[:width] * self.low[:width], query[:width] * self.high[:width]], axis=0)
        order = np.argsort(ends[0] - ends[1], kind="stable")
        # The least and the most that a row can get from all lists from a place in the order on.
        least, most = (np.r_[np.cumsum(e[order][::-1])[::-1], 0] for e in ends)
        others = self.ids != own
        first = np.flatnonzero(others[: 16 * k])
        known = q @ self.lists[:width, first]
        floor = np.partition(known, len(known) - k)[len(known) - k] if len(known) >= k else -math.inf
        cut = essential_lists(least, most, floor)
        score = q[order[:cut]] @ self.lists[order[:cut]]
        rows, spare = np.arange(len(self.ids)), k + len(others) - np.count_nonzero(others)
        for at in [*range(cut, width, step), width]:
            if len(rows) > spare:
                floor = max(floor, np.partition(score, len(score) - spare)[len(score) - spare] + least[at])
            alive = np.flatnonzero(score + most[at] >= floor)
            # Reading whole lists is faster than picking rows from them while most rows are left.
            if len(alive) < len(rows) / 4 or at == width:
                rows, score = rows[alive], score[alive]
            if at < width:
                probed = self.lists[order[at : at + step]]
                score = score + q[order[at : at + step]] @ (probed if len(rows) == len(self.ids) else probed[:, rows])
        rows, score = rows[others[rows]], score[others[rows]]
        best = np.lexsort((self.ids[rows], -score))[:k]
        return rows[best], score[best]


def top_matches(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """For each query the ``k`` rows of highest inner product, ties to the smaller vec_id.

    Both inputs hold (vec_id long, codes array<long>). A row never matches a query of its own ID.
    A repeated query counts once; a repeated row can match as often as it stands there.
    Rows and queries are dealt to blocks of bounded size, and every pair of blocks is one group.
    Scores must fit in 64 bits. Gives query_id, rank (from 1), vec_id and score.
    """
    shards = max(1, math.ceil(rows.count() / SHARD_ROWS))
    parts = max(1, math.ceil(queries.count() / QUERY_ROWS))
    deal = lambda n, name: F.pmod(F.xxhash64(F.lit(name), "vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.select("vec_id", "codes").distinct().select("vec_id", "codes", deal(parts, "query").alias("part")).withColumn("shard", every(shards))
    right = rows.select("vec_id", "codes", deal(shards, "row").alias("shard")).withColumn("part", every(parts))

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asked) and len(held):
            wanted = _matrix(asked["codes"])
            shard = Shard(held["vec_id"].to_numpy(), _matrix(held["codes"]), int(np.abs(wanted).max(initial=0)))
            for own, query in zip(asked["vec_id"].to_numpy(), wanted):
                found, score = shard.search(query, own, k)
                out.append(pd.DataFrame({"query_id": own, "vec_id": shard.ids[found], "score": score.astype(np.int64)}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    found = left.groupBy("shard", "part").cogroup(right.groupBy("shard", "part")).applyInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_matches(spark: SparkSession, folder: str, k: int = 20, every: int = 20, scale: int = 64) -> DataFrame:
    """The ``k`` nearest rows of every ``every``-th vector, by inner product of integer codes.

    A component x becomes floor(scale * x). Vectors that are null, or hold a null or non-finite
    component, take no part.
    """
    rows = read(spark, folder, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    coded = rows.filter(F.col("vec_id").isNotNull() & finite).select("vec_id", F.transform("v", lambda x: F.floor(x * scale)).alias("codes"))
    return top_matches(coded, coded.filter(F.col("vec_id") % every == 0), k)
