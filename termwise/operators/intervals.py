"""Running aggregates and merged intervals that never bring a whole group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_TOGETHER = {
    F.max: lambda before, here: F.greatest(before, here),
    F.sum: lambda before, here: F.coalesce(before, F.lit(0)) + F.coalesce(here, F.lit(0)),
}


def running(df: DataFrame, keys: list[str], order: str, part: Column, value: str, name: str, fold=F.max, current: bool = True) -> DataFrame:
    """Add ``name``: ``fold`` (max or sum) of ``value`` over the rows of the same keys up to this one in ``order``.

    ``part`` cuts the order into ranges and must never fall as ``order`` rises. Ranges are folded first; each row then takes
    what its range starts with and the rows before it there, so a key that holds a large share of all rows is
    spread over its ranges. With ``current`` false the row itself is left out. Rows of equal order come in any order.
    """
    cut = df.withColumn("_part", part)
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = cut.groupBy(*keys, "_part").agg(fold(value).alias("_all")).withColumn("_start", fold("_all").over(before)).drop("_all")
    here = Window.partitionBy(*keys, "_part").orderBy(order).rowsBetween(Window.unboundedPreceding, 0 if current else -1)
    inside = cut.withColumn("_here", fold(value).over(here)).join(starts, [*keys, "_part"])
    return inside.withColumn(name, _TOGETHER[fold](F.col("_start"), F.col("_here"))).drop("_part", "_here", "_start")


def merged_from(df: DataFrame, keys: list[str], start: str, end: str, part: Column, name: str) -> DataFrame:
    """Add ``name``: where the unbroken period begins that a row's closed interval [start, end] belongs to.

    Intervals of the same keys that share at least one point are one period. Expects one row per keys and
    ``start``, without NULLs. ``part`` cuts the starts into ranges, as in ``running``.
    """
    reached = running(df, keys, start, part, end, "_reached", current=False)
    opens = F.when(F.col("_reached").isNull() | (F.col(start) > F.col("_reached")), F.col(start))
    return running(reached.withColumn("_opens", opens), keys, start, part, "_opens", name).drop("_reached", "_opens")
