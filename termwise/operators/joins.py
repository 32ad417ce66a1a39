"""Join operators: checked broadcasts, as-of joins and tall-to-wide."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

# Largest side, in rows and in bytes of its values, that joins broadcast instead of shuffling.
DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024

# Bytes per value of fixed-width types; strings and binaries are measured.
_FIXED_WIDTH = {
    T.BooleanType: 1,
    T.ByteType: 1,
    T.ShortType: 2,
    T.IntegerType: 4,
    T.DateType: 4,
    T.FloatType: 4,
    T.LongType: 8,
    T.DoubleType: 8,
    T.TimestampType: 8,
    T.TimestampNTZType: 8,
    T.DecimalType: 16,
}


def _width(field: T.StructField) -> Column:
    if isinstance(field.dataType, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(F.col(field.name)), F.lit(0))
    return F.lit(_FIXED_WIDTH.get(type(field.dataType), 16))


def is_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """True when ``df`` has at most ``max_rows`` rows whose values take at most ``max_bytes``.

    Every task counts and measures its own rows, and sends one row: strings by
    their UTF-8 length, other values by their fixed width, plus a per-row overhead.
    """
    width = sum((_width(f) for f in df.schema.fields), F.lit(16))
    stats = df.agg(F.count(F.lit(1)).alias("n"), F.sum(width).alias("b")).first()
    return stats["n"] <= max_rows and (stats["b"] or 0) <= max_bytes


def small_side(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only after checking its size in rows and bytes.

    The check aggregates the already projected and filtered side. Beyond either bound the side is returned unmarked, and the
    join falls back to a shuffle join planned by Spark (with AQE skew handling).
    """
    return F.broadcast(df) if is_small(df, max_rows, max_bytes) else df


def asof_join(
    probe: DataFrame,
    history: DataFrame,
    probe_key: str,
    probe_at: str,
    history_key: str,
    history_eff: str,
    distinct_probe: bool = False,
) -> DataFrame:
    """Every history row whose effective value is the greatest one ``<=`` the probe's.

    Inner semantics: probes with no history row effective by then are dropped;
    ties (equal effective values) are all kept. Distinct (key, at) probes are
    resolved once: an equi-join on the key with a range residual against the
    distinct effective values, an aggregate for the greatest one per probe
    (partial aggregation, no window over a whole key), and an equi-join back to
    the history on (key, effective). Each probe row then gets the result, so
    duplicate probe rows repeat it; ``distinct_probe`` skips that final join
    when the probe is known to hold only distinct (key, at) pairs.
    """
    pairs = probe.select(probe_key, probe_at).distinct()
    eff = history.select(F.col(history_key).alias("_h_key"), F.col(history_eff).alias("_h_eff")).distinct()
    cand = pairs.join(eff, (F.col(probe_key) == F.col("_h_key")) & (F.col("_h_eff") <= F.col(probe_at)), "inner")
    latest = cand.groupBy(probe_key, probe_at).agg(F.max("_h_eff").alias("_h_eff"))
    resolved = latest.join(
        history,
        (latest[probe_key] == history[history_key]) & (latest["_h_eff"] == history[history_eff]),
        "inner",
    ).drop("_h_eff")
    if distinct_probe:
        return resolved
    return probe.join(resolved, [probe_key, probe_at], "inner")


def widen_by_code(
    tall: DataFrame,
    key: str,
    code: str,
    value: str,
    names: dict[str, str],
    reduce: str = "max",
) -> DataFrame:
    """Tall (key, code, value) rows to one wide row per key, one column per code.

    One aggregation replaces one join per code. ``reduce`` picks the value when
    a (key, code) pair has several rows; with unique pairs it is irrelevant.
    """
    agg = {"max": F.max, "min": F.min, "first": lambda c: F.first(c, ignorenulls=True)}[reduce]
    cols = [agg(F.when(F.col(code) == F.lit(c), F.col(value))).alias(out) for c, out in names.items()]
    return tall.filter(F.col(code).isin(list(names))).groupBy(key).agg(*cols)


def row_number_by(df: DataFrame, keys: list[str], order: list[Column], name: str = "rowrank") -> DataFrame:
    """Number rows 1, 2, ... within each group in the given order."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
