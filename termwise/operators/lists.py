"""Ordered, optionally byte-limited string lists per group (``LISTAGG``-style).

Plan shape, chosen so that a group holding a large share of all rows never
ships its raw rows to one task:

1. every input row is tagged with the lists it belongs to, and rows are
   counted per (group, list, sort keys, value) -- a hash aggregate with
   map-side partial aggregation, so repeats collapse before the shuffle;
2. the counted entries are collected per group; their number is bounded by
   the distinct values of a group (the course catalogue), not by its rows;
3. each list is rebuilt from its sorted entries with higher-order functions:
   repeated values are expanded, and a byte budget is applied by folding over
   the entries, keeping whole values only.

Values that are NULL never contribute; a list with no values is NULL.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Appended to a list cut short by its byte budget.
TRUNCATION_MARK = "..."


@dataclass(frozen=True)
class ListSpec:
    """One output list: which rows contribute, in what order, and an optional byte budget."""

    name: str
    when: Column
    order: tuple[Column, ...] = field(default_factory=tuple)
    max_bytes: int | None = None
    weight: Column | None = None


def truncate_entries(entries: Column, max_bytes: int, sep: str = ", ") -> Column:
    """Join sorted ``(v, n)`` entries, keeping whole values within ``max_bytes`` UTF-8 bytes.

    If the full join fits it is returned as is. Otherwise the longest leading
    run of values that, joined with ``sep`` and followed by ``sep + '...'``,
    fits the budget is kept and the mark appended.
    """
    sep_bytes = len(sep.encode("utf-8"))
    mark_tail = sep_bytes + len(TRUNCATION_MARK.encode("utf-8"))
    budget = max_bytes - mark_tail + sep_bytes  # kept values cost len + sep each

    def width(x: Column) -> Column:
        return (F.octet_length(x["v"]) + F.lit(sep_bytes)).cast("long")

    total = F.aggregate(entries, F.lit(0).cast("long"), lambda acc, x: acc + x["n"] * width(x)) - F.lit(sep_bytes)

    # One fold builds the kept text; it never grows past the budget, and nothing is added once a value has not fitted.
    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("used"), F.lit(False).alias("full"))

    def step(acc: Column, x: Column) -> Column:
        room = F.floor((F.lit(budget) - acc["used"]) / width(x)).cast("long")
        fit = F.when(acc["full"], F.lit(0).cast("long")).otherwise(F.least(x["n"], F.greatest(F.lit(0).cast("long"), room)))
        return F.struct(
            F.concat(acc["text"], F.repeat(F.concat(x["v"], F.lit(sep)), fit.cast("int"))).alias("text"),
            (acc["used"] + fit * width(x)).alias("used"),
            (acc["full"] | (fit < x["n"])).alias("full"),
        )

    kept = F.aggregate(entries, start, step, lambda acc: F.concat(acc["text"], F.lit(TRUNCATION_MARK)))
    return F.when(total <= F.lit(max_bytes), expand_entries(entries, sep)).otherwise(kept)


def expand_entries(entries: Column, sep: str = ", ") -> Column:
    """Join sorted ``(v, n)`` entries, each value repeated ``n`` times; no entries -> NULL."""
    joined = F.array_join(F.flatten(F.transform(entries, lambda x: F.array_repeat(x["v"], x["n"].cast("int")))), sep)
    return F.when(F.size(entries) > 0, joined)


def ordered_entries(
    df: DataFrame,
    keys: list[str],
    value: Column,
    specs: list[ListSpec],
    weight: Column | None = None,
) -> DataFrame:
    """One row per distinct ``keys`` with ``entries``: the sorted, counted list entries of the group.

    Each entry is a struct (list index, sort keys, value, count). This is the
    shuffled, pre-aggregated form of the lists; ``render_lists`` turns it into
    strings. Groups with no contributing rows get an empty array.
    """
    # Order keys of different lists may differ in type; give every list its own
    # slots, typed like its keys and NULL in other lists' entries, so all entries
    # share one struct type and sort by list first, then by that list's keys.
    slots = [f"k{j}_{k}" for j, s in enumerate(specs) for k in range(len(s.order))]
    probe = df.select(*[o.alias(f"k{j}_{k}") for j, s in enumerate(specs) for k, o in enumerate(s.order)]).schema
    slot_type = {f.name: f.dataType for f in probe.fields}
    fields = ["li", *slots, "v"]
    tagged = []
    matched = []
    entry_type = None
    for i, spec in enumerate(specs):
        cols = [F.lit(i).alias("li")]
        for j in range(len(specs)):
            for k in range(len(specs[j].order)):
                name = f"k{j}_{k}"
                col = specs[j].order[k] if j == i else F.lit(None)
                cols.append(col.cast(slot_type[name]).alias(name))
        cols.append(value.cast("string").alias("v"))
        e = F.struct(*cols)
        if entry_type is None:
            entry_type = df.select(e.alias("e")).schema["e"].dataType
        w = spec.weight if spec.weight is not None else weight
        w = F.lit(1).cast("long") if w is None else w.cast("long")
        hit = F.coalesce(spec.when & value.isNotNull(), F.lit(False))
        matched.append(hit)
        tagged.append(F.when(hit, F.struct(e.alias("e"), w.alias("w"))))
    # A row in no list still yields one placeholder (NULL entry), which keeps its
    # group; all other rows yield exactly their entries. The NULL slots left by
    # ``when`` are dropped right after the explode, a plain generated predicate.
    none = ~F.greatest(*matched) if len(matched) > 1 else ~matched[0]
    placeholder = F.struct(F.lit(None).cast(entry_type).alias("e"), F.lit(0).cast("long").alias("w"))
    tagged.append(F.when(none, placeholder))

    item = F.col("_item")
    exploded = (
        df.select(*keys, F.explode(F.array(*tagged)).alias("_item"))
        .filter(item.isNotNull())
        .select(*keys, *[item["e"][c].alias(c) for c in fields], item["w"].alias("_w"))
    )
    # Grouping on flat columns keeps the partial aggregation in generated code.
    counted = exploded.groupBy(*keys, *fields).agg(F.sum("_w").alias("n"))
    entry = F.struct(*[F.col(c) for c in fields], F.col("n").alias("n"))
    return counted.groupBy(*keys).agg(F.array_sort(F.collect_list(F.when(F.col("li").isNotNull(), entry))).alias("entries"))


def render_lists(grouped: DataFrame, keys: list[str], specs: list[ListSpec], sep: str = ", ") -> DataFrame:
    """Turn the sorted ``entries`` of each group into one string column per spec."""

    def of_list(i: int):
        return lambda x: x["li"] == F.lit(i)

    outs = []
    for i, spec in enumerate(specs):
        mine = F.filter(F.col("entries"), of_list(i))
        col = expand_entries(mine, sep) if spec.max_bytes is None else truncate_entries(mine, spec.max_bytes, sep)
        outs.append(col.alias(spec.name))
    return grouped.select(*keys, *outs)


def ordered_lists(
    df: DataFrame,
    keys: list[str],
    value: Column,
    specs: list[ListSpec],
    sep: str = ", ",
    keep_empty_groups: bool = True,
    weight: Column | None = None,
) -> DataFrame:
    """One row per distinct ``keys`` of ``df`` with one string column per spec.

    Each list holds ``value`` of the rows where ``spec.when`` is true, ordered by
    ``spec.order`` then the value, repeats kept. Groups with no contributing
    rows are kept with NULL lists unless ``keep_empty_groups`` is false.
    ``weight`` (a count column) makes each input row stand for that many rows;
    a spec's own ``weight`` overrides it for that list.
    """
    grouped = ordered_entries(df, keys, value, specs, weight)
    if not keep_empty_groups:
        grouped = grouped.filter(F.size("entries") > 0)
    return render_lists(grouped, keys, specs, sep)


def distinct_sorted_list(col: Column, sep: str = ", ") -> Column:
    """Aggregate: distinct non-NULL values in ascending binary order, joined; NULL if none.

    ``collect_set`` deduplicates during partial aggregation, so the shuffled state
    per group is bounded by the number of distinct values.
    """
    values = F.array_sort(F.collect_set(col))
    return F.when(F.size(values) > 0, F.array_join(values, sep))
