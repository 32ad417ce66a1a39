"""Small DataFrames with a table's declared schema, for hand-built cases."""

from __future__ import annotations

from termwise.sources.schemas import SCHEMAS


def table(spark, name: str, rows: list[dict]):
    """Rows given as dicts; columns left out are NULL."""
    schema = SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def collect_dicts(df, order_by=None):
    rows = df.orderBy(*order_by).collect() if order_by else df.collect()
    return [r.asDict() for r in rows]
