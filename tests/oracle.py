"""Compare a Spark result with the same question answered by DuckDB over the same Parquet files."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import os

import duckdb

TABLES = [
    "sfrstcr",
    "stvrsts",
    "ssbsect",
    "sgbstdn",
    "sortest",
    "sorhsch",
    "sprhold",
    "stvhldd",
    "shrtmcm",
    "student_term_level",
    "student",
    "prospect_exam",
    "person_record",
    "term_record",
    "code_names",
]


def data_dir(name: str) -> str:
    """A folder under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("num", v.normalize() if v == v else v)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", decimal.Decimal(v).normalize())
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None))
    return (type(v).__name__, v)


def as_bag(rows) -> collections.Counter:
    return collections.Counter(tuple(_norm(v) for v in r) for r in rows)


def compare(df, root: str, sql: str) -> str | None:
    """None when the Spark DataFrame and the DuckDB query give the same bag of rows, else a diff."""
    cols, expected = duckdb_rows(root, sql)
    got = [tuple(r) for r in df.collect()]
    if [c.lower() for c in df.columns] != [c.lower() for c in cols]:
        return f"columns differ: spark {df.columns} vs duckdb {cols}"
    a, b = as_bag(got), as_bag(expected)
    if a == b:
        return None
    extra = list((a - b).items())[:5]
    missing = list((b - a).items())[:5]
    return f"rows differ: spark {len(got)} vs duckdb {len(expected)}; only spark {extra}; only duckdb {missing}"
