"""Reading conversations turn by turn, in order, without holding a whole one."""

from __future__ import annotations

import itertools
import operator
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwise.llm.arrays import slices

COLUMNS = {"conv_id": "long", "turn": "long", "role": "string", "text": "string"}


def in_order(rows: DataFrame) -> DataFrame:
    """Conversations whole in one partition each, sorted by turn (nulls first), role and text.

    Spark sorts with spilling, so a conversation of any length passes through its task as a stream.
    """
    keep = rows.select(*[F.col(name).cast(kind).alias(name) for name, kind in COLUMNS.items()])
    return keep.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of Arrow batches as tuples, a few megabytes of text at a time."""
    for batch in slices(batches):
        yield from zip(*(column.to_pylist() for column in batch.columns))


def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(conv_id, its rows as a stream) for rows that stand together by their first column, conv_id."""
    return itertools.groupby(rows_of(batches), key=operator.itemgetter(0))


def batched_rows(rows: Iterator[tuple], schema: pa.Schema, text: int, size: int = 1 << 20, most: int = 5_000) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of about ``size`` characters in column ``text``, and at most ``most`` rows."""
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += len(row[text] or "")
        if chars >= size or len(held) >= most:
            yield _batch(held, schema)
            held, chars = [], 0
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)
