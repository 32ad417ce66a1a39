"""Column expressions over codes and free text, all built-in and codegen-friendly."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, or a bare fraction.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def strip_blanks(col: Column) -> Column:
    """Remove white space at both ends (tabs and newlines too, unlike ``trim``)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def numeric_text(col: Column, dtype: str = "decimal(9,4)") -> Column:
    """Read number-as-text: trimmed plain decimals become numbers, anything else NULL.

    ``'09'`` is 9, ``' 3.21 '`` is 3.21, ``'3,4'``, ``'N/A'``, ``'1e2'`` and the
    empty string are NULL. Extra fraction digits round half up to the scale.
    """
    s = strip_blanks(col)
    return F.when(s.rlike(PLAIN_DECIMAL), s.try_cast(dtype))


def is_blank(col: Column) -> Column:
    """NULL, empty or white space only."""
    return col.isNull() | (strip_blanks(col) == "")


def concat_code(*cols: Column) -> Column:
    """Concatenate code parts with no separator, skipping NULL parts; never ``''``."""
    return F.nullif(F.concat_ws("", *cols), F.lit(""))


def course_code(subject: Column, number: Column) -> Column:
    """Subject followed by course number, e.g. ``ENGL`` + ``1010`` -> ``ENGL1010``."""
    return concat_code(subject, number)


def cut_text(col: Column, start: int, remove: str) -> Column:
    """Text from a 1-based character position on, with every ``remove`` taken out; '' -> NULL."""
    return F.nullif(F.replace(F.substr(col, F.lit(start)), F.lit(remove), F.lit("")), F.lit(""))


def recode(col: Column, mapping: dict[str, str], fallback: Column | None = None) -> Column:
    """Many-to-one exact code mapping; unmapped values take ``fallback`` (default: the value)."""
    out = None
    for src, dst in mapping.items():
        out = F.when(col == F.lit(src), F.lit(dst)) if out is None else out.when(col == F.lit(src), F.lit(dst))
    fb = col if fallback is None else fallback
    return fb if out is None else out.otherwise(fb)


def first_match(rules: list[tuple[Column, str]], default: str | None) -> Column:
    """Searched CASE: the first rule whose condition is true wins; NULL counts as false."""
    out = None
    for cond, value in rules:
        out = F.when(cond, F.lit(value)) if out is None else out.when(cond, F.lit(value))
    return out.otherwise(F.lit(default))
