"""Code tables (code -> name) for sites whose warehouse has no separate lookup.

A denormalised warehouse fact carries each code next to its name; the lookup
is then the least non-NULL name seen for each code. The result has one row per
distinct code, so it grows with the code domain, not with the fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termwise.config import LEVEL_NAMES


def code_table(df: DataFrame, code: str, name: str, code_as: str, name_as: str) -> DataFrame:
    """One row per non-NULL ``code`` with the least non-NULL ``name`` (binary order)."""
    return (
        df.filter(F.col(code).isNotNull() & F.col(name).isNotNull())
        .groupBy(F.col(code).alias(code_as))
        .agg(F.min(name).alias(name_as))
    )


def term_names(student_term_level: DataFrame) -> DataFrame:
    """Term code -> term name, from the warehouse fact."""
    return code_table(student_term_level, "term_id", "term_desc", "stvterm_code", "stvterm_desc")


def college_names(student_term_level: DataFrame) -> DataFrame:
    """College ID -> college name, from the primary-major columns of the warehouse fact."""
    return code_table(
        student_term_level, "primary_major_college_id", "primary_major_college_desc", "stvcoll_code", "stvcoll_desc"
    )


def residency_names(student_term_level: DataFrame) -> DataFrame:
    """Residency code -> residency name, from the warehouse fact."""
    return code_table(student_term_level, "residency_code", "residency_code_desc", "stvresd_code", "stvresd_desc")


def level_names(spark: SparkSession, names: dict[str, str] | None = None) -> DataFrame:
    """Student level code -> level name, from a fixed mapping (three codes by default)."""
    rows = sorted((names or LEVEL_NAMES).items())
    return spark.createDataFrame(rows, "stvlevl_code string, stvlevl_desc string")
