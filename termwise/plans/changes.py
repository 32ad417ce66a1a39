"""Dated versions of student records, kept as a table and extended by each term's extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from termwise.sources.tables import read_latest, save_table

TRACKED = ("student_type_desc", "residency_code", "student_time_code", "primary_major_college_id", "primary_major_desc")
KEYS = ("student_id", "level_id")


def record_versions(extracts: DataFrame, kept: DataFrame | None = None) -> DataFrame:
    """Merge extracts (one row per student, level and term_id) into the ``kept`` versions, or start with none.

    A row opens a version if a tracked value differs from the version in force in its term; NULL equals only
    NULL. Kept versions count as rows of the terms that opened them, so merging an extract again
    changes nothing, and several terms may come at once. Terms come in order: a row older than kept versions
    must agree with them. Each student has a few rows, one per version and new term.
    """
    columns = [*KEYS, "valid_from", *TRACKED]
    seen = extracts.select(*KEYS, F.col("term_id").alias("valid_from"), *TRACKED).distinct()
    rows = seen.withColumn("_new", F.lit(1))
    if kept is not None:
        rows = rows.unionByName(kept.select(*columns, F.lit(0).alias("_new")))
    history = Window.partitionBy(*KEYS).orderBy("valid_from")
    before = F.lag(F.struct(*TRACKED)).over(Window.partitionBy(*KEYS).orderBy("valid_from", "_new"))
    compared = rows.withColumn("_before", before)
    differs = [F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in TRACKED]
    changed = F.when(F.col("_before").isNotNull(), F.concat_ws(", ", *differs)).alias("changed_columns")
    opened = compared.select(*columns, changed).filter(F.col("changed_columns").isNull() | (F.col("changed_columns") != ""))
    return opened.select(*KEYS, "valid_from", F.lead("valid_from").over(history).alias("valid_until"), "changed_columns", *TRACKED)


RECORD_CHANGES_SQL = """
WITH e AS (SELECT DISTINCT student_id, level_id, term_id,
                  [student_type_desc, residency_code, student_time_code, primary_major_college_id, primary_major_desc] AS now FROM student_term_level),
b AS (SELECT *, lag(now) OVER (PARTITION BY student_id, level_id ORDER BY term_id) AS was FROM e),
v AS (SELECT * FROM b WHERE was IS NULL OR was IS DISTINCT FROM now)
SELECT student_id, level_id, term_id AS valid_from, lead(term_id) OVER (PARTITION BY student_id, level_id ORDER BY term_id) AS valid_until,
       CASE WHEN was IS NOT NULL THEN array_to_string([n FOR n, i IN ['student_type_desc', 'residency_code', 'student_time_code',
            'primary_major_college_id', 'primary_major_desc'] IF now[i] IS DISTINCT FROM was[i]], ', ') END AS changed_columns,
       now[1] AS student_type_desc, now[2] AS residency_code, now[3] AS student_time_code, now[4] AS primary_major_college_id, now[5] AS primary_major_desc
FROM v
"""


def merge_extracts(spark: SparkSession, extracts: DataFrame, table: str) -> DataFrame:
    """Merge extracts into the versions stored at ``table``, store the result there and return it."""
    return save_table(record_versions(extracts, read_latest(spark, table)), table)
