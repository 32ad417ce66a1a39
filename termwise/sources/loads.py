"""Typed loads of raw extracts: declared types in, valid rows and a quarantine out.

Each load reads its extract once with a declared schema and replaces its
tables: a rerun never appends to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termwise.operators.joins import small_side
from termwise.plans.scores import typed_test_scores, unreadable_test_scores
from termwise.sources.schemas import SCHEMAS
from termwise.sources.tables import read_latest, read_table, save_table

LOAD_STATUS = "load_status"
VALID = "valid"
QUARANTINE = "quarantine"


def load_registrations(spark: SparkSession, root: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load ``sfrstcr``: rows with a known status to the valid table, the rest to quarantine.

    One scan, one write: every row is tagged by a broadcast lookup of the status
    codes and written partitioned by (status tag, term), so the two outputs hold
    each input row exactly once and the valid table is partitioned by term.
    Returns (valid rows, quarantined rows), read back from the written table.
    """
    regs = read_table(spark, root, "sfrstcr")
    codes = small_side(read_table(spark, root, "stvrsts").select(F.col("stvrsts_code").alias("_code")).distinct())
    tagged = regs.join(codes, F.col("sfrstcr_rsts_code") == F.col("_code"), "left").select(
        *regs.columns, F.when(F.col("_code").isNotNull(), F.lit(VALID)).otherwise(F.lit(QUARANTINE)).alias(LOAD_STATUS)
    )
    written = save_table(tagged, f"{out_dir}/sfrstcr", [LOAD_STATUS, "sfrstcr_term_code"])
    valid = written.filter(F.col(LOAD_STATUS) == VALID).select(*regs.columns)
    quarantined = written.filter(F.col(LOAD_STATUS) == QUARANTINE).select(*regs.columns)
    return valid, quarantined


def read_registration_load(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """The latest registration load: (valid rows, quarantined rows), partition-pruned by status."""
    schema = T.StructType([*SCHEMAS["sfrstcr"].fields, T.StructField(LOAD_STATUS, T.StringType())])
    written = read_latest(spark, f"{out_dir}/sfrstcr", schema)
    columns = SCHEMAS["sfrstcr"].fieldNames()
    valid = written.filter(F.col(LOAD_STATUS) == VALID).select(*columns)
    quarantined = written.filter(F.col(LOAD_STATUS) == QUARANTINE).select(*columns)
    return valid, quarantined


TYPED_REGISTRATION_LOAD_SQL = """
SELECT r.* FROM sfrstcr r WHERE r.sfrstcr_rsts_code IN (SELECT stvrsts_code FROM stvrsts)
"""


def load_test_scores(spark: SparkSession, root: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load ``sortest`` with scores as numbers, and set aside rows whose score text is not a number.

    Unreadable rows stay in the typed table with a NULL score; the quarantine
    keeps their original text. Returns (typed rows, quarantined rows).
    """
    tests = read_table(spark, root, "sortest")
    typed = save_table(typed_test_scores(tests), f"{out_dir}/sortest_typed")
    quarantined = save_table(unreadable_test_scores(tests), f"{out_dir}/sortest_quarantine")
    return typed, quarantined
