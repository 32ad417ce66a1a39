"""Test scores and high-school GPAs: typed reads, best attempts, and the admission index.

Scores and GPAs arrive as text. They are read as numbers with one rule
(``numeric_text``) so that ``'09'``, ``' 21'`` and ``'3.45'`` parse and
``'NS'``, ``'3,4'`` or ``'N/A'`` become NULL. "Best per group" is expressed
as an aggregate rather than a window over the person, so partial aggregation
shrinks a person with very many attempts before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from termwise import config as C
from termwise.functions.text import is_blank, numeric_text, recode
from termwise.operators.joins import widen_by_code

SCORE_TYPE = "decimal(9,4)"
# Precision used when a GPA enters arithmetic, wide enough to keep the text's digits.
EXACT_GPA_TYPE = "decimal(18,8)"


def typed_test_scores(tests: DataFrame) -> DataFrame:
    """Every attempt with the score text read as a number (NULL when it is not one)."""
    return tests.select(
        "sortest_pidm",
        "sortest_tesc_code",
        "sortest_test_date",
        numeric_text(F.col("sortest_test_score"), SCORE_TYPE).alias("test_score"),
    )


def unreadable_test_scores(tests: DataFrame) -> DataFrame:
    """Attempts whose score text is non-blank but not a number, with the original text."""
    bad = ~is_blank(F.col("sortest_test_score")) & numeric_text(F.col("sortest_test_score"), SCORE_TYPE).isNull()
    return tests.filter(bad)


_SCORE_SQL = (
    "CASE WHEN regexp_matches(regexp_replace(sortest_test_score, '^\\s+|\\s+$', '', 'g'), "
    "'^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') "
    "THEN TRY_CAST(regexp_replace(sortest_test_score, '^\\s+|\\s+$', '', 'g') AS DECIMAL(9,4)) END"
)

TYPED_TEST_SCORES_SQL = f"""
SELECT sortest_pidm, sortest_tesc_code, sortest_test_date, {_SCORE_SQL} AS test_score FROM sortest
"""


def kept_attempts(tests: DataFrame) -> DataFrame:
    """Attempts of the kept test codes, newer forms folded into the old code, score as a number."""
    return tests.filter(F.col("sortest_tesc_code").isin(list(C.KEPT_TEST_CODES))).select(
        "sortest_pidm",
        recode(F.col("sortest_tesc_code"), C.TEST_CODE_FOLDS).alias("sortest_tesc_code"),
        numeric_text(F.col("sortest_test_score"), SCORE_TYPE).alias("sortest_test_score"),
    )


def best_test_scores(tests: DataFrame, nulls_last: bool = False) -> DataFrame:
    """Best score per person and folded test code.

    By default attempts rank by score descending with NULLs first, so one
    attempt without a usable score makes the best score NULL. With
    ``nulls_last`` the best score is the greatest usable one.
    """
    score = F.col("sortest_test_score")
    best = F.max(score) if nulls_last else F.when(F.count(F.lit(1)) == F.count(score), F.max(score))
    return kept_attempts(tests).groupBy("sortest_pidm", "sortest_tesc_code").agg(best.alias("sortest_test_score"))


def test_attempt_rank(tests: DataFrame) -> DataFrame:
    """Number each kept attempt within its person and folded code, best score first (NULLs first).

    Attempts with equal scores are identical in the output columns, so the
    numbering is built from counts: attempts are counted per distinct score
    (partial aggregation), a window runs over the distinct scores of a group
    only (bounded by the score range, not by the number of attempts), and each
    count expands into its consecutive positions. A group with very many
    attempts never lands in one task as raw rows.
    """
    keys = ["sortest_pidm", "sortest_tesc_code"]
    score = F.col("sortest_test_score")
    counted = kept_attempts(tests).groupBy(*keys, "sortest_test_score").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*keys).orderBy(score.desc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counted.withColumn("_end", F.sum("_n").over(w))
    positions = F.sequence((F.col("_end") - F.col("_n") + 1).cast("int"), F.col("_end").cast("int"))
    return ranked.select(*keys, "sortest_test_score", F.explode(positions).alias("rowrank"))


def test_score_profile(best: DataFrame) -> DataFrame:
    """Best scores turned wide: one row per person, one column per profile test."""
    return widen_by_code(best, "sortest_pidm", "sortest_tesc_code", "sortest_test_score", C.TEST_COLUMNS)


def high_school_gpa_numeric(schools: DataFrame) -> DataFrame:
    """Every high-school row with its GPA text read as a number where it is a plain decimal."""
    return schools.select(
        "sorhsch_pidm", "sorhsch_sbgi_code", "sorhsch_gpa", numeric_text(F.col("sorhsch_gpa"), SCORE_TYPE).alias("gpa_value")
    )


_GPA_SQL = (
    "CASE WHEN regexp_matches(regexp_replace(sorhsch_gpa, '^\\s+|\\s+$', '', 'g'), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') "
    "THEN TRY_CAST(regexp_replace(sorhsch_gpa, '^\\s+|\\s+$', '', 'g') AS {t}) END"
)

HIGH_SCHOOL_GPA_NUMERIC_SQL = f"""
SELECT sorhsch_pidm, sorhsch_sbgi_code, sorhsch_gpa, {_GPA_SQL.format(t='DECIMAL(9,4)')} AS gpa_value FROM sorhsch
"""


def latest_high_school_gpa(schools: DataFrame) -> DataFrame:
    """Per person, the GPA text of the latest high-school record, or 'GED' for equivalency codes.

    Candidates have a non-blank GPA or a GED school code. The latest graduation
    date wins, a missing date ranking above every date; equal dates fall to the
    greatest text. Expressed as ``max`` over an ordering struct.
    """
    ged = F.col("sorhsch_sbgi_code").isin(list(C.GED_SCHOOL_CODES))
    cand = schools.filter(~is_blank(F.col("sorhsch_gpa")) | ged).select(
        "sorhsch_pidm",
        F.struct(
            F.col("sorhsch_graduation_date").isNull().alias("undated"),
            F.col("sorhsch_graduation_date").alias("d"),
            F.when(ged, F.lit("GED")).otherwise(F.col("sorhsch_gpa")).alias("hs_gpa"),
        ).alias("o"),
    )
    return cand.groupBy("sorhsch_pidm").agg(F.max("o")["hs_gpa"].alias("hs_gpa"))


def index_score(act: Column, hs_gpa: Column) -> Column:
    """ACT composite plus ten times the GPA, exact, rounded half away from zero to one decimal."""
    # Digits past the type's scale are cut, not rounded: they never lift a sum over a rounding boundary.
    gpa = numeric_text(F.regexp_replace(hs_gpa, r"(\.[0-9]{8})[0-9]+", "$1"), EXACT_GPA_TYPE)
    return F.round(act.cast(EXACT_GPA_TYPE) + F.lit(10) * gpa, 1).cast("decimal(12,1)")


def admission_index(tests: DataFrame, schools: DataFrame) -> DataFrame:
    """Per person with an ACT composite or a high-school GPA: both parts and the index."""
    act = best_test_scores(tests).filter(F.col("sortest_tesc_code") == "A05").select(
        F.col("sortest_pidm").alias("pidm"), F.col("sortest_test_score").alias("act_score")
    )
    gpa = latest_high_school_gpa(schools).select(F.col("sorhsch_pidm").alias("pidm"), "hs_gpa")
    both = act.join(gpa, "pidm", "full_outer")
    return both.select("pidm", "act_score", "hs_gpa", index_score(F.col("act_score"), F.col("hs_gpa")).alias("index_score"))
