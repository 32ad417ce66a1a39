"""Person attributes for reporting: ethnicity, race, first generation, exams and colleges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termwise.config import COLLEGE_CODE_MAP, COLLEGE_NAME_MAP
from termwise.functions.text import first_match, recode
from termwise.operators.joins import small_side, widen_by_code

# Reporting ethnicity in precedence order: (student column, value that applies, label).
ETHNICITY_RULES = [
    ("is_international", True, "International student"),
    ("us_citizenship_code", "2", "Non-resident alien"),
    ("is_hispanic_latino_ethnicity", True, "Hispanic"),
    ("is_multi_racial", True, "Multiracial"),
    ("is_hawaiian_pacific_islander", True, "Hawaiian/Pacific Islander"),
    ("is_black", True, "Black/African American"),
    ("is_american_indian_alaskan", True, "American Indian/Alaskan"),
    ("is_asian", True, "Asian"),
    ("is_white", True, "White"),
]
UNSPECIFIED = "Unspecified"


def ethnicity(prefix: str = "") -> Column:
    """First ethnicity rule that applies to a student row; a NULL value does not apply."""
    return first_match([(F.col(prefix + c) == F.lit(v), label) for c, v, label in ETHNICITY_RULES], UNSPECIFIED)


def ethnicity_from_flags(students: DataFrame) -> DataFrame:
    """One reporting ethnicity per student row."""
    return students.select("student_id", ethnicity().alias("ethnicity"))


def college_name(col: Column, names: dict[str, str] | None = None) -> Column:
    """Old college names folded onto the current ones; others (and NULL) unchanged."""
    return recode(col, names or COLLEGE_NAME_MAP)


def college_id(col: Column, fallback: Column | None = None, codes: dict[str, str] | None = None) -> Column:
    """Old college IDs folded onto current ones; unmapped IDs take ``fallback`` (default: the ID)."""
    return recode(col, codes or COLLEGE_CODE_MAP, fallback)


def college_name_crosswalk(facts: DataFrame) -> DataFrame:
    """Both majors' college names on the current structure, per fact row."""
    return facts.select(
        "student_id",
        "term_id",
        "level_id",
        college_name(F.col("primary_major_college_desc")).alias("primary_major_college_desc"),
        college_name(F.col("secondary_major_college_desc")).alias("secondary_major_college_desc"),
    )


def college_code_crosswalk(facts: DataFrame, corrected: bool = False) -> DataFrame:
    """Both majors' college IDs on the current structure, per fact row.

    By default an unmapped primary ID yields the row's raw primary college
    description, as the roster always reported it; ``corrected`` keeps the ID.
    """
    primary_fallback = None if corrected else F.col("primary_major_college_desc")
    return facts.select(
        "student_id",
        "term_id",
        "level_id",
        college_id(F.col("primary_major_college_id"), primary_fallback).alias("college_id1"),
        college_id(F.col("secondary_major_college_id")).alias("college_id2"),
    )


def exam_rows(exams: DataFrame, code: str, score_as: str) -> DataFrame:
    return exams.filter(F.col("exam_code") == code).select(
        F.col("sis_system_id").alias(f"_{score_as}_id"), F.col("highest_exam_score").alias(score_as)
    )


def attach_exam_scores(df: DataFrame, exams: DataFrame, key: str = "sis_system_id", best: bool = False) -> DataFrame:
    """Attach ``act_score`` (exam ACT) and ``sat_score`` (exam SATR) through the person key.

    By default each matching exam row gives its own output row, as two plain
    left joins do. With ``best`` the exams are first reduced to the greatest
    score per person and exam, so every input row yields exactly one row.
    """
    if best:
        wide = widen_by_code(exams, "sis_system_id", "exam_code", "highest_exam_score", {"ACT": "act_score", "SATR": "sat_score"})
        wide = wide.withColumnRenamed("sis_system_id", "_x_id")
        return df.join(wide, F.col(key) == F.col("_x_id"), "left").drop("_x_id")
    act = exam_rows(exams, "ACT", "act_score")
    sat = exam_rows(exams, "SATR", "sat_score")
    out = df.join(act, F.col(key) == F.col("_act_score_id"), "left")
    out = out.join(sat, F.col(key) == F.col("_sat_score_id"), "left")
    return out.drop("_act_score_id", "_sat_score_id")


def admission_exam_scores(students: DataFrame, exams: DataFrame, best: bool = False) -> DataFrame:
    """ACT and SAT scores per student row (one row per exam row pair, or the best with ``best``)."""
    return attach_exam_scores(students.select("student_id", "sis_system_id"), exams, best=best).select(
        "student_id", "act_score", "sat_score"
    )


ADMISSION_EXAM_SCORES_SQL = """
SELECT s.student_id, a.highest_exam_score AS act_score, t.highest_exam_score AS sat_score
FROM student s
LEFT JOIN prospect_exam a ON a.sis_system_id = s.sis_system_id AND a.exam_code = 'ACT'
LEFT JOIN prospect_exam t ON t.sis_system_id = s.sis_system_id AND t.exam_code = 'SATR'
"""

ADMISSION_EXAM_SCORES_WIDE_SQL = """
SELECT s.student_id,
  (SELECT max(highest_exam_score) FROM prospect_exam e WHERE e.sis_system_id = s.sis_system_id AND e.exam_code = 'ACT') AS act_score,
  (SELECT max(highest_exam_score) FROM prospect_exam e WHERE e.sis_system_id = s.sis_system_id AND e.exam_code = 'SATR') AS sat_score
FROM student s
"""


def supplemental_attribute(
    df: DataFrame, store: DataFrame, key: str, table: str, attribute: str, name: str, seq: int = 1
) -> DataFrame:
    """Attach one attribute of a (table, attribute, person, sequence) -> value store; NULL when absent.

    The store is filtered to one attribute first, so the join carries one
    value per person.
    """
    vals = store.filter(
        (F.col("table_name") == table) & (F.col("attribute") == attribute) & (F.col("seq") == seq)
    ).select(F.col("pidm").alias("_sup_pidm"), F.col("value").alias(name))
    return df.join(vals, F.col(key) == F.col("_sup_pidm"), "left").drop("_sup_pidm")


def first_generation(persons: DataFrame, store: DataFrame, key: str) -> DataFrame:
    """First-generation status of each person from the supplemental store."""
    return supplemental_attribute(persons, store, key, "SPBPERS", "FIRST_GEN_STUDENT", "first_gen")


# Race labels of the cohort profile.
NONRESIDENT = "Nonresident alien"
HISPANIC = "Hispanic"
TWO_OR_MORE = "Two or more races"
UNKNOWN = "Unknown"


def race_from_codes(
    persons: DataFrame,
    key: str,
    person_info: DataFrame,
    race_rows: DataFrame,
    race_names: DataFrame,
    distinct_codes: bool = False,
) -> DataFrame:
    """One race description per person, by the cohort profile's precedence.

    Citizenship '2' gives 'Nonresident alien'; ethnicity '2' or any race code
    containing 'H' gives 'Hispanic'; several race rows give 'Two or more
    races' (with ``distinct_codes``, several distinct codes); a single code
    gives its name (NULL if the name table lacks it); no code gives 'Unknown'.
    Race rows are summarised per person with a bounded aggregate, not a list.
    """
    codes = F.col("gorprac_race_cde")
    count = F.countDistinct(codes) if distinct_codes else F.count(codes)
    summary = race_rows.groupBy(F.col("gorprac_pidm").alias("_r_pidm")).agg(
        count.alias("_n_codes"),
        F.max(codes.contains("H")).alias("_has_h"),
        F.min(codes).alias("_one_code"),
    )
    info = person_info.select(F.col("spbpers_pidm").alias("_p_pidm"), "spbpers_citz_code", "spbpers_ethn_cde")
    if distinct_codes:  # one row per person, with the codes that decide first if its rows differ
        info = info.groupBy("_p_pidm").agg(F.max("spbpers_citz_code").alias("spbpers_citz_code"), F.max("spbpers_ethn_cde").alias("spbpers_ethn_cde"))
    out = persons.join(info, F.col(key) == F.col("_p_pidm"), "left").join(summary, F.col(key) == F.col("_r_pidm"), "left")
    names = small_side(race_names.select(F.col("gorrace_race_cde").alias("_rc"), F.col("gorrace_desc").alias("_rn")))
    out = out.join(names, (F.col("_n_codes") == 1) & (F.col("_one_code") == F.col("_rc")), "left")
    desc = (
        F.when(F.col("spbpers_citz_code") == "2", F.lit(NONRESIDENT))
        .when(F.col("spbpers_ethn_cde") == "2", F.lit(HISPANIC))
        .when(F.col("_has_h"), F.lit(HISPANIC))
        .when(F.col("_n_codes") > 1, F.lit(TWO_OR_MORE))
        .when(F.col("_n_codes") == 1, F.col("_rn"))
        .otherwise(F.lit(UNKNOWN))
    )
    return out.select(*persons.columns, desc.alias("race_desc"))
