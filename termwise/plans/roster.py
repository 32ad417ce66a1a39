"""Enrollment roster: registered students per term and level, with demographics.

Plan: the fact is filtered at the scan (term range, registration, campus) and
left-joined once, on ``student_id``, to the person dimension that already
carries its prospect-exam scores (joined on ``sis_system_id``). Both are
shuffle joins planned by Spark, turned into broadcasts by adaptive execution
when a side proves small at run time. The term start comes
from a calendar table when one is given, else from the term code's season.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwise.config import DEFAULT, Rules
from termwise.functions.terms import term_start_date
from termwise.operators.joins import small_side
from termwise.plans.demographics import (
    attach_exam_scores,
    college_id,
    college_name,
    ethnicity,
)

ROSTER_COLUMNS = [
    "Term",
    "StudentID",
    "term_start_date",
    "term_id",
    "level_id",
    "Student_Type",
    "birth_date",
    "gender_code",
    "Ethnicity",
    "FirstGen",
    "residency_code",
    "residency_code_desc",
    "first_admit_country_desc",
    "first_admit_state_code",
    "first_admit_county_desc",
    "act_score",
    "sat_score",
    "institutional_cumulative_gpa",
    "latest_high_school_gpa",
    "transfer_cumulative_gpa",
    "athlete_activity_desc",
    "is_athlete",
    "student_time_code",
    "transfer_earned_credits",
    "institutional_cumulative_credits_earned",
    "primary_major_college_desc",
    "college_id1",
    "primary_major_desc",
    "secondary_major_college_desc",
    "college_id2",
    "secondary_major_desc",
]


def registered_population(facts: DataFrame, rules: Rules = DEFAULT) -> DataFrame:
    """Fact rows in the term range, registered, and not on the excluded campus (NULL fails every test)."""
    return facts.filter(
        F.col("term_id").between(rules.roster_first_term, rules.roster_last_term)
        & (F.col("is_registered") == F.lit(True))
        & (F.col("primary_major_campus_id") != rules.excluded_campus)
    )


REGISTERED_POPULATION_SQL = """
SELECT student_id, term_id, level_id FROM student_term_level
WHERE term_id BETWEEN '201540' AND '202040' AND is_registered = TRUE AND primary_major_campus_id <> 'XXX'
"""


def enrollment_roster(
    facts: DataFrame,
    students: DataFrame,
    exams: DataFrame,
    rules: Rules = DEFAULT,
    terms: DataFrame | None = None,
) -> DataFrame:
    """The 31-column roster.

    Default: every matching ACT and SATR exam row gives its own output row and
    an unmapped primary college ID reports the primary college description.
    ``rules.corrected``: one row per kept fact row with the greatest ACT and
    SATR scores, and the primary ID passes through unchanged when unmapped.
    """
    fix = rules.corrected
    pop = registered_population(facts, rules).select(
        "term_desc",
        "student_id",
        "term_id",
        "level_id",
        "student_type_desc",
        "residency_code",
        "residency_code_desc",
        "institutional_cumulative_gpa",
        "transfer_cumulative_gpa",
        "athlete_activity_desc",
        "is_athlete",
        "student_time_code",
        "transfer_earned_credits",
        "institutional_cumulative_credits_earned",
        "primary_major_college_desc",
        "primary_major_college_id",
        "primary_major_desc",
        "secondary_major_college_desc",
        "secondary_major_college_id",
        "secondary_major_desc",
    )
    person = students.select(
        F.col("student_id").alias("_s_id"),
        "sis_system_id",
        "birth_date",
        "gender_code",
        "first_admit_country_desc",
        "first_admit_state_code",
        "first_admit_county_desc",
        "latest_high_school_gpa",
        "is_first_generation",
        ethnicity().alias("_ethnicity"),
    )
    # Exams are attached to the person dimension first, so the fact is shuffled
    # once (on student_id) and only the smaller person side moves twice.
    person = attach_exam_scores(person, exams, "sis_system_id", best=fix)
    out = pop.join(person, F.col("student_id") == F.col("_s_id"), "left")
    if terms is not None:
        cal = small_side(terms.select(F.col("term_id").alias("_t_id"), "term_start_date"))
        out = out.join(cal, F.col("term_id") == F.col("_t_id"), "left")
        start = F.col("term_start_date")
    else:
        start = term_start_date(F.col("term_id"))
    primary_fallback = None if fix else F.col("primary_major_college_desc")
    return out.select(
        F.col("term_desc").alias("Term"),
        F.col("student_id").alias("StudentID"),
        start.alias("term_start_date"),
        "term_id",
        "level_id",
        F.col("student_type_desc").alias("Student_Type"),
        "birth_date",
        "gender_code",
        F.coalesce(F.col("_ethnicity"), F.lit("Unspecified")).alias("Ethnicity"),
        F.col("is_first_generation").alias("FirstGen"),
        "residency_code",
        "residency_code_desc",
        "first_admit_country_desc",
        "first_admit_state_code",
        "first_admit_county_desc",
        "act_score",
        "sat_score",
        "institutional_cumulative_gpa",
        "latest_high_school_gpa",
        "transfer_cumulative_gpa",
        "athlete_activity_desc",
        "is_athlete",
        "student_time_code",
        "transfer_earned_credits",
        "institutional_cumulative_credits_earned",
        college_name(F.col("primary_major_college_desc"), rules.college_names).alias("primary_major_college_desc"),
        college_id(F.col("primary_major_college_id"), primary_fallback, rules.college_codes).alias("college_id1"),
        "primary_major_desc",
        college_name(F.col("secondary_major_college_desc"), rules.college_names).alias("secondary_major_college_desc"),
        college_id(F.col("secondary_major_college_id"), None, rules.college_codes).alias("college_id2"),
        "secondary_major_desc",
    )


def enrollment_headcount(roster: DataFrame) -> DataFrame:
    """Registered headcount per term, level, current college and ethnicity.

    Built on the corrected roster (one row per kept fact row); a student counts
    once per group. The distinct count runs as a two-level aggregate with
    partial aggregation, so no group is collected whole.
    """
    return roster.groupBy("term_id", "level_id", F.col("college_id1").alias("college_id"), "Ethnicity").agg(
        F.countDistinct("StudentID").alias("headcount")
    )
