"""Defaults for the business rules of the student-record jobs.

Every rule a report hard-codes (terms, campus, thresholds, code lists and
crosswalks) is a parameter here, so a site can rerun the jobs for another
term or another college structure without editing code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Old college IDs folded into the current ones: old ID -> current ID.
COLLEGE_CODE_MAP = {
    "NS": "SC",  # Natural Sciences
    "CT": "SC",  # Computer Information Technology
    "EF": "ED",  # Education / Family Studies / PE
    "HI": "HS",  # History / Political Science
    "MA": "SC",  # Mathematics
    "TE": "SC",  # Technologies
}

# Old college names folded into the current ones: old name -> current name.
# Asterisks and spacing are part of the stored values.
COLLEGE_NAME_MAP = {
    "Mathematics": "Coll of Sci, Engr & Tech",
    "* Natural Sciences": "Coll of Sci, Engr & Tech",
    "*Education/Family Studies/PE": "College of Education",
    "Humanities & Social Sciences": "Coll of Humanities/Soc Sci",
    "History/Political Science": "Coll of Humanities/Soc Sci",
    "Computer Information Tech": "Coll of Sci, Engr & Tech",
    "Technologies": "Coll of Sci, Engr & Tech",
    "Nursing": "College of Health Sciences",
}

# Student level names: level code -> name.
LEVEL_NAMES = {"UG": "Undergraduate", "GR": "Graduate", "CE": "Continuing Education"}

# Placement and admission tests kept for the cohort profile, and newer test
# forms counted as the older code.
KEPT_TEST_CODES = ("A02", "A02N", "A01", "A05", "CPTW", "ALEKS", "ALEKSN")
TEST_CODE_FOLDS = {"A02N": "A02", "ALEKSN": "ALEKS"}

# Best-score columns of the profile: folded test code -> column.
TEST_COLUMNS = {
    "A05": "act_score",
    "A02": "act_math",
    "A01": "act_english",
    "CPTW": "accuplacer_wri",
    "ALEKS": "aleks",
}

# High-school codes that stand for a GED rather than a diploma.
GED_SCHOOL_CODES = ("459995", "960000")

# First-year experience courses: any course of these subjects ...
FYE_SUBJECTS = ("SSC",)
# ... these exact subject and number pairs ...
FYE_COURSES = (("BUS", "1050"),)
# ... and number 1001 in these subjects.
FYE_INTRO_SUBJECTS = ("MUSC", "ART", "THTR", "DNC")
FYE_INTRO_NUMBER = "1001"

# Subjects with their own course list.
ENGLISH = "ENGL"
MATH = "MATH"


@dataclass(frozen=True)
class Rules:
    """Parameters shared by the registration, cohort and roster jobs."""

    target_term: str = "202140"
    first_year: str = "2012"
    last_year: str = "2021"
    student_type: str = "F"
    level: str = "UG"
    excluded_campus: str = "XXX"
    active_status: str = "AS"
    active_section: str = "A"
    full_time_credits: int = 12
    max_list_bytes: int = 4000
    gpa_type: str = "I"
    as_of: dt.datetime = dt.datetime(2021, 9, 15)
    roster_first_term: str = "201540"
    roster_last_term: str = "202040"
    pell_fund: str = "FPELL"
    ap_pattern: str = "AP"
    ap_start: int = 11
    ap_remove: str = " test score -"
    corrected: bool = False
    college_codes: dict = field(default_factory=lambda: dict(COLLEGE_CODE_MAP))
    college_names: dict = field(default_factory=lambda: dict(COLLEGE_NAME_MAP))

    def __post_init__(self) -> None:
        if not (self.first_year <= self.target_term[:4] <= self.last_year):
            raise ValueError("target_term must lie inside the first_year..last_year range")


DEFAULT = Rules()
