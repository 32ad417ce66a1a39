"""Declared column types for every student-record table the library reads.

Reading with a declared schema (instead of inferring one) keeps the plan stable
when an extract changes physical types, and lets the Parquet reader prune
columns and push filters without opening file footers on the driver.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
D = T.DateType()
TS = T.TimestampNTZType()
B = T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    # Course registrations: one row per term, person and section.
    "sfrstcr": _struct(
        ("sfrstcr_term_code", S),
        ("sfrstcr_pidm", L),
        ("sfrstcr_crn", S),
        ("sfrstcr_rsts_code", S),
        ("sfrstcr_credit_hr", T.DecimalType(7, 3)),
        ("sfrstcr_camp_code", S),
        ("sfrstcr_levl_code", S),
        ("sfrstcr_activity_date", TS),
    ),
    # Registration status codes.
    "stvrsts": _struct(
        ("stvrsts_code", S),
        ("stvrsts_desc", S),
        ("stvrsts_incl_sect_enrl", S),
        ("stvrsts_wait_ind", S),
    ),
    # Course sections: one row per term and section number.
    "ssbsect": _struct(
        ("ssbsect_term_code", S),
        ("ssbsect_crn", S),
        ("ssbsect_subj_code", S),
        ("ssbsect_crse_numb", S),
        ("ssbsect_seq_numb", S),
        ("ssbsect_ssts_code", S),
        ("ssbsect_camp_code", S),
        ("ssbsect_credit_hrs", T.DecimalType(7, 3)),
        ("ssbsect_max_enrl", I),
    ),
    # Effective-dated student record: a row holds from its term until a later one.
    "sgbstdn": _struct(
        ("sgbstdn_pidm", L),
        ("sgbstdn_term_code_eff", S),
        ("sgbstdn_stst_code", S),
        ("sgbstdn_levl_code", S),
        ("sgbstdn_styp_code", S),
        ("sgbstdn_coll_code_1", S),
        ("sgbstdn_program_1", S),
        ("sgbstdn_resd_code", S),
        ("sgbstdn_activity_date", TS),
    ),
    # Test attempts; the score is text as delivered.
    "sortest": _struct(
        ("sortest_pidm", L),
        ("sortest_tesc_code", S),
        ("sortest_test_date", D),
        ("sortest_test_score", S),
    ),
    # High-school records; the GPA is text as delivered.
    "sorhsch": _struct(
        ("sorhsch_pidm", L),
        ("sorhsch_sbgi_code", S),
        ("sorhsch_graduation_date", D),
        ("sorhsch_gpa", S),
        ("sorhsch_class_rank", I),
    ),
    # Holds placed on a person.
    "sprhold": _struct(
        ("sprhold_pidm", L),
        ("sprhold_hldd_code", S),
        ("sprhold_release_ind", S),
        ("sprhold_from_date", TS),
        ("sprhold_to_date", TS),
        ("sprhold_reason", S),
        ("sprhold_activity_date", TS),
    ),
    # Hold types.
    "stvhldd": _struct(
        ("stvhldd_code", S),
        ("stvhldd_desc", S),
        ("stvhldd_reg_hold_ind", S),
        ("stvhldd_grad_hold_ind", S),
    ),
    # Transcript comments.
    "shrtmcm": _struct(
        ("shrtmcm_pidm", L),
        ("shrtmcm_seq_no", I),
        ("shrtmcm_comment", S),
        ("shrtmcm_activity_date", TS),
    ),
    # Warehouse fact: one row per student, term and level.
    "student_term_level": _struct(
        ("student_id", S),
        ("term_id", S),
        ("level_id", S),
        ("term_desc", S),
        ("student_type_desc", S),
        ("residency_code", S),
        ("residency_code_desc", S),
        ("institutional_cumulative_gpa", T.DecimalType(9, 4)),
        ("transfer_cumulative_gpa", T.DecimalType(9, 4)),
        ("athlete_activity_desc", S),
        ("is_athlete", B),
        ("student_time_code", S),
        ("transfer_earned_credits", T.DecimalType(9, 3)),
        ("institutional_cumulative_credits_earned", T.DecimalType(9, 3)),
        ("primary_major_college_desc", S),
        ("primary_major_college_id", S),
        ("primary_major_desc", S),
        ("secondary_major_college_desc", S),
        ("secondary_major_college_id", S),
        ("secondary_major_desc", S),
        ("is_registered", B),
        ("primary_major_campus_id", S),
    ),
    # Warehouse person dimension.
    "student": _struct(
        ("student_id", S),
        ("sis_system_id", L),
        ("birth_date", D),
        ("gender_code", S),
        ("us_citizenship_code", S),
        ("first_admit_country_desc", S),
        ("first_admit_state_code", S),
        ("first_admit_county_desc", S),
        ("latest_high_school_gpa", T.DecimalType(9, 4)),
        ("is_international", B),
        ("is_hispanic_latino_ethnicity", B),
        ("is_multi_racial", B),
        ("is_hawaiian_pacific_islander", B),
        ("is_black", B),
        ("is_american_indian_alaskan", B),
        ("is_asian", B),
        ("is_white", B),
        ("is_first_generation", B),
    ),
    # Highest score per prospect and exam.
    "prospect_exam": _struct(
        ("sis_system_id", L),
        ("exam_code", S),
        ("highest_exam_score", I),
    ),
    # Optional operational tables used by the cohort profile when a site has them.
    "spriden": _struct(
        ("spriden_pidm", L),
        ("spriden_id", S),
        ("spriden_first_name", S),
        ("spriden_last_name", S),
        ("spriden_change_ind", S),
    ),
    "sfbetrm": _struct(
        ("sfbetrm_pidm", L),
        ("sfbetrm_term_code", S),
        ("sfbetrm_initial_reg_date", TS),
    ),
    "smrprle": _struct(
        ("smrprle_program", S),
        ("smrprle_program_desc", S),
        ("smrprle_curr_ind", S),
    ),
    "shrlgpa": _struct(
        ("shrlgpa_pidm", L),
        ("shrlgpa_gpa_type_ind", S),
        ("shrlgpa_hours_earned", T.DecimalType(9, 3)),
    ),
    "spbpers": _struct(
        ("spbpers_pidm", L),
        ("spbpers_citz_code", S),
        ("spbpers_ethn_cde", S),
    ),
    "gorprac": _struct(("gorprac_pidm", L), ("gorprac_race_cde", S)),
    "gorrace": _struct(("gorrace_race_cde", S), ("gorrace_desc", S)),
    "rpratrm": _struct(
        ("rpratrm_pidm", L),
        ("rpratrm_period", S),
        ("rpratrm_fund_code", S),
        ("rpratrm_offer_amt", T.DecimalType(11, 2)),
    ),
    "sfrblpa": _struct(
        ("sfrblpa_pidm", L),
        ("sfrblpa_term_code", S),
        ("sfrblpa_blck_code", S),
    ),
    "stvterm": _struct(("stvterm_code", S), ("stvterm_desc", S)),
    "stvlevl": _struct(("stvlevl_code", S), ("stvlevl_desc", S)),
    "stvcoll": _struct(("stvcoll_code", S), ("stvcoll_desc", S)),
    "stvresd": _struct(("stvresd_code", S), ("stvresd_desc", S)),
    "term": _struct(("term_id", S), ("term_start_date", D)),
    # Compact extracts: several sources' rows as lists, one row per person, or per person and term.
    "person_record": _struct(
        ("pidm", L),
        ("citz_code", S),
        ("ethn_cde", S),
        ("first_gen_student", S),
        ("race_cdes", T.ArrayType(S)),
        ("gpa_hours", T.ArrayType(_struct(("levl_code", S), ("gpa_type_ind", S), ("hours_earned", T.DecimalType(9, 3))))),
    ),
    "term_record": _struct(
        ("pidm", L),
        ("term_code", S),
        ("initial_reg_date", TS),
        ("aid_offers", T.ArrayType(_struct(("fund_code", S), ("offer_amt", T.DecimalType(11, 2))))),
        ("blck_codes", T.ArrayType(S)),
    ),
    "code_names": _struct(("source", S), ("code", S), ("description", S), ("curr_ind", S), ("start_date", D)),
    # Key-value store of supplemental person attributes.
    "supplemental": _struct(
        ("table_name", S),
        ("attribute", S),
        ("pidm", L),
        ("seq", I),
        ("value", S),
    ),
}
