"""Hand-built cases: each documented rule and quirk on a few rows built here (all made up for the tests)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from helpers import collect_dicts, table
from termwise.config import Rules
from termwise.operators.lists import ListSpec, ordered_lists
from termwise.plans import cohort, comments, demographics, planning, roster, scores

STATUSES = [
    {"stvrsts_code": "RE", "stvrsts_desc": "Registered", "stvrsts_incl_sect_enrl": "Y", "stvrsts_wait_ind": "N"},
    {"stvrsts_code": "WL", "stvrsts_desc": "Wait Listed", "stvrsts_incl_sect_enrl": "N", "stvrsts_wait_ind": "Y"},
    {"stvrsts_code": "CN", "stvrsts_desc": "Cancelled", "stvrsts_incl_sect_enrl": None, "stvrsts_wait_ind": "N"},
]


def reg(term, pidm, crn, status="RE", credit="3", campus="A01", level="UG"):
    return {
        "sfrstcr_term_code": term,
        "sfrstcr_pidm": pidm,
        "sfrstcr_crn": crn,
        "sfrstcr_rsts_code": status,
        "sfrstcr_credit_hr": None if credit is None else Decimal(credit),
        "sfrstcr_camp_code": campus,
        "sfrstcr_levl_code": level,
        "sfrstcr_activity_date": dt.datetime(2021, 6, 1),
    }


def sect(term, crn, subj, numb, status="A"):
    return {"ssbsect_term_code": term, "ssbsect_crn": crn, "ssbsect_subj_code": subj, "ssbsect_crse_numb": numb, "ssbsect_ssts_code": status}


def rec(pidm, eff, stst="AS", styp="F", coll="SC", program="P1", resd="R"):
    return {
        "sgbstdn_pidm": pidm,
        "sgbstdn_term_code_eff": eff,
        "sgbstdn_stst_code": stst,
        "sgbstdn_levl_code": "UG",
        "sgbstdn_styp_code": styp,
        "sgbstdn_coll_code_1": coll,
        "sgbstdn_program_1": program,
        "sgbstdn_resd_code": resd,
    }


# ---------------------------------------------------------------- demographics and roster


def student(sid, pidm, **flags):
    row = {"student_id": sid, "sis_system_id": pidm}
    row.update(flags)
    return row


def fact(sid, term, **cols):
    row = {"student_id": sid, "term_id": term, "level_id": "UG", "term_desc": "T", "is_registered": True, "primary_major_campus_id": "A01"}
    row.update(cols)
    return row


def test_ethnicity_precedence(spark):
    s = table(spark, "student", [student("D1", 1, is_international=True, is_hispanic_latino_ethnicity=True, is_white=True),
                                 student("D2", 2, us_citizenship_code="2", is_asian=True),
                                 student("D3", 3, is_international=None, is_black=True),
                                 student("D4", 4)])
    got = {r["student_id"]: r["ethnicity"] for r in collect_dicts(demographics.ethnicity_from_flags(s))}
    assert got == {"D1": "International student", "D2": "Non-resident alien", "D3": "Black/African American", "D4": "Unspecified"}


def test_roster_keeps_fact_rows_without_student_and_bounds_terms(spark):
    facts = table(spark, "student_term_level", [fact("D9", t) for t in ("201530", "201540", "202040", "202120")]
                  + [fact("D9", "201640", primary_major_campus_id=None), fact("D9", "201740", is_registered=None)])
    out = roster.enrollment_roster(facts, table(spark, "student", []), table(spark, "prospect_exam", []))
    rows = collect_dicts(out, ["term_id"])
    assert [r["term_id"] for r in rows] == ["201540", "202040"]
    assert all(r["Ethnicity"] == "Unspecified" and r["act_score"] is None and r["sat_score"] is None for r in rows)
    assert rows[0]["term_start_date"] == dt.date(2015, 8, 24)


def test_roster_repeats_rows_per_exam_unless_corrected(spark):
    facts = table(spark, "student_term_level", [fact("D1", "201840")])
    s = table(spark, "student", [student("D1", 7)])
    exams = table(spark, "prospect_exam", [{"sis_system_id": 7, "exam_code": "ACT", "highest_exam_score": 20},
                                           {"sis_system_id": 7, "exam_code": "ACT", "highest_exam_score": 24},
                                           {"sis_system_id": 7, "exam_code": "SAT", "highest_exam_score": 1100}])
    default = collect_dicts(roster.enrollment_roster(facts, s, exams), ["act_score"])
    assert [(r["act_score"], r["sat_score"]) for r in default] == [(20, None), (24, None)]
    fixed = collect_dicts(roster.enrollment_roster(facts, s, exams, Rules(corrected=True)))
    assert [(r["act_score"], r["sat_score"]) for r in fixed] == [(24, None)]


def test_college_id_fallbacks(spark):
    facts = table(spark, "student_term_level", [
        fact("D1", "201840", primary_major_college_id="BU", primary_major_college_desc="Business",
             secondary_major_college_id="BU", secondary_major_college_desc="Business"),
        fact("D2", "201840", primary_major_college_id="NS", secondary_major_college_id="NU", secondary_major_college_desc="Nursing"),
    ])
    got = {r["student_id"]: r for r in collect_dicts(demographics.college_code_crosswalk(facts))}
    assert (got["D1"]["college_id1"], got["D1"]["college_id2"]) == ("Business", "BU")
    assert (got["D2"]["college_id1"], got["D2"]["college_id2"]) == ("SC", "NU")
    fixed = {r["student_id"]: r for r in collect_dicts(demographics.college_code_crosswalk(facts, corrected=True))}
    assert fixed["D1"]["college_id1"] == "BU"
    names = {r["student_id"]: r for r in collect_dicts(demographics.college_name_crosswalk(facts))}
    assert names["D2"]["secondary_major_college_desc"] == "College of Health Sciences"


# ---------------------------------------------------------------- registrations and lists


def test_truncated_list_keeps_whole_values_within_budget(spark):
    df = spark.createDataFrame([(1, "aaaa"), (1, "bbbb"), (1, "cccc"), (2, "aaaa")], "k int, v string")
    out = ordered_lists(df, ["k"], F.col("v"), [ListSpec("l", F.lit(True), (), 15)])
    got = {r["k"]: r["l"] for r in collect_dicts(out)}
    assert got == {1: "aaaa, bbbb, ...", 2: "aaaa"}


# ---------------------------------------------------------------- student records


# ---------------------------------------------------------------- holds


def hold(pidm, code, start, end, release="N"):
    return {"sprhold_pidm": pidm, "sprhold_hldd_code": code, "sprhold_release_ind": release, "sprhold_from_date": start, "sprhold_to_date": end}


HOLD_TYPES = [
    {"stvhldd_code": "RG", "stvhldd_desc": "Registration hold", "stvhldd_reg_hold_ind": "Y", "stvhldd_grad_hold_ind": "N"},
    {"stvhldd_code": "GR", "stvhldd_desc": "Graduation audit", "stvhldd_reg_hold_ind": "N", "stvhldd_grad_hold_ind": "Y"},
]


# ---------------------------------------------------------------- tests, GPA, index, comments


def attempt(pidm, code, score):
    return {"sortest_pidm": pidm, "sortest_tesc_code": code, "sortest_test_date": dt.date(2020, 1, 1), "sortest_test_score": score}


def test_best_scores_fold_codes_and_rank_nulls_first(spark):
    t = table(spark, "sortest", [attempt(1, "A05", "24"), attempt(1, "A05", None), attempt(1, "A02", "9"),
                                 attempt(1, "A02N", "30"), attempt(1, "ALEKSN", " 09"), attempt(1, "S01", "99")])
    best = {r["sortest_tesc_code"]: r["sortest_test_score"] for r in collect_dicts(scores.best_test_scores(t))}
    assert best == {"A05": None, "A02": Decimal("30"), "ALEKS": Decimal("9")}
    last = {r["sortest_tesc_code"]: r["sortest_test_score"] for r in collect_dicts(scores.best_test_scores(t, nulls_last=True))}
    assert last["A05"] == Decimal("24")


def test_numeric_text_rules(spark):
    rows = [{"sorhsch_pidm": i, "sorhsch_sbgi_code": "1", "sorhsch_gpa": g} for i, g in
            enumerate(["3.45", " 3.21 ", "3,4", "N/A", "", None, "86", "3.45678", "1e2"])]
    got = [r["gpa_value"] for r in collect_dicts(scores.high_school_gpa_numeric(table(spark, "sorhsch", rows)), ["sorhsch_pidm"])]
    assert got == [Decimal("3.45"), Decimal("3.21"), None, None, None, None, Decimal("86"), Decimal("3.4568"), None]


def test_ged_and_admission_index(spark):
    t = table(spark, "sortest", [attempt(1, "A05", "20"), attempt(2, "A05", "21")])
    s = table(spark, "sorhsch", [
        {"sorhsch_pidm": 1, "sorhsch_sbgi_code": "459995", "sorhsch_gpa": "3.00", "sorhsch_graduation_date": dt.date(2020, 5, 1)},
        {"sorhsch_pidm": 2, "sorhsch_sbgi_code": "450001", "sorhsch_gpa": "3.525", "sorhsch_graduation_date": dt.date(2020, 5, 1)},
        {"sorhsch_pidm": 2, "sorhsch_sbgi_code": "450001", "sorhsch_gpa": "  ", "sorhsch_graduation_date": None},
    ])
    got = {r["pidm"]: r for r in collect_dicts(scores.admission_index(t, s))}
    assert got[1]["hs_gpa"] == "GED" and got[1]["index_score"] is None
    assert got[2]["hs_gpa"] == "3.525" and got[2]["index_score"] == Decimal("56.3")


def test_latest_school_record_undated_ranks_first(spark):
    s = table(spark, "sorhsch", [
        {"sorhsch_pidm": 1, "sorhsch_sbgi_code": "450001", "sorhsch_gpa": "3.9", "sorhsch_graduation_date": dt.date(2020, 5, 1)},
        {"sorhsch_pidm": 1, "sorhsch_sbgi_code": "450001", "sorhsch_gpa": "2.1", "sorhsch_graduation_date": None},
    ])
    assert collect_dicts(scores.latest_high_school_gpa(s))[0]["hs_gpa"] == "2.1"


def test_ap_comment_text_rule(spark):
    c = table(spark, "shrtmcm", [
        {"shrtmcm_pidm": 1, "shrtmcm_seq_no": 1, "shrtmcm_comment": "Credit by AP Biology test score - 4"},
        {"shrtmcm_pidm": 2, "shrtmcm_seq_no": 1, "shrtmcm_comment": "AP"},
        {"shrtmcm_pidm": 3, "shrtmcm_seq_no": 1, "shrtmcm_comment": "Credit by ap Biology test score - 4"},
    ])
    got = {r["shrtmcm_pidm"]: r["ap_courses"] for r in collect_dicts(comments.ap_credit_list(c))}
    assert got == {1: "AP Biology 4", 2: None}


def test_race_counts_repeated_codes_unless_distinct(spark):
    people = spark.createDataFrame([(1,), (2,), (3,)], "student_pidm long")
    info = table(spark, "spbpers", [{"spbpers_pidm": 3, "spbpers_citz_code": "2"}])
    races = table(spark, "gorprac", [{"gorprac_pidm": 1, "gorprac_race_cde": "W"}, {"gorprac_pidm": 1, "gorprac_race_cde": "W"},
                                     {"gorprac_pidm": 2, "gorprac_race_cde": "P"}, {"gorprac_pidm": 3, "gorprac_race_cde": "W"}])
    names = table(spark, "gorrace", [{"gorrace_race_cde": "W", "gorrace_desc": "White"}])
    got = {r["student_pidm"]: r["race_desc"] for r in collect_dicts(demographics.race_from_codes(people, "student_pidm", info, races, names))}
    assert got == {1: "Two or more races", 2: None, 3: "Nonresident alien"}
    fixed = demographics.race_from_codes(people, "student_pidm", info, races, names, distinct_codes=True)
    assert {r["student_pidm"]: r["race_desc"] for r in collect_dicts(fixed)}[1] == "White"


# ---------------------------------------------------------------- cohort fan-out


def cohort_inputs(spark):
    regs = [reg("202140", 1, "1", credit="3"), reg("202140", 1, "2", credit="3")]
    notes = [{"shrtmcm_pidm": 1, "shrtmcm_seq_no": i, "shrtmcm_comment": f"Credit by AP {s} test score - 4"} for i, s in ((1, "Biology"), (2, "Chemistry"))]
    return cohort.CohortInputs(
        regs=table(spark, "sfrstcr", regs),
        statuses=table(spark, "stvrsts", STATUSES),
        sections=table(spark, "ssbsect", [sect("202140", "1", "ENGL", "1010"), sect("202140", "2", "MATH", "1050")]),
        history=table(spark, "sgbstdn", [rec(1, "202140")]),
        holds=table(spark, "sprhold", []),
        hold_types=table(spark, "stvhldd", HOLD_TYPES),
        comments=table(spark, "shrtmcm", notes),
    )


def test_cohort_summary_reproduces_comment_fan_out(spark):
    row = collect_dicts(cohort.cohort_term_summary(cohort_inputs(spark)))[0]
    assert row["term_registered_credits"] == Decimal("12.000")
    assert row["engl_registered"] == "ENGL1010, ENGL1010"
    assert row["ap_courses"] == "AP Biology 4, AP Biology 4, AP Chemistry 4, AP Chemistry 4"


def test_cohort_profile_corrected_has_one_row_per_member(spark):
    fixed = collect_dicts(cohort.incoming_cohort_profile(cohort_inputs(spark), Rules(corrected=True), with_key=True))
    assert len(fixed) == 1
    row = fixed[0]
    assert row["term_registered_credits"] == Decimal("6.000") and row["ft_pt_ind"] == "PT"
    assert row["engl_registered"] == "ENGL1010" and row["ap_courses"] == "AP Biology 4, AP Chemistry 4"
    assert row["registration_holds"] == "N" and row["race_desc"] == "Unknown"
    default = collect_dicts(cohort.incoming_cohort_profile(cohort_inputs(spark)))[0]
    assert default["ft_pt_ind"] == "FT" and default["registration_holds"] is None


def test_row_numbering(spark):
    from termwise.operators.joins import row_number_by

    df = spark.createDataFrame([(1, 5), (1, 9), (1, None), (2, 3)], "k int, v int")
    ranked = {(r["k"], r["v"]): r["rowrank"] for r in row_number_by(df, ["k"], [F.col("v").desc_nulls_first()]).collect()}
    assert ranked == {(1, None): 1, (1, 9): 2, (1, 5): 3, (2, 3): 1}


def test_attempt_rank_positions_cover_each_group(spark):
    t = table(spark, "sortest", [attempt(1, "A05", s) for s in ("20", "20", None, "25")] + [attempt(1, "A02N", "9")])
    got = sorted((r["sortest_tesc_code"], r["rowrank"], r["sortest_test_score"]) for r in scores.test_attempt_rank(t).collect())
    assert got == [("A02", 1, Decimal("9")), ("A05", 1, None), ("A05", 2, Decimal("25")), ("A05", 3, Decimal("20")), ("A05", 4, Decimal("20"))]


def test_corrected_profile_keeps_one_identity_and_header(spark):
    inp = cohort_inputs(spark)
    inp.identity = table(spark, "spriden", [{"spriden_pidm": 1, "spriden_id": "D2"}, {"spriden_pidm": 1, "spriden_id": "D1"},
                                            {"spriden_pidm": 1, "spriden_id": "D0", "spriden_change_ind": "I"}])
    inp.headers = table(spark, "sfbetrm", [{"sfbetrm_pidm": 1, "sfbetrm_term_code": "202140", "sfbetrm_initial_reg_date": dt.datetime(2021, 4, 2, 9)},
                                           {"sfbetrm_pidm": 1, "sfbetrm_term_code": "202140", "sfbetrm_initial_reg_date": dt.datetime(2021, 4, 1, 17)}])
    fixed = collect_dicts(cohort.incoming_cohort_profile(inp, Rules(corrected=True)))
    assert [(r["student_id"], r["initial_reg_date"]) for r in fixed] == [("D1", dt.date(2021, 4, 1))]
    assert len(collect_dicts(cohort.incoming_cohort_profile(inp))) == 4


def test_current_identity_keeps_rows_without_change_indicator(spark):
    ident = table(spark, "spriden", [
        {"spriden_pidm": 1, "spriden_id": "D1", "spriden_first_name": "Ana", "spriden_last_name": "Ruiz"},
        {"spriden_pidm": 1, "spriden_id": "D0", "spriden_first_name": "Ana", "spriden_last_name": "Diaz", "spriden_change_ind": "N"},
        {"spriden_pidm": 2, "spriden_id": None, "spriden_change_ind": "I"},
    ])
    assert [(r["spriden_pidm"], r["student_id"], r["last_name"]) for r in collect_dicts(cohort.current_identity(ident))] == [(1, "D1", "Ruiz")]


def test_pell_flag_repeats_per_offer_unless_corrected(spark):
    people = spark.createDataFrame([(1,), (2,), (3,)], "student_pidm long")
    awards = table(spark, "rpratrm", [
        {"rpratrm_pidm": 1, "rpratrm_period": "202140", "rpratrm_fund_code": "FPELL", "rpratrm_offer_amt": Decimal("100.00")},
        {"rpratrm_pidm": 1, "rpratrm_period": "202140", "rpratrm_fund_code": "FPELL", "rpratrm_offer_amt": Decimal("50.00")},
        {"rpratrm_pidm": 2, "rpratrm_period": "202140", "rpratrm_fund_code": "FPELL", "rpratrm_offer_amt": Decimal("0.00")},
        {"rpratrm_pidm": 2, "rpratrm_period": "202040", "rpratrm_fund_code": "FPELL", "rpratrm_offer_amt": Decimal("90.00")},
        {"rpratrm_pidm": 3, "rpratrm_period": "202140", "rpratrm_fund_code": "LOAN", "rpratrm_offer_amt": Decimal("90.00")},
        {"rpratrm_pidm": 3, "rpratrm_period": "202140", "rpratrm_fund_code": "FPELL", "rpratrm_offer_amt": None},
    ])
    got = sorted((r["student_pidm"], r["pell_award"]) for r in cohort.pell_award_flag(people, awards).collect())
    assert got == [(1, "Y"), (1, "Y"), (2, "N"), (3, "N")]
    fixed = sorted((r["student_pidm"], r["pell_award"]) for r in cohort.pell_award_flag(people, awards, Rules(corrected=True)).collect())
    assert fixed == [(1, "Y"), (2, "N"), (3, "N")]


def test_schedule_block_rows_per_assignment(spark):
    people = spark.createDataFrame([(1,), (2,)], "student_pidm long")
    blocks = table(spark, "sfrblpa", [
        {"sfrblpa_pidm": 1, "sfrblpa_term_code": "202140", "sfrblpa_blck_code": "B2"},
        {"sfrblpa_pidm": 1, "sfrblpa_term_code": "202140", "sfrblpa_blck_code": "B1"},
        {"sfrblpa_pidm": 2, "sfrblpa_term_code": "202120", "sfrblpa_blck_code": "B9"},
    ])
    got = sorted((r["student_pidm"], r["block_code"] or "") for r in cohort.schedule_block(people, blocks).collect())
    assert got == [(1, "B1"), (1, "B2"), (2, "")]
    fixed = sorted((r["student_pidm"], r["block_code"] or "") for r in cohort.schedule_block(people, blocks, Rules(corrected=True)).collect())
    assert fixed == [(1, "B1"), (2, "")]


def test_program_name_and_first_registration_day(spark):
    snap = spark.createDataFrame([("202140", 1, "UG", "SC", "F", "P1"), ("202140", 2, "UG", "SC", "F", None)],
                                 "term_code string, student_pidm long, levl_code string, coll_code string, styp_code string, program string")
    programs = table(spark, "smrprle", [{"smrprle_program": "P1", "smrprle_program_desc": "Biology BS", "smrprle_curr_ind": "Y"},
                                        {"smrprle_program": "P1", "smrprle_program_desc": "Biology (old)", "smrprle_curr_ind": "N"}])
    headers = table(spark, "sfbetrm", [{"sfbetrm_pidm": 1, "sfbetrm_term_code": "202140", "sfbetrm_initial_reg_date": dt.datetime(2021, 4, 1, 23, 59)},
                                       {"sfbetrm_pidm": 1, "sfbetrm_term_code": "202120", "sfbetrm_initial_reg_date": dt.datetime(2020, 11, 1)}])
    got = {r["student_pidm"]: (r["program_desc"], r["initial_reg_date"]) for r in collect_dicts(cohort.program_and_registration(snap, programs, headers))}
    assert got == {1: ("Biology BS", dt.date(2021, 4, 1)), 2: (None, None)}


def test_rules_reject_a_target_term_outside_the_year_range():
    import pytest

    with pytest.raises(ValueError):
        Rules(target_term="202240")
    assert Rules(target_term="202240", last_year="2022").target_term == "202240"


def test_entering_class_trend_by_hand(spark):
    members = spark.createDataFrame([("202140", 1, "SC", "P"), ("202140", 2, "SC", "P"), ("202140", 3, None, "P")], "term_code string, student_pidm long, coll_code string, program string")
    enrolled = spark.createDataFrame(
        [("202140", 1, "1", Decimal(12), "Y"), ("202140", 2, "1", Decimal(3), "Y"), ("202140", 2, "2", Decimal(9), "N")],
        "sfrstcr_term_code string, sfrstcr_pidm long, sfrstcr_crn string, sfrstcr_credit_hr decimal(7,3), stvrsts_incl_sect_enrl string",
    )
    index = spark.createDataFrame([(1, Decimal("50.5")), (2, None)], "pidm long, index_score decimal(12,1)")
    offer = ("202140", "FPELL", Decimal(5))
    awards = spark.createDataFrame([(1, *offer), (1, *offer), (2, "202140", "FPELL", Decimal(0))], "rpratrm_pidm long, rpratrm_period string, rpratrm_fund_code string, rpratrm_offer_amt decimal(11,2)")
    first_gen = spark.createDataFrame([(1, "N"), (2, "Unknown")], "pidm long, value string")
    names = spark.createDataFrame([("202140", "Fall 2021")], "stvterm_code string, stvterm_desc string")
    got = sorted(map(tuple, planning.entering_class_trend(members, enrolled, index, awards, first_gen, names).collect()), key=str)
    assert got == [
        ("202140", "SC", "Fall 2021", 2, 50.5, 7.5, 0.5, 0.5, 0.0),
        ("202140", None, "Fall 2021", 1, None, None, 0.0, 0.0, None),
    ]
