"""Planning reports by hand, on registrations made up for the tests."""

import collections
import datetime as dt

import pytest

from helpers import table
from oracle import data_dir
from termwise import jobs
from termwise.plans import careers, planning

STATUSES = [
    {"stvrsts_code": "RE", "stvrsts_desc": "Registered", "stvrsts_incl_sect_enrl": "Y", "stvrsts_wait_ind": "N"},
    {"stvrsts_code": "WL", "stvrsts_desc": "Wait Listed", "stvrsts_incl_sect_enrl": "N", "stvrsts_wait_ind": "Y"},
    {"stvrsts_code": "DD", "stvrsts_desc": "Dropped", "stvrsts_incl_sect_enrl": "N", "stvrsts_wait_ind": "N"},
]
SECTIONS = [("1", "ENGL", "1010", "A", 2), ("2", "ENGL", "1010", "A", None), ("3", "MATH", "1050", "A", 1), ("4", "ART", "1001", "C", 9), ("5", "ART", "1010", "A", 30)]
# (person, section, status, day of registration); the first row is there twice.
ROWS = [(1, "1", "RE", 1), (1, "1", "RE", 1), (2, "1", "WL", 9), (3, "1", "WL", 3), (4, "1", "WL", 3), (3, "2", "RE", 4), (1, "3", "RE", 1),
        (2, "3", "WL", 2), (3, "3", "DD", 2), (5, "4", "RE", 2), (5, "9", "RE", 2), (6, "2", "ZZ", 2), (6, "2", None, 2)]


def inputs(spark):
    regs = [{"sfrstcr_term_code": "202140", "sfrstcr_pidm": p, "sfrstcr_crn": c, "sfrstcr_rsts_code": s, "sfrstcr_levl_code": "UG",
             "sfrstcr_camp_code": "A01", "sfrstcr_activity_date": dt.datetime(2021, 5, d)} for p, c, s, d in ROWS]
    sections = [{"ssbsect_term_code": "202140", "ssbsect_crn": c, "ssbsect_subj_code": j, "ssbsect_crse_numb": n, "ssbsect_ssts_code": s, "ssbsect_max_enrl": m}
                for c, j, n, s, m in SECTIONS]
    return table(spark, "sfrstcr", regs), table(spark, "stvrsts", STATUSES), table(spark, "ssbsect", sections)


def test_course_demand_by_hand(spark):
    got = {r["subj_code"]: tuple(r)[3:] for r in planning.course_demand(*inputs(spark)).collect()}
    # Waiting for ENGL1010 without a place in any of its sections: persons 2 and 4.
    assert got == {"ENGL": (2, 2, 2, 3, 2, 1.0), "MATH": (1, 1, 1, 1, 1, 1.0), "ART": (1, 30, 0, 0, 0, 0.0)}


def test_course_overlap_and_slots_by_hand(spark):
    assert [tuple(r) for r in planning.course_overlap(*inputs(spark)).collect()] == [("202140", "ENGL1010", "MATH1050", 1, 2, 1)]
    assert {tuple(r)[1:] for r in planning.exam_slots(*inputs(spark)).collect()} == {("ENGL1010", 1, 2), ("MATH1050", 2, 1)}


def test_waitlist_offers_by_hand(spark):
    got = {tuple(r)[1:] for r in planning.waitlist_offers(*inputs(spark)).collect()}
    assert got == {("1", 3, 1, 1, True), ("1", 4, 2, 1, False), ("1", 2, 3, 1, False), ("3", 2, 1, 0, False)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_offers_number_the_lesser_of_seats_and_queue(spark, folder):
    sections = collections.defaultdict(list)
    for r in jobs.waitlist_offers(spark, data_dir(folder)).collect():
        sections[r["term_code"], r["crn"]].append(r)
    assert sections
    for rows in sections.values():
        assert sorted(r["position"] for r in rows) == list(range(1, len(rows) + 1))
        assert sum(r["offered"] for r in rows) == min(len(rows), rows[0]["free_seats"])


def test_forecast_by_hand(spark):
    pace = [("201940", -2, 50), ("201940", -1, 80), ("201940", 0, 100), ("202040", -1, 30), ("202040", 0, 60), ("202140", -3, 5), ("202140", -2, 20), ("202140", -1, 90)]
    got = {tuple(r) for r in planning.enrollment_forecast(spark.createDataFrame(pace, "term_code string, week int, students_to_date long")).collect()}
    assert got == {("202040", -1, 30, 37.5, 60), ("202140", -3, 5, 80.0, 90), ("202140", -2, 20, 64.0, 90), ("202140", -1, 90, 90 * 160 / 110, 90)}


def test_forecast_error_and_independence_of_later_rows(spark):
    pace = jobs.registration_pace(spark, data_dir("sf0.01")).select("term_code", "week", "students_to_date")
    rows = planning.enrollment_forecast(pace).collect()
    errors = [abs(r["forecast"] - r["final_students"]) / r["final_students"] for r in rows if r["week"] >= -8 and r["final_students"] >= 200]
    assert len(errors) > 50 and sum(errors) / len(errors) <= 0.05 and all(r["forecast"] >= r["students_to_date"] for r in rows)
    early = planning.enrollment_forecast(pace.filter("term_code < '202040' OR term_code = '202040' AND week <= -5")).collect()
    cut = {tuple(r)[:4] for r in early}
    assert cut == {tuple(r)[:4] for r in rows if r["term_code"] < "202040" or r["term_code"] == "202040" and r["week"] <= -5}


def test_college_moves_by_hand(spark):
    rows = [("201940", 1, "SC"), ("201940", 2, "SC"), ("201940", 3, None), ("201940", 4, "ED"), ("202040", 1, "SC"), ("202040", 1, "SC"), ("202040", 2, "ED"),
            ("202040", 3, None), ("202040", 5, None), ("202020", 9, "SC"), ("202240", 1, "SC")]
    got = {tuple(r) for r in careers.college_moves(spark.createDataFrame(rows, "term_code string, student_pidm long, coll_code string")).collect()}
    assert got == {("201940", "stayed", "SC", "SC", 1), ("201940", "moved", "SC", "ED", 1), ("201940", "stayed", None, None, 1),
                   ("201940", "left", "ED", None, 1), ("201940", "joined", None, None, 1)}


def test_unmatched_codes_by_hand(spark):
    regs, statuses, sections = inputs(spark)
    none = [table(spark, t, []) for t in ("sgbstdn", "sprhold", "stvhldd", "person_record", "code_names")]
    got = {tuple(r) for r in planning.unmatched_codes(regs, statuses, sections, *none).collect()}
    assert got == {("sfrstcr_rsts_code", "ZZ", 1, 1), ("sfrstcr_rsts_code", None, 1, 1), ("sfrstcr_crn", "202140-9", 1, 1)}


def test_registrations_are_dealt_out_by_their_number(spark, monkeypatch):
    regs, statuses, sections = inputs(spark)
    want = sorted(map(str, planning.course_demand(regs, statuses, sections).collect()))
    monkeypatch.setattr(planning, "REGISTRATIONS_PER_TASK", 2)
    rows = planning.courses_taken(regs, statuses, sections)
    assert rows.rdd.getNumPartitions() == regs.count() // 2 + 1
    assert sorted(map(str, planning.course_demand(regs, statuses, sections).collect())) == want
