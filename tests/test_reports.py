"""Results that must not depend on the session, on how a table is stored, or on repeated rows."""

import datetime as dt
import os
import tempfile
import time
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from helpers import collect_dicts, table
from oracle import data_dir
from termwise import jobs
from termwise.config import Rules
from termwise.operators.lists import ListSpec, ordered_lists
from termwise.plans import cohort, scores
from termwise.sources import compact
from termwise.sources.loads import load_registrations, read_registration_load
from termwise.sources.tables import read_optional, read_table


def test_index_uses_every_digit_of_the_gpa(spark):
    df = spark.createDataFrame([(21, "3.5249999999"), (21, "3.525"), (21, "3.52500000001")], "act int, gpa string")
    assert [float(r[0]) for r in df.select(scores.index_score(F.col("act"), F.col("gpa"))).collect()] == [56.2, 56.3, 56.3]


def test_limited_list_of_very_many_values_is_quick_and_whole(spark):
    df = spark.range(20_000).select(F.lit(1).alias("k"), F.format_string("C%05d", F.col("id")).alias("v"))
    began = time.time()
    text = ordered_lists(df, ["k"], F.col("v"), [ListSpec("l", F.lit(True), max_bytes=4000)]).first()["l"]
    assert time.time() - began < 60
    kept = text.split(", ")
    assert kept[-1] == "..." and kept[:-1] == [f"C{i:05d}" for i in range(len(kept) - 1)]
    assert len(text) <= 4000 < len(text) + len(", C00000")


def test_streams_read_a_table_of_part_files(spark):
    root, site = data_dir("sf0.001"), tempfile.mkdtemp(prefix="run-site-")
    os.symlink(os.path.join(root, "stvrsts.parquet"), os.path.join(site, "stvrsts.parquet"))
    os.makedirs(os.path.join(site, "sfrstcr.parquet"))
    rows = pq.read_table(os.path.join(root, "sfrstcr.parquet"))
    half = rows.num_rows // 2
    for i, part in enumerate((rows.slice(0, half), rows.slice(half))):
        pq.write_table(part, os.path.join(site, "sfrstcr.parquet", f"part-{i}.parquet"))
    for place in (root, site):
        got = sorted(map(tuple, jobs.registration_stream_credit_load(spark, place).collect()))
        assert got == sorted(map(tuple, jobs.term_credit_load(spark, root).collect()))
        pairs = sorted(map(tuple, jobs.registration_stream_enrolled_pairs(spark, place).collect()))
        assert pairs == sorted(map(tuple, jobs.enrolled_person_terms(spark, root).collect()))


def test_a_broken_table_is_not_an_absent_one(spark):
    site = tempfile.mkdtemp(prefix="run-site-")
    assert read_optional(spark, site, "spriden") is None
    with open(os.path.join(site, "spriden.parquet"), "w") as file:
        file.write("not a table")
    with pytest.raises(Exception):
        read_optional(spark, site, "spriden").collect()


def test_load_read_back_keeps_its_types(spark):
    out = tempfile.mkdtemp(prefix="run-load-")
    load_registrations(spark, data_dir("sf0.001"), out)
    assert dict(read_registration_load(spark, out)[0].dtypes)["sfrstcr_term_code"] == "string"


PERSON = {  # a made-up person with two levels, whose extract row appears twice
    "pidm": 1,
    "citz_code": "1",
    "ethn_cde": None,
    "first_gen_student": "Y",
    "race_cdes": ["W", "W"],
    "gpa_hours": [("UG", "I", Decimal(30)), ("GR", "I", Decimal(12)), ("UG", "T", Decimal(50)), ("CE", "I", None)],
}


def test_compact_person_rows_count_once_and_their_entries_all(spark):
    persons = table(spark, "person_record", [PERSON, PERSON])
    assert collect_dicts(cohort.earned_hours(compact.gpa_hours(persons), "shrlgpa_pidm")) == [{"shrlgpa_pidm": 1, "hrs_earned": 42}]
    assert compact.race_rows(persons).count() == 2 and compact.person_info(persons).count() == 1


def test_offers_and_blocks_come_from_the_target_term(spark):
    term = {"pidm": 1, "term_code": "202140", "initial_reg_date": None, "aid_offers": [("FPELL", Decimal(5)), ("FPELL", Decimal(5)), ("FPELL", Decimal(0)), ("FSEOG", Decimal(9))], "blck_codes": ["B1", None]}
    terms = table(spark, "term_record", [term, term, {**term, "term_code": "202040"}])
    people = spark.createDataFrame([(1,), (2,)], "student_pidm long")
    got = sorted(map(tuple, cohort.pell_award_flag(people, compact.awards(terms)).collect()))
    assert got == [(1, "Y"), (1, "Y"), (2, "N")]
    assert cohort.pell_award_flag(people, compact.awards(terms), Rules(corrected=True)).count() == 2
    assert compact.blocks(terms).filter("sfrblpa_term_code = '202140'").count() == 2


def test_corrected_profile_has_one_row_per_member_when_sources_repeat(spark):
    root = data_dir("sf0.001")
    inputs = jobs.cohort_inputs(spark, root)
    inputs.person_info, inputs.headers = compact.person_info(inputs.persons), compact.headers(inputs.terms)
    for name in ("programs", "person_info", "identity", "headers"):
        rows = getattr(inputs, name)
        setattr(inputs, name, rows.unionByName(rows))
    members = jobs.cohort_credit_load(spark, root).count()
    assert cohort.incoming_cohort_profile(inputs, Rules(corrected=True)).count() == members


def test_cohort_report_reads_each_compact_extract_once(spark):
    root = data_dir("sf0.001")
    report = jobs.incoming_cohort_profile_corrected(spark, root)
    # What is left to run joins stored rows: both extracts were read for the members alone.
    assert not [f for f in report.inputFiles() if "person_record" in f or "term_record" in f]
    assert report.count() == jobs.cohort_credit_load(spark, root).count()


def test_cohort_members_are_entering_freshmen_with_a_credit_load(spark):
    root = data_dir("odd")
    members = {r["student_pidm"] for r in jobs.entering_cohort(spark, root).collect()}
    assert {r["student_pidm"] for r in jobs.cohort_credit_load(spark, root).collect()} == members
    flags = {r["sgbstdn_pidm"] for r in read_table(spark, root, "sgbstdn").filter("sgbstdn_term_code_eff = '202140' AND sgbstdn_styp_code = 'F'").collect()}
    assert members <= flags
