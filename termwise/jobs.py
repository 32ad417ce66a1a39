"""Runnable jobs: each takes a session and the folder holding the tables, and returns a DataFrame.

The folder holds one ``<table>.parquet`` per table. Jobs that must write
their result (the roster, the typed loads) write into the session's shared
folder (``spark.checkpoint.dir``) and return the written table. Jobs about one term or one instant also take ``rules``.
"""

from __future__ import annotations

import hashlib
import os
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termwise.config import DEFAULT, Rules
from termwise.plans import careers, changes, cohort, comments, demographics, duplicates, headcount, holds, planning, records, registration, roster, scores
from termwise.sources import compact, lookups
from termwise.sources.loads import load_registrations, load_test_scores
from termwise.sources.tables import materialize, output_path, read_optional, read_table, run_name, save_table
from termwise.streaming import holds as hold_streams
from termwise.streaming import registrations as streams


def _enrolled(spark: SparkSession, root: str, rules: Rules = DEFAULT) -> DataFrame:
    return registration.enrolled_courses(read_table(spark, root, "sfrstcr"), read_table(spark, root, "stvrsts"), rules)


# ---------------------------------------------------------------- registrations


def enrolled_courses(spark: SparkSession, root: str) -> DataFrame:
    return _enrolled(spark, root)


def enrolled_person_terms(spark: SparkSession, root: str) -> DataFrame:
    return registration.enrolled_person_terms(_enrolled(spark, root))


def term_credit_load(spark: SparkSession, root: str) -> DataFrame:
    return registration.term_credit_load(_enrolled(spark, root))


def registered_course_lists(spark: SparkSession, root: str) -> DataFrame:
    return registration.registered_course_lists(_enrolled(spark, root), read_table(spark, root, "ssbsect"))


def prior_course_lists(spark: SparkSession, root: str, rules: Rules = DEFAULT) -> DataFrame:
    return registration.prior_course_lists(_enrolled(spark, root, rules), read_table(spark, root, "ssbsect"), rules)


def prior_course_lists_all_terms(spark: SparkSession, root: str) -> DataFrame:
    return registration.prior_course_lists_all_terms(_enrolled(spark, root), read_table(spark, root, "ssbsect"))


def waitlisted_courses(spark: SparkSession, root: str, rules: Rules = DEFAULT) -> DataFrame:
    return registration.waitlisted_courses(_enrolled(spark, root, rules), read_table(spark, root, "ssbsect"), rules, all_subjects=False)


def waitlisted_courses_all_subjects(spark: SparkSession, root: str, rules: Rules = DEFAULT) -> DataFrame:
    return registration.waitlisted_courses(_enrolled(spark, root, rules), read_table(spark, root, "ssbsect"), rules, all_subjects=True)


def truncated_course_history(spark: SparkSession, root: str) -> DataFrame:
    return registration.truncated_course_history(_enrolled(spark, root), read_table(spark, root, "ssbsect"))


def term_course_list(spark: SparkSession, root: str) -> DataFrame:
    return registration.term_course_list(_enrolled(spark, root), read_table(spark, root, "ssbsect"))


def registration_status_lookup(spark: SparkSession, root: str) -> DataFrame:
    return registration.registration_status_lookup(read_table(spark, root, "sfrstcr"), read_table(spark, root, "stvrsts"))


def registration_section_detail(spark: SparkSession, root: str) -> DataFrame:
    return registration.registration_section_detail(read_table(spark, root, "sfrstcr"), read_table(spark, root, "ssbsect"))


def course_codes(spark: SparkSession, root: str) -> DataFrame:
    return registration.course_codes(read_table(spark, root, "ssbsect"))


def first_year_experience_sections(spark: SparkSession, root: str) -> DataFrame:
    return registration.first_year_experience_sections(read_table(spark, root, "ssbsect"))


def non_core_courses(spark: SparkSession, root: str) -> DataFrame:
    return registration.non_core_courses(read_table(spark, root, "ssbsect"))


def term_range_registrations(spark: SparkSession, root: str) -> DataFrame:
    return registration.term_range_registrations(read_table(spark, root, "sfrstcr"))


def registrations_outside_excluded_campus(spark: SparkSession, root: str) -> DataFrame:
    return registration.registrations_outside_campus(read_table(spark, root, "sfrstcr"))


def credits_by_person_term(spark: SparkSession, root: str) -> DataFrame:
    return registration.credits_by_person_term(read_table(spark, root, "sfrstcr"))


def typed_registration_load(spark: SparkSession, root: str) -> DataFrame:
    """Load registrations with declared types; the valid rows, partitioned by term on disk."""
    valid, _ = load_registrations(spark, root, output_path(spark, "registration_load"))
    return valid


# ---------------------------------------------------------------- student records


def record_in_force(spark: SparkSession, root: str) -> DataFrame:
    return records.record_in_force(_enrolled(spark, root), read_table(spark, root, "sgbstdn"))


def student_term_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return records.student_term_snapshot(_enrolled(spark, root), read_table(spark, root, "sgbstdn"))


def first_term_flag(spark: SparkSession, root: str) -> DataFrame:
    history = read_table(spark, root, "sgbstdn")
    return records.first_term_flag(records.student_term_snapshot(_enrolled(spark, root), history), history)


def entering_cohort(spark: SparkSession, root: str, rules: Rules = DEFAULT) -> DataFrame:
    return records.entering_cohort(_enrolled(spark, root, rules), read_table(spark, root, "sgbstdn"), rules)


def entering_cohorts_all_terms(spark: SparkSession, root: str) -> DataFrame:
    return records.entering_cohorts_all_terms(_enrolled(spark, root), read_table(spark, root, "sgbstdn"))


def latest_effective_term(spark: SparkSession, root: str) -> DataFrame:
    return records.latest_effective_term(read_table(spark, root, "sgbstdn"))


def student_term_snapshot_named(spark: SparkSession, root: str) -> DataFrame:
    facts = read_table(spark, root, "student_term_level")
    snap = records.student_term_snapshot(_enrolled(spark, root), read_table(spark, root, "sgbstdn"))
    return records.named_snapshot(
        snap, materialize(lookups.term_names(facts)), lookups.level_names(spark), materialize(lookups.college_names(facts))
    )


def term_residency(spark: SparkSession, root: str, rules: Rules = DEFAULT) -> DataFrame:
    facts = read_table(spark, root, "student_term_level")
    return records.term_residency(read_table(spark, root, "sgbstdn"), materialize(lookups.residency_names(facts)), rules)


# ---------------------------------------------------------------- holds


def holds_in_force(spark: SparkSession, root: str, rules: Rules = DEFAULT) -> DataFrame:
    return holds.holds_in_force(read_table(spark, root, "sprhold"), rules.as_of)


def hold_detail(spark: SparkSession, root: str) -> DataFrame:
    return holds.hold_detail(read_table(spark, root, "sprhold"), read_table(spark, root, "stvhldd"))


def open_ended_holds(spark: SparkSession, root: str) -> DataFrame:
    return holds.open_ended_holds(read_table(spark, root, "sprhold"))


def hold_types_per_person(spark: SparkSession, root: str) -> DataFrame:
    return holds.hold_types_per_person(read_table(spark, root, "sprhold"), read_table(spark, root, "stvhldd"))


def active_holds(spark: SparkSession, root: str, rules: Rules = DEFAULT) -> DataFrame:
    return holds.active_holds(read_table(spark, root, "sprhold"), read_table(spark, root, "stvhldd"), rules, corrected=False)


def active_holds_corrected(spark: SparkSession, root: str, rules: Rules = DEFAULT) -> DataFrame:
    return holds.active_holds(read_table(spark, root, "sprhold"), read_table(spark, root, "stvhldd"), rules, corrected=True)


def active_holds_series(spark: SparkSession, root: str) -> DataFrame:
    return holds.active_holds_series(read_table(spark, root, "sprhold"), read_table(spark, root, "stvhldd"))


# ---------------------------------------------------------------- tests and admissions


def typed_test_scores(spark: SparkSession, root: str) -> DataFrame:
    """Load test attempts with numeric scores; unreadable score texts are also quarantined."""
    typed, _ = load_test_scores(spark, root, output_path(spark, "test_score_load"))
    return typed


def best_test_scores(spark: SparkSession, root: str) -> DataFrame:
    return scores.best_test_scores(read_table(spark, root, "sortest"))


def best_test_scores_nulls_last(spark: SparkSession, root: str) -> DataFrame:
    return scores.best_test_scores(read_table(spark, root, "sortest"), nulls_last=True)


def test_attempt_rank(spark: SparkSession, root: str) -> DataFrame:
    return scores.test_attempt_rank(read_table(spark, root, "sortest"))


def test_score_profile(spark: SparkSession, root: str) -> DataFrame:
    return scores.test_score_profile(scores.best_test_scores(read_table(spark, root, "sortest")))


def high_school_gpa_numeric(spark: SparkSession, root: str) -> DataFrame:
    return scores.high_school_gpa_numeric(read_table(spark, root, "sorhsch"))


def latest_high_school_gpa(spark: SparkSession, root: str) -> DataFrame:
    return scores.latest_high_school_gpa(read_table(spark, root, "sorhsch"))


def admission_index(spark: SparkSession, root: str) -> DataFrame:
    return scores.admission_index(read_table(spark, root, "sortest"), read_table(spark, root, "sorhsch"))


def ap_comment_rows(spark: SparkSession, root: str) -> DataFrame:
    return comments.ap_comment_rows(read_table(spark, root, "shrtmcm"))


def ap_credit_list(spark: SparkSession, root: str) -> DataFrame:
    return comments.ap_credit_list(read_table(spark, root, "shrtmcm"))


# ---------------------------------------------------------------- demographics and roster


def ethnicity_from_flags(spark: SparkSession, root: str) -> DataFrame:
    return demographics.ethnicity_from_flags(read_table(spark, root, "student"))


def college_name_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    return demographics.college_name_crosswalk(read_table(spark, root, "student_term_level"))


def college_code_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    return demographics.college_code_crosswalk(read_table(spark, root, "student_term_level"))


def admission_exam_scores(spark: SparkSession, root: str) -> DataFrame:
    return demographics.admission_exam_scores(read_table(spark, root, "student"), read_table(spark, root, "prospect_exam"))


def admission_exam_scores_wide(spark: SparkSession, root: str) -> DataFrame:
    return demographics.admission_exam_scores(
        read_table(spark, root, "student"), read_table(spark, root, "prospect_exam"), best=True
    )


def registered_population(spark: SparkSession, root: str) -> DataFrame:
    pop = roster.registered_population(read_table(spark, root, "student_term_level"))
    return pop.select("student_id", "term_id", "level_id")


def build_roster(spark: SparkSession, root: str, rules: Rules = DEFAULT) -> DataFrame:
    """The roster plan, not yet written. Term start dates come from the folder's ``term`` calendar, if it has one."""
    return roster.enrollment_roster(
        read_table(spark, root, "student_term_level"),
        read_table(spark, root, "student"),
        read_table(spark, root, "prospect_exam"),
        rules,
        terms=read_optional(spark, root, "term"),
    )


def enrollment_roster(spark: SparkSession, root: str, rules: Rules = DEFAULT) -> DataFrame:
    """Build the roster and write it as a table partitioned by term (replaced on rerun)."""
    return save_table(build_roster(spark, root, rules), output_path(spark, "enrollment_roster"), ["term_id"])


def enrollment_roster_corrected(spark: SparkSession, root: str, rules: Rules = DEFAULT) -> DataFrame:
    """Build the corrected roster and write it as a table (replaced on rerun)."""
    df = build_roster(spark, root, replace(rules, corrected=True))
    return save_table(df, output_path(spark, "enrollment_roster_corrected"), ["term_id"])


# ---------------------------------------------------------------- cohort


def cohort_credit_load(spark: SparkSession, root: str, rules: Rules = DEFAULT) -> DataFrame:
    return cohort.cohort_credit_load(_enrolled(spark, root, rules), read_table(spark, root, "sgbstdn"), rules)


def cohort_course_lists(spark: SparkSession, root: str, rules: Rules = DEFAULT) -> DataFrame:
    return cohort.cohort_course_lists(_enrolled(spark, root, rules), read_table(spark, root, "ssbsect"), read_table(spark, root, "sgbstdn"), rules)


# ---------------------------------------------------------------- streams


def _stream_dir(spark: SparkSession, name: str, root: str) -> str:
    """Output and checkpoint folder of a stream, one per source folder so sources never mix."""
    place = root.rstrip("/") if ":/" in root else os.path.abspath(root)
    key = hashlib.sha1(place.encode("utf-8")).hexdigest()[:16]
    return output_path(spark, f"streams/{name}/{key}")


def _stream_files(root: str, table: str = "sfrstcr") -> str:
    """A pattern for a table (registrations by default) as a stream source, which may be one file or a folder of part files."""
    return f"{root.rstrip('/')}/{table}.parque[t]"


def registration_stream_credit_load(spark: SparkSession, root: str) -> DataFrame:
    """Run the credit-load stream over every registration file available now; return the current table."""
    base = _stream_dir(spark, "registration_stream_credit_load", root)
    regs = streams.registration_stream(spark, _stream_files(root))
    q = streams.start_credit_load(regs, read_table(spark, root, "stvrsts"), f"{base}/out", f"{base}/checkpoint")
    q.awaitTermination()
    return streams.read_credit_load(spark, f"{base}/out")


def registration_stream_enrolled_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Run the enrolled-pairs stream over every registration file available now; return the pairs."""
    base = _stream_dir(spark, "registration_stream_enrolled_pairs", root)
    regs = streams.registration_stream(spark, _stream_files(root))
    q = streams.start_enrolled_pairs(regs, read_table(spark, root, "stvrsts"), f"{base}/out", f"{base}/checkpoint")
    q.awaitTermination()
    return streams.read_enrolled_pairs(spark, f"{base}/out")


def registrations_under_hold(spark: SparkSession, root: str) -> DataFrame:
    """Run the stream over every registration and hold file available now; return all rows found so far."""
    base = _stream_dir(spark, "registrations_under_hold", root)
    regs, held = (streams.registration_stream(spark, _stream_files(root, t), table=t) for t in ("sfrstcr", "sprhold"))
    found = hold_streams.registrations_under_hold(regs, read_table(spark, root, "stvrsts"), held, read_table(spark, root, "stvhldd"))
    hold_streams.start_registrations_under_hold(found, f"{base}/out", f"{base}/checkpoint").awaitTermination()
    return spark.read.schema(found.schema).parquet(f"{base}/out")


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return cohort.cohort_retention(_enrolled(spark, root), read_table(spark, root, "sgbstdn"))


# ---------------------------------------------------------------- cohort reports from a site's tables


def _names_from_compact(tables: dict[str, DataFrame | None]) -> None:
    """Fill code tables that a folder lacks from its extract of code names, if it has that."""
    columns = {
        "stvterm": ("stvterm_code", "stvterm_desc"),
        "stvcoll": ("stvcoll_code", "stvcoll_desc"),
        "stvresd": ("stvresd_code", "stvresd_desc"),
        "gorrace": ("gorrace_race_cde", "gorrace_desc"),
        "smrprle": ("smrprle_program", "smrprle_program_desc", "smrprle_curr_ind"),
    }
    for name, wanted in columns.items():
        if tables[name] is None and tables["code_names"] is not None:
            tables[name] = compact.names(tables["code_names"], name, *wanted)


def cohort_inputs(spark: SparkSession, root: str) -> cohort.CohortInputs:
    """Cohort report inputs from a folder: the core tables plus whichever optional sources it holds.

    Term, college and residency names come from their code tables when present,
    else from the warehouse fact ``student_term_level`` when that is present.
    Sources that are absent leave their report columns NULL.
    """
    opt = {n: read_optional(spark, root, n) for n in (
        "sortest", "sorhsch", "spriden", "sfbetrm", "smrprle", "shrlgpa", "spbpers", "gorprac", "gorrace",
        "rpratrm", "stvresd", "sfrblpa", "supplemental", "stvterm", "stvcoll", "student_term_level",
        "person_record", "term_record", "code_names",
    )}
    _names_from_compact(opt)
    facts = opt["student_term_level"]

    def names(table: str, derive):
        if opt[table] is not None:
            return opt[table]
        return derive(facts) if facts is not None else None

    return cohort.CohortInputs(
        regs=read_table(spark, root, "sfrstcr"),
        statuses=read_table(spark, root, "stvrsts"),
        sections=read_table(spark, root, "ssbsect"),
        history=read_table(spark, root, "sgbstdn").dropDuplicates(["sgbstdn_pidm", "sgbstdn_term_code_eff"]),
        holds=read_table(spark, root, "sprhold"),
        hold_types=read_table(spark, root, "stvhldd"),
        comments=read_table(spark, root, "shrtmcm"),
        tests=opt["sortest"],
        schools=opt["sorhsch"],
        identity=opt["spriden"],
        headers=opt["sfbetrm"],
        programs=opt["smrprle"],
        gpa_hours=opt["shrlgpa"],
        person_info=opt["spbpers"],
        race_rows=opt["gorprac"],
        race_names=opt["gorrace"],
        awards=opt["rpratrm"],
        residency_names=names("stvresd", lookups.residency_names),
        blocks=opt["sfrblpa"],
        supplemental=opt["supplemental"],
        term_names=names("stvterm", lookups.term_names),
        college_names=names("stvcoll", lookups.college_names),
        persons=opt["person_record"],
        terms=opt["term_record"],
    )


def cohort_term_summary(spark: SparkSession, root: str, rules: Rules = DEFAULT) -> DataFrame:
    return cohort.cohort_term_summary(cohort_inputs(spark, root), rules)


def incoming_cohort_profile(spark: SparkSession, root: str, rules: Rules = DEFAULT) -> DataFrame:
    return cohort.incoming_cohort_profile(cohort_inputs(spark, root), rules)


def incoming_cohort_profile_corrected(spark: SparkSession, root: str, rules: Rules = DEFAULT) -> DataFrame:
    return cohort.incoming_cohort_profile(cohort_inputs(spark, root), replace(rules, corrected=True))


def current_identity(spark: SparkSession, root: str) -> DataFrame:
    return cohort.current_identity(read_table(spark, root, "spriden"))


def earned_hours(spark: SparkSession, root: str) -> DataFrame:
    return cohort.earned_hours(compact.gpa_hours(read_table(spark, root, "person_record")), "shrlgpa_pidm")


def pell_award_flag(spark: SparkSession, root: str, rules: Rules = DEFAULT) -> DataFrame:
    people = cohort.cohort_people(_enrolled(spark, root, rules), read_table(spark, root, "sgbstdn"), rules).select("student_pidm")
    return cohort.pell_award_flag(people, compact.awards(read_table(spark, root, "term_record")), rules)


def schedule_block(spark: SparkSession, root: str, rules: Rules = DEFAULT) -> DataFrame:
    """Block assignments of the target term."""
    rows = compact.blocks(read_table(spark, root, "term_record")).filter(F.col("sfrblpa_term_code") == rules.target_term)
    return rows.select("sfrblpa_pidm", F.col("sfrblpa_blck_code").alias("block_code"))


def race_from_codes(spark: SparkSession, root: str) -> DataFrame:
    persons = read_table(spark, root, "person_record")
    people = persons.select(F.col("pidm").alias("student_pidm")).distinct()
    names = compact.names(read_table(spark, root, "code_names"), "gorrace", "gorrace_race_cde", "gorrace_desc")
    return demographics.race_from_codes(people, "student_pidm", compact.person_info(persons), compact.race_rows(persons), names)


def first_generation(spark: SparkSession, root: str) -> DataFrame:
    """First-generation status of everyone with a student record, from the flags of the person dimension."""
    people = read_table(spark, root, "sgbstdn").select("sgbstdn_pidm").distinct()
    flag = F.col("is_first_generation")
    known = read_table(spark, root, "student").groupBy(F.col("sis_system_id").alias("_pidm")).agg(
        F.when(F.max(flag), "Y").when(F.max(~flag), "N").alias("first_gen")
    )
    return people.join(known, F.col("sgbstdn_pidm") == F.col("_pidm"), "left").select("sgbstdn_pidm", "first_gen")


def program_and_registration(spark: SparkSession, root: str) -> DataFrame:
    snapshot = records.student_term_snapshot(_enrolled(spark, root), read_table(spark, root, "sgbstdn"))
    programs = compact.names(read_table(spark, root, "code_names"), "smrprle", "smrprle_program", "smrprle_program_desc", "smrprle_curr_ind")
    return cohort.program_and_registration(snapshot, programs, compact.headers(read_table(spark, root, "term_record")))


def enrollment_headcount(spark: SparkSession, root: str, rules: Rules = DEFAULT) -> DataFrame:
    return roster.enrollment_headcount(build_roster(spark, root, replace(rules, corrected=True)))


# ---------------------------------------------------------------- planning


def course_demand(spark: SparkSession, root: str) -> DataFrame:
    return planning.course_demand(*[read_table(spark, root, t) for t in ("sfrstcr", "stvrsts", "ssbsect")])


def course_overlap(spark: SparkSession, root: str) -> DataFrame:
    return planning.course_overlap(*[read_table(spark, root, t) for t in ("sfrstcr", "stvrsts", "ssbsect")])


def registration_pace(spark: SparkSession, root: str) -> DataFrame:
    starts = compact.term_starts(read_table(spark, root, "code_names"))
    return planning.registration_pace(_enrolled(spark, root), compact.headers(read_table(spark, root, "term_record")), starts)


def entering_class_trend(spark: SparkSession, root: str) -> DataFrame:
    return planning.entering_class_trend(
        entering_cohorts_all_terms(spark, root),
        _enrolled(spark, root),
        admission_index(spark, root),
        compact.awards(read_table(spark, root, "term_record")),
        compact.supplemental(read_table(spark, root, "person_record")),
        compact.names(read_table(spark, root, "code_names"), "stvterm", "stvterm_code", "stvterm_desc"),
    )


def unmatched_codes(spark: SparkSession, root: str) -> DataFrame:
    tables = ("sfrstcr", "stvrsts", "ssbsect", "sgbstdn", "sprhold", "stvhldd", "person_record", "code_names")
    return planning.unmatched_codes(*[read_table(spark, root, t) for t in tables])


def waitlist_offers(spark: SparkSession, root: str) -> DataFrame:
    return planning.waitlist_offers(*[read_table(spark, root, t) for t in ("sfrstcr", "stvrsts", "ssbsect")])


def enrollment_forecast(spark: SparkSession, root: str) -> DataFrame:
    return planning.enrollment_forecast(registration_pace(spark, root))


def college_moves(spark: SparkSession, root: str) -> DataFrame:
    return careers.college_moves(student_term_snapshot(spark, root))


def exam_slots(spark: SparkSession, root: str) -> DataFrame:
    return planning.exam_slots(*[read_table(spark, root, t) for t in ("sfrstcr", "stvrsts", "ssbsect")])


def course_sequences(spark: SparkSession, root: str) -> DataFrame:
    return careers.course_sequences(planning.courses_taken(*[read_table(spark, root, t) for t in ("sfrstcr", "stvrsts", "ssbsect")]))


def time_to_departure(spark: SparkSession, root: str) -> DataFrame:
    return careers.time_to_departure(entering_cohorts_all_terms(spark, root), _enrolled(spark, root))


# ---------------------------------------------------------------- hold history


def hold_spells(spark: SparkSession, root: str) -> DataFrame:
    return holds.hold_spells(read_table(spark, root, "sprhold"), read_table(spark, root, "stvhldd"))


def blocked_students_curve(spark: SparkSession, root: str) -> DataFrame:
    return holds.blocked_students_curve(hold_spells(spark, root))


# ---------------------------------------------------------------- headcounts, record changes, duplicates


def headcount_all_levels(spark: SparkSession, root: str, rules: Rules = DEFAULT) -> DataFrame:
    return headcount.headcount_all_levels(read_table(spark, root, "student_term_level"), rules)


def headcount_sketches(spark: SparkSession, root: str, rules: Rules = DEFAULT) -> DataFrame:
    """Store the sketches of every term and college (replaced on rerun), and answer all spans of terms from them."""
    sketches = headcount.headcount_sketches(read_table(spark, root, "student_term_level"), rules)
    return headcount.headcount_of_spans(save_table(sketches, output_path(spark, "headcount_sketches")))


def record_changes(spark: SparkSession, root: str) -> DataFrame:
    """Build the table of dated versions from all terms but the newest, then merge the newest term's extract.

    A new term later goes into the stored table with ``plans.changes.merge_extracts``.
    """
    facts = read_table(spark, root, "student_term_level")
    newest = facts.agg(F.max("term_id")).first()[0]
    table = output_path(spark, f"record_changes/{run_name()}")
    save_table(changes.record_versions(facts.filter(F.col("term_id") < F.lit(newest))), table)
    return changes.merge_extracts(spark, facts.filter(F.col("term_id") == F.lit(newest)), table)


def duplicate_people(spark: SparkSession, root: str) -> DataFrame:
    return duplicates.duplicate_people(read_table(spark, root, "spriden"), read_table(spark, root, "student"))
