"""Incoming-cohort reports: the per-member term summary and the 34-column profile.

Plan: the cohort (entering students of the target term) is computed once and
checkpointed; it is a small slice of all people. Every child table is then
restricted to cohort members by a semi-join (broadcast after a size check)
before it is summarised, each summary is reduced to one row per person on
its own, and the summaries are left-joined on the person key, so all joins
share one partitioning.

Default mode reproduces how the long-standing SQL report counts: course rows and AP
comments are joined before one grouping, so with ``n`` course rows and ``m``
comments, credits and courses count ``max(1, m)`` times and each comment
``max(1, n)`` times (also multiplied by repeated cohort and record rows).
The multiplication is applied as a weight, without building the pairs.
``rules.corrected`` aggregates each side on its own instead.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termwise.config import DEFAULT, Rules
from termwise.functions.terms import day_of, next_term_same_season
from termwise.operators.joins import is_small, small_side
from termwise.operators.lists import ListSpec, ordered_lists
from termwise.plans import comments, demographics, holds, registration, scores
from termwise.plans.records import entering_cohort, entering_cohorts_all_terms, first_term_flag, student_term_snapshot
from termwise.plans.registration import ENROLLED, enrolled_courses
from termwise.sources import compact
from termwise.sources.tables import materialize

KEY = "student_pidm"


@dataclass
class CohortInputs:
    """Tables the cohort reports read; optional ones give NULL columns when absent."""

    regs: DataFrame
    statuses: DataFrame
    sections: DataFrame
    history: DataFrame
    holds: DataFrame
    hold_types: DataFrame
    comments: DataFrame
    tests: DataFrame | None = None
    schools: DataFrame | None = None
    identity: DataFrame | None = None
    headers: DataFrame | None = None
    programs: DataFrame | None = None
    gpa_hours: DataFrame | None = None
    person_info: DataFrame | None = None
    race_rows: DataFrame | None = None
    race_names: DataFrame | None = None
    awards: DataFrame | None = None
    residency_names: DataFrame | None = None
    blocks: DataFrame | None = None
    supplemental: DataFrame | None = None
    term_names: DataFrame | None = None
    college_names: DataFrame | None = None
    # Compact extracts that stand for several of the sources above (see ``sources.compact``).
    persons: DataFrame | None = None
    terms: DataFrame | None = None


def with_extracts(inp: CohortInputs, members: DataFrame, rules: Rules) -> CohortInputs:
    """Take the sources that a site keeps only in compact extracts from those.

    Each extract is read once, for cohort members (and the target term), and stored: it is small then.
    """
    found = {}
    if inp.persons is not None:
        persons = materialize(compact.of_persons(inp.persons, members))
        found |= {"gpa_hours": compact.gpa_hours, "person_info": compact.person_info, "race_rows": compact.race_rows, "supplemental": compact.supplemental}
        found = {name: derive(persons, once=True) for name, derive in found.items()}
    if inp.terms is not None:
        terms = materialize(compact.of_term(inp.terms, members, rules.target_term))
        found |= {name: derive(terms, once=True) for name, derive in {"headers": compact.headers, "awards": compact.awards, "blocks": compact.blocks}.items()}
    return replace(inp, **{name: rows for name, rows in found.items() if getattr(inp, name) is None})


def _restrict(df: DataFrame, key: str, members: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``key`` is a cohort member (``members`` is already size-checked)."""
    return df.join(members, F.col(key) == F.col("_member"), "left_semi")


def _null(name: str, dtype: str) -> Column:
    return F.lit(None).cast(dtype).alias(name)


def cohort_people(enrolled: DataFrame, history: DataFrame, rules: Rules) -> DataFrame:
    """One row per cohort member: repeat count of its cohort rows, college code and program.

    Checkpointed: it is small and read by every summary join that follows.
    """
    rows = entering_cohort(enrolled, history, rules)
    return materialize(
        rows.groupBy(KEY).agg(
            F.count(F.lit(1)).alias("_a_n"),
            F.max("term_code").alias("term_code"),
            F.max("coll_code").alias("coll_code"),
            F.max("program").alias("program"),
        )
    )


@dataclass
class Cohort:
    """The inputs, the classified registrations, the cohort members, and the size-checked member keys."""

    inputs: CohortInputs
    enrolled_all: DataFrame
    people: DataFrame
    members: DataFrame
    small: bool

    def per_member(self, df: DataFrame) -> DataFrame:
        """Mark a table with one row per member for broadcast when the member set is small."""
        return F.broadcast(df) if self.small else df


def resolve_cohort(inp: "CohortInputs", rules: Rules = DEFAULT) -> Cohort:
    enrolled_all = enrolled_courses(inp.regs, inp.statuses, rules)
    people = cohort_people(enrolled_all, inp.history, rules)
    keys = people.select(F.col(KEY).alias("_member"))
    small = is_small(keys)
    members = F.broadcast(keys) if small else keys
    return Cohort(with_extracts(inp, members, rules), enrolled_all, people, members, small)


def cohort_credit_load(enrolled: DataFrame, history: DataFrame, rules: Rules = DEFAULT) -> DataFrame:
    """Enrolled credits and FT/PT status of each cohort member in the target term, no fan-out."""
    people = cohort_people(enrolled, history, rules).select(KEY)
    members = small_side(people.select(F.col(KEY).alias("_member")))
    rows = _restrict(enrolled, "sfrstcr_pidm", members).filter(
        (F.col("stvrsts_incl_sect_enrl") == ENROLLED) & (F.col("sfrstcr_term_code") == rules.target_term)
    )
    sums = rows.groupBy(F.col("sfrstcr_pidm").alias("_l_pidm")).agg(F.sum("sfrstcr_credit_hr").alias("term_registered_credits"))
    out = people.join(sums, F.col(KEY) == F.col("_l_pidm"), "left")
    return out.select(
        KEY,
        "term_registered_credits",
        registration.full_or_part_time(F.col("term_registered_credits"), rules.full_time_credits).alias("ft_pt_ind"),
    )


def cohort_course_lists(enrolled: DataFrame, sections: DataFrame, history: DataFrame, rules: Rules = DEFAULT) -> DataFrame:
    """English, math, first-year and other course lists of each cohort member in the target term."""
    people = cohort_people(enrolled, history, rules).select(KEY)
    members = small_side(people.select(F.col(KEY).alias("_member")))
    rows = _restrict(enrolled, "sfrstcr_pidm", members).filter(F.col("sfrstcr_term_code") == rules.target_term)
    lists = registration.registered_course_lists(rows, sections, rules).drop("sfrstcr_term_code")
    out = people.join(lists, F.col(KEY) == F.col("sfrstcr_pidm"), "left")
    return out.select(KEY, "engl_registered", "math_registered", "fye_registered", "oth_registered")


def cohort_term_summary(inp: CohortInputs, rules: Rules = DEFAULT, cohort: Cohort | None = None) -> DataFrame:
    """Per cohort member: identity, program, first registration day, credits, course lists,
    prior and wait-listed lists, holds, earned hours and AP courses."""
    fix = rules.corrected
    c = cohort or resolve_cohort(inp, rules)
    inp, people, members = c.inputs, c.people, c.members
    enrolled = _restrict(c.enrolled_all, "sfrstcr_pidm", members)
    term_rows = enrolled.filter(
        (F.col("stvrsts_incl_sect_enrl") == ENROLLED) & (F.col("sfrstcr_term_code") == rules.target_term)
    )

    ap_rows = _restrict(comments.ap_comment_rows(inp.comments, rules), "shrtmcm_pidm", members)
    load = term_rows.groupBy(F.col("sfrstcr_pidm").alias("_c_pidm")).agg(
        F.sum("sfrstcr_credit_hr").alias("_credits"), F.count(F.lit(1)).alias("_n_c")
    )
    # Per member: term credits and the weights of courses and comments. Only left
    # joins from the member table, so no runtime filter re-scans a large table to
    # prune it; stored once because three summaries read it.
    w = people.join(load, F.col(KEY) == F.col("_c_pidm"), "left")
    if fix:
        weights = w.select(KEY, "_credits", F.lit(1).cast("long").alias("_w_course"), F.lit(1).cast("long").alias("_w_comment"))
    else:
        starts = _restrict(inp.history.filter(F.col("sgbstdn_term_code_eff") == rules.target_term), "sgbstdn_pidm", members)
        g_n = starts.groupBy(F.col("sgbstdn_pidm").alias("_g_pidm")).agg(F.count(F.lit(1)).alias("_g_n"))
        x_n = ap_rows.groupBy(F.col("shrtmcm_pidm").alias("_x_pidm")).agg(F.count(F.lit(1)).alias("_x_n"))
        w = w.join(g_n, F.col(KEY) == F.col("_g_pidm"), "left").join(x_n, F.col(KEY) == F.col("_x_pidm"), "left")
        base = F.col("_a_n") * F.coalesce(F.col("_g_n"), F.lit(1))
        weights = w.select(
            KEY,
            "_credits",
            (base * F.greatest(F.lit(1), F.coalesce(F.col("_x_n"), F.lit(0)))).cast("long").alias("_w_course"),
            (base * F.greatest(F.lit(1), F.coalesce(F.col("_n_c"), F.lit(0)))).cast("long").alias("_w_comment"),
        )
    weights = materialize(weights)

    wc = weights.select(F.col(KEY).alias("_wk"), "_w_course", "_w_comment")
    credits = weights.select(
        F.col(KEY).alias("_cr_pidm"), (F.col("_credits") * F.col("_w_course")).cast("decimal(17,3)").alias("term_registered_credits")
    )
    ap = ordered_lists(
        ap_rows.join(c.per_member(wc), F.col("shrtmcm_pidm") == F.col("_wk"), "inner"),
        ["shrtmcm_pidm"],
        F.col("ap_text"),
        [ListSpec("ap_courses", F.lit(True))],
        weight=F.col("_w_comment"),
    )
    # One pass over the members' registrations builds all eight course lists.
    rows = registration.with_sections(enrolled, registration.active_sections(inp.sections, rules)).join(
        c.per_member(wc), F.col("sfrstcr_pidm") == F.col("_wk"), "left"
    )
    in_term = (F.col("stvrsts_incl_sect_enrl") == ENROLLED) & (F.col("sfrstcr_term_code") == rules.target_term)
    specs = (
        registration.registered_specs(in_term, F.col("_w_course"))
        + registration.prior_specs(rules)
        + [registration.waitlist_spec(rules)]
    )
    lists = ordered_lists(rows, ["sfrstcr_pidm"], F.col("course_code"), specs)
    held = holds.active_holds(_restrict(inp.holds, "sprhold_pidm", members), inp.hold_types, rules, corrected=fix)

    out = people
    out = _attach_names(out, inp, rules)
    out = _attach_identity(out, inp, members, fix)
    out = _attach_registration(out, inp, rules, members)
    out = out.join(credits, F.col(KEY) == F.col("_cr_pidm"), "left")
    out = out.join(lists, F.col(KEY) == F.col("sfrstcr_pidm"), "left")
    out = _attach_hours(out, inp, rules, members)
    out = out.join(held, F.col(KEY) == F.col("sprhold_pidm"), "left")
    out = out.join(ap, F.col(KEY) == F.col("shrtmcm_pidm"), "left")
    if fix:
        out = out.withColumn(
            "registration_holds", F.coalesce("registration_holds", F.lit("N"))
        ).withColumn("graduation_holds", F.coalesce("graduation_holds", F.lit("N")))
    return out.select(
        KEY,
        "stvterm_desc",
        "student_id",
        "first_name",
        "last_name",
        "stvcoll_desc",
        "program",
        "initial_reg_date",
        "term_registered_credits",
        "hrs_earned",
        "ap_courses",
        "registration_holds",
        "graduation_holds",
        "hold_description",
        "waitlisted",
        "engl_registered",
        "math_registered",
        "fye_registered",
        "oth_registered",
        "engl_prior",
        "math_prior",
        "oth_prior",
    )


def _attach_names(out: DataFrame, inp: CohortInputs, rules: Rules) -> DataFrame:
    # Lookups joined onto the per-member table: both sides are small, so the
    # join strategy is left to Spark's size estimates and adaptive execution.
    if inp.term_names is not None:
        t = inp.term_names.filter(F.col("stvterm_code") == rules.target_term).select("stvterm_code", "stvterm_desc")
        out = out.join(t, F.col("term_code") == F.col("stvterm_code"), "left")
    else:
        out = out.select("*", _null("stvterm_desc", "string"))
    if inp.college_names is not None:
        c = inp.college_names.select(F.col("stvcoll_code").alias("_cc"), "stvcoll_desc")
        out = out.join(c, F.col("coll_code") == F.col("_cc"), "left")
    else:
        out = out.select("*", _null("stvcoll_desc", "string"))
    return out


def _attach_identity(out: DataFrame, inp: CohortInputs, members: DataFrame, corrected: bool = False) -> DataFrame:
    if inp.identity is None:
        return out.select("*", _null("student_id", "string"), _null("first_name", "string"), _null("last_name", "string"))
    ident = current_identity(_restrict(inp.identity, "spriden_pidm", members))
    if corrected:
        # One identity per person: the least ID among current rows.
        first = F.min(F.struct("student_id", "first_name", "last_name"))
        ident = ident.groupBy("spriden_pidm").agg(first.alias("_id")).select("spriden_pidm", "_id.*")
    return out.join(ident, F.col(KEY) == F.col("spriden_pidm"), "left")


def _attach_registration(out: DataFrame, inp: CohortInputs, rules: Rules, members: DataFrame) -> DataFrame:
    if inp.programs is not None:
        progs = inp.programs.filter(F.col("smrprle_curr_ind") == "Y").select(
            F.col("smrprle_program").alias("_prog"), F.col("smrprle_program_desc").alias("_prog_desc")
        )
        if rules.corrected:
            progs = progs.groupBy("_prog").agg(F.min("_prog_desc").alias("_prog_desc"))
        out = out.join(progs, F.col("program") == F.col("_prog"), "left")
        out = out.drop("program").withColumnRenamed("_prog_desc", "program")
    else:
        out = out.drop("program").select("*", _null("program", "string"))
    if inp.headers is not None:
        hdr = _restrict(inp.headers.filter(F.col("sfbetrm_term_code") == rules.target_term), "sfbetrm_pidm", members).select(
            "sfbetrm_pidm", day_of(F.col("sfbetrm_initial_reg_date")).alias("initial_reg_date")
        )
        if rules.corrected:
            hdr = hdr.groupBy("sfbetrm_pidm").agg(F.min("initial_reg_date").alias("initial_reg_date"))
        out = out.join(hdr, F.col(KEY) == F.col("sfbetrm_pidm"), "left")
    else:
        out = out.select("*", _null("initial_reg_date", "date"))
    return out


def _attach_hours(out: DataFrame, inp: CohortInputs, rules: Rules, members: DataFrame) -> DataFrame:
    if inp.gpa_hours is None:
        return out.select("*", _null("hrs_earned", "decimal(19,3)"))
    hrs = earned_hours(_restrict(inp.gpa_hours, "shrlgpa_pidm", members), "shrlgpa_pidm", rules.gpa_type)
    return out.join(hrs.withColumnRenamed("shrlgpa_pidm", "_h_pidm"), F.col(KEY) == F.col("_h_pidm"), "left")


def earned_hours(gpa_hours: DataFrame, key: str, gpa_type: str = "I") -> DataFrame:
    """Hours earned per person for one GPA type, summed over all levels and terms."""
    return (
        gpa_hours.filter(F.col("shrlgpa_gpa_type_ind") == gpa_type)
        .groupBy(key)
        .agg(F.sum("shrlgpa_hours_earned").cast("decimal(19,3)").alias("hrs_earned"))
    )


def current_identity(identity: DataFrame) -> DataFrame:
    """Current IDs and names of each person: the distinct identity rows without a change indicator."""
    return (
        identity.filter(F.col("spriden_change_ind").isNull())
        .select(
            "spriden_pidm",
            F.col("spriden_id").alias("student_id"),
            F.col("spriden_first_name").alias("first_name"),
            F.col("spriden_last_name").alias("last_name"),
        )
        .distinct()
    )


def pell_award_flag(people: DataFrame, awards: DataFrame | None, rules: Rules = DEFAULT) -> DataFrame:
    """'Y' for people with a positive offer of the Pell fund in the target term.

    Default: a plain left join, so each qualifying offer repeats the person's
    row. ``rules.corrected``: one row per person.
    """
    if awards is None:
        return people.select("*", F.lit("N").alias("pell_award"))
    offers = awards.filter(
        (F.col("rpratrm_period") == rules.target_term)
        & (F.col("rpratrm_fund_code") == rules.pell_fund)
        & (F.col("rpratrm_offer_amt") > 0)
    ).select(F.col("rpratrm_pidm").alias("_aw_pidm"))
    if rules.corrected:
        offers = offers.distinct()
    joined = people.join(offers, F.col(KEY) == F.col("_aw_pidm"), "left")
    return joined.select(*people.columns, F.when(F.col("_aw_pidm").isNotNull(), "Y").otherwise("N").alias("pell_award"))


def schedule_block(people: DataFrame, blocks: DataFrame | None, rules: Rules = DEFAULT) -> DataFrame:
    """Block-schedule code of each person in the target term.

    Default: one row per assignment, as a plain left join gives.
    ``rules.corrected``: one row per person with the lowest block code.
    """
    if blocks is None:
        return people.select("*", _null("block_code", "string"))
    b = blocks.filter(F.col("sfrblpa_term_code") == rules.target_term).select(
        F.col("sfrblpa_pidm").alias("_b_pidm"), F.col("sfrblpa_blck_code").alias("block_code")
    )
    if rules.corrected:
        b = b.groupBy("_b_pidm").agg(F.min("block_code").alias("block_code"))
    return people.join(b, F.col(KEY) == F.col("_b_pidm"), "left").drop("_b_pidm")


def program_and_registration(
    snapshot: DataFrame, programs: DataFrame, headers: DataFrame
) -> DataFrame:
    """Snapshot rows with the current program name and the day of first registration in the term."""
    progs = small_side(
        programs.filter(F.col("smrprle_curr_ind") == "Y").select(
            F.col("smrprle_program").alias("_prog"), F.col("smrprle_program_desc").alias("program_desc")
        )
    )
    hdr = headers.select(
        F.col("sfbetrm_pidm").alias("_h_pidm"),
        F.col("sfbetrm_term_code").alias("_h_term"),
        day_of(F.col("sfbetrm_initial_reg_date")).alias("initial_reg_date"),
    )
    out = snapshot.join(progs, F.col("program") == F.col("_prog"), "left")
    out = out.join(hdr, (F.col(KEY) == F.col("_h_pidm")) & (F.col("term_code") == F.col("_h_term")), "left")
    return out.select(*snapshot.columns, "program_desc", "initial_reg_date")


PROFILE_COLUMNS = [
    "stvterm_desc",
    "student_id",
    "first_name",
    "last_name",
    "race_desc",
    "first_gen",
    "pell_award",
    "stvresd_desc",
    "index_score",
    "act_score",
    "act_math",
    "act_english",
    "hs_gpa",
    "accuplacer_wri",
    "aleks",
    "ap_courses",
    "stvcoll_desc",
    "program",
    "initial_reg_date",
    "term_registered_credits",
    "ft_pt_ind",
    "hrs_earned",
    "block_code",
    "registration_holds",
    "graduation_holds",
    "hold_description",
    "waitlisted",
    "engl_registered",
    "math_registered",
    "fye_registered",
    "oth_registered",
    "engl_prior",
    "math_prior",
    "oth_prior",
]


def incoming_cohort_profile(inp: CohortInputs, rules: Rules = DEFAULT, with_key: bool = False) -> DataFrame:
    """The 34-column profile of each incoming student of the target term.

    Adds race, first generation, Pell, residency, best tests, high-school GPA,
    admission index and block to the term summary. Default mode repeats a
    member's row per Pell offer, residency record and block assignment, as
    plain left joins do; ``rules.corrected`` gives one row per member.
    """
    fix = rules.corrected
    c = resolve_cohort(inp, rules)
    inp, members = c.inputs, c.members
    summary = cohort_term_summary(inp, rules, c)
    people = c.people.select(KEY)

    if inp.person_info is not None and inp.race_rows is not None and inp.race_names is not None:
        race = demographics.race_from_codes(
            people,
            KEY,
            _restrict(inp.person_info, "spbpers_pidm", members),
            _restrict(inp.race_rows, "gorprac_pidm", members),
            inp.race_names,
            distinct_codes=fix,
        )
    else:
        race = people.select(KEY, F.lit(demographics.UNKNOWN).alias("race_desc"))
    race = race.withColumnRenamed(KEY, "_race_pidm")

    if inp.supplemental is not None:
        gen = demographics.first_generation(people, _restrict(inp.supplemental, "pidm", members), KEY)
    else:
        gen = people.select(KEY, _null("first_gen", "string"))
    gen = gen.withColumnRenamed(KEY, "_gen_pidm")

    recs = _restrict(inp.history.filter(F.col("sgbstdn_term_code_eff") == rules.target_term), "sgbstdn_pidm", members)
    recs = recs.select(F.col("sgbstdn_pidm").alias("_res_pidm"), "sgbstdn_resd_code")
    if inp.residency_names is not None:
        recs = recs.join(inp.residency_names, F.col("sgbstdn_resd_code") == F.col("stvresd_code"), "left")
    else:
        recs = recs.select("*", _null("stvresd_desc", "string"))
    recs = recs.select("_res_pidm", "stvresd_desc")
    if fix:
        recs = recs.groupBy("_res_pidm").agg(F.min("stvresd_desc").alias("stvresd_desc"))

    if inp.tests is not None:
        best = scores.best_test_scores(_restrict(inp.tests, "sortest_pidm", members), nulls_last=fix)
        tests = scores.test_score_profile(best).withColumnRenamed("sortest_pidm", "_t_pidm")
    else:
        tests = None
    if inp.schools is not None:
        gpa = scores.latest_high_school_gpa(_restrict(inp.schools, "sorhsch_pidm", members)).withColumnRenamed(
            "sorhsch_pidm", "_s_pidm"
        )
    else:
        gpa = None

    out = summary.join(race, F.col(KEY) == F.col("_race_pidm"), "left")
    out = out.join(gen, F.col(KEY) == F.col("_gen_pidm"), "left")
    out = pell_award_flag(out, inp.awards if inp.awards is None else _restrict(inp.awards, "rpratrm_pidm", members), rules)
    out = out.join(recs, F.col(KEY) == F.col("_res_pidm"), "left")
    if tests is not None:
        out = out.join(tests, F.col(KEY) == F.col("_t_pidm"), "left")
    else:
        out = out.select("*", *[_null(c, "decimal(9,4)") for c in ("act_score", "act_math", "act_english", "accuplacer_wri", "aleks")])
    if gpa is not None:
        out = out.join(gpa, F.col(KEY) == F.col("_s_pidm"), "left")
    else:
        out = out.select("*", _null("hs_gpa", "string"))
    out = schedule_block(out, inp.blocks if inp.blocks is None else _restrict(inp.blocks, "sfrblpa_pidm", members), rules)
    out = out.withColumn("index_score", scores.index_score(F.col("act_score"), F.col("hs_gpa")))
    out = out.withColumn(
        "ft_pt_ind", registration.full_or_part_time(F.col("term_registered_credits"), rules.full_time_credits)
    )
    cols = ([KEY] if with_key else []) + PROFILE_COLUMNS
    return out.select(*cols)


def snapshot_with_flags(enrolled: DataFrame, history: DataFrame, rules: Rules = DEFAULT) -> DataFrame:
    """Snapshot rows with the first-term flag (the cohort is a filter of these)."""
    return first_term_flag(student_term_snapshot(enrolled, history, rules), history)


def cohort_retention(enrolled: DataFrame, history: DataFrame, rules: Rules = DEFAULT, season: str = "40") -> DataFrame:
    """Fall-to-fall retention of every entering cohort of the year range.

    A member is retained when enrolled (any enrolled registration) in the same
    season one year later, which may lie past the year range. One row per
    cohort term: cohort size, retained members and their share (half up, four
    decimals). Both are NULL while the later term has no registrations at all.
    The member-term join is an equi-join on (person, term), the aggregate a
    hash aggregate on the term.
    """
    members = entering_cohorts_all_terms(enrolled, history, rules, season).select(
        F.col("term_code").alias("cohort_term"), F.col("student_pidm"), next_term_same_season(F.col("term_code")).alias("_next")
    )
    seasonal = enrolled.filter(F.col("sfrstcr_term_code").endswith(season))
    attended = (
        seasonal.filter(F.col("stvrsts_incl_sect_enrl") == ENROLLED)
        .select(F.col("sfrstcr_term_code").alias("_a_term"), F.col("sfrstcr_pidm").alias("_a_pidm"))
        .distinct()
    )
    joined = members.join(
        attended, (F.col("student_pidm") == F.col("_a_pidm")) & (F.col("_next") == F.col("_a_term")), "left"
    )
    counts = joined.groupBy("cohort_term", "_next").agg(
        F.count(F.lit(1)).alias("cohort_size"), F.count("_a_pidm").alias("_retained")
    )
    loaded = seasonal.select(F.col("sfrstcr_term_code").alias("_loaded")).distinct()
    counts = counts.join(loaded, F.col("_next") == F.col("_loaded"), "left").withColumn(
        "retained", F.when(F.col("_loaded").isNotNull(), F.col("_retained"))
    )
    # Share rounded half up to four decimals with integer arithmetic only, so no
    # intermediate rounding can move a value across a half-way point.
    scaled = F.expr("(2 * retained * 10000 + cohort_size) div (2 * cohort_size)")
    rate = (scaled.cast("decimal(18,0)") * F.lit(Decimal("0.0001"))).cast("decimal(7,4)")
    return counts.select("cohort_term", "cohort_size", "retained", rate.alias("retention_rate"))
