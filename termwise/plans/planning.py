"""Planning reports: course demand, timetable overlaps, registration pace, class trends and a code audit."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from termwise.config import DEFAULT, Rules
from termwise.functions.terms import day_of, next_term_same_season
from termwise.functions.text import recode
from termwise.operators.intervals import running
from termwise.operators.joins import small_side
from termwise.plans.registration import ENROLLED, WAITLISTED, active_sections, term_credit_load, with_sections
from termwise.sources.tables import materialize

COURSE = ["term_code", "subj_code", "crse_numb"]
REGISTRATIONS_PER_TASK = 250_000


def _registered_in_sections(regs: DataFrame, statuses: DataFrame, sections: DataFrame, rules: Rules) -> DataFrame:
    """Registrations of all levels and campuses in active sections, with ``_incl`` from the status.

    They are dealt out by person, to more tasks the more there are. All reports here first reduce them to one row per
    person and course or the like, so a task holds a bounded number of such rows, and they are not shuffled again for it.
    """
    codes = small_side(statuses.select("stvrsts_code", F.col("stvrsts_incl_sect_enrl").alias("_incl")))
    rows = regs.select("sfrstcr_term_code", "sfrstcr_pidm", "sfrstcr_crn", "sfrstcr_rsts_code", "sfrstcr_activity_date")
    rows = rows.join(codes, F.col("sfrstcr_rsts_code") == F.col("stvrsts_code"), "left")
    tasks = regs.count() // REGISTRATIONS_PER_TASK + 1
    return with_sections(rows, active_sections(sections, rules), "inner").repartition(tasks, "sfrstcr_pidm")


def course_demand(regs: DataFrame, statuses: DataFrame, sections: DataFrame, rules: Rules = DEFAULT) -> DataFrame:
    """Seats, enrolments and waitlist of every course and term, and the students left without a place.

    A registration counts once however often its row is repeated. Registrations are reduced to one
    row per student and course before the course totals, so a course that most students take is
    summed from partial results. Courses nobody registered for have zeros.
    """
    enrolled = F.coalesce(F.col("_incl") == ENROLLED, F.lit(False))
    waiting = F.coalesce(F.col("sfrstcr_rsts_code") == WAITLISTED, F.lit(False))
    once = (
        _registered_in_sections(regs, statuses, sections, rules)
        .groupBy(
            F.col("sfrstcr_term_code").alias("term_code"),
            F.col("ssbsect_subj_code").alias("subj_code"),
            F.col("ssbsect_crse_numb").alias("crse_numb"),
            "sfrstcr_pidm",
            "sfrstcr_crn",
        )
        .agg(F.max(enrolled).alias("_in"), F.max(waiting).alias("_wait"))
    )
    students = once.groupBy(*COURSE, "sfrstcr_pidm").agg(
        F.count_if("_in").alias("_in"), F.count_if(F.col("_wait") & ~F.col("_in")).alias("_wait")
    )
    totals = students.groupBy(*COURSE).agg(
        F.sum("_in").alias("enrolled"),
        F.sum("_wait").alias("waitlisted"),
        F.count_if((F.col("_wait") > 0) & (F.col("_in") == 0)).alias("unmet_students"),
    )
    offered = (
        sections.filter(F.col("ssbsect_ssts_code") == rules.active_section)
        .groupBy(
            F.col("ssbsect_term_code").alias("term_code"),
            F.col("ssbsect_subj_code").alias("subj_code"),
            F.col("ssbsect_crse_numb").alias("crse_numb"),
        )
        .agg(F.count(F.lit(1)).alias("sections"), F.sum("ssbsect_max_enrl").cast("long").alias("seats"))
    )
    out = offered.join(totals, COURSE, "left").fillna(0, ["enrolled", "waitlisted", "unmet_students"])
    fill = F.when(F.col("seats") != 0, F.col("enrolled").cast("double") / F.col("seats"))
    return out.select(*COURSE, "sections", "seats", "enrolled", "waitlisted", "unmet_students", fill.alias("fill_rate"))


COURSE_DEMAND_SQL = """
WITH s AS (SELECT * FROM ssbsect WHERE ssbsect_ssts_code = 'A'),
r AS (SELECT DISTINCT s.ssbsect_term_code AS t, s.ssbsect_subj_code AS j, s.ssbsect_crse_numb AS n, r.sfrstcr_crn AS c, r.sfrstcr_pidm AS p,
             coalesce(v.stvrsts_incl_sect_enrl = 'Y', false) AS e,
             coalesce(r.sfrstcr_rsts_code = 'WL', false) AND NOT coalesce(v.stvrsts_incl_sect_enrl = 'Y', false) AS w
      FROM sfrstcr r JOIN s ON s.ssbsect_term_code = r.sfrstcr_term_code AND s.ssbsect_crn = r.sfrstcr_crn
      LEFT JOIN stvrsts v ON v.stvrsts_code = r.sfrstcr_rsts_code),
unmet AS (SELECT t, j, n, count(DISTINCT p) AS u FROM r WHERE w
          AND NOT EXISTS (SELECT 1 FROM r x WHERE x.e AND (x.t, x.j, x.n, x.p) = (r.t, r.j, r.n, r.p)) GROUP BY t, j, n),
tally AS (SELECT t, j, n, count(*) FILTER (WHERE e) AS e, count(*) FILTER (WHERE w) AS w FROM r GROUP BY t, j, n),
o AS (SELECT ssbsect_term_code AS t, ssbsect_subj_code AS j, ssbsect_crse_numb AS n, count(*) AS k, CAST(sum(ssbsect_max_enrl) AS BIGINT) AS seats
      FROM s GROUP BY ALL)
SELECT o.t AS term_code, o.j AS subj_code, o.n AS crse_numb, o.k AS sections, o.seats, coalesce(tally.e, 0) AS enrolled,
       coalesce(tally.w, 0) AS waitlisted, coalesce(unmet.u, 0) AS unmet_students,
       CASE WHEN o.seats <> 0 THEN coalesce(tally.e, 0)::DOUBLE / o.seats END AS fill_rate
FROM o LEFT JOIN tally USING (t, j, n) LEFT JOIN unmet USING (t, j, n)
"""


def waitlist_offers(regs: DataFrame, statuses: DataFrame, sections: DataFrame, rules: Rules = DEFAULT) -> DataFrame:
    """Every waitlisted registration with its place in the section's queue, and whether a free seat can be offered.

    Who was waitlisted first goes first, the lesser person key among equal times. Places are counted day by
    day, so the queue of a section that very many students want is spread over tasks.
    """
    enrolled = F.coalesce(F.col("_incl") == ENROLLED, F.lit(False))
    waiting = F.coalesce(F.col("sfrstcr_rsts_code") == WAITLISTED, F.lit(False)) & ~enrolled
    section = ["term_code", "crn"]
    rows = _registered_in_sections(regs, statuses, sections, rules).select(
        F.col("sfrstcr_term_code").alias("term_code"), F.col("sfrstcr_crn").alias("crn"), F.col("sfrstcr_pidm").alias("pidm"),
        F.col("sfrstcr_activity_date").alias("_since"), enrolled.alias("_in"), waiting.alias("_wait"),
    )
    once = rows.groupBy(*section, "pidm").agg(F.max("_in").alias("_in"), F.max("_wait").alias("_wait"), F.min("_since").alias("_since"))
    queue = once.filter(F.col("_wait") & ~F.col("_in")).select(*section, "pidm", F.struct("_since", "pidm").alias("_order"), F.lit(1).alias("_one"))
    day = F.coalesce(F.to_date("_order._since"), F.lit("0001-01-01").cast("date"))
    placed = running(materialize(queue), section, "_order", day, "_one", "position", fold=F.sum)
    seats = sections.filter(F.col("ssbsect_ssts_code") == rules.active_section).select(
        F.col("ssbsect_term_code").alias("term_code"), F.col("ssbsect_crn").alias("crn"), "ssbsect_max_enrl"
    )
    taken = once.filter("_in").groupBy(*section).agg(F.count(F.lit(1)).alias("_taken"))
    free = F.greatest(F.coalesce(F.col("ssbsect_max_enrl") - F.coalesce("_taken", F.lit(0)), F.lit(0)), F.lit(0)).cast("int")
    open_seats = seats.join(taken, section, "left").select(*section, free.alias("free_seats"))
    out = placed.join(open_seats, section).withColumn("position", F.col("position").cast("int"))
    return out.select(*section, "pidm", "position", "free_seats", (F.col("position") <= F.col("free_seats")).alias("offered"))


def courses_taken(regs: DataFrame, statuses: DataFrame, sections: DataFrame, rules: Rules = DEFAULT) -> DataFrame:
    """Registrations that count as taking a course: any level and campus, enrolled, in an active section."""
    return _registered_in_sections(regs, statuses, sections, rules).filter(F.col("_incl") == ENROLLED)


def _pairs(taken: DataFrame) -> DataFrame:
    """Students of every pair of courses of a term; the pair of a course with itself counts its takers.

    A student's courses of a term form a set, no longer than the term's catalogue. Each set gives its
    pairs, so registrations are read once, and pairs are summed before they are shuffled.
    """
    sets = taken.groupBy(F.col("sfrstcr_term_code").alias("term_code"), "sfrstcr_pidm").agg(F.collect_set("course_code").alias("_all"))
    firsts = sets.select("term_code", "_all", F.explode("_all").alias("course_a"))
    later = F.filter("_all", lambda c: c >= F.col("course_a"))
    pairs = firsts.select("term_code", "course_a", F.explode(later).alias("course_b"))
    return pairs.groupBy("term_code", "course_a", "course_b").agg(F.count(F.lit(1)).alias("students"))


def course_overlap(regs: DataFrame, statuses: DataFrame, sections: DataFrame, rules: Rules = DEFAULT) -> DataFrame:
    """How many students take both courses of each pair in the same term, and each course at all."""
    counts = _pairs(courses_taken(regs, statuses, sections, rules))
    alone = F.when(F.col("course_a") == F.col("course_b"), F.col("students"))
    for name in ("a", "b"):
        counts = counts.withColumn(f"students_{name}", F.max(alone).over(Window.partitionBy("term_code", f"course_{name}")))
    return counts.filter(F.col("course_a") != F.col("course_b"))


def _slots(term: pd.DataFrame) -> pd.DataFrame:
    """Slots of one term's courses from its pairs, the courses with most conflicts first, each in its lowest free slot."""
    alone = term["course_a"] == term["course_b"]
    courses, pairs = term[alone], term[~alone]
    conflicts: dict[str, list[str]] = {c: [] for c in courses["course_a"]}
    for a, b in zip(pairs["course_a"], pairs["course_b"]):
        conflicts[a].append(b)
        conflicts[b].append(a)
    slot: dict[str, int] = {}
    for course in sorted(conflicts, key=lambda c: (-len(conflicts[c]), c)):
        taken = {slot.get(other) for other in conflicts[course]}
        slot[course] = next(n for n in range(1, len(taken) + 2) if n not in taken)
    return pd.DataFrame(
        {"term_code": courses["term_code"], "course_code": courses["course_a"], "slot": courses["course_a"].map(slot), "students": courses["students"]}
    )


def exam_slots(regs: DataFrame, statuses: DataFrame, sections: DataFrame, rules: Rules = DEFAULT) -> DataFrame:
    """An exam slot for every course of a term, such that no student has two exams in one slot.

    Courses that share a student conflict. Spark counts the conflicts over all registrations; what is left of a term
    is a graph of its catalogue's courses, whose size no number of students can raise, and one task colours it.
    No course could move to a lower slot without a conflict. The order of the courses is fixed, so reruns agree.
    """
    pairs = _pairs(courses_taken(regs, statuses, sections, rules))
    return pairs.groupBy("term_code").applyInPandas(_slots, "term_code string, course_code string, slot int, students long")


COURSE_OVERLAP_SQL = """
WITH c AS (SELECT DISTINCT r.sfrstcr_term_code AS t, r.sfrstcr_pidm AS p, s.ssbsect_subj_code || s.ssbsect_crse_numb AS c
           FROM sfrstcr r JOIN stvrsts v ON v.stvrsts_code = r.sfrstcr_rsts_code AND v.stvrsts_incl_sect_enrl = 'Y'
           JOIN ssbsect s ON s.ssbsect_term_code = r.sfrstcr_term_code AND s.ssbsect_crn = r.sfrstcr_crn AND s.ssbsect_ssts_code = 'A'),
n AS (SELECT t, c, count(*) AS k FROM c GROUP BY t, c),
pairs AS (SELECT a.t, a.c AS ca, b.c AS cb, count(*) AS k FROM c a JOIN c b ON a.t = b.t AND a.p = b.p AND a.c < b.c GROUP BY ALL)
SELECT pairs.t AS term_code, ca AS course_a, cb AS course_b, pairs.k AS students, x.k AS students_a, y.k AS students_b
FROM pairs JOIN n x ON x.t = pairs.t AND x.c = ca JOIN n y ON y.t = pairs.t AND y.c = cb
"""


def registration_pace(enrolled: DataFrame, headers: DataFrame, terms: DataFrame) -> DataFrame:
    """Students registered to date for every week around a term's start, beside the same week a year earlier.

    ``headers`` tells when each person first registered for a term, ``terms`` (term_code, start_date)
    when terms start; students or terms without these dates don't count. Week 0 begins on the start
    day. Weeks without a new student are filled in. The year before counts as 0 ahead of its first
    week, as complete after its last, and as NULL if nobody counts in it.
    """
    students = enrolled.filter(F.col("stvrsts_incl_sect_enrl") == ENROLLED).select(
        F.col("sfrstcr_term_code").alias("term_code"), F.col("sfrstcr_pidm").alias("pidm")
    )
    first_day = headers.filter(F.col("sfbetrm_initial_reg_date").isNotNull()).select(
        F.col("sfbetrm_term_code").alias("term_code"), F.col("sfbetrm_pidm").alias("pidm"), day_of(F.col("sfbetrm_initial_reg_date")).alias("_day")
    )
    starts = small_side(terms.filter(F.col("start_date").isNotNull()).select("term_code", "start_date"))
    week = F.floor(F.date_diff("_day", "start_date") / 7).cast("int").alias("week")
    counted = students.distinct().join(first_day, ["term_code", "pidm"]).join(starts, "term_code")
    # One row per term and week from here on: stored, since four steps read it.
    weekly = materialize(counted.groupBy("term_code", week).agg(F.count(F.lit(1)).alias("new_students")))

    spans = weekly.groupBy("term_code").agg(F.min("week").alias("_first"), F.max("week").alias("_last"), F.sum("new_students").alias("_total"))
    every = spans.select("term_code", F.explode(F.sequence("_first", "_last")).alias("week"))
    to_date = F.sum("new_students").over(Window.partitionBy("term_code").orderBy("week"))
    pace = every.join(weekly, ["term_code", "week"], "left").fillna(0, ["new_students"]).withColumn("students_to_date", to_date)

    year_later = next_term_same_season(F.col("term_code")).alias("term_code")
    before = pace.select(year_later, "week", F.col("students_to_date").alias("_then"))
    out = pace.join(spans.select(year_later, "_first", "_last", "_total"), "term_code", "left").join(before, ["term_code", "week"], "left")
    prior = F.when(F.col("week") < F.col("_first"), 0).when(F.col("week") > F.col("_last"), F.col("_total")).otherwise(F.col("_then"))
    return out.select("term_code", "week", "new_students", "students_to_date", prior.cast("long").alias("prior_year_to_date"))


REGISTRATION_PACE_SQL = """
WITH s AS (SELECT DISTINCT r.sfrstcr_term_code AS t, r.sfrstcr_pidm AS p FROM sfrstcr r JOIN stvrsts v ON v.stvrsts_code = r.sfrstcr_rsts_code
           WHERE r.sfrstcr_levl_code = 'UG' AND r.sfrstcr_camp_code <> 'XXX' AND v.stvrsts_incl_sect_enrl = 'Y'),
w AS (SELECT DISTINCT s.t, s.p, CAST(floor(date_diff('day', n.start_date, CAST(h.initial_reg_date AS DATE)) / 7.0) AS INTEGER) AS w
      FROM s JOIN term_record h ON h.term_code = s.t AND h.pidm = s.p AND h.initial_reg_date IS NOT NULL
      JOIN code_names n ON n.source = 'stvterm' AND n.curr_ind = 'Y' AND n.code = s.t AND n.start_date IS NOT NULL),
span AS (SELECT t, unnest(generate_series(min(w), max(w))) AS w FROM w GROUP BY t),
d AS (SELECT span.t, CAST(span.w AS INTEGER) AS w, (SELECT count(*) FROM w WHERE w.t = span.t AND w.w = span.w) AS fresh,
             (SELECT count(*) FROM w WHERE w.t = span.t AND w.w <= span.w) AS so_far FROM span)
SELECT d.t AS term_code, d.w AS week, d.fresh AS new_students, d.so_far AS students_to_date,
       (SELECT CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE x.w <= d.w) END FROM w x
        WHERE x.t = CAST(CAST(substr(d.t, 1, 4) AS INTEGER) - 1 AS VARCHAR) || substr(d.t, 5)) AS prior_year_to_date
FROM d
"""


def enrollment_forecast(pace: DataFrame, first_week: int = -12) -> DataFrame:
    """The final number of students of every term, forecast in each week before it starts.

    ``pace`` is the result of ``registration_pace``. The forecast divides a term's students to date by the share of all
    students that earlier terms together had by the same week; so it uses nothing later than that week. If no
    earlier term had anyone by then, it is their mean size. The earliest term has no forecast.
    """
    pace = materialize(pace.select("term_code", "week", "students_to_date"))
    spans = pace.groupBy("term_code").agg(F.min("week").alias("_first"), F.max("week").alias("_last"), F.max("students_to_date").alias("final_students"))
    weeks = spans.select("*", F.explode(F.sequence(F.lit(first_week), F.lit(-1))).alias("week")).join(pace, ["term_code", "week"], "left")
    by_then = F.when(F.col("week") < F.col("_first"), 0).when(F.col("week") > F.col("_last"), F.col("final_students")).otherwise(F.col("students_to_date"))
    earlier = Window.partitionBy("week").orderBy("term_code").rowsBetween(Window.unboundedPreceding, -1)
    known = weeks.withColumn("_by_then", by_then).select(
        "*", F.sum("_by_then").over(earlier).alias("_had"), F.sum("final_students").over(earlier).alias("_got"), F.avg("final_students").over(earlier).alias("_mean")
    )
    usual = F.when(F.col("_had") > 0, F.col("students_to_date") * F.col("_got") / F.col("_had")).otherwise(F.col("_mean"))
    out = known.filter(F.col("students_to_date").isNotNull() & F.col("_mean").isNotNull())
    return out.select("term_code", "week", "students_to_date", F.greatest(usual, F.col("students_to_date").cast("double")).alias("forecast"), "final_students")


def entering_class_trend(
    members: DataFrame,
    enrolled: DataFrame,
    index: DataFrame,
    awards: DataFrame,
    first_gen: DataFrame,
    term_names: DataFrame,
    rules: Rules = DEFAULT,
) -> DataFrame:
    """Entering classes by term and college: size, mean index and credits, and three shares.

    ``members`` are cohort rows of all terms, ``index`` the admission index by pidm, ``awards`` aid
    offers, and ``first_gen`` (pidm, value) holds 'Y' or 'N'. Means leave out members without a value;
    a mean or share over nobody is NULL. Each source is reduced to one row per join key first, so no
    member is counted twice.
    """
    loads = term_credit_load(enrolled, rules).select(
        F.col("sfrstcr_term_code").alias("term_code"), F.col("sfrstcr_pidm").alias("student_pidm"), "term_registered_credits", "ft_pt_ind"
    )
    offers = awards.filter((F.col("rpratrm_fund_code") == rules.pell_fund) & (F.col("rpratrm_offer_amt") > 0))
    pell = offers.select(F.col("rpratrm_period").alias("term_code"), F.col("rpratrm_pidm").alias("student_pidm"), F.lit(1).alias("_pell")).distinct()
    known = first_gen.filter(F.col("value").isin("Y", "N")).select(F.col("pidm").alias("student_pidm"), "value")
    rows = members.join(loads, ["term_code", "student_pidm"], "left").join(pell, ["term_code", "student_pidm"], "left")
    rows = rows.join(index.select(F.col("pidm").alias("student_pidm"), "index_score"), "student_pidm", "left").join(known, "student_pidm", "left")

    def mean(name: str) -> Column:
        return F.sum(name).cast("double") / F.nullif(F.count(name), F.lit(0))

    trend = rows.groupBy("term_code", "coll_code").agg(
        F.count(F.lit(1)).alias("members"),
        mean("index_score").alias("mean_index"),
        mean("term_registered_credits").alias("mean_credits"),
        (F.count_if(F.col("ft_pt_ind") == "FT") / F.count(F.lit(1))).alias("full_time_share"),
        (F.count("_pell") / F.count(F.lit(1))).alias("pell_share"),
        (F.count_if(F.col("value") == "Y") / F.nullif(F.count("value"), F.lit(0))).alias("first_gen_share"),
    )
    named = trend.join(small_side(term_names), F.col("term_code") == F.col("stvterm_code"), "left")
    return named.select("term_code", "coll_code", "stvterm_desc", *trend.columns[2:])


def unmatched_codes(
    regs: DataFrame,
    statuses: DataFrame,
    sections: DataFrame,
    history: DataFrame,
    holds: DataFrame,
    hold_types: DataFrame,
    persons: DataFrame,
    names: DataFrame,
    rules: Rules = DEFAULT,
) -> DataFrame:
    """Every code without a row in its lookup table, with the rows and persons that it affects.

    ``names`` holds (source, code, description, curr_ind), of which current names count. A NULL code
    has no lookup row. College codes are first folded onto the current colleges, and each entry of a
    person's list of races is a row. Rows that find their code are gone before anything is shuffled.
    """

    def missing(column: str, rows: DataFrame, known: DataFrame, keys: list[str], code: Column) -> DataFrame:
        left = rows.join(small_side(known.distinct()), keys, "left_anti")
        found = left.groupBy(code.alias("code")).agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("pidm").alias("persons"))
        return found.select(F.lit(column).alias("source_column"), "code", "row_count", "persons")

    def current(source: str) -> DataFrame:
        return names.filter((F.col("source") == source) & (F.col("curr_ind") == "Y")).select("code")

    def coded(rows: DataFrame, pidm: str, code: Column) -> DataFrame:
        return rows.select(F.col(pidm).alias("pidm"), code.alias("code"))

    college = recode(F.col("sgbstdn_coll_code_1"), rules.college_codes)
    checks = [
        ("sfrstcr_rsts_code", coded(regs, "sfrstcr_pidm", F.col("sfrstcr_rsts_code")), statuses.select(F.col("stvrsts_code").alias("code"))),
        ("sprhold_hldd_code", coded(holds, "sprhold_pidm", F.col("sprhold_hldd_code")), hold_types.select(F.col("stvhldd_code").alias("code"))),
        ("sgbstdn_coll_code_1", coded(history, "sgbstdn_pidm", college), current("stvcoll")),
        ("sgbstdn_program_1", coded(history, "sgbstdn_pidm", F.col("sgbstdn_program_1")), current("smrprle")),
        ("sgbstdn_resd_code", coded(history, "sgbstdn_pidm", F.col("sgbstdn_resd_code")), current("stvresd")),
        ("race_cdes", coded(persons, "pidm", F.explode("race_cdes")), current("gorrace")),
    ]
    placed = regs.select(F.col("sfrstcr_pidm").alias("pidm"), F.col("sfrstcr_term_code").alias("term"), F.col("sfrstcr_crn").alias("crn"))
    offered = sections.select(F.col("ssbsect_term_code").alias("term"), F.col("ssbsect_crn").alias("crn"))
    out = missing("sfrstcr_crn", placed, offered, ["term", "crn"], F.concat("term", F.lit("-"), "crn"))
    for column, rows, known in checks:
        out = out.unionByName(missing(column, rows, known, ["code"], F.col("code")))
    return out


UNMATCHED_CODES_SQL = """
WITH folds(old, now) AS (VALUES ('NS', 'SC'), ('CT', 'SC'), ('EF', 'ED'), ('HI', 'HS'), ('MA', 'SC'), ('TE', 'SC')),
used AS (
  SELECT 'sfrstcr_rsts_code' AS source_column, sfrstcr_rsts_code AS code, sfrstcr_pidm AS p FROM sfrstcr
  UNION ALL SELECT 'sfrstcr_crn', sfrstcr_term_code || '-' || sfrstcr_crn, sfrstcr_pidm FROM sfrstcr
  UNION ALL SELECT 'sprhold_hldd_code', sprhold_hldd_code, sprhold_pidm FROM sprhold
  UNION ALL SELECT 'sgbstdn_coll_code_1', coalesce(now, sgbstdn_coll_code_1), sgbstdn_pidm FROM sgbstdn LEFT JOIN folds ON old = sgbstdn_coll_code_1
  UNION ALL SELECT 'sgbstdn_program_1', sgbstdn_program_1, sgbstdn_pidm FROM sgbstdn
  UNION ALL SELECT 'sgbstdn_resd_code', sgbstdn_resd_code, sgbstdn_pidm FROM sgbstdn
  UNION ALL SELECT 'race_cdes', unnest(race_cdes), pidm FROM person_record),
known AS (
  SELECT 'sfrstcr_rsts_code' AS source_column, stvrsts_code AS code FROM stvrsts
  UNION ALL SELECT 'sfrstcr_crn', ssbsect_term_code || '-' || ssbsect_crn FROM ssbsect
  UNION ALL SELECT 'sprhold_hldd_code', stvhldd_code FROM stvhldd
  UNION ALL SELECT CASE source WHEN 'stvcoll' THEN 'sgbstdn_coll_code_1' WHEN 'smrprle' THEN 'sgbstdn_program_1'
                               WHEN 'stvresd' THEN 'sgbstdn_resd_code' WHEN 'gorrace' THEN 'race_cdes' END, code
  FROM code_names WHERE curr_ind = 'Y')
SELECT source_column, code, count(*) AS row_count, count(DISTINCT p) AS persons
FROM used WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.source_column = used.source_column AND k.code = used.code)
GROUP BY source_column, code
"""
