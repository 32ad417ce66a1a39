"""Students over several terms: how long they stay, and in which order they take courses."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from termwise.functions.terms import next_term_same_season
from termwise.operators.joins import small_side
from termwise.plans.registration import ENROLLED
from termwise.sources.tables import materialize

ALL_CLASSES = "all"
ARROW = " > "


def time_to_departure(members: DataFrame, enrolled: DataFrame) -> DataFrame:
    """The share of each entering class still enrolled after each term, and of all classes together.

    ``members`` holds the entering cohorts (term_code, student_pidm). A member departs after their last term with an
    enrolled registration; whoever is enrolled in the newest term of all has not departed, and counts only as long
    as they could be observed. Members are summed by class and last term, so what follows are small tables.
    """
    attended = enrolled.filter(F.col("stvrsts_incl_sect_enrl") == ENROLLED)
    terms = attended.select(F.col("sfrstcr_term_code").alias("term")).distinct()
    numbered = materialize(terms.select("term", F.row_number().over(Window.orderBy("term")).alias("number")))
    newest = numbered.count()
    last = attended.groupBy("sfrstcr_pidm").agg(F.max("sfrstcr_term_code").alias("_last"))
    counts = (
        members.select("term_code", "student_pidm")
        .join(last, F.col("student_pidm") == F.col("sfrstcr_pidm"))
        .groupBy("term_code", "_last")
        .agg(F.count(F.lit(1)).alias("_members"))
    )
    first, final = (F.broadcast(numbered.select(F.col("term").alias(t), F.col("number").alias(n))) for t, n in (("term_code", "_from"), ("_last", "_to")))
    stays = counts.join(first, "term_code").join(final, "_last")
    # The terms in which a member could be seen to depart: up to their last, but for the newest one.
    seen = F.sequence(F.col("_from"), F.least(F.col("_to"), F.lit(newest - 1)))
    each = stays.filter(F.col("_from") < newest).select("*", F.explode(seen).alias("_at"))
    classes = F.explode(F.array("term_code", F.lit(ALL_CLASSES))).alias("entering_class")
    rows = each.select(classes, (F.col("_at") - F.col("_from")).alias("terms_since_entry"), "_members", (F.col("_at") == F.col("_to")).alias("_left"))
    risk = rows.groupBy("entering_class", "terms_since_entry").agg(
        F.sum("_members").alias("at_risk"), F.coalesce(F.sum(F.when(F.col("_left"), F.col("_members"))), F.lit(0)).alias("departed")
    )
    so_far = Window.partitionBy("entering_class").orderBy("terms_since_entry")
    stayed = F.product(1 - F.col("departed") / F.col("at_risk")).over(so_far)
    return risk.withColumn("still_enrolled_share", stayed)


def college_moves(snapshot: DataFrame, season: str = "40") -> DataFrame:
    """How students move between colleges from one fall to the next: those who stayed, moved, left or joined.

    ``snapshot`` is the student-term snapshot. Both falls of a student meet in one aggregate; a pair of falls counts
    only if both have students. A NULL college is a college of its own.
    """
    falls = snapshot.filter(F.col("term_code").endswith(season)).select("term_code", "student_pidm", F.struct("coll_code").alias("_coll"))
    before = falls.select("term_code", "student_pidm", F.col("_coll").alias("_from"), F.lit(None).cast("struct<coll_code: string>").alias("_to"))
    after = falls.select(next_term_same_season(F.col("term_code"), -1).alias("term_code"), "student_pidm", F.lit(None).cast("struct<coll_code: string>").alias("_from"), F.col("_coll").alias("_to"))
    both = before.unionByName(after).groupBy("term_code", "student_pidm").agg(F.max("_from").alias("_from"), F.max("_to").alias("_to"))
    movement = (
        F.when(F.col("_to").isNull(), "left")
        .when(F.col("_from").isNull(), "joined")
        .when(F.col("_from.coll_code").eqNullSafe(F.col("_to.coll_code")), "stayed")
        .otherwise("moved")
    )
    ways = both.groupBy("term_code", movement.alias("movement"), F.col("_from.coll_code").alias("from_coll"), F.col("_to.coll_code").alias("to_coll"))
    counts = materialize(ways.agg(F.count(F.lit(1)).alias("students")))
    follows = F.max(F.col("movement") != "left").alias("_after")
    known = counts.groupBy("term_code").agg(F.max(F.col("movement") != "joined").alias("_before"), follows).filter("_before AND _after")
    return counts.join(F.broadcast(known.select("term_code")), "term_code", "left_semi")


def course_sequences(taken: DataFrame, least_share: float = 0.01, least_students: int = 5) -> DataFrame:
    """The orders of two or more courses, each in a later term than the one before, that many students follow.

    ``taken`` holds one row or more per student, term and course. A sequence is listed if at least ``least_share`` of all
    students follow it, and at least ``least_students``. Sequences grow course by course. Of every student who follows a
    listed one, only the term is kept in which they first complete it: any course of a later term extends it. Each row
    of a course knows the term before in which the student took it, so only the first one that extends a sequence
    counts, and extensions are summed before they are shuffled. Only those are stored whose sequence is listed. An
    extension is tried only if the sequence without its first course was listed too.
    """
    rows = taken.select(F.col("sfrstcr_pidm").alias("pidm"), F.col("sfrstcr_term_code").alias("term"), F.col("course_code").alias("course"))
    rows = materialize(rows.filter(F.col("course").isNotNull()).distinct())
    enough = max(least_students, math.ceil(round(least_share * rows.select("pidm").distinct().count(), 6)))
    students, number = F.count(F.lit(1)).alias("students"), F.monotonically_increasing_id()

    # Courses and listed sequences are few, and travel as numbers.
    common = rows.select("pidm", "course").distinct().groupBy("course").agg(students).filter(F.col("students") >= enough)
    common = materialize(common.select("course", number.alias("next")))
    before = F.lag("term").over(Window.partitionBy("pidm", "next").orderBy("term"))
    rows = rows.filter(F.col("term").isNotNull()).join(small_side(common), "course").select("pidm", "next", "term", before.alias("before"))
    rows = materialize(rows)
    following = rows.filter(F.col("before").isNull()).select("pidm", F.col("next").alias("id"), F.col("term").alias("done"))
    known = common.select(F.col("next").alias("id"), F.col("course").alias("sequence"))
    tried, found, length = None, [], 2
    while True:
        first_later = (F.col("term") > F.col("done")) & (F.col("before").isNull() | (F.col("before") <= F.col("done")))
        later = following.join(rows, "pidm").filter(first_later)
        if tried is not None:
            later = later.join(small_side(tried.select("id", "next")), ["id", "next"], "left_semi")
        listed = later.groupBy("id", "next").agg(students).filter(F.col("students") >= enough)
        # The tail is the sequence without its first course.
        listed = listed.withColumn("tail", F.col("next")) if tried is None else listed.join(tried, ["id", "next"])
        named = materialize(listed).join(known, "id").join(common, "next")
        frequent = materialize(named.select("id", "next", "tail", number.alias("grown"), F.concat_ws(ARROW, "sequence", "course").alias("sequence"), "students"))
        found.append(frequent.select("sequence", F.lit(length).alias("length"), "students"))
        ends = frequent.select(F.col("id").alias("tail"), "next", F.col("grown").alias("_tail"))
        tried = frequent.select(F.col("grown").alias("id"), "tail").join(ends, "tail").select("id", "next", F.col("_tail").alias("tail"))
        tried = materialize(tried)
        if tried.isEmpty():
            break
        following = later.join(small_side(frequent.select("id", "next", "grown")), ["id", "next"])
        following = materialize(following.select("pidm", F.col("grown").alias("id"), F.col("term").alias("done")))
        known = frequent.select(F.col("grown").alias("id"), "sequence")
        length += 1
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out
