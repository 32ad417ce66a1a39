"""Registered headcounts: with all subtotals at once, and over any span of terms from stored sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwise.config import DEFAULT, Rules
from termwise.functions.text import recode
from termwise.plans.roster import registered_population

# A sketch keeps 2 to this power registers of one byte; its estimates err by about 0.8 %.
SKETCH_BITS = 14


def _counted(facts: DataFrame, rules: Rules) -> DataFrame:
    college = recode(F.col("primary_major_college_id"), rules.college_codes)
    return registered_population(facts, rules).select("term_id", college.alias("college_id"), F.col("primary_major_desc").alias("major"), "student_id")


def headcount_all_levels(facts: DataFrame, rules: Rules = DEFAULT) -> DataFrame:
    """Students per term, college and major, per term and college, per term, and in all.

    A student counts once in each total, so a total may be less than the sum of its parts. Students without a
    college or major are a group of their own; ``level`` tells it from a subtotal, where the column is NULL too.
    """
    totals = _counted(facts, rules).distinct().rollup("term_id", "college_id", "major")
    # The bits of grouping_id mark the columns that a row totals over.
    level = F.element_at(F.create_map(*[F.lit(x) for x in (0, "major", 1, "college", 3, "term", 7, "all")]), F.col("_set").cast("int"))
    counts = totals.agg(F.grouping_id().alias("_set"), F.count_distinct("student_id").alias("students"))
    return counts.select(level.alias("level"), "term_id", "college_id", "major", "students")


HEADCOUNT_ALL_LEVELS_SQL = """
WITH c AS (SELECT term_id, CASE WHEN primary_major_college_id IN ('NS', 'CT', 'MA', 'TE') THEN 'SC' WHEN primary_major_college_id = 'EF' THEN 'ED'
                  WHEN primary_major_college_id = 'HI' THEN 'HS' ELSE primary_major_college_id END AS college_id, primary_major_desc AS major, student_id
           FROM student_term_level
           WHERE term_id BETWEEN '201540' AND '202040' AND is_registered AND primary_major_campus_id <> 'XXX')
SELECT 'major' AS level, term_id, college_id, major, count(DISTINCT student_id) AS students FROM c GROUP BY ALL
UNION ALL SELECT 'college', term_id, college_id, NULL, count(DISTINCT student_id) FROM c GROUP BY ALL
UNION ALL SELECT 'term', term_id, NULL, NULL, count(DISTINCT student_id) FROM c GROUP BY ALL
UNION ALL SELECT 'all', NULL, NULL, NULL, count(DISTINCT student_id) FROM c HAVING count(*) > 0
"""


def headcount_sketches(facts: DataFrame, rules: Rules = DEFAULT, bits: int = SKETCH_BITS) -> DataFrame:
    """One sketch of the distinct students of every term and college: at most 2 to the power of ``bits`` bytes each."""
    return _counted(facts, rules).groupBy("term_id", "college_id").agg(F.hll_sketch_agg("student_id", bits).alias("students"))


def headcount_of_spans(sketches: DataFrame) -> DataFrame:
    """Estimated distinct students of every college over every span of terms, from the sketches alone.

    Sketches are merged, so a student registered in several terms of a span counts once. The work depends on the
    numbers of terms and colleges, not on that of students.
    """
    terms = sketches.select("term_id").distinct()
    ends = terms.select(F.col("term_id").alias("last_term"))
    spans = terms.select(F.col("term_id").alias("first_term")).join(F.broadcast(ends), F.col("first_term") <= F.col("last_term"))
    covered = sketches.join(F.broadcast(spans), F.col("term_id").between(F.col("first_term"), F.col("last_term")))
    merged = covered.groupBy("first_term", "last_term", "college_id").agg(F.hll_union_agg("students").alias("students"))
    return merged.select("first_term", "last_term", "college_id", F.hll_sketch_estimate("students").cast("double").alias("students_estimate"))
