"""People entered more than once under different person keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termwise.operators.components import connected
from termwise.plans.cohort import current_identity
from termwise.sources.tables import materialize

EDITS = 2
NAMES_PER_TASK = 10_000


def _shortened(name: Column) -> Column:
    """All texts that leave out one character of ``name``."""
    return F.transform(F.sequence(F.lit(1), F.greatest(F.length(name), F.lit(1))), lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substr(name, i + 1)))


def deletion_variants(name: Column) -> Column:
    """``name`` and what is left of it without one or two of its characters.

    Two names within two edits of each other always have one of these in common: an inserted
    character is left out on one side, a replaced one on both.
    """
    once = _shortened(name)
    return F.array_distinct(F.concat(F.array(name), once, F.flatten(F.transform(once, _shortened))))


def duplicate_people(identity: DataFrame, students: DataFrame) -> DataFrame:
    """Groups of persons with a common birth date and names within two edits, directly or through others.

    Names are compared without regard to case. People who share birth date and name are one candidate, linked to the
    least key. Only candidates that share a birth date and a deletion variant of their names are compared, so a birth date
    that very many people have (an unknown one, say) brings together just those with nearly equal names.
    """
    names = current_identity(identity).filter(F.col("first_name").isNotNull() & F.col("last_name").isNotNull())
    names = names.select(F.col("spriden_pidm").alias("pidm"), F.lower(F.concat_ws(" ", "first_name", "last_name")).alias("name"))
    births = students.filter(F.col("birth_date").isNotNull()).select(F.col("sis_system_id").alias("pidm"), "birth_date")
    # Without the merge hints, Spark may take these sides for small enough to send whole through the driver: it sizes a
    # table by its compressed files, and exploded rows by the names they come from.
    people = materialize(names.hint("merge").join(births, "pidm").distinct())
    known = materialize(people.groupBy("birth_date", "name").agg(F.min("pidm").alias("least")))

    # A name has about a hundred variants, so names are dealt to more tasks than their size asks for. Variants travel
    # once, as hashes; nearly all belong to one candidate and go in the first, fixed-width aggregate.
    tasks = max(known.sparkSession.sparkContext.defaultParallelism, known.count() // NAMES_PER_TASK)
    codes = F.transform(deletion_variants(F.col("name")), lambda v: F.xxhash64("birth_date", v))
    variants = known.repartition(tasks, "birth_date", "name").select("least", F.explode(codes).alias("code")).repartition(tasks, "code")
    shared = variants.groupBy("code").agg(F.min("least").alias("_a"), F.max("least").alias("_b")).filter("_a <> _b").select("code")
    near = variants.hint("merge").join(shared, "code").groupBy("code").agg(F.collect_set("least").alias("_all"))
    pairs = near.select(F.explode("_all").alias("a"), "_all").select("a", F.explode("_all").alias("b")).filter("a < b").distinct()
    pairs = pairs.hint("merge").join(known.select("birth_date", F.col("least").alias("a"), F.col("name").alias("name_a")), "a")
    pairs = pairs.hint("merge").join(known.select("birth_date", F.col("least").alias("b"), F.col("name").alias("name_b")), ["birth_date", "b"])
    links = pairs.filter(F.levenshtein("name_a", "name_b", EDITS) >= 0).select("a", "b")
    same = people.join(known, ["birth_date", "name"]).select(F.col("pidm").alias("a"), F.col("least").alias("b"))
    groups = materialize(connected(links.unionByName(same).filter("a <> b")))
    sizes = groups.groupBy("root").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "root").select(F.col("node").alias("pidm"), F.col("root").alias("group_id"), "group_size")
