"""The sources behind the cohort reports, read from compact extracts.

``person_record`` holds one row per person with its codes and hours as lists, ``term_record`` one row
per person and term, and ``code_names`` the names of five code tables. Each function gives the rows of
one source table. Rows that repeat a key are copies and count once; entries of a list all count. With ``once``,
an extract has no copies (``of_persons``, ``of_term``), and none are looked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def of_persons(persons: DataFrame, members: DataFrame) -> DataFrame:
    """Person extract rows of the given members (column ``_member``), without copies."""
    return persons.join(members, F.col("pidm") == F.col("_member"), "left_semi").dropDuplicates(["pidm"])


def of_term(terms: DataFrame, members: DataFrame, term: str) -> DataFrame:
    """Term extract rows of the given members in one term, without copies."""
    return terms.filter(F.col("term_code") == term).join(members, F.col("pidm") == F.col("_member"), "left_semi").dropDuplicates(["pidm"])


def gpa_hours(persons: DataFrame, once: bool = False) -> DataFrame:
    """Earned hours by person, level and GPA type."""
    rows = (persons if once else persons.dropDuplicates(["pidm"])).select("pidm", F.explode("gpa_hours").alias("g"))
    return rows.select(
        F.col("pidm").alias("shrlgpa_pidm"),
        F.col("g.gpa_type_ind").alias("shrlgpa_gpa_type_ind"),
        F.col("g.hours_earned").alias("shrlgpa_hours_earned"),
    )


def person_info(persons: DataFrame, once: bool = False) -> DataFrame:
    """Citizenship and ethnicity codes."""
    return (persons if once else persons.dropDuplicates(["pidm"])).select(
        F.col("pidm").alias("spbpers_pidm"), F.col("citz_code").alias("spbpers_citz_code"), F.col("ethn_cde").alias("spbpers_ethn_cde")
    )


def race_rows(persons: DataFrame, once: bool = False) -> DataFrame:
    """One row per race code of a person."""
    return (persons if once else persons.dropDuplicates(["pidm"])).select(F.col("pidm").alias("gorprac_pidm"), F.explode("race_cdes").alias("gorprac_race_cde"))


def supplemental(persons: DataFrame, once: bool = False) -> DataFrame:
    """The first-generation attribute as a row of the supplemental attribute store."""
    return (persons if once else persons.dropDuplicates(["pidm"])).select(
        F.lit("SPBPERS").alias("table_name"),
        F.lit("FIRST_GEN_STUDENT").alias("attribute"),
        "pidm",
        F.lit(1).alias("seq"),
        F.col("first_gen_student").alias("value"),
    )


def headers(terms: DataFrame, once: bool = False) -> DataFrame:
    """Term registration headers: when a person first registered for a term."""
    return (terms if once else terms.dropDuplicates(["pidm", "term_code"])).select(
        F.col("pidm").alias("sfbetrm_pidm"),
        F.col("term_code").alias("sfbetrm_term_code"),
        F.col("initial_reg_date").alias("sfbetrm_initial_reg_date"),
    )


def awards(terms: DataFrame, once: bool = False) -> DataFrame:
    """Aid offers, one row each."""
    rows = (terms if once else terms.dropDuplicates(["pidm", "term_code"])).select("pidm", "term_code", F.explode("aid_offers").alias("o"))
    return rows.select(
        F.col("pidm").alias("rpratrm_pidm"),
        F.col("term_code").alias("rpratrm_period"),
        F.col("o.fund_code").alias("rpratrm_fund_code"),
        F.col("o.offer_amt").alias("rpratrm_offer_amt"),
    )


def blocks(terms: DataFrame, once: bool = False) -> DataFrame:
    """Block schedule assignments, one row each."""
    return (terms if once else terms.dropDuplicates(["pidm", "term_code"])).select(
        F.col("pidm").alias("sfrblpa_pidm"), F.col("term_code").alias("sfrblpa_term_code"), F.explode("blck_codes").alias("sfrblpa_blck_code")
    )


def names(codes: DataFrame, source: str, code: str, description: str, current: str | None = None) -> DataFrame:
    """Current names of one source's codes, in columns named as that source has them."""
    rows = codes.filter((F.col("source") == source) & (F.col("curr_ind") == "Y")).dropDuplicates(["code"])
    columns = [F.col("code").alias(code), F.col("description").alias(description)]
    return rows.select(*columns, *([F.col("curr_ind").alias(current)] if current else []))


def term_starts(codes: DataFrame) -> DataFrame:
    """First day of each current term."""
    rows = codes.filter((F.col("source") == "stvterm") & (F.col("curr_ind") == "Y")).dropDuplicates(["code"])
    return rows.select(F.col("code").alias("term_code"), "start_date")
