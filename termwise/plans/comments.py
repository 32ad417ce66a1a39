"""Transcript comments: AP credit notes cut to course and score."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termwise.config import DEFAULT, Rules
from termwise.functions.text import cut_text
from termwise.operators.lists import ListSpec, ordered_lists


def ap_comment_rows(comments: DataFrame, rules: Rules = DEFAULT) -> DataFrame:
    """Comments containing the AP pattern (case-sensitive), cut by the fixed-offset rule.

    ``'Credit by AP Biology test score - 4'`` gives ``'AP Biology 4'``. The
    pattern also matches words such as ``APPEAL``; a comment shorter than the
    offset gives NULL.
    """
    c = F.col("shrtmcm_comment")
    return comments.filter(c.contains(rules.ap_pattern)).select(
        "shrtmcm_pidm", "shrtmcm_seq_no", cut_text(c, rules.ap_start, rules.ap_remove).alias("ap_text")
    )


def ap_credit_list(comments: DataFrame, rules: Rules = DEFAULT) -> DataFrame:
    """Per person with an AP comment: the cut texts joined with ', ' in ascending order."""
    rows = ap_comment_rows(comments, rules)
    return ordered_lists(rows, ["shrtmcm_pidm"], F.col("ap_text"), [ListSpec("ap_courses", F.lit(True))])
