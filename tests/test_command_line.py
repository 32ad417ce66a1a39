import datetime as dt

import pytest

from termwise import jobs
from termwise.__main__ import job_names, parse_rules
from termwise.config import DEFAULT


def test_rules_are_read_from_text():
    rules = parse_rules(["target_term=202040", "as_of=2020-09-15", "full_time_credits=9", "corrected=true"])
    assert (rules.target_term, rules.as_of, rules.full_time_credits, rules.corrected) == ("202040", dt.datetime(2020, 9, 15), 9, True)
    assert parse_rules([]) == DEFAULT
    for wrong in ("no_such_rule=1", "college_codes=x", "full_time_credits=many", "target_term=199040"):
        with pytest.raises(ValueError):
            parse_rules([wrong])


def test_jobs_take_rules_for_another_term(spark, data_root):
    assert {"entering_cohort", "incoming_cohort_profile", "active_holds", "pell_award_flag"} <= set(job_names())
    folder = f"{data_root}/sf0.001"
    every = jobs.entering_cohorts_all_terms(spark, folder).groupBy("term_code").count().collect()
    sizes = {r["term_code"]: r["count"] for r in every}
    for term in ("202040", "202140"):
        assert jobs.entering_cohort(spark, folder, parse_rules([f"target_term={term}"])).count() == sizes.get(term, 0)


def test_retention_is_unknown_until_the_next_fall_is_loaded(spark, data_root):
    rows = jobs.cohort_retention(spark, f"{data_root}/sf0.001").collect()
    terms = {r[0] for r in jobs.enrolled_courses(spark, f"{data_root}/sf0.001").select("sfrstcr_term_code").distinct().collect()}
    assert rows
    for r in rows:
        loaded = str(int(r["cohort_term"]) + 100) in terms
        assert (r["retained"] is not None) == (r["retention_rate"] is not None) == loaded
