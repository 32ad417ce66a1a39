"""Typed loads: every row lands exactly once, reruns replace, quarantines keep the raw text."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from oracle import data_dir
from termwise.sources.loads import load_registrations, load_test_scores, read_registration_load
from termwise.sources.tables import read_latest, read_table, save_table


def test_registration_load_partitions_and_replaces(spark):
    root = data_dir("odd")
    out = tempfile.mkdtemp(prefix="run-load-")
    total = read_table(spark, root, "sfrstcr").count()
    for _ in range(2):
        valid, quarantined = load_registrations(spark, root, out)
        assert valid.count() + quarantined.count() == total
    assert quarantined.filter("sfrstcr_rsts_code IN ('RE','RW','AU','WL','DD','DW','WD','CN')").count() == 0
    assert read_latest(spark, os.path.join(out, "sfrstcr")).count() == total
    again_valid, again_quarantined = read_registration_load(spark, out)
    assert again_valid.count() == valid.count() and again_quarantined.count() == quarantined.count()
    assert again_valid.columns == valid.columns
    runs = sorted(os.listdir(os.path.join(out, "sfrstcr.runs")))
    assert len(runs) == 2
    parts = os.listdir(os.path.join(out, "sfrstcr.runs", runs[-1], "load_status=valid"))
    assert any(p.startswith("sfrstcr_term_code=") for p in parts)


def test_an_unfinished_run_is_never_read(spark):
    base = f"{tempfile.mkdtemp(prefix='run-table-')}/numbers"
    for n in (5, 3):
        assert save_table(spark.range(n), base).count() == n
        assert read_latest(spark, base).count() == n
    broken = spark.range(9).select(F.when(F.col("id") == 8, F.raise_error(F.lit("stopped for the test"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="stopped for the test"):
        save_table(broken, base)
    assert read_latest(spark, base).count() == 3


def test_test_score_load_quarantines_unreadable_text(spark):
    root = data_dir("odd")
    typed, quarantined = load_test_scores(spark, root, tempfile.mkdtemp(prefix="run-load-"))
    assert typed.count() == read_table(spark, root, "sortest").count()
    bad = {r["sortest_test_score"] for r in quarantined.collect()}
    assert "NS" in bad and all(v.strip() for v in bad)


def test_cohort_jobs_use_optional_sources_when_present(spark):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from termwise import jobs

    root = data_dir("sf0.001")
    site = tempfile.mkdtemp(prefix="run-site-")
    for name in ("sfrstcr", "stvrsts", "ssbsect", "sgbstdn", "sprhold", "stvhldd", "shrtmcm", "student_term_level"):
        os.symlink(os.path.join(root, f"{name}.parquet"), os.path.join(site, f"{name}.parquet"))
    members = [r["student_pidm"] for r in jobs.cohort_credit_load(spark, root).collect()]
    # Made-up identity rows for the test: one current row per cohort member.
    ident = pa.table({
        "spriden_pidm": pa.array(members, pa.int64()),
        "spriden_id": [f"T{p}" for p in members],
        "spriden_first_name": ["Test"] * len(members),
        "spriden_last_name": ["Person"] * len(members),
        "spriden_change_ind": pa.array([None] * len(members), pa.string()),
    })
    pq.write_table(ident, os.path.join(site, "spriden.parquet"))
    rows = jobs.incoming_cohort_profile_corrected(spark, site).collect()
    assert len(rows) == len(members)
    assert {r["student_id"] for r in rows} == {f"T{p}" for p in members}
    assert all(r["first_name"] == "Test" for r in rows)
    assert all(r["stvterm_desc"] is not None for r in rows) and all(r["race_desc"] == "Unknown" for r in rows)


def test_command_line_lists_every_job():
    from termwise import jobs
    from termwise.__main__ import job_names

    names = job_names()
    assert {"enrollment_roster", "incoming_cohort_profile", "registration_stream_credit_load", "cohort_retention"} <= set(names)
    assert "build_roster" not in names and "cohort_inputs" not in names
    assert all(callable(getattr(jobs, n)) for n in names)
