"""Properties: brute-force equivalence, byte budgets, partition invariance and plan shape."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from oracle import data_dir
from termwise import jobs
from termwise.operators.joins import asof_join
from termwise.operators.lists import ListSpec, ordered_lists

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

terms = st.sampled_from(["201920", "201940", "202020", "202040", "202120"])


@SETTINGS
@given(
    probes=st.lists(st.tuples(st.integers(1, 3), terms), min_size=1, max_size=8),
    history=st.lists(st.tuples(st.integers(1, 3), terms, st.sampled_from(["a", "b"])), max_size=10),
)
def test_asof_join_equals_brute_force(spark, probes, history):
    p = spark.createDataFrame(probes, "k long, at string")
    h = spark.createDataFrame(history, "hk long, eff string, v string") if history else spark.createDataFrame([], "hk long, eff string, v string")
    got = sorted((r["k"], r["at"], r["eff"], r["v"]) for r in asof_join(p, h, "k", "at", "hk", "eff").collect())
    want = []
    for k, at in probes:
        effs = [e for hk, e, _ in history if hk == k and e <= at]
        if effs:
            best = max(effs)
            want += [(k, at, e, v) for hk, e, v in history if hk == k and e == best]
    assert got == sorted(want)


def reference_truncate(values, max_bytes, sep=", ", mark="..."):
    full = sep.join(values)
    if len(full.encode()) <= max_bytes:
        return full or None
    kept = []
    for v in values:
        if len(sep.join(kept + [v]).encode()) + len((sep + mark).encode()) <= max_bytes:
            kept.append(v)
        else:
            break
    return sep.join(kept + [mark]) if kept else mark


@SETTINGS
@given(
    values=st.lists(st.text(alphabet="abcé漢 ", min_size=1, max_size=6), min_size=1, max_size=30),
    max_bytes=st.integers(5, 60),
)
def test_truncated_list_matches_reference_and_budget(spark, values, max_bytes):
    rows = [(1, f"{i:03d}", v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "k int, o string, v string")
    out = ordered_lists(df, ["k"], F.col("v"), [ListSpec("l", F.lit(True), (F.col("o"),), max_bytes)])
    got = out.collect()[0]["l"]
    assert got == reference_truncate(values, max_bytes)
    assert len(got.encode()) <= max(max_bytes, 3)


def test_results_do_not_depend_on_partitioning(spark):
    root = data_dir("sf0.001")
    a = jobs.prior_course_lists(spark, root)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = jobs.prior_course_lists(spark, root)
        assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def test_plans_have_no_cross_products_or_python(spark):
    root = data_dir("sf0.001")
    for name in ("enrollment_roster_corrected", "registered_course_lists", "record_in_force", "prior_course_lists_all_terms",
                 "active_holds_series", "admission_index", "cohort_course_lists"):
        df = getattr(jobs, name)(spark, root) if name != "enrollment_roster_corrected" else jobs.build_roster(spark, root)
        text = plan_text(df)
        assert not any(f in text for f in FORBIDDEN), (name, text)


def test_filters_reach_the_scan(spark):
    root = data_dir("sf0.001")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        text = plan_text(jobs.enrolled_person_terms(spark, root))
        assert "GreaterThanOrEqual(sfrstcr_term_code,2012)" in text and "LessThan(sfrstcr_term_code,2022)" in text
        assert "EqualTo(sfrstcr_levl_code,UG)" in text
        roster = plan_text(jobs.build_roster(spark, root))
        assert "GreaterThanOrEqual(term_id,201540)" in roster and "EqualTo(is_registered,true)" in roster
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_sections_are_broadcast(spark):
    text = plan_text(jobs.registered_course_lists(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in text


def test_small_side_falls_back_beyond_its_bound(spark):
    from termwise.operators.joins import small_side

    big = spark.range(10).withColumnRenamed("id", "k")
    side = spark.range(5).withColumnRenamed("id", "k")
    assert "BroadcastHashJoin" in plan_text(big.join(small_side(side, max_rows=5), "k"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" not in plan_text(big.join(small_side(side, max_rows=4), "k"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_broadcast_check_bounds_bytes_too(spark):
    from termwise.operators.joins import is_small

    wide = spark.createDataFrame([(i, "x" * 1000) for i in range(10)], "k long, note string")
    assert is_small(wide, max_rows=10, max_bytes=20_000)
    assert not is_small(wide, max_rows=10, max_bytes=5_000)
    assert not is_small(wide, max_rows=9)


@SETTINGS
@given(
    rows=st.lists(
        st.tuples(st.integers(1, 3), st.sampled_from(["A", "B", None]), st.sampled_from(["1010", "2010", None]),
                  st.sampled_from(["x", "yy", "zé", None]), st.integers(1, 3)),
        max_size=25,
    ),
    budget=st.integers(5, 40),
)
def test_ordered_lists_match_python(spark, rows, budget):
    df = spark.createDataFrame(rows, "g int, cat string, numb string, v string, w int")
    specs = [
        ListSpec("a", F.col("cat") == "A", (F.col("numb"),)),
        ListSpec("ab", F.col("cat").isin("A", "B"), (), budget, weight=F.col("w")),
    ]
    got = {r["g"]: (r["a"], r["ab"]) for r in ordered_lists(df, ["g"], F.col("v"), specs).collect()}

    def key_nulls_first(x):
        return (x is not None, x or "")

    want = {}
    for g in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == g]
        a = sorted(((r[2], r[3]) for r in mine if r[1] == "A" and r[3] is not None),
                   key=lambda t: (key_nulls_first(t[0]), t[1].encode()))
        ab = sorted((r[3] for r in mine for _ in range(r[4]) if r[1] in ("A", "B") and r[3] is not None), key=str.encode)
        want[g] = (", ".join(v for _, v in a) or None, reference_truncate(ab, budget) if ab else None)
    assert got == want
