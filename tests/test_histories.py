"""Hold periods, departures, course orders, exam slots, headcounts, record versions and duplicates: hand-worked
cases on rows made up for the tests, and brute-force versions over whole tables."""

import collections
import datetime as dt
import itertools
import os
import re
import tempfile

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from helpers import table
from oracle import data_dir
from termwise import jobs
from termwise.operators import intervals
from termwise.operators import components
from termwise.operators.components import connected
from termwise.plans import careers, changes, duplicates, headcount, planning
from termwise.sources.tables import read_table
from termwise.streaming import holds as hold_streams
from termwise.streaming import registrations as streams

DAY = lambda d, m=1: dt.datetime(2021, m, d)
TYPES = [
    {"stvhldd_code": "RG", "stvhldd_desc": "Unpaid fee", "stvhldd_reg_hold_ind": "Y", "stvhldd_grad_hold_ind": "N"},
    {"stvhldd_code": "BO", "stvhldd_desc": "Conduct", "stvhldd_reg_hold_ind": "Y", "stvhldd_grad_hold_ind": "Y"},
    {"stvhldd_code": "NO", "stvhldd_desc": "Note", "stvhldd_reg_hold_ind": "N", "stvhldd_grad_hold_ind": None},
]


def hold(pidm, code, start, end, release="N"):
    return {"sprhold_pidm": pidm, "sprhold_hldd_code": code, "sprhold_release_ind": release, "sprhold_from_date": start, "sprhold_to_date": end}


# ---------------------------------------------------------------- holds


def made_holds(spark):
    rows = [
        hold(1, "RG", DAY(1), DAY(5)), hold(1, "RG", DAY(1), DAY(5)), hold(1, "BO", DAY(5), DAY(9)),  # share one instant
        hold(1, "RG", DAY(9) + dt.timedelta(microseconds=1), DAY(12)),  # a gap for registration, however short
        hold(1, "RG", DAY(2), DAY(3)), hold(1, "NO", DAY(1), DAY(30)), hold(1, "RG", DAY(20), None), hold(1, "RG", DAY(25), DAY(24)),
        hold(2, "BO", DAY(4), DAY(4)), hold(2, "RG", DAY(1), DAY(2), release="Y"), hold(2, "XX", DAY(1), DAY(2)),
        hold(3, "RG", dt.datetime(2019, 5, 1), dt.datetime(2099, 12, 31)), hold(3, "BO", DAY(1), DAY(2)),
    ]
    return table(spark, "sprhold", rows), table(spark, "stvhldd", TYPES)


def test_running_folds_equal_plain_ones(spark):
    rng = np.random.default_rng(1)
    rows = [(int(k), int(i), int(v)) for i, (k, v) in enumerate(zip(rng.integers(0, 3, 200), rng.integers(-9, 9, 200)))]
    df = spark.createDataFrame(rows, "k int, i int, v int")
    part = F.floor(F.col("i") / 7)
    totals = intervals.running(df, ["k"], "i", part, "v", "total", fold=F.sum)
    out = intervals.running(totals, ["k"], "i", part, "v", "before", current=False).collect()
    assert len(out) == 200
    for r in out:
        past = [v for k, i, v in rows if k == r["k"] and i < r["i"]]
        assert r["total"] == sum(past) + r["v"] and r["before"] == max(past, default=None)


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_stream_of_holds_and_registrations_resumes(spark, folder):
    root, source, work = data_dir(folder), tempfile.mkdtemp(prefix="run-src-"), tempfile.mkdtemp(prefix="run-out-")
    parts = {}
    for name in ("sfrstcr", "sprhold"):
        os.mkdir(f"{source}/{name}")
        rows = pq.read_table(f"{root}/{name}.parquet")
        parts[name] = [rows.slice(0, rows.num_rows // 2), rows.slice(rows.num_rows // 2)]
    statuses, types = read_table(spark, root, "stvrsts"), read_table(spark, root, "stvhldd")

    def run():
        regs, held = (streams.registration_stream(spark, f"{source}/{t}", table=t) for t in ("sfrstcr", "sprhold"))
        found = hold_streams.registrations_under_hold(regs, statuses, held, types)
        hold_streams.start_registrations_under_hold(found, f"{work}/out", f"{work}/ck").awaitTermination()

    # Late holds meet early registrations and the other way round; the last run finds nothing new.
    for name, i in (("sfrstcr", 0), ("sprhold", 1), ("sprhold", 0), ("sfrstcr", 1), (None, 0)):
        if name:
            pq.write_table(parts[name][i], f"{source}/{name}/{i}.parquet")
        run()
    got = [tuple(r) for r in spark.read.parquet(f"{work}/out").collect()]
    batch = hold_streams.registrations_under_hold(read_table(spark, root, "sfrstcr"), statuses, read_table(spark, root, "sprhold"), types)
    assert got and len(got) == len(set(got)) and sorted(got) == sorted(map(tuple, batch.collect()))


# ---------------------------------------------------------------- careers


def test_time_to_departure_by_hand(spark):
    # Terms 201940, 202020, 202040 (the newest). Ann left at once, Bo after 202020, Cy is enrolled; Di entered last.
    members = spark.createDataFrame([("201940", 1), ("201940", 2), ("201940", 3), ("202040", 4)], "term_code string, student_pidm long")
    rows = [("201940", 1), ("201940", 2), ("202020", 2), ("201940", 3), ("202040", 3), ("202040", 4), ("202020", 9)]
    enrolled = spark.createDataFrame([(t, p, "Y") for t, p in rows] + [("202120", 1, "WL")], "sfrstcr_term_code string, sfrstcr_pidm long, stvrsts_incl_sect_enrl string")
    got = {(r["entering_class"], r["terms_since_entry"]): (r["at_risk"], r["departed"], round(r["still_enrolled_share"], 9)) for r in careers.time_to_departure(members, enrolled).collect()}
    one = {0: (3, 1, round(2 / 3, 9)), 1: (2, 1, round(1 / 3, 9))}
    assert got == {(c, k): v for c in ("201940", "all") for k, v in one.items()}


def test_share_still_enrolled_is_the_plain_share_of_each_class(spark, data_root):
    root = f"{data_root}/sf0.01"
    last = collections.defaultdict(str)
    for r in jobs.enrolled_courses(spark, root).filter("stvrsts_incl_sect_enrl = 'Y'").select("sfrstcr_term_code", "sfrstcr_pidm").distinct().collect():
        last[r[1]] = max(last[r[1]], r[0])
    terms = sorted(r[0] for r in jobs.enrolled_courses(spark, root).filter("stvrsts_incl_sect_enrl = 'Y'").select("sfrstcr_term_code").distinct().collect())
    classes = collections.defaultdict(list)
    for r in jobs.entering_cohorts_all_terms(spark, root).collect():
        classes[r["term_code"]].append(last[r["student_pidm"]])
    rows = [r for r in jobs.time_to_departure(spark, root).collect() if r["entering_class"] != "all"]
    assert len(rows) > 50
    for r in rows:
        at = terms[terms.index(r["entering_class"]) + r["terms_since_entry"]]
        mine = classes[r["entering_class"]]
        assert r["at_risk"] == sum(t >= at for t in mine) and r["departed"] == sum(t == at for t in mine)
        assert r["still_enrolled_share"] == pytest.approx(sum(t > at for t in mine) / len(mine))


def test_course_sequences_equal_full_enumeration(spark):
    rng = np.random.default_rng(5)
    rows = {(int(p), f"20{t:02d}", f"C{int(min(rng.integers(0, 7), rng.integers(0, 7)))}") for p in range(60) for t in range(5) for _ in range(rng.integers(0, 3))}
    taken = spark.createDataFrame([*rows, *list(rows)[:20], (1, "2001", None)], "sfrstcr_pidm long, sfrstcr_term_code string, course_code string")
    by_person = collections.defaultdict(lambda: collections.defaultdict(set))
    for p, t, c in rows:
        by_person[p][t].add(c)
    plain = collections.Counter()
    for terms in by_person.values():
        found = set()
        for size in range(2, 6):
            for chosen in itertools.combinations(sorted(terms), size):
                found |= set(itertools.product(*[terms[t] for t in chosen]))
        plain.update(found)
    for share, least in ((0.1, 5), (0.01, 8)):
        enough = max(least, share * len(by_person))
        want = sorted((" > ".join(s), len(s), n) for s, n in plain.items() if n >= enough)
        got = sorted(map(tuple, careers.course_sequences(taken, share, least).collect()))
        assert got == want and {len(s) for s, n in plain.items() if n >= enough} >= {2, 3}
    assert careers.course_sequences(taken.limit(0)).count() == 0


def check_slots(pairs, slots):
    """The laws of an exam timetable, for conflicting (term, a, b) and slots by (term, course)."""
    near = collections.defaultdict(set)
    for t, a, b in pairs:
        assert slots[t, a] != slots[t, b]
        near[t, a].add(slots[t, b])
        near[t, b].add(slots[t, a])
    for key, slot in slots.items():
        assert slot >= 1 and set(range(1, slot)) <= near[key]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_no_student_has_two_exams_at_once(spark, folder):
    root = data_dir(folder)
    pairs = [(r["term_code"], r["course_a"], r["course_b"]) for r in jobs.course_overlap(spark, root).collect()]
    rows = jobs.exam_slots(spark, root).collect()
    slots = {(r["term_code"], r["course_code"]): r["slot"] for r in rows}
    assert len(slots) == len(rows)
    check_slots(pairs, slots)
    taken = planning.courses_taken(*[read_table(spark, root, t) for t in ("sfrstcr", "stvrsts", "ssbsect")])
    counts = taken.groupBy("sfrstcr_term_code", "course_code").agg(F.count_distinct("sfrstcr_pidm").alias("n")).collect()
    assert {(r["term_code"], r["course_code"], r["students"]) for r in rows} == {tuple(r) for r in counts}
    regs = read_table(spark, root, "sfrstcr")
    again = planning.exam_slots(regs.union(regs).orderBy(F.rand(3)), read_table(spark, root, "stvrsts"), read_table(spark, root, "ssbsect"))
    assert {tuple(r) for r in again.collect()} == {tuple(r) for r in rows}


# ---------------------------------------------------------------- headcounts


def fact(student, term, college="SC", major="Biology", level="UG", **more):
    row = {"student_id": student, "term_id": term, "level_id": level, "term_desc": "T", "is_registered": True, "primary_major_campus_id": "A01"}
    return row | {"primary_major_college_id": college, "primary_major_desc": major} | more


def test_headcount_levels_by_hand(spark):
    rows = [fact("D1", "201840"), fact("D1", "201840", "NS", level="GR"), fact("D1", "201840", "BU", "Finance", level="CE"), fact("D2", "201840", None, None),
            fact("D1", "201920"), fact("D3", "201920", is_registered=None), fact("D4", "201920", primary_major_campus_id="XXX")]
    got = {tuple(r) for r in headcount.headcount_all_levels(table(spark, "student_term_level", rows)).collect()}
    assert got == {
        ("major", "201840", "SC", "Biology", 1), ("major", "201840", "BU", "Finance", 1), ("major", "201840", None, None, 1), ("major", "201920", "SC", "Biology", 1),
        ("college", "201840", "SC", None, 1), ("college", "201840", "BU", None, 1), ("college", "201840", None, None, 1), ("college", "201920", "SC", None, 1),
        ("term", "201840", None, None, 2), ("term", "201920", None, None, 1), ("all", None, None, None, 2),
    }
    assert headcount.headcount_all_levels(table(spark, "student_term_level", [])).count() == 0


def test_merged_sketches_stay_near_exact_counts(spark, data_root):
    root = f"{data_root}/sf0.1"
    seen = collections.defaultdict(lambda: collections.defaultdict(set))
    for r in headcount._counted(read_table(spark, root, "student_term_level"), jobs.DEFAULT).distinct().collect():
        seen[r["college_id"]][r["term_id"]].add(r["student_id"])
    terms = sorted({t for by_term in seen.values() for t in by_term})
    exact = {}
    for first, last in itertools.combinations_with_replacement(terms, 2):
        for college, by_term in seen.items():
            students = set().union(*[s for t, s in by_term.items() if first <= t <= last])
            if students:
                exact[first, last, college] = len(students)
    got = {tuple(r)[:3]: r["students_estimate"] for r in jobs.headcount_sketches(spark, root).collect()}
    assert got.keys() == exact.keys() and all(abs(got[k] - n) <= 0.05 * n for k, n in exact.items())


# ---------------------------------------------------------------- record versions


def test_merging_extracts_term_by_term_equals_one_build(spark, data_root):
    facts = read_table(spark, f"{data_root}/sf0.001", "student_term_level")
    whole = sorted(map(str, changes.record_versions(facts).collect()))
    base = f"{tempfile.mkdtemp(prefix='run-table-')}/versions"
    changes.save_table(changes.record_versions(facts.filter("term_id < '202120'")), base)
    for terms in ("term_id >= '202120' AND term_id < '202220'", "term_id >= '202220'", "term_id = '202040'", "term_id >= '202220'"):
        merged = changes.merge_extracts(spark, facts.filter(terms), base)
    assert sorted(map(str, merged.collect())) == whole


def test_record_versions_by_hand(spark):
    rows = [fact("D1", "201840", residency_code="R"), fact("D1", "201920", residency_code="R"), fact("D1", "202020", residency_code=None),
            fact("D1", "202020", residency_code=None), fact("D1", "202040", "NS", residency_code="R"), fact("D2", "201840")]
    got = [tuple(r)[2:5] for r in changes.record_versions(table(spark, "student_term_level", rows)).orderBy("student_id", "valid_from").collect()]
    assert got == [("201840", "202020", None), ("202020", "202040", "residency_code"), ("202040", None, "residency_code, primary_major_college_id"), ("201840", None, None)]


# ---------------------------------------------------------------- duplicate people


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def plain_duplicates(names, births):
    """Groups by comparing all pairs of (key, name) and (key, birth date) rows."""
    keys, dates = {p for p, _ in names}, collections.defaultdict(set)
    for p, d in births:
        dates[p].add(d)
    root = {p: p for p in keys}
    for (p, a), (q, b) in itertools.combinations(sorted(names), 2):
        if p != q and dates[p] & dates[q] and edits(a.lower(), b.lower()) <= 2:
            old, new = max(root[p], root[q]), min(root[p], root[q])
            root = {k: new if r == old else r for k, r in root.items()}
    sizes = collections.Counter(root.values())
    return {(p, r, sizes[r]) for p, r in root.items() if sizes[r] > 1}


def test_duplicates_equal_comparing_all_pairs(spark):
    rng = np.random.default_rng(9)
    letters = list("abé ")
    names, births = [], []
    for p in range(150):
        if p % 3 and names:
            name = list(names[rng.integers(0, len(names))][1])
            for _ in range(rng.integers(0, 4)):
                at = int(rng.integers(0, len(name) + 1))
                name[at : at + int(rng.integers(0, 2))] = [str(rng.choice(letters))] * int(rng.integers(0, 2))
            name = "".join(name)
        else:
            name = "".join(rng.choice(letters, rng.integers(1, 12)))
        first, last = name[: len(name) // 2], name[len(name) // 2 :]
        names.append((p, f"{first} {last}"))
        births.append((p, dt.date(2000, 1, 1 + int(rng.integers(0, 4)))))
    people = [{"spriden_pidm": p, "spriden_id": f"D{p}", "spriden_first_name": n.split(" ", 1)[0], "spriden_last_name": n.split(" ", 1)[1]} for p, n in names]
    people += [people[0], {"spriden_pidm": 900, "spriden_id": "D900", "spriden_first_name": None, "spriden_last_name": "a"}]
    people += [{"spriden_pidm": 901, "spriden_id": "D901", "spriden_first_name": "a", "spriden_last_name": "b", "spriden_change_ind": "N"}]
    students = [{"student_id": f"D{p}", "sis_system_id": p, "birth_date": d} for p, d in births + [(900, None), (901, births[0][1])]]
    got = duplicates.duplicate_people(table(spark, "spriden", people), table(spark, "student", students)).collect()
    want = plain_duplicates(names, births)
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 20


def test_duplicates_never_broadcast_exploded_names(spark, monkeypatch):
    # Made-up people: each name has a neighbour one edit away.
    people = [{"spriden_pidm": p, "spriden_id": f"D{p}", "spriden_first_name": "Ann" + "e" * (p % 2), "spriden_last_name": chr(97 + p // 2) * 5} for p in range(40)]
    students = [{"student_id": f"D{p}", "sis_system_id": p, "birth_date": dt.date(2000, 1, 1)} for p in range(40)]
    plans = []

    def spy(edges):
        edges.collect()
        plans.append(edges._jdf.queryExecution().executedPlan().toString())
        return connected(edges)

    monkeypatch.setattr(duplicates, "connected", spy)
    got = duplicates.duplicate_people(table(spark, "spriden", people), table(spark, "student", students)).collect()
    assert {tuple(r) for r in got} == {(p, p - p % 2, 2) for p in range(40)}
    within, exploded = None, 0
    for line in plans[0].splitlines():
        depth = re.match(r"[\s:+-]*", line).end()
        within = None if within is not None and depth <= within else within
        within = depth if within is None and "BroadcastExchange" in line else within
        exploded += "Generate explode" in line
        assert within is None or "Generate explode" not in line
    assert exploded


def test_edit_distance_in_common_variants(spark):
    pairs = [("ann lee", "ann lee"), ("ann lee", "anna le"), ("ann lee", "nan lee"), ("a", ""), ("ab", ""), ("abcd", "xbcy")]
    df = spark.createDataFrame(pairs, "a string, b string")
    shared = df.select(F.arrays_overlap(duplicates.deletion_variants(F.col("a")), duplicates.deletion_variants(F.col("b")))).collect()
    assert all(r[0] for r in shared)


def test_components_of_a_long_chain(spark):
    edges = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(spark.createDataFrame([(90, 91), (5, 5)], "a long, b long"))
    got = {r["node"]: r["root"] for r in connected(edges).collect()}
    assert got == {**{n: 0 for n in range(41)}, 90: 90, 91: 90}


def test_components_plan_their_edges_once(spark, monkeypatch):
    plans = []
    store = components.materialize
    monkeypatch.setattr(components, "materialize", lambda df: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or store(df))
    edges = spark.range(6).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r["root"] for r in connected(edges.union(edges.select("b", "a"))).collect()} == {0}
    assert sum(p.count("Range (") for p in plans) == 2


def test_course_sequences_store_only_what_extends_a_listed_one(spark, monkeypatch):
    # Everyone takes A, then B, and then two courses in an order of their own, which few share.
    rows = [(p, f"20{t}", c) for p in range(40) for t, c in ((10, "A"), (20, "B"), (30, f"C{p % 8}"), (40, f"C{p // 8}"), (50, "B"))]
    taken = spark.createDataFrame(rows, "sfrstcr_pidm long, sfrstcr_term_code string, course_code string")
    stored, store = [], careers.materialize
    monkeypatch.setattr(careers, "materialize", lambda df: stored.append(store(df)) or stored[-1])
    got = {r["sequence"]: r["students"] for r in careers.course_sequences(taken, 0.5).collect()}
    assert got == {"A > B": 40, "B > B": 40, "A > B > B": 40}
    assert max(df.count() for df in stored) <= len(rows)
