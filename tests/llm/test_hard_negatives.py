"""Hard negatives and their tree against comparing all rows, on vectors made up for the tests."""

import numpy as np
import pytest

from termwise.llm import gnat, hard_negatives as mining


def plain(rows, anchors, plan):
    out = []
    for anchor, label, codes in anchors:
        scored = sorted((-sum(a * b for a, b in zip(codes, other)), i, l) for i, l, other in rows if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][: plan.positives]:
            fits = [s for s in scored if s[2] != label and plan.least_percent * -score <= 100 * -s[0] <= plan.most_percent * -score]
            out += [(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(fits[: plan.negatives], 1)]
    return sorted(out)


def vectors(count, width, seed, spread=60):
    """Made-up clusters with repeated vectors and ties."""
    rng = np.random.default_rng(seed)
    centres = rng.integers(-spread, spread, (8, width))
    out = centres[rng.integers(0, 8, count)] + rng.integers(-20, 20, (count, width))
    out[: count // 8] = out[0]
    return out


@pytest.mark.parametrize("same_label", [True, False])
def test_tree_search_equals_a_full_scan(same_label):
    rows = vectors(3000, 6, 1)
    labels = np.arange(3000) % 4
    tree = gnat.Gnat(np.arange(3000), labels, rows)
    assert tree.root.children is not None
    own = np.arange(0, 3000, 97)
    low, high = np.full(len(own), 500), np.full(len(own), 9000)
    query, row, score = tree.search(gnat.Windows(rows[own], own, labels[own], low, high), 4, same_label)
    for q, i in enumerate(own):
        product = rows @ rows[i]
        fits = [j for j in np.lexsort((np.arange(3000), -product)) if j != i and (labels[j] == labels[i]) == same_label and 500 <= product[j] <= 9000]
        assert row[query == q].tolist() == fits[:4] and score[query == q].tolist() == product[fits[:4]].tolist()


def test_tree_leaves_out_far_subtrees():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(16, 8)) * 900
    rows = np.round(centres[np.arange(4000) % 16] + rng.normal(size=(4000, 8)) * 5).astype(np.int64)
    tree = gnat.Gnat(np.arange(4000), np.zeros(4000, np.int64), rows)
    scanned = []
    search = gnat._Search(tree, gnat.Windows(rows[:1], np.array([0]), np.array([0]), np.array([-np.inf]), np.array([np.inf])), 3, True)
    scan = search._scan
    search._scan = lambda found, queries: (scanned.append(len(found)), scan(found, queries))
    search.result()
    assert sum(scanned) < 2000


def test_negatives_equal_comparing_all_rows(spark, monkeypatch):
    monkeypatch.setattr(mining, "TREE_ROWS", 150)
    monkeypatch.setattr(mining, "ANCHOR_ROWS", 20)
    codes = vectors(500, 5, 7)
    rows = [(i, i % 5, [int(c) for c in v]) for i, v in enumerate(codes)]
    odd = [(None, 1, [1] * 5), (600, None, [1] * 5), (601, 1, None), (602, 1, [1, None]), (603, 2, []), (604, 3, [9]), (3, 3, [int(c) for c in codes[3]])]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, label int, codes array<long>, rank string")
    anchors = table.filter("vec_id % 10 = 0 OR vec_id = 604")
    usable = rows + [odd[4], odd[5], odd[6]]
    plan = mining.NegativePlan()
    got = sorted(tuple(r) for r in mining.hard_negatives(table, anchors, plan).collect())
    assert got == plain(usable, [r for r in usable if r[0] % 10 == 0 or r[0] == 604], plan) and len(got) > 100


def test_no_anchors_or_rows(spark):
    none = spark.createDataFrame([], "vec_id long, label int, codes array<long>")
    assert mining.hard_negatives(none, none).count() == 0
    alone = spark.createDataFrame([(0, 1, [3, 4])], none.schema)
    assert mining.hard_negatives(alone, alone).count() == 0
