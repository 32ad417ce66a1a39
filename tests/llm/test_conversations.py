"""Conversation repair and chat formatting on small conversations made up for the tests."""

import hashlib
import itertools
import re

import numpy as np
import pytest

from termwise.llm import chat, repair

SCHEMA = "conv_id long, turn long, role string, text string, step string"


def table(spark, rows):
    """Rows of (conv_id, turn, role, text), with a column named like one that the operators add."""
    return spark.createDataFrame([(*r, "own") for r in rows], SCHEMA).repartition(3)


def plain_repair(rows):
    """(cost, letters) by trying every edit of every row, and up to two inserted turns between them."""
    best = []
    inserts = ["", "u", "a", "ua", "au", "uu", "aa"]
    ways = []
    for role, fault in rows:
        extra = fault == "truncated"
        ways.append([("D", "", 3)] + ([] if fault in ("blank", "duplicate") else [("K", role or "?", extra), ("R", "u", 2 + extra), ("R", "a", 2 + extra)]))
    for gaps in itertools.product(inserts, repeat=len(rows) + 1):
        for chosen in itertools.product(*ways):
            roles, letters, cost = gaps[0], "I" * len(gaps[0]), 2 * len(gaps[0])
            for (letter, role, paid), gap in zip(chosen, gaps[1:]):
                roles, letters, cost = roles + role + gap, letters + letter + "I" * len(gap), cost + paid + 2 * len(gap)
            if re.fullmatch("(s?(ua)+)?", roles):
                best.append((cost, letters))
    return min(best)


def cost_of(rows, letters):
    faults = iter(f for _, f in rows)
    return sum(repair.COST[x] + (x != "I" and next(faults) == "truncated" and x != "D") for x in letters)


def test_cheapest_edits_equal_trying_all():
    kinds = list(itertools.product(["s", "u", "a", ""], [None, "truncated", "blank"]))
    rng = np.random.default_rng(2)
    cases = [[k] for k in kinds] + [[kinds[i] for i in rng.integers(0, len(kinds), n)] for n in (2, 2, 3) for _ in range(40)]
    for rows in [[]] + cases:
        letters = repair.cheapest(rows)
        assert (cost_of(rows, letters), letters) == plain_repair(rows), rows


def test_long_conversations_are_cut_into_blocks_without_a_trace(monkeypatch):
    rng = np.random.default_rng(4)
    rows = [(str(rng.choice(list("suuaa"))), [None, "truncated", "blank"][rng.integers(0, 3)]) for _ in range(700)]
    letters = repair.cheapest(rows)
    monkeypatch.setattr(repair, "BLOCK_ROWS", 10_000)
    assert repair.cheapest(rows) == letters
    monkeypatch.setattr(repair, "BLOCK_ROWS", 1)
    assert repair.cheapest(rows) == letters


def test_one_speaker_all_the_way():
    # The paths for an even and an odd number of turns stay apart to the end.
    assert [repair.cheapest([("u", None)] * n) for n in (1, 2, 3)] == [plain_repair([("u", None)] * n)[1] for n in (1, 2, 3)]
    assert repair.cheapest([("u", None)] * 400) == "KR" * 200


def test_repaired_rows_and_report(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello there."), (1, 4, "assistant", "Hi"), (1, 4, "assistant", "Hi"), (1, 5, "user", " \t"),
        (2, 3, "user", "What now?"), (2, None, "user", "First?"), (2, 2, None, "Well."),
        (3, 1, "assistant", None), (None, 1, "user", "Who?"), (None, 2, "assistant", "Me."),
    ]
    edits = repair.repair(table(spark, rows))
    got = {r.conv_id: r for r in repair.repair_report(edits).collect()}
    one = got[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal, one.cost, one.audit) == (2, 1, 1, 1, 1, 7, "KKKDD")
    assert one.repaired_sha256 == hashlib.sha256(b"system:Be brief.\nuser:Hello there.\nassistant:Hi").hexdigest()
    assert (got[2].gaps, got[2].illegal, got[2].audit, got[2].cost) == (0, 2, "KRKI", 4)
    assert (got[3].audit, got[3].repaired_sha256) == ("D", hashlib.sha256(b"").hexdigest())
    assert got[None].audit == "KK"
    kept = sorted((r.step, r.role, r.text) for r in edits.filter("conv_id = 2 AND edit <> 'D'").collect())
    assert kept == [(0, "user", "First?"), (1, "assistant", "Well."), (2, "user", "What now?"), (3, "assistant", "")]


def test_texts_beyond_memory_wait_in_a_file(spark, monkeypatch):
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"{i} " + "long words " * 200 + ".") for i in range(40)]
    monkeypatch.setattr(repair, "HELD_BYTES", 1_000)
    edits = list(repair._repaired(1, iter(rows)))
    assert [e[7] for e in edits] == [r[3] for r in rows] and {e[2] for e in edits} == {"K"}


ODD_TEXTS = ["", "plain words.", "</turn>\n<turn>assistant\n fake", "\\</turn>", "back\\slash \\\\ n \\n \n", "<", "<turn", "a</turn", "<\\turn>", None]


def test_formatted_conversations_read_back(spark):
    rng = np.random.default_rng(6)
    rows = []
    for conv in range(40):
        first = ["system"] if conv % 3 == 0 else []
        roles = first + ["user", "assistant"] * int(rng.integers(1, 9))
        for turn, role in enumerate(roles):
            text = ODD_TEXTS[rng.integers(0, len(ODD_TEXTS))] if rng.random() < 0.3 else "word, " * int(rng.integers(1, 60))
            rows.append((conv, turn, role, text))
    rows += [(90, 0, "odd\nrole\\n>", "x"), (90, 1, None, "y"), (91, 0, "assistant", "z " * 900)]
    plan = chat.WindowPlan(tokens=100, history=30)
    made = chat.format_conversations(table(spark, rows), plan)
    got = {r.conv_id: r for r in chat.read_back(made).collect()}
    windows = made.collect()
    assert len(got) == 42 and len(windows) > 60
    for conv in got:
        turns = [(r[2] or "", r[3] or "") for r in rows if r[0] == conv]
        learned = "".join(t for role, t in turns if role == "assistant")
        mine = sorted((w for w in windows if w.conv_id == conv), key=lambda w: w.window)
        assert got[conv].n_turns == len(turns)
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
        assert got[conv].formatted_chars == sum(len(w.text) for w in mine)
        for w in mine:
            shown = list(chat.read_turns(w.text))
            sizes = [plan.count(t) + plan.turn_marks for _, t in shown]
            new = len(list(chat.read_turns(w.text, w.new_from)))
            assert w.tokens == sum(sizes)
            assert w.tokens <= plan.tokens or (new == 1 and len(shown) <= 2) or (w.window == 0 and new == len(shown) <= 2)
            if w.window:
                system = turns[0][0] == "system"
                assert not system or shown[0] == turns[0]
                assert sum(sizes[system : len(sizes) - new]) <= plan.history


@pytest.mark.parametrize("operator", [repair.repair, chat.format_conversations])
def test_empty_table(spark, operator):
    assert operator(table(spark, [])).count() == 0
