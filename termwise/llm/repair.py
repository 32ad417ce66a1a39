"""Repairing the structure of conversations at the least cost.

A conversation should hold an optional system turn, then user and assistant turns by turns, ending with the
assistant; or nothing. Each row is kept, given another role or deleted, and empty turns may be inserted. The
cheapest edits are a shortest path through a graph whose nodes are (rows read, last role), and every edge weighs
one integer. Its high digits are the cost. Its low digits spell the edit's letters at the row's own place, two
digits a row, padded with a zero at the end: so the least integer is the cheapest repair, and of equally cheap ones
that whose letters come first in ASCII order.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import pickle
import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from termwise.llm.turns import batched_rows, conversations, in_order

# Octal digits of the letters; 0 pads.
DELETE, INSERT, KEEP, REROLE = 1, 2, 3, 4
SPELL = str.maketrans({"0": "", "1": "D", "2": "I", "3": "K", "4": "R"})
COST = {"D": 3, "I": 2, "K": 0, "R": 2}
# What was read last. From each state, the roles that may follow and the state they lead to.
START, SYSTEM, USER, ASSISTANT, END = range(5)
FOLLOWS = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
LEGAL_PAIRS = ("su", "ua", "au")
# A conversation may stop when it is empty or answered; a last question gets an empty answer.
STOP = ((START, END, 0, 0), (ASSISTANT, END, 0, 0), (USER, END, COST["I"], INSERT * 8))
BLANKS = " \t\n\v\f\r"
# Rows whose digits one integer holds; longer conversations carry on with the ranks of their open paths.
BLOCK_ROWS = 128
HELD_BYTES = 16 << 20


@functools.cache
def edges(role: str, fault: str | None) -> tuple[tuple[int, int, int, int], ...]:
    """(from, to, cost, two letter digits) of every way to treat a row, the best one of each two states.

    At most one turn is inserted before a row: two in a row always cost more than leaving them out.
    """
    best: dict[tuple[int, int], tuple[int, int]] = {}
    extra = int(fault == "truncated")
    for state in (START, SYSTEM, USER, ASSISTANT):
        starts = [(state, 0, 0)] + [(step[state], COST["I"], INSERT * 8) for step in (FOLLOWS["u"], FOLLOWS["a"]) if state in step]
        for at, paid, inserted in starts:
            ways = [(at, COST["D"], DELETE)]
            if fault not in ("blank", "duplicate"):
                ways += [(FOLLOWS[role][at], extra, KEEP)] if at in FOLLOWS.get(role, ()) else []
                ways += [(FOLLOWS[r][at], COST["R"] + extra, REROLE) for r in "ua" if at in FOLLOWS[r]]
            for to, cost, letter in ways:
                way = (paid + cost, inserted + letter if inserted else letter * 8)
                best[state, to] = min(best.get((state, to), way), way)
    return tuple((a, b, cost, digits) for (a, b), (cost, digits) in best.items())


def cheapest(rows: Iterable[tuple[str, str | None]]) -> str:
    """The letters of the cheapest edits for rows given as (role's first letter, fault).

    Time and memory grow in proportion to the rows: after each block, the low digits of the open paths
    are replaced by their rank, which orders the paths alike.
    """
    steps = itertools.chain((edges(role, fault) for role, fault in rows), [STOP])
    costs, order, past = {START: 0}, [START], []
    while END not in costs:
        block = list(itertools.islice(steps, BLOCK_ROWS))
        shift = 6 * len(block)
        weights = {state: (costs[state] << 6 | rank) << shift for rank, state in enumerate(order)}
        for place, ways in enumerate(block, 1):
            reached: dict[int, int] = {}
            for start, to, cost, digits in ways:
                if start in weights:
                    weight = weights[start] + (cost << shift + 6) + (digits << shift - 6 * place)
                    if to not in reached or weight < reached[to]:
                        reached[to] = weight
            weights = reached
        low = {state: weight & (1 << shift + 6) - 1 for state, weight in weights.items()}
        past.append((order, len(block), low))
        costs = {state: weight >> shift + 6 for state, weight in weights.items()}
        order = sorted(low, key=low.get)
    state, letters = END, []
    for order, size, low in reversed(past):
        letters.append(f"{low[state] & (1 << 6 * size) - 1:0{2 * size}o}".translate(SPELL))
        state = order[low[state] >> 6 * size]
    return "".join(reversed(letters))


def first_letter(role: str) -> str:
    return role[:1] if role[:1] in FOLLOWS else ""


def _repaired(conv_id: int, rows: Iterator[tuple]) -> Iterator[tuple]:
    """All edits of one conversation in order. Its texts wait in a file of the task's own if they are long."""
    seen, kinds = set(), []
    with tempfile.SpooledTemporaryFile(max_size=HELD_BYTES) as held:
        for _, turn, role, text in rows:
            role, text = role or "", text or ""
            said = text.rstrip(BLANKS)
            mark = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
            fault = "blank" if not said else "duplicate" if mark in seen else None if said[-1] in ".!?" else "truncated"
            seen.add(mark)
            kinds.append((first_letter(role), fault))
            pickle.dump((turn, role, text), held)
        held.seek(0)
        faults, state = iter(kinds), START
        for step, edit in enumerate(cheapest(kinds)):
            if edit == "I":
                turn, old, text, fault = None, None, "", None
            else:
                (turn, old, text), (_, fault) = pickle.load(held), next(faults)
            role = old
            if edit in "IR":
                role = "assistant" if state == USER else "user"
            if edit != "D":
                state = FOLLOWS[role[:1]][state]
            yield conv_id, step, edit, fault, turn, old, role, text


EDITS = pa.schema(
    [("conv_id", pa.int64()), ("step", pa.int64()), ("edit", pa.string()), ("fault", pa.string()), ("turn", pa.int64())]
    + [("old_role", pa.string()), ("role", pa.string()), ("text", pa.string())]
)
EDITS_SQL = "conv_id long, step long, edit string, fault string, turn long, old_role string, role string, text string"


def repair(rows: DataFrame) -> DataFrame:
    """The cheapest repair of every conversation, as one row per edit in order.

    ``rows`` (conv_id, turn, role, text) are read by turn, nulls first, equal turns by role and text; other
    columns are left out. Null roles and texts count as empty, and rows of a null conv_id are one
    conversation. A row's ``fault`` is ``blank``, ``duplicate`` (role and text as earlier in the conversation),
    ``truncated`` (its last character ends no sentence) or null. ``edit`` is K (kept, free), R (new role, 2), D
    (deleted, 3; always for the first two faults) or I (an empty turn inserted, 2); a truncated row that stays
    costs 1 more. The repaired conversation is the rows whose edit isn't D, with ``role`` and ``text``.
    An empty table gives an empty one. A conversation's edits stand together, in order of ``step``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edits = (edit for conv_id, turns in conversations(batches) for edit in _repaired(conv_id, turns))
        return batched_rows(edits, EDITS, text=7)

    return in_order(rows).mapInArrow(run, EDITS_SQL)


REPORT = pa.schema(
    [("conv_id", pa.int64())]
    + [(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    + [("audit", pa.string()), ("repaired_sha256", pa.string())]
)
REPORT_SQL = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def _report(conv_id: int, edits: Iterator[tuple]) -> tuple:
    counts, turns, distinct, illegal, cost, audit = {"blank": 0, "duplicate": 0, "truncated": 0}, [], 0, 0, 0, []
    digest, before, empty = hashlib.sha256(), None, True
    for _, _, edit, fault, turn, old, role, text in edits:
        audit.append(edit)
        cost += COST[edit] + (fault == "truncated" and edit != "D")
        if edit != "I":
            if fault:
                counts[fault] += 1
            illegal += before is not None and before + old[:1] not in LEGAL_PAIRS
            before = old[:1]
            if turn is not None and (not turns or turn != turns[-1]):
                turns, distinct = [turns[0] if turns else turn, turn], distinct + 1
        if edit != "D":
            digest.update(f"{'' if empty else chr(10)}{role}:{text}".encode())
            empty = False
    gaps = turns[1] - turns[0] + 1 - distinct if turns else 0
    return conv_id, gaps, *counts.values(), illegal, cost, "".join(audit), digest.hexdigest()


def repair_report(edits: DataFrame) -> DataFrame:
    """One row per conversation of what ``repair`` gave: faults, missing turn numbers, cost, letters and a checksum.

    ``gaps`` counts turn numbers missing between the first and the last, ``illegal`` neighbours that may not
    follow each other, both before the repair. ``repaired_sha256`` is taken over the repaired
    turns, each as role:text, with line ends between. Reads ``edits`` as ``repair`` orders them, without a shuffle.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return batched_rows((_report(conv_id, rows) for conv_id, rows in conversations(batches)), REPORT, text=7)

    return edits.mapInArrow(run, REPORT_SQL)
