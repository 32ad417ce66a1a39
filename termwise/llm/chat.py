"""Formatting conversations as training windows of a limited number of tokens.

Prefix sums of the turns' tokens choose spans of whole turns. Every window repeats the system turn and as much
of the latest history as its own limit allows, then goes on with new turns. The loss covers the text of new
assistant turns only, so a repeated answer is read but not learned twice.
"""

from __future__ import annotations

import bisect
import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from termwise.llm.turns import batched_rows, conversations, in_order

# A turn is OPEN, role, line end, text, CLOSE. Inside roles and texts a backslash is doubled and one
# parts the mark's first character from the rest, so a mark stands only where the template puts it.
OPEN, CLOSE = "<turn>", "</turn>\n"
LEARNED_ROLE = "assistant"


def count_tokens(text: str) -> int:
    """Words, and marks other than white space one by one: near the count of common tokenizers, and the same everywhere."""
    return len(re.findall(r"\w+|[^\w\s]", text))


@dataclass(frozen=True)
class WindowPlan:
    """Limits of a window in tokens: all of it, and the history that it repeats. ``count`` counts a text's tokens."""

    tokens: int = 512
    history: int = 128
    turn_marks: int = 4
    count: Callable[[str], int] = count_tokens


def escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<turn>", "<\\turn>").replace("</turn>", "<\\/turn>")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text, flags=re.DOTALL)


def _formatted(role: str, text: str) -> tuple[str, int]:
    """A turn in the template, and where its text begins."""
    head = OPEN + escape(role).replace("\n", "\\n") + "\n"
    return head + escape(text) + CLOSE, len(head)


def windows(turns: Iterator[tuple[str, str]], plan: WindowPlan) -> Iterator[tuple[list[tuple[str, str]], int, int]]:
    """(turns of a window, how many of them are repeated, its tokens) for the (role, text) turns of a conversation.

    Every turn is new in exactly one window. A window exceeds the limit only if the system turn and a
    single new turn do. Holds the turns of one window and its history at a time.
    """
    system: list[tuple[str, str]] = []
    fixed, held, ends, new = 0, [], [0], 0  # ends: tokens up to each held turn; held[new:] are new
    first = True

    def window() -> tuple[list[tuple[str, str]], int, int]:
        lead = [] if first else system
        return lead + held, len(lead) + new, (0 if first else fixed) + ends[-1] - ends[0]

    for role, text in turns:
        size = plan.count(text) + plan.turn_marks
        if first and not held and role == "system":
            system, fixed = [(role, text)], size
        elif len(held) > (len(system) if first else new) and (0 if first else fixed) + ends[-1] - ends[0] + size > plan.tokens:
            yield window()
            # The latest turns that fit both the limit of history and the room that the next turn leaves.
            room = min(plan.history, plan.tokens - fixed - size)
            keep = bisect.bisect_left(ends, ends[-1] - max(room, 0))
            if first and system:
                keep = max(keep, 1)  # the system turn leads every later window by itself
            held, ends, first = held[keep:], ends[keep:], False
            new = len(held)
        held.append((role, text))
        ends.append(ends[-1] + size)
    if held:
        yield window()


WINDOWS = pa.schema(
    [("conv_id", pa.int64()), ("window", pa.int64()), ("tokens", pa.int64()), ("new_from", pa.int64())]
    + [("loss", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("text", pa.string())]
)
WINDOWS_SQL = "conv_id long, window long, tokens long, new_from long, loss array<struct<start: long, end: long>>, text string"


def _rendered(conv_id: int, turns: Iterator[tuple[str, str]], plan: WindowPlan) -> Iterator[tuple]:
    for number, (shown, repeated, tokens) in enumerate(windows(turns, plan)):
        parts, at, loss, new_from = [], 0, [], 0
        for place, (role, text) in enumerate(shown):
            if place == repeated:
                new_from = at
            turn, begin = _formatted(role, text)
            if place >= repeated and role == LEARNED_ROLE:
                loss.append({"start": at + begin, "end": at + len(turn) - len(CLOSE)})
            parts.append(turn)
            at += len(turn)
        yield conv_id, number, tokens, new_from, loss, "".join(parts)


def format_conversations(rows: DataFrame, plan: WindowPlan = WindowPlan()) -> DataFrame:
    """Conversations given as (conv_id, turn, role, text), formatted as windows for training.

    Rows are read by turn, nulls first, equal turns by role and text; repeated rows count as turns, other columns
    are left out. Null roles and texts count as empty. A first turn of the system leads every window.
    Gives conv_id, window (from 0), tokens, new_from (where new turns begin in the text), loss (spans of text
    to learn, in characters) and text. Turns are never cut, so one longer than the limit has a longer window.
    A conversation's windows stand together and in order. An empty table gives an empty one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = (
            window
            for conv_id, turns in conversations(batches)
            for window in _rendered(conv_id, ((role or "", text or "") for _, _, role, text in turns), plan)
        )
        return batched_rows(made, WINDOWS, text=5)

    return in_order(rows).mapInArrow(run, WINDOWS_SQL)


def read_turns(text: str, begin: int = 0) -> Iterator[tuple[str, str]]:
    """The (role, text) turns that a formatted text holds from a place on."""
    while begin < len(text):
        line = text.index("\n", begin)
        end = text.index(CLOSE, line)
        yield unescape(text[begin + len(OPEN) : line]), unescape(text[line + 1 : end])
        begin = end + len(CLOSE)


READ_BACK = pa.schema(
    [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64())]
    + [("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]
)
READ_BACK_SQL = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def _read_back(conv_id: int, made: Iterator[tuple]) -> tuple:
    turns, learned, n_turns, loss_chars, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
    for _, _, _, new_from, loss, text in made:
        chars += len(text)
        for role, said in read_turns(text, new_from):
            turns.update(f"{role}\n{said}\n".encode())
            n_turns += 1
        for span in loss:
            said = unescape(text[span["start"] : span["end"]])
            learned.update(said.encode())
            loss_chars += len(said)
    return conv_id, n_turns, turns.hexdigest(), loss_chars, learned.hexdigest(), chars


def read_back(formatted: DataFrame) -> DataFrame:
    """What a reader of the windows gets of each conversation: its turns and its learned text, as counts and checksums.

    ``turns_sha256`` covers role and text of every new turn, each ended by a line end, ``loss_sha256`` the text under
    the loss. Reads the windows as ``format_conversations`` orders them, without a shuffle.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return batched_rows((_read_back(conv_id, rows) for conv_id, rows in conversations(batches)), READ_BACK, text=2)

    return formatted.mapInArrow(run, READ_BACK_SQL)
