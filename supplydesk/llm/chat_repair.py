"""Repair of the turn structure of chats, at the least cost.

A whole chat is empty, or an optional system turn and then one or more pairs of a
user's and an assistant's turn.  The grammar is in Chomsky normal form.  Each
nonterminal names the place in that structure before and after a span of
turns, ``X[p, q] -> X[p, r] X[r, q]``, and single turns are kept, given another
role or deleted; empty turns can be inserted around each.  A cell holds, for one
span and nonterminal, the smallest (cost, audit).

As every nonterminal names its places, all ways to split a span give the same
cell, so one split is enough.  Cells are combined bottom-up for spans of 1, 2,
4, ... turns, and the work stays in proportion to the length of a chat.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from supplydesk.llm.tables import small_batches

#: Costs of the edits; a cut-off turn that is not deleted adds its own.
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
#: Places in a chat: at the start, after the system turn, after a user's and after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Where a turn leads, by its place and the initial of its role.
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
#: Places at which a chat may end.
ENDS = (START, ASSISTANT)
NAMES = {USER: "user", ASSISTANT: "assistant"}

SPACE = " \t\n\v\f\r"

#: A cell: the smallest (cost, audit) for each nonterminal (place before, place after).
Cell = dict[tuple[int, int], tuple[int, str]]


def combine(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans together."""
    found: Cell = {}
    for (p, r), (cost, audit) in left.items():
        for q in range(4):
            other = right.get((r, q))
            if other is not None and ((p, q) not in found or cost + other[0] <= found[p, q][0]):
                edits = (cost + other[0], audit + other[1])
                if (p, q) not in found or edits < found[p, q]:
                    found[p, q] = edits
    return found


def _insertions() -> Cell:
    """The cell of a span without turns: nothing, or inserted turns that lead from one place to another."""
    one = {(p, q): (INSERT, "I") for (p, role), q in NEXT.items() if role != "s"}
    closure = {(p, p): (0, "") for p in range(4)}
    while True:
        longer = combine(closure, one)
        grown = {k: min(c for c in (closure.get(k), longer.get(k)) if c) for k in closure | longer}
        if grown == closure:
            return closure
        closure = grown


INSERTIONS = _insertions()


def turn_cell(initial: str, fault: str | None) -> Cell:
    """The cell of one turn, with insertions before and after it."""
    edits: Cell = {(p, p): (DELETE, "D") for p in range(4)}
    if fault not in ("blank", "duplicate"):
        extra = CUT_OFF if fault == "truncated" else 0
        for (p, role), q in NEXT.items():
            if role == initial:
                edits[p, q] = (extra, "K")
            elif role != "s":
                edits[p, q] = min(edits.get((p, q), (REROLE + extra, "R")), (REROLE + extra, "R"))
    return combine(combine(INSERTIONS, edits), INSERTIONS)


def faults_of(turns: list[tuple[str, str]]) -> list[str | None]:
    """The first fault of each turn: blank, duplicate (role and text seen before) or truncated."""
    seen, found = set(), []
    for turn in turns:
        text = turn[1].rstrip(SPACE)
        found.append("blank" if not text else "duplicate" if turn in seen else
                     "truncated" if text[-1] not in ".!?" else None)
        seen.add(turn)
    return found


def cheapest_edits(initials: list[str], faults: list[str | None], known: dict | None = None) -> tuple[int, str]:
    """Cost and audit (K, R, D and I in order) of the cheapest repair; among equals, the first audit in ASCII."""
    known = {} if known is None else known
    cells = []
    for kind in zip(initials, faults):
        if kind not in known:
            known[kind] = turn_cell(*kind)
        cells.append(known[kind])
    while len(cells) > 1:
        pairs = [combine(a, b) for a, b in zip(cells[::2], cells[1::2])]
        cells = pairs + cells[len(pairs) * 2:]
    return min(cells[0][START, end] for end in ENDS if (START, end) in cells[0]) if cells else (0, "")


def edited(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The turns after the edits of ``audit``."""
    left, out, place = iter(turns), [], START
    for edit in audit:
        role, text = (None, "") if edit == "I" else next(left)
        if edit == "D":
            continue
        if edit != "K":
            role = NAMES[ASSISTANT if place == USER else USER]
        place = NEXT[place, role[:1]]
        out.append((role, text))
    return out


def repair(talks: DataFrame, id_col: str, turns_col: str) -> DataFrame:
    """Faults of each conversation, and its turns after the cheapest repair.

    ``talks`` has one row for each conversation, with an array of turns with
    the fields ``turn``, ``role`` and ``text`` in order.  Null roles and texts
    and null arrays count as empty.  Roles count by their first letter.

    Columns: ``id_col``; ``gaps`` (turn numbers missing between the smallest and
    the largest); how many turns are ``blank``, ``duplicate`` and
    ``truncated``, each turn counted for its first fault; ``illegal``
    neighbours by role; ``cost`` and ``audit`` of the repair; and the repaired
    turns.  A conversation without turns has no faults and stays empty.

    Rows are independent; a conversation must fit in a task.
    """
    small_batches(talks.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict = {}
        for batch in batches:
            # Roles come from the data, so kinds of turns are kept for one batch only.
            known.clear()
            rows = [_repaired(turns or [], known) for turns in batch.column(1).to_pylist()]
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=[id_col, *names])

    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired"]
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    kinds = [pa.int64()] * 6 + [pa.string(), pa.list_(turn)]
    ddl = ", ".join(f"{n} long" for n in names[:6]) + ", audit string, repaired array<struct<role: string, text: string>>"
    return talks.select(id_col, turns_col).mapInArrow(run, f"`{id_col}` {talks.schema[id_col].dataType.simpleString()}, {ddl}")


def _repaired(rows: list[dict], known: dict) -> tuple:
    turns = [(r["role"] or "", r["text"] or "") for r in rows]
    numbers = {r["turn"] for r in rows} - {None}
    faults, initials = faults_of(turns), [role[:1] for role, _ in turns]
    illegal = sum(pair not in (("s", "u"), ("u", "a"), ("a", "u")) for pair in zip(initials, initials[1:]))
    cost, audit = cheapest_edits(initials, faults, known)
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *(faults.count(kind) for kind in ("blank", "duplicate", "truncated")), illegal, cost, audit,
            [{"role": role, "text": text} for role, text in edited(turns, audit)])
