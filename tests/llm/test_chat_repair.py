"""Repair of chats against a search through all edits.  The turns are made up for the tests."""

from __future__ import annotations

import heapq
import itertools
import random
import re

from supplydesk.llm import chat_repair


def plain_repair(initials: list[str], faults: list[str | None]) -> tuple[int, str]:
    """The cheapest edits, found by trying them in order of (cost, audit)."""
    queue = [(0, "", 0, "")]
    while queue:
        cost, audit, at, roles = heapq.heappop(queue)
        if at == len(initials) and re.fullmatch(r"(s?(ua)+)?", roles):
            return cost, audit
        if not re.fullmatch(r"s?(ua)*u?", roles):
            continue
        if len(roles) < 2 * len(initials) + 3:
            for role in "ua":
                heapq.heappush(queue, (cost + 5, audit + "I", at, roles + role))
        if at < len(initials):
            heapq.heappush(queue, (cost + 2, audit + "D", at + 1, roles))
            if faults[at] not in ("blank", "duplicate"):
                more = cost + 5 * (faults[at] == "truncated")
                heapq.heappush(queue, (more, audit + "K", at + 1, roles + (initials[at] or "?")))
                for role in "ua":
                    heapq.heappush(queue, (more + 1, audit + "R", at + 1, roles + role))
    raise AssertionError("no repair found")


def test_cheapest_edits_equal_full_search():
    kinds = list(itertools.product("suat", [None, "blank", "truncated"])) + [("", None)]
    short = [c for n in range(3) for c in itertools.product(kinds, repeat=n)]
    draw = random.Random(2)
    longer = [[draw.choice(kinds) for _ in range(draw.randrange(3, 7))] for _ in range(300)]
    for chat in [*short, *longer]:
        initials, faults = [c[0] for c in chat], [c[1] for c in chat]
        assert chat_repair.cheapest_edits(initials, faults) == plain_repair(initials, faults), chat


def test_repairs_of_whole_conversations(spark):
    turn = lambda n, role, text: {"turn": n, "role": role, "text": text}
    talks = [
        (1, [turn(0, "system", "Be brief."), turn(1, "user", "Hi."), turn(4, "assistant", "Hello!")]),
        (2, [turn(None, "user", "One."), turn(1, "user", "One."), turn(1, "user", " \n"), turn(2, "assistant", "cut of")]),
        (3, []), (4, None), (5, [turn(1, None, None)]),
        (6, [turn(0, "user", "First question?"), turn(1, "user", "Second question?")]),
        (None, [turn(i, "assistant" if i % 2 else "user", f"{i}.") for i in range(20_000)]),
    ]
    df = spark.createDataFrame([(*t, "x") for t in talks],
                               "id long, turns array<struct<turn: long, role: string, text: string>>, audit string")
    got = {r.id: r for r in chat_repair.repair(df, "id", "turns").collect()}
    figures = lambda i: tuple(got[i])[1:8]
    texts = lambda i: [tuple(t) for t in got[i].repaired]
    assert figures(1) == (2, 0, 0, 0, 0, 0, "KKK")
    # What is left of the second chat is one user turn: deleting it costs less than an added reply.
    assert figures(2) == (0, 1, 1, 1, 2, 8, "DDDD") and texts(2) == []
    assert figures(3) == figures(4) == (0, 0, 0, 0, 0, 0, "") and texts(3) == []
    assert figures(5) == (0, 1, 0, 0, 0, 2, "D")
    assert figures(6) == (0, 0, 0, 0, 1, 1, "KR")
    assert texts(6) == [("user", "First question?"), ("assistant", "Second question?")]
    assert got[None].cost == 0 and len(got[None].repaired) == 20_000
