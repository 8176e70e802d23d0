"""The prefix trie against a plain version that looks at every opening of every conversation."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from supplydesk.llm.parentheses import Parentheses
from supplydesk.llm.prefix_trie import prefix_trie
from supplydesk.llm.talks import gather

SCHEMA = "id long, turns array<struct<role: string, text: string>>"


def plain_trie(talks: list[tuple]) -> set[tuple]:
    talks = {i: tuple((r or "", t or "") for r, t in turns or []) for i, turns in talks if i is not None}
    members = {}
    for i, turns in talks.items():
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(i)
    out = set()
    for node, ids in members.items():
        below = [m for m in members if m[:len(node)] == node]
        saved = sum((len(members[m]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", m[-1][1])) for m in below if m)
        leaves = sum(not any(len(x) == len(m) + 1 and x[:-1] == m for x in members) for m in below)
        ends = ",".join(str(i) for i in sorted(ids) if len(talks[i]) == len(node))
        out.add((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
                 sum(len(m) == len(node) + 1 for m in below), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("shard_turns", [1, 7, 500_000])
def test_trie_equals_plain_version_however_it_is_split(spark, shard_turns):
    # Made-up turns of few words, so that openings are shared and whole conversations repeat.
    draw = random.Random(5)
    turn = lambda: (draw.choice(["user", "assistant", None]), draw.choice(["a b", "c", "", None, "a  b\tc"]))
    talks = [(i, [turn() for _ in range(draw.choice([0, 1, 2, 2, 3, 6]))]) for i in range(150)]
    talks += [(i, [("user", "same words"), ("assistant", "as here")]) for i in range(200, 260)]
    talks += [(-5, None), (None, [("user", "without an id")]), (300, [("user", str(k)) for k in range(400)])]
    rows = [tuple(r) for r in prefix_trie(spark.createDataFrame(talks, SCHEMA), "id", "turns", shard_turns).collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == plain_trie(talks)


def test_no_conversations_no_nodes(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA), "id", "turns").count() == 0


def test_gather_orders_turns_and_ignores_other_columns(spark):
    rows = [(1, 2, "user", "later", "x"), (1, None, None, "first", "x"), (1, 2, "user", "later", "x"), (None, 1, "user", "no id", "x")]
    df = spark.createDataFrame(rows, "id long, turn long, role string, text string, turns string")
    (row,) = gather(df, "id", "turn", "role", "text").collect()
    assert [tuple(t) for t in row.turns] == [(None, "", "first"), (2, "user", "later"), (2, "user", "later")]


def test_closing_parentheses_of_a_large_random_tree():
    draw = np.random.default_rng(3)
    bits, open_now = [True], 1
    while open_now:
        bits.append(bool(draw.random() < 0.5) if len(bits) < 40_000 else False)
        open_now += 1 if bits[-1] else -1
        if not open_now and len(bits) < 30_000:
            bits[-1], open_now = True, 2
    stack, closes = [], {}
    for at, bit in enumerate(bits):
        if bit:
            stack.append(at)
        else:
            closes[stack.pop()] = at
    tree = Parentheses(np.array(bits))
    assert tree.find_close(tree.opens).tolist() == [closes[i] for i in tree.opens.tolist()]
