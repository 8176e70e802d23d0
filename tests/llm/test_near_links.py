"""Groups of near copies stay whole when links that they relied on turn out wrong."""

from __future__ import annotations

import random

import pytest

from supplydesk.llm import near_copies


def plain_groups(texts: list[str], percent: int) -> dict[int, int]:
    sets = [set(zip(t.split(), t.split()[1:])) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return dict(enumerate(group))


@pytest.mark.parametrize("sure_errors", [near_copies.SURE, -2.5])
def test_refuted_links_are_followed_up(spark, sure_errors):
    """With less than 0 standard errors, many pairs that are not linked are relied on at first."""
    draw = random.Random(6)
    words = [f"w{k}" for k in range(500)]
    texts = []
    for _ in range(6):
        base = draw.choices(words, k=100)
        for _ in range(12):
            changed = list(base)
            for at in draw.sample(range(100), draw.choice([1, 3, 4, 5, 6, 7])):
                changed[at] = draw.choice(words)
            texts.append(" ".join(changed))
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    rows = near_copies.near_copies(df, "id", "text", words=2, sure_errors=sure_errors).collect()
    assert {r.id: r.component_id for r in rows} == plain_groups(texts, 80)
