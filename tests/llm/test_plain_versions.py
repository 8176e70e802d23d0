"""The address models and the severity model against plain versions that follow their definitions."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from supplydesk.llm import toxicity, url_filter

RULES = {"com/": "allow", "net/": "block"}


def addresses() -> list[str | None]:
    """Addresses made up here: shops under com, casinos under net, both kinds under org, and odd ones."""
    draw = random.Random(4)
    good, bad = ["shop", "garden", "books"], ["casino", "jackpot", "slots"]
    urls: list[str | None] = []
    for end, words in (("com", good), ("net", bad), ("org", good), ("org", bad)):
        urls += [f"https://www.{draw.choice(words)}{draw.choice(words)}.{end}/{draw.choice(words)}/{draw.randrange(99)}"
                 for _ in range(60)]
    return [*urls, urls[0], urls[-1], None, "", "no address", "http://", "https://пример.org/é"]


def plain_scores(decided: dict[str, Counter]) -> dict[str, float]:
    """Mean difference of the two models' log-likelihoods, every context counted by walking over all addresses."""
    order = url_filter.ORDER
    padded = {a: "\n" * order + a + "\n" for a in decided}
    taught = {a: xxhash.xxh64(a.encode(), seed=42).intdigest() for a in decided}
    taught = {a: (h - (h >> 63 << 64)) % url_filter.HELD_OUT != 0 for a, h in taught.items()}
    seen, contexts = Counter(), Counter()
    for a, text in padded.items():
        for side, n in decided[a].items():
            for i in range(order, len(text)):
                for k in range(1, order + 1):
                    seen[side, text[i - k:i + 1]] += n * taught[a]
                    contexts[side, text[i - k:i]] += n * taught[a]

    def chance(side: str, context: str, letter: str) -> float:
        if not context:
            return 1 / 64
        shorter = url_filter.SMOOTHING * chance(side, context[1:], letter)
        return (seen[side, context + letter] + shorter) / (contexts[side, context] + url_filter.SMOOTHING)

    return {a: float(np.mean([math.log(chance("allow", t[i - order:i], t[i]) / chance("block", t[i - order:i], t[i]))
                              for i in range(order, len(t))])) for a, t in padded.items()}


@pytest.mark.parametrize("broadcast_rows, gram_rows", [(500_000, 1_000_000), (0, 20)])
def test_address_scores_follow_their_definition(spark, monkeypatch, broadcast_rows, gram_rows):
    monkeypatch.setattr(url_filter, "GRAM_ROWS", gram_rows)
    urls = addresses()
    df = spark.createDataFrame(list(enumerate(urls)), "i long, u string").withColumnRenamed("i", "n")
    got = url_filter.judge_urls(df, "n", "u", RULES, broadcast_rows).collect()
    assert sorted(r.n for r in got) == list(range(len(urls)))
    decided: dict[str, Counter] = {}
    text = {r.n: "".join("0" if c in "123456789" else c for c in r.host + r.path) for r in got}
    for r in got:
        decided.setdefault(text[r.n], Counter()).update([RULES[r.rule]] if r.rule else [])
    scores = plain_scores(decided)
    assert all(r.score == pytest.approx(scores[text[r.n]], abs=1e-9) for r in got)
    assert all(r.verdict == RULES[r.rule] for r in got if r.rule)
    # Where no rule decides, the score does, and it tells shops from casinos.
    free = [r for r in got if not r.rule]
    assert (min(r.score for r in free if r.verdict == "allow") > max(r.score for r in free if r.verdict == "block"))
    assert {r.verdict for r in free if 120 <= r.n < 180} == {"allow"}
    assert {r.verdict for r in free if 180 <= r.n < 240} == {"block"}


def test_severity_sums_the_chances_of_all_steps():
    """Made-up insults: every word beginning is looked up in every word."""
    beginnings = ["vil", "vile", "vilething", "mean"]
    weights, thresholds = np.array([0.5, 1.0, 2.0, -0.3]), np.array([0.2, 1.5, 4.0])
    telling = toxicity.Telling([b for b in beginnings if len(b) in toxicity.BEGINNINGS])
    model = toxicity.SeverityModel(telling, weights[[0, 1, 3]], thresholds)
    texts = ["Vile VILETHING, meaning vil", "", None, "clean words", "vi me " * 50, "vile " * 5000]
    for text, got in zip(texts, model.severity(texts)):
        words = "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
        total = sum(w * math.log1p(sum(x.startswith(b) for x in words))
                    for b, w in zip(beginnings, weights) if b != "vilething")
        assert got == pytest.approx(sum(1 / (1 + math.exp(t - total)) for t in thresholds))


def test_no_model_near_the_fitted_one_is_likelier():
    draw = np.random.default_rng(3)
    table = draw.poisson(0.7, (400, 3)).astype(float)
    grades = np.searchsorted([1.0, 2.5], table @ [1.0, 0.5, -0.5] + draw.logistic(size=400))
    row, column = np.nonzero(table)
    uses = toxicity.Uses(row, column, table[row, column], *table.shape)
    weights, thresholds = toxicity.fit_cumulative_link(uses, grades, steps=3000)
    assert (np.diff(thresholds) > 0).all()

    def loss(model: np.ndarray) -> float:
        above = 1 / (1 + np.exp(model[3:] - (table @ model[:3])[:, None]))
        edges = np.hstack([np.ones((400, 1)), above, np.zeros((400, 1))])
        at = np.arange(400)
        return (toxicity.RIDGE / 2 * (model[:3] ** 2).sum()
                - np.log(edges[at, grades] - edges[at, grades + 1]).mean())

    fitted = np.concatenate([weights, thresholds])
    for k in range(5):
        for step in (-0.05, 0.05):
            assert loss(fitted) < loss(fitted + step * np.eye(5)[k])
