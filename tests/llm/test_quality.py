"""The quality classifier on texts made up here, judged on texts it has not seen."""

from __future__ import annotations

import random

import numpy as np

from supplydesk.llm import quality

SYLLABLES = ["ka", "lo", "mi", "ru", "te", "san", "vel", "dom"]


def made_up(seed: int, good: bool) -> str:
    """Prose of made-up words, or the same shouted or stuttered."""
    draw = random.Random(seed)
    words = ["".join(draw.choices(SYLLABLES, k=draw.randrange(1, 4))) for _ in range(draw.randrange(8, 60))]
    if good:
        return " ".join(words) + "."
    return " ".join(w.upper() + "!!" for w in words) if seed % 2 else " ".join(f"{w} {w} {w}" for w in words)


def test_scores_hold_for_unseen_texts_and_odd_rows(spark):
    texts = [(i, made_up(i, i % 4 > 0)) for i in range(600)]
    odd = [(1000, None), (1001, ""), (1002, " \n"), (1003, "x"), (1004, "ab" * 700_000), (1005, "word " * 300_000), (None, made_up(1, True))]
    docs = spark.createDataFrame([(i, t, 5.0, "x") for i, t in texts + odd], "id long, text string, score double, label string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(400)] + [(5, 1), (None, 0), (6, None), (1000, 0)],
                                   "id long, good int")
    model = quality.fit(docs, labels, "id", "text", "good", fit_texts=150)
    rows = quality.score(docs, "id", "text", model, accept_from=0.3).collect()
    assert len(rows) == len(texts) + len(odd)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    unseen = [r for r in rows if r.id is not None and 400 <= r.id < 600]
    assert np.mean([r.predicted == (r.id % 4 > 0) for r in unseen]) > 0.95
    by_id = {r.id: r.score for r in rows}
    assert by_id[1000] == by_id[1001] == by_id[1002]


def test_without_labels_or_texts(spark):
    docs = spark.createDataFrame([(1, "a b")], "id long, text string")
    none = spark.createDataFrame([], "id long, good int")
    model = quality.fit(docs, none, "id", "text", "good")
    assert [r.score for r in quality.score(docs, "id", "text", model).collect()] == [0.0]
    assert quality.score(docs.limit(0), "id", "text", model).count() == 0
    elsewhere = spark.createDataFrame([(7, 1)], "id long, good int")
    assert quality.fit(docs, elsewhere, "id", "text", "good").classes == []


def test_features_stay_inside_words_and_texts():
    one, two = "kalo  ru\nru", "mi"
    places, owners = quality.features_of([one, None, two])
    alone = [sorted(quality.features_of([t])[0].tolist()) for t in (one, None, two)]
    assert [sorted(places[owners == k].tolist()) for k in range(3)] == alone
    assert alone[1] == [] and quality.REPEATED in alone[0]
    # " kalo ": 4, 3 and 2 n-grams; " ru ": 2 and 1, twice; three words and two pairs.
    assert len(alone[0]) == 9 + 6 + 5
