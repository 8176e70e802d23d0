"""Severity of toxic language, by cumulative-link ordinal regression.

One weight for each telling word beginning serves all steps of the severity scale; the
steps differ only in their thresholds, which are ordered.  The probability of
exceeding step ``k`` is the logistic function of the weighted beginnings less
threshold ``k``, and the sum of these probabilities is the expected severity.
"""

from __future__ import annotations

import dataclasses
import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplydesk.llm.tables import small_batches, stored

#: Labelled texts that the model is fitted on, at most: those with the smallest hashes of their id.
FIT_TEXTS = 10_000
#: Lengths of the word beginnings that are features: words are inflected and compounded.
BEGINNINGS = range(3, 9)
#: Evidence (G statistic) that each telling beginning in the model needs.
MIN_EVIDENCE = 15.0
#: Severity grades: 0 for clean texts, the others split toxic ones by how many telling words they have.
GRADES = 4
#: Texts are rejected from this expected severity on.
REJECT_FROM = 0.5
#: Strength of the pull of all weights towards 0, and steps of the fit.
RIDGE, STEPS = 1e-4, 600

_WORD = re.compile(r"\w+")


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


class Telling:
    """Finds telling word beginnings in texts."""

    def __init__(self, beginnings: list[str]):
        self.place = {b: i for i, b in enumerate(beginnings)}
        self._heads = {b[:BEGINNINGS[0]] for b in beginnings}

    def uses(self, text: str | None) -> tuple[Counter[int], int]:
        """How often each beginning occurs, by its place, and how many words have one."""
        found: Counter[int] = Counter()
        words, heads, size = 0, self._heads, BEGINNINGS[0]
        for word in words_of(text):
            if word[:size] in heads:
                own = {self.place[word[:n]] for n in BEGINNINGS if word[:n] in self.place}
                found.update(own)
                words += bool(own)
        return found, words


@dataclasses.dataclass(frozen=True)
class SeverityModel:
    """A weight for each telling beginning, and an ascending threshold for each grade above 0."""

    telling: Telling
    weights: np.ndarray
    thresholds: np.ndarray

    def severity(self, texts: list[str | None]) -> np.ndarray:
        """Expected severity of each text: 0 up to the number of thresholds."""
        weights = self.weights.tolist()
        sums = np.array([sum(weights[i] * math.log1p(n) for i, n in self.telling.uses(t)[0].items())
                         for t in texts], float)
        return _logistic(sums[:, None] - self.thresholds).sum(1)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


@dataclasses.dataclass(frozen=True)
class Uses:
    """A sparse table of texts and features: ``amount[k]`` is what text ``row[k]`` has of feature ``column[k]``."""

    row: np.ndarray
    column: np.ndarray
    amount: np.ndarray
    rows: int
    columns: int

    def weighted(self, weights: np.ndarray) -> np.ndarray:
        """For each text, the weighted sum of its features."""
        return np.bincount(self.row, self.amount * weights[self.column], self.rows)

    def summed(self, of_rows: np.ndarray) -> np.ndarray:
        """For each feature, the weighted sum over the texts."""
        return np.bincount(self.column, self.amount * of_rows[self.row], self.columns)


def fit_cumulative_link(features: Uses, grades: np.ndarray, steps: int = STEPS,
                        ridge: float = RIDGE) -> tuple[np.ndarray, np.ndarray]:
    """Shared weights and ascending thresholds that make the grades likeliest.

    ``grades`` are 0, 1, ...; every grade up to the largest should occur.  The
    thresholds are a first one plus positive gaps, so they stay in order.
    """
    levels = int(grades.max())
    shares = [np.clip((grades > k).mean(), 1e-6, 1 - 1e-6) for k in range(levels)]
    cuts = np.log(1 / np.array(shares) - 1)
    start = np.concatenate([np.zeros(features.columns), cuts[:1], np.log(np.maximum(np.diff(cuts), 0.01))])
    now, mean, square = start.copy(), np.zeros_like(start), np.zeros_like(start)
    rows = np.arange(len(grades))
    for step in range(1, steps + 1):
        weights, gaps = now[:features.columns], np.exp(now[features.columns + 1:])
        thresholds = now[features.columns] + np.concatenate([[0], np.cumsum(gaps)])
        above = _logistic(features.weighted(weights)[:, None] - thresholds)
        edges = np.concatenate([np.ones((len(rows), 1)), above, np.zeros((len(rows), 1))], 1)
        chance = np.maximum(edges[rows, grades] - edges[rows, grades + 1], 1e-12)
        slope = edges * (1 - edges)
        upper, lower = slope[rows, grades] / chance, slope[rows, grades + 1] / chance
        by_threshold = np.zeros_like(edges)
        by_threshold[rows, grades] -= upper
        by_threshold[rows, grades + 1] += lower
        by_threshold = by_threshold[:, 1:-1].mean(0)
        later = np.cumsum(by_threshold[::-1])[::-1]
        gradient = np.concatenate([features.summed(upper - lower) / len(rows) - ridge * weights,
                                   later[:1], later[1:] * gaps])
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient ** 2
        now += 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-9)
    gaps = np.exp(now[features.columns + 1:])
    return now[:features.columns], now[features.columns] + np.concatenate([[0], np.cumsum(gaps)])


def _telling_beginnings(labelled: DataFrame) -> list[str]:
    """Word beginnings that occur in clearly more of the toxic texts than in others."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic, clean = Counter(), Counter()
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                (toxic if label else clean).update({w[:n] for w in set(words_of(text)) for n in BEGINNINGS if len(w) >= n})
            words = list(toxic.keys() | clean.keys())
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([toxic[w] for w in words], pa.int64()),
                                              pa.array([clean[w] for w in words], pa.int64())], names=["word", "t", "c"])

    total = labelled.agg(F.avg("toxic")).first()[0]
    counts = (labelled.select("text", "toxic").mapInArrow(count, "word string, t long, c long")
              .groupBy("word").agg(F.sum("t").alias("t"), F.sum("c").alias("c")))
    n = F.col("t") + F.col("c")
    part = lambda seen, share: F.when(seen > 0, seen * F.log(seen / (n * share))).otherwise(0.0)
    evidence = 2 * (part(F.col("t"), total) + part(F.col("c"), 1 - total))
    # Each one needs several labelled texts, so their number is bounded like that of the texts.
    found = counts.where((F.col("t") > n * total) & (evidence >= MIN_EVIDENCE))
    return sorted(r.word for r in found.select("word").collect())


def fit(documents: DataFrame, labels: DataFrame, id_col: str, text_col: str, toxic_col: str,
        fit_texts: int = FIT_TEXTS) -> SeverityModel:
    """Learn from at most ``fit_texts`` texts whose id has a label, 1 for toxic and 0 for clean.

    Null labels and texts teach nothing.  Without texts of both kinds or
    without telling beginnings, the model finds every text clean.
    """
    small_batches(documents.sparkSession)
    # The broadcast side has at most fit_texts rows.
    chosen = (labels.select(F.col(id_col).alias("id"), F.col(toxic_col).cast("int").alias("toxic")).dropna()
              .dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(fit_texts))
    labelled = stored(documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).dropna()
                      .join(F.broadcast(chosen), "id").select("text", "toxic"), "labelled")
    kinds = {r.toxic for r in labelled.select("toxic").distinct().collect()}
    telling = Telling(_telling_beginnings(labelled) if kinds == {0, 1} else [])
    if not telling.place:
        return SeverityModel(telling, np.zeros(0), np.full(GRADES - 1, 50.0))

    def use(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            uses = [telling.uses(t) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array([list(u) for u, _ in uses], pa.list_(pa.int32())),
                 pa.array([list(u.values()) for u, _ in uses], pa.list_(pa.int32())),
                 pa.array([n for _, n in uses], pa.int32())], names=["toxic", "at", "n", "words"])

    rows = labelled.mapInArrow(use, "toxic int, at array<int>, n array<int>, words int").collect()
    features = Uses(np.repeat(np.arange(len(rows)), [len(r["at"]) for r in rows]),
                    np.array([at for r in rows for at in r["at"]], np.int64),
                    np.log1p(np.array([n for r in rows for n in r["n"]], float)), len(rows), len(telling.place))
    toxic, words = np.array([r.toxic for r in rows]), np.array([r.words for r in rows])
    grades = toxic * (1 + np.searchsorted(_cuts(words[toxic == 1]), words, side="right"))
    return SeverityModel(telling, *fit_cumulative_link(features, grades))


def _cuts(uses: np.ndarray) -> np.ndarray:
    """Numbers of telling words at which toxic texts reach the next grade; each grade is used."""
    cuts = np.unique(np.quantile(uses, np.arange(1, GRADES - 1) / (GRADES - 1)).round())
    return cuts[cuts > uses.min()]


def score(df: DataFrame, id_col: str, text_col: str, model: SeverityModel, reject_from: float = REJECT_FROM) -> DataFrame:
    """Judge every whole text: ``id_col``, ``severity`` and ``kept`` (below ``reject_from``).

    Null and empty texts have no telling words and are judged as such.  Rows
    are independent; other columns are ignored.
    """
    small_batches(df.sparkSession)
    sent = df.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            severity = sent.value.severity(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(severity), pa.array(severity < reject_from)],
                                             names=[id_col, "severity", "kept"])

    kind = df.schema[id_col].dataType.simpleString()
    return df.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, severity double, kept boolean")


def keep_clean(df: DataFrame, text_col: str, model: SeverityModel, reject_from: float = REJECT_FROM) -> DataFrame:
    """The rows of ``df`` whose text is below ``reject_from``, with all their columns; nothing is shuffled."""
    small_batches(df.sparkSession)
    sent = df.sparkSession.sparkContext.broadcast(model)
    at = df.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(sent.value.severity(batch.column(at).to_pylist()) < reject_from))

    return df.mapInArrow(run, df.schema)
