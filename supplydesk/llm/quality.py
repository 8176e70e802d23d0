"""Quality of texts, by a linear classifier on learned subword vectors.

Words, their character n-grams and word pairs are hashed to vectors.  A text is the
mean of its vectors, and a softmax over the classes reads it.  Vectors and
classes are learned together by stochastic gradient descent, one text at a time.

As the mean is followed by a linear map, each vector adds a fixed amount to each
class.  The model holds just these amounts.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplydesk.llm.hashing import SpanHashes, mix, symbol_values
from supplydesk.llm.tables import small_batches, stored

#: Labelled texts of each class that the model is fitted on, at most: those with the smallest hashes of their id.
FIT_TEXTS = 2_000
#: Vectors (a power of 2) and their length.
BUCKETS, DIMENSIONS = 1 << 17, 16
#: Lengths of the character n-grams; the space before and after a word counts as one of its characters.
NGRAMS = range(3, 6)
#: Passes over the texts, and the step of the first update; it falls to 0 in equal parts.
PASSES, STEP = 5, 2.0
#: The vector of all pairs of twice the same word, whatever the word.
REPEATED = 0
#: Characters that are hashed at once; longer texts are taken alone.
CHARACTERS = 1 << 20


def features_of(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The vectors of some texts, as often as they occur, and the place of the text that each belongs to."""
    spaced = [f" {' '.join((t or '').split())} " for t in texts]
    codes = np.frombuffer("".join(spaced).encode("utf-32-le", "surrogatepass"), np.uint32)
    begins = np.concatenate([[0], np.cumsum([len(t) for t in spaced])])
    owner = np.repeat(np.arange(len(texts)), np.diff(begins))
    hashes, space = SpanHashes(symbol_values(codes)), codes == 32
    spaces = np.concatenate([[0], np.cumsum(space)])
    found, owners = [], []
    for n in NGRAMS:
        at = np.arange(max(0, len(codes) - n + 1))
        at = at[spaces[at + n - 1] == spaces[at + 1]]
        found.append(hashes.windows(n)[at] if len(at) else np.zeros(0, np.uint64))
        owners.append(owner[at])
    start = np.flatnonzero(~space[1:] & space[:-1]) + 1
    end = np.flatnonzero(space[1:] & ~space[:-1]) + 1
    words = hashes.of(start, end)
    next_to = np.flatnonzero(start[1:] == end[:-1] + 1)
    pairs = mix(words[next_to] * np.uint64(3) + words[next_to + 1])
    repeated = words[next_to] == words[next_to + 1]
    pairs = np.where(repeated, np.uint64(REPEATED), pairs)
    found, owners = found + [words, pairs], owners + [owner[start], owner[start[next_to]]]
    return (np.concatenate(found) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate(owners)


@dataclasses.dataclass(frozen=True)
class QualityModel:
    """What each vector adds to each class (``amounts``), each class's start, and the classes in order."""

    amounts: np.ndarray
    start: np.ndarray
    classes: list[int]

    def probability(self, texts: list[str | None], wanted: int) -> np.ndarray:
        """How likely each text is of the class ``wanted``; a class that was not learned never is."""
        if wanted not in self.classes:
            return np.zeros(len(texts))
        sums = np.zeros((len(texts), len(self.classes)))
        for first, last in _parts(texts):
            places, owners = features_of(texts[first:last])
            n = np.maximum(np.bincount(owners, minlength=last - first), 1)
            for k in range(len(self.classes)):
                sums[first:last, k] = np.bincount(owners, self.amounts[places, k], last - first) / n
        odds = sums + self.start
        odds = np.exp(odds - odds.max(1, keepdims=True))
        return odds[:, self.classes.index(wanted)] / odds.sum(1)


def _parts(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about ``CHARACTERS`` characters."""
    first, size = 0, 0
    for at, text in enumerate(texts):
        if size and size + len(text or "") > CHARACTERS:
            yield first, at
            first, size = at, 0
        size += len(text or "") + 2
    if first < len(texts):
        yield first, len(texts)


def train(texts: list[str | None], labels: list[int], passes: int = PASSES, step: float = STEP, seed: int = 1) -> QualityModel:
    """Learn from texts with a label each, at least one."""
    classes = sorted(set(labels))
    rows = []
    for text, label in zip(texts, labels):
        found = features_of([text])[0]
        if len(found):
            places, counts = np.unique(found, return_counts=True)
            rows.append((places.astype(np.int32), (counts / len(found)).astype(np.float32), classes.index(label)))
    draw = np.random.default_rng(seed)
    vectors = draw.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    readers = np.zeros((DIMENSIONS, len(classes)), np.float32)
    start = np.log(np.bincount([classes.index(x) for x in labels], minlength=len(classes)) / len(labels))
    done, total = 0, passes * len(rows)
    for _ in range(passes):
        for at in draw.permutation(len(rows)):
            places, shares, label = rows[at]
            mean = shares @ vectors[places]
            wrong = mean @ readers + start
            wrong = np.exp(wrong - wrong.max())
            wrong /= wrong.sum()
            wrong[label] -= 1
            wrong = (wrong * step * (1 - done / total)).astype(np.float32)
            back = readers @ wrong
            readers -= np.outer(mean, wrong)
            vectors[places] -= shares[:, None] * back
            done += 1
    return QualityModel(vectors @ readers, start, classes)


def fit(documents: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str,
        fit_texts: int = FIT_TEXTS) -> QualityModel:
    """Learn from at most ``fit_texts`` texts of each label, a whole number.

    Null ids, labels and texts teach nothing.  The texts are drawn and their
    vectors trained in Spark tasks; only the model reaches the driver.  Without
    any labelled text no class is learned.
    """
    small_batches(documents.sparkSession)
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna().dropDuplicates(["id"])
    kinds = [r.label for r in known.select("label").distinct().collect()]
    chosen = [known.where(F.col("label") == k).orderBy(F.xxhash64("id"), "id").limit(fit_texts) for k in sorted(kinds)]
    if not chosen:
        return QualityModel(np.zeros((BUCKETS, 0)), np.zeros(0), [])
    drawn = chosen[0]
    for more in chosen[1:]:
        drawn = drawn.unionByName(more)
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).dropna()
    # The broadcast side has at most fit_texts rows for each label.
    labelled = stored(texts.join(F.broadcast(drawn), "id").select("id", "text", "label"), "labelled")
    shares = {r.label: r.n for r in known.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, found = [], []
        for batch in batches:
            texts += batch.column(0).to_pylist()
            found += batch.column(1).to_pylist()
        if texts:
            model = train(texts, found)
            yield pa.RecordBatch.from_pydict({"amounts": [model.amounts.astype(np.float32).tobytes()], "classes": [model.classes]})

    found = (labelled.coalesce(1).sortWithinPartitions("id").select("text", "label")
             .mapInArrow(learn, "amounts binary, classes array<long>").first())
    if found is None:
        return QualityModel(np.zeros((BUCKETS, 0)), np.zeros(0), [])
    # Classes are drawn evenly; how common they are comes back in by their start.
    start = np.log(np.array([shares[k] for k in found.classes], float))
    return QualityModel(np.frombuffer(found.amounts, np.float32).reshape(BUCKETS, -1), start - start.max(), found.classes)


def score(df: DataFrame, id_col: str, text_col: str, model: QualityModel, wanted: int = 1, accept_from: float = 0.5) -> DataFrame:
    """How likely every whole text is of the class ``wanted``.

    Columns: ``id_col``, ``score`` (0 to 1) and ``predicted`` (1 from ``accept_from`` on,
    else 0).  Null and empty texts get the share of the class among the labels.
    Rows are independent; other columns are ignored.
    """
    small_batches(df.sparkSession)
    sent = df.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chance = sent.value.probability(batch.column(1).to_pylist(), wanted)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(chance), pa.array((chance >= accept_from).astype(np.int32))],
                                             names=[id_col, "score", "predicted"])

    kind = df.schema[id_col].dataType.simpleString()
    return df.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, score double, predicted int")
