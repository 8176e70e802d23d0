"""Language identification with unigrams of pieces, over all ways to cut a word.

Every language has its own probabilities for the pieces of one fixed public
vocabulary.  The probability of a word in a language is the sum over all its
segmentations into pieces, computed forward through the word, and a text's is
the product over its words.
"""

from __future__ import annotations

import functools
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplydesk.llm.hashing import SpanHashes, symbol_values
from supplydesk.llm.pretokens import SeenWords, Split, code_points, in_parts
from supplydesk.llm.tables import small_batches, tokenizer_file

VOCABULARY = "piece_bpe_32k.model"
UNKNOWN = "und"
#: Labelled texts that a language's piece probabilities are fitted on, at most.
FIT_TEXTS = 4000
#: Rounds of re-estimating the probabilities from the expected use of each piece.
FIT_ROUNDS = 3
#: Expected uses of a piece in a language that are assumed before any text is seen.
PRIOR_USES = 0.1


class Pieces:
    """Pieces numbered from 1 in alphabetical order, found by the hash of their letters.

    Number 0 is for a letter that is no piece.
    """

    def __init__(self, pieces: set[str]):
        self.count = len(pieces) + 1
        self._of_length = {}
        numbers = {p: i for i, p in enumerate(sorted(pieces), 1)}
        for length in {len(p) for p in pieces}:
            own = [p for p in numbers if len(p) == length]
            at = np.arange(len(own)) * length
            keys = SpanHashes(symbol_values(code_points("".join(own)))).of(at, at + length)
            order = np.argsort(keys)
            self._of_length[length] = keys[order], np.array([numbers[p] for p in own])[order]
        self.longest = max(self._of_length, default=1)

    def find(self, hashes: np.ndarray, length: int) -> np.ndarray:
        """The number of the piece with each hash, 0 if there is none of this length."""
        if length not in self._of_length:
            return np.zeros(len(hashes), np.int64)
        keys, numbers = self._of_length[length]
        at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
        return np.where(keys[at] == hashes, numbers[at], 0)


@functools.lru_cache(maxsize=1)
def _pieces(vocabulary: bytes) -> Pieces:
    """The vocabulary's pieces that consist of letters, with or without the mark of a word's start."""
    model = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
    found = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    return Pieces({p for p in found if p.removeprefix("▁").isalpha() or p == "▁"})


def letters_of(pretoken: str) -> str:
    """The word in a pre-token, in lower case; empty if it is none."""
    word = pretoken.strip()
    return word.lower() if word.isalpha() else ""


class Lattice:
    """All segmentations of some words: one node for each place between letters."""

    def __init__(self, words: list[str], pieces: Pieces):
        parts = [("▁" + word, k) for k, word in enumerate(words) if word]
        sizes = np.array([len(p) for p, _ in parts], np.int64)
        self.words, self.word = len(words), np.array([k for _, k in parts], np.int64)
        self.first = np.cumsum(sizes + 1) - sizes - 1
        self.last = self.first + sizes
        self.nodes = int((sizes + 1).sum())
        # Pieces are looked up by hash, all that begin anywhere and have one length at a time.
        chars = code_points("\0".join(p for p, _ in parts) + "\0")
        place = np.arange(self.nodes) - np.repeat(self.first, sizes + 1)
        room = np.repeat(sizes, sizes + 1) - place
        hashes = SpanHashes(symbol_values(chars))
        edges = []
        begin = np.flatnonzero(room > 0)
        for length in range(1, pieces.longest + 1):
            begin = begin[room[begin] >= length]
            piece = pieces.find(hashes.of(begin, begin + length), length)
            hit = (piece > 0) | (length == 1)
            edges.append(np.stack([begin[hit], begin[hit] + length, piece[hit]]))
        self._edges, self._place = np.concatenate(edges, 1), place

    def _steps(self, end: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Edges that share a place at one end: their order, where a new node begins, and those nodes."""
        node = self._edges[end]
        order = np.lexsort((node, self._place[node]))
        node = node[order]
        starts = np.flatnonzero(np.diff(node, prepend=-1))
        places = np.flatnonzero(np.diff(self._place[node[starts]], prepend=-1))
        for a, b in zip(places, [*places[1:], len(starts)]):
            stop = starts[b] if b < len(starts) else len(order)
            yield order[starts[a]:stop], starts[a:b] - starts[a], node[starts[a:b]]

    def forward(self, chance: np.ndarray) -> np.ndarray:
        """The logarithm of the summed probability of all ways to reach each node, a column for each language."""
        reach, chance = np.zeros((self.nodes, chance.shape[1])), np.log(chance)
        source, _, piece = self._edges
        for edges, groups, nodes in self._steps(1):
            reach[nodes] = _log_sums(reach[source[edges]] + chance[piece[edges]], groups)
        return reach

    def log_likelihood(self, chance: np.ndarray) -> np.ndarray:
        """Of each word, over all segmentations."""
        out = np.zeros((self.words, chance.shape[1]))
        out[self.word] = self.forward(chance)[self.last]
        return out

    def expected_uses(self, chance: np.ndarray, times: np.ndarray) -> np.ndarray:
        """How often each piece is used in one language, if word ``k`` occurs ``times[k]`` times."""
        reach, logs = self.forward(chance[:, None]), np.log(chance)[:, None]
        rest = np.zeros((self.nodes, 1))
        rest[self.last, 0] = np.log(times[self.word]) - reach[self.last, 0]
        source, target, piece = self._edges
        for edges, groups, nodes in reversed(list(self._steps(0))):
            rest[nodes] = _log_sums(rest[target[edges]] + logs[piece[edges]], groups)
        return np.bincount(piece, np.exp(reach[source] + logs[piece] + rest[target])[:, 0], len(chance))


def _log_sums(logs: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """The logarithm of the sum of each group of rows, given as logarithms; a group begins at each of ``groups``."""
    highest = np.maximum.reduceat(logs, groups)
    size = np.diff(np.append(groups, len(logs)))
    return highest + np.log(np.add.reduceat(np.exp(logs - np.repeat(highest, size, 0)), groups))


def fit(df: DataFrame, text_col: str, lang_col: str, id_col: str, tokenizer_dir: str | None = None,
        fit_texts: int = FIT_TEXTS) -> dict[str, np.ndarray]:
    """Each language's piece probabilities, from at most ``fit_texts`` texts of its own.

    The texts are those with the smallest hashes of ``id_col`` and text, so
    rare languages are learned too.  Rows without a text or language teach
    nothing.
    """
    spark = df.sparkSession
    small_batches(spark)
    content = spark.sparkContext.broadcast(tokenizer_file(VOCABULARY, tokenizer_dir))

    def fit_language(rows: pd.DataFrame) -> pd.DataFrame:
        pieces = _pieces(content.value)
        counts: Counter[str] = Counter()
        for parts, _ in in_parts(rows["text"].tolist()):
            split = Split(parts)
            times = np.bincount(split.which, minlength=len(split.hashes))
            for word, n in zip(map(letters_of, split.words(np.arange(len(times)))), times.tolist()):
                counts[word] += n
        counts.pop("", None)
        lattice, times = Lattice(list(counts), pieces), np.array(list(counts.values()), float)
        chance = np.full(pieces.count, 1 / pieces.count)
        for _ in range(FIT_ROUNDS if counts else 0):
            uses = lattice.expected_uses(chance, times) + PRIOR_USES
            chance = uses / uses.sum()
        return pd.DataFrame({"lang": [rows["lang"].iloc[0]], "chance": [chance]})

    labelled = df.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    labelled = labelled.where("lang is not null and text is not null")
    labelled = labelled.withColumn("place", F.xxhash64("id", "text"))
    # Of each language, only the share of the hashes that is sure to hold enough texts is sorted.
    enough = fit_texts + 8 * fit_texts ** 0.5 + 40
    highest = labelled.groupBy("lang").agg((enough / F.count("*") * 2.0 ** 64 - 2.0 ** 63).alias("highest"))
    # The broadcast side has one row for each language, as the model has.
    near = labelled.join(F.broadcast(highest), "lang").where("place <= highest")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("place", "id"))
    model = (near.withColumn("rank", rank).where(F.col("rank") <= fit_texts).select("lang", "text").groupBy("lang")
             .applyInPandas(fit_language, "lang string, chance array<double>"))
    return {r.lang: np.array(r.chance) for r in model.collect()}


def predict(df: DataFrame, id_col: str, text_col: str, model: dict[str, np.ndarray],
            tokenizer_dir: str | None = None) -> DataFrame:
    """The likeliest language of each whole text: ``id_col``, ``lang_pred`` and ``score``.

    ``score`` is the language's share of the probability of the text.  A null
    text, one without a letter, and any text under an empty model get ``und``
    and score 0.  Of equally likely languages, the first by name is taken.
    """
    small_batches(df.sparkSession)
    names = sorted(model)
    chance = np.stack([model[n] for n in names], 1) if names else np.zeros((0, 0))
    sent = df.sparkSession.sparkContext.broadcast(
        (tokenizer_file(VOCABULARY, tokenizer_dir), chance.shape, chance.tobytes()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            total = np.zeros((len(texts), len(names)))
            lettered = np.zeros(len(texts), bool)
            if names:
                for parts, owner in in_parts(texts):
                    sums, any_letter = _scores(*sent.value).of(parts)
                    np.add.at(total, owner, sums)
                    np.logical_or.at(lettered, owner, any_letter)
            if names:
                share = np.exp(total - total.max(1, keepdims=True))
                best = total.argmax(1)
                score = np.where(lettered, share.max(1) / share.sum(1), 0.0)
            else:
                best, score = np.zeros(len(texts), int), np.zeros(len(texts))
            found = [names[b] if has else UNKNOWN for b, has in zip(best.tolist(), lettered.tolist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string()), pa.array(score)],
                                             names=[id_col, "lang_pred", "score"])

    kind = df.schema[id_col].dataType.simpleString()
    return df.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, lang_pred string, score double")


class WordScores:
    """Log-likelihoods of the pre-tokens seen so far, in each language."""

    def __init__(self, pieces: Pieces, chance: np.ndarray):
        self._pieces, self._chance = pieces, chance
        self._seen = SeenWords(self._add, self._clear)
        self._clear()

    def _clear(self) -> None:
        self._rows = np.zeros((0, self._chance.shape[1]), np.float32)
        self._letters = np.zeros(0, bool)

    def _add(self, pretokens: list[str]) -> None:
        words = [letters_of(p) for p in pretokens]
        rows = Lattice(words, self._pieces).log_likelihood(self._chance)
        self._rows = np.concatenate([self._rows, rows.astype(np.float32)])
        self._letters = np.concatenate([self._letters, [any(map(str.isalpha, p)) for p in pretokens]])

    def of(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Each text's log-likelihoods, and whether it has a letter."""
        split = Split(texts)
        if not len(split.which):
            return np.zeros((len(texts), self._chance.shape[1])), np.zeros(len(texts), bool)
        row = self._seen.numbers(split)[split.which]
        sums = np.concatenate([np.zeros((1, self._chance.shape[1])), np.cumsum(self._rows[row], 0, np.float64)])
        letters = np.concatenate([[0], np.cumsum(self._letters[row])])
        return np.diff(sums[split.first], axis=0), np.diff(letters[split.first]) > 0


@functools.lru_cache(maxsize=1)
def _scores(vocabulary: bytes, shape: tuple[int, int], chance: bytes) -> WordScores:
    """The table of one model; a Python worker keeps that of the last one."""
    return WordScores(_pieces(vocabulary), np.frombuffer(chance).reshape(shape))


def is_held_out(id_col: Column) -> Column:
    """A quarter of all rows, by id, from which no model learns."""
    return F.crc32(id_col.cast("string").cast("binary")) % 4 == 2


def identify(df: DataFrame, id_col: str, text_col: str, lang_col: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Learn from the labelled rows that aren't held out, and predict the language of every row.

    Adds ``held_out`` to the columns of ``predict``.
    """
    model = fit(df.where(~F.coalesce(is_held_out(F.col(id_col)), F.lit(False))), text_col, lang_col, id_col,
                tokenizer_dir)
    return predict(df, id_col, text_col, model, tokenizer_dir).select(
        id_col, F.coalesce(is_held_out(F.col(id_col)), F.lit(False)).alias("held_out"), "lang_pred", "score")
