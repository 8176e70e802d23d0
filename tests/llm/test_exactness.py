"""Results that must hold for rare inputs too: look-alike words, new letters, very long words, many features."""

from __future__ import annotations

import itertools
import math
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from supplydesk.llm import bpe, language, packing, toxicity
from supplydesk.llm.tables import tokenizer_file


def look_alikes() -> list[str]:
    """Two strings of 1,024 letters that every polynomial hash modulo 2**64 takes for the same."""
    odd = [bin(i).count("1") % 2 for i in range(1024)]
    return ["".join("ab"[x] for x in odd), "".join("ba"[x] for x in odd)]


@pytest.fixture(scope="module")
def rare(spark):
    draw = random.Random(8)
    letters = "ab1'ts \nᲉᲊꟋ\U000105c0\U00010d40é中͸"
    texts = [*look_alikes(), *("".join(draw.choices(letters, k=draw.randrange(1, 30))) for _ in range(400)),
             "word " * 3000, None, "", "x" * 5000]
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    ids = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    return spark.createDataFrame(list(enumerate(texts)), "id long, text string"), ids


def test_tokens_of_look_alike_words_and_new_letters(rare):
    df, ids = rare
    assert {r.id: r.ids for r in bpe.encode_texts(df, "id", "text").collect()} == dict(enumerate(ids))


def test_packed_pieces_hold_the_library_s_ids(rare):
    df, ids = rare
    want = set()
    for i, own in enumerate(ids):
        own = np.array([*own, 0], "<u4")
        first = (len(own) - 1) % 128 + 1
        cuts = [0, *range(first, len(own) + 1, 128)]
        want |= {(i, k, a, b - a, zlib.crc32(own[a:b].tobytes())) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))}
    rows = packing.pack_documents(df, "id", "text", max_tokens=128).collect()
    assert {(r.id, r.piece, r.start, r.length, r.ids_crc32) for r in rows} == want and len(rows) == len(want)


def test_packing_goes_on_while_it_saves_sequences(spark):
    draw = random.Random(3)
    lengths = [draw.randrange(20, 70) for _ in range(2000)]
    pieces = spark.createDataFrame(list(enumerate(lengths)), "id long, length long")
    packed = packing.pack(pieces, max_tokens=100, group_pieces=20)
    rows = packed.groupBy("sequence_id").agg({"length": "sum", "offset": "min"}).collect()
    assert packed.count() == len(lengths) and all(r["sum(length)"] <= 100 and r["min(offset)"] == 0 for r in rows)
    alone = sum(len(packing.best_fit_decreasing(np.array(lengths[k:k + 20]), 100)[2]) for k in range(0, 2000, 20))
    assert packing.fewest_sequences(np.array(lengths), 100) <= len(rows) < alone


def plain_likelihood(word: str, chance: dict[str, float], single: float) -> float:
    """The logarithm of the summed probability of all segmentations, written out one by one."""
    total = 0.0
    for cuts in itertools.product([False, True], repeat=len(word) - 1):
        places = [0, *(i + 1 for i, c in enumerate(cuts) if c), len(word)]
        parts = [word[a:b] for a, b in zip(places, places[1:])]
        if all(p in chance or len(p) == 1 for p in parts):
            total += math.prod(chance.get(p, single) for p in parts)
    return math.log(total)


def test_all_segmentations_of_long_words_are_summed():
    names = {"▁", "a", "b", "ab", "ba", "▁a", "aba", "abab"}
    pieces = language.Pieces(names)
    chance = np.random.default_rng(1).dirichlet(np.ones(pieces.count))
    of = dict(zip(sorted(names), chance[1:]))
    words = ["a", "ab", "abcab", "ababababab", "", "bbaabbab"]
    got = language.Lattice(words, pieces).log_likelihood(chance[:, None])[:, 0]
    assert got == pytest.approx([plain_likelihood("▁" + w, of, chance[0]) if w else 0 for w in words])

    # Letter by letter for words whose segmentations are too many to write out.
    word = "▁" + "".join(random.Random(2).choices("abc", k=3000))
    logs = [0.0]
    for end in range(1, len(word) + 1):
        ways = [logs[end - n] + math.log(of.get(word[end - n:end], chance[0])) for n in range(1, min(end, 5) + 1)
                if n == 1 or word[end - n:end] in of]
        logs.append(max(ways) + math.log(sum(math.exp(w - max(ways)) for w in ways)))
    assert language.Lattice([word[1:]], pieces).log_likelihood(chance[:, None])[0, 0] == pytest.approx(logs[-1])


def test_every_telling_beginning_is_used(spark):
    # 300 made-up insults in twelve texts each; every one has several beginnings.
    insults = ["".join(p) for p in itertools.islice(itertools.permutations("qxzwjvk", 5), 300)]
    rows = [(i, f"good words {insults[i % 300]}", 1) for i in range(3600)] + [(i, "good words", 0) for i in range(3600, 7200)]
    df = spark.createDataFrame(rows, "id long, text string, toxic int")
    model = toxicity.fit(df, df, "id", "text", "toxic")
    assert set(insults) <= set(model.telling.place) and len(model.telling.place) == len(model.weights)
    assert (model.severity([f"other text {x}" for x in insults]) > model.severity(["other text"])).all()


def test_sparse_fit_finds_ordered_grades():
    draw = np.random.default_rng(4)
    table = (draw.random((800, 6)) < 0.3).astype(float)
    grades = np.digitize(table @ np.array([3.0, 2, 1, 0, 0, -2]) + draw.normal(0, 0.3, 800), [1.5, 3.5])
    row, column = np.nonzero(table)
    weights, thresholds = toxicity.fit_cumulative_link(toxicity.Uses(row, column, table[row, column], 800, 6), grades)
    assert weights[0] > weights[1] > weights[2] > 0 > weights[5] and (np.diff(thresholds) > 0).all()


def test_vocabulary_file_is_found():
    assert tokenizer_file(bpe.VOCABULARY).startswith(b"{")


def test_stages_judge_rows_not_ids(spark):
    """Repeated and missing ids, and columns named like those that the operators add."""
    words = [f"w{k}" for k in range(400)]
    text = lambda seed: " ".join(random.Random(seed).choices(words, k=120))
    near = text(1) + " end"
    rows = [(1, text(1), "a"), (1, near, "b"), (1, text(2), "c"), (None, text(3), "d"), (None, text(3) + " end", "e"), (2, None, "f")]
    docs = spark.createDataFrame([(*r, "own") for r in rows], "doc_id long, text string, text_sha256 string, row_number string")
    docs = corpus_pipeline.drop_exact_copies(spark, docs, "")
    assert sorted(r.text_sha256 for r in docs.collect()) == list("abcdef") and {r.row_number for r in docs.collect()} == {"own"}
    left = corpus_pipeline.drop_near_copies(spark, docs, "")
    kept = {r.text_sha256 for r in left.collect()}
    assert len(kept & {"a", "b"}) == len(kept & {"d", "e"}) == 1 and kept >= {"c", "f"}
    cut = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    assert cut.columns == docs.columns and cut.count() == 6
    lengths = {r.text_sha256: len(r.text) for r in cut.collect()}
    assert min(lengths["a"], lengths["b"]) < 10 < 400 < max(lengths["a"], lengths["b"]) and lengths["c"] == len(text(2))
