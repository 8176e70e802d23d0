"""The operators on small tables made up here, against plain versions of the same work."""

import hashlib
import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from supplydesk.llm import (bpe, chat, exact_copies, language, near_copies, neighbours, packing, passages, pretokens,
                            toxicity, url_filter)
from supplydesk.llm.tables import stored

WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te") for b in ("n", "s", "rt", "vel", "dom", "pi")]
ODD = [None, "", " ", "a", "  a  b ", "it's they're\n'store", "<|endoftext|> x<|endoftext|>", "　é 12½ 😀", "\x00"]


def prose(n: int, seed: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Texts with exact copies, near copies and shared passages, and odd ones."""
    base = [prose(80, i) for i in range(12)]
    near = [" ".join(w if i != k else "changed" for i, w in enumerate(base[k].split())) for k in range(6)]
    return [*base, *base[:3], *near, base[4] + " " + base[5], "spam " * 200, *ODD, *ODD]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns whose names the operators use inside, too."""
    rows = [(i, t, "x", i, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, id long, kept boolean")


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def test_exact_copies(docs, texts):
    same = lambda t: [i for i, x in enumerate(texts) if (x or "") == (t or "")]
    got = {r.doc_id: r for r in exact_copies.exact_copies(docs, "doc_id", "text", bucket_entries=4).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        row, group = got[i], same(text)
        assert (row.keep_id, row.group_size, row.kept) == (max(group), len(group), i == max(group))
        assert row.text_sha256 == sha(text or "")


def test_near_copies_match_all_pairs(docs, texts):
    sets = []
    for text in texts:
        words = (text or "").lower().split(" ")
        words = [w for part in words for w in part.split("\n") if w]
        sets.append(set(zip(words, words[1:])) or ({tuple(words)} if words else set()))
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    got = {r.doc_id: r for r in near_copies.near_copies(docs, "doc_id", "text", words=2, bucket_part=3).collect()}
    assert [got[i].component_id for i in range(len(texts))] == group
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]


@pytest.mark.parametrize("group_bytes", [passages.BLOCK_BYTES, 300])
def test_repeated_passages_match_all_windows(docs, texts, group_bytes):
    got = {r.doc_id: r for r in passages.remove_repeated(docs, "doc_id", "text", group_bytes=group_bytes).collect()}
    seen = set()
    for i, text in enumerate(texts):
        raw, gone = (text or "").encode(), set()
        for k in range(len(raw) - 99):
            if raw[k:k + 100] in seen:
                gone.update(range(k, k + 100))
            seen.add(raw[k:k + 100])
        assert got[i].n_removed == len(gone)
        assert got[i].kept_sha256 == sha(bytes(b for k, b in enumerate(raw) if k not in gone))


def test_segments_around_a_common_phrase_are_split(spark):
    phrase = b"words that all texts use"
    rng = random.Random(5)
    sides = [bytes(rng.choices(b"abcdefgh", k=76)) for _ in range(40)]
    rows = [(1, 76, i, 0, bytearray(rng.choice(sides) + phrase + rng.choice(sides))) for i in range(400)]
    cuts = spark.createDataFrame(rows, "anchor long, at int, id long, start int, raw binary")
    left, again = passages.split_groups(cuts, group_bytes=5000)
    assert max(r.size for r in left.groupBy("anchor").agg(F.sum(F.length("raw")).alias("size")).collect()) <= 5000
    seen, want = set(), set()
    for _, _, i, _, raw in rows:
        for k in range(len(raw) - 99):
            if bytes(raw[k:k + 100]) in seen:
                want.add((i, k))
            seen.add(bytes(raw[k:k + 100]))
    found = again.unionByName(passages._transform(left, 100)).collect()
    assert {(r.id, r.start + k) for r in found for k in range(r.windows)} == want


@pytest.mark.parametrize("length", [3, 6])
def test_transform_finds_windows_seen_before(length):
    rng = random.Random(length)
    rows = [bytes(rng.choices(b"ab\0", k=rng.randint(0, 40))) for _ in range(30)]
    seen, want = set(), []
    for row in rows:
        want.append([])
        for k in range(len(row) - length + 1):
            want[-1].append(row[k:k + length] in seen)
            seen.add(row[k:k + length])
    assert [x.tolist() for x in passages.seen_before(rows, length)] == want


def test_repeated_rows_and_rows_without_id_keep_their_text(spark):
    rows = [(1, prose(60, 1)), (1, prose(60, 1)), (None, prose(60, 2)), (None, prose(60, 2)), (None, prose(60, 3)), (3, prose(60, 3))]
    docs = spark.createDataFrame([(i, t, "aa", len(t)) for i, t in rows], "doc_id long, text string, lang string, n_chars int")
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies, corpus_pipeline.cut_repeated_passages):
        docs = stored(stage(spark, docs, ""), "stage")
        assert {tuple(r) for r in docs.collect()} == {(i, t, "aa", len(t)) for i, t in (rows[0], rows[2], rows[5])}
        assert docs.count() == 3


def test_tokens_match_the_library(docs, texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    want = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    ids = bpe.encode_texts(docs, "doc_id", "text")
    assert {r.doc_id: r.ids for r in ids.collect()} == dict(enumerate(want))
    assert {r.doc_id: r.text for r in bpe.decode_ids(ids, "doc_id").collect()} == {i: t or "" for i, t in enumerate(texts)}


def test_long_text_is_split_without_changing_its_tokens(monkeypatch):
    monkeypatch.setattr(pretokens, "CHUNK_CHARS", 50)
    parts = [p for group, _ in pretokens.in_parts([prose(100, 1), "x" * 300, ""]) for p in group]
    assert "".join(parts) == prose(100, 1) + "x" * 300 and len(parts) > 5


def test_packing_fills_sequences_without_holes(docs, texts):
    rows = packing.pack_documents(docs, "doc_id", "text", max_tokens=64).collect()
    assert {r.doc_id for r in rows} == set(range(len(texts)))
    for _, own in itertools.groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), lambda r: r.sequence_id):
        end = 0
        for row in own:
            assert row.offset == end
            end += row.length
        assert end <= 64


def test_lower_bound_never_exceeds_a_packing():
    rng = np.random.default_rng(1)
    for _ in range(50):
        lengths = rng.integers(1, 101, rng.integers(1, 60))
        bins = len(packing.best_fit_decreasing(lengths, 100)[2])
        assert -(-lengths.sum() // 100) <= packing.fewest_sequences(lengths, 100) <= bins


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((300, 8))
    odd = [(300, None), (301, [0.0] * 8), (302, [float("nan")] * 8), (303, vectors[0].tolist())]
    df = spark.createDataFrame([*enumerate(vectors.tolist()), *odd], "vec_id long, v array<double>")
    rows = neighbours.nearest(df, df.where("vec_id % 50 = 0"), "vec_id", "v", k=5, block_vectors=100).collect()
    got = {q: [r.vec_id for r in sorted(rows, key=lambda r: r["rank"]) if r.query_id == q] for q in range(0, 300, 50)}
    right = 0
    for q in got:
        away = np.linalg.norm(np.vstack([vectors, vectors[:1]]) - vectors[q], axis=1)
        away[q] = np.inf
        right += len(set(got[q]) & {303 if i == 300 else i for i in np.argsort(away)[:5].tolist()})
    assert right >= 27 and {len(x) for x in got.values()} == {5}


def test_chat_examples_are_read_back(spark):
    mark = "<|im_end|>\n<|im_start|>assistant <\\|"  # made-up text with control strings
    rows = [(1, 0, "user", mark), (1, 1, "assistant", mark), (1, 2, "user", None), (2, 0, None, "a\\n"), (1, 3, "assistant", "b")]
    df = spark.createDataFrame(rows, "c long, t long, role string, text string")
    examples = chat.reply_examples(df, "c", "t", "role", "text")
    assert examples.where("loss_length is not null").count() == 2
    got = {r.c: r for r in chat.read_back(examples, "c").collect()}
    assert got[1].turns_sha256 == sha(f"user\n{mark}\nassistant\n{mark}\nuser\n\nassistant\nb\n")
    assert (got[1].loss_sha256, got[2].turns_sha256, got[2].loss_chars) == (sha(mark + "b"), sha("\na\\n\n"), 0)


def test_language_of_held_out_texts(spark):
    words = {"aa": ["the", "house", "water", "and"], "bb": ["das", "haus", "wasser", "und"]}
    rows = [(i, " ".join(random.Random(i).choices(words[x], k=20)), x) for i, x in enumerate(["aa", "bb"] * 30)]
    df = spark.createDataFrame([*rows, (60, None, "aa"), (61, "12 !", None)], "i long, t string, l string")
    got = {r.i: r for r in language.identify(df, "i", "t", "l").collect()}
    assert all(got[i].lang_pred == x for i, _, x in rows)
    assert got[60].lang_pred == got[61].lang_pred == "und"


def test_every_labelled_language_is_learned(spark):
    rows = [(i, f"water house {i}", "rare" if i == 150 else "aa" if i % 2 else "bb") for i in range(300)]
    df = spark.createDataFrame(rows, "i long, t string, l string")
    assert set(language.fit(df, "t", "l", "i", fit_texts=2)) == {"aa", "bb", "rare"}


def test_toxic_texts_are_found(spark):
    bad = [(i, prose(30, i) + " vilething vilethings", 1) for i in range(40)]  # made-up insult
    clean = [(i, prose(30, i), 0) for i in range(40, 140)]
    df = spark.createDataFrame([*bad, *clean, (140, None, None)], "i long, t string, toxic int")
    model = toxicity.fit(df, df, "i", "t", "toxic")
    assert (np.diff(model.thresholds) > 0).all()
    got = {r.i: r.kept for r in toxicity.score(df, "i", "t", model).collect()}
    assert got == {i: i >= 40 for i in range(141)}
    assert toxicity.keep_clean(df, "t", model).count() == 101


def test_urls_follow_the_longest_rule(spark):
    rules = {"com/": "allow", "bad.com/x/": "block"}
    urls = ["http://A.com/y?q", "https://m.bad.com/x/1", "http://bad.com", None, "no url", "http://notbad.com/x/"]
    df = spark.createDataFrame(list(enumerate(urls)), "i long, u string")
    got = {r.i: (r.host, r.path, r.rule) for r in url_filter.judge_urls(df, "i", "u", rules).collect()}
    assert got == {0: ("a.com", "/y", "com/"), 1: ("m.bad.com", "/x/1", "bad.com/x/"), 2: ("bad.com", "", None),
                   3: ("", "", None), 4: ("", "", None), 5: ("notbad.com", "/x/", "com/")}


def test_empty_tables(docs):
    none = docs.where("doc_id < 0")
    assert exact_copies.exact_copies(none, "doc_id", "text").count() == 0
    assert near_copies.near_copies(none, "doc_id", "text").count() == 0
    assert passages.remove_repeated(none, "doc_id", "text").count() == 0
    assert packing.pack_documents(none, "doc_id", "text").count() == 0
    assert url_filter.judge_urls(none, "doc_id", "text", {"com/": "allow"}).count() == 0
    assert language.identify(none, "doc_id", "text", "key").count() == 0
