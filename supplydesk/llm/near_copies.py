"""Near copies of texts: MinHash bands, odd sketches and an exact check.

A text is the set of its word shingles.  Its MinHash samples serve twice.
Bands of samples bring similar texts into common buckets, and all samples
together are folded into an odd sketch, a bitmap of parities: the more samples
two texts share, the fewer bits differ, which estimates high similarities well.  A second
odd sketch, of all shingles, parts the pairs around the wanted similarity where
sets are small.  Candidates that pass are confirmed on their full sets.

Within a bucket, pairs that are clearly similar only yield the links that hold a
group together, so a large group of copies yields about as many as it has texts.
If the exact check refutes such a link, the buckets of its texts are compared
again without it, until every link that a group relies on is confirmed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplydesk.llm.components import components
from supplydesk.llm.hashing import SpanHashes, mix, symbol_values
from supplydesk.llm.tables import small_batches, stored, with_last

#: Words in a shingle, and the percentage of all shingles that linked texts have in common.
SHINGLE_WORDS, SIMILAR_PERCENT = 5, 80
#: Bands of MinHash samples and samples in each: a pair at 80 % has no band in common with a chance of 3 in a million.
BANDS, BAND_SAMPLES = 24, 4
SAMPLES = BANDS * BAND_SAMPLES
#: 64-bit words in the odd sketches of the samples and of all shingles; wider ones leave fewer pairs unsure.
SKETCH_WORDS, SET_WORDS = 8, 32
#: Standard errors below the wanted similarity at which the sketches of a pair may put it.
TOLERANCE = 4.5
#: Standard errors above it from which a pair is sure to be linked; its group then relies on that link.
SURE = 7
#: Texts of a bucket that are compared in one place; a larger bucket is split, and all its parts meet in pairs.
BUCKET_PART = 4096

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_IS_BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_FACTORS = mix(np.arange(1, SAMPLES + 1, dtype=np.uint64)) | np.uint64(1)
_SHIFTS = mix(np.arange(1001, SAMPLES + 1001, dtype=np.uint64))


def shingle_sets(texts: list[bytes], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles, ascending, and how many come before each text (one more entry).

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case.  A text with fewer words is one shingle, one without any has none.
    """
    joined = np.frombuffer(b"\n".join(texts).translate(_LOWER) + b"\n", np.uint8)
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    edge = np.diff(_IS_BLANK[joined].astype(np.int8), prepend=1)
    starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    hashes = SpanHashes(symbol_values(joined)).of(starts, ends)
    owner = np.searchsorted(text_ends, starts, side="right")
    first = np.searchsorted(owner, np.arange(len(texts) + 1))
    size = np.diff(first)
    # A shingle begins at each word that has enough after it; a short text's only one at its first word.
    place = np.arange(len(starts)) - first[owner]
    begin = np.flatnonzero((place + words <= size[owner]) | (place == 0))
    length = np.minimum(words, size[owner[begin]])
    shingle = length.astype(np.uint64)
    for k in range(words):
        more = length > k
        shingle[more] = mix(shingle[more] * np.uint64(31) + hashes[begin[more] + k])
    order = np.lexsort((shingle, owner[begin]))
    shingle, owner = shingle[order], owner[begin][order]
    new = np.ones(len(shingle), bool)
    new[1:] = (shingle[1:] != shingle[:-1]) | (owner[1:] != owner[:-1])
    return shingle[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def minhash(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """``SAMPLES`` minima for each non-empty set."""
    out = np.empty((len(first), SAMPLES), np.uint64)
    for k in range(SAMPLES if len(first) else 0):
        out[:, k] = np.minimum.reduceat(shingles * _FACTORS[k] + _SHIFTS[k], first)
    return out


def odd_sketches(values: np.ndarray, first: np.ndarray, words: int) -> np.ndarray:
    """For each group of values, the parity of how many fall on each of ``64 * words`` bits."""
    bits = 64 * words
    row = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(values))))
    counts = np.bincount(row * bits + (mix(values) % np.uint64(bits)).astype(np.int64), minlength=len(first) * bits)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.uint64).reshape(len(first), words)


def differing_bits(unlike: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and standard deviation of the bits in which sketches differ, if so many values are unlike."""
    bits = 64 * words
    fade = np.exp(-4 * unlike / bits)
    return bits * (1 - np.sqrt(fade)) / 2, np.sqrt(np.maximum(bits * (1 - fade) / 4 - unlike * fade, 1))


def most_sample_bits(percent: int) -> int:
    """Sketches of samples that differ in more bits belong to sets less similar than ``percent``."""
    share = percent / 100
    share = max(share - TOLERANCE * np.sqrt(share * (1 - share) / SAMPLES), 0)
    mean, spread = differing_bits(np.array(2 * SAMPLES * (1 - share)), SKETCH_WORDS)
    return int(np.ceil(mean + TOLERANCE * spread))


def _chunks(texts: list[str | None], limit: int = 1 << 22) -> Iterator[list[bytes]]:
    """Whole texts in UTF-8, about ``limit`` bytes at a time."""
    part, size = [], 0
    for text in texts:
        part.append((text or "").encode("utf-8", "surrogatepass"))
        size += len(part[-1])
        if size >= limit:
            yield part
            part, size = [], 0
    if part:
        yield part


def signatures(texts: DataFrame, words: int) -> DataFrame:
    """``id``, number of shingles ``n``, ``same`` (hash of the set), ``bands`` and ``sketch`` (both sketches, joined) of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in _chunks(batch.column(1).to_pylist()):
                shingles, first = shingle_sets(part, words)
                n = np.diff(first)
                full = np.flatnonzero(n)
                samples = minhash(shingles, first[full])
                same = np.zeros((len(part), 2), np.int64)
                band = np.zeros((len(part), BANDS), np.int64)
                sketch = np.zeros((len(part), SKETCH_WORDS + SET_WORDS), np.int64)
                if len(full):
                    same[full, 0] = np.add.reduceat(mix(shingles), first[full]).view(np.int64)
                    same[full, 1] = np.add.reduceat(mix(shingles ^ _SHIFTS[0]), first[full]).view(np.int64)
                    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(full), 1))
                    for k in range(BAND_SAMPLES):
                        keys = mix(keys * np.uint64(31) + samples[:, k::BAND_SAMPLES])
                    band[full] = keys.view(np.int64)
                    marked = (samples ^ _SHIFTS).ravel()  # the same value counts apart in each sample
                    sketch[full] = np.concatenate([
                        odd_sketches(marked, np.arange(len(full)) * SAMPLES, SKETCH_WORDS),
                        odd_sketches(shingles, first[full], SET_WORDS)], 1).view(np.int64)
                arrays = lambda x: pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]).cast(pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, len(part)), pa.array(n.astype(np.int64)), arrays(same), arrays(band),
                     arrays(sketch)], names=["id", "n", "same", "bands", "sketch"])
                done += len(part)

    kind = texts.schema["id"].dataType.simpleString()
    return texts.select("id", "text").mapInArrow(
        run, f"id {kind}, n long, same array<long>, bands array<long>, sketch array<long>")


def _sets(texts: DataFrame, words: int) -> DataFrame:
    """The full set of shingle hashes of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in _chunks(batch.column(1).to_pylist()):
                shingles, first = shingle_sets(part, words)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, len(part)),
                     pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(shingles.view(np.int64)))],
                    names=["id", "shingles"])
                done += len(part)

    return texts.select("id", "text").mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, shingles array<long>")


def _confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets are similar enough."""
    ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    sets = stored(_sets(texts.join(ids.hint("shuffle_hash"), "id", "left_semi"), words), "sets")
    side = lambda name: sets.select(F.col("id").alias(name), F.col("shingles").alias(f"of_{name}"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    return stored(pairs.join(side("a"), "a").join(side("b"), "b").withColumn("common", common).where(
        100 * F.col("common") >= percent * (F.size("of_a") + F.size("of_b") - F.col("common"))).select("a", "b"), "linked")


def similar_pairs(key: int, ids: np.ndarray, sizes: np.ndarray, bands: np.ndarray, sketch: np.ndarray,
                  percent: int, sure_errors: float, apart: dict[int, list[int]]) -> Iterator[tuple[np.ndarray, ...]]:
    """Pairs of one bucket that may be linked and are not held together by others that surely are.

    Yields both ids, and whether others rely on the link.  A pair that meets in
    several bands is left to the first of their buckets.  ``apart`` has the ids
    with which a text is known to have no link.
    """
    group = np.arange(len(ids))
    samples, whole = sketch[:, :SKETCH_WORDS], sketch[:, SKETCH_WORDS:]
    most_bits, unlike_share = most_sample_bits(percent), (100 - percent) / (100 + percent)
    for wanted in ("sure", "unsure"):  # all sure links first, as they leave fewer groups apart
        for i in range(len(ids) - 1):
            other = i + 1 + np.flatnonzero(group[i + 1:] != group[i])
            if apart and (known := apart.get(int(ids[i]))):
                other = other[~np.isin(ids[other], known)]
            other = other[np.bitwise_count(samples[other] ^ samples[i]).sum(1) <= most_bits]
            if not len(other):
                continue
            unlike = np.bitwise_count(whole[other] ^ whole[i]).sum(1)
            mean, spread = differing_bits(unlike_share * (sizes[other] + sizes[i]), SET_WORDS)
            sure = unlike < mean - sure_errors * spread
            if wanted == "sure":
                found = other[sure]
                found = found[np.unique(group[found], return_index=True)[1]]
                group[np.isin(group, group[found])] = group[i]
            else:
                found = other[unlike <= mean + TOLERANCE * spread]
            found = found[bands[i][(bands[found] == bands[i]).argmax(1)] == key]
            yield np.minimum(ids[found], ids[i]), np.maximum(ids[found], ids[i]), np.full(len(found), wanted == "sure")


def _candidates(rows: DataFrame, percent: int, sure_errors: float) -> DataFrame:
    """The ``similar_pairs`` of all buckets, each once: ``a``, ``b`` and ``sure``.

    ``rows`` has ``key``, ``part``, ``id``, ``n``, ``bands``, ``sketch`` and ``apart``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: pa.Table | None = None
        for table, final in with_last(batches):
            table = table if rest is None else pa.concat_tables([rest, table])
            key = np.stack([table["key"].to_numpy(), table["part"].to_numpy()])
            cuts = np.flatnonzero((np.diff(key, axis=1) != 0).any(0)) + 1
            ends = [*cuts.tolist(), table.num_rows] if final else cuts.tolist()
            ids, sizes = table["id"].to_numpy(), table["n"].to_numpy()
            bands, sketch = (table[c].combine_chunks().flatten().to_numpy().reshape(len(ids), -1) for c in ("bands", "sketch"))
            sketch = sketch.view(np.uint64)
            apart = {} if table["apart"].null_count == len(ids) else {
                i: known for i, known in zip(ids.tolist(), table["apart"].to_pylist()) if known}
            found = [x for a, b in zip([0, *ends], ends) for x in similar_pairs(
                key[0, a], ids[a:b], sizes[a:b], bands[a:b], sketch[a:b], percent, sure_errors, apart)]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], names=["a", "b", "sure"])
            rest = table.slice(ends[-1] if ends else 0)

    together = rows.repartition("key", "part").sortWithinPartitions("key", "part", "id")
    pairs = together.select("key", "part", "id", "n", "bands", "sketch", "apart").mapInArrow(run, "a long, b long, sure boolean")
    return stored(pairs.groupBy("a", "b").agg(F.max("sure").alias("sure")), "pairs")


def _links(rows: DataFrame, texts: DataFrame, words: int, percent: int, sure_errors: float) -> DataFrame:
    """Confirmed links that lead from each text to all others of its group."""
    links, refuted = None, None
    now = rows.withColumn("apart", F.lit(None).cast("array<long>"))
    while True:
        pairs = _candidates(now, percent, sure_errors)
        found = _confirmed(pairs, texts, words, percent)
        links = found if links is None else links.unionByName(found)
        wrong = stored(pairs.where("sure").select("a", "b").join(found, ["a", "b"], "left_anti"), "refuted")
        if wrong.isEmpty():
            return links
        refuted = wrong if refuted is None else refuted.unionByName(wrong)
        sides = lambda table: table.select(F.col("a").alias("id"), "b").union(table.select("b", "a"))
        again = rows.join(sides(wrong).select("id").distinct(), "id", "left_semi").select("key").distinct()
        apart = stored(sides(refuted).groupBy("id").agg(F.collect_set("b").alias("apart")), "apart")
        now = rows.join(again, "key", "left_semi").join(apart, "id", "left")


def near_copies(df: DataFrame, id_col: str, text_col: str, words: int = SHINGLE_WORDS,
                percent: int = SIMILAR_PERCENT, bucket_part: int = BUCKET_PART, sure_errors: float = SURE) -> DataFrame:
    """Groups of near copies: ``id_col``, ``n_shingles``, ``component_id`` and ``kept``.

    Two texts are linked if at least ``percent`` of all their distinct shingles
    of ``words`` words are common to both.  ``component_id`` is the smallest id
    that links lead to; that row is kept.  Null, empty and blank texts have no
    shingles and no links.  Ids are whole numbers; rows that repeat an id belong
    together.  Other columns are ignored.
    """
    small_batches(df.sparkSession)
    texts = df.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = stored(signatures(texts, words), "signatures")
    # Texts with the same set are one from here on.
    sets = stored(signed.where("n > 0").groupBy("same").agg(F.min("id").alias("id"), F.first("bands").alias("bands"),
                                                            F.first("sketch").alias("sketch"), F.first("n").alias("n")),
                  "distinct-sets")
    banded = sets.select("id", F.explode("bands").alias("key"))
    buckets = banded.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    rows = stored(banded.join(buckets, "key"), "buckets").join(sets.select("id", "n", "bands", "sketch"), "id")
    parts = F.ceil(F.col("size") / bucket_part).cast("int")
    own = F.pmod(F.xxhash64("id"), parts).cast("int")
    meets = F.transform(F.sequence(F.lit(0), parts - 1), lambda other: F.least(own, other) * parts + F.greatest(own, other))
    links = _links(rows.withColumn("part", F.explode(meets)), texts, words, percent, sure_errors)

    of_set = sets.select("same", F.col("id").alias("node")).join(components(links), "node", "left").select(
        "same", F.coalesce("component", "node").alias("component"))
    component = F.coalesce("component", "id")
    return signed.select("id", "n", "same").join(of_set, "same", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, component).otherwise(F.col("id")).alias("component_id"),
        (F.when(F.col("n") > 0, component).otherwise(F.col("id")) == F.col("id")).alias("kept"))
