"""Removal of passages that occurred before, from a Burrows-Wheeler transform.

Each window of ``length`` bytes is placed by an anchor: of the short strings in
it, the one with the smallest hash.  Equal windows have equal anchors, so only
windows that share an anchor need be compared, and windows in a row with the
same anchor stay together as a segment.  Of segments with equal bytes only the
first is looked at; all windows of the others occurred before.

Different segments that share an anchor are joined to one text.  Its
Burrows-Wheeler transform is searched backwards, breadth first: the interval of
a string is split by the character before it, so the ends of the intervals give
all common prefixes of neighbouring suffixes in the order of their length.  The
search stops at ``length``.  Suffixes that no end has parted by then begin with
the same window.

An anchor in a common phrase has segments in very many documents.  They are dealt
out anew by a longer anchor, again and again until every group is small: each
window takes in more bytes on the side where it has more of them, so equal
windows still meet.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from supplydesk.llm.hashing import SpanHashes, symbol_values
from supplydesk.llm.tables import small_batches, stored, with_last

#: Bytes of a repeated passage, at least.
LENGTH = 100
#: Bytes of an anchor.
ANCHOR = 24
#: Bytes of segments with the same anchor, at most.  Larger groups are split.
BLOCK_BYTES = 1 << 20
#: Bytes of small groups that are transformed together, about; so few that they stay in the processor's cache.
TOGETHER_BYTES = 1 << 18


def segments(text: np.ndarray, ends: np.ndarray, length: int = LENGTH,
             anchor: int = ANCHOR) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with the same anchor in joined documents that end at ``ends``.

    Returns the first window of each, their number, where in the segment the
    anchor begins, the anchor's hash and that of the segment's bytes.
    """
    nothing = np.zeros(0, np.int64)
    if len(text) < length:
        return nothing, nothing, nothing, nothing, nothing
    hashes = SpanHashes(symbol_values(text))
    least = hashes.windows(anchor)
    place = np.arange(len(least), dtype=np.int32)
    width, span = length - anchor + 1, 1  # anchors to choose from, and how many have been compared
    while span < width:
        step = min(span, width - span)
        left = least[:-step] <= least[step:]
        least = np.where(left, least[:-step], least[step:])
        place = np.where(left, place[:-step], place[step:])
        span += step
    start = np.arange(len(place))
    owner = np.searchsorted(ends, start, side="right")
    inside = start + length <= ends[owner]
    new = np.ones(len(place), bool)
    new[1:] = (place[1:] != place[:-1]) | ~inside[:-1]
    first = np.flatnonzero(new & inside)
    count = np.diff(np.append(np.searchsorted(np.flatnonzero(inside), first), inside.sum()))
    same = hashes.of(first, first + count - 1 + length)
    return first, count, place[first] - first, least[first].view(np.int64), same.view(np.int64)


def sorted_suffixes(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Positions of a circular text in the order of their first ``depth`` symbols (below 512), at least."""
    rank = np.zeros(len(symbols), np.uint64)
    for k in range(7):
        rank = (rank << np.uint64(9)) | np.roll(symbols, -k).astype(np.uint64)
    known = 7
    while known < depth:
        rank = np.unique(rank, return_inverse=True)[1].astype(np.uint64)
        if len(rank) < 1 << 21:  # three ranks fit into one number
            rank = (rank << np.uint64(42)) | (np.roll(rank, -known) << np.uint64(21)) | np.roll(rank, -2 * known)
            known *= 3
        else:
            rank = (rank << np.uint64(32)) | np.roll(rank, -known)
            known *= 2
    return np.argsort(rank)


def window_ends(symbols: np.ndarray, suffixes: np.ndarray, length: int) -> np.ndarray:
    """Where, among the sorted suffixes, one begins with another window than the suffix before it."""
    n = len(symbols)
    at = np.empty(n, np.int64)
    at[suffixes] = np.arange(n)
    before = at[suffixes - 1]  # where each suffix stands with one more symbol in front
    head = symbols[suffixes]
    parted = np.zeros(n + 1, bool)
    parted[[0, n]] = True
    low, high = np.array([0]), np.array([n])
    reached, owners = np.zeros(n, bool), np.empty(n, np.int32)
    for _ in range(length):
        size = high - low
        image = before[np.repeat(low - np.cumsum(size) + size, size) + np.arange(size.sum())]
        # No two images are the same, so marking their places sorts them.
        reached[image], owners[image] = True, np.repeat(np.arange(len(size), dtype=np.int32), size)
        image = np.flatnonzero(reached)
        reached[image] = False
        owner, symbol = owners[image], head[image]
        cut = np.flatnonzero((image[1:] != image[:-1] + 1) | (owner[1:] != owner[:-1]) | (symbol[1:] != symbol[:-1]))
        low, high = image[np.append(0, cut + 1)], image[np.append(cut, len(image) - 1)] + 1
        new = ~parted[high]
        low, high = low[new], high[new]
        parted[high] = True
        if not len(high):
            break
    return np.flatnonzero(parted)


def seen_before(texts: list[bytes], length: int = LENGTH) -> list[np.ndarray]:
    """For each text, which of its windows also begin earlier, in this order of texts."""
    joined = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.uint16) + 1
    sizes = np.array([len(t) for t in texts])
    starts = np.cumsum(sizes + 1) - sizes - 1
    joined[starts + sizes] = 0
    suffixes = sorted_suffixes(joined, length)
    groups = window_ends(joined, suffixes, length)[:-1]
    windows = np.maximum(sizes - length + 1, 0)
    whole = np.zeros(len(joined) + 1, np.int64)
    np.add.at(whole, starts, windows > 0)
    np.add.at(whole, starts + windows, -(windows > 0).astype(np.int64))
    whole = np.cumsum(whole)[:-1] > 0
    place = np.where(whole[suffixes], suffixes, len(joined))
    first = np.minimum.reduceat(place, groups)
    repeated = np.zeros(len(joined), bool)
    repeated[suffixes] = suffixes > np.repeat(first, np.diff(np.append(groups, len(joined))))
    return [repeated[a:a + n] for a, n in zip(starts.tolist(), windows.tolist())]


def _runs(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and length of each run of true values."""
    edge = np.diff(marked.astype(np.int8), prepend=0, append=0)
    begin = np.flatnonzero(edge == 1)
    return begin, np.flatnonzero(edge == -1) - begin


def _find_segments(texts: DataFrame, length: int) -> DataFrame:
    """Segments of all texts: ``anchor``, ``same``, ``id``, ``start``, ``windows``, ``at`` (the anchor's place).

    ``same`` is null for windows that occur before in the same batch of rows;
    those need not be compared with others.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.take(pa.compute.sort_indices(batch.column(0)))
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            raw = [(t or "").encode("utf-8", "surrogatepass") for t in batch.column(1).to_pylist()]
            ends = np.cumsum([len(t) for t in raw])
            first, count, at, anchor, same = segments(np.frombuffer(b"".join(raw), np.uint8), ends, length)
            new = np.zeros(len(first), bool)
            new[np.unique(same, return_index=True)[1]] = True
            again = np.zeros(int(ends[-1]) + 1 if len(ends) else 1, np.int32)
            np.add.at(again, first[~new], 1)
            np.add.at(again, (first + count)[~new], -1)
            begin, size = _runs(np.cumsum(again) > 0)
            # A run of windows may cross into the next document only where none of them begins, so it never does.
            start, windows = np.concatenate([first[new], begin]), np.concatenate([count[new], size])
            owner = np.searchsorted(ends, start, side="right")
            start = start - np.append(0, ends)[owner]
            known = np.arange(len(start)) >= new.sum()
            pad = np.zeros(len(begin), np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([anchor[new], ids[owner[known]] * 31 + start[known]])),
                 pa.array(np.concatenate([same[new], pad]), mask=known), pa.array(ids[owner]),
                 pa.array(start.astype(np.int32)), pa.array(windows.astype(np.int32)),
                 pa.array(np.concatenate([at[new], pad]).astype(np.int32))],
                names=["anchor", "same", "id", "start", "windows", "at"])

    return texts.mapInArrow(run, "anchor long, same long, id long, start int, windows int, at int")


def _cut(texts: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The bytes of the wanted segments."""
    per_text = wanted.groupBy("id").agg(F.collect_list(F.struct("anchor", "at", "start", "windows")).alias("wanted"))
    rows = per_text.join(texts, "id").select("id", F.encode("text", "UTF-8").alias("raw"), F.explode("wanted").alias("w"))
    return rows.select("w.anchor", "w.at", "id", "w.start", F.substring(
        "raw", F.col("w.start") + 1, F.col("w.windows") + length - 1).alias("raw"))


def _lengthen(cuts: DataFrame, anchor: int, more: int, length: int) -> DataFrame:
    """The segments with anchors of ``anchor + more`` bytes, and ``same``, the hash of their bytes.

    Windows with at least ``more`` bytes before the anchor take them in, the
    others as many after it.  So a segment becomes one or two.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, ids, starts = (batch.column(i).to_numpy().astype(np.int64) for i in (1, 2, 3))
            raw = batch.column(4).to_pylist()
            sizes = np.array([len(r) for r in raw], np.int64)
            windows = sizes - length + 1
            before = np.clip(at - more + 1, 0, windows)
            early, late = np.flatnonzero(before > 0), np.flatnonzero(before < windows)
            owner = np.concatenate([early, late])
            begin = np.concatenate([np.zeros(len(early), np.int64), before[late]])
            size = np.concatenate([before[early], (windows - before)[late]]) + length - 1
            place = np.concatenate([at[early] - more, (at - before)[late]])
            hashes = SpanHashes(symbol_values(np.frombuffer(b"".join(raw), np.uint8)))
            first = (np.cumsum(sizes) - sizes)[owner] + begin
            key = hashes.of(first + place, first + place + anchor + more)
            pieces = [raw[k][a:a + n] for k, a, n in zip(owner.tolist(), begin.tolist(), size.tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), pa.array(place.astype(np.int32)), pa.array(ids[owner]),
                 pa.array((starts[owner] + begin).astype(np.int32)), pa.array(pieces, pa.binary()),
                 pa.array(hashes.of(first, first + size).view(np.int64))],
                names=["anchor", "at", "id", "start", "raw", "same"])

    return cuts.select("anchor", "at", "id", "start", "raw").mapInArrow(
        run, "anchor long, at int, id long, start int, raw binary, same long")


def split_groups(cuts: DataFrame, length: int = LENGTH, group_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, DataFrame | None]:
    """The segments dealt out so that those of one anchor have at most ``group_bytes`` bytes.

    Also returns the windows found to begin earlier on the way, if any group was
    split: ``id``, ``start``, ``windows``.  An anchor as long as a window leaves
    only equal segments, of which the first is kept, so the splitting ends.
    """
    small, again, anchor = [], [], ANCHOR
    while True:
        large = stored(cuts.groupBy("anchor").agg(F.sum(F.length("raw")).alias("size"))
                       .where(F.col("size") > group_bytes).select("anchor"), "large")
        if large.isEmpty():
            break
        small.append(cuts.join(large, "anchor", "left_anti"))
        more = (length - anchor + 1) // 2
        pieces = stored(_lengthen(cuts.join(large, "anchor", "left_semi"), anchor, more, length), "pieces")
        anchor += more
        first = stored(pieces.groupBy("anchor", "same").agg(F.min(F.struct("id", "start", "at", "raw")).alias("first"))
                       .select("anchor", "same", "first.*"), "first")
        earliest = first.select("anchor", "same", F.struct("id", "start").alias("earliest"))
        again.append(pieces.join(earliest, ["anchor", "same"]).where(F.struct("id", "start") > F.col("earliest"))
                     .select("id", "start", (F.length("raw") - length + 1).alias("windows")))
        # A segment without another of its anchor has nothing to be compared with.
        shared = stored(first.groupBy("anchor").count().where("count > 1").select("anchor"), "shared")
        cuts = first.join(shared, "anchor", "left_semi").select("anchor", "at", "id", "start", "raw")
    return (functools.reduce(DataFrame.unionByName, [*small, cuts]),
            functools.reduce(DataFrame.unionByName, again) if again else None)


def _transform(cuts: DataFrame, length: int) -> DataFrame:
    """Windows that begin earlier in another segment with the same anchor: ``id``, ``start``, ``windows``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for table, final in with_last(batches):
            table = table if rest is None else pa.concat_tables([rest, table])
            if not final and table["raw"].nbytes < TOGETHER_BYTES:
                rest = table
                continue
            anchor = table["anchor"].to_numpy()
            # The last anchor's segments may go on in the next batch.
            end = len(anchor) if final else int(np.searchsorted(anchor, anchor[-1]))
            part, rest = table.slice(0, end), table.slice(end)
            if not end:
                continue
            ids, starts = part["id"].to_numpy(), part["start"].to_numpy()
            found = [_runs(marked) for marked in seen_before(part["raw"].to_pylist(), length)]
            owner = np.repeat(np.arange(len(found)), [len(b) for b, _ in found])
            begin = np.concatenate([b for b, _ in found]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[owner]), pa.array(starts[owner] + begin),
                 pa.array(np.concatenate([n for _, n in found]).astype(np.int32))], names=["id", "start", "windows"])

    ordered = cuts.select("anchor", "id", "start", "raw").repartition("anchor").sortWithinPartitions("anchor", "id", "start")
    return ordered.mapInArrow(run, "id long, start int, windows int")


def repeated_windows(texts: DataFrame, length: int = LENGTH, group_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Runs of windows of ``length`` bytes that also begin earlier: ``id``, ``start``, ``windows``.

    ``texts`` has the columns ``id`` (whole numbers) and ``text``.  Earlier is
    a smaller id, or an earlier byte of the same text.
    """
    by_anchor = Window.partitionBy("anchor")
    in_order = by_anchor.orderBy("same", "id", "start")
    found = _find_segments(texts, length)
    found = (found.withColumn("again", F.col("same").isNull() | F.coalesce(F.lag("same").over(in_order) == F.col("same"), F.lit(False)))
             .withColumn("mixed", F.min("same").over(by_anchor) != F.max("same").over(by_anchor)))
    found = stored(found.where("again or mixed").drop("same", "mixed"), "segments")
    again = found.where("again").select("id", "start", "windows")
    cuts = stored(_cut(texts, found.where("not again"), length), "cuts")
    cuts, split_off = split_groups(cuts, length, group_bytes)
    again = again if split_off is None else again.unionByName(split_off)
    return again.unionByName(stored(_transform(cuts, length), "windows"))


def remove_repeated(df: DataFrame, id_col: str, text_col: str, length: int = LENGTH,
                    group_bytes: int = BLOCK_BYTES, carried: Sequence[str] = ()) -> DataFrame:
    """Remove every byte of a passage of at least ``length`` bytes that occurred before.

    Columns: ``id_col``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed
    bytes), ``kept_text`` (what is left, without the rest of any character that
    was cut) and ``kept_sha256`` (of all bytes left).  Texts are taken as UTF-8,
    null as empty, and judged as they came, whatever is removed elsewhere.  The
    first occurrence stays: that with the smallest id, and the first in its
    text.  Ids are distinct whole numbers; what is found in one of several rows
    with the same id is removed from all of them.  A row without an id is placed
    by the hash of its text.  The columns ``carried`` come along unchanged in a
    struct of that name, if there are any; others are ignored.
    """
    small_batches(df.sparkSession)
    given = F.col(id_col).cast("long")
    rows = df.select(F.coalesce(given, F.xxhash64(text_col)).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                     given.alias("given"), *([F.struct(*carried).alias("carried")] if carried else []))
    texts = rows.select("id", "text")
    passed = rows.columns[2:]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, starts, windows in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3))):
                raw = text.encode("utf-8", "surrogatepass")
                kept, spans = raw, 0
                if starts:
                    cover = np.zeros(len(raw) + 1, np.int32)
                    np.add.at(cover, starts, 1)
                    np.add.at(cover, np.array(starts) + np.array(windows) - 1 + length, -1)
                    gone = np.cumsum(cover)[:-1] > 0
                    kept, spans = np.frombuffer(raw, np.uint8)[~gone].tobytes(), len(_runs(gone)[0])
                rows.append((len(raw), len(raw) - len(kept), spans, kept.decode("utf-8", "ignore"),
                             hashlib.sha256(kept).hexdigest()))
            columns = zip(*rows) if rows else [()] * 5
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, k) for c, k in zip(columns, kinds)), *batch.columns[4:]],
                names=["n_bytes", "n_removed", "n_spans", "kept_text", "kept_sha256", *passed])

    found = repeated_windows(texts, length, group_bytes).groupBy("id").agg(
        F.collect_list("start").alias("starts"), F.collect_list("windows").alias("windows"))
    result = StructType.fromDDL("n_bytes long, n_removed long, n_spans long, kept_text string, kept_sha256 string")
    result = StructType(result.fields + rows.select(*passed).schema.fields)
    return rows.join(found, "id", "left").select("id", "text", "starts", "windows", *passed).mapInArrow(run, result).select(
        F.col("given").alias(id_col), *result.names[:5], *passed[1:])
