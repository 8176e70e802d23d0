"""Packing documents into training sequences of fixed length.

Pieces are dealt into groups of bounded size, and each group packs its own
with best-fit decreasing.  A lower bound from dual feasible functions tells
whether fewer sequences are possible at all: a group that reaches its bound is
done.  In the others, the sequences with a gap are opened again, and their
pieces are exchanged with those of other groups and packed anew, as long as
that saves a sequence.
"""

from __future__ import annotations

import functools
import itertools
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from supplydesk.llm.bpe import VOCABULARY, byte_vocabulary
from supplydesk.llm.pretokens import SPECIAL, WordTable, in_parts
from supplydesk.llm.tables import small_batches, stored, tokenizer_file

MAX_TOKENS = 2048
#: Pieces that one task packs together, about.
GROUP_PIECES = 30_000


@functools.lru_cache(maxsize=1)
def _table(vocabulary: bytes) -> WordTable:
    """Token ids of pre-tokens; one for each Python worker."""
    ranks, special = byte_vocabulary(vocabulary)
    # Pre-tokens arrive one by one, so the pattern need not split them.
    encoding = tiktoken.Encoding("words", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
    return WordTable(lambda words: [[special[w]] if w == SPECIAL else encoding.encode_ordinary(w) for w in words])


def token_pieces(df: DataFrame, id_col: str, text_col: str, max_tokens: int = MAX_TOKENS, end_id: int = 0,
                 tokenizer_dir: str | None = None, vocabulary: str = VOCABULARY) -> DataFrame:
    """Cut each document's tokens, ``end_id`` last, into pieces of at most ``max_tokens``.

    A document that fits is one piece.  In a longer one every piece is full
    but the first, which takes what remains.  Columns: ``id_col``, ``piece``
    (from 0), ``start``, ``length`` and ``ids_crc32`` (of the ids as
    little-endian 32-bit integers).  A null or empty text is ``end_id`` alone.
    """
    small_batches(df.sparkSession)
    content = df.sparkSession.sparkContext.broadcast(tokenizer_file(vocabulary, tokenizer_dir))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _table(content.value)
        last = np.array([end_id], np.uint32)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            parts_of: list[list[np.ndarray]] = [[] for _ in texts]
            for parts, owner in in_parts(texts):
                ids, first = table.ids(parts)
                for i, a, b in zip(owner.tolist(), first[:-1].tolist(), first[1:].tolist()):
                    parts_of[i].append(ids[a:b])
            rows = []
            for i, own in enumerate(parts_of):
                ids = np.concatenate([*own, last]).astype("<u4")
                cuts = [0, *range((len(ids) - 1) % max_tokens + 1, len(ids) + 1, max_tokens)]
                rows += [(i, k, a, b - a, zlib.crc32(ids[a:b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            at, *columns = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at, pa.int64())), pa.array(columns[0], pa.int32()),
                 *(pa.array(c, pa.int64()) for c in columns[1:])],
                names=[id_col, "piece", "start", "length", "ids_crc32"])

    kind = df.schema[id_col].dataType.simpleString()
    return df.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {kind}, piece int, start long, length long, ids_crc32 long")


def fewest_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A number of sequences that no packing of these lengths can go below.

    The largest bound of two families of dual feasible functions.  One counts
    pieces above ``capacity - t`` as full and those below ``t`` as nothing; the
    other rounds each length down to a multiple of ``1 / k`` in a way that keeps
    every set that fits within one.
    """
    if not len(lengths):
        return 0
    count = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    size = np.arange(capacity + 1)
    many, mass = np.append(np.cumsum(count), 0), np.append(np.cumsum(count * size), 0)
    t = np.arange(capacity // 2 + 1)
    middle = mass[capacity - t] - np.where(t > 0, mass[t - 1], 0)
    best = int(np.max(-(-(middle + capacity * (many[capacity] - many[capacity - t])) // capacity)))
    for k in range(1, 21):
        whole = (k + 1) * size % capacity == 0
        scaled = np.where(whole, k * size, (k + 1) * size // capacity * capacity)
        best = max(best, -(-int((count * scaled).sum()) // (k * capacity)))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The longest piece first, each into the fullest sequence that still has room.

    Returns each piece's sequence and offset, and the room left in each sequence.
    """
    order = np.argsort(-lengths, kind="stable")
    place, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    left: list[int] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]  # sequences by the room they have
    rooms = 0  # bit r is set if some sequence has room r
    for i, length in zip(order.tolist(), lengths[order].tolist()):
        enough = rooms >> length
        if enough:
            room = length + (enough & -enough).bit_length() - 1
            target = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, target = capacity, len(left)
            left.append(capacity)
        place[i], offset[i] = target, capacity - room
        left[target] = room - length
        if room > length:
            with_room[room - length].append(target)
            rooms |= 1 << (room - length)
    return place, offset, np.array(left, np.int64)


def pack(pieces: DataFrame, max_tokens: int = MAX_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``max_tokens``.

    Sequences are filled from offset 0 without holes.  Any other columns of
    ``pieces`` are kept, except those of the two new names.  Equal rows are
    separate pieces.  No pieces give no sequences.
    """
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    schema = T.StructType([*pieces.select(*names).schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType()), T.StructField("_open", T.BooleanType())])

    def packer(turn: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
        def pack_group(rows: pd.DataFrame) -> pd.DataFrame:
            group = int(rows.pop("_group").iloc[0])
            lengths = rows["length"].to_numpy()
            place, offset, left = best_fit_decreasing(lengths, max_tokens)
            certified = len(left) == fewest_sequences(lengths, max_tokens)
            return rows.assign(sequence_id=(((turn << 24) + group) << 32) + place, offset=offset,
                               _open=(left[place] > 0) & (not certified))
        return pack_group

    def packed(rows: DataFrame, turn: int) -> DataFrame:
        groups = max(1, round(rows.count() / group_pieces))
        key = F.pmod(F.xxhash64(F.lit(turn), *names), F.lit(groups)).cast("int")
        return stored(rows.select(*names).withColumn("_group", key).groupBy("_group").applyInPandas(packer(turn), schema), "packed")

    now, done = packed(pieces, 0), []
    for turn in itertools.count(1):
        still_open = now.where("_open")
        before = still_open.where("offset = 0").count()
        again = packed(still_open, turn) if before > 1 else None
        if again is None or again.where("offset = 0").count() >= before:
            return functools.reduce(DataFrame.unionByName, [*done, now]).drop("_open")
        done.append(now.where("not _open"))
        now = again


def pack_documents(df: DataFrame, id_col: str, text_col: str, max_tokens: int = MAX_TOKENS,
                   tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize, cut and pack whole documents; the columns of ``token_pieces`` and ``pack``."""
    return pack(stored(token_pieces(df, id_col, text_col, max_tokens, tokenizer_dir=tokenizer_dir), "pieces"),
                max_tokens)
