"""Byte-level BPE encoding and decoding that shares the work of common prefixes.

The encoding of a string is its encoding up to some point plus one last token,
and two tokens may stand side by side exactly if their joined bytes encode to
these two.  So the state of a prefix is its last token, and the states of all
prefixes of a word follow one from another.  Distinct words are walked as a
trie, depth first: the states of a prefix that several words share are
computed once.
"""

from __future__ import annotations

import functools
import hashlib
import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplydesk.llm.pretokens import SPECIAL, WordTable, in_parts
from supplydesk.llm.tables import small_batches, tokenizer_file

VOCABULARY = "byte_bpe_50k.json"
#: Pairs of tokens whose verdict a task keeps; beyond it, it starts anew.
MAX_PAIRS = 2_000_000


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files.

    Printable Latin-1 bytes stand for themselves, the others for the code
    points from 256 on, in order.
    """
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def byte_vocabulary(vocabulary: bytes) -> tuple[dict[bytes, int], dict[str, int]]:
    """The ids of a vocabulary file's tokens, as bytes, and of its special tokens, as text."""
    model, of = json.loads(vocabulary), byte_characters()
    special = {t["content"]: t["id"] for t in model["added_tokens"]}
    return {bytes(of[c] for c in t): i for t, i in model["model"]["vocab"].items() if t not in special}, special


class PrefixEncoder:
    """Encodes distinct words by a depth-first walk of their trie."""

    def __init__(self, vocabulary: bytes):
        self.ids, self.special = byte_vocabulary(vocabulary)
        self.bytes = [b""] * (max([*self.ids.values(), *self.special.values()]) + 1)
        for token, i in self.ids.items():
            self.bytes[i] = token
        for token, i in self.special.items():
            self.bytes[i] = token.encode()
        of = byte_characters()
        merges = [m if isinstance(m, list) else m.split(" ") for m in json.loads(vocabulary)["model"]["merges"]]
        self._rank: dict[tuple[int, int], int] = {}
        self._made_of: dict[int, tuple[int, int]] = {}
        for rank, (left, right) in enumerate(merges):
            left, right = bytes(of[c] for c in left), bytes(of[c] for c in right)
            self._rank[self.ids[left], self.ids[right]] = rank
            self._made_of.setdefault(self.ids[left + right], (self.ids[left], self.ids[right]))
        self._edges: dict[tuple[int, int], list[tuple[int, int]]] = {}
        self._fits: dict[tuple[int, int], bool] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The parts that stood at one side of a token while it was put together.

        Each comes with the rank of the merge that took it up; the token itself
        is taken up by none.
        """
        known = self._edges.get((token, side))
        if known is None:
            known, part, rank = [(token, len(self._rank))], token, len(self._rank)
            while part in self._made_of:
                pair = self._made_of[part]
                part, rank = pair[side], self._rank[pair]
                known.append((part, rank))
            self._edges[token, side] = known
        return known

    def _adjacent(self, left: int, right: int) -> bool:
        """Whether the bytes of two tokens, joined, encode to these two tokens.

        They don't if a merge across the border comes before those that take
        up the parts beside it.  Of equal merges, the one further left is first.
        """
        fits = not any(self._rank.get((a, b), taken_a) < taken_a and self._rank[a, b] <= taken_b
                       for a, taken_a in self._edge(left, 1) for b, taken_b in self._edge(right, 0))
        if len(self._fits) >= MAX_PAIRS:
            self._fits.clear()
        self._fits[left, right] = fits
        return fits

    def encode(self, words: list[str]) -> list[list[int]]:
        """The ids of each word; the text of a special token has its own id."""
        raw = [w.encode("utf-8", "surrogatepass") for w in words]
        out: list[list[int]] = [[]] * len(words)
        ids, fits, adjacent = self.ids, self._fits, self._adjacent
        path, last = b"", [-1]  # the walk's place in the trie; the last token of each prefix of it
        for k in sorted(range(len(raw)), key=raw.__getitem__):
            word = raw[k]
            if words[k] in self.special:
                out[k] = [self.special[words[k]]]
                continue
            shared = 0
            for x, y in zip(path, word):
                if x != y:
                    break
                shared += 1
            del last[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                for begin in range(end - 1, -1, -1):
                    token = ids.get(word[begin:end])
                    if token is None:
                        continue
                    fit = not begin or fits.get((last[begin], token))
                    if fit or fit is None and adjacent(last[begin], token):
                        last.append(token)
                        break
            path, end, found = word, len(word), []
            while end:
                found.append(last[end])
                end -= len(self.bytes[last[end]])
            out[k] = found[::-1]
        return out


@functools.lru_cache(maxsize=1)
def _encoder(vocabulary: bytes) -> tuple[PrefixEncoder, WordTable, list[str]]:
    """One for each Python worker, which serves many tasks."""
    encoder = PrefixEncoder(vocabulary)
    return encoder, WordTable(encoder.encode), [str(i) for i in range(len(encoder.bytes))]


def encode_texts(df: DataFrame, id_col: str, text_col: str, tokenizer_dir: str | None = None,
                 vocabulary: str = VOCABULARY) -> DataFrame:
    """Each text's token ids: the columns ``id_col`` and ``ids`` (array of int).

    A null or empty text has no ids.  Rows are independent, so repeated ids
    and texts stay as they are; other columns are ignored.
    """
    small_batches(df.sparkSession)
    content = df.sparkSession.sparkContext.broadcast(tokenizer_file(vocabulary, tokenizer_dir))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, table, _ = _encoder(content.value)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            rows: list[list[int]] = [[] for _ in texts]
            for parts, owner in in_parts(texts):
                ids, first = table.ids(parts)
                for i, a, b in zip(owner.tolist(), first[:-1].tolist(), first[1:].tolist()):
                    rows[i] += ids[a:b].tolist()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.int32()))],
                                             names=[id_col, "ids"])

    kind = df.schema[id_col].dataType.simpleString()
    return df.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, ids array<int>")


def decode_ids(df: DataFrame, id_col: str, ids_col: str = "ids", tokenizer_dir: str | None = None,
               vocabulary: str = VOCABULARY) -> DataFrame:
    """The text of each row's token ids: the columns ``id_col`` and ``text``.

    Special tokens are written out; bytes that are not UTF-8 become the
    replacement character.  Null ids give an empty text.
    """
    small_batches(df.sparkSession)
    content = df.sparkSession.sparkContext.broadcast(tokenizer_file(vocabulary, tokenizer_dir))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, _, _ = _encoder(content.value)
        for batch in batches:
            texts = [b"".join(map(encoder.bytes.__getitem__, ids or ())).decode("utf-8", "replace")
                     for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())],
                                             names=[id_col, "text"])

    kind = df.schema[id_col].dataType.simpleString()
    return df.select(id_col, ids_col).mapInArrow(run, f"`{id_col}` {kind}, text string")


def round_trip_digests(df: DataFrame, id_col: str, text_col: str, tokenizer_dir: str | None = None,
                       vocabulary: str = VOCABULARY) -> DataFrame:
    """Encode and decode every text, and keep only digests of both.

    Columns: ``id_col``, ``n_tokens``, ``ids_sha256`` (of the decimal ids
    joined by commas) and ``decoded_sha256`` (of the decoded text).  Nothing
    is shuffled.  Null and empty texts have no tokens.
    """
    small_batches(df.sparkSession)
    content = df.sparkSession.sparkContext.broadcast(tokenizer_file(vocabulary, tokenizer_dir))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, table, decimal = _encoder(content.value)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            counts, of_ids = [0] * len(texts), [hashlib.sha256() for _ in texts]
            decoded: list[list[bytes]] = [[] for _ in texts]
            for parts, owner in in_parts(texts):
                ids, first = table.ids(parts)
                for i, a, b in zip(owner.tolist(), first[:-1].tolist(), first[1:].tolist()):
                    if a == b:
                        continue
                    own = ids[a:b].tolist()
                    of_ids[i].update(("," * (counts[i] > 0) + ",".join(map(decimal.__getitem__, own))).encode())
                    decoded[i].append(b"".join(map(encoder.bytes.__getitem__, own)))
                    counts[i] += b - a
            whole = [hashlib.sha256(b"".join(x).decode("utf-8", "replace").encode()).hexdigest() for x in decoded]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array([h.hexdigest() for h in of_ids]),
                 pa.array(whole)], names=[id_col, "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = df.schema[id_col].dataType.simpleString()
    return df.select(id_col, F.col(text_col)).mapInArrow(
        run, f"`{id_col}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
