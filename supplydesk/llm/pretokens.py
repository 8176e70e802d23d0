"""Splitting texts into the pre-tokens of byte-level BPE, and encoding each distinct one once.

Byte-level BPE never merges across pre-tokens, so a corpus is encoded by
looking up its pre-tokens in a table of those seen before.  The split is done
on whole arrays of code points and gives exactly the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

with the text of the special token as one pre-token of its own.
"""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
from tokenizers import pre_tokenizers

from supplydesk.llm.hashing import SpanHashes, symbol_values

SPECIAL = "<|endoftext|>"
#: Characters that are split and looked up together.
CHUNK_CHARS = 1 << 20
#: Distinct pre-tokens that a task keeps; beyond it, the table starts anew.
MAX_KEPT = 3_000_000

_SPACE, _LETTER, _NUMBER, _OTHER, _UNASSIGNED = 0, 1, 2, 3, 4
_SPLIT = pre_tokenizers.ByteLevel(add_prefix_space=False)
#: Code points with the Unicode property White_Space.
_WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029,
                0x202F, 0x205F, 0x3000]


@functools.cache
def _class_table() -> np.ndarray:
    """Space, letter, number, other or not assigned in Python's tables, for every code point."""
    kinds = {"L": _LETTER, "N": _NUMBER}
    table = np.fromiter((_UNASSIGNED if (kind := unicodedata.category(chr(c))) == "Cn" else kinds.get(kind[0], _OTHER)
                         for c in range(0x110000)), np.uint8, 0x110000)
    table[_WHITE_SPACE] = _SPACE
    return table


def char_classes(chars: np.ndarray) -> np.ndarray:
    """Space, letter, number or other, for each code point.

    Tokenizers can know newer characters than Python does.  Where a text has
    one, the tokenizers library's own split tells what it is.
    """
    table = _class_table()
    found = table[chars]
    if (found == _UNASSIGNED).any():
        for c in np.unique(chars[found == _UNASSIGNED]).tolist():
            with_a, with_1 = (len(_SPLIT.pre_tokenize_str(x + chr(c))) == 1 for x in "a1")
            table[c] = _LETTER if with_a else _NUMBER if with_1 else _OTHER
        found = table[chars]
    return found


def code_points(text: str) -> np.ndarray:
    """The text as an array of code points."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _starts(chars: np.ndarray, breaks: np.ndarray, special: np.ndarray) -> np.ndarray:
    """The positions at which pre-tokens begin.

    ``breaks`` holds the positions where a text or special token begins or
    ends; ``special`` the starts of special tokens.
    """
    n = len(chars)
    kind = char_classes(chars)
    edge = np.zeros(n + 1, bool)  # no match crosses an edge
    edge[breaks] = True
    edge[n] = True
    start = edge[:n].copy()
    start[1:] |= kind[1:] != kind[:-1]
    blank = chars == 0x20
    joined = np.zeros(n, bool)  # the character before is a blank that belongs to this run
    joined[1:] = blank[:-1] & (kind[1:] != _SPACE) & ~edge[1:n]
    quotes = np.flatnonzero((chars == 0x27) & start & ~joined)
    start &= ~joined
    # The last white space before a word is left for the word, or stands alone.
    start[:-1] |= (kind[:-1] == _SPACE) & (kind[1:] != _SPACE) & ~edge[1:n]
    if len(quotes):
        room = np.append(chars, [0, 0]).astype(np.uint32)
        one, two = room[quotes + 1], room[quotes + 2]
        inside = ~edge[np.minimum(quotes + 1, n)]
        short = inside & np.isin(one, [ord(c) for c in "stmd"])
        long = inside & ~edge[np.minimum(quotes + 2, n)] & (
            ((one == ord("r")) & (two == ord("e"))) | ((one == ord("v")) & (two == ord("e")))
            | ((one == ord("l")) & (two == ord("l"))))
        for found, width in ((short, 2), (long, 3)):
            at = quotes[found]
            start[at + 1] = False
            after = at + width
            start[after[after < n]] = True
    for s in special:
        start[s + 1:s + len(SPECIAL)] = False
    return np.flatnonzero(start)


class Split:
    """The pre-tokens of some texts: the distinct ones, and which one stands where.

    ``hashes`` are those of the distinct pre-tokens, ``which`` the index of
    each pre-token among them in reading order, ``first`` the number of
    pre-tokens before each text (one more entry than texts).
    """

    def __init__(self, texts: list[str]):
        joined = "".join(texts)
        chars = code_points(joined)
        ends = np.cumsum([0, *map(len, texts)])
        if not len(chars):
            self.hashes, self.which = np.zeros(0, np.uint64), np.zeros(0, np.int64)
            self.first, self._spans, self._joined = np.zeros(len(ends), np.int64), None, joined
            return
        special = []
        if SPECIAL in joined:
            for text, base in zip(texts, ends):
                at = text.find(SPECIAL)
                while at >= 0:
                    special.append(base + at)
                    at = text.find(SPECIAL, at + len(SPECIAL))
        special = np.array(special, np.int64)
        starts = _starts(chars, np.concatenate([ends, special, special + len(SPECIAL)]), special)
        stops = np.append(starts[1:], len(chars))
        every = SpanHashes(symbol_values(chars)).of(starts, stops)
        self.hashes, at, self.which = np.unique(every, return_index=True, return_inverse=True)
        self.first = np.searchsorted(starts, ends)
        self._spans, self._joined = (starts[at], stops[at]), joined

    def words(self, which: np.ndarray) -> list[str]:
        """The distinct pre-tokens with these indexes."""
        if not len(which):
            return []
        starts, stops = self._spans
        return [self._joined[a:b] for a, b in zip(starts[which].tolist(), stops[which].tolist())]


def in_parts(texts: list[str]) -> Iterator[tuple[list[str], np.ndarray]]:
    """Texts in groups of about ``CHUNK_CHARS``, with the index of the text that each part is from.

    A longer text is cut where white space follows another character: a
    pre-token begins there, whatever comes before.
    """
    parts: list[str] = []
    owner: list[int] = []
    size = 0
    for i, text in enumerate(texts):
        begin = 0
        while True:
            end = len(text)
            if end - begin > CHUNK_CHARS:
                cut = text.find(" ", begin + CHUNK_CHARS)
                while cut > 0 and text[cut - 1].isspace():
                    cut = text.find(" ", cut + 1)
                end = cut if cut > 0 else end
            parts.append(text[begin:end] if begin or end < len(text) else text)
            owner.append(i)
            size += end - begin
            if size >= CHUNK_CHARS:
                yield parts, np.array(owner)
                parts, owner, size = [], [], 0
            if end == len(text):
                break
            begin = end
    if parts:
        yield parts, np.array(owner)


class SeenWords:
    """Numbers the distinct pre-tokens in the order in which they first appear.

    ``add`` is called with each group of new ones, before their numbers are
    used; ``clear`` when numbering starts anew to bound the memory.
    """

    def __init__(self, add: Callable[[list[str]], None], clear: Callable[[], None]):
        self._add, self._clear = add, clear
        self._forget()

    def _forget(self) -> None:
        self._keys, self._number = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def numbers(self, split: Split) -> np.ndarray:
        """The number of each distinct pre-token of ``split``."""
        if len(self._keys) > MAX_KEPT:
            self._forget()
            self._clear()
        at = np.searchsorted(self._keys, split.hashes)
        known = at < len(self._keys)
        known[known] = self._keys[at[known]] == split.hashes[known]
        new = np.flatnonzero(~known)
        if not len(new):
            return self._number[at]
        self._add(split.words(new))
        self._number = np.insert(self._number, at[new], len(self._keys) + np.arange(len(new)))
        self._keys = np.insert(self._keys, at[new], split.hashes[new])
        return self._number[np.searchsorted(self._keys, split.hashes)]


class WordTable:
    """Token ids of the pre-tokens seen so far.

    ``encode`` gets distinct pre-tokens and returns a list of ids for each.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]]):
        self._encode = encode
        self._seen = SeenWords(self._add, self._clear)
        self._clear()

    def _clear(self) -> None:
        self._at, self._len, self._ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _add(self, words: list[str]) -> None:
        ids = self._encode(words)
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        self._at = np.concatenate([self._at, len(self._ids) + np.cumsum(lengths) - lengths])
        self._len = np.concatenate([self._len, lengths])
        flat = np.fromiter((x for row in ids for x in row), np.uint32, int(lengths.sum()))
        self._ids = np.concatenate([self._ids, flat])

    def ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in order, and how many come before each text (one more entry)."""
        split = Split(texts)
        if not len(split.which):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        row = self._seen.numbers(split)[split.which]
        lengths = self._len[row]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        place = np.repeat(self._at[row] - ends[:-1], lengths) + np.arange(ends[-1])
        return self._ids[place], ends[split.first]
