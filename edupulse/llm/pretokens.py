"""Byte-level BPE ids of whole texts, encoding each distinct word of a block once.

The published split pattern is applied to code points with array operations, as most of a
large corpus repeats words that are already encoded.
"""

from __future__ import annotations

import base64
import hashlib
import os
import sys
from collections.abc import Callable
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import regex

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
OTHER, LETTER, NUMBER, SPACE = range(4)
WHITE_SPACE = "\t\n\v\f\r \x85\xa0     　" + "".join(map(chr, range(0x2000, 0x200B)))
SUFFIXES = ("s", "t", "re", "ve", "m", "ll", "d")
# Odd factors per position, to tell words apart by a sum over their characters.
WEIGHTS = np.random.default_rng(5).integers(1, 1 << 62, 1 << 12, np.uint64) * np.uint64(2) + np.uint64(1)
CACHED_WORDS = 600_000
LONGEST = len(WEIGHTS)


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """Letter, number, white space or other for every code point."""
    kinds = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    every = "".join(map(chr, range(len(kinds))))
    for kind, name in ((LETTER, "L"), (NUMBER, "N")):
        for found in regex.finditer(rf"\p{{{name}}}+", every):
            kinds[found.start():found.end()] = kind
    kinds[[ord(c) for c in WHITE_SPACE]] = SPACE
    return kinds


def word_starts(codes: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where the words of the pattern start; ``texts`` are the offsets at which texts start."""
    if not len(codes):
        return np.zeros(0, np.int64)
    kind = _kinds()[codes]
    head = np.zeros(len(codes) + 1, bool)
    head[texts] = head[-1] = True
    change = head.copy()
    change[1:-1] |= kind[1:] != kind[:-1]
    change[0] = True
    # A word takes one blank before it; the white space left of that is a word of its own.
    blank_before = np.zeros(len(codes), bool)
    blank_before[1:] = (codes[:-1] == 32) & ~head[1:-1]
    starts = change[:-1] & ~((kind != SPACE) & blank_before)
    starts[:-1] |= (kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~head[1:-1]
    quotes = np.flatnonzero((codes == 39) & starts & change[1:])
    for suffix in SUFFIXES:
        at = quotes[quotes + len(suffix) < len(codes)]
        for i, letter in enumerate(suffix, 1):
            at = at[(codes[at + i] == ord(letter)) & ~head[at + i]]
        starts[at + 1] = False
        end = at + len(suffix) + 1
        starts[end[end < len(codes)]] |= kind[end[end < len(codes)]] != SPACE
    return np.flatnonzero(starts)


class Words(NamedTuple):
    """Distinct words of some texts by a 64-bit mark, and which word stands where.

    Words of over LONGEST characters are marked by a digest of their text.
    """

    marks: list[int]
    texts: Callable[[int], str]
    places: list[int]
    cuts: list[int]


def distinct_words(texts: list[str]) -> Words:
    """``places`` numbers the distinct word at each place; ``cuts`` are the texts' bounds in it."""
    joined = "".join(texts)
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    heads = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    starts = word_starts(codes, heads[:-1][np.diff(heads) > 0])
    if not len(starts):
        return Words([], str, [], [0] * len(heads))
    ends = np.append(starts[1:], len(codes))
    place = np.arange(len(codes)) - np.repeat(starts, ends - starts)
    marks = np.add.reduceat((codes + np.uint64(1)) * WEIGHTS[place % LONGEST], starts)
    for i in np.flatnonzero(ends - starts > LONGEST):
        word = codes[starts[i]:ends[i]].tobytes()
        marks[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
    distinct, first, word = np.unique(marks, return_index=True, return_inverse=True)
    return Words(distinct.tolist(), lambda i: joined[starts[first[i]]:ends[first[i]]],
                 word.tolist(), np.searchsorted(starts, heads).tolist())


def parse_ranks(ranks: bytes) -> dict[bytes, int]:
    return {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}


class WordEncoder:
    """Ids of texts by the ranks of a ``.tiktoken`` file, with a bounded cache of words."""

    def __init__(self, ranks: bytes):
        import tiktoken

        self.encode = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=parse_ranks(ranks),
                                        special_tokens={}).encode_ordinary
        self.words: dict[int, bytes] = {}

    def ids(self, texts: list[str]) -> list[bytes]:
        """Per text its ids as little-endian unsigned 32-bit integers."""
        words, known = distinct_words(texts), self.words
        if len(known) > CACHED_WORDS:
            known.clear()
        found = list(map(known.get, words.marks))
        for i, ids in enumerate(found):
            if ids is None:
                word = words.texts(i)
                found[i] = np.array(self.encode(word), "<u4").tobytes()
                if len(word) <= LONGEST:
                    known[words.marks[i]] = found[i]
        pieces = list(map(found.__getitem__, words.places))
        return [b"".join(pieces[a:b]) for a, b in zip(words.cuts, words.cuts[1:])]


@lru_cache(maxsize=2)
def word_encoder(ranks: bytes) -> WordEncoder:
    """One encoder per Python worker, so that later tasks find its words cached."""
    return WordEncoder(ranks)


def read_ranks(name: str, folder: str | None = None) -> bytes:
    """A rank file from ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()
