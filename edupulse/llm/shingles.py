"""Sets of word shingles as sorted 64-bit hashes."""

from __future__ import annotations

import hashlib

import numpy as np

from edupulse.llm.blocks import Block

WORDS = 5
_random = np.random.default_rng(23)
PLACES = _random.integers(1, 1 << 62, 1 << 12, np.uint64) * np.uint64(2) + np.uint64(1)
ORDER = _random.integers(1, 1 << 62, WORDS, np.uint64) * np.uint64(2) + np.uint64(1)
LOWER = np.arange(256, dtype=np.uint64)
LOWER[65:91] += 32


def mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return values ^ (values >> np.uint64(33))


def hashed_words(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, split by white space and without the case of A-Z, and n + 1
    offsets of the texts' words among them.

    Words of over 4,096 bytes are hashed by a digest of their text.
    """
    inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
    before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
    heads = starts[:-1]
    before[heads[heads < len(data)]] = False
    begins = np.flatnonzero(inside & ~before)
    if not len(begins):
        return np.zeros(0, np.uint64), np.zeros(len(starts), np.int64)
    place = np.arange(begins[0], len(data)) - np.repeat(begins, np.diff([*begins, len(data)]))
    letters = np.where(inside, LOWER[data] + np.uint64(1), np.uint64(0))[begins[0]:]
    words = mix(np.add.reduceat(letters * PLACES[place % len(PLACES)], begins - begins[0]))
    ends = np.append(begins[1:], len(data))
    for i in np.flatnonzero(ends - begins > len(PLACES)):
        word = data[begins[i]:ends[i]].tobytes().rstrip(b" \t\n\v\f\r").lower()
        if len(word) > len(PLACES):
            words[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
    return words, np.searchsorted(begins, starts)


def shingle_sets(block: Block) -> list[np.ndarray]:
    """Per text the sorted hashes of its distinct runs of five words.

    Fewer than five words make one shingle; no words, an empty set.
    """
    words, firsts = hashed_words(block.data, block.starts)
    padded = np.concatenate([words, np.zeros(WORDS, np.uint64)])
    runs = mix(sum(padded[i:len(words) + i] * ORDER[i] for i in range(WORDS)))
    sets = []
    for a, b in zip(firsts.tolist(), firsts[1:].tolist()):
        if b - a >= WORDS:
            sets.append(np.unique(runs[a:b - WORDS + 1]))
        else:
            sets.append(mix((words[a:b] * ORDER[:b - a]).sum(keepdims=True) + np.uint64(b - a)) if b > a
                        else np.zeros(0, np.uint64))
    return sets
