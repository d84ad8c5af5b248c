"""Document fingerprints from content-defined chunks.

A rolling gear hash of the last 32 bytes sets chunk borders, so text that moves keeps its
chunks.  Borders are normalised: a strict condition holds before the usual chunk size and
a loose one after it.  A fingerprint is the sorted set of chunk digests, each with its
length, and two fingerprints share as much as the lengths of their common chunks.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from edupulse.llm.blocks import text_blocks

SHORTEST, USUAL, LONGEST = 24, 64, 512
STRICT_BITS, LOOSE_BITS = 8, 5
_random = np.random.default_rng(11)
GEAR = _random.integers(0, 1 << 32, 256, np.uint32)
LETTERS = _random.integers(0, 1 << 63, 256, np.uint64)
# Powers of an odd number, by which a chunk's digest is freed from where the chunk stands.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
CHUNK = np.dtype([("digest", ">u8"), ("length", ">u2")])


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def gear_hash(data: np.ndarray) -> np.ndarray:
    """At every byte the hash of the 32 bytes that end there, by doubling the window."""
    hashed = GEAR[data]
    for width in (1, 2, 4, 8, 16):
        longer = hashed.copy()
        longer[width:] += hashed[:-width] << np.uint32(width)
        hashed = longer
    return hashed


def chunk_ends(strict: list[int], loose: list[int], start: int, end: int) -> list[int]:
    """Ends of the chunks of one text, given all positions that meet each condition."""
    ends = []
    while end - start > SHORTEST:
        usual, longest = min(start + USUAL, end), min(start + LONGEST, end)
        i = bisect_left(strict, start + SHORTEST)
        if i < len(strict) and strict[i] < usual:
            start = strict[i]
        else:
            i = bisect_left(loose, usual)
            start = loose[i] if i < len(loose) and loose[i] < longest else longest
        ends.append(start)
    if end > start:
        ends.append(end)
    return ends


def fingerprints(texts: list[bytes]) -> list[np.ndarray]:
    """Per text its distinct chunks, sorted; an empty text has none."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    if not len(data):
        return [np.zeros(0, CHUNK)] * len(texts)
    # Each hash looks 32 bytes back; the shortest chunk is skipped, so borders in the first
    # bytes of a text may depend on its neighbour only where the hash is not yet full.
    hashed = gear_hash(data)
    offsets = np.cumsum([0, *map(len, texts)])
    full = np.ones(len(data), bool)
    for lead in range(31):
        at = offsets[:-1] + lead
        full[at[at < len(data)]] = False
    loose = np.flatnonzero((hashed >> np.uint32(32 - LOOSE_BITS) == 0) & full)
    strict = loose[hashed[loose] >> np.uint32(32 - STRICT_BITS) == 0] + 1
    loose, strict = (loose + 1).tolist(), strict.tolist()
    ends = [chunk_ends(strict, loose, a, b) for a, b in zip(offsets.tolist(), offsets[1:].tolist())]
    counts = np.array([len(x) for x in ends])
    stop = np.array([x for part in ends for x in part], np.int64)
    begin = np.concatenate([[0], stop[:-1]])
    sums = np.concatenate([[np.uint64(0)], np.cumsum(LETTERS[data] * _powers(BASE, len(data)))])
    digest = (sums[stop] - sums[begin]) * _powers(INVERSE, len(data) + 1)[begin]
    chunks = np.empty(len(stop), CHUNK)
    chunks["digest"], chunks["length"] = digest, stop - begin
    owner = np.repeat(np.arange(len(texts)), counts)
    order = np.lexsort((digest, owner))
    chunks, owner, digest = chunks[order], owner[order], digest[order]
    new = np.ones(len(chunks), bool)
    new[1:] = (digest[1:] != digest[:-1]) | (owner[1:] != owner[:-1])
    return np.split(chunks[new], np.cumsum(np.bincount(owner[new], minlength=len(texts)))[:-1])


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """The share of a's distinct chunks, by length, that b holds too; 1 if both are empty."""
    if not len(a):
        return float(not len(b))
    both = np.isin(a["digest"], b["digest"], kind="sort")
    return float(a["length"][both].sum(dtype=np.int64) / a["length"].sum(dtype=np.int64))


def compare_texts(rows: DataFrame, others: tuple[str, ...] = ()) -> DataFrame:
    """Replace the texts of every row by fingerprints and compare them.

    ``text`` gives ``fingerprint``; each further text column ``c`` in ``others`` gives
    ``c_fingerprint`` and ``near_c``, the share of ``text`` that c holds too.  All other
    columns stay and must not have these names.  Null texts count as empty: their
    fingerprint is the empty string, and two empty texts are alike.  Equal texts have equal
    fingerprints, repeated rows each keep their own, and an empty table stays empty.
    """
    kept = [c for c in rows.columns if c not in ("text", *others)]
    fields = [f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in kept] + ["fingerprint string"]
    for c in others:
        fields += [f"`{c}_fingerprint` string", f"`near_{c}` double"]
    names = kept + ["fingerprint", *(n for c in others for n in (f"{c}_fingerprint", f"near_{c}"))]

    def run(batches):
        for block in text_blocks(batches):
            own = fingerprints([block.raw(i) for i in range(len(block.starts) - 1)])
            columns = [block.rows.column(c) for c in kept] + [pa.array([x.tobytes().hex() for x in own])]
            for c in others:
                theirs = fingerprints([(t or "").encode() for t in block.rows.column(c).to_pylist()])
                columns += [pa.array([x.tobytes().hex() for x in theirs]),
                            pa.array([containment(a, b) for a, b in zip(own, theirs)], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names)

    return rows.select(*kept, "text", *others).mapInArrow(run, ", ".join(fields))
