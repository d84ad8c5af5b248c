"""Search for short licence notices that tolerates typing errors.

A phrase that may hold up to e edits is split into e + 1 pieces.  By the pigeonhole
principle every match holds at least one piece unchanged, so an exact search for the
pieces finds all places worth a look; bounded-error matching then confirms each place and
counts its edits.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edupulse.llm.blocks import Block, map_blocks


class Notice(NamedTuple):
    """A phrase in lower case with single spaces, its label and the edits it may hold."""

    phrase: str
    label: str
    edits: int


BASE_NOTICES = (
    Notice("mit license", "mit", 1),
    Notice("apache license", "apache", 1),
    Notice("general public license", "gpl", 2),
)
NOTICES = BASE_NOTICES + (
    Notice("licensed under cc by", "cc-by", 1),
    Notice("creative commons attribution", "cc-by", 2),
    Notice("mozilla public license", "mpl", 2),
    Notice("redistribution and use in source and binary forms", "bsd", 3),
    Notice("all rights reserved", "proprietary", 1),
)

SPACE = 32
# Bytes of words: digits, ASCII letters (capitals in lower case) and all of non-ASCII text.
WORD_BYTES = np.full(256, SPACE, np.uint8)
for _byte in [*range(48, 58), *range(97, 123), *range(128, 256)]:
    WORD_BYTES[_byte] = _byte
WORD_BYTES[65:91] = WORD_BYTES[97:123]

SPANS = "array<struct<label:string,phrase:string,first_word:bigint,words:bigint,edits:int,text:string>>"


def pieces(phrase: str, edits: int) -> list[tuple[int, bytes]]:
    """``edits + 1`` disjoint parts of the phrase with their offsets."""
    raw = phrase.encode()
    cuts = [len(raw) * i // (edits + 1) for i in range(edits + 2)]
    return [(a, raw[a:b]) for a, b in zip(cuts, cuts[1:])]


def single_spaced(block: Block) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The words of all documents split by single spaces, the new offsets and word counts."""
    words = WORD_BYTES[block.data]
    is_word = words != SPACE
    after_word = np.zeros(len(words), bool)
    after_word[1:] = is_word[:-1]
    heads = block.starts[:-1]
    after_word[heads[heads < len(words)]] = False
    kept = np.concatenate([[0], np.cumsum(is_word | after_word)])
    begun = np.concatenate([[0], np.cumsum(is_word & ~after_word)])
    return (words[is_word | after_word].tobytes(), kept[block.starts],
            np.diff(begun[block.starts]))


def _places(text: bytes, starts: np.ndarray, notice: Notice, pattern) -> dict[tuple[int, int], tuple[int, int]]:
    """Matches of one notice as {(document, start): (end, edits)}."""
    phrase, slack = notice.phrase.encode(), notice.edits
    tried: set[int] = set()
    found: dict[tuple[int, int], tuple[int, int]] = {}
    loose: dict[tuple[int, int], tuple[int, int]] = {}
    for offset, piece in pieces(notice.phrase, slack):
        at = text.find(piece)
        while at >= 0:
            begin = at - offset
            if begin not in tried:
                tried.add(begin)
                doc = int(np.searchsorted(starts, at, side="right")) - 1
                low, high = int(starts[doc]), int(starts[doc + 1])
                window = text[max(low, begin - slack - 1):min(high, begin + len(phrase) + slack + 1)]
                shift = max(low, begin - slack - 1)
                end = begin + len(phrase)
                if begin >= low and text[begin:end] == phrase and end <= high \
                        and (begin == low or text[begin - 1] == SPACE) \
                        and (end == high or text[end] == SPACE):
                    found[doc, begin] = (end, 0)
                elif match := pattern.search(window):
                    a, b = shift + match.start(), shift + match.end()
                    if (a == low or text[a - 1] == SPACE) and (b == high or text[b] == SPACE):
                        edits = sum(match.fuzzy_counts)
                        if edits:
                            loose[doc, a] = min(loose.get((doc, a), (b, edits)), (b, edits),
                                                key=lambda x: x[1])
            at = text.find(piece, at + 1)
    exact = sorted(found)
    begins = [s for _, s in exact]
    for (doc, a), (b, edits) in sorted(loose.items()):
        near = bisect_left(begins, b)
        if not any(a < found[k][0] and k[1] < b for k in exact[max(0, near - 2):near + 1]):
            found[doc, a] = (b, edits)
    return found


def scan_licenses(docs: DataFrame, notices: Iterable[Notice] = NOTICES) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words and the spans of every notice found.

    A word is a run of digits, letters or non-ASCII characters.  A span gives its label and
    phrase, its first word counted from 0, its number of words, its edits (0: exact) and
    its text in lower case.  Null or empty texts have no words and no spans; repeated rows
    each get their own result, and other columns are ignored.
    """
    notices = tuple(notices)

    def work(block: Block) -> pa.RecordBatch:
        text, starts, n_words = single_spaced(block)
        # The blanks before a place count the words before it.
        blanks = np.append(0, np.cumsum(np.frombuffer(text, np.uint8) == SPACE))
        spans: list[list[dict]] = [[] for _ in n_words]
        for notice in notices:
            pattern = regex.compile(rb"(?b)(?<![^ ])(?:%s){e<=%d}(?![^ ])"
                                    % (regex.escape(notice.phrase.encode(), literal_spaces=True), notice.edits))
            for (doc, a), (b, edits) in sorted(_places(text, starts, notice, pattern).items()):
                spans[doc].append({
                    "label": notice.label, "phrase": notice.phrase,
                    "first_word": int(blanks[a] - blanks[starts[doc]]),
                    "words": int(blanks[b] - blanks[a]) + 1, "edits": edits,
                    "text": text[a:b].decode(errors="replace")})
        kind = pa.list_(pa.struct([("label", pa.string()), ("phrase", pa.string()),
                                   ("first_word", pa.int64()), ("words", pa.int64()),
                                   ("edits", pa.int32()), ("text", pa.string())]))
        return pa.RecordBatch.from_arrays(
            [block.rows.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(spans, kind)],
            ["doc_id", "n_words", "spans"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return map_blocks(docs, work, f"doc_id {doc_id}, n_words bigint, spans {SPANS}")


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence labels of every document.

    Exact places of the three base phrases are counted in ``n_base``; ``labels`` also holds
    what the tolerant search adds.  ``score`` is 1 for an exact notice and falls with the
    share of edited characters, 0 without any notice.
    """
    found = scan_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    phrases = [n.phrase for n in BASE_NOTICES]
    base = F.filter("spans", lambda s: (s["edits"] == 0) & s["phrase"].isin(phrases))
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    likeness = F.transform("spans", lambda s: 1 - s["edits"] / F.length(s["phrase"]))
    return found.withColumn("base", base).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min(F.transform("base", lambda s: s["first_word"])).alias("first_word"),
        F.array_max(F.transform("base", lambda s: s["first_word"])).alias("last_word"),
        labels("base").alias("base_labels"), labels("spans").alias("labels"),
        F.coalesce(F.array_max(likeness), F.lit(0.0)).alias("score"), "spans")
