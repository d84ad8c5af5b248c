"""Which tokens of two tokenizers stand for the same stretches of text.

Both tokenize a text; wherever tokens of both end at the same byte the text is cut, and all
tokens between two cuts are linked.  Most stretches hold one token of each with the same
bytes.  A table made once from the vocabularies names that partner, so tasks count such
pairs in a vector as long as the vocabulary, and only the other pairs are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edupulse.llm.blocks import text_blocks
from edupulse.llm.pretokens import parse_ranks, read_ranks, word_encoder
from edupulse.llm.sentence_pieces import BLANK, piece_bytes, read_model
from edupulse.session import new_run_dir, reliable_checkpoint

# A pair of ids in one integer: A's id in the upper bits, B's in the lower ones.
ID_BITS = 20
LOWER = (1 << ID_BITS) - 1
HELD_PAIRS = 2_000_000
# The most frequent pairs are looked up in every task, all others by a join.
FREQUENT_PAIRS = 1 << 18


class Vocabulary:
    """What the ids of one tokenizer stand for."""

    def __init__(self, pieces: dict[int, bytes]):
        size = max(pieces) + 1
        if size > LOWER:
            raise ValueError(f"ids have to be below {LOWER}")
        self.lengths = np.zeros(size, np.int64)
        self.lengths[list(pieces)] = [len(raw) for raw in pieces.values()]
        self.ids = {raw: i for i, raw in pieces.items()}
        self.written = {end: np.array([f"{i}{end}" for i in range(size)], object) for end in ",|;"}


class Aligner:
    """Aligns a byte-level tokenizer (A) with a piece model (B)."""

    def __init__(self, a_ranks: bytes, b_model: bytes):
        self.encode_a = word_encoder(a_ranks).ids
        self.a = Vocabulary({i: raw for raw, i in parse_ranks(a_ranks).items()})
        self.model = sentencepiece.SentencePieceProcessor(model_proto=b_model)
        # A piece comes before the single byte that it equals, as encoding prefers it.
        pieces = sorted(piece_bytes(self.model).items(), key=lambda x: not self.model.is_byte(x[0]))
        self.b = Vocabulary(dict(pieces))
        self.partner = np.full(len(self.a.lengths), -1, np.int64)
        for raw, i in self.a.ids.items():
            self.partner[i] = self.b.ids.get(raw, -1)

    def tokens(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids by A and by B of a blank and each text; none if the piece model changes the text."""
        kept = [t if t and BLANK not in t and self.model.normalize(t) == (" " + t).replace(" ", BLANK) else ""
                for t in texts]
        return ([np.frombuffer(ids, "<u4").astype(np.int64) for ids in self.encode_a([t and " " + t for t in kept])],
                [np.array(ids, np.int64) for ids in self.model.encode(kept, num_threads=1)])


@lru_cache(maxsize=1)
def aligner(a_ranks: bytes, b_model: bytes) -> Aligner:
    """One aligner per Python worker, so that later tasks find its words cached."""
    return Aligner(a_ranks, b_model)


def counted(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, with the sum of their times."""
    order = np.argsort(keys)
    keys, times = keys[order], times[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[first], np.add.reduceat(times, first) if len(first) else times


def group_links(group_a: np.ndarray, a: np.ndarray, group_b: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, ...]:
    """(group, pair, times): each different id of A with each of B in the same group.

    Groups ascend on both sides and occur on both.
    """
    keys_a, times_a = counted(group_a << ID_BITS | a, np.ones(len(a), np.int64))
    keys_b, times_b = counted(group_b << ID_BITS | b, np.ones(len(b), np.int64))
    first = np.searchsorted(keys_b >> ID_BITS, keys_a >> ID_BITS)
    partners = np.searchsorted(keys_b >> ID_BITS, keys_a >> ID_BITS, "right") - first
    ours = np.repeat(np.arange(len(keys_a)), partners)
    theirs = np.arange(len(ours)) + np.repeat(first - np.cumsum(partners) + partners, partners)
    return (keys_a[ours] >> ID_BITS, (keys_a[ours] & LOWER) << ID_BITS | keys_b[theirs] & LOWER,
            times_a[ours] * times_b[theirs])


def align_texts(both: Aligner, texts: list[str]) -> dict[str, list]:
    """The columns that :func:`align_documents` adds, for some texts at once."""
    by_a, by_b = both.tokens(texts)
    a, b = np.concatenate(by_a), np.concatenate(by_b)
    count = len(texts)
    owner_a, owner_b = (np.repeat(np.arange(count), [len(x) for x in side]) for side in (by_a, by_b))
    # Both cover the same bytes, so texts laid end to end are cut at their borders anyway.
    ends_a, ends_b = np.cumsum(both.a.lengths[a]), np.cumsum(both.b.lengths[b])
    at_a, at_b = (np.zeros((ends_a[-1] if len(a) else 0) + 1, bool) for _ in "ab")
    at_a[ends_a] = at_b[ends_b] = True
    last_a, last_b = at_b[ends_a], at_a[ends_b]
    group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
    owner = owner_a[last_a]
    size_a, size_b = np.bincount(group_a, minlength=len(owner)), np.bincount(group_b, minlength=len(owner))
    single = (size_a == 1) & (size_b == 1)
    odd_a, odd_b = ~single[group_a], ~single[group_b]
    group, pair, times = group_links(group_a[odd_a], a[odd_a], group_b[odd_b], b[odd_b])
    pairs = np.concatenate([a[~odd_a] << ID_BITS | b[~odd_b], pair])
    where = np.concatenate([owner[single], owner[group]])
    keys, times = counted(where << 2 * ID_BITS | pairs, np.concatenate([np.ones(single.sum(), np.int64), times]))
    cuts = np.searchsorted(keys >> 2 * ID_BITS, np.arange(1, count))
    # Written in order: the ids of A in a group, then those of B.
    written = np.empty(len(a) + len(b), object)
    written[np.arange(len(a)) + np.append(0, np.cumsum(size_b))[group_a]] = np.where(
        last_a, both.a.written["|"][a], both.a.written[","][a])
    written[np.arange(len(b)) + np.cumsum(size_a)[group_b]] = np.where(
        last_b, both.b.written[";"][b], both.b.written[","][b])
    ends = np.cumsum([len(x) + len(y) for x, y in zip(by_a, by_b)]).tolist()
    per_text = lambda owners, weights=None: np.bincount(owners, weights, count).astype(np.int64)
    return {"n_a": per_text(owner_a), "n_b": per_text(owner_b), "n_groups": per_text(owner),
            "n_links": per_text(owner, size_a * size_b),
            "groups": ["".join(written[x:y])[:-1] for x, y in zip([0, *ends], ends)],
            "pairs": [x.tobytes() for x in np.split(keys & (1 << 2 * ID_BITS) - 1, cuts)],
            "times": [x.tobytes() for x in np.split(times, cuts)]}


def align_documents(docs: DataFrame, a_ranks: bytes, b_model: bytes) -> DataFrame:
    """Per row of ``docs``: doc_id, n_a, n_b, n_groups, n_links, groups (as text, ``a1,a2|b1;a3|b2``),
    pairs and times.

    A encodes a blank and the text, B the text, before which it puts a blank itself.
    ``pairs`` holds the distinct linked ids as 64-bit integers and ``times`` how often each is
    linked.  A text that is null or empty, or that the piece model would change, has no
    tokens.  Repeated rows are aligned each, an empty table gives no rows, and other columns
    are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast((a_ranks, b_model))

    def run(batches) -> Iterator[pa.RecordBatch]:
        both = aligner(*shared.value)
        for block in text_blocks(batches):
            found = align_texts(both, [block.raw(i).decode(errors="replace") for i in range(len(block.starts) - 1)])
            yield pa.RecordBatch.from_arrays([block.rows.column("doc_id"), *map(pa.array, found.values())],
                                             ["doc_id", *found])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {doc_id}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, "
             "pairs binary, times binary")


def pair_counts(aligned: DataFrame, partner: np.ndarray) -> DataFrame:
    """(pair, docs): in how many rows of ``aligned`` each pair of ids is linked."""
    def batch(pairs, docs):
        return pa.RecordBatch.from_arrays([pa.array(pairs, pa.int64()), pa.array(docs, pa.int64())], ["pair", "docs"])

    def run(batches):
        same, held, size = np.zeros(len(partner), np.int64), [], 0
        for rows in batches:
            pairs = np.frombuffer(b"".join(rows.column("pairs").to_pylist()), np.int64)
            regular = partner[pairs >> ID_BITS] == pairs & LOWER
            same += np.bincount(pairs[regular] >> ID_BITS, minlength=len(partner))
            held.append(pairs[~regular])
            size += len(held[-1])
            if size > HELD_PAIRS:
                yield batch(*np.unique(np.concatenate(held), return_counts=True))
                held, size = [], 0
        if held:
            yield batch(*np.unique(np.concatenate(held), return_counts=True))
        a = np.flatnonzero(same)
        yield batch(a << ID_BITS | partner[a], same[a])

    return aligned.select("pairs").mapInArrow(run, "pair bigint, docs bigint") \
        .groupBy("pair").agg(F.sum("docs").alias("docs"))


def link_statistics(aligned: DataFrame, partner: np.ndarray, frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """Adds n_best and count_sum to ``aligned``, which needs a unique ``place`` for every row.

    ``count_sum`` adds up, over all links of a row, in how many rows the same ids are linked;
    ``n_best`` counts the links to the partner that A's id has most often (ties included).
    The ``frequent_pairs`` most frequent pairs are sent to all tasks; the counts of the others
    are joined, where none of them can be hot.
    """
    spark = aligned.sparkSession
    counts = reliable_checkpoint(pair_counts(aligned, partner))
    best = np.zeros(len(partner), np.int64)
    for a, docs in counts.groupBy(F.shiftright("pair", ID_BITS).alias("a")).agg(F.max("docs")).collect():
        best[a] = docs
    frequent = counts.orderBy(F.desc("docs"), "pair").limit(frequent_pairs).toPandas().sort_values("pair")
    shared = spark.sparkContext.broadcast((best, frequent["pair"].to_numpy(np.int64), frequent["docs"].to_numpy(np.int64)))

    def links(rows: pa.RecordBatch):
        pairs, times = (np.frombuffer(b"".join(rows.column(c).to_pylist()), np.int64) for c in ("pairs", "times"))
        sizes = [len(x) // 8 for x in rows.column("pairs").to_pylist()]
        best, known, docs = shared.value
        at = np.searchsorted(known, pairs)
        found = np.append(known, -1)[at] == pairs
        return np.repeat(np.arange(rows.num_rows), sizes), pairs, times, best, found, np.append(docs, 0)[at]

    def known_links(batches):
        for rows in batches:
            row, pairs, times, best, found, docs = links(rows)
            times = np.where(found, times, 0)
            sums = np.zeros((2, rows.num_rows), np.int64)
            np.add.at(sums[0], row, times * (docs == best[pairs >> ID_BITS]))
            np.add.at(sums[1], row, times * docs)
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(c) for c in kept), *map(pa.array, sums)], [*kept, "n_best", "count_sum"])

    def other_links(batches):
        for rows in batches:
            row, pairs, times, best, found, _ = links(rows)
            yield pa.RecordBatch.from_arrays(
                [rows.column("place").take(pa.array(row[~found])), pa.array(pairs[~found]), pa.array(times[~found]),
                 pa.array(best[pairs[~found] >> ID_BITS])], ["place", "pair", "times", "best"])

    kept = [c for c in aligned.columns if c not in ("pairs", "times")]
    fields = [f"`{c}` {aligned.schema[c].dataType.simpleString()}" for c in kept]
    known = aligned.mapInArrow(known_links, ", ".join([*fields, "n_best bigint, count_sum bigint"]))
    rest = aligned.select("place", "pairs", "times") \
        .mapInArrow(other_links, "place bigint, pair bigint, times bigint, best bigint").join(counts, "pair") \
        .groupBy("place").agg(F.sum(F.when(F.col("docs") == F.col("best"), F.col("times")).otherwise(0)).alias("_best"),
                              F.sum(F.col("times") * F.col("docs")).alias("_sum"))
    return known.join(rest, "place", "left").select(
        *kept, (F.col("n_best") + F.coalesce("_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("_sum", F.lit(0))).alias("count_sum"))


def document_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers line up in every document."""
    a_ranks, b_model = read_ranks("byte_bpe_50k.tiktoken"), read_model("piece_bpe_32k.model")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    path = new_run_dir(spark, "aligned-tokens")
    align_documents(docs, a_ranks, b_model) \
        .withColumn("groups_sha256", F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")) \
        .withColumn("place", F.monotonically_increasing_id()).drop("groups") \
        .write.option("compression", "zstd").parquet(path)
    return link_statistics(spark.read.parquet(path), Aligner(a_ranks, b_model).partner).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
