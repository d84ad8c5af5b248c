"""Near-duplicate documents by a chosen-path set similarity join.

Every document has a row of minwise shingles.  Independent trees branch the documents by
some of these: documents that share the chosen shingle go to the same node, and nodes that
are still large branch again.  Small nodes are compared exhaustively on the minwise rows,
and what looks similar there is confirmed on the full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edupulse.llm.blocks import Block, groups_of, map_blocks, text_blocks
from edupulse.llm.components import connected_components
from edupulse.llm.shingles import mix, shingle_sets
from edupulse.session import new_run_dir, reliable_checkpoint

SIMILAR = 85
MINWISE = 64
TREES = 14
NODE_ROWS = 2000
LEAF_ROWS = 200_000
UNIT_SHINGLES = 4_000_000
DEPTH = 3
SEEDS = np.random.default_rng(29).integers(1, 1 << 62, MINWISE, np.uint64)


def minwise_rows(sets: list[np.ndarray]) -> np.ndarray:
    """For each set and each of MINWISE orders, 32 bits of the smallest shingle."""
    rows = np.zeros((len(sets), MINWISE), np.int32)
    filled = [i for i, s in enumerate(sets) if len(s)]
    if filled:
        joined = np.concatenate([sets[i] for i in filled])
        starts = np.cumsum([0, *(len(sets[i]) for i in filled[:-1])])
        for k, seed in enumerate(SEEDS):
            order = ((joined ^ seed) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
            rows[filled, k] = np.minimum.reduceat(order.astype(np.uint32), starts).view(np.int32)
    return rows


def set_summaries(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, n_shingles, digest of the set (null if empty), the minwise shingle that
    each tree starts from, and one byte of every minwise shingle.

    Bytes are enough to part and compare documents: equal shingles always have equal bytes.
    """
    def work(block: Block) -> pa.RecordBatch:
        sets = shingle_sets(block)
        digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
        rows = minwise_rows(sets)
        return pa.RecordBatch.from_arrays(
            [block.rows.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
             pa.array(digests, pa.binary()),
             pa.FixedSizeListArray.from_arrays(pa.array(rows[:, :TREES].ravel()), TREES).cast(pa.list_(pa.int32())),
             pa.array([row.tobytes() for row in rows.astype(np.uint8)], pa.binary())],
            ["doc_id", "n_shingles", "digest", "roots", "minwise"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return map_blocks(docs, work, f"doc_id {doc_id}, n_shingles bigint, digest binary, "
                                  "roots array<int>, minwise binary")


def units_of(group: str, row: str) -> Column:
    """One row per unit to compare: a group cut into ``parts`` has one for every two of them."""
    part = F.pmod(F.xxhash64(row), F.col("parts")).cast("int")
    return F.explode(F.when(F.col("parts") <= 2, F.array(F.xxhash64(group))).otherwise(
        F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.xxhash64(
            group, F.least(part, other), F.greatest(part, other)))))


def chosen_path_nodes(sets: DataFrame, node_rows: int, leaf_rows: int) -> DataFrame:
    """(node, doc_id, minwise) of nodes with at least two documents.

    At each level the documents of a node larger than ``node_rows`` part by two of the minwise
    columns, each on its own.  A similar pair stays together in more than one branch on
    average, so deeper levels hardly lose any.  Near copies do not part; what the last level
    leaves above ``leaf_rows`` is cut into units of about that size.
    """
    level = sets.select("doc_id", "minwise", F.explode(F.transform(
        "roots", lambda root, tree: F.xxhash64(tree, root))).alias("node"))
    leaves = None
    for depth in range(DEPTH):
        sizes = level.groupBy("node").count().where("count > 1")
        sized = reliable_checkpoint(level.join(sizes, "node"))
        last = depth == DEPTH - 1
        small = sized.where(F.lit(last) | (F.col("count") <= node_rows))
        leaves = small if leaves is None else leaves.unionByName(small)
        large = sized.where(F.col("count") > node_rows)
        if last or large.isEmpty():
            break
        picks = F.array_distinct(F.array(*(
            F.pmod(F.xxhash64("node", F.lit(salt)), F.lit(MINWISE)).cast("int") for salt in (1, 2))))
        level = large.select("doc_id", "minwise", F.explode(F.transform(
            picks, lambda c: F.xxhash64("node", c, F.substring("minwise", c + 1, F.lit(1))))).alias("node"))
    return leaves.withColumn("parts", F.ceil(2 * F.col("count") / F.lit(leaf_rows)).cast("int")) \
        .select(units_of("node", "doc_id").alias("node"), "doc_id", "minwise")


def grow_groups(count: int, similar: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """(member, first member) of all components of size two or more.

    ``similar(i, others)`` tells which others resemble i.  A member found is not compared
    again with its own group, so a group of copies takes linear time; all else is compared
    exhaustively.
    """
    left = np.arange(count)
    while len(left) > 1:
        first, left = left[0], left[1:]
        frontier = [first]
        while frontier and len(left):
            hit = similar(frontier.pop(), left)
            for member in left[hit].tolist():
                yield member, int(first)
                frontier.append(member)
            left = left[~hit]


def _links(doc_ids: np.ndarray, pairs: list[tuple[int, int]], kind: pa.DataType) -> pa.RecordBatch:
    index = np.array(pairs, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(doc_ids[index[:, i]], kind) for i in (0, 1)], ["a", "b"])


def candidate_links(nodes: DataFrame, similarity: int) -> DataFrame:
    """Pairs within a node that agree on enough of the minwise columns.

    A pair at the threshold agrees on ``similarity`` of 100; 30 less are asked for, which
    one in fifty million misses at 80, and fewer above.  A node's groups come as links to their first member.
    """
    doc_id = nodes.schema["doc_id"].dataType.simpleString()

    def run(batches):
        for node in groups_of(batches, "node"):
            rows = np.frombuffer(b"".join(node.column("minwise").to_pylist()), np.uint8).reshape(-1, MINWISE)
            ids = node.column("doc_id").to_numpy()

            def similar(i: int, others: np.ndarray) -> np.ndarray:
                # Eight columns at a time: each byte of the sum counts up to eight.
                agree = (rows[others] == rows[i]).view(np.uint64).sum(1).view(np.uint8).reshape(-1, 8).sum(1)
                return 100 * agree >= (similarity - 30) * MINWISE

            found = list(grow_groups(len(rows), similar))
            if found:
                yield _links(ids, found, node.schema.field("doc_id").type)

    return nodes.repartition("node").sortWithinPartitions("node").select("node", "doc_id", "minwise") \
        .mapInArrow(run, f"a {doc_id}, b {doc_id}")


def confirmed_links(texts: DataFrame, similarity: int) -> DataFrame:
    """Links between the texts of one unit whose full sets are similar enough."""
    doc_id = texts.schema["doc_id"].dataType.simpleString()

    def run(batches):
        for unit in groups_of(batches, "unit"):
            sets = [s for block in text_blocks(unit.to_batches()) for s in shingle_sets(block)]
            sizes = np.array([len(s) for s in sets])
            distinct, numbers = np.unique(np.concatenate(sets), return_inverse=True)
            starts, marked = np.cumsum([0, *sizes]), np.zeros(len(distinct), bool)

            def similar(i: int, others: np.ndarray) -> np.ndarray:
                marked[:] = False
                marked[numbers[starts[i]:starts[i + 1]]] = True
                if len(others) < 64:
                    common = np.array([marked[numbers[starts[j]:starts[j + 1]]].sum() for j in others])
                else:
                    common = np.add.reduceat(marked[numbers], starts[:-1], dtype=np.int64)[others]
                return 100 * common >= similarity * (sizes[i] + sizes[others] - common)

            if found := list(grow_groups(len(sets), similar)):
                yield _links(unit.column("doc_id").to_numpy(), found, unit.schema.field("doc_id").type)

    return texts.repartition("unit").sortWithinPartitions("unit").select("unit", "doc_id", "text") \
        .mapInArrow(run, f"a {doc_id}, b {doc_id}")


def near_duplicate_groups(docs: DataFrame, similarity: int = SIMILAR, node_rows: int = NODE_ROWS,
                          leaf_rows: int = LEAF_ROWS, unit_shingles: int = UNIT_SHINGLES) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles, component_id and kept.

    Documents whose shingle sets have a Jaccard similarity of at least ``similarity`` percent are linked;
    ``component_id`` is the smallest doc_id that links reach, and only that document is
    kept.  Texts that are null, empty or without words link with nothing.  Equal sets are
    joined by their digest before the trees, so copies cost one row each.  A pair at the
    threshold is missed with a chance below one in five million, even if all its nodes branch
    at every level (for thresholds from 80; ten times less at 85).
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "shingle-sets")
    set_summaries(docs).write.parquet(path)
    summaries = spark.read.parquet(path)
    distinct = reliable_checkpoint(summaries.where("digest IS NOT NULL").groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("roots").alias("roots"),
        F.first("minwise").alias("minwise")))

    clusters = connected_components(candidate_links(chosen_path_nodes(distinct, node_rows, leaf_rows), similarity))
    clusters = clusters.join(distinct.select(F.col("doc_id").alias("node"), "n_shingles"), "node")
    # A cluster too large for one task is cut into parts, and every two parts make a unit.
    parts = clusters.groupBy("component").agg(
        F.ceil(2 * F.sum("n_shingles") / F.lit(unit_shingles)).cast("int").alias("parts"))
    units = clusters.join(parts, "component").select(
        F.col("node").alias("doc_id"), units_of("component", "node").alias("unit"))
    texts = docs.select("doc_id", "text").join(units, "doc_id")
    components = connected_components(confirmed_links(texts, similarity))

    first = distinct.select("digest", F.col("doc_id").alias("node"))
    root = F.coalesce("component", "node", "doc_id")
    return summaries.select("doc_id", "n_shingles", "digest").join(first, "digest", "left") \
        .join(components, "node", "left") \
        .select("doc_id", "n_shingles", root.alias("component_id"), (root == F.col("doc_id")).alias("kept"))


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document and which one of each group to keep."""
    return near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
