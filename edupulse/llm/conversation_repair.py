"""The cheapest edits that make a conversation alternate between user and assistant.

What a row can become depends only on its role and fault, so equal consecutive rows form a
run.  The costs between states (nothing yet, after system, after user, after assistant) are
a small matrix for each kind of row; sums and minima take the place of products and sums,
and a run of any length is advanced by powers of two of its matrix.  Once the cost from
each place to the end is known, the choices are read off from the start.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edupulse.session import new_run_dir

WHITE_SPACE = " \t\n\x0b\x0c\r"
DELETE, INSERT, RE_ROLE, TRUNCATED = 4, 3, 3, 3
NEVER = 1 << 60
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
# A kind of row is four times its role (s, u, a or other) plus its fault.
ROLES = "sua"
FINE, CUT_OFF, BLANK, DUPLICATE = range(4)
FIRST_SEEN = -1
AFTER_INSERT = (USER, USER, ASSISTANT, USER)
# What it costs to end in each state: only nothing at all and an assistant's turn are complete.
AT_END = (0, 2 * INSERT, INSERT, 0)
UNROLLED = 1024

COUNTS = [(c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
PLAN = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"


def row_edits(kind: int, state: int) -> Iterator[tuple[str, int, int]]:
    """(initial, cost, next state) of the edits that take in a row, in order of their initials."""
    role, fault = divmod(kind, 4)
    yield "D", DELETE, state
    if fault < BLANK:
        extra = TRUNCATED if fault == CUT_OFF else 0
        wanted = AFTER_INSERT[state]
        if (role, state) == (0, EMPTY):
            yield "K", extra, SYSTEM
        if role + 1 == wanted:
            yield "K", extra, wanted
        yield "R", RE_ROLE + extra, wanted


@lru_cache(maxsize=None)
def power(kind: int, exponent: int) -> tuple[tuple[int, ...], ...]:
    """Least costs from state to state over ``2 ** exponent`` rows of a kind."""
    if exponent:
        half = power(kind, exponent - 1)
        return tuple(tuple(min(half[i][k] + half[k][j] for k in STATES) for j in STATES) for i in STATES)
    costs = [[NEVER] * 4 for _ in STATES]
    for start in STATES:
        state, inserted = start, 0
        for _ in range(3):
            for _, cost, after in row_edits(kind, state):
                costs[start][after] = min(costs[start][after], inserted + cost)
            state, inserted = AFTER_INSERT[state], inserted + INSERT
    return tuple(map(tuple, costs))


def before_run(kind: int, length: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs to the end from before a run, given those from after it."""
    exponent = 0
    while length:
        if length & 1:
            step = power(kind, exponent)
            after = tuple(min(step[i][j] + after[j] for j in STATES) for i in STATES)
        length, exponent = length >> 1, exponent + 1
    return after


def unroll(kind: int, length: int, state: int, after: tuple[int, ...]) -> tuple[str, int]:
    """The edits of a run that starts in ``state``, and the state that they end in."""
    if length > UNROLLED:
        edits, half = [], length // 2
        for part, rest in ((length - half, half), (half, 0)):
            found, state = unroll(kind, part, state, before_run(kind, rest, after))
            edits.append(found)
        return "".join(edits), state
    costs = [after]
    for _ in range(length):
        costs.append(before_run(kind, 1, costs[-1]))
    edits = []
    while len(costs) > 1:
        here, then = costs[-1], costs[-2]
        options = [(edit, cost + then[to], to) for edit, cost, to in row_edits(kind, state)]
        options.insert(1, ("I", INSERT + here[AFTER_INSERT[state]], AFTER_INSERT[state]))
        edit, state = next((edit, to) for edit, cost, to in options if cost == here[state])
        edits.append(edit)
        if edit != "I":
            costs.pop()
    return "".join(edits), state


def cheapest_edits(runs: tuple[tuple[int, int], ...]) -> tuple[int, str]:
    """Cost and edits (initials in order, the first in ASCII order of equally cheap ones)."""
    costs = [AT_END]
    for kind, length in reversed(runs):
        costs.append(before_run(kind, length, costs[-1]))
    edits, state = [], EMPTY
    for (kind, length), after in zip(runs, costs[-2::-1]):
        found, state = unroll(kind, length, state, after)
        edits.append(found)
    return costs[-1][EMPTY], "".join(edits) + "I" * (AT_END[state] // INSERT)


remembered_edits = lru_cache(1 << 16)(cheapest_edits)


class Turns:
    """What is kept of a conversation while its rows pass by in order."""

    def __init__(self, conv_id):
        self.conv_id = conv_id
        self.runs: list[tuple[int, int]] = []
        self.first = self.last = None
        self.distinct = 0

    def add(self, kinds: np.ndarray, turns: np.ndarray) -> None:
        """``turns`` has the turn numbers that are not null."""
        for kind, run in groupby(kinds.tobytes()):
            length = sum(1 for _ in run)
            if self.runs and self.runs[-1][0] == kind:
                length += self.runs.pop()[1]
            self.runs.append((kind, length))
        if len(turns):
            self.distinct += int(np.count_nonzero(turns[1:] != turns[:-1])) + (turns[0] != self.last)
            self.first = int(turns[0]) if self.first is None else self.first
            self.last = int(turns[-1])

    def result(self) -> tuple:
        faults = [0] * 4
        for kind, length in self.runs:
            faults[kind % 4] += length
        # Equal initials never follow each other; between runs a legal order may.
        roles = [kind // 4 for kind, _ in self.runs]
        illegal = sum(length - 1 for _, length in self.runs) \
            + sum(pair not in ((0, 1), (1, 2), (2, 1)) for pair in zip(roles, roles[1:]))
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.distinct
        edits = remembered_edits if len(self.runs) < 64 and sum(n for _, n in self.runs) < 256 else cheapest_edits
        return (self.conv_id, gaps, faults[BLANK], faults[DUPLICATE], faults[CUT_OFF], illegal,
                *edits(tuple(self.runs)))


def plan_edits(rows: DataFrame) -> DataFrame:
    """(conv_id, counts of faults, cost, audit) from stored ``rows`` with their ``place``."""
    last = F.substring(F.rtrim("text", F.lit(WHITE_SPACE)), -1, 1)
    fault = F.when(last == "", BLANK).when(last.isin(*".!?"), FINE).otherwise(CUT_OFF)
    initial = F.substring("role", 1, 1)
    role = F.coalesce(*(F.when(initial == r, i) for i, r in enumerate(ROLES)), F.lit(len(ROLES)))
    kinds = rows.select("conv_id", "turn", "place", (4 * role + fault).cast("tinyint").alias("kind"))
    # The first row with a role and text is marked by a row that sorts right before it.
    first = rows.groupBy("conv_id", "role", F.unhex(F.sha2("text", 256))).agg(F.min(F.struct("turn", "place")).alias("at")) \
        .select("conv_id", "at.turn", "at.place", F.lit(FIRST_SEEN).cast("tinyint").alias("kind"))

    def run(batches):
        held, marked, schema = None, False, None
        for batch in batches:
            schema = schema or pa.schema([("conv_id", batch.schema.field("conv_id").type), *COUNTS, ("audit", pa.string())])
            done = []
            kinds = batch.column("kind").to_numpy()
            marks = kinds == FIRST_SEEN
            repeated = ~np.append(marked, marks)[:-1]
            marked = np.append(marked, marks)[-1]
            batch, kinds, repeated = batch.filter(pa.array(~marks)), kinds[~marks], repeated[~marks]
            kinds = np.where(repeated & (kinds % 4 != BLANK), kinds // 4 * 4 + DUPLICATE, kinds).astype(np.uint8)
            ids = pc.fill_null(batch.column("conv_id").dictionary_encode().indices, -1).to_numpy()
            known = batch.column("turn").is_valid().to_numpy(zero_copy_only=False)
            turns = pc.fill_null(batch.column("turn"), 0).to_numpy()
            cuts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1])[:len(ids)]).tolist()
            for a, b in zip(cuts, [*cuts[1:], len(ids)]):
                conv_id = batch.column("conv_id")[a].as_py()
                if held is None or held.conv_id != conv_id:
                    done += [held.result()] if held else []
                    held = Turns(conv_id)
                held.add(kinds[a:b], turns[a:b][known[a:b]])
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema)
        if held:
            yield pa.RecordBatch.from_arrays([pa.array([c], f.type) for c, f in zip(held.result(), schema)], schema=schema)

    return kinds.unionByName(first).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "place", "kind") \
        .mapInArrow(run, f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, {PLAN}")


class RepairedText:
    """Checksum of a repaired conversation, fed row by row."""

    def __init__(self, audit: str):
        self.edits = iter(audit)
        self.before = b""
        self.last = ""
        self.sha = hashlib.sha256()

    def write(self, role: str, text: str) -> None:
        self.sha.update(self.before + f"{role}:{text}".encode())
        self.before, self.last = b"\n", role[:1]

    @property
    def wanted(self) -> str:
        return "assistant" if self.last == "u" else "user"

    def take(self, role: str, text: str) -> None:
        while (edit := next(self.edits)) == "I":
            self.write(self.wanted, "")
        if edit != "D":
            self.write(self.wanted if edit == "R" else role, text)

    def finish(self) -> str:
        for _ in self.edits:
            self.write(self.wanted, "")
        return self.sha.hexdigest()


def apply_edits(plans: DataFrame, rows: DataFrame) -> DataFrame:
    """Adds ``repaired_sha256`` to the plans.

    Each plan sorts right before the rows of its conversation, which then pass one by one,
    so a conversation need not fit into memory.
    """
    def run(batches):
        held, text = None, None
        for batch in batches:
            starts, digests = [], []
            for i, (audit, role, words) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("audit", "role", "text")))):
                if audit is None:
                    text.take(role, words)
                    continue
                if text:
                    digests.append(text.finish())
                starts.append(i)
                text = RepairedText(audit)
            if not starts:
                continue
            plans = batch.select(kept).take(pa.array(starts))
            if held:
                plans = pa.Table.from_batches([held, plans]).combine_chunks().to_batches()[0]
            held = plans.slice(len(digests))
            yield pa.RecordBatch.from_arrays([*plans.slice(0, len(digests)).columns, pa.array(digests, pa.string())],
                                             [*kept, "repaired_sha256"])
        if held:
            yield pa.RecordBatch.from_arrays([*held.columns, pa.array([text.finish()])], [*kept, "repaired_sha256"])

    kept = plans.columns
    both = plans.unionByName(rows, allowMissingColumns=True)
    return both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "place") \
        .select(*kept, "role", "text") \
        .mapInArrow(run, f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, {PLAN}, repaired_sha256 string")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Per conversation of ``turns`` (conv_id, turn, role, text): its faults and cheapest repair.

    Rows go by turn, nulls first; those that share a turn keep the order in which they are
    stored.  A row is blank (no visible character), a duplicate (role and text seen earlier
    in the conversation) or truncated (last visible character not one of ``.!?``); the first
    that holds counts.  ``illegal`` counts neighbours whose roles may not follow each other
    and ``gaps`` the missing turn numbers.

    After the repair roles read system (if there is one), then user and assistant in turn.
    A row is kept, gets another role (3) or is deleted (4); blank rows and duplicates have to
    go, a truncated row that stays costs 3 more, and an empty turn may be inserted anywhere
    (3).  ``audit`` gives the edits' initials in order, ``repaired_sha256`` the checksum of the
    repaired ``role:text`` lines.

    Null roles and texts count as empty, a null conv_id as a conversation of its own; an
    empty table gives no rows, and other columns are ignored.
    """
    path = new_run_dir(turns.sparkSession, "turns")
    empty = F.lit("")
    turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), F.coalesce("role", empty).alias("role"),
                 F.coalesce("text", empty).alias("text"), F.monotonically_increasing_id().alias("place")) \
        .write.option("compression", "zstd").parquet(path)
    rows = turns.sparkSession.read.parquet(path)
    return apply_edits(plan_edits(rows), rows)
