"""Conversation repair against a search over all edits.  All turns are made up for the test."""

import hashlib
import heapq
import random

from edupulse.llm import conversation_repair
from edupulse.llm.conversation_repair import repair_conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string, audit string, place string"


def plain_repair(rows):
    """The expected result for the rows of one conversation, by trying edits in order of cost."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0))
    turns = [t for t, _, _ in rows if t is not None]
    faults, seen = [], set()
    for _, role, text in rows:
        visible = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not visible else "duplicate" if (role, text) in seen
                      else "" if visible[-1] in ".!?" else "truncated")
        seen.add((role, text))
    initials = [role[:1] for _, role, _ in rows]
    open_paths, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, out = heapq.heappop(open_paths)
        if i == len(rows) and last in ("", "a"):
            break
        if (i, last) in done:
            continue
        done.add((i, last))
        wanted = "assistant" if last == "u" else "user"
        steps = [(3, "I", i, wanted, "")]
        if i < len(rows):
            _, role, text = rows[i]
            steps.append((4, "D", i + 1, None, None))
            if faults[i] in ("", "truncated"):
                more = 3 * (faults[i] == "truncated")
                steps.append((3 + more, "R", i + 1, wanted, text))
                if role[:1] == wanted[0] or (role[:1], last) == ("s", ""):
                    steps.append((more, "K", i + 1, role, text))
        for price, edit, after, role, text in steps:
            heapq.heappush(open_paths, (cost + price, audit + edit, after, last if role is None else role[:1],
                                        out if role is None else out + (f"{role}:{text}",)))
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0,
            *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest())


def test_repair_equals_a_search_over_all_edits(spark):
    rng = random.Random(8)
    words = ["Yes.", "No!", "Why?", "and then", "", " \n", None, "fine. ", "é", "Well. "]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, "User"]
    conversations = {i: [(rng.choice([None, *range(12)]), rng.choice(roles), rng.choice(words) and f"{rng.choice(words)} {rng.randint(0, 9)}{rng.choice(words)}")
                         for _ in range(rng.randint(1, 9))] for i in range(300)}
    conversations[None] = [(0, "user", "No number."), (1, "assistant", "None.")]
    rows = [(i, *turn, "x", "y") for i, turns in conversations.items() for turn in turns]
    # One part keeps the stored order, by which rows of the same turn go.
    got = {r.conv_id: tuple(r)[1:] for r in repair_conversations(spark.createDataFrame(rows, SCHEMA).coalesce(1)).collect()}
    assert got == {i: plain_repair(turns) for i, turns in conversations.items()}


def test_long_runs_are_unrolled_in_parts(spark):
    rows = [(1, i, "user", f"Question {i}?", "", "") for i in range(5000)] + [(1, 6000, "assistant", "Answer.", "", "")] \
        + [(1, 7000 + i, "user", "Again?", "", "") for i in range(3000)]
    row = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()[0]
    assert row.duplicate == 2999 and row.gaps == 10000 - 8001
    assert tuple(row)[1:] == plain_repair([r[1:4] for r in rows])


def test_powers_equal_single_steps():
    for kind in range(16):
        after = conversation_repair.AT_END
        for length in range(1, 40):
            after = conversation_repair.before_run(kind, 1, after)
            assert after == conversation_repair.before_run(kind, length, conversation_repair.AT_END)


def test_no_rows_give_no_conversations(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
