"""Conversation repair against a search over all edits of each conversation.

The chat turns are made up for these tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from vinyard.llm.conversations import EndingAutomaton, conversation_digests, repair_conversations
from vinyard.sources.tables import StageStore

SCHEMA = "conv_id long, turn int, role string, text string"
BLANK = " \t\n\x0b\x0c\r"
WHOLE = re.compile(r"(s?(ua)+)?")


def faults(rows):
    seen, out = set(), []
    for role, text in rows:
        if not text.strip(BLANK):
            out.append("blank")
        elif (role, text) in seen:
            out.append("duplicate")
        else:
            out.append(None if text.rstrip(BLANK)[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def cheapest(rows):
    """(cost, edits, repaired lines), found by trying edits in the order of their cost."""
    marks, queue, done = faults(rows), [(0, "", 0, "", ())], set()
    while queue:
        cost, edits, at, roles, lines = heapq.heappop(queue)
        if at == len(rows) and WHOLE.fullmatch(roles):
            return cost, edits, lines
        if (at, roles[-2:], len(roles) == 0) in done:
            continue
        done.add((at, roles[-2:], len(roles) == 0))
        steps = [(2, "I", at, r, f"{r}:") for r in ("user", "assistant")]
        if at < len(rows):
            role, text = rows[at]
            steps.append((3, "D", at + 1, "", None))
            if marks[at] not in ("blank", "duplicate"):
                extra = marks[at] == "truncated"
                steps.append((extra, "K", at + 1, role, f"{role}:{text}"))
                steps += [(2 + extra, "R", at + 1, r, f"{r}:{text}") for r in ("user", "assistant")]
        for more, edit, then, role, line in steps:
            new = roles + role[:1]
            if re.fullmatch(r"s?(ua)*u?", new):
                heapq.heappush(queue, (cost + more, edits + edit, then, new, lines + ((line,) if line is not None else ())))
    raise AssertionError


def test_repairs_match_a_search_over_all_edits(spark):
    rng = random.Random(5)
    texts = ["Yes.", "No!", "Well", "", " \t", "Who? ", "a.b", "Fine.\n", None]
    rows = [(c, t, rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None]), rng.choice(texts))
            for c in range(150) for t in sorted(rng.sample(range(12), rng.randint(1, 7)))]
    repairs, turns = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5), StageStore(spark))
    digests = {r["conv_id"]: r["sha256"] for r in conversation_digests(turns).collect()}
    got = {r["conv_id"]: r for r in repairs.collect()}
    assert len(got) == 150
    for c in range(150):
        own = [(r or " ", " " if t is None else t) for i, _, r, t in rows if i == c]
        numbers = [t for i, t, _, _ in rows if i == c]
        cost, edits, lines = cheapest(own)
        marks, row = faults(own), got[c]
        assert (row["cost"], row["audit"]) == (cost, edits), own
        assert [row[f] for f in ("blank", "duplicate", "truncated")] == [marks.count(f) for f in ("blank", "duplicate", "truncated")]
        pairs = [a[0][0] + b[0][0] for a, b in zip(own, own[1:])]
        assert row["illegal"] == sum(p not in ("su", "ua", "au") for p in pairs)
        assert row["gaps"] == max(numbers) - min(numbers) + 1 - len(numbers)
        expected = hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None
        assert digests.get(c) == expected


def test_shared_endings_are_one_node():
    automaton = EndingAutomaton()
    seen = []
    build = automaton._node
    automaton._node = lambda letter, rest: seen.append(letter) or build(letter, rest)
    for word in sorted(["ua"[::-1], "suaua"[::-1], "xuaua"[::-1], "suaua"[::-1], "uaua"[::-1]]):
        automaton.repair(word)
    assert len(seen) == 6  # a, u, a, u, then s and x before them


def test_unnumbered_turns_repeats_and_missing_ids(spark):
    rows = [(1, None, "user", "Hi."), (1, 2, "assistant", "Yes."), (1, 2, "assistant", "Yes."), (None, 1, "system", "Be kind."),
            (2, None, "tool", None)]
    repairs, turns = repair_conversations(spark.createDataFrame(rows, SCHEMA), StageStore(spark))
    got = {r["conv_id"]: (r["gaps"], r["duplicate"], r["cost"], r["audit"]) for r in repairs.collect()}
    assert got == {1: (0, 1, 3, "KKD"), None: (0, 0, 3, "D"), 2: (0, 0, 3, "D")}
    assert [tuple(r) for r in turns.orderBy("step").collect()] == [(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes.")]


def test_long_conversation_and_empty_table(spark):
    long = spark.range(30_000).selectExpr("7L AS conv_id", "CAST(id AS INT) AS turn", "IF(id % 2 = 0, 'user', 'assistant') AS role",
                                          "concat('Turn ', id, '.') AS text", "'x' AS place")
    repairs, turns = repair_conversations(long, StageStore(spark))
    assert [(r["cost"], len(r["audit"])) for r in repairs.collect()] == [(0, 30_000)]
    assert turns.count() == 30_000
    repairs, turns = repair_conversations(long.limit(0), StageStore(spark))
    assert repairs.collect() == [] and turns.collect() == []
