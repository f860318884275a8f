"""Repair of chat transcripts with broken turns.

Every turn is written as one letter for its role and fault, and a conversation
as the word of its letters. Sorted from their ends, words that end alike stand
together, and one automaton is built over them: a node is an ending, shared by
all conversations that end so. At each node, and for each state of the role
grammar, the cheapest edits of the ending are found once; a conversation then
reads its repair off the node of its whole word.

A whole conversation is an optional system turn and user turns that alternate
with assistant turns, or nothing. Edits keep a turn (K), give it another role
(R), delete it (D) or insert an empty turn (I).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vinyard.llm.corpus import keep
from vinyard.sources.tables import StageStore

RELABEL, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
ROLES = {"s": "system", "u": "user", "a": "assistant"}

_NO_BLANK = r"[^\x20\x09-\x0D]"
_OPEN_END = r"(?s)[.!?][\x20\x09-\x0D]*\z"

#: Grammar states: nothing yet, after a system, user and assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The role that a new or relabelled turn takes in each state, and the state after it.
_NEXT = {START: ("u", USER), SYSTEM: ("u", USER), USER: ("a", ASSISTANT), ASSISTANT: ("u", USER)}


class EndingAutomaton:
    """Cheapest repairs of turn words, given in the order of their reversed letters.

    Letters are the role's initial (``o`` for any other role), upper case where
    the turn is truncated, and ``x`` for a turn that must go. Only the nodes of
    the present word are held, so memory grows with the longest conversation.
    """

    def __init__(self):
        # Per node and state: cost, edit, role given, state after it.
        whole = [(0, "", "", START), (0, "", "", SYSTEM), (0, "", "", USER), (0, "", "", ASSISTANT)]
        self._nodes = [self._with_inserts([whole[START], None, None, whole[ASSISTANT]])]
        self._word = ""
        self._best: tuple[int, str, str] | None = None

    @staticmethod
    def _with_inserts(found: list) -> list:
        """Let each state insert a turn first where that is cheaper, or as cheap
        and first in the order of letters."""
        changed = True
        while changed:
            changed = False
            for state, (role, after) in _NEXT.items():
                if found[after] is not None:
                    option = (found[after][0] + INSERT, "I", role, after)
                    if found[state] is None or option[:2] < found[state][:2]:
                        found[state], changed = option, True
        return found

    def _node(self, letter: str, rest: list) -> list:
        found = []
        initial, extra = letter.lower(), TRUNCATED if letter.isupper() else 0
        for state, (role, after) in _NEXT.items():
            options = [(rest[state][0] + DELETE, "D", "", state)]
            if letter != "x":
                options.append((rest[after][0] + RELABEL + extra, "R", role, after))
                if initial == role:
                    options.append((rest[after][0] + extra, "K", role, after))
                elif initial == "s" and state == START:
                    options.append((rest[SYSTEM][0] + extra, "K", "s", SYSTEM))
            found.append(min(options))
        return self._with_inserts(found)

    def repair(self, reversed_word: str) -> tuple[int, str, str]:
        """Cost, edits and the role that each edit leaves (``-`` for a deletion)."""
        if self._best and reversed_word == self._word:
            return self._best
        shared = len(commonprefix([self._word, reversed_word]))
        del self._nodes[shared + 1:]
        for letter in reversed_word[shared:]:
            self._nodes.append(self._node(letter, self._nodes[-1]))
        self._word = reversed_word
        edits, roles, state, at = [], [], START, len(self._nodes) - 1
        cost = self._nodes[at][state][0]
        while True:
            _, edit, role, state = self._nodes[at][state]
            if not edit:
                break
            edits.append(edit)
            roles.append(role or "-")
            at -= edit != "I"
        self._best = cost, "".join(edits), "".join(roles)
        return self._best


def _in_order(value: str, by: str) -> Column:
    """Texts of a group, joined in the order of ``by``."""
    return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(by, value))), lambda x: x[value]), "")


def ordered_turns(turns: DataFrame, store: StageStore) -> DataFrame:
    """Turns (conv_id, turn, role, text) with ``place``, their position in the
    order of conversation and turn. A long conversation is sorted by several
    tasks, and ``part`` names the task."""
    order = ["conv_id", "turn", "role", F.xxhash64("text")]
    rows = turns.select(*[F.col(c).cast("long") for c in ("conv_id", "turn")], *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    return keep(store, "ordered_turns", rows.withColumn("part", F.shiftright("place", 33)))


def turn_faults(ordered: DataFrame) -> DataFrame:
    """(conv_id, part, place, turn, initial, fault): blank, duplicate, truncated or null."""
    light = ordered.select(
        "conv_id", "part", "place", "turn", F.left("role", F.lit(1)).alias("initial"), "role", F.md5(F.col("text").cast("binary")).alias("digest"),
        F.when(~F.col("text").rlike(_NO_BLANK), "blank").when(~F.col("text").rlike(_OPEN_END), "truncated").alias("fault"))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("place")) > 1
    return light.select("conv_id", "part", "place", "turn", "initial", F.when(
        again & ~F.col("fault").eqNullSafe(F.lit("blank")), "duplicate").otherwise(F.col("fault")).alias("fault"))


def find_repairs(ordered: DataFrame) -> DataFrame:
    """One row per conversation: gaps in its turn numbers, counts of faults, and
    the cheapest edits (``cost``, ``audit``, and ``roles`` that they leave);
    ``runs`` says where its turns stand in ``ordered``."""
    known = F.col("initial").isin(*ROLES)
    role = F.when(known, F.col("initial")).otherwise("o")
    letter = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(role)).otherwise(role)
    faults = ["blank", "duplicate", "truncated"]
    # First within the tasks that sorted the turns, then one letter a turn.
    parts = turn_faults(ordered).select("*", role.alias("of"), letter.alias("letter")).groupBy("conv_id", "part").agg(
        *[F.count_if(F.col("fault") == f).alias(f) for f in faults], _in_order("letter", "place").alias("letters"),
        _in_order("of", "place").alias("initials"), F.min("place").alias("first"))
    words = parts.groupBy("conv_id").agg(
        *[F.sum(f).alias(f) for f in faults], F.reverse(_in_order("letters", "part")).alias("word"),
        _in_order("initials", "part").alias("initials"),
        F.array_sort(F.collect_list(F.struct("first", F.length("letters").alias("n")))).alias("runs"))
    legal = F.regexp_count("initials", F.lit("(?=su|ua|au)"))
    numbers = ordered.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    words = words.join(numbers.withColumnRenamed("conv_id", "id"), F.col("conv_id").eqNullSafe(F.col("id"))).select(
        "conv_id", "gaps", *faults, (F.length("initials") - 1 - legal).cast("long").alias("illegal"), "runs", "word")

    turns = pa.list_(pa.struct([("place", pa.int64()), ("role", pa.string())]))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = EndingAutomaton()
        for batch in batches:
            found = [automaton.repair(w) for w in batch["word"].to_pylist()]
            left = [_turns_left(edits, roles, runs) for (_, edits, roles), runs in zip(found, batch["runs"].to_pylist())]
            kept = batch.drop_columns(["word", "runs"])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.string()),
                 pa.array(left, turns)], names=[*kept.schema.names, "cost", "audit", "turns"])

    # Like endings meet in one task; the id splits a word that very many share.
    near = words.repartitionByRange(F.left("word", F.lit(64)), F.xxhash64("conv_id")).sortWithinPartitions("word")
    return near.mapInArrow(repair, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
                                   "cost long, audit string, turns array<struct<place long, role string>>")


def _turns_left(edits: str, roles: str, runs: list[dict]) -> list[dict]:
    """The turns that remain: where each stands (null for a new one), and its new role (null for its own)."""
    places = (run["first"] + k for run in runs for k in range(run["n"]))
    left = []
    for edit, role in zip(edits, roles):
        place = None if edit == "I" else next(places)
        if edit != "D":
            left.append({"place": place, "role": None if edit == "K" else ROLES[role]})
    return left


def repaired_turns(ordered: DataFrame, repairs: DataFrame) -> DataFrame:
    """(conv_id, step, role, text): the turns of the repaired conversations, in
    the order of ``step``. Inserted turns have an empty text."""
    steps = repairs.select("conv_id", F.posexplode("turns").alias("step", "t")).select("conv_id", "step", "t.place", F.col("t.role").alias("new"))
    own = ordered.select("place", "role", "text")
    kept = steps.filter("place IS NOT NULL").join(own, "place").select("conv_id", "step", F.coalesce("new", "role").alias("role"), "text")
    return kept.union(steps.filter("place IS NULL").select("conv_id", "step", "new", F.lit("")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's lines ``role:text``, joined by
    line breaks. Texts are read one after the other and never held together."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"conv_id": pa.array([now], pa.int64()), "sha256": [state.hexdigest()]})

        now, state = None, None
        for batch in batches:
            for conv_id, line in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist()):
                if state is None or conv_id != now:
                    if state is not None:
                        yield row()
                    now, state = conv_id, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(line.encode())
        if state is not None:
            yield row()

    lines = turns.select("conv_id", "step", F.concat("role", F.lit(":"), "text").alias("line"))
    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "step").mapInArrow(digest, "conv_id long, sha256 string")


def repair_conversations(turns: DataFrame, store: StageStore) -> tuple[DataFrame, DataFrame]:
    """The repairs (one row per conversation) and the repaired turns.

    Turns without a number come first; turns of one number are ordered by role
    and a hash of the text. A null role or text counts as one space, and turns
    without a conversation id are one conversation. A repeated turn is a
    duplicate. An empty table gives empty results.
    """
    ordered = ordered_turns(turns, store)
    repairs = keep(store, "repairs", find_repairs(ordered))
    return repairs, repaired_turns(ordered, repairs)
