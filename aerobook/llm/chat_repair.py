"""Repair of conversations whose turns are damaged or out of order, with as few edits as possible.

A sound conversation is an optional system turn and then pairs of user and assistant turns. The edits are
D (delete a turn), I (insert an empty one), K (keep) and R (give a turn the role that fits); which role an
inserted or changed turn gets follows from the turn before it. The cheapest edits are found by iterative
deepening: depth-first search under a cost bound that rises until a way through exists. Edits are tried in
alphabetical order, so the first way found is the alphabetically least of the cheapest.
"""

from __future__ import annotations

import hashlib
import io
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerobook.llm.common import Workspace, arrow_schema
from aerobook.operators.ids import assign_ids

DELETE, INSERT, CHANGE, TRUNCATED = 2, 5, 1, 5
ROLES = {"u": "user", "a": "assistant"}
# Initial of the last turn so far -> initials that may follow; a conversation may end after "" and "a".
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
# Conversations are searched in stretches of this many turns, which are then joined at least cost.
STRETCH = 16
FAULTS = ["blank", "duplicate", "truncated"]


@lru_cache(1 << 16)
def cheapest_edits(turns: str, begin: str, end: str | None) -> tuple[float, str]:
    """Least cost and edits for a stretch of turns, from the state ``begin`` to ``end``.

    A turn is its role's initial: in upper case if its text is truncated, ``-`` if it must go. Without an
    ``end``, the conversation ends here, and turns may be inserted after the last one. The cost is
    infinite if no way leads there.
    """
    if end in ("", "s") and begin == end:  # no way back there: all turns go
        return DELETE * len(turns), "D" * len(turns)
    if end == "s" and begin == "" and "s" in turns.lower():  # all but one system turn go
        kept = turns.rfind("s" if "s" in turns else "S")
        return DELETE * (len(turns) - 1) + TRUNCATED * turns[kept].isupper(), "D" * kept + "K" + "D" * (len(turns) - kept - 1)
    if end in ("", "s"):
        return inf, ""
    # Each turn that must go or is truncated costs a deletion at least.
    rest = [DELETE * sum(t == "-" or t.isupper() for t in turns[i:]) for i in range(len(turns) + 1)]
    bound = rest[0]
    while bound < inf:
        failed: dict[tuple[int, str, int], int] = {}  # with how much left to spend a state led nowhere
        above = inf

        def search(i: int, state: str, added: int, left: int) -> str | None:
            nonlocal above
            if rest[i] > left:
                above = min(above, bound + rest[i] - left)
                return None
            if i == len(turns) and (state in ("", "a") if end is None else state == end):
                return ""
            if failed.get((i, state, added), -1) >= left:
                return None
            turn = turns[i:i + 1]
            ways = [("D", i + 1, state, DELETE)] if turn else []
            if added < 2 and (turn or end is None):
                ways += [("I", i, role, INSERT) for role in NEXT[state] if role in ROLES]
            if turn not in ("", "-"):
                extra = TRUNCATED if turn.isupper() else 0
                ways += [("K", i + 1, role, extra) for role in NEXT[state] if role == turn.lower()]
                ways += [("R", i + 1, role, extra + CHANGE) for role in NEXT[state] if role in ROLES and role != turn.lower()]
            for edit, at, role, cost in ways:
                found = search(at, role, added + 1 if edit == "I" else 0, left - cost)
                if found is not None:
                    return edit + found
            failed[i, state, added] = left
            return None

        found = search(0, begin, 0, bound)
        if found is not None:
            return bound, found
        bound = above
    return inf, ""


def repair(turns: str) -> str:
    """The cheapest edits of a whole conversation, the alphabetically least of several.

    Edits of a stretch end with its last turn, so none is the beginning of another, and the least edits of
    the stretches make the least of the whole.
    """
    stretches = [turns[i:i + STRETCH] for i in range(0, len(turns), STRETCH)] or [""]
    onward = {s: (*cheapest_edits(stretches[-1], s, None), "") for s in NEXT}
    plans = [onward]
    for stretch in reversed(stretches[:-1]):
        ways = {s: [(cost + onward[e][0], edits, e) for e in NEXT for cost, edits in [cheapest_edits(stretch, s, e)]] for s in NEXT}
        onward = {s: min(options) for s, options in ways.items()}
        plans.append(onward)
    state, edits = "", []
    for plan in reversed(plans):
        edits.append(plan[state][1])
        state = plan[state][2]
    return "".join(edits)


def find_faults(messages: DataFrame) -> DataFrame:
    """Number the turns of (conv_id, turn, role, text) and add ``fault``, the first of FAULTS or null.

    A turn is blank without anything but white space, duplicate if an earlier turn of the conversation has the
    same role and text, and truncated if its last character isn't one of ``.!?``. A null role or text is an
    empty one. Turns without a number come first; equal ones are ordered by role and text.
    """
    work = Workspace(messages.sparkSession, "chat_repair")
    rows = messages.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    rows = work.store(assign_ids(rows, ["conv_id", "turn", "role", "text"], "place"), "rows")
    same = ["conv_id", "role", F.sha2("text", 256).alias("hash")]
    # Only texts that repeat go into the join, so an ordinary conversation costs no more for it.
    firsts = rows.groupBy(*same).agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    marked = rows.withColumn("hash", F.sha2("text", 256)).join(firsts, ["conv_id", "role", "hash"], "left")
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(F.col("place") > F.col("first"), "duplicate")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    return marked.select("conv_id", "place", "turn", "role", "text", fault.alias("fault"))


def _batch(rows, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _edits_of(places, letters: str) -> Iterator[tuple]:
    """(place, step, edit, new role) for each edit of one conversation."""
    state, at, step = "", -1, -3
    for edit in repair(letters):
        at, step = (at, step + 1) if edit == "I" else (at + 1, 0)
        if edit != "D":
            state = letters[at].lower() if edit == "K" else NEXT[state][-1]
        yield places[max(at, 0)], step, edit, ROLES[state] if edit in "IR" else None


def edit_turns(turns: DataFrame) -> DataFrame:
    """The edits that repair each conversation, applied to the result of find_faults.

    Returns its columns with step, edit, new_role and new_text; the turns to keep are those whose edit isn't D.
    An inserted turn has the place of the one it follows and a step above 0, or the place of the first turn
    and a step below 0. A conversation may be of any length: one letter and one number per turn are held.
    """
    ddl = "place long, step int, edit string, new_role string"
    schema = arrow_schema(turns.sparkSession, ddl)

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, places, letters = None, array("q"), []
        rows = []
        for batch in chain(batches, [None]):
            values = zip(*(c.to_pylist() for c in batch.columns)) if batch else [(None, None, None)]
            for own, place, letter in values:
                if places and (place is None or own != conv):
                    for edit in _edits_of(places, "".join(letters)):
                        rows.append(edit)
                        if len(rows) == 1 << 14:
                            yield _batch(rows, schema)
                            rows = []
                    places, letters = array("q"), []
                if place is not None:
                    conv = own
                    places.append(place)
                    letters.append(letter)
        if rows:
            yield _batch(rows, schema)

    letter = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("x")
    letter = F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)
    edits = (turns.select("conv_id", "place", letter.alias("letter")).repartition("conv_id")
             .sortWithinPartitions("conv_id", "place").mapInArrow(plan, ddl))
    added = F.col("edit") == "I"
    return turns.join(edits, "place").select(
        *turns.columns, "step", "edit", F.coalesce("new_role", "role").alias("new_role"),
        F.when(added, "").otherwise(F.col("text")).alias("new_text"))


def repair_reports(edited: DataFrame) -> DataFrame:
    """What was wrong with each conversation and what its repair costs, from the result of edit_turns.

    Returns conv_id, gaps (missing turn numbers), the number of turns per fault, illegal (neighbouring roles that
    may not follow each other), cost, audit (the edits in order) and repaired_sha256 (of ``role:text`` lines).
    Edits stream through sorted partitions, so a conversation of any length takes little memory.
    """
    kind = edited.schema["conv_id"].dataType.simpleString()
    counts = ["gaps", *FAULTS, "illegal", "cost"]
    ddl = f"conv_id {kind}, {', '.join(f'{c} long' for c in counts)}, audit string, repaired_sha256 string"
    schema = arrow_schema(edited.sparkSession, ddl)

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv = seen = None
        for batch in batches:
            done = []
            for own, turn, role, fault, edit, line in zip(*(c.to_pylist() for c in batch.columns)):
                if seen is None or own != conv:
                    if seen:
                        done.append((conv, *seen.row()))
                    conv, seen = own, Report()
                seen.add(turn, role, fault, edit, line)
            if done:
                yield _batch(done, schema)
        if seen:
            yield _batch([(conv, *seen.row())], schema)

    line = F.when(F.col("edit") != "D", F.concat("new_role", F.lit(":"), "new_text"))
    return (edited.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
            .select("conv_id", "turn", F.left("role", F.lit(1)), "fault", "edit", line).mapInArrow(report, ddl))


class Report:
    """Figures of one conversation, gathered edit by edit."""

    def __init__(self):
        self.first = self.turn = self.role = None
        self.turns = self.illegal = self.cost = 0
        self.faults, self.edits = dict.fromkeys(FAULTS, 0), io.StringIO()
        self.digest, self.begun = hashlib.sha256(), False

    def add(self, turn, role, fault, edit, line) -> None:
        self.edits.write(edit)
        self.cost += {"D": DELETE, "I": INSERT, "K": 0, "R": CHANGE}[edit]
        if line is not None:
            self.digest.update(("\n" * self.begun + line).encode())
            self.begun = True
        if edit == "I":  # the other columns are those of the turn beside it
            return
        if turn is not None and turn != self.turn:
            self.first, self.turn, self.turns = turn if self.first is None else self.first, turn, self.turns + 1
        self.illegal += self.role is not None and self.role + role not in ("su", "ua", "au")
        self.role = role
        if fault:
            self.faults[fault] += 1
            self.cost += TRUNCATED * (fault == "truncated" and edit != "D")

    def row(self) -> tuple:
        gaps = self.turn - self.first + 1 - self.turns if self.turns else 0
        return gaps, *self.faults.values(), self.illegal, self.cost, self.edits.getvalue(), self.digest.hexdigest()
