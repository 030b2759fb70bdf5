"""Cheapest repair of conversations whose turns are missing, empty, repeated or out of turn.

A repaired conversation has no turns, or at most one system turn and then user
and assistant in turn, the assistant last. The cheapest edits are found by the
Viterbi algorithm over what role came last. Each of these states has a survivor:
its cheapest edits so far, with ties going to the first in the alphabet.
Survivors are paths up one tree; a place from which no survivor leads on is
dropped, and as soon as all survivors share an edit it is final and handed out.
A survivor that another could replace at less cost, whatever turns follow, is
given up. So a task holds only the turns whose edits are still open: a few as a
rule, but all of a chat in which one role alone speaks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from givelens.llm.columns import WORD_BREAKS

KEEP, REROLE, DELETE, INSERT = "Keep", "Rerole", "Delete", "Insert"
#: What each edit costs, and what a truncated turn costs that isn't deleted.
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5
#: The role that comes next after no turn, a system, a user and an assistant turn, where it isn't free.
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
#: Results of ``moves`` so far.
KNOWN_MOVES: dict[tuple, list] = {}
LEGAL_PAIRS = {"su", "ua", "au"}

EDITS = (
    "conv_id long, edit string, cost long, turn long, role string, fault string, new_role string, new_text string"
)
SUMMARY = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
    "audit string, repaired_sha256 string"
)


def insertions(last: str) -> list[tuple[str, int]]:
    """States to reach from ``last`` by inserted turns, each with the fewest that lead there."""
    found = {last: 0}
    while NEXT[last] not in found:
        found[NEXT[last]] = len(found)
        last = NEXT[last]
    return list(found.items())


def detour(start: str, goal: str) -> int:
    """The most that it can cost to go on from ``start`` as one could from ``goal``, whatever turns follow."""
    if goal in ("u", "a") and start != "" or goal == "u":
        return COSTS[INSERT] * dict(insertions(start)).get(goal, 0)
    # What may follow no turn or a system turn may follow an assistant turn too, but for a first system turn.
    return COSTS[INSERT] * (start == "u") + COSTS[DELETE] * (goal == "" and start != "")


def moves(role: str, drop: bool, truncated: bool) -> list[tuple[str, str, int, str]]:
    """``from, to, cost, edits`` of the best way past one turn for each pair of states.

    ``role`` is the turn's initial. ``drop`` says that it must be deleted.
    """
    if (role, drop, truncated) in KNOWN_MOVES:
        return KNOWN_MOVES[role, drop, truncated]
    found = {}
    for start in NEXT:
        for last, count in insertions(start):
            ways = [(last, COSTS[DELETE], "D")]
            if not drop:
                late = TRUNCATED_COST if truncated else 0
                ways.append((NEXT[last], COSTS[REROLE] + late, "R"))
                if role == NEXT[last] or (role == "s" and last == ""):
                    ways.append((role, COSTS[KEEP] + late, "K"))
            for to, cost, edit in ways:
                way = (count * COSTS[INSERT] + cost, "I" * count + edit)
                found[start, to] = min(found.get((start, to), way), way)
    KNOWN_MOVES[role, drop, truncated] = [(start, to, *way) for (start, to), way in found.items()]
    return KNOWN_MOVES[role, drop, truncated]


@dataclass(eq=False)
class Place:
    """A place in the tree of survivors: the edits that led here, and the places that lead on."""

    parent: "Place | None"
    edits: str = ""
    row: tuple = ()
    onward: set = field(default_factory=set)


class Repair:
    """The repair of one conversation, fed turn by turn."""

    def __init__(self, conv_id: int):
        self.conv_id = conv_id
        self.last = ""
        self.root = Place(None)
        self.survivors = {"": (0, 0, self.root)}

    def feed(self, row: tuple) -> Iterator[tuple]:
        """Take in ``(turn, role, text, fault)`` and hand out the edits that became final.

        The survivors' rank stands for the order of their whole edits, so that
        ties need no second look at what is still open.
        """
        _, role, _, fault = row
        best = {}
        initial = role[:1] if role[:1] in NEXT else "?"
        for start, to, cost, edits in moves(initial, fault in ("blank", "duplicate"), fault == "truncated"):
            if start in self.survivors:
                so_far, rank, place = self.survivors[start]
                way = (so_far + cost, rank, edits, place)
                if to not in best or way[:3] < best[to][:3]:
                    best[to] = way
        least = {to: min(best[other][0] + detour(other, to) for other in best) for to in best}
        best = {to: way for to, way in best.items() if way[0] <= least[to]}
        order = {to: i for i, to in enumerate(sorted(best, key=lambda to: best[to][1:3]))}
        before = [place for _, _, place in self.survivors.values()]
        cheapest = min(way[0] for way in best.values())
        self.survivors = {}
        for to, (cost, _, edits, parent) in best.items():
            place = Place(parent, edits, row)
            parent.onward.add(place)
            self.survivors[to] = (cost - cheapest, order[to], place)
        for place in before:
            self.prune(place)
        yield from self.settle()

    def prune(self, place: Place) -> None:
        while not place.onward and place is not self.root:
            place.parent.onward.discard(place)
            place = place.parent

    def settle(self) -> Iterator[tuple]:
        """Hand out the edits that all survivors share."""
        while len(self.root.onward) == 1:
            self.root = self.root.onward.pop()
            self.root.parent = None
            yield from self.edited(self.root.edits, self.root.row)

    def finish(self) -> Iterator[tuple]:
        """Choose the cheapest survivor that can end the conversation, and hand out the rest of its edits."""
        ends = []
        for state, (cost, rank, place) in self.survivors.items():
            for last, count in insertions(state):
                if last in ("", "a"):
                    ends.append((cost + count * COSTS[INSERT], rank, "I" * count, place))
        _, _, inserted, place = min(ends, key=lambda end: end[:3])
        rest = []
        while place is not self.root:
            rest.append(place)
            place = place.parent
        for place in reversed(rest):
            yield from self.edited(place.edits, place.row)
        yield from self.edited(inserted, ())

    def edited(self, edits: str, row: tuple) -> Iterator[tuple]:
        """Rows of the result for one turn and the turns inserted before it."""
        for edit in edits:
            if edit == "I":
                self.last = NEXT[self.last]
                yield self.conv_id, INSERT, COSTS[INSERT], None, None, None, ROLES[self.last], ""
                continue
            turn, role, text, fault = row
            late = TRUNCATED_COST if fault == "truncated" else 0
            if edit == "D":
                yield self.conv_id, DELETE, COSTS[DELETE], turn, role, fault, None, None
            elif edit == "R":
                self.last = NEXT[self.last]
                yield self.conv_id, REROLE, COSTS[REROLE] + late, turn, role, fault, ROLES[self.last], text
            else:
                self.last = role[:1]
                yield self.conv_id, KEEP, COSTS[KEEP] + late, turn, role, fault, role, text


def record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(columns, schema)], schema=schema)


def arrow_schema(ddl: str) -> pa.Schema:
    types = {"long": pa.int64(), "string": pa.string()}
    return pa.schema([(name, types[kind]) for name, kind in (part.split() for part in ddl.split(", "))])


def with_faults(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, fault``, in order within each conversation and one partition for each.

    The first fault that holds counts: ``blank`` (no word), ``duplicate`` (role
    and text came earlier in the conversation) or ``truncated`` (the last word
    doesn't end with a full stop, exclamation or question mark).
    """
    rows = turns.where("conv_id is not null").select(
        "conv_id", F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    said: Column = F.rtrim("text", F.lit(WORD_BREAKS))
    fault = (
        F.when(said == "", "blank").when(F.row_number().over(earlier) > 1, "duplicate")
        .when(~F.right(said, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    rows = rows.repartition("conv_id").withColumn("fault", fault)
    return rows.sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits that mend each conversation of ``turns`` (``conv_id, turn, role, text``).

    One row per edit, in order within each conversation, which lies in one
    partition: ``edit`` with its ``cost``, the ``turn``, ``role`` and ``fault``
    that it met (null for an inserted turn), and ``new_role, new_text`` (null for
    a deleted turn). Blank and duplicate turns are deleted. Of equally cheap
    repairs the one whose edits come first in the alphabet is taken.

    Turns are ordered by number (null first), then role and text. Null roles and
    texts count as empty, turns without a ``conv_id`` are left out, and other
    columns don't matter. Texts may have any length. An empty table has no edits.
    """

    schema = arrow_schema(EDITS)

    def mend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repair = None
        for batch in batches:
            done = []
            for conv_id, *row in zip(*(column.to_pylist() for column in batch.columns)):
                if repair is None or repair.conv_id != conv_id:
                    done.extend(repair.finish() if repair else ())
                    repair = Repair(conv_id)
                done.extend(repair.feed(tuple(row)))
            yield record_batch(done, schema)
        if repair:
            yield record_batch(list(repair.finish()), schema)

    return with_faults(turns).mapInArrow(mend, EDITS)


class Summary:
    """Figures of one conversation, summed up edit by edit."""

    def __init__(self, conv_id: int):
        self.conv_id = conv_id
        self.turns, self.first, self.latest = 0, None, None
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.illegal, self.cost, self.role = 0, 0, None
        self.audit, self.text, self.lines = [], hashlib.sha256(), 0

    def add(self, edit: str, cost: int, turn: int | None, role: str, fault: str, new_role: str, new_text: str) -> None:
        self.cost += cost
        self.audit.append(edit[0])
        if edit != INSERT:
            if turn is not None and turn != self.latest:
                self.turns += 1
                self.first = turn if self.first is None else self.first
                self.latest = turn
            if fault:
                self.faults[fault] += 1
            self.illegal += self.role is not None and self.role + role[:1] not in LEGAL_PAIRS
            self.role = role[:1]
        if edit != DELETE:
            self.text.update(f"{chr(10) if self.lines else ''}{new_role}:{new_text}".encode())
            self.lines += 1

    def row(self) -> tuple:
        gaps = self.latest - self.first + 1 - self.turns if self.turns else 0
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.text.hexdigest())


def repair_summary(edits: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``, whose order it needs.

    ``gaps`` counts the turn numbers missing between the first and the last,
    ``illegal`` the neighbours whose roles may not follow each other, and
    ``audit`` has the initial of every edit. ``repaired_sha256`` is the digest of
    the repaired turns as lines of ``role:text``.
    """
    schema = arrow_schema(SUMMARY)

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary = None
        for batch in batches:
            done = []
            for conv_id, *edit in zip(*(column.to_pylist() for column in batch.columns)):
                if summary is None or summary.conv_id != conv_id:
                    done.extend([summary.row()] if summary else ())
                    summary = Summary(conv_id)
                summary.add(*edit)
            yield record_batch(done, schema)
        if summary:
            yield record_batch([summary.row()], schema)

    return edits.mapInArrow(sum_up, SUMMARY)
