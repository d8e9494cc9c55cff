"""Conversations brought back to an alternation of user and assistant at the least cost of edits.

A repaired conversation is empty or has a system turn at most, then pairs of a user's and an assistant's turn.  Each
row may stay, change its role or go, and empty turns may be put in anywhere.  Viterbi's algorithm finds the cheapest
edits with one survivor for each of the four states that a conversation can be in.  The survivors' edits form a tree of
back pointers that counts references.  Once all survivors descend from a single edit, everything up to it is settled
and goes out, so memory holds only what is still open, however long a conversation is.

Of equally cheap repairs the one whose edits spell the least string is taken.  That compares whole histories: since no
history is the beginning of another, their order among the survivors never changes once they differ, and it is carried
along as a rank.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: What an edit costs, and what it costs to leave a truncated row in.
COSTS = {"keep": 0, "rerole": 3, "delete": 4, "insert": 3}
TRUNCATED_COST = 3
#: A survivor that is dearer than another by more can do nothing that the other cannot do for less: at most it takes one
#: turn put in and one deleted system row to go on from another state in the same way.
LEAD = COSTS["insert"] + COSTS["delete"]

#: Blank characters, and those that may end a finished text.
BLANKS, STOPS = " \t\n\x0b\x0c\r", ".!?"

# The state is the initial of the last role written, or empty.  ``_NEXT`` has the turn that must follow it.
_NEXT = {"": "user", "s": "user", "u": "assistant", "a": "user"}
_WHOLE = ("", "a")  # states in which a conversation may end

_EDITS = "conv_id long, edit string, role string, text string, cost int, given_turn long, given_role string, fault string"
_SCHEMA = pa.schema([
    ("conv_id", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string()), ("cost", pa.int32()),
    ("given_turn", pa.int64()), ("given_role", pa.string()), ("fault", pa.string()),
])
_AUDIT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "repaired_sha256 string"
)


class Row(NamedTuple):
    turn: int | None
    role: str
    text: str
    fault: str  # blank, duplicate, truncated or empty


class Edit(NamedTuple):
    edit: str
    role: str
    text: str
    cost: int
    row: Row | None  # None for a turn put in


class _Node:
    """The edits for one row, behind those of ``parent``; ``uses`` counts the nodes and survivors that rest on it."""

    __slots__ = ("parent", "edits", "uses", "level")

    def __init__(self, parent: _Node | None, edits: list[Edit], level: list[int]):
        self.parent, self.edits, self.uses, self.level = parent, edits, 0, level
        level[0] += 1
        if parent:
            parent.uses += 1

    def release(self) -> None:
        """Give up one use, and with the last one the node and its own use of its parent."""
        node = self
        while node:
            node.uses -= 1
            if node.uses:
                break
            node.level[0] -= 1
            node = node.parent


def _openings(state: str) -> Iterator[tuple[str, list[Edit]]]:
    """The states that turns put in before a row can lead to; more of them only lead back."""
    added: list[Edit] = []
    for _ in range(3 if state in ("", "s") else 2):
        yield state, list(added)
        role = _NEXT[state]
        added.append(Edit("insert", role, "", COSTS["insert"], None))
        state = role[0]


def _choices(state: str, row: Row) -> Iterator[tuple[str, Edit]]:
    """What can be done with a row in a state."""
    yield state, Edit("delete", row.role, row.text, COSTS["delete"], row)
    if row.fault in ("blank", "duplicate"):
        return
    more = TRUNCATED_COST if row.fault == "truncated" else 0
    role = _NEXT[state]
    if row.role[:1] == role[0] or (row.role[:1] == "s" and not state):
        yield row.role[0], Edit("keep", row.role, row.text, COSTS["keep"] + more, row)
    yield role[0], Edit("rerole", role, row.text, COSTS["rerole"] + more, row)


def repair(rows: Iterable[Row]) -> Iterator[Edit]:
    """The cheapest edits of one conversation in order, each as soon as no later row can change it."""
    survivors: dict[str, tuple[int, int, _Node | None]] = {"": (0, 0, None)}  # state: cost, rank, last edits
    open_levels: deque[tuple[list[int], list[_Node]]] = deque()
    for row in rows:
        best: dict[str, tuple] = {}
        for state, (cost, rank, node) in survivors.items():
            for opened, added in _openings(state):
                for reached, edit in _choices(opened, row):
                    edits = [*added, edit]
                    way = (cost + sum(e.cost for e in edits), rank, _spelt(edits))
                    if reached not in best or way < best[reached][0]:
                        best[reached] = way, node, edits
        level, nodes, old = [0], [], survivors
        survivors = {}
        limit = min(way[0] for way, _, _ in best.values()) + LEAD
        able = [state for state in best if best[state][0][0] <= limit]
        for rank, state in enumerate(sorted(able, key=lambda s: best[s][0][1:])):
            way, parent, edits = best[state]
            node = _Node(parent, edits, level)
            node.uses += 1
            nodes.append(node)
            survivors[state] = way[0], rank, node
        open_levels.append((level, nodes))
        for _, _, node in old.values():
            if node:
                node.release()
        while open_levels and open_levels[0][0][0] == 1:
            yield from _settled(open_levels)
    ends = []
    for state, (cost, rank, node) in survivors.items():
        for reached, added in _openings(state):
            if reached in _WHOLE:
                ends.append(((cost + sum(e.cost for e in added), rank, _spelt(added)), node, added))
    _, chosen, added = min(ends, key=lambda end: end[0])
    for _, _, node in survivors.values():
        if node and node is not chosen:
            node.release()
    while open_levels:
        yield from _settled(open_levels)
    yield from added


def _spelt(edits: list[Edit]) -> str:
    return "".join(e.edit[0].upper() for e in edits)


def _settled(open_levels: deque) -> list[Edit]:
    """Take the first row's only remaining edits out of the tree."""
    _, nodes = open_levels.popleft()
    node = next(n for n in nodes if n.uses)
    if open_levels:
        for child in open_levels[0][1]:
            if child.parent is node:
                child.parent = None
    return node.edits


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 4096) -> Iterator[pa.RecordBatch]:
    done = []
    for row in rows:
        done.append(row)
        if len(done) == size:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*done), schema.types)], schema=schema)
            done = []
    if done:
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*done), schema.types)], schema=schema)


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """The edits that repair each conversation, in order within each partition.

    ``conversations`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.  Rows follow each
    other by turn, those without one first, and by role and text where turns are equal.  Null roles and texts are
    empty.  A row's first fault counts: ``blank``; ``duplicate`` if an earlier row has the same role and text; and
    ``truncated`` if the text does not end with a full stop, exclamation or question mark.  Blank and duplicate rows are
    always deleted.  Returns ``edit`` (keep, rerole, delete or insert), the ``role`` and ``text`` that result (for a
    deletion those that go), its ``cost``, and the row it applies to as ``given_turn``, ``given_role`` and ``fault``.
    An empty table gives no rows.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    rows = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), text("role"), text("text"))
    rows = rows.repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    said = F.rtrim("text", F.lit(BLANKS))
    fault = (
        F.when(said == "", "blank").when(F.row_number().over(same) > 1, "duplicate")
        .when(~F.right(said, F.lit(1)).isin(*STOPS), "truncated").otherwise("")
    )
    # Of equal rows the first one is no duplicate, so it goes before the others.
    judged = rows.select("conv_id", "turn", "role", "text", fault.alias("fault"))
    ordered = judged.sortWithinPartitions("conv_id", "turn", "role", "text", (F.col("fault") == "duplicate"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def edits() -> Iterator[tuple]:
            for conv, rows in groupby(_rows(batches), key=lambda row: row[0]):
                for e in repair(Row(*row[1:]) for row in rows):
                    yield (conv, e.edit, e.role, e.text, e.cost, *((e.row.turn, e.row.role, e.row.fault) if e.row else (None, None, None)))

        yield from _batches(edits(), _SCHEMA)

    return ordered.mapInArrow(work, _EDITS)


def repair_audit(conversations: DataFrame) -> DataFrame:
    """What was wrong with each conversation, what its repair costs, and a digest of the result.

    One row per ``conv_id``: ``gaps`` in the turn numbers, rows that are ``blank``, ``duplicate`` or ``truncated``, pairs
    of neighbours with an ``illegal`` order of roles, the ``cost`` of the repair, ``audit`` (the initials of its edits) and
    ``repaired_sha256`` over the lines ``role:text``.  See :func:`repair_conversations` for the rows.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def audits() -> Iterator[tuple]:
            for conv, edits in groupby(_rows(batches), key=lambda row: row[0]):
                faults, cost, illegal, audit = dict.fromkeys(("blank", "duplicate", "truncated"), 0), 0, 0, []
                digest, lines, before, low, high, turns = hashlib.sha256(), 0, None, None, None, 0
                for _, edit, role, text, price, turn, given, fault in edits:
                    audit.append(edit[0].upper())
                    cost += price
                    if edit != "delete":
                        digest.update(f"{chr(10) if lines else ''}{role}:{text}".encode())
                        lines += 1
                    if edit == "insert":
                        continue
                    if fault:
                        faults[fault] += 1
                    illegal += before is not None and before + given[:1] not in ("su", "ua", "au")
                    before = given[:1]
                    if turn is not None and turn != high:  # turns come in order
                        low, high, turns = turn if low is None else low, turn, turns + 1
                gaps = 0 if low is None else high - low + 1 - turns
                yield conv, gaps, *faults.values(), illegal, cost, "".join(audit), digest.hexdigest()

        types = [pa.int64()] * 7 + [pa.string()] * 2
        names = [field.split()[0] for field in _AUDIT.split(", ")]
        yield from _batches(audits(), pa.schema(list(zip(names, types))))

    return repair_conversations(conversations).mapInArrow(work, _AUDIT)


def audited(conversations: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """:func:`repair_audit` with a row for every one of ``conv_ids``, also where no row of a conversation is left."""
    found = repair_audit(conversations).withColumnRenamed("conv_id", "_conv")
    ids = conv_ids.select(F.col("conv_id").cast("long")).distinct()
    every = ids.join(found, F.col("conv_id").eqNullSafe(F.col("_conv")), "left").drop("_conv")
    counts = [name for name, kind in every.dtypes if kind == "bigint" and name != "conv_id"]
    return every.fillna(0, counts).fillna({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})
