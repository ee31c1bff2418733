"""Conversation structure repair: the cheapest edits that make each conversation alternate between user and assistant.

A conversation is whole if it is empty or has an optional system turn and then pairs of a user's and an assistant's
turn. The turns of each conversation reach one task in order and stream through a dynamic programme, whose state is
carried from one Arrow batch to the next. What a task remembers of a conversation (its turns and two bytes per turn for
the way back) moves to a scratch file of the task when it grows large, so a giant conversation needs little memory.
"""

from __future__ import annotations

import io
import os
import pickle
from array import array
from collections.abc import Iterator
from functools import cache
from hashlib import sha256
from tempfile import SpooledTemporaryFile

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: What the repaired turns end with.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NAMES = {USER: "user", ASSISTANT: "assistant"}
#: The turn that is inserted, or that a turn is given the role of, after each of them.
FOLLOWS = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
#: Turns that may stay as they are: what came before, and the first letter of the role.
STAYS = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
WHOLE = (NOTHING, ASSISTANT)
#: Edits and their costs. A turn that is cut off costs one more unless it is deleted.
KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
CUT_OFF_COST = 1
#: No ending is more than this cheaper to continue than any other: dearer ones are given up.
LARGEST_LEAD = 5

BLANK, DUPLICATE, TRUNCATED = FAULTS = ("blank", "duplicate", "truncated")
SPACE = " \t\n\x0b\x0c\r"
#: Bytes of one conversation that stay in memory.
IN_MEMORY = 4 << 20
BATCH_ROWS = 2048

REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
_REPORT = pa.struct([(n, pa.string() if n == "audit" else pa.int64()) for n in (c.split()[0] for c in REPORT.split(", "))])

#: Endings with their extra costs, in the order of the edits that lead to them.
Frontier = tuple[tuple[int, int], ...]


@cache
def advance(frontier: Frontier, initial: str, fault: str | None) -> tuple[Frontier, tuple[tuple[int, str], ...], int]:
    """The frontier after one more turn, for each of its endings the place of the one before and the edits, and the cost.

    Of equally cheap edits the first in ASCII order count. Two endings are never reached by the same edits, nor by edits
    that only continue those of the other, so their order stays when more edits follow.
    """
    best: dict[int, tuple[int, int, str]] = {}
    for place, (ending, cost) in enumerate(frontier):
        for inserted in range(3):
            edits = {DELETE: ending}
            if fault not in (BLANK, DUPLICATE):
                edits[REROLE] = FOLLOWS[ending]
                if (ending, initial) in STAYS:
                    edits[KEEP] = STAYS[ending, initial]
            for edit, result in edits.items():
                price = COSTS[edit] + (CUT_OFF_COST if fault == TRUNCATED and edit != DELETE else 0)
                option = (cost + inserted * COSTS[INSERT] + price, place, INSERT * inserted + edit)
                best[result] = min(option, best.get(result, option))
            ending = FOLLOWS[ending]
    least = min(cost for cost, _, _ in best.values())
    kept = sorted((place, edits, ending, cost - least) for ending, (cost, place, edits) in best.items() if cost - least <= LARGEST_LEAD)
    return tuple((e, c) for _, _, e, c in kept), tuple((p, edits) for p, edits, _, _ in kept), least


def finish(frontier: Frontier) -> tuple[int, int, int]:
    """The cheapest way to end: its cost, the place of its ending and the number of turns to insert."""
    ways = []
    for place, (ending, cost) in enumerate(frontier):
        inserted = 0
        while ending not in WHOLE:
            ending, inserted = FOLLOWS[ending], inserted + 1
        ways.append((cost + inserted * COSTS[INSERT], place, inserted))
    return min(ways)


class _Conversation:
    """One conversation: what was counted, the dynamic programme so far, and its turns until the best edits are known."""

    def __init__(self) -> None:
        self.counts = dict.fromkeys(FAULTS, 0)
        self.first = self.last = None
        self.turns = self.rows = self.illegal = self.cost = 0
        self.before: str | None = None
        self.frontier: Frontier = ((NOTHING, 0),)
        self.texts = SpooledTemporaryFile(IN_MEMORY)
        self.steps = SpooledTemporaryFile(IN_MEMORY)
        self.ways: dict[tuple[tuple[int, str], ...], int] = {}

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.turns = turn, self.turns + 1
        if fault:
            self.counts[fault] += 1
        initial = role[:1]
        self.illegal += self.before is not None and self.before + initial not in ("su", "ua", "au")
        self.before = initial
        self.frontier, way, cost = advance(self.frontier, initial, fault)
        self.cost += cost
        self.rows += 1
        self.steps.write(self.ways.setdefault(way, len(self.ways)).to_bytes(2, "little"))
        pickle.dump((role, text), self.texts)

    def _edits(self, place: int) -> Iterator[str]:
        """The edits of each turn on the way to the ending at ``place``, in order. They are found from the last backwards."""
        ways, names, chosen = list(self.ways), {}, bytearray(self.rows)
        end = self.rows
        while end:
            start = max(0, end - IN_MEMORY)
            self.steps.seek(2 * start, os.SEEK_SET)
            block = array("H", self.steps.read(2 * (end - start)))
            for at in range(end - start - 1, -1, -1):
                place, edits = ways[block[at]][place]
                chosen[start + at] = names.setdefault(edits, len(names))
            end = start
        return map(list(names).__getitem__, chosen)

    def repaired(self) -> Iterator[tuple[str | None, str | None, dict | None]]:
        """The repaired turns (role, text, None) and at last (None, None, report)."""
        cost, place, inserted = finish(self.frontier)
        audit, ending = io.StringIO(), NOTHING
        edits = self._edits(place)
        self.texts.seek(0)
        for edit in edits:
            role, text = pickle.load(self.texts)
            audit.write(edit)
            for step in edit:
                if step == KEEP:
                    ending = STAYS[ending, role[:1]]
                    yield role, text, None
                elif step != DELETE:
                    ending = FOLLOWS[ending]
                    yield NAMES[ending], text if step == REROLE else "", None
        for _ in range(inserted):
            ending = FOLLOWS[ending]
            yield NAMES[ending], "", None
        audit.write(INSERT * inserted)
        self.texts.close()
        self.steps.close()
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        yield None, None, {"gaps": gaps, **self.counts, "illegal": self.illegal, "cost": self.cost + cost, "audit": audit.getvalue()}


def with_faults(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role, text, copy and ``fault`` of each turn; null roles and texts become one space.

    A turn is ``blank`` without a visible character, else a ``duplicate`` if an earlier turn of the conversation has its
    role and text (``copy`` counts them), else ``truncated`` if it doesn't end with a stop, an exclamation or a question mark.
    """
    told = [F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    seen = F.rtrim("text", F.lit(SPACE))
    fault = (
        F.when(seen == "", BLANK)
        .when(F.col("copy") > 1, DUPLICATE)
        .when(~F.right(seen, F.lit(1)).isin(".", "!", "?"), TRUNCATED)
    )
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *told)
    return rows.withColumn("copy", F.row_number().over(same)).withColumn("fault", fault)


def repair(turns: DataFrame, every: DataFrame | None = None) -> DataFrame:
    """The repaired turns of all conversations and one report for each.

    ``turns`` has conv_id, turn, role and text; a conversation is taken by turn (null first), then role and text. The
    result has conv_id, role, text and ``report``: the repaired turns have no report, and the last row of a conversation
    has nothing else. Reports hold the numbers of missing turn numbers (``gaps``), of turns by their first fault and of
    neighbours whose roles don't go together (``illegal``), the ``cost`` of the edits, and ``audit``, their initials:
    Keep, Rerole, Delete (blank and repeated turns always), Insert.

    Turns with a null conv_id form one conversation. Conversations of ``every`` (conv_id) without turns get a report of
    zeros. Partitions of the result hold whole conversations, each in order.
    """
    rows = with_faults(turns)
    if every is not None:
        rows = every.select("conv_id").distinct().unionByName(rows, allowMissingColumns=True)
    key = turns.schema["conv_id"].dataType.simpleString()
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text", "copy")

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind, out = None, []

        def written() -> pa.RecordBatch:
            ids, roles, texts, reports = zip(*out)
            out.clear()
            columns = [pa.array(ids, kind), pa.array(roles, pa.string()), pa.array(texts, pa.string()), pa.array(reports, _REPORT)]
            return pa.record_batch(columns, names=["conv_id", "role", "text", "report"])

        def closed(conv_id, conversation: _Conversation) -> Iterator[pa.RecordBatch]:
            for row in conversation.repaired():
                out.append((conv_id, *row))
                if len(out) >= BATCH_ROWS:
                    yield written()

        current, now = None, None
        for batch in batches:
            kind = batch.schema.field("conv_id").type
            columns = [batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "fault")]
            for conv_id, turn, role, text, fault in zip(*columns):
                if now is None or conv_id != current:
                    if now is not None:
                        yield from closed(current, now)
                    current, now = conv_id, _Conversation()
                if role is not None:  # else the conversation is only named
                    now.add(turn, role, text, fault)
        if now is not None:
            yield from closed(current, now)
        if out:
            yield written()

    return ordered.mapInArrow(stream, f"conv_id {key}, role string, text string, report struct<{REPORT}>")


def repair_reports(repaired: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repair`: its report and ``repaired_sha256``, the digest of its repaired text.

    That text has one line ``role:text`` per turn. It is read in the order in which :func:`repair` gives the turns, so
    ``repaired`` must come straight from there.
    """
    names = _REPORT.names

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text, lines = sha256(), 0
        for batch in batches:
            ids, reports, digests = [], [], []
            for conv_id, role, line, report in zip(*(c.to_pylist() for c in batch.columns)):
                if report is None:
                    text.update(f"{chr(10) if lines else ''}{role}:{line}".encode())
                    lines += 1
                else:
                    ids.append(conv_id)
                    reports.append(report)
                    digests.append(text.hexdigest())
                    text, lines = sha256(), 0
            if ids:
                figures = pa.array(reports, _REPORT).flatten()
                yield pa.record_batch([pa.array(ids, batch.column(0).type), *figures, pa.array(digests)], names=["conv_id", *names, "repaired_sha256"])

    key = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.mapInArrow(digest, f"conv_id {key}, {REPORT}, repaired_sha256 string")
