"""Repair the turns of conversations at the least cost.

A conversation in order is empty, or an optional system turn and then pairs of a
user and an assistant turn. Turns may be kept, given the role that fits, deleted,
or inserted without text. The edits of least cost follow from a table over the
turns, with the four places in the pattern where a conversation can stand.

Spark brings each conversation into one task, last turn first. The task carries
four costs from turn to turn and across Arrow batches, and notes one byte per
turn: the best edit at each place. At the first turn it walks back and returns
the edits in order. What a conversation has in earlier batches waits in a spool,
which large ones spill to disk; so memory doesn't grow with a conversation. The
spool belongs to the task alone, and a task that runs again fills a new one.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections import Counter
from collections.abc import Iterator
from functools import cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm.common import WORD, stored

#: Places in the pattern: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Where a user or assistant turn leads, whichever of them fits.
NEXT = (USER, USER, ASSISTANT, USER)
#: Edits in the order in which ties are settled, that of their initials.
DELETE, INSERT, KEEP, REROLE = range(4)
EDITS = ("delete", "insert", "keep", "rerole")
COSTS = (4, 3, 0, 3)
TRUNCATED_COST = 3
SPOOL_BYTES = 32 << 20
EDITED = "conv_id long, step long, turn long, role string, text string, fault string, edit string, new_role string"
SUMMARY = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
           "audit string, repaired_sha256 string")
SUMMARY_SCHEMA = pa.schema([(name, pa.int64() if kind == "long" else pa.string())
                            for name, kind in (x.split() for x in SUMMARY.split(", "))])


@cache
def best_edits(ahead: tuple[int, ...], initial: str, fault: str | None) -> tuple[tuple[int, ...], int]:
    """The costs from each place before a turn, given those behind it, and the first edit for each, two bits apiece.

    Costs are relative to the least one; so few different ones occur, and each is worked out once.
    """
    extra = TRUNCATED_COST * (fault == "truncated")
    options: list[dict[int, int]] = []
    for place in range(4):
        costs = {DELETE: COSTS[DELETE] + ahead[place]}
        if fault not in ("blank", "duplicate"):
            costs[REROLE] = COSTS[REROLE] + extra + ahead[NEXT[place]]
            if initial == ("a" if place == USER else "u"):
                costs[KEEP] = extra + ahead[NEXT[place]]
            elif initial == "s" and place == START:
                costs[KEEP] = extra + ahead[SYSTEM]
        options.append(costs)
    least = [min(x.values()) for x in options]
    for place in (USER, ASSISTANT, START, SYSTEM):  # what is inserted leads to one of the first two
        options[place][INSERT] = COSTS[INSERT] + min(least[NEXT[place]], COSTS[INSERT] + least[NEXT[NEXT[place]]])
    least = [min(x.values()) for x in options]
    code = sum(min(e for e, cost in x.items() if cost == least[place]) << 2 * place for place, x in enumerate(options))
    return tuple(x - min(least) for x in least), code


#: The costs behind the last turn: a lone system turn lacks a pair, a user turn its reply.
END = (0, 2 * COSTS[INSERT], COSTS[INSERT], 0)


class Spool:
    """Parts of the conversation under way; read back, the latest comes first."""

    def __init__(self) -> None:
        self.file = self.writer = None

    def add(self, part: pa.RecordBatch) -> None:
        if self.writer is None:
            self.file = tempfile.SpooledTemporaryFile(SPOOL_BYTES)
            self.writer = pa.ipc.new_file(self.file, part.schema)
        self.writer.write_batch(part)

    def drain(self) -> Iterator[pa.RecordBatch]:
        if self.writer is not None:
            self.writer.close()
            self.file.seek(0)
            reader = pa.ipc.open_file(self.file)
            for i in reversed(range(reader.num_record_batches)):
                yield reader.get_batch(i)
            self.file.close()
            self.file = self.writer = None


class Walk:
    """The way through a conversation, from its first turn on, and the rows of the result that come from one batch."""

    def __init__(self, batch: pa.RecordBatch, place: int = START, step: int = 0):
        self.batch, self.roles, self.place, self.step = batch, batch.column("role").to_pylist(), place, step
        self.rows: list[tuple] = []

    def add(self, row: int, edit: int, role: str | None) -> None:
        self.rows.append((None if edit == INSERT else row, row, self.step, EDITS[edit], role))
        self.step += 1

    def fitting(self) -> str:
        self.place = NEXT[self.place]
        return "user" if self.place == USER else "assistant"

    def go(self, rows: range, codes: list[int]) -> None:
        for i in rows:
            while (edit := codes[i] >> 2 * self.place & 3) == INSERT:
                self.add(i, INSERT, self.fitting())
            role = None
            if edit == REROLE:
                role = self.fitting()
            elif edit == KEEP:
                role = self.roles[i]
                self.place = SYSTEM if role[0] == "s" else NEXT[self.place]
            self.add(i, edit, role)

    def finish(self, row: int) -> None:
        while self.place in (SYSTEM, USER):
            self.add(row, INSERT, self.fitting())
        self.place, self.step = START, 0

    def result(self) -> pa.RecordBatch:
        kept, of, steps, edits, roles = zip(*self.rows, strict=True) if self.rows else ((),) * 5
        rows = self.batch.take(pa.array(kept, pa.int64()))
        return pa.RecordBatch.from_pydict({
            "conv_id": self.batch.column("conv_id").take(pa.array(of, pa.int64())), "step": pa.array(steps, pa.int64()),
            **{name: rows.column(name) for name in ("turn", "role", "text", "fault")},
            "edit": pa.array(edits, pa.string()), "new_role": pa.array(roles, pa.string())})


def unwind(spool: Spool) -> Iterator[pa.RecordBatch]:
    """The edits of the conversation in ``spool``."""
    walk = None
    for part in spool.drain():
        if walk:
            yield walk.result()
        walk = Walk(part, walk.place, walk.step) if walk else Walk(part)
        walk.go(range(len(part) - 1, -1, -1), part.column("code").to_pylist())
    if walk:
        walk.finish(0)
        yield walk.result()


def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits, in order, of conversations whose rows lie together, each from its last turn to its first."""
    spool, under_way, costs = Spool(), None, END
    for batch in batches:
        walk, codes, begin = Walk(batch), [], 0
        faults = batch.column("fault").to_pylist()
        for conv_id, run in groupby(batch.column("conv_id").to_pylist()):
            end = begin + len(list(run))
            goes_on = under_way == (conv_id,)
            if not goes_on:
                yield from unwind(spool)
                under_way, costs = (conv_id,), END
            for i in range(begin, end):
                costs, code = best_edits(costs, (walk.roles[i] or "")[:1], faults[i])
                codes.append(code)
            if goes_on or end == len(batch):
                spool.add(batch.slice(begin, end - begin).append_column("code", pa.array(codes[begin:], pa.uint8())))
            else:
                walk.go(range(end - 1, begin - 1, -1), codes)
                walk.finish(begin)
            begin = end
        if walk.rows:
            yield walk.result()
    yield from unwind(spool)


def edit_turns(turns: DataFrame) -> DataFrame:
    """The cheapest edits that bring every conversation in order, a row each, as ``EDITED`` lists them.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are left out. Turns are taken by number, those without one first, then by
    role and text. ``fault`` is the first that holds: ``blank`` for texts
    without a word, null ones included, ``duplicate`` for a role and text seen
    earlier, ``truncated`` if no ``.``, ``!`` or ``?`` ends the text. The first
    two must be deleted, and keeping the third costs extra. Of equally cheap
    edits, the initials that come first in ASCII are taken. ``step`` counts the
    edits of a conversation from 0; inserted turns have no number and text, and
    ``new_role`` is null for deleted ones. Rows without a ``conv_id`` are one
    conversation. An empty table gives no rows.
    """
    at = F.coalesce("turn", F.lit(-2**63))
    key = F.sha2(F.concat(F.coalesce("role", F.lit("")), F.lit("\n"), F.coalesce("text", F.lit(""))), 256)
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text", at.alias("at"), key.alias("key"))
    # Earlier copies are looked up by a short table of what is said more than once, so texts need one shuffle.
    said = stored(rows.groupBy(F.col("conv_id").alias("of"), F.col("key").alias("said"))
                  .agg(F.min("at").alias("first"), F.max("at").alias("latest")).where("first < latest").drop("latest"))
    order = [F.col(c).desc_nulls_last() for c in ("at", "role", "text")]
    before = Window.partitionBy("conv_id").orderBy(*order)
    copy = (F.lead("key").over(before) == F.col("key")) & (F.lead("at").over(before) == F.col("at"))
    fault = (F.when(~F.coalesce("text", F.lit("")).rlike(WORD), "blank")
             .when((F.col("at") > F.col("first")) | copy, "duplicate")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    return (rows.join(said, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("key") == F.col("said")), "left")
            .repartition("conv_id").sortWithinPartitions("conv_id", *order)
            .select("conv_id", "turn", "role", "text", fault.alias("fault"))
            .mapInArrow(repair, EDITED))


def repaired(edits: DataFrame) -> DataFrame:
    """The turns that stand after ``edits``, numbered by ``step``; inserted ones have an empty text."""
    return (edits.where("edit <> 'delete'")
            .select("conv_id", "step", F.col("new_role").alias("role"), F.coalesce("text", F.lit("")).alias("text")))


class Report:
    """What is counted along one conversation."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.counts, self.illegal, self.cost, self.audit = conv_id, Counter(), 0, 0, bytearray()
        self.first = self.last = self.role = None
        self.turns, self.hash = 0, hashlib.sha256()

    def add(self, turn: int | None, role: str | None, text: str | None, fault: str | None, edit: str, new_role: str | None) -> None:
        if edit != "insert":
            initial = (role or "")[:1]
            self.illegal += self.role is not None and self.role + initial not in ("su", "ua", "au")
            self.role = initial
            self.counts[fault] += 1
            if turn is not None:
                self.first = turn if self.first is None else self.first
                self.turns += turn != self.last
                self.last = turn
        self.cost += COSTS[EDITS.index(edit)] + TRUNCATED_COST * (fault == "truncated" and edit != "delete")
        if edit != "delete":
            self.hash.update(f"{chr(10) if self.audit.strip(b'D') else ''}{new_role}:{text or ''}".encode())
        self.audit += edit[:1].upper().encode()

    def row(self) -> dict[str, object]:
        return {"conv_id": self.conv_id, "gaps": 0 if self.first is None else self.last - self.first + 1 - self.turns,
                **{x: self.counts[x] for x in ("blank", "duplicate", "truncated")}, "illegal": self.illegal, "cost": self.cost,
                "audit": self.audit.decode(), "repaired_sha256": self.hash.hexdigest()}


def summarise(edits: DataFrame) -> DataFrame:
    """A row per conversation of ``edit_turns``, whose order it relies on.

    ``gaps`` counts the missing turn numbers, ``illegal`` the neighbouring turns
    whose roles don't follow each other, ``audit`` has the initials of the edits
    and ``repaired_sha256`` the hash of the repaired ``role:text`` lines.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        report, columns = None, ("turn", "role", "text", "fault", "edit", "new_role")
        for batch in batches:
            done = []
            for conv_id, *row in zip(*[batch.column(c).to_pylist() for c in ("conv_id", *columns)], strict=True):
                if report is None or report.conv_id != conv_id:
                    done += [report.row()] if report else []
                    report = Report(conv_id)
                report.add(*row)
            if done:
                yield pa.RecordBatch.from_pylist(done, SUMMARY_SCHEMA)
        if report:
            yield pa.RecordBatch.from_pylist([report.row()], SUMMARY_SCHEMA)
    return edits.mapInArrow(run, SUMMARY)
