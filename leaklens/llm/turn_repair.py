"""Repair of damaged conversations with the fewest edits.

A whole conversation has an optional system turn and then user and assistant turns in pairs.  ``repair``
finds the cheapest edits that restore this form: keep a turn, give it the other role (1), delete it (2) or
insert an empty one (5).  Blank turns and repeats of an earlier turn must go; a turn that is cut off may
stay at a cost of 5.  Of equally cheap edits, those whose initials sort first are taken.

Rows are shuffled once, by conversation, and sorted by turn.  Each task then streams them: what the search
must remember of a conversation so far is the cost of ending in each of four states, so it carries over
from batch to batch.  The way back to the first turn takes four bytes a turn.  Conversations larger than
``HELD_BYTES`` are kept in a scratch file until their last turn is read, so memory stays bounded.  A single
conversation is read by one task, since each decision depends on the turn before.

Defined results: a null role or text is empty; turns without a number come first, equal numbers are ordered
by role and text; repeated rows are repeats of a turn; rows without a conversation id form one
conversation; roles are told apart by their first letter.  Extra columns are ignored.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: What edits cost, and keeping a turn that is cut off.
COST = {"K": 0, "R": 1, "D": 2, "I": 5}
CUT_OFF = 5

#: Bytes of one conversation's rows, and turns of its way back, that are held in memory.
HELD_BYTES, HELD_TURNS = 64 << 20, 1 << 20

#: How a conversation may end so far: empty, or with a system, user or assistant turn.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
#: The next state if a turn of the fitting role follows, which is an assistant's behind a user's only.
_FITTING = (USER, USER, ASSISTANT, USER)
#: Edits at one turn: an inserted turn may come before it.
_EDITS = ("D", "K", "R", "ID", "IK", "IR")

State = tuple[tuple[int, int, int], ...]
_START: State = ((EMPTY, 0, 0),)


@lru_cache(maxsize=None)
def _advance(state: State, initial: str, fault: str | None) -> tuple[State, int]:
    """The state behind one more turn, and its way back: five bits for each way a conversation may end.

    A state lists these ways with their cost above the cheapest one, and their place in the order of the
    edits that lead there.  Those never start with one another, as each ends in an edit of the last turn.
    """
    best: dict[int, tuple] = {}
    for end, cost, place in state:
        for number, edits in enumerate(_EDITS):
            at = _FITTING[end] if edits[0] == "I" else end
            price, edit = cost + sum(COST[e] for e in edits), edits[-1]
            if edit != "D":
                if fault in ("blank", "duplicate"):
                    continue
                fits = {"s": at == EMPTY, "u": at != USER, "a": at == USER}.get(initial, False)
                if edit == "K" and not fits:
                    continue
                at = SYSTEM if edit == "K" and initial == "s" else _FITTING[at]
                price += CUT_OFF if fault == "truncated" else 0
            found = (price, place, edits, number * 4 + end)
            best[at] = min(best.get(at, found), found)
    cheapest = min(best.values())[0]
    ordered = sorted(best, key=lambda at: best[at][1:3])
    return tuple((at, best[at][0] - cheapest, i) for i, at in enumerate(ordered)), sum(best[at][3] << 5 * at for at in best)


def _scratch_file():
    """A nameless file in the folder that Spark gives its tasks for spilling; it goes when it is closed."""
    return tempfile.TemporaryFile(dir=os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None)


class _Conversation:
    """The conversation that is being read: its rows, the state of the search, and the way back."""

    def __init__(self):
        self.state, self.recent, self.blocks, self.back = _START, array("I"), 0, None
        self.rows: list[pa.RecordBatch] = []
        self.size, self.writer, self.spilled = 0, None, None

    def read(self, initials: list[str], faults: list[str | None]) -> None:
        for initial, fault in zip(initials, faults, strict=True):
            self.state, word = _advance(self.state, initial, fault)
            self.recent.append(word)
            if len(self.recent) == HELD_TURNS:
                self.back = self.back or _scratch_file()
                self.back.write(self.recent.tobytes())
                self.recent, self.blocks = array("I"), self.blocks + 1

    def hold(self, rows: pa.RecordBatch) -> None:
        self.rows.append(rows)
        self.size += rows.nbytes
        if self.size > HELD_BYTES:
            if self.writer is None:
                self.spilled = _scratch_file()
                self.writer = pa.ipc.new_stream(self.spilled, rows.schema)
            for held in self.rows:
                self.writer.write_batch(held)
            self.rows, self.size = [], 0

    def edits(self) -> tuple[bytes, bool]:
        """Edit and state of every turn, and whether an assistant's turn is inserted at the end."""
        finals = [(cost + (COST["I"] if end == USER else 0), place, end) for end, cost, place in self.state if end != SYSTEM]
        end = last = min(finals)[2]
        found = bytearray(self.blocks * HELD_TURNS + len(self.recent))
        place = len(found)
        for block in range(self.blocks, -1, -1):
            words = self.recent
            if block < self.blocks:
                self.back.seek(block * HELD_TURNS * words.itemsize)
                words = array("I", self.back.read(HELD_TURNS * words.itemsize))
            for word in reversed(words):
                place -= 1
                found[place] = code = word >> 5 * end & 31
                end = code & 3
        return bytes(found), last == USER

    def held(self) -> Iterator[pa.RecordBatch]:
        if self.writer is not None:
            self.writer.close()
            self.spilled.seek(0)
            yield from pa.ipc.open_stream(self.spilled)
        yield from self.rows

    def repaired(self) -> Iterator[list[tuple]]:
        """The rows with their edits, inserted turns included, some at a time."""
        edits, unanswered = self.edits()
        done = 0
        for batch in self.held():
            rows = []
            for code, conv, turn, role, text, fault in zip(edits[done:], *(batch[c].to_pylist() for c in ("conv_id", "turn", "role", "text", "fault")), strict=False):
                edit, end = _EDITS[code >> 2], code & 3
                if edit[0] == "I":
                    end = _FITTING[end]
                    rows.append((conv, None, None, "", None, "I", "assistant" if end == ASSISTANT else "user"))
                new = {"K": role, "D": None, "R": "assistant" if end == USER else "user"}[edit[-1]]
                rows.append((conv, turn, role, text, fault, edit[-1], new))
            done += len(batch)
            if unanswered and done == len(edits):
                rows.append((conv, None, None, "", None, "I", "assistant"))
            yield rows


def _ordered(rows: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """All turns with their faults, each conversation in one partition and in order."""
    turns = rows.select(
        F.col(f"`{conv_id}`").alias("conv_id"), F.col(f"`{turn}`").cast("bigint").alias("turn"),
        *(F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")).alias(n) for c, n in ((role, "role"), (text, "text"))),
    ).repartition("conv_id")
    # This window needs no further shuffle, as its rows are in one partition already.
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(F.col("repeat") > 1, "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    order = ("conv_id", "turn", "role", "text", "repeat")
    return turns.withColumn("repeat", F.row_number().over(same)).sortWithinPartitions(*order).select("conv_id", "turn", "role", "text", fault.alias("fault"))


def repair(rows: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Every turn with its ``fault`` and ``edit``, and the inserted turns.

    Returns ``conv_id``, ``turn``, ``role`` and ``text`` as they were (number and role of an inserted turn are
    null), ``fault`` (blank, duplicate, truncated or null), ``edit`` (K keep, R new role, D delete, I insert)
    and ``new_role``.  The rows without edit D, in their order, are the repaired conversations.
    """
    ordered = _ordered(rows, conv_id, turn, role, text)
    id_type = ordered.schema["conv_id"].dataType.simpleString()
    names = ("conv_id", "turn", "role", "text", "fault", "edit", "new_role")

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, reading, kinds = None, None, None

        def written(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

        for batch in batches:
            kinds = [*batch.schema.types, pa.string(), pa.string()]
            convs, faults = batch["conv_id"].to_pylist(), batch["fault"].to_pylist()
            initials = [r[:1] for r in batch["role"].to_pylist()]
            starts = [i for i, c in enumerate(convs) if i == 0 or c != convs[i - 1]]
            done = []
            for start, end in zip(starts, [*starts[1:], len(convs)], strict=True):
                if reading is None or convs[start] != current:
                    if reading is not None:
                        for rows in reading.repaired():
                            done += rows
                            if len(done) >= len(batch):
                                yield written(done)
                                done = []
                    current, reading = convs[start], _Conversation()
                reading.read(initials[start:end], faults[start:end])
                reading.hold(batch.slice(start, end - start))
            if done:
                yield written(done)
        if reading is not None:
            yield from map(written, reading.repaired())

    return ordered.mapInArrow(repaired, f"conv_id {id_type}, turn bigint, role string, text string, fault string, edit string, new_role string")


class _Report:
    """What repairing one conversation took, read from its rows in order."""

    def __init__(self):
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.lowest = self.highest = self.before = None
        self.numbers = self.illegal = self.cost = 0
        self.audit, self.digest, self.separator = bytearray(), hashlib.sha256(), ""

    def add(self, turn: int | None, role: str | None, text: str, fault: str | None, edit: str, new_role: str | None) -> None:
        self.audit += edit.encode()
        self.cost += COST[edit]
        if edit != "I":
            if turn is not None and turn != self.highest:
                self.lowest, self.highest = turn if self.lowest is None else self.lowest, turn
                self.numbers += 1
            self.illegal += self.before is not None and self.before + role[:1] not in ("su", "ua", "au")
            self.before = role[:1]
            if fault:
                self.faults[fault] += 1
                self.cost += CUT_OFF if fault == "truncated" and edit != "D" else 0
        if edit != "D":
            self.digest.update(f"{self.separator}{new_role}:{text}".encode())
            self.separator = "\n"

    def row(self) -> tuple:
        gaps = self.highest - self.lowest + 1 - self.numbers if self.numbers else 0
        return gaps, *self.faults.values(), self.illegal, self.cost, self.audit.decode(), self.digest.hexdigest()


def report(
    rows: DataFrame, expected: DataFrame | None = None, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """What is wrong with each conversation and what its repair takes, one row per conversation.

    Returns ``conv_id``; ``gaps``, the missing turn numbers; how many turns are ``blank``, ``duplicate`` and
    ``truncated``; ``illegal``, the neighbouring turns whose roles don't follow each other; the ``cost`` of
    the repair; ``audit``, the initials of its edits in order; and ``repaired_sha256`` of the repaired turns,
    each as ``role:text``, in lines.  ``expected`` may hold further conversation ids, of which no row is left.
    """
    edited = repair(rows, conv_id, turn, role, text)
    id_type = edited.schema["conv_id"].dataType.simpleString()
    numbers = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    names = ("conv_id", *numbers, "audit", "repaired_sha256")

    def reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, found, kinds = None, None, None

        def written(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

        for batch in batches:
            kinds, done = [batch.schema.types[0], *[pa.int64()] * len(numbers), pa.string(), pa.string()], []
            for conv, *turn_ in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if found is None or conv != current:
                    if found is not None:
                        done.append((current, *found.row()))
                    current, found = conv, _Report()
                found.add(*turn_)
            if done:
                yield written(done)
        if found is not None:
            yield written([(current, *found.row())])

    found = edited.mapInArrow(reports, f"conv_id {id_type}, {', '.join(f'{n} bigint' for n in numbers)}, audit string, repaired_sha256 string")
    if expected is not None:
        ids = expected.select(F.col(f"`{conv_id}`").alias("expected_id")).distinct()
        nothing = _Report().row()
        found = ids.join(found, F.col("expected_id").eqNullSafe(F.col("conv_id")), "left").select(
            F.col("expected_id").alias("conv_id"), *(F.coalesce(F.col(c), F.lit(v)).alias(c) for c, v in zip(names[1:], nothing, strict=True))
        )
    return found.withColumnRenamed("conv_id", conv_id)
