"""Repair the order of roles in conversations with a generalised LR parser.

A conversation should read: perhaps a system turn, then user and assistant in turn, or nothing.  Turns are deleted,
given another role or inserted until it does, at the lowest cost.  The parser keeps every stack that some choice of
edits leads to.  Stacks share their lower parts, and of parses with equal stacks only that with the smallest
(cost, audit) goes on.  What all remaining parses agree on is final, so only the undecided turns are held in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# LR automaton of:  C = nothing | P | s P;  P = u a | P u a.  A stack is (state, stack below).
START = (0, None)
SHIFT = {(0, "s"): 3, (0, "u"): 4, (3, "u"): 4, (2, "u"): 7, (5, "u"): 7, (4, "a"): 6, (7, "a"): 8}
REDUCE = {6: 2, 8: 3}  # symbols that become a P
GO_TO = {0: 2, 3: 5}
ACCEPTING = {0, 2, 5}

DELETE_COST, REROLE_COST, INSERT_COST, TRUNCATED_COST = 2, 1, 5, 5
ROLES = {"u": "user", "a": "assistant"}
LEGAL_PAIRS = {"su", "ua", "au"}
SPACES = " \t\n\v\f\r"

REPAIRED = "conv_id long, place long, edit string, fault string, role string, text string"
SUMMARY = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
           "repaired_sha256 string")


def step(stack: tuple, symbol: str) -> tuple | None:
    """The stack after reading one more role initial, or None where the grammar has no place for it."""
    state = SHIFT.get((stack[0], symbol))
    if state is None:
        return None
    stack = (state, stack)
    while stack[0] in REDUCE:
        for _ in range(REDUCE[stack[0]]):
            stack = stack[1]
        stack = (GO_TO[stack[0]], stack)
    return stack


def _merge(parses: dict, stack: tuple | None, cost: int, audit: str) -> bool:
    if stack is None or (stack in parses and parses[stack] <= (cost, audit)):
        return False
    parses[stack] = (cost, audit)
    return True


def with_inserts(parses: dict) -> dict:
    """Add the parses that insert turns here; stops when no insertion leads to a better parse."""
    todo = list(parses)
    while todo:
        stack = todo.pop()
        cost, audit = parses[stack]
        for symbol in ROLES:
            after = step(stack, symbol)
            if _merge(parses, after, cost + INSERT_COST, audit + "I"):
                todo.append(after)
    return parses


def read_turn(parses: dict, initial: str, fault: str | None) -> dict:
    """All parses after one more turn with every edit that its fault allows."""
    out: dict = {}
    for stack, (cost, audit) in parses.items():
        _merge(out, stack, cost + DELETE_COST, audit + "D")
        if fault in ("blank", "duplicate"):
            continue
        extra = TRUNCATED_COST if fault == "truncated" else 0
        _merge(out, step(stack, initial), cost + extra, audit + "K")
        for symbol in ROLES:
            if symbol != initial:
                _merge(out, step(stack, symbol), cost + extra + REROLE_COST, audit + "R")
    return with_inserts(out)


@dataclass
class Conversation:
    """One conversation while its turns are read in order."""

    conv_id: int
    parses: dict = field(default_factory=lambda: with_inserts({START: (0, "")}))
    open_turns: list = field(default_factory=list)
    seen: set = field(default_factory=set)
    faults: dict = field(default_factory=lambda: dict.fromkeys(("blank", "duplicate", "truncated"), 0))
    illegal: int = 0
    before: str | None = None
    turns: list = field(default_factory=lambda: [None, None, 0])  # first, last, number of different ones
    last: str = ""  # initial of the last repaired turn

    def read(self, turn: int | None, role: str, text: str) -> Iterator[tuple]:
        fault = self._fault(role, text)
        if fault:
            self.faults[fault] += 1
        if turn is not None and turn != self.turns[1]:
            self.turns = [turn if self.turns[0] is None else self.turns[0], turn, self.turns[2] + 1]
        if self.before is not None:
            self.illegal += self.before + role[:1] not in LEGAL_PAIRS
        self.before = role[:1]
        self.parses = read_turn(self.parses, role[:1], fault)
        self.open_turns.append((role, text, fault))
        return self._settle(commonprefix([audit for _, audit in self.parses.values()]))

    def finish(self) -> tuple[int, Iterator[tuple]]:
        """The lowest cost, and the repaired turns that were still open."""
        cost, audit = min(best for stack, best in self.parses.items() if stack[0] in ACCEPTING)
        return cost, self._settle(audit)

    def _fault(self, role: str, text: str) -> str | None:
        written = text.rstrip(SPACES)
        if not written:
            return "blank"
        key = hashlib.blake2b(f"{len(role)}:{role}{text}".encode("utf-8", "surrogatepass"), digest_size=16).digest()
        if key in self.seen:
            return "duplicate"
        self.seen.add(key)
        return None if written[-1] in ".!?" else "truncated"

    def _settle(self, edits: str) -> Iterator[tuple]:
        """(edit, fault, role, text) for decided edits; a new role follows from the turn before it."""
        self.parses = {stack: (cost, audit[len(edits):]) for stack, (cost, audit) in self.parses.items()}
        used, out = 0, []
        for edit in edits:
            role, text, fault = (None, "", None) if edit == "I" else self.open_turns[used]
            used += edit != "I"
            if edit in "IR":
                role = ROLES["a" if self.last == "u" else "u"]
            if edit != "D":
                self.last = role[:1]
            out.append((edit, fault, role, text))
        del self.open_turns[:used]
        return iter(out)


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Conversation, int | None, Iterator[tuple]]]:
    """Conversations from turns in order, each with newly decided edits; the cost comes with the last ones."""
    current = None
    for batch in batches:
        for conv_id, turn, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text"))):
            if current is None or conv_id != current.conv_id:
                if current is not None:
                    yield current, *current.finish()
                current = Conversation(conv_id)
            yield current, None, current.read(turn, role, text)
    if current is not None:
        yield current, *current.finish()


def _batches(rows: Iterator[tuple], schema: str, size: int = 4096) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in schema.split(", ")]
    types = [pa.int64() if c.endswith(" long") else pa.string() for c in schema.split(", ")]
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)


def _repaired_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows():
        place = 0
        for conversation, cost, edits in _conversations(batches):
            for edit, fault, role, text in edits:
                place += 1
                yield conversation.conv_id, place, edit, fault, role, text
            if cost is not None:
                place = 0

    return _batches(rows(), REPAIRED)


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows():
        audit, digest, empty = [], hashlib.sha256(), True
        for conversation, cost, edits in _conversations(batches):
            for edit, _, role, text in edits:
                audit.append(edit)
                if edit != "D":
                    digest.update(("" if empty else "\n").encode() + f"{role}:{text}".encode())
                    empty = False
            if cost is not None:
                first, last, different = conversation.turns
                gaps = 0 if first is None else last - first + 1 - different
                yield (conversation.conv_id, gaps, *conversation.faults.values(), conversation.illegal, cost, "".join(audit),
                       digest.hexdigest())
                audit, digest, empty = [], hashlib.sha256(), True

    return _batches(rows(), SUMMARY)


def _in_order(turns: DataFrame) -> DataFrame:
    """Each conversation in one partition, by turn (nulls first), then role and text; null roles and texts are a space."""
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every turn with its edit (Keep, Rerole, Delete or Insert, by initial), in order of ``place``, from 1.

    Reads conv_id, turn, role and text; other columns are neither read nor returned, whatever their names.  A turn's
    fault is blank (null, empty or white space), duplicate (role and text came earlier, so repeated rows are deleted) or
    truncated (no full stop, exclamation or question mark at its end).  Blank and duplicate turns are always deleted.
    Turns without a number come first, equal numbers are ordered by role and text, and rows without conv_id form one
    conversation.  A conversation is read as a stream, so its length does not matter.  An empty table gives no rows.
    """
    return _in_order(turns).mapInArrow(_repaired_rows, REPAIRED)


def summarize_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation: gaps in its numbers, faults, illegal neighbours, cost, edits and a digest of the result.

    Takes the same turns as :func:`repair_conversations`, with the same rules for odd rows.
    """
    return _in_order(turns).mapInArrow(_summaries, SUMMARY)
