"""Conversation structure repair: the cheapest edits that make turns alternate again.

A sound conversation has the grammar ``(s?(ua)+)?``: perhaps a system turn, then user and assistant in turn, or nothing.
Its turns are aligned to the grammar's strings by Wagner and Fischer's table of edit costs. All strings end alike, so
one table, filled from the end, has a column for each feasible length. A first repair without a search gives the
incumbent cost; cells whose length difference alone would cost more lie outside Ukkonen's band and are never filled.
The audits of all lengths that reach the least cost are traced back and compared.

Edits are written as K (keep), R (give the other role), D (delete) and I (insert a turn without text).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import batched, groupby, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
_LAST = re.compile(r"([^ \t-\r])[ \t-\r]*\Z")
_ROLES = {"u": "user", "a": "assistant"}


@dataclass
class Repair:
    """The faults of a conversation, the cost and letters of its cheapest edits, and the turns that they leave."""

    blank: int = 0
    duplicate: int = 0
    truncated: int = 0
    illegal: int = 0
    cost: int = 0
    audit: str = ""
    turns: list[tuple[str, str]] = field(default_factory=list)


def faults(turns: list[tuple[str, str]]) -> list[str]:
    """Each turn's first fault: blank, duplicate (of an earlier role and text), truncated (no end of a sentence), or none."""
    seen, found = set(), []
    for turn in turns:
        last = _LAST.search(turn[1])
        found.append("blank" if not last else "duplicate" if turn in seen else "truncated" if last[1] not in ".!?" else "")
        seen.add(turn)
    return found


class _Alignment:
    """Costs of aligning the turns from each one on to the last letters of ``...uaua``."""

    def __init__(self, initials: list[str], found: list[str]):
        self.initials = initials
        self.forced = [x in ("blank", "duplicate") for x in found]
        self.extra = [TRUNCATED * (x == "truncated") for x in found]
        free = [i for i, forced in enumerate(self.forced) if not forced]
        wrong = sum(initials[i] != "ua"[place % 2] for place, i in enumerate(free))
        deleted = DELETE * (len(initials) - len(free))
        # The incumbent gives every turn that may stay its role in order, and ends with an assistant.
        self.incumbent = min(DELETE * len(initials), deleted + wrong * REROLE + sum(self.extra) + INSERT * (len(free) % 2))
        self.never = self.incumbent + 1
        slack, rest = self.incumbent - deleted, 0
        self.rows, self.first = [], []
        for turn in range(len(initials), -1, -1):
            rest += turn < len(initials) and not self.forced[turn]
            self._fill(turn, max(0, rest - slack // DELETE), rest + slack // INSERT)

    def _fill(self, turn: int, first: int, last: int) -> None:
        row: list[int] = []
        end = turn == len(self.initials)
        for left in range(first, last + 1):
            cost = 0 if end and not left else self.never
            if not end:
                cost = min(cost, DELETE + self.cost(turn + 1, left))
                if left and not self.forced[turn]:
                    cost = min(cost, self._stay(turn, left) + self.cost(turn + 1, left - 1))
            if row:
                cost = min(cost, INSERT + row[-1])
            row.append(min(cost, self.never))
        self.rows.append(row)
        self.first.append(first)

    def _stay(self, turn: int, left: int) -> int:
        return self.extra[turn] + REROLE * (self.initials[turn] != "au"[left % 2 == 0])

    def cost(self, turn: int, left: int) -> int:
        """The cost of turns from ``turn`` on against the last ``left`` letters; outside the band, more than the incumbent."""
        place = len(self.initials) - turn
        column = left - self.first[place]
        return self.rows[place][column] if 0 <= column < len(self.rows[place]) else self.never

    def starts(self) -> Iterator[tuple[int, str, int, int]]:
        """(cost, edits so far, turn, letters left) for every feasible length, with and without a system turn."""
        for left in range(self.first[-1], self.first[-1] + len(self.rows[-1])):
            if left % 2 == 0:
                yield self.cost(0, left), "", 0, left
        for turn, initial in enumerate(self.initials):
            before = DELETE * turn + self.extra[turn]
            if initial == "s" and not self.forced[turn] and before <= self.incumbent:
                place = len(self.initials) - turn - 1
                for left in range(max(2, self.first[place]), self.first[place] + len(self.rows[place])):
                    if left % 2 == 0:
                        yield before + self.cost(turn + 1, left), "D" * turn + "K", turn + 1, left

    def trace(self, edits: str, turn: int, left: int) -> str:
        """The least of the cheapest audits in the order of their letters."""
        found = [edits]
        while turn < len(self.initials) or left:
            cost = self.cost(turn, left)
            if turn < len(self.initials) and cost == DELETE + self.cost(turn + 1, left):
                found.append("D")
                turn += 1
            elif left and cost == INSERT + self.cost(turn, left - 1):
                found.append("I")
                left -= 1
            else:
                found.append("K" if self.initials[turn] == "au"[left % 2 == 0] else "R")
                turn, left = turn + 1, left - 1
        return "".join(found)


def _applied(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The turns after the edits of an audit."""
    letters = len(audit) - audit.count("D")
    rest, place, left = iter(turns), [], letters
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rest)
        if edit != "D":
            place.append((role if edit == "K" else _ROLES["au"[left % 2 == 0]], text))
            left -= 1
    return place


def repair(turns: list[tuple[str, str]]) -> Repair:
    """Repair one conversation of (role, text). Blank and duplicate turns are always deleted."""
    found, initials = faults(turns), [role[:1] for role, _ in turns]
    alignment = _Alignment(initials, found)
    starts = list(alignment.starts())
    cost = min(x[0] for x in starts)
    audit = min(alignment.trace(*x[1:]) for x in starts if x[0] == cost)
    counts = {name: found.count(name) for name in ("blank", "duplicate", "truncated")}
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in pairwise(initials))
    return Repair(**counts, illegal=illegal, cost=cost, audit=audit, turns=_applied(turns, audit))


def repaired(conversations: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, turns) of every conversation.

    Rows go by ``turn``, null first; those of one turn go by role and text. ``gaps`` counts the turn numbers that are missing
    between the first and the last. ``turns`` are the repaired (role, text). A null role or text is empty, and rows without a
    conv_id form one conversation. ``ids`` may name conversations that have lost all rows; they have nothing to repair.

    Partitions are sorted by conversation and read as a stream, so a task holds few conversations at a time.
    """
    kind = conversations.schema["conv_id"].dataType
    id_type, turn_type = to_arrow_type(kind), pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    filled = [F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")]
    rows = conversations.select("conv_id", "turn", *filled, F.lit(True).alias("said"))
    if ids is not None:
        none = [F.lit(None).cast(rows.schema[name].dataType).alias(name) for name in ("turn", "role", "text")]
        rows = rows.union(ids.select("conv_id").distinct().select("conv_id", *none, F.lit(False)))

    def each(rows: Iterator[dict]) -> Iterator[dict]:
        for conversation, group in groupby(rows, key=lambda row: row["conv_id"]):
            turns = [x for x in group if x["said"]]
            places = {x["turn"] for x in turns} - {None}
            found = repair([(x["role"], x["text"]) for x in turns])
            gaps = max(places) - min(places) + 1 - len(places) if places else 0
            left = [{"role": role, "text": text} for role, text in found.turns]
            yield {**vars(found), "conv_id": conversation, "gaps": gaps, "turns": left}

    def answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in batched(each(row for batch in batches for row in batch.to_pylist()), 64):
            yield pa.RecordBatch.from_pylist(list(some), arrow_schema)

    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    arrow_schema = pa.schema([("conv_id", id_type), *((x, pa.int64()) for x in counts), ("audit", pa.string()), ("turns", turn_type)])
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    schema = f"conv_id {kind.simpleString()}, {', '.join(f'{x} long' for x in counts)}, audit string, turns array<struct<role: string, text: string>>"
    return ordered.mapInArrow(answers, schema)
