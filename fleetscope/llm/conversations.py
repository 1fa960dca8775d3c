"""Conversation repair: the cheapest edits that make turns alternate again.

A conversation is read as a lattice of nodes (turns read, role written last)
whose arcs are edits with whole-number costs.  Every node has a price, at most
its distance to the end.  An auction raises prices: a path is extended along arcs
that its prices pay for exactly, and where none is left, the last node's price
rises and the path is cut back.  Final prices are the distances, so the arcs they
pay for exactly are those of all cheapest repairs, and the first of these in
alphabetical order is traced through them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
BLANK = " \t\n\v\f\r"
#: Role initials that may follow each other.
FOLLOWING = {"su", "ua", "au"}
#: What has been written: nothing, a system turn, a user turn, an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}

TURN = "array<struct<role: string, text: string>>"
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
REPAIR_DDL = ("conv_id bigint, " + ", ".join(f"{name} bigint" for name in COUNTS)
              + f", audit string, repaired {TURN}")


def fault(role: str, text: str, seen: set) -> str | None:
    """The first fault of a turn; remembers it for later ones."""
    repeated, end = (role, text) in seen, text.rstrip(BLANK)[-1:]
    seen.add((role, text))
    return "blank" if not end else "duplicate" if repeated else "truncated" if end not in ".!?" else None


class Lattice:
    """Edits of a conversation, given each turn's role initial and fault."""

    def __init__(self, turns: list[tuple[str, str | None]]):
        self.turns, self.end = turns, (len(turns), None)
        self.price, self.final = defaultdict(int), {self.end}
        for read in range(len(turns), -1, -1):
            for written in (ASSISTANT, USER, SYSTEM, NOTHING):
                self.settle((read, written))

    def arcs(self, node: tuple[int, int]) -> Iterator[tuple[str, int, tuple]]:
        """``edit, cost, next node``, by the edits' initials."""
        read, written = node
        following = ASSISTANT if written == USER else USER
        more = read < len(self.turns)
        if not more and written in (NOTHING, ASSISTANT):
            yield "", 0, self.end
        if more:
            yield "D", DELETE, (read + 1, written)
        yield "I", INSERT, (read, following)
        if more:
            initial, found = self.turns[read]
            if found not in ("blank", "duplicate"):
                extra = TRUNCATED if found else 0
                if initial == "s" and written == NOTHING:
                    yield "K", KEEP + extra, (read + 1, SYSTEM)
                elif initial == ROLES[following][0]:
                    yield "K", KEEP + extra, (read + 1, following)
                yield "R", REROLE + extra, (read + 1, following)

    def settle(self, origin: tuple[int, int]) -> None:
        """Auction from ``origin`` until its path meets a node of final price."""
        path = [origin]
        while path[-1] not in self.final:
            node = path[-1]
            least, nearest = min(((cost + self.price[target], target) for _, cost, target in self.arcs(node)),
                                 key=lambda arc: arc[0])
            if self.price[node] < least:
                self.price[node] = least
                if node != origin:
                    path.pop()
            else:
                path.append(nearest)
        self.final.update(path)

    def cheapest(self) -> Iterator[tuple[str, int]]:
        """``edit, role written`` of the alphabetically first cheapest repair."""
        node = (0, NOTHING)
        while node != self.end:
            edit, node_after = next((edit, target) for edit, cost, target in self.arcs(node)
                                    if self.price[node] == cost + self.price[target])
            if edit:
                yield edit, node_after[1]
            node = node_after


def repair(turns: list[dict]) -> dict:
    """Faults, cost, edits and result for the ordered turns of one conversation."""
    rows = [(t["role"] or "", t["text"] or "") for t in turns]
    numbers, seen = {t["turn"] for t in turns} - {None}, set()
    faults = [fault(role, text, seen) for role, text in rows]
    lattice = Lattice([(role[:1], found) for (role, _), found in zip(rows, faults)])
    audit, repaired, read = [], [], 0
    for edit, written in lattice.cheapest():
        role, text = ("", "") if edit == "I" else rows[read]
        read += edit != "I"
        audit.append(edit)
        if edit != "D":
            repaired.append({"role": role if edit == "K" else ROLES[written], "text": text})
    initials = [role[:1] for role, _ in rows]
    return {"gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            **{name: faults.count(name) for name in ("blank", "duplicate", "truncated")},
            "illegal": sum(a + b not in FOLLOWING for a, b in zip(initials, initials[1:])),
            "cost": lattice.price[0, NOTHING], "audit": "".join(audit), "repaired": repaired}


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of ``conv_id, turn, role, text``, with its repair.

    Turns are taken in order, those without a number first, equal numbers by role
    and text.  Counted are missing numbers (``gaps``), turns that are blank, repeat
    an earlier one or end without ``.``, ``!`` or ``?``, and neighbours whose roles
    may not follow each other.  ``audit`` has an initial per edit: keep, rerole,
    delete, insert.  The ``repaired`` turns are user and assistant in pairs, perhaps
    after a system turn, or none.  Null roles and texts count as empty.  An empty
    table gives no row.

    A conversation is edited as a whole, so it has to fit into a task.
    """
    turn = F.struct(F.col("turn").cast("bigint").alias("turn"), "role", "text")
    ordered = turns.groupBy(F.col("conv_id").cast("bigint").alias("conv_id")).agg(
        F.sort_array(F.collect_list(turn)).alias("turns"))

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                results = [repair(found) for found in part.column(1).to_pylist()]
                columns = [part.column(0), *[pa.array([r[name] for r in results], pa.int64()) for name in COUNTS],
                           pa.array([r["audit"] for r in results], pa.string()),
                           pa.array([r["repaired"] for r in results],
                                    pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))]
                yield pa.RecordBatch.from_arrays(columns, ["conv_id", *COUNTS, "audit", "repaired"])

    return ordered.mapInArrow(edit, REPAIR_DDL)
