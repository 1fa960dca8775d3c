"""Conversation repair against a search over all edit sequences; all turns are made up for the tests."""

from __future__ import annotations

import heapq
import random
import re

from fleetscope.llm.conversations import repair, repair_conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string, turns string, audit string"


def cheapest_by_search(rows):
    """Cost and edits of the alphabetically first cheapest repair, by uniform-cost search."""
    seen, faults = set(), []
    for role, text in rows:
        end = text.strip()[-1:]
        faults.append("blank" if not end else "copy" if (role, text) in seen else "cut" if end not in ".!?" else None)
        seen.add((role, text))
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, audit, read, written = heapq.heappop(queue)
        if not re.fullmatch(r"s?(ua)*u?", written) or (read, written[-1:]) in done:
            continue
        if read == len(rows) and re.fullmatch(r"(s?(ua)+)?", written):
            return cost, audit
        done.add((read, written[-1:]))
        following = [(3, "I", 0, r) for r in "ua"]
        if read < len(rows):
            following.append((4, "D", 1, ""))
            if faults[read] not in ("blank", "copy"):
                extra = 3 if faults[read] else 0
                following += [(extra, "K", 1, rows[read][0][:1] or "-"), *[(3 + extra, "R", 1, r) for r in "ua"]]
        for more, edit, step, role in following:
            heapq.heappush(queue, (cost + more, audit + edit, read + step, written + role))


def test_repairs_are_the_first_of_the_cheapest():
    pick = random.Random(5).choice
    for _ in range(500):
        rows = [(pick(["user", "assistant", "system", "tool", ""]), pick(["", "Hi.", "a", "What?", " ", "b!"]))
                for _ in range(pick(range(8)))]
        found = repair([{"turn": i, "role": role, "text": text} for i, (role, text) in enumerate(rows)])
        assert (found["cost"], found["audit"]) == cheapest_by_search(rows), rows
        assert re.fullmatch(r"(s?(ua)+)?", "".join(turn["role"][0] for turn in found["repaired"]))


def test_odd_turns(spark):
    rows = [(1, 5, "assistant", "Yes.", "x", "y"), (1, 1, "user", "Well?", "x", "y"), (1, 1, "user", "Well?", "x", "y"),
            (2, None, None, None, None, None), (None, 0, "user", "Cut", "x", "y"), (3, 0, "system", "S.", "x", "y"),
            (4, 0, "user", "long " * 50_000 + ".", "x", "y"), (4, 2, "assistant", "Ok!", "x", "y")]
    got = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {i: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for i, r in got.items()} == {
        1: (3, 0, 1, 0, 1, 4, "KDK"), 2: (0, 1, 0, 0, 0, 4, "D"), None: (0, 0, 0, 1, 0, 4, "D"),
        3: (0, 0, 0, 0, 0, 4, "D"), 4: (1, 0, 0, 0, 0, 0, "KK")}
    assert [tuple(t) for t in got[1].repaired] == [("user", "Well?"), ("assistant", "Yes.")]
    assert got[4].repaired[0].text == rows[6][3] and got[2].repaired == []
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
