"""Conversation repair against a search of all edits written out as plain text.

All turns are made up for the tests.
"""

from __future__ import annotations

import random
from functools import lru_cache
from hashlib import sha256

import pytest

from quarry.llm.conversation_repair import repair, report

NEXT = {"": "user", "s": "user", "u": "assistant", "a": "user"}


def best_repair(turns):
    """Cost, letters and turns of the cheapest repair of ``(role, text)`` turns, and the faults."""
    faults = []
    for i, (role, text) in enumerate(turns):
        core = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not core else "duplicate" if (role, text) in turns[:i] else None if core[-1] in ".!?" else "truncated")

    @lru_cache(None)
    def search(i, state, inserted):
        found = [(0, "", ())] if i == len(turns) and state in ("", "a") else []

        def add(cost, letter, new, rest):
            found.append((cost + rest[0], letter + rest[1], new + rest[2]))

        role = NEXT[state]
        if inserted < 3:
            add(2, "I", ((role, ""),), search(i, role[0], inserted + 1))
        if i < len(turns):
            add(3, "D", (), search(i + 1, state, 0))
            if faults[i] not in ("blank", "duplicate"):
                own, text = turns[i]
                extra = int(faults[i] == "truncated")
                add(2 + extra, "R", ((role, text),), search(i + 1, role[0], 0))
                if own[:1] == role[0] or (own[:1] == "s" and state == ""):
                    add(extra, "K", (turns[i],), search(i + 1, own[0], 0))
        return min(found) if found else (10**9, "", ())

    for i in reversed(range(len(turns) + 1)):  # answers from the end on keep the recursion short
        for state in NEXT:
            search(i, state, 0)
    return search(0, "", 0), faults


def random_conversation(chance, size):
    roles = ["user", "assistant", "user", "assistant", "system", "", "tool"]
    return [(chance.choice(roles), chance.choice(["Yes.", "No", "Why?", " ", "", "More\n"]) + str(chance.randrange(9)) * chance.randrange(3)) for _ in range(size)]


def test_random_conversations_get_their_cheapest_repair(spark):
    chance = random.Random(5)
    talks = {i: random_conversation(chance, chance.randrange(1, 9)) for i in range(150)}
    talks |= {1000: random_conversation(chance, 200), 1001: [("user", f"{i}.") for i in range(300)]}
    rows = [(conv, turn, *row, "x") for conv, talk in talks.items() for turn, row in enumerate(talk)]
    chance.shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, fault string")
    got = {r.conv_id: r for r in report(frame).collect()}
    assert set(got) == set(talks)
    for conv, talk in talks.items():
        (cost, audit, turns), faults = best_repair(talk)
        row = got[conv]
        assert (row.cost, row.audit) == (cost, audit)
        assert row.repaired_sha256 == sha256("\n".join(f"{role}:{text}" for role, text in turns).encode()).hexdigest()
        assert [row.blank, row.duplicate, row.truncated] == [faults.count(name) for name in ("blank", "duplicate", "truncated")]


def test_edits_of_one_conversation(spark):
    talk = [(7, None, None, None), (7, 1, "user", "Where?"), (7, 4, "user", "Where is it"), (7, 4, "user", "Where?"), (None, 0, "assistant", "Here.")]
    frame = spark.createDataFrame(talk, "conv_id long, turn long, role string, text string")
    rows = repair(frame).orderBy("conv_id", "place").collect()
    assert [(r.conv_id, r.edit, r.role, r.text, r.fault) for r in rows] == [
        (None, "Insert", "user", "", None),
        (None, "Keep", "assistant", "Here.", None),
        (7, "Delete", None, "", "blank"),
        (7, "Keep", "user", "Where?", None),
        (7, "Rerole", "assistant", "Where is it", "truncated"),
        (7, "Delete", None, "Where?", "duplicate"),
    ]
    (row,) = report(frame).where("conv_id = 7").collect()
    assert (row.gaps, row.illegal, row.cost, row.audit) == (2, 3, 9, "DKRD")


@pytest.mark.parametrize("make", [repair, report])
def test_no_turns_give_no_rows(spark, make):
    assert make(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
