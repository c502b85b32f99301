"""Repair of conversations whose turns are missing, repeated, cut off or out of order.

A sound conversation is an optional system turn followed by pairs of a user and an assistant
turn, or has no turn at all. Turns are kept, given another role, deleted or inserted, at the
least total cost. Each edit has a weight in one large integer: its cost stands in the high
digits, and the letter of the edit in a low digit that belongs to its place. Every turn owns
the same number of letter digits, unused ones at the end are zero. The smallest sum so is the
cheapest repair and, of equally cheap ones, the first in the alphabet, and plain integer
minima over (turn, role of the turn before) find it.

The minima are taken from the last turn to the first, which leaves with each turn the best edit
for every role that may precede it. A second pass from first to last follows them. Both are
streams over sorted rows, so their memory does not grow with the conversation: after ``BLOCK``
turns the letter digits are replaced by their rank among the four sums.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.batches import partitions
from quarry.session import ship_package

SPACE = r"\x20\x09-\x0D"
RENAME, DELETE, INSERT, UNFINISHED = 2, 3, 2, 1  # costs; keeping a turn costs nothing
EDITS = ["Delete", "Insert", "Keep", "Rerole"]  # in the order of their letters

# What came last: nothing, a system, a user or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
# The only turn that can be inserted next, and so the role that a renamed turn gets.
NEXT = [USER, USER, ASSISTANT, USER]
ROLE = {USER: "user", ASSISTANT: "assistant"}

DIGIT = 3  # bits of a letter
SLOT = 3 * DIGIT  # at most two insertions before a turn, and its own edit
TAIL = 2 * DIGIT  # at most two insertions at the end
BLOCK = 64
COST = TAIL + SLOT * BLOCK  # the lowest bit of the cost


def _letters(inserted: int, edit: str | None, width: int) -> int:
    """The edits' letters as digits from 1, followed by zeros up to ``width`` bits."""
    digits = [EDITS.index("Insert") + 1] * inserted + ([EDITS.index(edit) + 1] if edit else [])
    return sum(digit << width - DIGIT * (i + 1) for i, digit in enumerate(digits))


def _ends() -> list[int]:
    """For each state after the last turn, the weight of the insertions still needed."""
    needed = {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}
    return [(INSERT * needed[state] << COST) + _letters(needed[state], None, TAIL) for state in range(4)]


def _moves(initial: str, fault: str | None) -> list[list[tuple[int, int, int, int]]]:
    """For each state before a turn, its possible edits: cost, letters, state after it, and a code.

    The code is four times the number of insertions before the turn plus the edit's number.
    """
    table = []
    for before in range(4):
        found, state = [], before
        for inserted in range(3):
            options = [("Delete", DELETE, state)]
            if fault not in ("blank", "duplicate"):
                extra = UNFINISHED if fault == "truncated" else 0
                options.append(("Rerole", RENAME + extra, NEXT[state]))
                if initial == "s" and state == START:
                    options.append(("Keep", extra, SYSTEM))
                if initial == ROLE[NEXT[state]][0]:
                    options.append(("Keep", extra, NEXT[state]))
            for edit, cost, after in options:
                found.append((INSERT * inserted + cost << COST, _letters(inserted, edit, SLOT), after, 4 * inserted + EDITS.index(edit)))
            state = NEXT[state]
        table.append(found)
    return table


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From each conversation's last turn to its first, add the best edit for every state before it.

    ``plan`` holds four bits for each state, and ``rest`` the number of turns that follow.
    """
    moves: dict[tuple[str, str | None], list] = {}
    conversation, sums, rest = object(), [], 0
    for batch in batches:
        plans, rests = [], []
        for conv_id, role, fault in zip(*(batch[name].to_pylist() for name in ("conv_id", "role", "fault")), strict=True):
            if conv_id != conversation:
                conversation, sums, rest = conv_id, _ends(), 0
            elif rest % BLOCK == 0:
                letters = [total & (1 << COST) - 1 for total in sums]
                ranks = {value: rank for rank, value in enumerate(sorted(set(letters)))}
                sums = [total - value + ranks[value] for total, value in zip(sums, letters, strict=True)]
            kind = (role[:1], fault)
            if kind not in moves:
                moves[kind] = _moves(*kind)
            shift = TAIL + SLOT * (rest % BLOCK)
            best = [min((cost + (letters << shift) + sums[after], code) for cost, letters, after, code in options) for options in moves[kind]]
            sums = [total for total, _ in best]
            plans.append(sum(code << 4 * state for state, (_, code) in enumerate(best)))
            rests.append(rest)
            rest += 1
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(plans, pa.int32()), pa.array(rests, pa.int64())], names=[*batch.schema.names, "plan", "rest"])


REPAIRED = "conv_id long, place long, turn long, edit string, old_role string, role string, text string, fault string"


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From each conversation's first turn to its last, carry out the planned edits."""
    state, place = START, 0
    for batch in batches:
        out: list[list] = [[] for _ in REPAIRED.split(",")]

        def emit(*values):
            for column, value in zip(out, values, strict=True):
                column.append(value)

        for row in zip(*(batch[name].to_pylist() for name in ("conv_id", "turn", "role", "text", "fault", "plan", "rest")), strict=True):
            conv_id, turn, role, text, fault, plan, rest = row
            inserted, edit = divmod(plan >> 4 * state & 15, 4)
            edit = EDITS[edit]
            for _ in range(inserted):
                state = NEXT[state]
                emit(conv_id, place, None, "Insert", None, ROLE[state], "", None)
                place += 1
            if edit == "Delete":
                emit(conv_id, place, turn, edit, role, None, text, fault)
            else:
                state = SYSTEM if edit == "Keep" and role[:1] == "s" else NEXT[state]
                emit(conv_id, place, turn, edit, role, role if edit == "Keep" else ROLE[state], text, fault)
            place += 1
            while rest == 0 and state in (SYSTEM, USER):
                state = NEXT[state]
                emit(conv_id, place, None, "Insert", None, ROLE[state], "", None)
                place += 1
            if rest == 0:
                state, place = START, 0
        kinds = [pa.int64(), pa.int64(), pa.int64(), *[pa.string()] * 5]
        names = [field.split()[0] for field in REPAIRED.split(", ")]
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(out, kinds, strict=True)], names=names)


def repair(turns: DataFrame) -> DataFrame:
    """The cheapest sound form of each conversation of ``turns (conv_id, turn, role, text)``.

    One row for each edit, in the order of ``place``: ``edit`` is Keep, Rerole, Delete or Insert;
    ``role`` is the new role, null for a deleted turn; ``old_role`` is null for an inserted one,
    whose text is empty. ``fault`` is the first that holds for a given turn: ``blank`` (only white
    space), ``duplicate`` (role and text came before) or ``truncated`` (no ``.``, ``!`` or ``?``
    at the end). Blank and repeated turns are always deleted.

    Turns are taken by number, those without one first, and equal numbers by role and text.
    Only the first letter of a role counts. Null roles and texts are empty, and an empty role
    fits nowhere. Other columns are ignored. Each partition holds whole conversations in order.
    """
    ship_package(turns.sparkSession)
    empty = F.lit("")
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    rows = rows.repartition(partitions(turns.sparkSession), "conv_id")
    # These windows and sorts stay within the partitions of conversations.
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    text = F.col("text")
    fault = F.when(~text.rlike(f"[^{SPACE}]"), "blank").when(F.col("copy") > 1, "duplicate").when(text.rlike(rf"[^.!?{SPACE}][{SPACE}]*\z"), "truncated")
    rows = rows.withColumn("copy", copy).withColumn("fault", fault)
    backwards = rows.sortWithinPartitions("conv_id", *[F.desc(name) for name in ("turn", "role", "text", "copy")]).drop("copy")
    planned = backwards.mapInArrow(_plan, "conv_id long, turn long, role string, text string, fault string, plan int, rest long")
    return planned.sortWithinPartitions("conv_id", F.desc("rest")).mapInArrow(_follow, REPAIRED)


REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation of rows in order; texts are hashed as they pass."""
    names = [field.split()[0] for field in REPORT.split(", ")]
    kinds = [*[pa.int64()] * 7, pa.string(), pa.string()]
    prices = {"Delete": DELETE, "Insert": INSERT, "Keep": 0, "Rerole": RENAME}
    now: dict = {}

    def finished() -> dict:
        numbers = 0 if now["least"] is None else now["last"] - now["least"] + 1 - now["numbers"]
        return now | {"gaps": numbers, "audit": "".join(now["audit"]), "repaired_sha256": now["text"].hexdigest()}

    for batch in batches:
        done = []
        for conv_id, place, turn, edit, old_role, role, text, fault in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if place == 0:
                if now:
                    done.append(finished())
                now = {"conv_id": conv_id, "cost": 0, "audit": [], "text": hashlib.sha256(), "empty": True, "before": None}
                now |= dict.fromkeys(["blank", "duplicate", "truncated", "illegal", "numbers"], 0) | {"least": None, "last": None}
            now["audit"].append(edit[0])
            now["cost"] += prices[edit] + (UNFINISHED if fault == "truncated" and edit != "Delete" else 0)
            if fault:
                now[fault] += 1
            if edit != "Insert":
                if now["before"] is not None and now["before"] + old_role[:1] not in ("su", "ua", "au"):
                    now["illegal"] += 1
                now["before"] = old_role[:1]
                if turn is not None and turn != now["last"]:
                    now["numbers"] += 1
                    now["least"], now["last"] = turn if now["least"] is None else now["least"], turn
            if edit != "Delete":
                now["text"].update(f"{'' if now['empty'] else chr(10)}{role}:{text}".encode())
                now["empty"] = False
        yield pa.RecordBatch.from_arrays([pa.array([row[name] for row in done], kind) for name, kind in zip(names, kinds, strict=True)], names=names)
    if now:
        yield pa.RecordBatch.from_arrays([pa.array([finished()[name]], kind) for name, kind in zip(names, kinds, strict=True)], names=names)


def report(turns: DataFrame) -> DataFrame:
    """What was wrong with each conversation and what its repair costs; see ``repair``.

    ``gaps`` counts the missing turn numbers, ``blank``, ``duplicate`` and ``truncated`` the
    faulty turns, ``illegal`` the neighbours whose roles may not follow each other. ``audit``
    has the first letter of each edit, and ``repaired_sha256`` is the digest of the repaired
    turns as ``role:text`` lines. The repaired rows are summed up where they are made.
    """
    return repair(turns).mapInArrow(_summaries, REPORT)
