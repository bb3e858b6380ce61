"""Repairing the turn structure of conversations at the least cost.

A sound conversation is empty, or has an optional system turn and then user
and assistant turns in alternation, ending with the assistant. Turns can be
kept, given another role, deleted or put in, each at a price. The cheapest
sequence of edits is found by dynamic programming from the last turn to the
first; its initials are the conversation's audit. Of several cheapest audits
the alphabetically first is taken.

Audits of later turns are shared: each is a node, an edit followed by the
rest, that never changes. A node knows the nodes 1, 2, 4 ... edits further on
and a hash of as many edits, so two audits of n edits are compared in log n
steps: equal hashes skip their longest common beginning, and a block skipped
is also compared itself, by halves, once for each pair of nodes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1

# Where a conversation stands: nothing yet, after the system, the user, the assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
# The role that a new or changed turn gets at each point, and the turns that may follow by initial.
NEXT_ROLE = {NOTHING: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}
MAY_FOLLOW = {
    NOTHING: {"s": SYSTEM, "u": USER},
    SYSTEM: {"u": USER},
    USER: {"a": ASSISTANT},
    ASSISTANT: {"u": USER},
}

# White space as in the word rule: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\v\f\r"
SENTENCE_ENDS = ".!?"

# Repaired conversations are handed on together, up to so many rows or characters.
BATCH_ROWS = 1000
BATCH_CHARACTERS = 4 << 20

HASH_PRIME = (1 << 61) - 1
HASH_BASE = 1_000_003

RESULT = (
    "conversation long, gaps long, blank long, duplicate long, truncated long, illegal long, "
    "cost long, audit string, repaired array<struct<role: string, text: string>>"
)
ARROW_RESULT = pa.schema(
    [("conversation", pa.int64())]
    + [(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    + [("audit", pa.string()), ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))]
)


class Audits:
    """Edit sequences that share their ends. Node 0 is the empty one."""

    def __init__(self) -> None:
        self.edit, self.length = [""], [0]
        self.ahead: list[list[int]] = [[]]
        self.hashes: list[list[int]] = [[]]
        self.powers = [HASH_BASE]
        self.same: set[tuple[int, int, int]] = set()

    def before(self, edit: str, rest: int) -> int:
        """The node of ``edit`` followed by the sequence ``rest``."""
        ahead, hashes = [rest], [ord(edit)]
        while len(self.ahead[ahead[-1]]) >= len(ahead):
            step, half = len(ahead) - 1, ahead[-1]
            if len(self.powers) <= step + 1:
                self.powers.append(self.powers[-1] ** 2 % HASH_PRIME)
            hashes.append((hashes[step] * self.powers[step] + self.hashes[half][step]) % HASH_PRIME)
            ahead.append(self.ahead[half][step])
        self.edit.append(edit)
        self.length.append(self.length[rest] + 1)
        self.ahead.append(ahead)
        self.hashes.append(hashes)
        return len(self.edit) - 1

    def alike(self, a: int, b: int, step: int) -> bool:
        """Whether the next 2^step edits are the same; hashes only tell differences."""
        if a == b or (a, b, step) in self.same:
            return True
        if self.hashes[a][step] != self.hashes[b][step]:
            return False
        if step and not (
            self.alike(a, b, step - 1) and self.alike(self.ahead[a][step - 1], self.ahead[b][step - 1], step - 1)
        ):
            return False
        self.same.add((a, b, step))
        return True

    def precedes(self, a: int, b: int) -> bool:
        """Whether sequence ``a`` comes before ``b``; a beginning comes before the whole."""
        for step in reversed(range(min(len(self.ahead[a]), len(self.ahead[b])))):
            if step < min(len(self.ahead[a]), len(self.ahead[b])) and self.alike(a, b, step):
                a, b = self.ahead[a][step], self.ahead[b][step]
        return self.edit[a] < self.edit[b]

    def text(self, node: int) -> str:
        edits = []
        while node:
            edits.append(self.edit[node])
            node = self.ahead[node][0]
        return "".join(edits)


def cheapest_audit(turns: Iterable[tuple[str, str]]) -> tuple[int, str]:
    """Cost and edits for turns given as (role's initial, fault), the fault empty, ``truncated`` or another."""
    audits = Audits()
    best: dict[int, tuple[int, int]] = {NOTHING: (0, 0), ASSISTANT: (0, 0)}

    def offer(found: dict[int, tuple[int, int]], point: int, cost: int, edit: str, rest: int) -> None:
        if point not in found or cost < found[point][0]:
            found[point] = cost, audits.before(edit, rest)
        elif cost == found[point][0]:
            node = audits.before(edit, rest)
            if audits.precedes(node, found[point][1]):
                found[point] = cost, node

    def with_inserts(found: dict[int, tuple[int, int]]) -> dict[int, tuple[int, int]]:
        # More than two turns put in together would only lead back to where they started.
        for _ in range(2):
            for point, (cost, rest) in list(found.items()):
                for earlier, (_, reached) in NEXT_ROLE.items():
                    if reached == point:
                        offer(found, earlier, cost + INSERT_COST, INSERT, rest)
        return found

    best = with_inserts(best)
    for initial, fault in reversed(list(turns)):
        found: dict[int, tuple[int, int]] = {}
        for point, follow in MAY_FOLLOW.items():
            cost, rest = best[point]
            offer(found, point, cost + DELETE_COST, DELETE, rest)
            if fault in ("", "truncated"):
                extra = TRUNCATED_COST if fault else 0
                cost, rest = best[NEXT_ROLE[point][1]]
                offer(found, point, cost + REROLE_COST + extra, REROLE, rest)
                if initial in follow:
                    cost, rest = best[follow[initial]]
                    offer(found, point, cost + extra, KEEP, rest)
        best = with_inserts(found)
    cost, node = best[NOTHING]
    return cost, audits.text(node)


def apply_audit(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The (role, text) turns that the edits make of ``turns``."""
    repaired, point, given = [], NOTHING, iter(turns)
    for edit in audit:
        role, text = ("", "") if edit == INSERT else next(given)
        if edit == DELETE:
            continue
        if edit == KEEP:
            point = MAY_FOLLOW[point][role[:1]]
        else:
            role, point = NEXT_ROLE[point]
        repaired.append((role, text))
    return repaired


def fault_of(turn: tuple[str, str], seen: set[tuple[str, str]]) -> str:
    visible = turn[1].rstrip(BLANKS)
    if not visible:
        return "blank"
    if turn in seen:
        return "duplicate"
    return "" if visible[-1] in SENTENCE_ENDS else "truncated"


def repair(conversation: int, numbers: list[int | None], turns: list[tuple[str, str]]) -> dict:
    """One conversation's faults, cheapest audit and repaired turns."""
    faults, seen = [], set()
    for turn in turns:
        faults.append(fault_of(turn, seen))
        seen.add(turn)
    initials = [role[:1] for role, _ in turns]
    cost, audit = cheapest_audit(zip(initials, faults, strict=True))
    known = {n for n in numbers if n is not None}
    return {
        "conversation": conversation,
        "gaps": max(known) - min(known) + 1 - len(known) if known else 0,
        **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False)),
        "cost": cost,
        "audit": audit,
        "repaired": [{"role": role, "text": text} for role, text in apply_audit(turns, audit)],
    }


def _repair_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
    done, characters = [], 0
    for conversation, turns in groupby(rows, key=lambda row: row[0]):
        _, numbers, roles, texts = zip(*turns, strict=True)
        done.append(repair(conversation, list(numbers), list(zip(roles, texts, strict=True))))
        characters += sum(map(len, texts))
        if characters > BATCH_CHARACTERS or len(done) == BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(done, ARROW_RESULT)
            done, characters = [], 0
    yield pa.RecordBatch.from_pylist(done, ARROW_RESULT)


def repair_conversations(
    turns: DataFrame, conversation: Column, turn: Column, role: Column, text: Column
) -> DataFrame:
    """Faults and the cheapest repair of every conversation, one row each.

    ``turns`` has a row per turn; ``conversation`` and ``turn`` are whole
    numbers. Turns are taken in order of ``turn``, nulls first, then of role
    and text. A null role or text counts as empty; a role without an initial
    can't be kept, and rows without a conversation are left out. An empty
    table gives an empty result.

    A turn has one fault at most: ``blank`` (no visible character),
    ``duplicate`` (role and text came before) or ``truncated`` (the last
    visible character ends no sentence). ``gaps`` counts missing turn numbers,
    ``illegal`` neighbouring turns that may not follow each other. Blank and
    duplicate turns are always deleted. ``repaired`` holds the turns after the
    edits in ``audit``. One conversation at a time is held in memory, nothing else.
    """
    order = [F.col("conversation"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    rows = turns.select(
        conversation.cast("long").alias("conversation"),
        turn.cast("long").alias("turn"),
        F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text"),
    ).where("conversation is not null")
    return rows.repartition("conversation").sortWithinPartitions(*order).mapInArrow(_repair_sorted, RESULT)
