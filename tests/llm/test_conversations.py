"""The prefix tree and the repair of conversations, against plain enumeration on made-up turns."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pitchside.llm import conversation_repair, conversation_tree
from pitchside.llm.conversation_repair import apply_audit, cheapest_audit, repair_conversations

SCHEMA = "conv long, turn long, role string, text string, depth string"


def _columns():
    return [F.col(name) for name in ("conv", "turn", "role", "text")]


def _tree(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """All nodes by listing every beginning of every conversation."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    nodes = {}
    for node in sorted(members, key=len, reverse=True):
        convs, below = members[node], [nodes[c] for c in children[node]]
        words = len(node[-1][1].split(" ")) if node and node[-1][1] else 0
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        nodes[node] = (
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(below),
            sum(b[5] for b in below) or 1,
            (len(convs) - 1) * words + sum(b[6] for b in below),
            hashlib.sha256(ends.encode()).hexdigest(),
        )
    return sorted(nodes.values(), key=str)


def _tree_rows(spark, rows, known=None):
    table = spark.createDataFrame(rows, SCHEMA)
    ids = None if known is None else spark.createDataFrame([(k,) for k in known], "id long")
    found = conversation_tree.conversation_tree(table, *_columns(), known=ids)
    order = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return sorted((tuple(r) for r in found.select(order).collect()), key=str)


@pytest.mark.parametrize("most_cells", [conversation_tree.MOST_CELLS, 8])
def test_tree_equals_enumeration(spark, monkeypatch, most_cells):
    """Also with a sketch so small that it proves nothing."""
    monkeypatch.setattr(conversation_tree, "MOST_CELLS", most_cells)
    draw = random.Random(4)
    # One opening is in half of all conversations, and ids lie on both sides of 0.
    conversations = {
        c: [("user", "the same start")] * (c % 2) + [("user", draw.choice("ab") + " x" * draw.randint(0, 2)) for _ in range(draw.randint(0, 4))]
        for c in range(-20, 60)
    }
    rows = [(c, t, r, x, "extra") for c, turns in conversations.items() for t, (r, x) in enumerate(turns)]
    draw.shuffle(rows)
    assert _tree_rows(spark, rows, conversations) == _tree(conversations)


def test_tree_of_odd_turns(spark):
    assert _tree_rows(spark, []) == []
    long = "word " * 200_000
    # A null turn comes first; null and empty are alike; rows without a conversation are left out.
    rows = [(1, 5, "user", long, None), (1, None, None, None, None), (2, 1, "", "", None), (None, 1, "user", "x", None)]
    found = _tree_rows(spark, rows, [7, None])
    same = {1: [("", ""), ("user", long.strip())], 2: [("", "")], 7: []}
    assert found == _tree(same)


def _search(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """The cheapest audit by trying edits in order of cost, then of the alphabet."""
    sound, queue, best = re.compile(r"(s?(ua)+)?"), [(0, "", 0, "")], None
    while True:
        cost, audit, place, made = heapq.heappop(queue)
        if best and cost > best[0]:
            return best
        if place == len(turns) and sound.fullmatch(made):
            best = min(best or (cost, audit), (cost, audit))
        if place < len(turns):
            initial, fault = turns[place]
            heapq.heappush(queue, (cost + 3, audit + "D", place + 1, made))
            if fault in ("", "truncated"):
                extra = int(bool(fault))
                heapq.heappush(queue, (cost + extra, audit + "K", place + 1, made + (initial or "?")))
                for role in "ua":
                    heapq.heappush(queue, (cost + 2 + extra, audit + "R", place + 1, made + role))
        for role in "ua":
            heapq.heappush(queue, (cost + 2, audit + "I", place, made + role))


def test_cheapest_audit_equals_search():
    draw = random.Random(5)
    for _ in range(300):
        turns = [(draw.choice(["s", "u", "a", "x", ""]), draw.choice(["", "", "truncated", "blank"])) for _ in range(draw.randint(0, 4))]
        assert cheapest_audit(turns) == _search(turns), turns


def test_audits_survive_hashes_that_collide(monkeypatch):
    """With a hash that is always 0, only the comparison of the blocks themselves tells audits apart."""
    draw = random.Random(6)
    cases = [[(draw.choice("sua"), draw.choice(["", "truncated"])) for _ in range(40)] for _ in range(20)]
    right = [cheapest_audit(turns) for turns in cases]
    monkeypatch.setattr(conversation_repair, "HASH_PRIME", 1)
    assert [cheapest_audit(turns) for turns in cases] == right


def test_long_conversation_is_repaired():
    draw = random.Random(7)
    turns = [(draw.choice(["user", "assistant"]), f"{n}.") for n in range(5_000)]
    _, audit = cheapest_audit([(role[0], "") for role, _ in turns])
    made = "".join(role[0] for role, _ in apply_audit(turns, audit))
    assert re.fullmatch("(ua)+", made)


def test_repair_of_odd_conversations(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA), *_columns()).collect() == []
    # Made-up turns with one fault or more each.
    rows = [
        (1, 1, "user", "Hello?", ""), (1, 2, "assistant", "Yes.", ""),
        (2, 1, "user", "Hello?", ""), (2, 4, "user", "Hello?", ""), (2, 6, "assistant", "No end \n", ""),
        (3, None, None, None, ""), (3, None, "user", "\t", ""),
        (4, 9, "assistant", "Only an answer!", ""),
        (None, 1, "user", "Nobody's.", ""),
    ]
    found = {r["conversation"]: r for r in repair_conversations(spark.createDataFrame(rows, SCHEMA), *_columns()).collect()}
    assert sorted(found) == [1, 2, 3, 4]
    assert (found[1]["cost"], found[1]["audit"]) == (0, "KK")
    two = found[2]
    assert (two["gaps"], two["duplicate"], two["truncated"], two["illegal"], two["cost"], two["audit"]) == (3, 1, 1, 1, 4, "KDK")
    assert (found[3]["blank"], found[3]["gaps"], found[3]["audit"], found[3]["repaired"]) == (2, 0, "DD", [])
    assert found[4]["audit"] == "IK" and [tuple(t) for t in found[4]["repaired"]] == [("user", ""), ("assistant", "Only an answer!")]
