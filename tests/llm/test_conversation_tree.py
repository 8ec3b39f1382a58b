"""The tree of conversation beginnings against one built turn by turn, on small made-up conversations."""

from __future__ import annotations

import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F

from moraflow.llm import conversation_tree

TURNS = "conv_id long, turn long, role string, text string, depth int"


def _conversations() -> list[tuple]:
    """Made-up turns: few different texts, so that many beginnings are shared; nulls, ties, repeats and gaps among them."""
    draw = random.Random(11)
    rows = []
    for conv in [*range(40), 43, 48, 52, 77, 1000003]:
        for turn in range(draw.choice([1, 2, 3, 9, 12])):
            rows.append((conv, turn, draw.choice(["user", "user", None]), draw.choice(["hello", "hello", "ça va", "", None]), 1))
    rows += [(conv, turn, "user", "same", 1) for conv in range(100, 130) for turn in range(4)]  # one conversation many times
    rows += [(5, 0, "user", "b", 1), (5, 0, "user", "a", 1), (5, None, "user", "z", 1), (6, 1, "user", "hello", 1), (6, 1, "user", "hello", 1)]
    return rows


def _expected(rows: list[tuple], head) -> set[tuple]:
    stored: dict = {}
    for conv, turn, role, text, _ in rows:
        stored.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    stored = {conv: [t[2:] for t in sorted(turns)] for conv, turns in stored.items()}
    rebuilt = {}
    for conv, own in stored.items():
        base, length = head(conv)
        rebuilt[conv] = tuple(stored.get(base, [])[:length] + own[length:])
    members: dict = {}
    for conv, turns in rebuilt.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv)
    found = set()
    for node, convs in members.items():
        below = [other for other in members if other[: len(node)] == node]
        children = [other for other in below if len(other) == len(node) + 1]
        leaves = [other for other in below if not any(more[: len(other)] == other and len(more) > len(other) for more in below)]
        saved = sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in below if other)
        ends = ",".join(str(conv) for conv in sorted(convs) if len(rebuilt[conv]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        found.add((min(convs), len(node), parent, len(convs), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return found


def _group_head(conv: int) -> tuple[int, int]:
    return conv - conv % 5, zlib.crc32(str(conv).encode()) % 9


def _tree(table):
    length = F.crc32(F.col("conv_id").cast("string").cast("binary")) % 9
    return {tuple(row) for row in conversation_tree.prefix_tree(table, F.col("conv_id") - F.col("conv_id") % 5, length, 8).collect()}


def test_rebuilt_conversations_equal_a_tree_built_turn_by_turn(spark):
    rows = _conversations()
    assert _tree(spark.createDataFrame([*rows, (None, 0, "user", "x", 1)], TURNS)) == _expected(rows, _group_head)


def test_stored_conversations_as_they_are(spark):
    rows = _conversations()
    found = {tuple(row) for row in conversation_tree.prefix_tree(spark.createDataFrame(rows, TURNS)).collect()}
    assert found == _expected(rows, lambda conv: (conv, 0))


def test_one_conversation_over_many_tasks(spark):
    rows = [(5, n, "user", f"turn {n % 7}", 1) for n in range(300)] + [(6, n, "user", f"turn {n % 7}", 1) for n in range(20)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert _tree(spark.createDataFrame(rows, TURNS)) == _expected(rows, _group_head)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_equal_fingerprints_of_unlike_turns_are_found_out(spark, monkeypatch):
    chosen = conversation_tree.multipliers
    monkeypatch.setattr(conversation_tree, "multipliers", lambda attempt: chosen(attempt) if attempt else [1] * conversation_tree.LANES)
    rows = [(1, 0, "user", "a", 1), (1, 1, "user", "b", 1), (2, 0, "user", "b", 1), (2, 1, "user", "a", 1)]  # alike, if order does not count
    found = {tuple(row) for row in conversation_tree.prefix_tree(spark.createDataFrame(rows, TURNS)).collect()}
    assert found == _expected(rows, lambda conv: (conv, 0))


@pytest.mark.parametrize("conv", [3, 5])
def test_few_or_no_turns(spark, conv):
    rows = [(conv, 0, "user", "hello", 1)]
    assert _tree(spark.createDataFrame(rows, TURNS)) == _expected(rows, _group_head)
    assert _tree(spark.createDataFrame([], TURNS)) == set()
