"""The tree of shared beginnings against one built turn by turn."""

from __future__ import annotations

import hashlib
import random

import pytest

from hirelens.llm.prefix_trie import prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def built_by_hand(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    children: dict[tuple, list[tuple]] = {node: [] for node in members}
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (
            (len(members[node]) - 1) * len(node[-1][1]) if node else 0)
    rows = set()
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        rows.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]),
                  leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def check(spark, conversations: dict[int, list[tuple[str, str]]]) -> None:
    rows = [(c, i, role or None, text or None, 1, "x") for c, turns in conversations.items()
            for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows + [(None, 0, "a", "no conversation", 1, "x")],
                                  "conv_id long, turn int, role string, text string, n int, path string").repartition(5)
    every = spark.createDataFrame([(c,) for c in conversations for _ in range(2)], "conv_id long")
    got = [tuple(r) for r in prefix_trie(turns, every).select(*COLUMNS).collect()]
    assert len(got) == len(set(got))
    assert set(got) == built_by_hand(conversations)


@pytest.mark.parametrize("batch", ["3", "10000"])
def test_nodes_equal_those_built_turn_by_turn(spark, batch):
    """Made-up turns of a few characters, so that beginnings often meet."""
    draw = random.Random(5)
    turn = lambda: (draw.choice(["user", "", "assistant"]), draw.choice(["", "a", "bb", "漢字😀"]))
    conversations = {draw.randrange(-50, 20000): [turn() for _ in range(draw.choice([0, 1, 2, 3, 9]))] for _ in range(300)}
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        check(spark, conversations)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_copies_and_long_conversations(spark):
    same = [("user", "hello"), ("assistant", "hi")]
    check(spark, {i * 37: same for i in range(600)} | {5: same[:1], 6: same + [("user", str(i)) for i in range(3000)]})


def test_no_conversations_give_no_nodes(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie(turns).collect() == []
