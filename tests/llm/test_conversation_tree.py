"""The prefix tree against a plain dictionary of beginnings, on turns made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from cadenza.llm import conversation_tree as tree

SCHEMA = "conv_id long, turn long, role string, text string, depth int, key string"


def expected_nodes(rows, ids):
    paths = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            paths[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members = defaultdict(list)
    for conv in set(ids) | set(paths):
        path = [turn[2:] for turn in sorted(paths[conv])]
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append((conv, len(path)))
    nodes = []
    for path, convs in members.items():
        below = [p for p in members if p[:len(path)] == path]
        inner = {p[:-1] for p in members if p}
        ends = ",".join(str(c) for c, size in sorted(convs) if size == len(path))
        nodes.append((
            min(convs)[0], len(path), min(members[path[:-1]])[0] if path else None, len(convs),
            sum(len(p) == len(path) + 1 for p in below), sum(p not in inner for p in below),
            sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p),
            hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(nodes, key=repr)


def check(spark, rows, ids=()):
    turns = spark.createDataFrame([(*row, 1, "x") for row in rows], SCHEMA)
    convs = spark.createDataFrame([(i,) for i in ids], "conv_id long")
    found = tree.conversation_tree(turns, convs).collect()
    assert sorted(map(tuple, found), key=repr) == expected_nodes(rows, [i for i in ids if i is not None])


@pytest.mark.parametrize("shard_turns, block", [(10**6, 32), (40, 2), (7, 3)])
def test_nodes_equal_a_dictionary_of_beginnings(spark, monkeypatch, shard_turns, block):
    monkeypatch.setattr(tree, "SHARD_TURNS", shard_turns)
    monkeypatch.setattr(tree, "BLOCK", block)
    draw = random.Random(shard_turns)
    rows = [(conv, turn, draw.choice(["user", "assistant"]) if turn > 2 else "user",
             draw.choice(["", "é\U0001f600", "hello there"]))
            for conv in range(60) for turn in range(draw.choice([1, 2, 3, 8]))]
    rows += [(conv, turn, "user", "same") for conv in range(100, 140) for turn in range(7)]
    draw.shuffle(rows)
    check(spark, rows, ids=[3, 500, 501, None])


def test_odd_turns(spark):
    check(spark, [(1, None, None, None), (1, 0, "", ""), (2, 5, "user", None), (2, 5, "user", None),
                  (-3, 1, "a", "b"), (None, 1, "a", "b"), (4, 0, "ab", ""), (5, 0, "a", "b" * 100_000)])


def test_one_very_long_conversation(spark):
    rows = [(1, turn, "user", "x") for turn in range(300)] + [(2, 0, "user", "x")]
    found = {r["depth"]: r for r in tree.conversation_tree(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert len(found) == 301
    assert (found[1]["n_convs"], found[2]["n_convs"], found[300]["n_children"]) == (2, 1, 0)


def test_no_conversation_gives_no_node(spark):
    assert tree.conversation_tree(spark.createDataFrame([], SCHEMA)).count() == 0
