"""The tree of conversation beginnings equals one counted from all beginnings of made-up conversations."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from vitrine.llm import prefix_trie as trie
from vitrine.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, path string, words int, part int"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def counted(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Every beginning with its members, from a dictionary of all beginnings."""
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[x] for x in children[node]) or 1
        words = len(node[-1][1].split()) if node else 0
        saved[node] = (len(members[node]) - 1) * words + sum(saved[x] for x in children[node])
        ends = ",".join(str(i) for i in members[node] if len(conversations[i]) == len(node))
        parent = members[node[:-1]][0] if node else None
        rows.append((members[node][0], len(node), parent, len(members[node]), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


def found(spark, conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    rows = [(i, n, role, text, "p", 1, 2) for i, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    random.Random(0).shuffle(rows)
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    return sorted((tuple(r) for r in prefix_trie(spark.createDataFrame(rows, TURNS), ids).select(COLUMNS).collect()), key=repr)


@pytest.mark.parametrize("per_range", [20_000, 60])
def test_equals_counting_all_beginnings(spark, monkeypatch, per_range):
    """Conversations share beginnings, repeat each other, end early or are empty; small ranges cut shared beginnings."""
    monkeypatch.setattr(trie, "RANGE", per_range)
    source = random.Random(5)
    conversations = {}
    for i in range(0, 900, 3):
        own = [(source.choice(["user", "assistant"]), f"word {source.randrange(3)} " * source.randrange(3)) for _ in range(source.randrange(6))]
        conversations[i * 1000] = source.choice([own, [("user", "hello there"), *own], [("user", "hello there")] * 3])
    conversations[1] = [("user", "again")] * 700
    assert found(spark, conversations) == counted(conversations)


def test_many_first_turns(spark):
    """More than 256 different turns after the same one use every size of node."""
    conversations = {i: [("system", "start"), ("user", f"question {i}")] for i in range(3000)}
    assert found(spark, conversations) == counted(conversations)


@pytest.mark.parametrize("n", [16, 17, 48, 49, 256])
def test_branches_of_every_size(n):
    branches = trie._Branches()
    keys = random.Random(n).sample(range(256), n)
    for key in keys:
        branches.add(key, trie._Node(bytes([key]), 1, None))
    assert [node.path[0] for node in branches.ordered()] == sorted(keys)
    assert all(branches.get(key).path == bytes([key]) for key in keys)
    assert all(branches.get(key) is None for key in set(range(256)) - set(keys))


def test_nulls_and_repeated_rows(spark):
    rows = [(1, None, None, "first"), (1, 0, "user", None), (1, 0, "user", None), (None, 0, "user", "nobody's"), (2, 5, "", "first")]
    got = prefix_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    want = counted({1: [("", "first"), ("user", ""), ("user", "")], 2: [("", "first")]})
    assert sorted((tuple(r) for r in got.select(COLUMNS).collect()), key=repr) == want


def test_empty_table(spark):
    empty = spark.createDataFrame([], TURNS)
    assert prefix_trie(empty).collect() == []
    assert prefix_trie(empty, spark.range(2).select(F.col("id").alias("conv_id"))).count() == 1
