"""The tree of conversation beginnings, built from adaptive radix trees over the turns' ids.

1. A turn's role and text become an id of 16 bytes, so a conversation is a
   string of ids. Equal strings are counted once, however many copies there are.
2. Strings are sorted into ranges of similar size. Each task builds a radix tree
   of its range: nodes store only bytes where strings part, and their list of
   children grows with their number. Where a depth falls between two turns, the
   tree gives a node of the result; depths inside an id give none.
3. A beginning that reaches over the edge of a range has nodes in several tasks.
   Neighbouring ranges know how many turns they share, count nothing twice, and
   these few nodes are added up.
"""

from __future__ import annotations

import hashlib
from bisect import bisect
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bytes of a turn's id, and turns in a range on average.
WIDTH, RANGE = 16, 20_000
#: Conversation ids whose difference is below 2 to this power are joined to one string before they are hashed.
ID_BITS = 12


class _Branches:
    """A node's children by their first byte.

    Up to 16 are found by sorted bytes, up to 48 by an index of all 256 bytes,
    and more have a place for each byte.
    """

    __slots__ = ("keys", "nodes")

    def __init__(self) -> None:
        self.keys, self.nodes = bytearray(), []

    def get(self, byte: int) -> _Node | None:
        if len(self.nodes) == 256:
            return self.nodes[byte]
        place = self.keys[byte] if len(self.keys) == 256 else self.keys.find(byte) + 1
        return self.nodes[place - 1] if place else None

    def add(self, byte: int, node: _Node) -> None:
        if len(self.nodes) == 256:
            self.nodes[byte] = node
        elif len(self.nodes) == 48:
            self.nodes = [self.nodes[place - 1] if place else None for place in self.keys]
            self.nodes[byte] = node
        elif len(self.keys) == 256:
            self.nodes.append(node)
            self.keys[byte] = len(self.nodes)
        else:
            place = bisect(self.keys, byte)
            self.keys.insert(place, byte)
            self.nodes.insert(place, node)
            if len(self.nodes) == 17:
                index = bytearray(256)
                for i, key in enumerate(self.keys):
                    index[key] = i + 1
                self.keys = index

    def ordered(self) -> list[_Node]:
        if len(self.nodes) == 256:
            return [node for node in self.nodes if node]
        return [self.nodes[place - 1] for place in self.keys if place] if len(self.keys) == 256 else self.nodes


class _Node:
    """A place up to which some strings are equal: the first ``end`` bytes of ``path``. ``row`` is the string that ends here."""

    __slots__ = ("path", "end", "row", "branches")

    def __init__(self, path: bytes, end: int, row: int | None) -> None:
        self.path, self.end, self.row, self.branches = path, end, row, _Branches()


def _shared(a: bytes, b: bytes) -> int:
    """The number of bytes at the start in which two strings agree."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def _insert(root: _Node, path: bytes, row: int) -> None:
    node, at = root, 0
    while node is not None:
        if path[at : node.end] != node.path[at : node.end]:
            lower = _Node(node.path, node.end, node.row)
            lower.branches, node.branches = node.branches, _Branches()
            node.end, node.row = at + _shared(path[at:], node.path[at : node.end]), None
            node.branches.add(lower.path[node.end], lower)
        at = node.end
        if at == len(path):
            node.row = row
            return
        parent, node = node, node.branches.get(path[at])
    parent.branches.add(path[at], _Node(path, len(path), row))


def _turn_nodes(root: _Node) -> Iterator[tuple[int, int, bytes, bytes, int | None]]:
    """Every node between two turns, parents first: (parent's number, depth, id, a string through it, the string that ends there)."""
    number = -1
    waiting = [(root, -1, -1, hashlib.md5())]
    while waiting:
        node, parent, depth, digest = waiting.pop()
        for depth in range(depth + 1, node.end // WIDTH + 1):
            digest = digest.copy()
            digest.update(node.path[WIDTH * (depth - 1) : WIDTH * depth] if depth else b"")
            number += 1
            yield parent, depth, digest.digest(), node.path, node.row if depth * WIDTH == node.end else None
            parent = number
        waiting += [(child, parent, depth, digest) for child in reversed(node.branches.ordered())]


NODES = (
    "node_id binary, parent_id binary, depth long, conv_id long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, cut boolean"
)


def _range_nodes(strings: pd.DataFrame) -> pd.DataFrame:
    """The nodes of one range; ``before`` and ``after`` tell to which depth its first and last string go on in its neighbours."""
    root, words = _Node(b"", 0, None), {}
    for row, (path, counts) in enumerate(zip(strings["path"], strings["words"], strict=True)):
        _insert(root, path, row)
        words[path] = counts
    parents, depths, ids, paths, rows = zip(*_turn_nodes(root), strict=True)
    parents, depths, n = np.array(parents), np.array(depths), len(parents)
    last_words = np.array([words[path][depth - 1] if depth else 0 for path, depth in zip(paths, depths, strict=True)], dtype=np.int64)
    before, after = int(strings["before"].iloc[0]), int(strings["after"].iloc[0])

    # Parents come first, so the first string's nodes lead and the last node ends the last string.
    again = np.arange(n) <= before
    cut, at = again.copy(), n - 1
    while at >= 0:
        cut[at] |= depths[at] <= after
        at = parents[at]

    convs, first = np.zeros(n, dtype=np.int64), np.full(n, np.iinfo(np.int64).max)
    ended = np.array([i for i, row in enumerate(rows) if row is not None], dtype=np.int64)
    at = [rows[i] for i in ended]
    convs[ended], first[ended] = strings["n_convs"].to_numpy()[at], strings["conv_id"].to_numpy()[at]
    children = np.bincount(parents[~again & (parents >= 0)], minlength=n)
    leaves = (np.bincount(parents[1:], minlength=n) == 0).astype(np.int64)
    leaves[-1] -= depths[-1] == after
    saved = np.zeros(n, dtype=np.int64)
    for i in range(n - 1, -1, -1):
        saved[i] += (convs[i] - (not again[i])) * last_words[i]
        if i:
            above = parents[i]
            convs[above] += convs[i]
            leaves[above] += leaves[i]
            saved[above] += saved[i]
            first[above] = min(first[above], first[i])
    known = (parents >= 0) & ~cut[parents]
    return pd.DataFrame({
        "node_id": ids,
        "parent_id": [ids[p] if p >= 0 and cut[p] else None for p in parents],
        "depth": depths,
        "conv_id": first,
        "parent_conv_id": pd.Series(first[parents], dtype="Int64").where(known),
        "n_convs": convs,
        "n_children": children,
        "n_leaves": leaves,
        "saved_tokens": saved,
        "cut": cut,
    })


def _common_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many turns each range's first and last string share with the range before and after; -1 where there is none."""
    for batch in batches:
        rows = batch.to_pylist()
        common = lambda x, y: -1 if x is None or y is None else _shared(x, y) // WIDTH
        shared = [[common(r["first"], r["previous"]) for r in rows], [common(r["last"], r["next"]) for r in rows]]
        yield pa.RecordBatch.from_arrays([batch["part"], *(pa.array(x, pa.int64()) for x in shared)], ["part", "before", "after"])


def _id_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's joined ids, from pieces that arrive in order; only one digest is open at a time."""
    node, digest = None, None
    for batch in batches:
        done = []
        for node_id, ids in zip(batch["node_id"].to_pylist(), batch["ids"].to_pylist(), strict=True):
            if node_id == node:
                digest.update(b",")
            else:
                done += [(node, digest.hexdigest())] if node is not None else []
                node, digest = node_id, hashlib.sha256()
            digest.update(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array([x for x, _ in done], pa.binary()), pa.array([x for _, x in done], pa.string())], ["node_id", "ends_sha256"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], ["node_id", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of a conversation, with what computing it once would save.

    Takes (conv_id long, turn, role, text) and any other columns, and optionally
    the ids (conv_id) of all conversations, so that those without a turn count
    as well. Turns follow their number, null first; turns that share a number
    follow in an order that their content alone decides.

    Returns conv_id (the smallest conversation that begins so), depth (turns;
    the root has none), parent_conv_id (null for the root), n_convs, n_children,
    n_leaves (childless nodes below, the node's own included), saved_tokens
    (words of last turns times repeats, over the node and all below) and
    ends_sha256 (SHA-256 of the ids, ascending and joined by commas, of
    conversations that end here).

    A null role or text is empty. Repeated rows are turns of their own. Rows
    without a conv_id are left out, and empty tables give an empty result. Texts
    of any length count in full. A task holds whole conversations as ids, 16
    bytes a turn, never their texts.
    """
    role, text = F.coalesce(F.col("role").cast("string"), F.lit("")), F.coalesce(F.col("text").cast("string"), F.lit(""))
    turn = F.struct(
        "turn",
        F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)).alias("id"),
        F.regexp_count(text, F.lit(r"[^ \t-\r]+")).alias("words"),
    )
    entries = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        entries = entries.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    ordered = entries.where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    paths = ordered.select("conv_id", F.unhex(F.array_join("turns.id", "")).alias("path"), F.col("turns.words").alias("words")).checkpoint()

    strings = paths.groupBy("path").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.any_value("words").alias("words"))
    ranges = 1 + (paths.agg(F.sum(F.size("words") + 1)).first()[0] or 0) // RANGE
    strings = strings.repartitionByRange(ranges, "path").withColumn("part", F.spark_partition_id()).checkpoint()
    # One row for each range, so this window stays small.
    order = Window.orderBy("part")
    edges = strings.groupBy("part").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    edges = edges.select("part", "first", "last", F.lag("last").over(order).alias("previous"), F.lead("first").over(order).alias("next"))
    edges = edges.mapInArrow(_common_turns, "part int, before long, after long")
    nodes = strings.join(F.broadcast(edges), "part").groupBy("part").applyInPandas(_range_nodes, NODES).checkpoint()

    sums = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    cut = nodes.where("cut").groupBy("node_id").agg(
        F.any_value("parent_id").alias("parent_id"), F.any_value("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        F.lit(None).cast("long").alias("parent_conv_id"), *(F.sum(x).alias(x) for x in sums),
    )
    above = cut.select(F.col("node_id").alias("parent_id"), F.col("conv_id").alias("parent_conv_id"))
    below = nodes.where("not cut and parent_id is not null").drop("cut").unionByName(cut)
    below = below.drop("parent_conv_id").join(above, "parent_id", "left")
    whole = nodes.where("not cut and parent_id is null").drop("cut").unionByName(below)

    piece = F.shiftright("conv_id", ID_BITS).alias("piece")
    ids = paths.groupBy(F.unhex(F.md5("path")).alias("node_id"), piece).agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))
    ends = ids.repartition("node_id").sortWithinPartitions("node_id", "piece").select("node_id", "ids").mapInArrow(_id_digests, "node_id binary, ends_sha256 string")
    return whole.join(ends, "node_id", "left").select(
        "conv_id", "depth", "parent_conv_id", *sums, F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    )
