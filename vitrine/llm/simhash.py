"""Near-duplicate documents by SimHash fingerprints, searched with vantage-point trees.

1. Each bit of a document's fingerprint is the majority of that bit among the
   hashes of its word shingles. Equal fingerprints form one class.
2. Of two fingerprints that differ in few bits, one half differs in at most
   half of them. So each half has its own trees, with a radius of half the bits.
3. A tree over a bounded sample cuts all fingerprints into shards: those within
   a distance of a vantage point, and those beyond. By the triangle inequality
   only fingerprints close to that distance can have links across the cut;
   they visit the other side as well, so that no link is lost.
4. Every shard is cut further in the same way until its parts are small enough
   to compare on all bits. Links join classes into components.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.components import connected_components

SEED = 42
#: Fingerprints in a shard on average, sampled ones for each shard, and the most that are sampled.
SHARD, SAMPLED, MOST_SAMPLED = 20_000, 50, 500_000
#: Fingerprints that are compared one by one instead of being cut further.
LEAF = 400
#: Shingles whose bits are counted at a time.
BLOCK = 1 << 14

HALVES = (np.uint64(0xFFFFFFFF00000000), np.uint64(0x00000000FFFFFFFF))
_LOWER = bytes(x + 32 if 65 <= x <= 90 else x for x in range(256))
_SPACES = re.compile(rb"[ \t-\r]+")


def fingerprint(text: str | None, words: int) -> int:
    """The majority of each bit among the hashes of a text's shingles; 0 without words, bits that are tied are 0."""
    data = _SPACES.sub(b" ", (text or "").encode().translate(_LOWER)).strip(b" ")
    if not data:
        return 0
    spaces = np.flatnonzero(np.frombuffer(data, np.uint8) == 32)
    starts, ends = [0, *(spaces + 1).tolist()], [*spaces.tolist(), len(data)]
    first_ends = ends[words - 1 :] or ends[-1:]
    counts, n = np.zeros(64, dtype=np.int64), len(first_ends)
    digest = xxhash.xxh64_digest
    for at in range(0, n, BLOCK):
        hashes = b"".join([digest(data[i:j], SEED) for i, j in zip(starts[at : at + BLOCK], first_ends[at : at + BLOCK])])
        counts += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big")


def _fingerprints(words: int):
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text.as_py(), words) for text in batch["text"]], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return of_batches


def _distance(prints: np.ndarray, vantage: np.uint64, bits: np.uint64) -> np.ndarray:
    return np.bitwise_count((prints ^ vantage) & bits)


def _cut(prints: np.ndarray, bits: np.uint64) -> tuple[np.uint64, int] | None:
    """A vantage point and the distance from it that part the fingerprints about equally; None if all are equal in ``bits``."""
    vantage = prints[len(prints) // 2]
    away = _distance(prints, vantage, bits)
    if not away.any():
        return None
    return vantage, min(int(np.median(away)), int(away.max()) - 1)


class Node(NamedTuple):
    """A cut of a tree: fingerprints up to ``reach`` from ``vantage`` are near. Parts are nodes or numbers of shards."""

    vantage: np.uint64
    reach: int
    near: Node | int
    far: Node | int


def _tree(sample: np.ndarray, bits: np.uint64, least: int, shards: Iterator[int]) -> Node | int:
    """Cut the sample until parts hold fewer than ``least``."""
    found = _cut(sample, bits) if len(sample) >= least else None
    if found is None:
        return next(shards)
    near = _distance(sample, found[0], bits) <= found[1]
    return Node(*found, _tree(sample[near], bits, least, shards), _tree(sample[~near], bits, least, shards))


def _sides(prints: np.ndarray, own: np.ndarray, vantage: np.uint64, reach: int, bits: np.uint64, radius: int) -> tuple[np.ndarray, ...]:
    """Which fingerprints go to the near and the far side, and which of them belong there.

    Those near the cut visit the far side; only visitors also go back to the
    near one, since one of two linked fingerprints has to meet the other.
    """
    away = _distance(prints, vantage, bits).astype(np.int16)
    near = away <= reach
    return near | (~own & (away <= reach + radius)), own & near, away > reach - radius, own & ~near


def _placed(trees: list[tuple[Node | int, np.uint64]], radius: int):
    """Send each fingerprint to its shard in every tree, and as a visitor to the shards that may hold links to it."""

    def of_tree(node: Node | int, bits: np.uint64, prints: np.ndarray, rows: np.ndarray, own: np.ndarray):
        if not len(rows):
            return
        if isinstance(node, int):
            yield node, rows, own
            return
        near, near_own, far, far_own = _sides(prints[rows], own, node.vantage, node.reach, bits, radius)
        yield from of_tree(node.near, bits, prints, rows[near], near_own[near])
        yield from of_tree(node.far, bits, prints, rows[far], far_own[far])

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch["fingerprint"].to_numpy().view(np.uint64)
            everything = np.arange(len(prints)), np.ones(len(prints), dtype=bool)
            for tree, bits in trees:
                for shard, rows, own in of_tree(tree, bits, prints, *everything):
                    taken = [batch[name].take(pa.array(rows)) for name in ("fingerprint", "first_id")]
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(rows), shard, np.int32)), *taken, pa.array(own)], ["shard", "fingerprint", "first_id", "own"])

    return of_batches


def _joined(first: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups that links (a, b) connect; ``first`` names each place's group by its lowest place."""
    while len(a):
        x, y = first[a], first[b]
        np.minimum.at(first, np.maximum(x, y), np.minimum(x, y))
        while ((lower := first[first]) != first).any():
            first = lower
        apart = first[a] != first[b]
        a, b = a[apart], b[apart]
    return first


def _groups(prints: np.ndarray, own: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Compare all fingerprints with those that belong here; each linked one comes out once, with the first of its group."""
    members, first = np.flatnonzero(own), np.arange(len(prints))
    for at in range(0, len(prints), 4096):
        a, b = np.nonzero(np.bitwise_count(prints[at : at + 4096, None] ^ prints[None, members]) <= max_bits)
        first = _joined(first, a + at, members[b])
    linked = np.flatnonzero(first != np.arange(len(prints)))
    return linked, first[linked]


def _shard_links(max_bits: int):
    """Links of one shard, as pairs of class ids."""

    def search(prints: np.ndarray, rows: np.ndarray, own: np.ndarray, metrics: list[tuple[np.uint64, int]]):
        if not own.any() or len(rows) < 2:
            return
        if own.sum() > LEAF:
            while metrics:
                found = _cut(prints[rows][own], metrics[0][0])
                if found is not None:
                    near, near_own, far, far_own = _sides(prints[rows], own, *found, *metrics[0])
                    yield from search(prints, rows[near], near_own[near], metrics)
                    yield from search(prints, rows[far], far_own[far], metrics)
                    return
                # All are equal in this half, so the other one tells them apart.
                metrics = metrics[1:]
        a, b = _groups(prints[rows], own, max_bits)
        yield rows[a], rows[b]

    def of_shard(key: tuple[int], rows: pd.DataFrame) -> pd.DataFrame:
        prints, ids = rows["fingerprint"].to_numpy().view(np.uint64), rows["first_id"].to_numpy()
        bits = HALVES[key[0] % 2]
        metrics = [(bits, max_bits // 2), (~bits, max_bits)]
        pairs = list(search(prints, np.arange(len(rows)), rows["own"].to_numpy(), metrics))
        a, b = (np.concatenate(x) for x in zip(*pairs, strict=True)) if pairs else (np.zeros(0, int), np.zeros(0, int))
        return pd.DataFrame({"a": ids[a], "b": ids[b]}).drop_duplicates()

    return of_shard


def _links(classes: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all classes (fingerprint, first_id) which differ in at most ``max_bits`` bits."""
    n = classes.count()
    shards = max(1, min(n // SHARD, MOST_SAMPLED // SAMPLED))
    share = min(1.0, shards * SAMPLED / max(n, 1))
    chosen = classes.where(F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 30)) < int(share * (1 << 30))).select("fingerprint").collect()
    sample = np.sort(np.array([x for (x,) in chosen], dtype=np.int64)).view(np.uint64)
    # Shards of the first half have even numbers, those of the second odd ones.
    least = 2 * SAMPLED if shards > 1 else len(sample) + 1
    trees = [(_tree(sample, bits, least, count(i, 2)), bits) for i, bits in enumerate(HALVES)]
    placed = classes.mapInArrow(_placed(trees, max_bits // 2), "shard int, fingerprint long, first_id long, own boolean")
    return placed.groupBy("shard").applyInPandas(_shard_links(max_bits), "a long, b long")


def simhash_components(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents whose 64-bit fingerprints differ in at most ``max_bits`` bits.

    Takes (doc_id long, text) and any other columns. Returns one row for each
    row: doc_id, fingerprint (as a signed integer) and component_id (the
    smallest doc_id that links reach, the row's own included).

    A text with fewer words than a shingle is one shingle. Texts that are null,
    empty or only white space have the fingerprint zero and are linked like any
    other, so they form one group. Texts of any length are read whole. Rows
    that repeat a doc_id are compared like other rows and may get different
    components; rows without one are linked with nothing and have a null
    component. An empty table gives an empty result.

    A bounded sample of fingerprints shapes the trees; every fingerprint is
    placed and searched exactly.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    prints = docs.mapInArrow(_fingerprints(shingle_words), "doc_id long, fingerprint long").checkpoint()
    classes = prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    groups = connected_components(_links(classes, max_bits))
    named = classes.join(groups, classes["first_id"] == groups["node"], "left").select("fingerprint", F.coalesce("component", "first_id").alias("component_id"))
    component = F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")
    return prints.join(named, "fingerprint", "left").select("doc_id", "fingerprint", component)
