"""Near-duplicate documents: MinHash signatures, banding, confirmation on full sets, connected components.

1. Each document becomes a set of word shingles. Documents with equal sets form
   one class, represented by its smallest id.
2. 240 universal hash minima per class are cut into 40 bands of 6. Two classes
   at a similarity of 0.8 share no band with a probability of 5 in a million.
3. In every band bucket each class visits the bucket's smallest one. Links are
   checked on signatures, then confirmed on the full sets.
4. Confirmed links join classes into components. Where a bucket still holds
   several components, members of the smaller ones visit all members of the
   larger ones, so a link that runs past the bucket's smallest class is found too.
   Components of one class are visited only if the signatures allow a link.
5. Pages that share a template, but little else, fill buckets with components
   that aren't alike. Classes of different components therefore meet only where
   they share one of their rarest shingles, which no link can do without.

A visited group of any size is cut into blocks, so that no task holds more than
a few hundred texts at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.components import connected_components
from vitrine.llm.wordhash import mix, word_hashes

BANDS, ROWS = 40, 6
#: Members or visitors of a group that one task compares at a time.
BLOCK = 256
#: Four standard errors of a similarity of 0.8 that is estimated from all minima.
SLACK = 0.105

_seeds = mix(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64))
_FACTORS = (_seeds[::2] >> np.uint64(32)).astype(np.uint32)[:, None] | np.uint32(1)
_SHIFTS = (_seeds[1::2] >> np.uint64(32)).astype(np.uint32)[:, None]


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted set of hashed shingles of each text; a text with fewer words has its whole sequence as its only one."""
    hashes, bounds = word_hashes(texts)
    rolled = np.zeros(max(0, len(hashes) - words + 1), dtype=np.uint64)
    for i in range(words):
        rolled = mix(rolled + hashes[i : i + len(rolled)])
    for start, end in zip(bounds[:-1], bounds[1:], strict=True):
        if end - start >= words:
            yield np.unique(rolled[start : end - words + 1])
        else:
            whole = np.zeros(min(1, end - start), dtype=np.uint64)
            for x in hashes[start:end]:
                whole = mix(whole + x)
            yield whole


def signature(shingles: np.ndarray) -> np.ndarray:
    """The minima of a non-empty set under all hash functions."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    parts = [np.min(short[i : i + 2048] * _FACTORS + _SHIFTS, axis=1) for i in range(0, len(short), 2048)]
    return np.minimum.reduce(parts)


def sketch(minima: np.ndarray) -> np.ndarray:
    """Four bits of each minimum as 16 integers: four for the lowest bits, four for the next and so on."""
    planes = [np.packbits(np.pad((minima >> np.uint32(k + 8)) & np.uint32(1), (0, 256 - len(minima))).astype(np.uint8)) for k in range(4)]
    return np.concatenate(planes).view(np.int64)


def _sketched_similarity(x: Column, y: Column) -> Column:
    """Estimate the similarity of two sets from their sketches."""
    differing = lambda i: reduce(Column.bitwiseOR, (x[i + 4 * k].bitwiseXOR(y[i + 4 * k]) for k in range(4)))
    unequal = reduce(Column.__add__, (F.bit_count(differing(i)) for i in range(4)))
    return 1 - unequal * 16 / (15.0 * BANDS * ROWS)


def _features(words: int):
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        band = np.arange(BANDS, dtype=np.uint64)
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                sizes, digests, bands, sketches = [], [], [], []
                for shingles in shingle_sets(batch["text"], words):
                    sizes.append(len(shingles))
                    digests.append(np.array([shingles.sum(), mix(shingles).sum()], dtype=np.uint64).tobytes())
                    if len(shingles):
                        keys, minima = band, signature(shingles)
                        for column in minima.reshape(BANDS, ROWS).T:
                            keys = mix(keys + (column.astype(np.uint64) << np.uint64(8)))
                        bands.append(keys.view(np.int64))
                        sketches.append(sketch(minima))
                    else:
                        bands.append(np.zeros(0, dtype=np.int64))
                        sketches.append(bands[-1])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), _lists(bands), _lists(sketches)],
                    ["doc_id", "n_shingles", "digest", "bands", "sketch"],
                )

    return of_batches


def _lists(rows: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(rows)))


def _confirm(words: int, threshold: float):
    """Links between visitors and members of the same group, one for each visitor and group at most."""

    def of_bin(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        distinct = rows.drop_duplicates("doc_id")
        sets = dict(zip(distinct["doc_id"], shingle_sets(pa.array(distinct["text"], pa.large_string()), words), strict=True))
        minima = {k: signature(s) for k, s in sets.items() if len(s)}
        for _, group in rows.groupby(["group", "member_block", "visitor_block"], sort=False):
            members = [x for x in group["doc_id"][~group["visits"]] if x in minima]
            if not members:
                continue
            signatures = np.stack([minima[m] for m in members])
            for visitor in group["doc_id"][group["visits"]]:
                if visitor not in minima:
                    continue
                alike = (signatures == minima[visitor]).mean(axis=1)
                for k in np.argsort(-alike, kind="stable"):
                    if alike[k] < threshold - SLACK:
                        break
                    a, b = sets[visitor], sets[members[k]]
                    if min(len(a), len(b)) < threshold * max(len(a), len(b)) * (1 - 1e-9):
                        continue
                    shared = len(np.intersect1d(a, b, assume_unique=True))
                    if shared >= threshold * (len(a) + len(b) - shared) * (1 - 1e-12):
                        found.append((visitor, members[k]))
                        break
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return of_bin


def _confirmed_links(texts: DataFrame, members: DataFrame, visits: DataFrame, words: int, threshold: float) -> DataFrame:
    """Links (a, b) of at least ``threshold`` between each visitor (group, doc_id) and the members of its group.

    Large groups are dealt out as a grid of member blocks and visitor blocks.
    """
    blocks = lambda column: F.ceil(F.col(column) / BLOCK).cast("int")
    sizes = members.groupBy("group").agg(F.count("*").alias("n_members")).join(
        visits.groupBy("group").agg(F.count("*").alias("n_visitors")), "group"
    )
    own = lambda column: F.pmod(F.xxhash64("doc_id"), blocks(column)).cast("int")
    every = lambda column: F.explode(F.sequence(F.lit(0), blocks(column) - 1))
    placed = (
        members.join(sizes, "group")
        .select("group", "doc_id", F.lit(False).alias("visits"), own("n_members").alias("member_block"), every("n_visitors").alias("visitor_block"))
        .unionByName(
            visits.join(sizes, "group")
            .select("group", "doc_id", F.lit(True).alias("visits"), own("n_visitors").alias("visitor_block"), every("n_members").alias("member_block"))
        )
        .checkpoint()
    )
    bins = max(1, placed.count() // BLOCK)
    return (
        placed.join(texts, "doc_id")
        .withColumn("bin", F.pmod(F.xxhash64("group", "member_block", "visitor_block"), F.lit(bins)))
        .groupBy("bin")
        .applyInPandas(_confirm(words, threshold), "a long, b long")
    )


def near_duplicate_components(docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``threshold`` (0.8 or more).

    Takes (doc_id long, text) and any other columns. Returns one row for each
    row: doc_id, n_shingles, component_id (the smallest doc_id that links
    reach) and kept (whether that is the row's own id).

    Texts that are null, empty or only white space have no shingles and are
    linked with nothing. Rows that repeat a doc_id are one document and share
    its component. Rows without a doc_id are linked with nothing either: their
    component is null and they are kept.
    """
    if threshold < 0.8:
        raise ValueError("the bands are laid out for similarities of 0.8 or more")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    features = docs.mapInArrow(
        _features(shingle_words), "doc_id long, n_shingles long, digest binary, bands array<long>, sketch array<long>"
    ).checkpoint()
    filled = features.where("n_shingles > 0 and doc_id is not null")
    copies = filled.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).where("first_id < last_id")
    classes = filled.join(copies.select("digest", "first_id"), "digest", "left")

    banded = classes.where("first_id is null or first_id = doc_id").select("doc_id", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last_id")).where("hub < last_id")
    shared = banded.join(buckets.select("band", "hub"), "band").checkpoint()

    texts = docs.where("doc_id is not null")
    visits = shared.where("doc_id > hub").select(F.col("hub").alias("group"), "doc_id").distinct()
    hubs = shared.select(F.col("hub").alias("group"), F.col("hub").alias("doc_id")).distinct()
    links = _confirmed_links(texts, hubs, visits, shingle_words, threshold)
    groups = connected_components(links).withColumnRenamed("component", "first_group").checkpoint()
    signed = classes.select("doc_id", "sketch")
    more = _links_between_groups(texts, shared, groups, signed, shingle_words, threshold)
    merged = connected_components(more).select(F.col("node").alias("first_group"), "component")
    groups = groups.join(merged, "first_group", "left").select(
        F.col("node").alias("class_id"), F.coalesce("component", "first_group").alias("component_id")
    )
    # Components that only the second pass links are single classes, which `groups` doesn't name.
    single = merged.select(F.col("first_group").alias("class_id"), F.col("component").alias("component_id"))
    groups = groups.unionByName(single).groupBy("class_id").agg(F.min("component_id").alias("component_id"))
    grouped = (
        classes.select("doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("class_id"))
        .join(groups, "class_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "class_id").alias("component_id"))
    )
    alone = features.where("n_shingles = 0 or doc_id is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return grouped.unionByName(alone).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def _shingle_rows(words: int):
    """One row for each document and shingle, with the number of the document's shingles."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 100):
                batch = whole.slice(at, 100)
                sets = list(shingle_sets(batch["text"], words))
                sizes = np.array([len(x) for x in sets])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(batch["doc_id"].to_numpy(), sizes)),
                        pa.array(np.repeat(sizes, sizes), pa.int32()),
                        pa.array(np.concatenate(sets).view(np.int64)),
                    ],
                    ["doc_id", "size", "shingle"],
                )

    return of_batches


def rare_shingles(texts: DataFrame, words: int, threshold: float) -> DataFrame:
    """The shingles (shingle, doc_id, leads) on which documents with a similarity of ``threshold`` must meet.

    All shingles are ordered from rare to common. Two sets that are alike share
    one that is early in both: among the first 1 - threshold of the larger set,
    and among the first (1 - threshold) / (1 + threshold) of the smaller one,
    where it ``leads``. Shingles of a single document are left out.
    """
    shingles = texts.select("doc_id", "text").mapInArrow(_shingle_rows(words), "doc_id long, size int, shingle long")
    counts = shingles.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    whole = Window.partitionBy("doc_id")
    # Shingles of a single document are the rarest, so they take the first places.
    place = F.col("size") - F.count("*").over(whole) + F.row_number().over(whole.orderBy("n", "shingle"))
    least_shared = lambda share: F.ceil(F.col("size") * share - 1e-6)
    return (
        shingles.join(counts, "shingle")
        .withColumn("place", place)
        .where(F.col("place") <= F.col("size") - least_shared(threshold) + 1)
        .select("shingle", "doc_id", (F.col("place") <= F.col("size") - least_shared(2 * threshold / (1 + threshold)) + 1).alias("leads"))
    )


def _group_of(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Add the first_group of the class in column ``key``; a class without links is its own."""
    named = groups.select(F.col("node").alias(key), "first_group")
    return rows.join(named, key, "left").withColumn("first_group", F.coalesce("first_group", key))


def visits_between_groups(
    texts: DataFrame, shared: DataFrame, groups: DataFrame, sketches: DataFrame, words: int, threshold: float
) -> DataFrame:
    """Which documents (doc_id) have to be compared with which other group (group), each of them once."""
    banded = _group_of(shared, groups, "doc_id")
    mixed = banded.groupBy("band").agg(F.min("first_group").alias("low"), F.max("first_group").alias("high")).where("low < high")
    sizes = groups.groupBy("first_group").agg(F.count("*").alias("size"))
    # Members of a bucket share its smallest class, so only documents around the same one have to meet.
    around = (
        banded.join(mixed.select("band"), "band")
        .groupBy("doc_id", "first_group")
        .agg(F.collect_set("hub").alias("hubs"))
        .join(sizes, "first_group", "left")
        .select("doc_id", "hubs", F.struct(F.coalesce("size", F.lit(1)).alias("size"), "first_group").alias("rank"))
        .checkpoint()
    )
    placed = (
        rare_shingles(texts.join(around, "doc_id", "left_semi"), words, threshold)
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("shingle", "leads")).alias("marks"))
        .join(around, "doc_id")
        .select("doc_id", "rank", "marks", F.explode("hubs").alias("hub"))
        .select("doc_id", "rank", "hub", F.inline("marks"))
        .select(F.xxhash64("hub", "shingle").alias("key"), "doc_id", "rank", "leads")
        .checkpoint()
    )
    # A shingle that leads on neither side, such as one of a template, brings nobody together.
    met = placed.groupBy("key").agg(F.min("rank").alias("low"), F.max("rank").alias("high"), F.max("leads").alias("led")).where("low < high and led")
    placed = placed.join(met.select("key", "high"), "key")
    single = sketches.select(F.col("doc_id").alias("single"), "sketch")
    signed = lambda rows, rank: rows.join(single, (F.col(f"{rank}.size") == 1) & (F.col(f"{rank}.first_group") == F.col("single")), "left").drop("single")
    targets = signed(placed.groupBy("key", F.col("rank").alias("target")).agg(F.max("leads").alias("led")), "target").withColumnRenamed("sketch", "target_sketch")
    # The largest group around a shingle is only visited.
    visitors = signed(placed.where("rank < high").drop("high"), "rank")
    possible = F.coalesce(_sketched_similarity(F.col("sketch"), F.col("target_sketch")) >= threshold - SLACK, F.lit(True))
    meet = lambda rows, found: (
        rows.join(found, "key").where((F.col("rank") < F.col("target")) & possible).select(F.col("target.first_group").alias("group"), "doc_id")
    )
    return meet(visitors.where("leads"), targets).unionByName(meet(visitors.where("not leads"), targets.where("led"))).distinct()


def _links_between_groups(
    texts: DataFrame, shared: DataFrame, groups: DataFrame, sketches: DataFrame, words: int, threshold: float
) -> DataFrame:
    """Links (a, b) between groups that share a band bucket: documents of the smaller visit the larger."""
    visits = visits_between_groups(texts, shared, groups, sketches, words, threshold).checkpoint()
    members = (
        visits.select("group").distinct()
        .join(groups.withColumnRenamed("first_group", "group"), "group", "left")
        .select("group", F.coalesce("node", "group").alias("doc_id"))
    )
    links = _confirmed_links(texts, members, visits, words, threshold).checkpoint()
    ends = _group_of(links, groups, "a").select(F.col("first_group").alias("x"), "b")
    return _group_of(ends, groups, "b").select(F.col("x").alias("a"), F.col("first_group").alias("b"))
