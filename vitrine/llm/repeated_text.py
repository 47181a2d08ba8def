"""Remove every long byte string that already stands earlier in the corpus, by a depth-limited radix sort of suffixes.

Suffixes are ordered only through their first ``span`` bytes. The first digit is
the smallest hash of the short grams in those bytes. Neighbouring suffixes
mostly share it, so each run of them travels as one string to the task that
sorts this digit. Suffixes whose first digit stands alone can't repeat and drop
out. The rest are split by four further digits, a quarter of the span each, and
every pass drops those that stand alone. The groups left at the end are the
repeated windows; all but the first of each group are removed.

A whole run that stands earlier in the same block of documents, or in the same
task, is settled at once, so thousands of copies of a document send one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.wordhash import BASE, BYTE_CODES, INVERSE, mix, powers, text_bytes

#: Bytes of text that a task handles at a time, and that a bucket of the sort receives on average.
BLOCK_BYTES, BUCKET_BYTES = 2 << 20, 6 << 20
#: Bytes of the grams whose smallest hash is the first digit.
GRAM = 16
#: Parts of a bucket that are sorted one after the other, to hold less at a time.
PARTS = 4
#: Strength of the compression of runs: they are most of what is shuffled.
LEVEL = 6
#: Bits for a place in a block of texts; the other bits of 64 are the first digit.
PLACE_BITS = np.uint64(31)


class _Hashes:
    """Hashes of any substring of a byte array."""

    def __init__(self, data: np.ndarray) -> None:
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(BYTE_CODES[data] * powers(BASE, len(data)), out=self.sums[1:])
        self.shift = powers(INVERSE, len(data) + 1)

    def every(self, length: int) -> np.ndarray:
        """The hash of the substring of this length at each place."""
        places = max(0, len(self.sums) - length)
        return mix((self.sums[length:] - self.sums[:places]) * self.shift[:places])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.shift[starts])


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _later_copies(keys: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Masks over rows in corpus order: equal to an earlier row at another place; equal to one at the same place."""
    order = np.argsort(keys, kind="stable")
    fresh = np.ones(len(keys), dtype=bool)
    fresh[1:] = keys[order][1:] != keys[order][:-1]
    first = order[np.flatnonzero(fresh)[np.cumsum(fresh) - 1]]
    same = (ids[order] == ids[first]) & (starts[order] == starts[first])
    later, twin = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    later[order], twin[order] = ~fresh & ~same, ~fresh & same
    return later, twin


def _gather(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The given pieces of an array, one after the other."""
    ends = np.cumsum(lengths)
    places = np.arange(ends[-1] if len(ends) else 0, dtype=np.int32)
    places += np.repeat((starts - (ends - lengths)).astype(np.int32), lengths)
    return data[places]


def _runs(span: int, buckets: int):
    """Send runs of suffixes with the same first digit to the digit's bucket; each row packs a block's runs for a bucket."""

    def of_block(ids: np.ndarray, texts: pa.Array) -> Iterator[tuple[int, bytes]]:
        order = np.argsort(ids, kind="stable")
        ids, (data, offsets) = ids[order], text_bytes(texts.take(pa.array(order)))
        if len(data) < span:
            return
        hashes = _Hashes(data)
        grams = hashes.every(GRAM)
        # The low half of each value is the gram's place, so that the minimum also tells which of several equal grams it is.
        least = _smallest((grams >> PLACE_BITS << PLACE_BITS) | np.arange(len(grams), dtype=np.uint64), span - GRAM + 1)
        digits = least >> PLACE_BITS
        doc = np.repeat(np.arange(len(ids)), np.diff(offsets))[: len(digits)]
        valid = np.arange(len(digits)) + span <= offsets[doc + 1]
        edge = np.ones(len(digits), dtype=bool)
        edge[1:] = (digits[1:] != digits[:-1]) | (doc[1:] != doc[:-1]) | (valid[1:] != valid[:-1])
        starts = np.flatnonzero(edge)
        ends = np.append(starts[1:], len(digits)) + span - 1
        starts, ends = starts[valid[starts]], ends[valid[starts]]
        periodic = least[starts] != least[ends - span]
        if not len(starts):
            return
        digits, doc = digits[starts], doc[starts]
        places = starts - offsets[doc]
        later, twin = _later_copies(hashes.of(starts, ends) + (ends - starts).astype(np.uint64), ids[doc], places)
        bucket = (digits % np.uint64(buckets)).astype(np.int64)
        bucket[twin] = -1
        codec = pa.Codec("zstd", compression_level=LEVEL)
        by_bucket = np.argsort(bucket, kind="stable")
        for rows in np.split(by_bucket, np.flatnonzero(np.diff(bucket[by_bucket])) + 1):
            if bucket[rows[0]] < 0:
                continue
            sent = rows[~later[rows]]
            lengths = ends - starts
            # Ids are in order, so their differences are small; within a bucket the quotient tells digits apart.
            columns = [np.diff(ids[doc[rows]], prepend=0), places[rows].astype(np.int32), lengths[rows].astype(np.int32), later[rows]]
            columns += [(digits[sent] // np.uint64(buckets)).astype(np.uint32), periodic[sent]]
            packed = np.array([len(rows), len(sent)], dtype=np.int64).tobytes() + b"".join(x.tobytes() for x in columns)
            packed += _gather(data, starts[sent], lengths[sent]).tobytes()
            yield int(bucket[rows[0]]), len(packed).to_bytes(8, "little") + codec.compress(packed, asbytes=True)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            block_of = text_bytes(batch["text"])[1][1:] // BLOCK_BYTES
            for rows in np.split(np.arange(batch.num_rows), np.flatnonzero(np.diff(block_of)) + 1):
                block = batch.slice(rows[0], len(rows))
                found = list(of_block(block["doc_id"].to_numpy(), block["text"]))
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([k for k, _ in found], pa.int64()), pa.array([x for _, x in found], pa.binary())], ["bucket", "runs"]
                    )

    return of_batches


def _unpack(packed: bytes) -> tuple[np.ndarray, ...]:
    """ids, places, lengths, settled; then of unsettled runs: digits, whether the digit's gram recurs inside, bytes."""
    data = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True)
    n, sent = np.frombuffer(data, np.int64, 2)
    out, at = [], 16
    for kind, count in ((np.int64, n), (np.int32, n), (np.int32, n), (bool, n), (np.uint32, sent), (bool, sent)):
        out.append(np.frombuffer(data, kind, count, at))
        at += out[-1].nbytes
    return np.cumsum(out[0]), *out[1:], np.frombuffer(data, np.uint8, offset=at)


def _repeated(span: int):
    """Sort the suffixes of one bucket and return what to remove: (doc_id, start, end)."""

    def of_bucket(rows: pd.DataFrame) -> pd.DataFrame:
        parts = [_unpack(x) for x in rows["runs"]]
        ids, places, lengths, settled, digits, periodic, data = (np.concatenate(x) for x in zip(*parts, strict=True))
        del parts
        removed = [(ids[settled], places[settled], places[settled] + lengths[settled])]
        ids, places, lengths = ids[~settled], places[~settled].astype(np.int64), lengths[~settled].astype(np.int64)
        starts = np.cumsum(lengths) - lengths

        _, where, count = np.unique(digits, return_inverse=True, return_counts=True)
        keep = np.flatnonzero((count[where] > 1) | periodic)
        keep = keep[np.lexsort((places[keep], ids[keep]))]
        for part in range(PARTS):
            rows = keep[where[keep] % PARTS == part]
            if len(rows):
                removed += _later_text(_gather(data, starts[rows], lengths[rows]), ids[rows], places[rows], lengths[rows])
        found = [np.concatenate(x) for x in zip(*removed, strict=True)]
        return pd.DataFrame(dict(zip(("doc_id", "start", "end"), found, strict=True)))

    def _later_text(data, ids, places, lengths) -> list[tuple[np.ndarray, ...]]:
        starts = np.cumsum(lengths) - lengths
        hashes = _Hashes(data)
        later, twin = _later_copies(hashes.of(starts, starts + lengths) + lengths.astype(np.uint64), ids, places)
        left = np.flatnonzero(~later & ~twin)
        whole = (ids[later], places[later], (places + lengths)[later])
        return [whole, _sorted_suffixes(hashes, ids[left], places[left], starts[left], lengths[left] - span + 1)]

    def _sorted_suffixes(hashes: _Hashes, ids, places, starts, counts) -> tuple[np.ndarray, ...]:
        run = np.repeat(np.arange(len(ids)), counts)
        suffix = _gather(np.arange(len(hashes.sums)), starts, counts)
        group = np.zeros(len(run), dtype=np.uint64)
        width = -(-span // 4)
        digit = hashes.every(width)
        for depth in (0, width, 2 * width, span - width):
            _, group, count = np.unique(mix(group) + digit[suffix + depth], return_inverse=True, return_counts=True)
            alike = count[group] > 1
            run, suffix, group = run[alike], suffix[alike], group[alike].astype(np.uint64)
        at = places[run] + suffix - starts[run]
        later, _ = _later_copies(group, ids[run], at)
        ids, at = ids[run][later], at[later]
        new = np.ones(len(ids), dtype=bool)
        new[1:] = (ids[1:] != ids[:-1]) | (at[1:] != at[:-1] + 1)
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(ids)) - 1 if len(ids) else first
        return ids[first], at[first], at[last] + span

    return of_bucket


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each document's pieces into maximal spans and drop them from its bytes."""
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        data, offsets = text_bytes(batch["text"])
        spans, kept = [], []
        for i, pieces in enumerate(batch["pieces"]):
            text, merged, out, at = data[offsets[i] : offsets[i + 1]].tobytes(), [], [], 0
            for piece in sorted((p["start"], p["end"]) for p in pieces.as_py() or ()):
                start, end = min(piece[0], len(text)), min(piece[1], len(text))
                if merged and start <= merged[-1]["end"]:
                    merged[-1]["end"] = max(end, merged[-1]["end"])
                elif start < end:
                    merged.append({"start": start, "end": end})
            for span in merged:
                out.append(text[at : span["start"]])
                at = span["end"]
            spans.append(merged)
            kept.append(b"".join([*out, text[at:]]))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(np.diff(offsets)), pa.array(spans, spans_type), pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "spans", "kept"],
        )


def without_repeated_text(docs: DataFrame, span: int = 100) -> DataFrame:
    """Remove each byte that a string of ``span`` bytes covers which also starts earlier in the corpus.

    Takes (doc_id long, text) and any other columns. Earlier means a smaller
    doc_id, or an earlier start in the same document. Returns one row for each
    row: doc_id, n_bytes, spans (start and end of each maximal removed run, in
    bytes) and kept (the other bytes; a cut can fall inside a character).

    A null text is empty. Rows that repeat a doc_id are one document: they don't
    repeat each other, and what is removed from one is removed from all. Rows
    without a doc_id are returned as they are and compared with nothing.
    """
    if span < 2 * GRAM:
        raise ValueError(f"span must be at least {2 * GRAM} bytes")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    runs = docs.where("doc_id is not null").mapInArrow(_runs(span, 1 + size // BUCKET_BYTES), "bucket long, runs binary")
    pieces = (
        runs.groupBy("bucket")
        .applyInPandas(_repeated(span), "doc_id long, start long, end long")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "end")).alias("pieces"))
    )
    schema = "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary"
    return docs.join(pieces, "doc_id", "left").mapInArrow(_cut, schema)
