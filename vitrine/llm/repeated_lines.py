"""Remove long lines and passages of several lines that already stand earlier in the corpus.

A long line is a chunk of its own. Short lines are cut into chunks where a
rolling hash over the last two line hashes meets a condition. A boundary depends
on the lines around it alone, so an insertion moves no boundary but its
neighbours, and copied passages fall into equal chunks wherever they stand.

A single short line or white space says too little to be a repeat by itself. It
is compared together with the chunk before it (the first one with the chunk
after it), so that it goes with the passage it belongs to.

Repeats within a document are found where it is cut. Across documents, only
hashes are counted at first; the text of a chunk travels when its hash recurs,
and the copies of one hash are compared byte by byte.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: One in so many places between lines is a boundary, and the lines a chunk has before the next one counts.
BOUNDARY, LEAST_LINES = 3, 2
#: A line of so many words, or of so many characters in writing without spaces, is a chunk of its own.
LONG_WORDS, LONG_CHARS = 10, 100


def _long(line: str) -> bool:
    return len(line) >= LONG_CHARS or len(line.split()) >= LONG_WORDS


def chunks(text: str) -> list[tuple[int, str]]:
    """(number of lines, text) of each chunk; joined by line breaks they give the text again."""
    found, lines, before = [], [], 0
    for line in text.split("\n"):
        alone = _long(line)
        if alone and lines:
            found.append((len(lines), "\n".join(lines)))
            lines = []
        lines.append(line)
        now = zlib.crc32(line.encode())
        # The hash rolls over this line and the one before it.
        if alone or len(lines) >= LEAST_LINES and zlib.crc32(before.to_bytes(4, "little"), now) % BOUNDARY == 0:
            found.append((len(lines), "\n".join(lines)))
            lines = []
        before = now
    return [*found, (len(lines), "\n".join(lines))] if lines else found


def compared(text: str) -> list[tuple[int, str, str]]:
    """(number of lines, text, passage that must stand earlier for the chunk to be a repeat) of each chunk."""
    parts, found = chunks(text), []
    for i, (n, chunk) in enumerate(parts):
        passage = chunk
        if not chunk.strip() or n < LEAST_LINES and not _long(chunk):
            passage = "\n".join(c for _, c in (parts[i - 1 : i + 1] if i else parts[:2]))
        found.append((n, chunk, passage))
    return found


def _passages(text: str | None) -> dict[str, bytes]:
    """The hash of each distinct passage that can be a repeat."""
    found = {passage for _, _, passage in compared(text or "") if passage.strip()}
    return {passage: hashlib.blake2b(passage.encode(), digest_size=16).digest() for passage in found}


def _hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = [list(_passages(text.as_py()).values()) for text in batch["text"]]
        ids = batch["doc_id"].take(pa.array([i for i, own in enumerate(hashes) for _ in own], pa.int64()))
        yield pa.RecordBatch.from_arrays([ids, pa.array([h for own in hashes for h in own], pa.binary())], ["doc_id", "hash"])


def _shared_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(hash, chunk) of the chunks whose hash other documents have too, each once a batch."""
    for batch in batches:
        found = set()
        for text, shared in zip(batch["text"], batch["shared"].to_pylist(), strict=True):
            if shared:
                shared = set(shared)
                found.update((h, chunk) for chunk, h in _passages(text.as_py()).items() if h in shared)
        rows = list(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array([h for h, _ in rows], pa.binary()), pa.array([chunk for _, chunk in rows], pa.string())], ["hash", "chunk"]
        )


def _keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        total, gone, texts = [], [], []
        for doc_id, text, repeated in zip(batch["doc_id"], batch["text"].to_pylist(), batch["repeated"].to_pylist(), strict=True):
            parts, removed, left, seen = compared(text or ""), 0, [], set()
            if repeated:
                repeated = set(repeated)
                seen = {chunk for chunk, h in _passages(text).items() if h in repeated}
            for n, chunk, passage in parts:
                if passage in seen:
                    removed += n
                    continue
                left.append(chunk)
                if doc_id.is_valid and passage.strip():
                    seen.add(passage)
            total.append(sum(n for n, _, _ in parts) if text else 0)
            gone.append(removed)
            texts.append("\n".join(left))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(total, pa.int64()), pa.array(gone, pa.int64()), pa.array(texts, pa.string())],
            ["doc_id", "n_lines", "n_removed", "text"],
        )


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """Remove each long line and each chunk of short lines that an earlier place of the corpus holds byte for byte.

    Takes (doc_id long, text) and any other columns. Earlier means a smaller
    doc_id, or an earlier chunk of the same document. Returns for each row:
    doc_id, n_lines, n_removed (lines) and text (what is left).

    A null text is empty and has no lines. A single short line and white space
    go only where they repeat together with their neighbour; a text of white
    space alone stays. Short lines at the edges of a repeated passage stay when
    their chunk reaches beyond it.
    Rows that repeat a doc_id are one document and don't repeat each other. Rows
    without a doc_id stay whole and are compared with nothing. Should different
    chunks ever share a 128-bit hash, the comparison finds them and they stay.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    hashes = docs.where("doc_id is not null").mapInArrow(_hashes, "doc_id long, hash binary")
    recurring = hashes.groupBy("hash").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).where("first_id < last_id")
    shared = hashes.join(recurring.select("hash", "first_id"), "hash").checkpoint()

    # Both joins below deal out the documents by id in the same way, so Spark shuffles their texts once.
    of_document = shared.groupBy("doc_id").agg(F.collect_set("hash").alias("shared"))
    texts = docs.join(of_document, "doc_id", "left").mapInArrow(_shared_texts, "hash binary, chunk string")
    unequal = texts.groupBy("hash").agg(F.min("chunk").alias("low"), F.max("chunk").alias("high")).where("low < high")
    later = shared.where("doc_id > first_id").join(unequal, "hash", "left_anti")
    repeated = later.groupBy("doc_id").agg(F.collect_set("hash").alias("repeated"))
    return docs.join(repeated, "doc_id", "left").mapInArrow(_keep, "doc_id long, n_lines long, n_removed long, text string")
