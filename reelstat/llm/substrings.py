"""Removing passages of 50 or more words that an earlier document has too.

Almost all windows of 50 words are unique. A count-min sketch finds out which are
not, so only those are grouped exactly:

1. Each window stands for its smallest 25-word hash. Equal windows share it, and
   neighbours mostly do too, so a text has few. Every partition counts in a sketch
   how many documents have each; merged, the sketches never count too little.
2. Windows whose estimate is over one are grouped exactly, by 128-bit hashes. A
   task first settles those that it has seen in an earlier document itself, and
   sends on only the first document of each window, so a passage that very many
   documents share sends one row per task.
3. Each document drops the words that its repeated windows cover.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstat.llm.hashing import mix, run_hashes, sliding_min, word_hashes

WINDOW, ANCHOR = 50, 25
# Rows and counters per row of the sketch; it is merged in segments.
DEPTH, WIDTH, SEGMENT = 2, 1 << 25, 1 << 18
# Windows that a task holds at a time to settle them among themselves.
HELD_WINDOWS = 2_000_000
_LARGEST_ID = (1 << 63) - 1


def _anchors(hashes: np.ndarray) -> np.ndarray:
    """For each window, the smallest hash of 25 consecutive words in it."""
    return sliding_min(run_hashes(hashes, ANCHOR), WINDOW - ANCHOR + 1)


def _slots(anchors: np.ndarray) -> list[np.ndarray]:
    return [(mix(anchors + np.uint64(k)) % np.uint64(WIDTH)).astype(np.int64) for k in range(DEPTH)]


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the documents of each anchor; counters stop at 2, as more makes no difference."""
    counts = np.zeros((DEPTH, WIDTH), np.uint8)
    for batch in batches:
        for text in batch.column(0):
            anchors = _anchors(word_hashes((text.as_py() or "").encode("utf-8", "replace").split()))
            if len(anchors):
                anchors = anchors[np.concatenate(([True], anchors[1:] != anchors[:-1]))]
                for row, slot in zip(counts, _slots(anchors)):
                    row[slot] = np.minimum(row[slot] + 1, 2)  # once per document, however often a slot comes
    pack = zstandard.ZstdCompressor(level=1)
    for k, segment in enumerate(counts.reshape(-1, SEGMENT)):
        if segment.any():
            yield pa.RecordBatch.from_pydict({"segment": pa.array([k], pa.int32()), "counts": [pack.compress(segment.tobytes())]})


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the counters of each segment, whose rows follow one another; keep one bit: more than 1."""
    unpack = zstandard.ZstdDecompressor()
    now, total = None, None
    for batch in batches:
        for segment, counts in zip(*(c.to_pylist() for c in batch.columns)):
            if segment != now:
                if now is not None:
                    yield _bits(now, total)
                now, total = segment, np.zeros(SEGMENT, np.uint8)
            total = np.minimum(total + np.frombuffer(unpack.decompress(counts), np.uint8), 2)
    if now is not None:
        yield _bits(now, total)


def _bits(segment: int, total: np.ndarray) -> pa.RecordBatch:
    bits = np.packbits(total > 1, bitorder="little").tobytes()
    return pa.RecordBatch.from_pydict({"segment": pa.array([segment], pa.int32()), "bits": [bits]})


def repeated_slots(docs: DataFrame) -> np.ndarray:
    """For each counter of the merged sketch, one bit: more than one document. 8 MB, whatever the input."""
    parts = docs.select("text").mapInArrow(_sketch, "segment int, counts binary")
    merged = parts.repartition("segment").sortWithinPartitions("segment").mapInArrow(_merge, "segment int, bits binary")
    out = np.zeros((DEPTH * WIDTH // SEGMENT, SEGMENT // 8), np.uint8)
    for segment, bits in merged.toLocalIterator():
        out[segment] = np.frombuffer(bits, np.uint8)
    return out.reshape(DEPTH, -1)


def _repeated(bits: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Whether more than one document may have each window."""
    hit = np.ones(len(anchors), bool)
    for row, slot in zip(bits, _slots(anchors)):
        hit &= (row[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)
    return hit


_FOUND = pa.schema([("doc", pa.int64()), ("text_key", pa.int64()), ("at", pa.int32()), ("words", pa.int32()),
                    ("high", pa.int64()), ("low", pa.int64())])


def _candidates(bits_of, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows to group (high and low are their hash), and stretches found repeated (high is null)."""
    bits, held, count = bits_of.value, [], 0
    for batch in batches:
        for doc, key, text in zip(*(c.to_pylist() for c in batch.columns[:2]), batch.column(2)):
            hashes = word_hashes((text.as_py() or "").encode("utf-8", "replace").split())
            if len(hashes) < WINDOW:
                continue
            at = np.flatnonzero(_repeated(bits, _anchors(hashes)))
            if len(at):
                high, low = (run_hashes(hashes, WINDOW, k)[at].view(np.int64) for k in (0, 1))
                held.append(np.stack([np.full(len(at), doc), np.full(len(at), key), at, high, low]))
                count += len(at)
            if count >= HELD_WINDOWS:
                yield from _settled(np.concatenate(held, axis=1))
                held, count = [], 0
    if held:
        yield from _settled(np.concatenate(held, axis=1))


def _settled(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Of each window, keep the rows of the smallest document; the others are repeats for certain."""
    rows = rows[:, np.lexsort((rows[0], rows[4], rows[3]))]
    fresh = np.concatenate(([True], (rows[3:, 1:] != rows[3:, :-1]).any(0)))
    first = rows[0] == rows[0][np.maximum.accumulate(np.where(fresh, np.arange(len(fresh)), 0))]
    doc, key, at, high, low = rows[:, first]
    yield _rows(doc, key, at, np.full(len(at), WINDOW), pa.array(high), pa.array(low))
    doc, key, at = (rest := rows[:3, ~first])[:, np.lexsort((rest[2], rest[1], rest[0]))]
    if len(at):
        # Windows that start next to each other form one stretch.
        begin = np.flatnonzero(np.concatenate(([True], (doc[1:] != doc[:-1]) | (key[1:] != key[:-1]) | (at[1:] > at[:-1] + 1))))
        end = np.append(begin[1:], len(at)) - 1
        none = pa.nulls(len(begin), pa.int64())
        yield _rows(doc[begin], key[begin], at[begin], at[end] - at[begin] + WINDOW, none, none)


def _rows(doc, key, at, words, high, low) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(doc), pa.array(key), pa.array(at.astype(np.int32)),
                                       pa.array(words.astype(np.int32)), high, low], schema=_FOUND)


_RESULT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())])


def _drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for doc_id, text, stretches in zip(*(c.to_pylist() for c in batch.columns)):
            words = (text or "").encode("utf-8", "replace").split()
            kept = np.ones(len(words), bool)
            for s in stretches or ():
                kept[s["at"] : s["at"] + s["words"]] = False
            left = [words[i] for i in np.flatnonzero(kept)] if stretches else words
            out.append((doc_id, len(words), len(words) - len(left), b" ".join(left).decode()))
        columns = zip(*out) if out else [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _RESULT)], schema=_RESULT)


def without_repeats(docs: DataFrame) -> DataFrame:
    """Each document without the words that are covered by a window of 50 words which also starts in
    a document with a smaller doc_id.

    Columns: doc_id, n_words, n_removed and kept (the words left, joined by one space). Words are
    parted by ASCII white space. Windows are judged on the input, not on what is left. A null text
    has no words. A null doc_id counts as larger than all others; rows that share an id are each
    judged by their own text, and not against each other.
    """
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(_LARGEST_ID)).alias("doc")
    own = docs.select("doc_id", doc, F.xxhash64("text").alias("text_key"), "text")
    bits = docs.sparkSession.sparkContext.broadcast(repeated_slots(docs))
    found = own.select("doc", "text_key", "text").mapInArrow(
        lambda batches: _candidates(bits, batches), "doc long, text_key long, at int, words int, high long, low long")
    # Stretches settled by a task go straight on: each is in a group of its own, of which it isn't the first.
    group = [F.col("high"), F.col("low"), F.when(F.col("high").isNull(), F.struct("doc", "text_key", "at"))]
    first = F.min("doc").over(Window.partitionBy(*group))
    repeats = found.withColumn("first", first).where("high is null or doc > first")
    by_doc = repeats.groupBy("doc", "text_key").agg(F.collect_list(F.struct("at", "words")).alias("stretches"))
    return own.join(by_doc, ["doc", "text_key"], "left").select(
        F.col("doc_id").cast("long"), "text", "stretches").mapInArrow(
        _drop, "doc_id long, n_words long, n_removed long, kept string")
