"""Benchmark passages in documents, found by spaced seeds.

A seed is the hash of five words in a window of six; the mask leaves one out, so a
passage is still found if that word was replaced. If at most a fifth of 12 words or
more was replaced, wherever that is, some window has at most one of them.
Seeds of the documents are joined to those of the benchmark. Around each hit, the
document and the benchmark text are then compared word by word, which decides
how far the overlap goes and whether it counts.

Almost no window of a document has a benchmark seed. A bitmap of fixed size,
made of all benchmark seeds, therefore sieves them before the join; it never
misses one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.llm.hashing import mix, word_hashes

#: 1: the word counts, 0: any word may stand there.
MASKS = ("101111", "110111", "111011", "111101", "111110")
SPAN = len(MASKS[0])
# Bits of the sieve (2 MB), in blocks of the size that Spark's bitmap functions use.
SIEVE_BITS, BLOCK_BITS = 1 << 24, 1 << 15
# An overlap has at least this many words, and at least four fifths of them are the same.
SHORTEST, MISMATCH = 12, 4
_WORD_BYTES = bytes(i if i > 127 or chr(i).isalnum() else 32 for i in range(256))
_FACTORS = mix(np.arange(1, SPAN + 1, dtype=np.uint64)) | np.uint64(1)


def words(text: str | None) -> np.ndarray:
    """Hashes of a text's words in lower case, without ASCII punctuation; none for a null text."""
    return word_hashes((text or "").lower().encode("utf-8", "replace").translate(_WORD_BYTES).split())


def seeds(hashes: np.ndarray) -> np.ndarray:
    """One row of seeds per mask, for each window of six words; none for a shorter text."""
    n = max(0, len(hashes) - SPAN + 1)
    parts = [hashes[i : i + n] * f for i, f in enumerate(_FACTORS)]
    every = sum(parts)
    return np.stack([mix(every - sum(p for p, c in zip(parts, m) if c == "0") + np.uint64(k)) for k, m in enumerate(MASKS)])


def _seed_rows(df: DataFrame, key: str, sieve: np.ndarray | None = None) -> DataFrame:
    """(key, at, seed) for the windows of each text, of those that the sieve lets through."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key_value, text in zip(batch.column(0), batch.column(1)):
                found = seeds(words(text.as_py()))
                if sieve is None:
                    at = np.tile(np.arange(found.shape[1]), len(MASKS))
                    found = found.ravel()
                else:
                    slot = found % np.uint64(SIEVE_BITS)
                    row, at = np.nonzero(sieve[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1)
                    found = found[row, at]
                if len(at):
                    keys = pa.repeat(key_value, len(at))
                    yield pa.RecordBatch.from_arrays(
                        [keys, pa.array(at, pa.int32()), pa.array(found.view(np.int64))], [key, "at", "seed"])

    return df.select(F.col(key).cast("long"), "text").mapInArrow(find, f"{key} long, at int, seed long")


def _sieve(seed_rows: DataFrame) -> np.ndarray:
    """A bitmap of the slots that seeds fall into."""
    slot = F.pmod("seed", F.lit(SIEVE_BITS)) + 1
    blocks = seed_rows.groupBy(F.bitmap_bucket_number(slot).alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    out = np.zeros((SIEVE_BITS // BLOCK_BITS, BLOCK_BITS // 8), np.uint8)
    for block, bits in blocks.collect():  # 512 blocks at most
        out[block - 1] = np.frombuffer(bits, np.uint8)
    return out.ravel()


def overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Passages that documents (doc_id, text) share with benchmark items (item_id, text).

    One row per overlap: doc_id, item_id, doc_start, item_start, words and same_words; positions
    count words, from 0. An overlap has at least 12 words, four fifths of them equal, starts and ends
    with equal words and is as long as that allows, so two overlaps may share words. Texts under 12 words, nulls
    included, overlap with nothing. Rows without an id are left out, as nobody could tell which
    they are. Rows that repeat an id are compared one by one, and each distinct overlap is
    returned once.
    """
    docs, items = (df.select(key, "text").where(F.col(key).isNotNull() & F.col("text").isNotNull())
                   for df, key in ((docs, "doc_id"), (benchmark, "item_id")))
    known = _seed_rows(items, "item_id")
    hits = _seed_rows(docs, "doc_id", _sieve(known))
    placed = hits.join(known.withColumnRenamed("at", "item_at"), "seed").groupBy("doc_id", "item_id").agg(
        F.collect_set(F.col("at") - F.col("item_at")).alias("shifts"))
    items = items.select("item_id", F.col("text").alias("item"))
    by_doc = placed.join(items, "item_id").groupBy("doc_id").agg(
        F.collect_list(F.struct("item_id", "shifts", "item")).alias("placed"))
    return docs.join(by_doc, "doc_id").select("doc_id", "text", "placed").mapInArrow(
        _verify, "doc_id long, item_id long, doc_start int, item_start int, words int, same_words int").distinct()


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("doc_start", pa.int32()),
                        ("item_start", pa.int32()), ("words", pa.int32()), ("same_words", pa.int32())])
    for batch in batches:
        found = []
        for doc_id, text, placed in zip(*(c.to_pylist() for c in batch.columns)):
            own = words(text)
            for p in placed:
                item = words(p["item"])
                found += [(doc_id, p["item_id"], *o) for shift in p["shifts"] for o in shared_passages(own, item, shift)]
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, f)) for f in found], schema=schema)


def shared_passages(doc: np.ndarray, item: np.ndarray, shift: int) -> list[tuple[int, int, int, int]]:
    """(doc_start, item_start, words, same words) of every overlap if the item is laid over the document
    at ``shift``, but for those that lie within a longer one."""
    first, last = max(0, -shift), min(len(item), len(doc) - shift)
    if last - first < SHORTEST:
        return []
    same = item[first:last] == doc[first + shift : last + shift]
    starts = np.flatnonzero(same)
    # Enough words from i to j are equal if sums[j] >= sums[i].
    sums = np.concatenate(([0], np.cumsum(np.where(same, 1, -MISMATCH))))
    # The largest sum from each place on never rises, so the last place with a sum can be searched.
    ahead = np.maximum.accumulate(sums[::-1])
    ends = len(sums) - 1 - np.searchsorted(ahead, sums[starts])
    # Back to the last equal word.
    ends = np.maximum.accumulate(np.where(same, np.arange(1, len(sums)), 0))[ends - 1]
    longest = ends > np.concatenate(([0], np.maximum.accumulate(ends)[:-1])) if len(ends) else ends > 0
    return [(first + i + shift, first + i, j - i, int(same[i:j].sum()))
            for i, j in zip(starts[longest].tolist(), ends[longest].tolist()) if j - i >= SHORTEST]
