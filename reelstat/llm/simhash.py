"""SimHash near-duplicates: 64-bit fingerprints that link when few bits differ.

Links are found in four steps, none of which compares all pairs:

1. Fingerprints are reduced to distinct ones, each standing for its smallest id.
2. Cut into ``max_bits`` + 2 blocks, two fingerprints within ``max_bits`` bits agree
   on two blocks at least, so only those that share a pair of blocks meet.
3. Those that meet are compared by a table of their distances to 32 reference
   fingerprints. Distances to one reference differ by no more than the two
   fingerprints do, so a pair with a larger difference anywhere is discarded.
4. The survivors' own distance is computed. Only the links that hold a bucket
   together leave a task; groups then follow from all links.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstat.llm.links import groups
from reelstat.llm.tables import keep, splittable_join

SEED = 42
REFERENCES = np.random.default_rng(SEED).integers(0, 2**64, 32, np.uint64, endpoint=False)
# Fingerprints of one bucket that one task compares with each other; larger buckets are cut up.
BLOCK_ROWS = 2048
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: str | None, words: int) -> int:
    """SimHash of a text's shingles of ``words`` words, as an unsigned number.

    A-Z are lower-cased; words are parted by ASCII white space; repeated shingles count each
    time. A text with fewer words is one shingle; one without words has fingerprint 0. A bit is 1
    if it is set in over half of the shingles' hashes.
    """
    found = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    if not found:
        return 0
    n = max(1, len(found) - words + 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(found[i : i + words]), SEED) for i in range(n)),
                         np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 65536):
        ones += np.unpackbits(hashes[at : at + 65536].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n).view(np.uint64)[0])


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, bits): every document's fingerprint as a signed 64-bit value; a null text is empty."""

    @F.pandas_udf(T.LongType())
    def bits(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64))

    return docs.select("doc_id", bits("text").alias("bits"))


def near_duplicates(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per document: doc_id, bits, component_id.

    The component is the smallest doc_id that can be reached over links of at most ``max_bits``
    differing bits, itself included. Rows that repeat a doc_id each give a row and count as
    documents of that id. A row without doc_id links to nothing, but gets the component of
    documents with its very fingerprint, if there are any. An empty table gives no rows.
    """
    prints = keep(fingerprints(docs, words))
    distinct = keep(prints.where("doc_id is not null").groupBy("bits").agg(F.min("doc_id").alias("id")))
    found = groups(links(distinct, max_bits))
    named = distinct.join(found, distinct["id"] == found["node"], "left")
    named = named.select("bits", F.coalesce("group", "id").alias("component_id"))
    return splittable_join(prints, named, "bits", "left").select("doc_id", "bits", "component_id")


def links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between ids of distinct fingerprints (bits, id) that connect all within ``max_bits``."""
    keyed = distinct.select("id", "bits", F.explode(_shared_blocks("bits", max_bits)).alias("bucket"))
    sizes = keyed.groupBy("bucket").count().where("count > 1")
    met = splittable_join(keyed, sizes, "bucket")
    # A bucket in n parts gives a group of rows for each two parts: every pair still meets.
    parts = F.ceil(F.col("count") / F.lit(BLOCK_ROWS)).cast("int")
    met = met.withColumn("part", F.pmod(F.xxhash64("bits"), parts).cast("int"))
    met = met.withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    met = met.select("id", "bits", "bucket", F.least("part", "other").alias("p"), F.greatest("part", "other").alias("q"))
    met = met.repartition("bucket", "p", "q").sortWithinPartitions("bucket", "p", "q")
    return met.mapInArrow(lambda batches: _compare(batches, max_bits), "a long, b long").distinct()


def _shared_blocks(bits: str, max_bits: int):
    """One key for each two of the ``max_bits`` + 2 blocks: which blocks, and their bits."""
    bounds = np.linspace(0, 64, max_bits + 3).astype(int)
    masks = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(bounds, bounds[1:])]
    both = [x | y for x, y in combinations(masks, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in both]
    return F.array(*[F.xxhash64(F.lit(k), F.col(bits).bitwiseAND(F.lit(m))) for k, m in enumerate(signed)])


def _compare(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links within each group of rows (id, bits, bucket, p, q), which come group by group."""
    rest: pa.Table | None = None
    for batch in filter(len, batches):
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([rest, rows]) if rest else rows
        keys = np.stack([rows.column(c).to_numpy() for c in ("bucket", "p", "q")])
        last = int(np.argmax((keys == keys[:, -1:]).all(0)))  # the last group may go on
        yield _linked(rows.slice(0, last), keys[:, :last], max_bits)
        rest = rows.slice(last)
    if rest:
        yield _linked(rest, np.stack([rest.column(c).to_numpy() for c in ("bucket", "p", "q")]), max_bits)


def _linked(rows: pa.Table, keys: np.ndarray, max_bits: int) -> pa.RecordBatch:
    ids, bits = rows.column("id").to_numpy(), rows.column("bits").to_numpy().view(np.uint64)
    table = np.bitwise_count(bits[:, None] ^ REFERENCES).astype(np.int8)
    group = np.concatenate(([0], np.cumsum((keys[:, 1:] != keys[:, :-1]).any(0)))) if len(ids) else np.zeros(0, int)
    low = np.arange(len(ids))  # the smallest row known to be linked to each
    at, step = low[:-1], 1
    # Compare each row with the next of its group, then with the one after that, and so on.
    while len(at := at[at + step < len(ids)]) and len(at := at[group[at] == group[at + step]]):
        near = at
        for k in range(len(REFERENCES)):
            near = near[np.abs(table[near, k] - table[near + step, k]) <= max_bits]
        near = near[np.bitwise_count(bits[near] ^ bits[near + step]) <= max_bits]
        _merge(low, near, near + step)
        step += 1
    joined = np.flatnonzero(low != np.arange(len(low)))
    return pa.RecordBatch.from_arrays([pa.array(ids[joined]), pa.array(ids[low[joined]])], ["a", "b"])


def _merge(low: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Note in ``low`` that rows ``a`` and ``b`` are linked; afterwards every entry is a group's smallest row."""
    while len(a):
        x, y = low[a], low[b]
        differ = x != y
        if not differ.any():
            return
        a, b, x, y = a[differ], b[differ], x[differ], y[differ]
        np.minimum.at(low, np.maximum(x, y), np.minimum(x, y))
        while (low[low] != low).any():
            low[:] = low[low]
