"""Ranked full-text search of many texts at once, with exact scores.

Searches go over the documents in groups of limited size. For each, one pass counts
in how many documents its words occur, and a second scores every document and
keeps the best ones of each search per task. So neither texts nor the pairs of
searches and documents that share a word are ever shuffled, however common the word.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Searches that are answered in one pass over the documents.
SEARCHES_PER_PASS = 500
SATURATION, LENGTH_SHARE = 1.2, 0.75
_WORD = regex.compile(r"[\p{L}\p{M}\p{N}]+")
# Slots of the totals, which are counted together with the words.
_DOCUMENTS, _WORDS = -1, -2


def words(text: str | None) -> list[str]:
    """Runs of letters, marks and numbers, in lower case; a null text has none."""
    return _WORD.findall((text or "").lower())


def search_documents(docs: DataFrame, searches: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents (doc_id, text) that match each search (item_id, text) best, by BM25.

    Columns: item_id, rank (from 1, ties by smaller doc_id), doc_id, score (rounded to 6 decimals).
    Documents that share no word with a search are not listed for it; those without any word take no
    part. Searches without a word, or with none that occurs, have no row.
    """
    groups = max(1, -(-searches.count() // SEARCHES_PER_PASS))
    group = F.pmod(F.xxhash64("item_id", "text"), F.lit(groups))
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null and text is not null")
    found = [_one_pass(docs, searches.where(group == g).select("item_id", "text").collect(), k) for g in range(groups)]
    best = Window.partitionBy("search", "item_id").orderBy(F.desc("score"), "doc_id")
    return reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(best)).where(
        F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def _one_pass(docs: DataFrame, searches: list, k: int) -> DataFrame:
    """(search, item_id, doc_id, score) of the best documents of each task."""
    wanted = [sorted(set(words(s.text))) for s in searches]
    slot = {w: i for i, w in enumerate(dict.fromkeys(w for ws in wanted for w in ws))}
    holders, totals = _holders(docs, slot)
    number, mean = totals[_DOCUMENTS], totals[_WORDS] / max(1, totals[_DOCUMENTS])
    rarity = np.log(1 + (number - holders + 0.5) / (holders + 0.5))
    # The searches that have each word, one after the other.
    having = [[] for _ in slot]
    for i, ws in enumerate(wanted):
        for w in ws:
            having[slot[w]].append(i)
    sizes = np.array([len(h) for h in having], int)
    starts, flat = np.cumsum(sizes) - sizes, np.array([i for h in having for i in h], int)
    items = [s.item_id for s in searches]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list] = [[] for _ in items]
        least = np.zeros(len(items))
        for batch in batches:
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                found = words(text)
                counts = Counter(s for w in found if (s := slot.get(w)) is not None)
                if not counts:
                    continue
                at = np.array(sorted(counts))
                f = np.array([counts[s] for s in at.tolist()], float)
                part = rarity[at] * (SATURATION + 1) * f / (f + SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * len(found) / mean))
                n = sizes[at]
                place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(starts[at], n)
                scores = np.round(np.bincount(flat[place], np.repeat(part, n), len(items)), 6)
                shared = np.zeros(len(items), bool)
                shared[flat[place]] = True
                for i in np.flatnonzero(shared & (scores >= least)).tolist():
                    entry = (float(scores[i]), -doc_id)
                    if len(best[i]) < k:
                        heapq.heappush(best[i], entry)
                    else:
                        heapq.heappushpop(best[i], entry)
                        least[i] = best[i][0][0]
        rows = [(i, items[i], -d, s) for i, b in enumerate(best) for s, d in b]
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)

    schema = pa.schema([("search", pa.int32()), ("item_id", pa.int64()), ("doc_id", pa.int64()), ("score", pa.float64())])
    return docs.mapInArrow(score, "search int, item_id long, doc_id long, score double")


def _holders(docs: DataFrame, slot: dict[str, int]) -> tuple[np.ndarray, dict[int, int]]:
    """In how many documents each word occurs; also the number of documents with words, and of all words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                if has := words(text):
                    found.update(s for w in set(has) if (s := slot.get(w)) is not None)
                    found[_DOCUMENTS] += 1
                    found[_WORDS] += len(has)
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int32()), pa.array(list(found.values()), pa.int64())], ["slot", "n"])

    counted = docs.select("text").mapInArrow(count, "slot int, n long").groupBy("slot").agg(F.sum("n")).collect()
    found = dict(map(tuple, counted))  # one row per word of these searches
    return np.array([found.get(i, 0) for i in range(len(slot))], float), {t: found.get(t, 0) for t in (_DOCUMENTS, _WORDS)}
