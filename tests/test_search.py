"""Ranked search, against scores computed for every document."""

from __future__ import annotations

import math
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from reelstat.plans import search, search_jobs
from tests.conftest import canon


def expected(docs: list[tuple], searches: list[tuple], k: int = 10) -> list[tuple]:
    found = [(i, Counter(search.words(t))) for i, t in docs]
    found = [(i, c) for i, c in found if c]
    mean = sum(c.total() for _, c in found) / max(1, len(found))
    holders = Counter(w for _, c in found for w in c)
    out = []
    for item, text in searches:
        scored = []
        for i, c in found:
            shared = sorted(w for w in set(search.words(text)) if w in c)
            score = sum(math.log(1 + (len(found) - holders[w] + 0.5) / (holders[w] + 0.5)) * 2.2 * c[w]
                        / (c[w] + 1.2 * (0.25 + 0.75 * c.total() / mean)) for w in shared)
            scored += [(-round(score, 6), i)] if shared else []
        out += [(item, r, i, -s) for r, (s, i) in enumerate(sorted(scored)[:k], 1)]
    return out


def test_search_over_tables(spark, sf001):
    docs, items = (pq.read_table(os.path.join(sf001, f"{t}.parquet")).to_pylist() for t in ("documents", "benchmark"))
    want = expected([(r["doc_id"], r["text"]) for r in docs], [(r["item_id"], r["text"]) for r in items])
    assert canon(map(tuple, search_jobs.search_documents(spark, sf001).collect())) == canon(want)


@pytest.mark.parametrize("per_pass", [500, 2])
def test_search_of_odd_texts(spark, monkeypatch, per_pass):
    monkeypatch.setattr(search, "SEARCHES_PER_PASS", per_pass)
    docs = [(1, "The Cat sat"), (2, "the cat"), (3, "THE CAT"), (4, None), (5, ""), (6, "  ,.!"), (7, "naïve 漢字 x2 " * 50), (8, "dog")]
    searches = [(1, "cat, cat THE!"), (2, "漢字"), (3, "unknown"), (4, None), (5, "Dog x2"), (6, "")]
    found = search.search_documents(spark.createDataFrame(docs, "doc_id long, text string"),
                                    spark.createDataFrame(searches, "item_id long, text string"), k=2)
    assert canon(map(tuple, found.collect())) == canon(expected(docs, searches, 2))
