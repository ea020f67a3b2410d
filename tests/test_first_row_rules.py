"""Jobs whose answer depends on stored row order, checked against plain Python loops.

The loops read each Parquet file in order with pyarrow, so "first" means the
first row in the file, exactly what the jobs derive from Spark's file metadata.
"""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from reelstat.plans import catalogue_jobs, operator_jobs
from tests.conftest import canon


def _rows(folder, table):
    return pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()


def _first_by_id(rows, key="tconst"):
    first = {}
    for r in rows:
        first.setdefault(r[key], r)
    return first


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def _got(df):
    return [tuple(r) for r in df.collect()]


def test_first_row_per_key(spark, folder):
    titles = _rows(folder, "title_basics")
    expected = [tuple(r.values()) for r in _first_by_id(titles).values()]
    got = _got(operator_jobs.first_row_per_key(spark, folder))
    assert canon(got) == canon(expected)


def test_lookup_title_attributes(spark, folder):
    first = _first_by_id(_rows(folder, "title_basics"))
    expected = []
    for p in _rows(folder, "name_basics"):
        for t in p["knownForTitles"] or []:
            hit = first.get(t)
            expected.append((p["nconst"], t, hit and hit["primaryTitle"], hit and hit["startYear"]))
    got = _got(operator_jobs.lookup_title_attributes(spark, folder))
    assert canon(got) == canon(expected)


def test_count_qualified_titles(spark, folder):
    first = _first_by_id(_rows(folder, "title_basics"))
    expected = []
    for p in _rows(folder, "name_basics"):
        if p["primaryName"] is None or p["knownForTitles"] is None:
            continue
        n = 0
        for t in p["knownForTitles"]:
            year = first[t]["startYear"] if t in first else None
            n += year is not None and 2010 <= year <= 2021
        expected.append((p["nconst"], p["primaryName"], n))
    got = _got(catalogue_jobs.count_qualified_titles(spark, folder))
    assert canon(got) == canon(expected)


def _movie(r, lo, hi):
    y = r["startYear"]
    return r["titleType"] == "movie" and r["primaryTitle"] is not None and y is not None and lo <= y <= hi


def test_acclaimed_titles_list_semantics(spark, folder):
    titles, ratings = _rows(folder, "title_basics"), _rows(folder, "title_ratings")
    a = Counter(r["tconst"] for r in titles if _movie(r, 1990, 2018))
    b = Counter(r["tconst"] for r in ratings
                if r["averageRating"] >= 7.5 and r["numVotes"] >= 500000)
    named = _first_by_id([r for r in titles if _movie(r, -10**9, 10**9)])
    expected = []
    for t in a:
        expected += [(named[t]["primaryTitle"],)] * min(a[t], b.get(t, 0))
    got = _got(catalogue_jobs.acclaimed_titles_list_semantics(spark, folder))
    assert canon(got) == canon(expected)


def _better(a, b):
    """Whether candidate a (rating, title) beats b: higher rating, then smaller UTF-8 title."""
    if a[0] != b[0]:
        if math.isnan(a[0]):
            return True
        if math.isnan(b[0]):
            return False
        return a[0] > b[0]
    return a[1].encode() < b[1].encode()


def test_top_title_by_decade_genre_list_semantics(spark, folder):
    titles, ratings = _rows(folder, "title_basics"), _rows(folder, "title_ratings")
    first_rating = {t: r["averageRating"] for t, r in _first_by_id(ratings).items()}
    qualifying = [r for r in titles if _movie(r, 1900, 1999) and r["genres"] is not None
                  and r["tconst"] in first_rating]
    first_title = {t: r["primaryTitle"] for t, r in _first_by_id(qualifying).items()}
    best: dict = {}
    for r in qualifying:
        decade = (r["startYear"] - 1900) // 10
        cand = (first_rating[r["tconst"]], first_title[r["tconst"]])
        for g in r["genres"]:
            key = (decade, g)
            if key not in best or _better(cand, best[key]):
                best[key] = cand
    expected = sorted(((d, g, c[1]) for (d, g), c in best.items()),
                      key=lambda x: (x[0], x[1].encode() if x[1] is not None else b""))
    got = _got(catalogue_jobs.top_title_by_decade_genre_list_semantics(spark, folder))
    assert got == expected


def test_group_nested(spark, folder):
    titles, ratings = _rows(folder, "title_basics"), _rows(folder, "title_ratings")
    rated = {r["tconst"] for r in ratings}
    index: dict = defaultdict(lambda: defaultdict(list))
    for r in titles:
        if _movie(r, 1900, 1999) and r["genres"] is not None and r["tconst"] in rated:
            for g in r["genres"]:
                if g is not None:
                    index[(r["startYear"] - 1900) // 10][g].append(r["tconst"])
    expected = {d: {g: sorted(v, key=str.encode) for g, v in m.items()} for d, m in index.items()}
    got = {r.decade: {k: list(v) for k, v in r.genre_titles.items()}
           for r in operator_jobs.group_nested(spark, folder).collect()}
    assert got == expected
