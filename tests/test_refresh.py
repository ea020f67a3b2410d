"""Follow-up deliveries: text cut into lines, refreshed tables, and the sorted report."""

from __future__ import annotations

import os
import re

import pytest

from reelstat.plans import catalogue_jobs
from reelstat.plans.refresh import refresh_catalogue
from reelstat.schemas import TSV_FILES, TSV_LINES
from reelstat.sources import tsv
from reelstat.sources.tables import read_table
from reelstat.sources.text_files import read_delivery, split_text
from tests.conftest import canon


def test_text_is_cut_at_every_kind_of_line_end(spark):
    texts = ["a\n", "b\r\n", "c\r", "d", "\n", "e\n\nf\r\ng\rh", "i\n\n", "\r\n\r"]
    rows = split_text(spark.createDataFrame([("f", i, t) for i, t in enumerate(texts)], "file string, line_no long, text string"))
    found: dict = {}
    for r in sorted(rows.collect()):
        found.setdefault(r.line_no, []).append(r.line)
    assert list(found.values()) == [["a"], ["b"], ["c"], ["d"], [""], ["e", "", "f", "g", "h"], ["i", ""], ["", ""]]


def test_a_file_spread_over_a_folder_is_numbered_through(spark, scratch):
    folder = os.path.join(scratch, "title.crew.tsv")
    os.makedirs(folder)
    for name, text in (("part-00001.txt", "c\r\n\r\nd"), ("part-00000.txt", "a\nb\r\n"), ("part-00002.txt", "e\n")):
        with open(os.path.join(folder, name), "w", newline="") as out:
            out.write(text)
    rows = sorted(tuple(r) for r in read_delivery(spark, folder).collect())
    assert rows == [("title.crew.tsv", i, t) for i, t in enumerate(["a", "b", "c", "", "d", "e"], start=1)]


def _delivered(spark, lines, spec):
    """The first valid row of each id, in plain Python."""
    ordered = sorted((r for r in lines if r.file == spec.file), key=lambda r: (r.line_no, r.place))
    numbered = spark.createDataFrame([(r.file, i, r.line) for i, r in enumerate(ordered)], TSV_LINES)
    found: dict = {}
    for r in sorted(tsv.load_file(numbered, spec.file).collect(), key=lambda r: r.line_no):
        found.setdefault(r[1], tuple(r)[1:])
    return found


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_refresh_replaces_delivered_ids_and_leaves_the_others(spark, request, scratch, tables):
    folder, out = request.getfixturevalue(tables), os.path.join(scratch, "new")
    texts = split_text(read_table(spark, folder, "delivery_text"))
    changes = canon(map(tuple, refresh_catalogue(folder, texts, out).collect()))
    expected, lines = [], texts.collect()
    for spec in TSV_FILES.values():
        new, old = _delivered(spark, lines, spec), {}
        stored = [tuple(r) for r in read_table(spark, folder, spec.table).select(*spec.columns).collect()]
        for r in stored:
            old.setdefault(r[0], []).append(r)
        expected += [(spec.table, i, "added" if i not in old else "unchanged" if set(map(repr, old[i])) == {repr(r)}
                      else "changed") for i, r in new.items()]
        written = read_table(spark, out, spec.table)
        assert written.columns == spec.columns
        kept = [r for r in stored if r[0] not in new]
        rows = [tuple(r) for r in written.collect()]
        assert canon(rows) == canon([*kept, *new.values()])
        assert [r for r in rows if r[0] not in new] == kept  # in their stored order
    assert changes == canon(expected)
    again = refresh_catalogue(out, texts, os.path.join(scratch, "again"))
    assert {r.change for r in again.select("change").distinct().collect()} == {"unchanged"}


def test_report_layout_is_sorted_and_complete(spark, sf001, scratch):
    rows = [tuple(r) for r in catalogue_jobs.catalogue_report_layout(spark, sf001).collect()]
    lines = [(r.file, r.line_no, line) for r in read_table(spark, sf001, "delivery_text").collect()
             for line in re.split("\r\n|\n|\r", re.sub("(\r\n|\n|\r)\\Z", "", r.text))]
    report = catalogue_jobs.report_from_lines(spark.createDataFrame(lines, TSV_LINES), os.path.join(scratch, "t"))
    expected = [(catalogue_jobs.QUESTIONS.index(r.report) + 1, r.decade, r.genre, r.title or r.name, r.avg_runtime,
                 r.min_runtime, r.max_runtime, r.title_count) for r in report.collect()]
    assert canon(rows) == canon(expected)
    keys = [tuple((v is not None, v.encode() if isinstance(v, str) else v or 0) for v in (*r[:4], r[7])) for r in rows]
    assert keys == sorted(keys)
