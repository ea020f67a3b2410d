"""Exported files read back as the very rows that were written; every other row is set aside."""

from __future__ import annotations

import os

import pytest

from reelstat.plans.export import export_catalogue
from reelstat.schemas import TSV_FILES
from reelstat.sources.tables import STORED_ORDER, read_table
from reelstat.sources.text_files import read_delivery
from reelstat.sources.tsv import load_file


def _fits(row, spec) -> bool:
    """Whether the format has a line for a row, case by case."""
    for value, field in zip(row, spec.schema.fields):
        if isinstance(value, list):
            last = field.name == spec.columns[-1]
            if any(v is None or v.count(",") or set(v) & set("\t\r\n") for v in value) or value[-1:] == [""] and (len(value) > 1 or last):
                return False
            if value == ["\\N"]:
                return False
        elif value is None:
            if field.name in spec.required:
                return False
        elif isinstance(value, str) and (set(value) & set("\t\r\n") or value == "\\N"):
            return False
    return True


def _check(spark, folder, out):
    counts = {r.file: (r.written_rows, r.rejected_rows) for r in export_catalogue(spark, folder, out).collect()}
    for spec in TSV_FILES.values():
        stored = [tuple(r)[: len(spec.columns)] for r in read_table(spark, folder, spec.table, stored_order=True).select(
            *spec.columns, *STORED_ORDER).orderBy(*STORED_ORDER).collect()]
        lines = read_delivery(spark, os.path.join(out, spec.file))
        back = [tuple(r)[1:] for r in load_file(lines, spec.file, strict=True).orderBy("line_no").collect()]
        fitting = [r for r in stored if _fits(r, spec)]
        assert back == fitting
        aside = spark.read.parquet(os.path.join(out, "quarantine", f"{spec.table}.parquet")).collect()
        assert sorted(map(repr, map(tuple, aside))) == sorted(repr(r) for r in stored if not _fits(r, spec))
        assert counts[spec.file] == (len(fitting), len(stored) - len(fitting))


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_export_of_a_catalogue(spark, request, scratch, tables):
    _check(spark, request.getfixturevalue(tables), os.path.join(scratch, "out"))


def test_export_of_rows_that_look_like_markup(spark, scratch):
    lists = [None, [], [""], ["", ""], ["a", ""], ["", "a"], ["a,b"], ["\\N"], ["\\N", "a"], [None], ["a", None], [" a "], ["a\tb"], ["\r"]]
    texts = [None, "", "\\N", " \\N", '"', "a\tb", "a\nb", "a\rb", "\t", "a\\tb", "é😀", "Ünï,code"]
    data = {
        "title_basics": [(f"tt{i}{j}", "movie", t, t, 0, 1999, None, -5, v) for i, t in enumerate(texts) for j, v in enumerate(lists)],
        "title_ratings": [("tt1", 7.1, 5), ("", 1e10, -1), ("\\N", 1.0, 1), ("tt2", 1.17e-38, 2**31 - 1)],
        "title_crew": [(t, a, b) for t in ("tt1", "", None) for a in lists for b in lists],
        "name_basics": [("nm1", t, None, 1, a, b) for t in texts[:4] for a in lists for b in lists],
    }
    for spec in TSV_FILES.values():
        spark.createDataFrame(data[spec.table], ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spec.schema.fields)
                              ).write.parquet(os.path.join(scratch, f"{spec.table}.parquet"))
    _check(spark, scratch, os.path.join(scratch, "out"))


def test_counts_of_an_export_need_no_table_again(spark, sf001, scratch):
    kept = spark.sparkContext._jsc.getPersistentRDDs
    before = kept().size()
    counts = export_catalogue(spark, sf001, os.path.join(scratch, "out"))
    assert "FileScan" not in counts._jdf.queryExecution().executedPlan().toString()
    assert kept().size() == before
