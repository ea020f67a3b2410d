"""History of catalogue rows: periods without change, whatever order the versions come in."""

from __future__ import annotations

import itertools
import os
import random

import pytest

from reelstat.plans import delivery_jobs, history
from reelstat.schemas import TSV_FILES
from reelstat.sources import tsv
from reelstat.sources.tables import read_table
from reelstat.sources.text_files import split_text
from tests.conftest import canon

CREW = TSV_FILES["title.crew.tsv"]


def _periods(versions: list[dict]) -> list[tuple]:
    """(id, row, valid_from, valid_to) of versions that map ids to rows."""
    out = []
    for key in {k for v in versions for k in v}:
        states: list[tuple] = []
        for number, version in enumerate(versions):
            if key in version and (not states or states[-1][1] != version[key]):
                states.append((number, version[key]))
        ends = [n for n, _ in states[1:]] + [None]
        out += [(key, row, start, end) for (start, row), end in zip(states, ends)]
    return out


def test_versions_in_any_order_give_the_same_history(spark, scratch):
    rng = random.Random(4)
    values = [None, [], ["a"], ["a", "b"], ["b", "a"]]
    versions = [{f"tt{i}": (f"tt{i}", rng.choice(values), rng.choice(values[:2])) for i in range(40) if rng.random() < 0.7}
                for _ in range(3)]
    expected = canon((*row, start, end) for _, row, start, end in _periods(versions))
    for n, order in enumerate(itertools.permutations(range(3))):
        path = os.path.join(scratch, str(n))
        for version in order:
            rows = [(*row, 1) for row in versions[version].values()] + [("tt1", ["later"], None, 2)] * ("tt1" in versions[version])
            df = spark.createDataFrame(rows, "tconst string, directors array<string>, writers array<string>, at int")
            history.add_version(df, CREW, version, ("at",), path)
        found = history.history(spark.read.parquet(os.path.join(path, CREW.table)), CREW)
        assert canon(map(tuple, found.collect())) == expected


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_history_of_a_catalogue(spark, request, tables):
    folder, expected = request.getfixturevalue(tables), []
    for spec in TSV_FILES.values():
        stored = read_table(spark, folder, spec.table, stored_order=True).orderBy("stored_file", "stored_pos").select(*spec.columns)
        lines = tsv.load_file(read_table(spark, folder, "tsv_lines"), spec.file).orderBy("line_no").select(*spec.columns)
        late = tsv.load_file(split_text(read_table(spark, folder, "delivery_text")), spec.file, keep=("line_no", "place")).orderBy(
            "line_no", "place").select(*spec.columns)
        versions = [{r[0]: tuple(r) for r in reversed(df.collect())} for df in (stored, lines, late)]
        expected += [(spec.table, key, start, end) for key, _, start, end in _periods(versions)]
    assert canon(map(tuple, delivery_jobs.catalogue_history(spark, folder).collect())) == canon(expected)


@pytest.mark.parametrize("partitions", [("8", "8"), ("8", "5")])
def test_a_history_moves_no_rows_between_equal_buckets(spark, scratch, capsys, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    for version, number in enumerate(partitions):
        rows = [(f"tt{i}", [f"nm{i % 7 * version}"], None, 1) for i in range(300)]
        df = spark.createDataFrame(rows, "tconst string, directors array<string>, writers array<string>, at int")
        spark.conf.set("spark.sql.shuffle.partitions", number)
        try:
            history.add_version(df, CREW, version, ("at",), scratch)
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", before)
    with history.versions(spark, scratch, CREW) as said:
        found = history.history(said, CREW)
        found.explain()
        assert ("Exchange" in capsys.readouterr().out) == (len(set(partitions)) > 1)
        assert found.count() == 300 + sum(i % 7 > 0 for i in range(300))


@pytest.mark.parametrize("buckets", [("8", "8"), ("8", "5")])
def test_opening_the_versions_does_not_read_them_all(spark, scratch, buckets):
    context, before = spark.sparkContext, spark.conf.get("spark.sql.shuffle.partitions")
    rows = [(f"tt{i}", [], None, 1) for i in range(300)]
    for version, number in enumerate(buckets):
        spark.conf.set("spark.sql.shuffle.partitions", number)
        try:
            history.add_version(spark.createDataFrame(rows, "tconst string, directors array<string>, writers array<string>, at int"),
                                CREW, version, ("at",), scratch)
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", before)
    context.setJobGroup(scratch, "opening the versions")
    try:
        with history.versions(spark, scratch, CREW) as said:
            tracker = context.statusTracker()
            stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup(scratch) for s in tracker.getJobInfo(job).stageIds]
            assert {stage.numTasks for stage in stages} == {1}  # not a task for every few files
            assert said.count() == 600
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)


def test_history_of_nothing(spark, scratch):
    df = spark.createDataFrame([], "tconst string, directors array<string>, writers array<string>, at int")
    history.add_version(df, CREW, 0, ("at",), scratch)
    with history.versions(spark, scratch, CREW) as said:
        assert history.history(said, CREW).collect() == []
