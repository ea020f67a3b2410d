"""Batch ingestion, the TSV round trip of every table, and the one-run catalogue report."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from reelstat.plans import catalogue, catalogue_jobs
from reelstat.plans.ingest import ingest_catalogue, read_ingested
from reelstat.schemas import TSV_FILES
from reelstat.sources import tsv
from reelstat.sources.tables import read_table
from reelstat.sources.text_files import delivery_paths, read_delivery
from tests.conftest import canon
from tests.helpers import lines_df


def _to_lines(df, spec):
    """Render a typed table as delivered lines: null as the marker, lists comma-joined."""
    fields = []
    for f in spec.schema.fields:
        c = F.col(f.name)
        if f.dataType.typeName() == "array":
            c = F.array_join(c, ",")
        fields.append(F.coalesce(c.cast("string"), F.lit("\\N")))
    return df.select(
        F.lit(spec.file).alias("file"),
        F.monotonically_increasing_id().alias("line_no"),
        F.concat_ws("\t", *fields).alias("line"),
    )


@pytest.mark.parametrize("file", sorted(TSV_FILES))
def test_round_trip_through_tsv(spark, sf001, file):
    spec = TSV_FILES[file]
    table = read_table(spark, sf001, spec.table)
    # Lists that cannot survive comma joining unchanged: [] and [""] both render as
    # an empty field, and an element with a comma would split.
    clean = table
    for f in spec.schema.fields:
        if f.dataType.typeName() == "array":
            c = F.col(f.name)
            clean = clean.where(c.isNull() | ((F.size(c) > 0) & ~F.exists(c, lambda x: x.contains(",") | x.isNull()))
                                & ~((F.size(c) == 1) & (F.element_at(c, 1) == "")))
        elif f.dataType.typeName() == "string":
            clean = clean.where(F.col(f.name).isNull() | ~(F.col(f.name).contains("\t") | (F.col(f.name) == "\\N")))
    lines = _to_lines(clean, spec)
    loaded = tsv.load_file(lines, file).drop("line_no")
    # A trailing empty field would be dropped with its TAB; such rows must be rejected, not altered.
    assert canon([tuple(r) for r in loaded.collect()]) == canon(
        [tuple(r) for r in clean.where(_last_field_nonempty(spec)).collect()])


def _last_field_nonempty(spec):
    last = spec.schema.fields[-1]
    c = F.col(last.name)
    if last.dataType.typeName() == "array":
        return c.isNull() | (F.array_join(c, ",") != "")
    return c.isNull() | (c.cast("string") != "")


def test_ingest_writes_exactly_the_valid_lines_and_quarantine(spark, sf001, scratch):
    lines = read_table(spark, sf001, "tsv_lines")
    out = os.path.join(scratch, "ingest")
    counts = {r.file: (r.loaded_rows, r.rejected_rows) for r in ingest_catalogue(lines, out).collect()}
    per_file = {r.file: r["count"] for r in lines.groupBy("file").count().collect()}
    assert {f: sum(v) for f, v in counts.items()} == per_file
    for spec in TSV_FILES.values():
        written = read_ingested(spark, out, spec.table).drop("file")
        expected = tsv.load_file(lines, spec.file)
        assert canon([tuple(r) for r in written.collect()]) == canon([tuple(r) for r in expected.collect()])
        assert counts[spec.file][0] == written.count()
    quarantine = read_ingested(spark, out, "quarantine")
    assert canon([tuple(r) for r in quarantine.collect()]) == canon(
        [tuple(r) for r in tsv.tsv_line_errors(lines).collect()])


def test_strict_ingest_fails_without_writing(spark, scratch):
    lines = lines_df(spark, {"title.crew.tsv": ["t|a|b", "bad"]})
    out = os.path.join(scratch, "strict")
    with pytest.raises(ValueError):
        ingest_catalogue(lines, out, strict=True)
    assert not os.path.exists(out)
    ok = lines_df(spark, {"title.crew.tsv": ["t|a|b"]})
    assert [tuple(r) for r in ingest_catalogue(ok, out, strict=True).collect()] == [("title.crew.tsv", 1, 0)]


def test_written_tables_have_their_own_columns_only(spark, scratch):
    out = os.path.join(scratch, "some")
    ingest_catalogue(lines_df(spark, {"title.crew.tsv": ["t|a|b", "bad"]}), out)
    for spec in TSV_FILES.values():
        assert spark.read.parquet(os.path.join(out, spec.table)).columns == ["file", "line_no", *spec.columns]
    assert spark.read.parquet(os.path.join(out, "quarantine")).count() == 1


def test_an_empty_delivery_gives_empty_tables(spark, scratch):
    out = os.path.join(scratch, "none")
    assert ingest_catalogue(lines_df(spark, {}), out).count() == 0
    assert read_ingested(spark, out, "name_basics").count() == 0


def test_catalogue_report_holds_the_four_answers(spark, sf001):
    report = catalogue_jobs.catalogue_report(spark, sf001).cache()
    lines = read_table(spark, sf001, "tsv_lines")
    titles = tsv.load_title_basics(lines)
    ratings = tsv.load_title_ratings(lines)
    people = tsv.load_name_basics(lines)

    def section(name, cols):
        return canon([tuple(r) for r in report.where(F.col("report") == name).select(*cols).collect()])

    def rows(df):
        return canon([tuple(r) for r in df.collect()])

    assert section("genre_runtime_stats", ["avg_runtime", "min_runtime", "max_runtime", "genre"]) == rows(
        catalogue.genre_runtime_stats(titles))
    assert section("acclaimed_titles", ["title"]) == rows(catalogue.acclaimed_titles(titles, ratings))
    assert section("top_title_by_decade_genre", ["decade", "genre", "title"]) == rows(
        catalogue.top_title_by_decade_genre(titles, ratings))
    assert section("prolific_people", ["name", "title_count"]) == rows(catalogue.prolific_people(titles, people))
    report.unpersist()


def test_delivery_text_files_are_numbered_by_line(spark, sf001, scratch):
    lines = read_table(spark, sf001, "tsv_lines").orderBy("file", "line_no").collect()
    by_file: dict = {}
    for r in lines:
        by_file.setdefault(r.file, []).append(r.line)
    for name, texts in by_file.items():
        with open(os.path.join(scratch, name), "w", newline="") as out:
            out.write("\n".join(texts) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")  # several blocks per file
    try:
        got = read_delivery(spark, delivery_paths(scratch))
        assert got.rdd.getNumPartitions() > 4
        rows = got.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    for name, texts in by_file.items():
        numbered = sorted((r.line_no, r.line) for r in rows if r.file == name)
        assert numbered == list(enumerate(texts, start=1))


def test_command_line_report_from_delivered_files(spark, sf001, scratch):
    from reelstat.__main__ import main

    delivery = os.path.join(scratch, "delivery")
    os.makedirs(delivery)
    by_file: dict = {}
    for r in read_table(spark, sf001, "tsv_lines").orderBy("file", "line_no").collect():
        by_file.setdefault(r.file, []).append(r.line)
    for name, texts in by_file.items():
        with open(os.path.join(delivery, name), "w", newline="") as out:
            out.write("\n".join(texts) + "\n")
    out_dir = os.path.join(scratch, "out")
    main(["--delivery", delivery, "--out", out_dir])
    written = spark.read.parquet(os.path.join(out_dir, "report"))
    expected = catalogue_jobs.report_from_lines(read_table(spark, sf001, "tsv_lines"), os.path.join(scratch, "t2"))
    assert canon(map(tuple, written.collect())) == canon(map(tuple, expected.collect()))


def test_compressed_delivery_files_keep_their_names(spark, scratch):
    import gzip

    # Made-up crew lines, gzip-compressed as a delivery might arrive.
    texts = ["tconst\tdirectors\twriters", "tt1\tnm1\tnm2", "", "tt2\t\\N\tnm3,nm4"]
    path = os.path.join(scratch, "title.crew.tsv.gz")
    with gzip.open(path, "wt", newline="") as out:
        out.write("\n".join(texts) + "\n")
    rows = sorted((r.file, r.line_no, r.line) for r in read_delivery(spark, path).collect())
    assert rows == [("title.crew.tsv", i, t) for i, t in enumerate(texts, start=1)]


def test_no_line_is_lost_when_blocks_are_cut_anew(spark, scratch):
    # As if executors joined between building a query and running it: Spark would cut the file differently.
    setting, n = "spark.sql.leafNodeDefaultParallelism", 400_000
    path = os.path.join(scratch, "title.ratings.tsv")
    with open(path, "w") as f:
        f.writelines(f"{i}\t{'x' * 100}\n" for i in range(1, n + 1))
    spark.conf.set(setting, "2")
    try:
        lines = read_delivery(spark, path)
        spark.conf.set(setting, "8")
        row = lines.selectExpr("count(*)", "count(distinct line_no)", "min(line_no)", "max(line_no)",
                               "count_if(cast(split(line, '\t')[0] as long) = line_no)").first()
    finally:
        spark.conf.unset(setting)
    assert tuple(row) == (n, n, 1, n, n)
