"""The delivery format rules: splitting, null marker, lists, validation reasons, strict mode."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelstat.sources import tsv
from tests.conftest import canon
from tests.helpers import lines_df


def test_scan_splits_drops_trailing_empty_fields_and_decodes_null(spark):
    lines = lines_df(spark, {"title.crew.tsv": [r"a|\N|x\Ny", "a||", "", "||", r'"q|,|\N\N', "|a"]})
    got = [r.fields for r in tsv.scan_tsv(lines).orderBy("line_no").collect()]
    assert got == [["a", None, "x\\Ny"], ["a"], [""], [], ['"q', ",", "\\N\\N"], ["", "a"]]


def test_list_rule(spark):
    lines = lines_df(spark, {"title.basics.tsv": [
        r"t|movie|A|A|0|1|1|1|a,b,", r"t|movie|A|A|0|1|1|1|a,,b", r"t|movie|A|A|0|1|1|1|,",
        r"t|movie|A|A|0|1|1|1|,,", r"t|movie|A|A|0|1|1|1|,a", r"t|movie|A|A|0|1|1|1|\N",
        r"t|movie|A|A|0|1|1|1| a ,a", "t|movie",
    ]})
    got = [(r.field, r["items"]) for r in tsv.split_list_column(lines).orderBy("line_no").collect()]
    assert got == [
        ("a,b,", ["a", "b"]), ("a,,b", ["a", "", "b"]), (",", []), (",,", []), (",a", ["", "a"]),
        (None, None), (" a ,a", [" a ", "a"]), (None, None),
    ]


def test_empty_list_field_gives_one_empty_element(spark):
    lines = lines_df(spark, {"title.crew.tsv": ["t1||nm1", "t2|,|nm1,"]})
    got = [tuple(r) for r in tsv.load_title_crew(lines).orderBy("line_no").collect()]
    assert got == [(10, "t1", [""], ["nm1"]), (20, "t2", [], ["nm1"])]


def test_loaded_values_are_verbatim(spark):
    lines = lines_df(spark, {"title.basics.tsv": [r' t1 |movie | "Quoted||0|+1999|\N|0007|Drama']})
    got = tsv.load_title_basics(lines).collect()
    assert [tuple(r) for r in got] == [(10, " t1 ", "movie ", ' "Quoted', "", 0, 1999, None, 7, ["Drama"])]


def test_trailing_tabs_are_accepted(spark):
    lines = lines_df(spark, {"title.ratings.tsv": ["t1|7.5|10||||"]})
    assert [tuple(r) for r in tsv.load_title_ratings(lines).collect()] == [(10, "t1", 7.5, 10)]


BAD_LINES = {
    "title.basics.tsv": [
        "tconst|titleType|primaryTitle|originalTitle|isAdult|startYear|endYear|runtimeMinutes|genres",  # header
        r"t|movie|A|A|0|1999|\N|90",            # too few fields
        r"t|movie|A|A|0|1999|\N|90|Drama|x",    # too many
        r"t|movie|A|A|0|1999|\N|90|",           # empty last field
        "",                                     # blank line
        r"\N|movie|A|A|0|1999|\N|90|Drama",     # null id
        r"t|movie|A|A|\N|1999|\N|90|Drama",     # null isAdult
        r"t|movie|A|A|0|x|\N|90|Drama",
        r"t|movie|A|A|0|5.0|\N|90|Drama",
        r"t|movie|A|A|0| 5|\N|90|Drama",
        r"t|movie|A|A|0|2147483648|\N|90|Drama",
        r"t|movie|A|A|0||\N|90|Drama",
        r"t|movie|A|A|0|1999|\N|90|Drama",      # valid
        r"t|movie|A|A|0|-2147483648|\N|+90|Drama",  # valid
    ],
    "title.ratings.tsv": ["tconst|averageRating|numVotes", "t|7,5|10", "t|NaN|10", "t|Infinity|10",
                          "t|1e50|10", r"t|\N|10", r"t|7.5|\N", "t|7.5|1.0", "t|-.5e1|3", "t|7.|3"],
    "title.crew.tsv": ["tconst|directors|writers", r"\N|a|b", "t|a", "t|a|b"],
    "name.basics.tsv": [r"n|A|1900|\N|actor|t1", r"n|A|19x0|\N|actor|t1", r"n|A|1900|z|\N|t1", r"n|A|\N|\N|\N"],
}

EXPECTED_ERRORS = [
    ("title.basics.tsv", 10, "bad_number", 5), ("title.basics.tsv", 20, "field_count", None),
    ("title.basics.tsv", 30, "field_count", None), ("title.basics.tsv", 40, "field_count", None),
    ("title.basics.tsv", 50, "field_count", None), ("title.basics.tsv", 60, "null_required", 1),
    ("title.basics.tsv", 70, "null_required", 5), ("title.basics.tsv", 80, "bad_number", 6),
    ("title.basics.tsv", 90, "bad_number", 6), ("title.basics.tsv", 100, "bad_number", 6),
    ("title.basics.tsv", 110, "bad_number", 6), ("title.basics.tsv", 120, "bad_number", 6),
    ("title.ratings.tsv", 10, "bad_number", 2), ("title.ratings.tsv", 20, "bad_number", 2),
    ("title.ratings.tsv", 30, "bad_number", 2), ("title.ratings.tsv", 40, "bad_number", 2),
    ("title.ratings.tsv", 50, "bad_number", 2), ("title.ratings.tsv", 60, "null_required", 2),
    ("title.ratings.tsv", 70, "null_required", 3), ("title.ratings.tsv", 80, "bad_number", 3),
    ("title.crew.tsv", 20, "null_required", 1), ("title.crew.tsv", 30, "field_count", None),
    ("name.basics.tsv", 20, "bad_number", 3), ("name.basics.tsv", 30, "bad_number", 4),
    ("name.basics.tsv", 40, "field_count", None),
]


def test_each_malformed_line_is_caught_with_reason_and_field(spark):
    lines = lines_df(spark, BAD_LINES)
    got = [tuple(r)[:4] for r in tsv.tsv_line_errors(lines).collect()]
    assert canon(got) == canon(EXPECTED_ERRORS)


def test_counts_by_reason_sum_the_errors(spark):
    lines = lines_df(spark, BAD_LINES)
    counts = {(r.file, r.reason): r.line_count for r in tsv.validate_tsv(lines).collect()}
    expected: dict = {}
    for file, _, reason, _ in EXPECTED_ERRORS:
        expected[(file, reason)] = expected.get((file, reason), 0) + 1
    assert counts == expected


def test_valid_lines_load_and_crew_header_is_a_row(spark):
    lines = lines_df(spark, BAD_LINES)
    basics = [tuple(r) for r in tsv.load_title_basics(lines).collect()]
    assert canon(basics) == canon([
        (130, "t", "movie", "A", "A", 0, 1999, None, 90, ["Drama"]),
        (140, "t", "movie", "A", "A", 0, -2147483648, None, 90, ["Drama"]),
    ])
    ratings = [tuple(r) for r in tsv.load_title_ratings(lines).collect()]
    assert canon(ratings) == canon([(90, "t", -5.0, 3), (100, "t", 7.0, 3)])
    crew = [tuple(r) for r in tsv.load_title_crew(lines).collect()]
    assert canon(crew) == canon([(10, "tconst", ["directors"], ["writers"]), (40, "t", ["a"], ["b"])])
    people = [tuple(r) for r in tsv.load_name_basics(lines).collect()]
    assert people == [(10, "n", "A", 1900, None, ["actor"], ["t1"])]


def test_rating_is_the_nearest_float(spark):
    lines = lines_df(spark, {"title.ratings.tsv": ["t|7.1|1"]})
    row = tsv.load_title_ratings(lines).where(F.col("averageRating") >= F.lit(7.1).cast("float")).collect()
    assert len(row) == 1


def test_strict_loading_fails_on_an_invalid_line(spark):
    lines = lines_df(spark, {"title.crew.tsv": ["t|a|b", r"\N|a|b"]})
    with pytest.raises(Exception, match="invalid line"):
        tsv.load_title_crew(lines, strict=True).count()
    assert tsv.load_title_crew(lines_df(spark, {"title.crew.tsv": ["t|a|b"]}), strict=True).count() == 1


def test_strict_validation_fails_on_an_invalid_line(spark):
    lines = lines_df(spark, BAD_LINES)
    with pytest.raises(Exception, match="invalid line"):
        tsv.validate_tsv(lines, strict=True).collect()
    clean = lines_df(spark, {"title.crew.tsv": ["t|a|b"]})
    assert tsv.validate_tsv(clean, strict=True).collect() == []


def test_line_stats_cover_every_line_once(spark):
    lines = lines_df(spark, BAD_LINES)
    stats = tsv.delivery_line_stats(lines).collect()
    for file, texts in BAD_LINES.items():
        rows = [r for r in stats if r.file == file]
        assert sum(r.line_count for r in rows) == len(texts)
        assert abs(sum(r.share for r in rows) - 1.0) < 1e-9
    valid = {r.file: r.line_count for r in stats if r.outcome == "valid"}
    assert valid == {"title.basics.tsv": 2, "title.ratings.tsv": 2, "title.crew.tsv": 2, "name.basics.tsv": 1}
