"""Single operators on small tables built in the test, including odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelstat.functions.columns import array_head, decade_bucket, fill_default, year_range_flag
from reelstat.operators import aggregates, filters, generators, joins, ordering
from reelstat.schemas import NAME_BASICS, TITLE_BASICS, TITLE_RATINGS
from reelstat.sources.tables import STORED_ORDER
from tests.conftest import canon


def _titles(spark, rows):
    full = [(t, ty, n, n, 0, y, None, rt, g) for t, ty, n, y, rt, g in rows]
    return spark.createDataFrame(full, TITLE_BASICS)


def test_decade_truncates_toward_zero(spark):
    years = (1889, 1895, 1899, 1900, 1909, 1999, 2000, None, -2147483648, 2147483647)
    df = spark.createDataFrame([(y,) for y in years], "y int")
    got = [r[0] for r in df.select(decade_bucket("y")).collect()]
    assert got == [-1, 0, 0, 0, 0, 9, 10, None, -214748554, 214748174]


def test_year_flag_and_defaults(spark):
    df = spark.createDataFrame([(2009,), (2010,), (2021,), (2022,), (None,)], "y int")
    assert [r[0] for r in df.select(year_range_flag("y", 2010, 2021)).collect()] == [0, 1, 1, 0, 0]
    assert [r[0] for r in df.select(fill_default("y", -1)).collect()] == [2009, 2010, 2021, 2022, -1]


def test_array_head(spark):
    df = spark.createDataFrame([(["a", "b"],), ([],), (None,), ([""],)], "l array<string>")
    assert [r[0] for r in df.select(array_head("l")).collect()] == ["a", "None", "None", ""]


def test_explode_keeps_null_lists_and_drops_empty_ones(spark):
    t = _titles(spark, [("a", "movie", "A", 1, 1, ["x", "x"]), ("b", "movie", "B", 1, 1, None),
                        ("c", "movie", "C", 1, 1, [])])
    got = [tuple(r) for r in generators.explode_genres(t).collect()]
    assert canon(got) == canon([("a", "x"), ("a", "x"), ("b", None)])


def test_filters(spark):
    t = _titles(spark, [("a", "movie", "A", 1990, 1, ["x"]), ("b", "Movie", "B", 2018, None, ["x"]),
                        ("c", "movie ", "C", None, 1, None), ("d", None, None, 2019, 0, [])])
    assert sorted(r.tconst for r in filters.filter_title_type(t).collect()) == ["a"]
    assert sorted(r.tconst for r in filters.filter_year_range(t).collect()) == ["a", "b"]
    assert sorted(r.tconst for r in filters.filter_not_null(t).collect()) == ["a", "d"]


def test_rating_filter_compares_in_float(spark):
    r = spark.createDataFrame([("a", 7.1, 10), ("b", 7.0, 10), ("c", 9.0, 9)], TITLE_RATINGS)
    got = sorted(x.tconst for x in filters.filter_rating_votes(r, 7.1, 10).collect())
    assert got == ["a"]


def test_min_count_is_exact_on_names(spark):
    t = _titles(spark, [("a", "m", "Ep", 1, 1, None), ("b", "m", "Ep", 1, 1, None), ("c", "m", "ep", 1, 1, None),
                        ("d", "m", "Ep ", 1, 1, None), ("e", "m", None, 1, 1, None), ("f", "m", None, 1, 1, None)])
    assert [tuple(r) for r in filters.filter_min_count(t).collect()] == [("Ep", 2)]


def test_intersection_keeps_min_copies(spark):
    a = spark.createDataFrame([("a",), ("a",), ("a",), ("b",)], "tconst string")
    b = spark.createDataFrame([("a",), ("a",), ("c",)], "tconst string")
    assert sorted(r[0] for r in ordering.intersect_title_ids(a, b).collect()) == ["a", "a"]


def test_first_row_keeps_whole_first_row_with_nulls(spark):
    rows = [("t1", None, 2000, "f", 0), ("t1", "Later", 1990, "f", 1), ("t2", "B", None, "e", 5),
            ("t2", "A", 1, "f", 0)]
    df = spark.createDataFrame(rows, "tconst string, title string, year int, stored_file string, stored_pos long")
    got = [tuple(r) for r in aggregates.first_row_per_key(df, "tconst", ["tconst", "title", "year"],
                                                           STORED_ORDER).collect()]
    assert canon(got) == canon([("t1", None, 2000), ("t2", "B", None)])


def test_argmax_breaks_ties_by_title_then_id(spark):
    df = spark.createDataFrame(
        [(1, "x2", "Zed", 7.0), (1, "x1", "Zed", 7.0), (1, "x3", "abe", 7.0), (1, "x4", "Été", 6.0),
         (2, "y1", "b", 5.0), (2, "y2", "a", 5.5)],
        "k int, tconst string, title string, r float")
    got = [tuple(r) for r in aggregates.group_argmax(df, ["k"], "r", ["title", "tconst"]).collect()]
    assert canon(got) == canon([(1, 7.0, "Zed", "x1"), (2, 5.5, "a", "y2")])


def test_nested_grouping(spark):
    df = spark.createDataFrame([(0, "D", "t2"), (0, "D", "t1"), (0, "A", "t3"), (1, "D", "t4"), (1, None, "t5")],
                               "d int, g string, t string")
    got = {r.d: dict(r.m) for r in aggregates.group_nested(df, "d", "g", "t", "m").collect()}
    assert got == {0: {"D": ["t1", "t2"], "A": ["t3"]}, 1: {"D": ["t4"]}}


def test_left_join_known_titles_keeps_unknown_and_multiplies_known(spark):
    people = spark.createDataFrame([("n1", "P", None, None, None, ["t1", "zz", "t1"]), ("n2", "Q", None, None, None, None),
                                    ("n3", "R", None, None, None, [])], NAME_BASICS)
    titles = _titles(spark, [("t1", "movie", "A", 2000, 1, None), ("t1", "movie", "A2", 2001, 1, None)])
    got = [tuple(r) for r in joins.left_join_known_titles(people, titles).collect()]
    assert canon(got) == canon([
        ("n1", "P", "t1", 2000, True), ("n1", "P", "t1", 2001, True), ("n1", "P", "zz", None, False),
        ("n1", "P", "t1", 2000, True), ("n1", "P", "t1", 2001, True),
    ])


def test_group_aggregates_line_up_null_keys(spark):
    a = spark.createDataFrame([("x", 1), (None, 2)], "genre string, a int")
    b = spark.createDataFrame([("x", 3), (None, 4)], "genre string, b int")
    got = [tuple(r) for r in joins.join_group_aggregates([a, b], "genre").collect()]
    assert canon(got) == canon([("x", 1, 3), (None, 2, 4)])


def test_sort_by_keys_orders_binary(spark):
    df = spark.createDataFrame([(2000, "tt2"), (1999, "tt9"), (2000, "tt10"), (1999, "Tt1")], "y int, t string")
    assert [tuple(r) for r in ordering.sort_by_keys(df, ["y", "t"]).collect()] == [
        (1999, "Tt1"), (1999, "tt9"), (2000, "tt10"), (2000, "tt2")]
