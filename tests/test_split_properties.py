"""The splitting and validity rules of delivered lines against plain Python statements of the same rules."""

from __future__ import annotations

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelstat.functions.columns import split_fields, split_list


def plain_split(text: str, sep: str) -> list[str]:
    """Split at every separator, then drop trailing empty pieces (a lone piece stays)."""
    parts = text.split(sep)
    if len(parts) == 1:
        return parts
    while parts and parts[-1] == "":
        parts.pop()
    return parts


TEXTS = st.lists(st.text(alphabet=["a", "\t", ",", "\\", "N", " ", "é"], max_size=12), min_size=1, max_size=200)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(TEXTS)
def test_split_rules_match_a_plain_python_rule(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = df.select("i", split_fields("t").alias("fields"), split_list("t").alias("items")).orderBy("i").collect()
    for row, text in zip(got, texts):
        assert row.fields == plain_split(text, "\t"), text
        assert row["items"] == plain_split(text, ","), text


def test_null_field_gives_null_list(spark):
    df = spark.createDataFrame([(None,)], "t string")
    assert df.select(split_list(F.col("t"))).first()[0] is None


INT_TEXT = re.compile(r"[+-]?[0-9]+")
FLOAT_TEXT = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
# Position and kind of every checked field, per file: "id" required text,
# "int" optional int, "req_int" required int, "req_float" required finite decimal.
RULES = {
    "title.basics.tsv": (9, {1: "id", 5: "req_int", 6: "int", 7: "int", 8: "int"}),
    "title.ratings.tsv": (3, {1: "id", 2: "req_float", 3: "req_int"}),
    "title.crew.tsv": (3, {1: "id"}),
    "name.basics.tsv": (6, {1: "id", 3: "int", 4: "int"}),
}


def _int_ok(text: str) -> bool:
    return bool(INT_TEXT.fullmatch(text)) and -(2**31) <= int(text) <= 2**31 - 1


def _float_ok(text: str) -> bool:
    if not FLOAT_TEXT.fullmatch(text):
        return False
    value = float(text)
    return math.isfinite(value) and abs(value) <= 3.4028234663852886e38


def plain_check(file: str, line: str):
    """(reason, field) of the first broken rule, or None, written as a plain loop."""
    count, checks = RULES[file]
    fields = plain_split(line, "\t")
    if len(fields) != count:
        return ("field_count", None)
    for pos in sorted(checks):
        kind, text = checks[pos], fields[pos - 1]
        if kind in ("id", "req_int", "req_float") and text == "\\N":
            return ("null_required", pos)
        if kind in ("int", "req_int") and text != "\\N" and not _int_ok(text):
            return ("bad_number", pos)
        if kind == "req_float" and not _float_ok(text):
            return ("bad_number", pos)
    return None


FIELD = st.sampled_from(["\\N", "", "0", "7", "-3", "+12", " 5", "5.0", "x", "2147483647", "2147483648",
                         "-2147483648", "7.5", "7,5", "NaN", "Infinity", "1e50", ".5", "5.", "1e-3", "tt1"])
LINES = st.lists(st.tuples(st.sampled_from(sorted(RULES)), st.lists(FIELD, max_size=10),
                           st.integers(min_value=0, max_value=2)), min_size=1, max_size=150)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(LINES)
def test_validity_rules_match_a_plain_python_rule(spark, lines):
    from reelstat.sources import tsv

    rows = [(file, i, "\t".join(fields) + "\t" * tabs) for i, (file, fields, tabs) in enumerate(lines)]
    df = spark.createDataFrame(rows, "file string, line_no long, line string")
    got = {r.line_no: (r.reason, r.field) for r in tsv.classify_lines(df).collect()}
    for file, i, line in rows:
        expected = plain_check(file, line)
        assert got[i] == (expected or (None, None)), (file, line)
