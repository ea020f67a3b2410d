"""Parsing and validating delivered TSV lines.

A delivery arrives as a table of raw lines ``(file, line_no, line)``: one row
per line of ``title.basics.tsv``, ``title.ratings.tsv``, ``title.crew.tsv`` or
``name.basics.tsv``. The files have no header and no quoting; every line is
data. Fields are split at TABs after trailing empty fields are dropped, a field
that is exactly ``\\N`` is null, and list fields are comma-separated.

Every step is a column expression over the whole line table, so parsing,
validation and typing run as one narrow, code-generated stage per file: no
line is parsed in Python and nothing passes through the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, IntegerType, StringType

from reelstat.functions.columns import (
    NULL_MARKER,
    decode_null,
    is_finite_decimal_text,
    is_int_text,
    split_fields,
    split_list,
)
from reelstat.schemas import TSV_FILES, TsvFile

FIELD_COUNT = "field_count"
NULL_REQUIRED = "null_required"
BAD_NUMBER = "bad_number"
UNKNOWN_FILE = "unknown_file"

RAW_FIELDS = "_raw_fields"
_CHECK = "_check"


def scan_tsv(lines: DataFrame) -> DataFrame:
    """Split every line into text fields, decoding the null marker.

    No line is skipped: header, blank and malformed lines appear too.
    Columns: file, line_no, fields array<string>.
    """
    return lines.select(
        "file",
        "line_no",
        F.transform(split_fields("line"), decode_null).alias("fields"),
    )


def _field(raw: Column, pos: int) -> Column:
    """Verbatim text of the 1-based field ``pos``; null when the line is shorter."""
    return F.try_element_at(raw, F.lit(pos))


def _reason(reason: str, pos: int | None) -> Column:
    return F.struct(F.lit(reason).alias("reason"), F.lit(pos).cast(IntegerType()).alias("field"))


def _file_check(spec: TsvFile, raw: Column) -> Column:
    """(reason, field) of the first rule a line of ``spec.file`` breaks, or null."""
    n = F.size(raw)
    chain = F.when(n != F.lit(spec.field_count), _reason(FIELD_COUNT, None))
    for pos, field in enumerate(spec.schema.fields, start=1):
        text = _field(raw, pos)
        is_null = text == F.lit(NULL_MARKER)
        if field.name in spec.required:
            chain = chain.when(is_null, _reason(NULL_REQUIRED, pos))
        if isinstance(field.dataType, IntegerType):
            bad = ~is_null & ~is_int_text(text)
        elif isinstance(field.dataType, FloatType):
            bad = ~is_null & ~is_finite_decimal_text(text)
        else:
            continue
        chain = chain.when(bad, _reason(BAD_NUMBER, pos))
    return chain


def line_check(file: Column, raw: Column, files: tuple[str, ...] | None = None) -> Column:
    """Struct (reason, field) naming why a line is invalid; null for a valid line.

    ``files`` limits the rules to those files (lines of other files are then
    ``unknown_file``); a job that reads one file keeps its generated code small.
    """
    expr = None
    for spec in TSV_FILES.values():
        if files is not None and spec.file not in files:
            continue
        is_file = file == F.lit(spec.file)
        branch = _file_check(spec, raw)
        expr = F.when(is_file, branch) if expr is None else expr.when(is_file, branch)
    unknown = _reason(UNKNOWN_FILE, None)
    # A valid line of a known file leaves its chain null, and the result stays null.
    return expr.otherwise(unknown) if expr is not None else unknown


def with_raw_fields(lines: DataFrame) -> DataFrame:
    """Add ``_raw_fields``, the verbatim fields of each line, computed once per line.

    The split is produced by a one-row generator rather than a projection.
    Filters on the fields (the validity checks) then stay above it: the
    optimizer cannot substitute the split expression into every predicate,
    which would otherwise split each line once per checked field.
    """
    return lines.select("*", F.inline(F.array(F.struct(split_fields("line").alias(RAW_FIELDS)))))


def classify_lines(lines: DataFrame, files: tuple[str, ...] | None = None) -> DataFrame:
    """Add the raw field list and the validity check to every line.

    Columns added: ``_raw_fields`` (verbatim fields) and ``reason`` and
    ``field`` (both null for a valid line). With ``files``, only those files'
    rules are applied (see ``line_check``).
    """
    checked = with_raw_fields(lines)
    # Also generated once per line, so that filters on the reason do not copy
    # the whole rule chain into every place the reason is used.
    check = F.struct(line_check(F.col("file"), F.col(RAW_FIELDS), files).alias(_CHECK))
    checked = checked.select("*", F.inline(F.array(check)))
    return checked.select(
        *lines.columns,
        RAW_FIELDS,
        F.col(f"{_CHECK}.reason").alias("reason"),
        F.col(f"{_CHECK}.field").alias("field"),
    )


def typed_columns(spec: TsvFile, raw: Column) -> list[Column]:
    """The typed columns of ``spec``'s table from a valid line's raw fields."""
    cols = []
    for pos, field in enumerate(spec.schema.fields, start=1):
        text = decode_null(_field(raw, pos))
        dt = field.dataType
        if isinstance(dt, ArrayType):
            value = split_list(text)
        elif isinstance(dt, StringType):
            value = text
        else:
            value = text.try_cast(dt)
        cols.append(value.alias(field.name))
    return cols


def _strict_guard(reason: Column, what: str) -> Column:
    """Filter predicate that keeps valid lines and fails the job on an invalid one."""
    return F.when(reason.isNull(), F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit(f"invalid line in {what}: "), reason))
    )


def load_file(lines: DataFrame, file: str, strict: bool = False, keep: tuple[str, ...] = ("line_no",)) -> DataFrame:
    """Typed rows of one delivered file: one row per valid line, after the line's ``keep`` columns.

    Invalid lines give no row (``validate_tsv`` reports them). With ``strict``
    the job fails at the first invalid line instead; the check is part of the
    row filter, so it is never pruned away.
    """
    spec = TSV_FILES[file]
    classified = classify_lines(lines.where(F.col("file") == F.lit(file)), (file,))
    wanted = _strict_guard(F.col("reason"), file) if strict else F.col("reason").isNull()
    return classified.where(wanted).select(*keep, *typed_columns(spec, F.col(RAW_FIELDS)))


def load_title_basics(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Typed title rows from the lines of ``title.basics.tsv``."""
    return load_file(lines, "title.basics.tsv", strict)


def load_title_ratings(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Typed rating rows from the lines of ``title.ratings.tsv``."""
    return load_file(lines, "title.ratings.tsv", strict)


def load_title_crew(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Typed crew rows from the lines of ``title.crew.tsv``."""
    return load_file(lines, "title.crew.tsv", strict)


def load_name_basics(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Typed person rows from the lines of ``name.basics.tsv``."""
    return load_file(lines, "name.basics.tsv", strict)


def tsv_line_errors(lines: DataFrame) -> DataFrame:
    """Every invalid line with its reason, for quarantine.

    Columns: file, line_no, reason, field (1-based position of the first failing
    field, null for a wrong field count), line.
    """
    return (
        classify_lines(lines)
        .where(F.col("reason").isNotNull())
        .select("file", "line_no", "reason", "field", "line")
    )


def validate_tsv(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Count invalid lines per file and reason.

    The count is a partial (map-side) aggregation over at most a handful of
    groups, so it shuffles almost nothing however large the delivery is. With
    ``strict`` the job fails when any line is invalid.
    """
    classified = classify_lines(lines)
    if strict:
        # Every line passes through the guard; the first invalid one fails the job.
        bad = classified.where(~_strict_guard(F.col("reason"), "delivery"))
        return bad.groupBy("file", "reason").agg(F.count(F.lit(1)).alias("line_count"))
    return (
        classified.where(F.col("reason").isNotNull())
        .groupBy("file", "reason")
        .agg(F.count(F.lit(1)).alias("line_count"))
    )


def delivery_line_stats(lines: DataFrame) -> DataFrame:
    """Per file and outcome (``valid`` or a reason), the lines and their share of the file.

    A monitoring view of a delivery. Counting is a partial aggregation over a
    handful of groups; the shares then divide by the file totals over those
    few rows. Columns: file, outcome, line_count (bigint), share (double).
    """
    counts = (
        classify_lines(lines)
        .groupBy("file", F.coalesce(F.col("reason"), F.lit("valid")).alias("outcome"))
        .agg(F.count(F.lit(1)).alias("line_count"))
    )
    totals = counts.groupBy(F.col("file").alias("_file")).agg(F.sum("line_count").alias("_total"))
    return counts.join(totals, counts["file"] == totals["_file"]).select(
        "file", "outcome", "line_count", (F.col("line_count") / F.col("_total")).alias("share")
    )


def split_list_column(lines: DataFrame, file: str = "title.basics.tsv", position: int = 9) -> DataFrame:
    """One field of every line of ``file``, as text and as a list.

    ``field`` is the text at the 1-based ``position`` (null when the line is
    shorter or the field is the null marker); ``items`` is that text split by
    the list rule.
    """
    raw = split_fields("line")
    text = decode_null(F.try_element_at(raw, F.lit(position)))
    return (
        lines.where(F.col("file") == F.lit(file))
        .select("line_no", text.alias("field"))
        .select("line_no", "field", split_list("field").alias("items"))
    )
