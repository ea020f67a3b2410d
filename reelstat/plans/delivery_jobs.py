"""Jobs over a delivery of raw TSV lines (the ``tsv_lines`` table of a folder).

``tsv_lines`` holds one row per delivered line: file, line_no, line. The jobs
split, validate, type and quarantine those lines. ``*_SQL`` constants state the
same results in standard SQL (DuckDB dialect) over a ``tsv_lines`` table, for
the test suite's comparison; ``DELIVERY_FIELDS_SQL`` is the shared first step
that splits lines into fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstat.plans import export, history, refresh
from reelstat.plans.ingest import ingest_catalogue, quarantine_lines
from reelstat.schemas import TSV_FILES
from reelstat.session import new_run_dir
from reelstat.sources import tsv
from reelstat.sources.tables import STORED_ORDER, read_table
from reelstat.sources.text_files import split_text


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tsv_lines")


# Lines split at TABs after trailing TABs are dropped; fields still verbatim.
DELIVERY_FIELDS_SQL = r"""
parsed AS (
  SELECT file, line_no, line,
         CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(line, '\t+$', '') = '' THEN CAST([] AS VARCHAR[])
              ELSE string_split(regexp_replace(line, '\t+$', ''), chr(9)) END AS f
  FROM tsv_lines)"""

# Whether a field is the null marker, an int, or a finite decimal number.
_NULL = r"f[{i}] = '\N'"
_INT_OK = r"(f[{i}] = '\N' OR (regexp_full_match(f[{i}], '[+-]?[0-9]+') AND TRY_CAST(f[{i}] AS INTEGER) IS NOT NULL))"
_FLOAT_OK = (
    r"(regexp_full_match(f[{i}], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"
    r" AND isfinite(TRY_CAST(f[{i}] AS FLOAT)))"
)


def _when_null(i: int) -> str:
    return f"WHEN {_NULL.format(i=i)} THEN {{'reason': 'null_required', 'field': {i}}}"


def _when_not_int(i: int) -> str:
    return f"WHEN NOT {_INT_OK.format(i=i)} THEN {{'reason': 'bad_number', 'field': {i}}}"


def _when_not_float(i: int) -> str:
    return f"WHEN NOT {_FLOAT_OK.format(i=i)} THEN {{'reason': 'bad_number', 'field': {i}}}"


def _count(n: int) -> str:
    return f"WHEN len(f) <> {n} THEN {{'reason': 'field_count', 'field': CAST(NULL AS INTEGER)}}"


# The first rule each line breaks, per file: field count, then fields in order.
DELIVERY_CHECK_SQL = f"""
checked AS (
  SELECT *, CASE
    WHEN file = 'title.basics.tsv' THEN CASE {_count(9)} {_when_null(1)} {_when_null(5)} {_when_not_int(5)}
         {_when_not_int(6)} {_when_not_int(7)} {_when_not_int(8)} END
    WHEN file = 'title.ratings.tsv' THEN CASE {_count(3)} {_when_null(1)} {_when_null(2)} {_when_not_float(2)}
         {_when_null(3)} {_when_not_int(3)} END
    WHEN file = 'title.crew.tsv' THEN CASE {_count(3)} {_when_null(1)} END
    WHEN file = 'name.basics.tsv' THEN CASE {_count(6)} {_when_null(1)} {_when_not_int(3)} {_when_not_int(4)} END
    ELSE {{'reason': 'unknown_file', 'field': CAST(NULL AS INTEGER)}} END AS chk
  FROM parsed)"""

_CTES = f"WITH {DELIVERY_FIELDS_SQL},{DELIVERY_CHECK_SQL}"


def _text(i: int) -> str:
    return rf"CASE WHEN f[{i}] = '\N' THEN NULL ELSE f[{i}] END"


def _list(i: int) -> str:
    x = _text(i)
    return (
        f"CASE WHEN ({x}) IS NULL THEN NULL WHEN ({x}) = '' THEN [''] "
        f"WHEN regexp_replace(({x}), ',+$', '') = '' THEN CAST([] AS VARCHAR[]) "
        f"ELSE string_split(regexp_replace(({x}), ',+$', ''), ',') END"
    )


def _int(i: int) -> str:
    return f"CAST({_text(i)} AS INTEGER)"


def scan_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered line split into text fields, the null marker decoded."""
    return tsv.scan_tsv(_lines(spark, folder))


SCAN_TSV_SQL = rf"""WITH {DELIVERY_FIELDS_SQL}
SELECT file, line_no, list_transform(f, lambda x: CASE WHEN x = '\N' THEN NULL ELSE x END) AS fields
FROM parsed"""


def validate_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid lines counted per file and reason."""
    return tsv.validate_tsv(_lines(spark, folder))


VALIDATE_TSV_SQL = f"""{_CTES}
SELECT file, chk.reason AS reason, count(*) AS line_count FROM checked
WHERE chk IS NOT NULL GROUP BY file, chk.reason"""


def delivery_line_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per file and outcome (valid or the reason), with their share of the file."""
    return tsv.delivery_line_stats(_lines(spark, folder))


DELIVERY_LINE_STATS_SQL = f"""{_CTES},
counts AS (SELECT file, coalesce(chk.reason, 'valid') AS outcome, count(*) AS line_count
           FROM checked GROUP BY file, coalesce(chk.reason, 'valid'))
SELECT file, outcome, line_count, line_count / sum(line_count) OVER (PARTITION BY file) AS share
FROM counts"""


def tsv_line_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Every invalid line with its reason and first failing field, written to a quarantine table.

    The table goes to a new folder under the cluster's shared checkpoint
    folder; the result is read back from it.
    """
    return quarantine_lines(_lines(spark, folder), new_run_dir(spark, "quarantine"))


TSV_LINE_ERRORS_SQL = f"""{_CTES}
SELECT file, line_no, chk.reason AS reason, chk.field AS field, line FROM checked WHERE chk IS NOT NULL"""


def split_list_column(spark: SparkSession, folder: str) -> DataFrame:
    """The genres field of every title line, as text and as a list."""
    return tsv.split_list_column(_lines(spark, folder), "title.basics.tsv", 9)


SPLIT_LIST_COLUMN_SQL = f"""WITH {DELIVERY_FIELDS_SQL}
SELECT line_no, {_text(9)} AS field, {_list(9)} AS items FROM parsed WHERE file = 'title.basics.tsv'"""


def load_title_basics(spark: SparkSession, folder: str) -> DataFrame:
    """Typed title rows from the valid lines of title.basics.tsv."""
    return tsv.load_title_basics(_lines(spark, folder))


LOAD_TITLE_BASICS_SQL = f"""{_CTES}
SELECT line_no, f[1] AS tconst, {_text(2)} AS titleType, {_text(3)} AS primaryTitle,
       {_text(4)} AS originalTitle, {_int(5)} AS isAdult, {_int(6)} AS startYear, {_int(7)} AS endYear,
       {_int(8)} AS runtimeMinutes, {_list(9)} AS genres
FROM checked WHERE file = 'title.basics.tsv' AND chk IS NULL"""


def load_title_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rating rows from the valid lines of title.ratings.tsv."""
    return tsv.load_title_ratings(_lines(spark, folder))


LOAD_TITLE_RATINGS_SQL = f"""{_CTES}
SELECT line_no, f[1] AS tconst, CAST(f[2] AS FLOAT) AS averageRating, CAST(f[3] AS INTEGER) AS numVotes
FROM checked WHERE file = 'title.ratings.tsv' AND chk IS NULL"""


def load_title_crew(spark: SparkSession, folder: str) -> DataFrame:
    """Typed crew rows from the valid lines of title.crew.tsv."""
    return tsv.load_title_crew(_lines(spark, folder))


LOAD_TITLE_CREW_SQL = f"""{_CTES}
SELECT line_no, f[1] AS tconst, {_list(2)} AS directors, {_list(3)} AS writers
FROM checked WHERE file = 'title.crew.tsv' AND chk IS NULL"""


def load_name_basics(spark: SparkSession, folder: str) -> DataFrame:
    """Typed person rows from the valid lines of name.basics.tsv."""
    return tsv.load_name_basics(_lines(spark, folder))


LOAD_NAME_BASICS_SQL = f"""{_CTES}
SELECT line_no, f[1] AS nconst, {_text(2)} AS primaryName, {_int(3)} AS birthYear, {_int(4)} AS deathYear,
       {_list(5)} AS primaryProfession, {_list(6)} AS knownForTitles
FROM checked WHERE file = 'name.basics.tsv' AND chk IS NULL"""


def ingest_catalogue_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """Write typed tables and a quarantine for the delivery; lines loaded and rejected per file.

    The tables go to a new folder under the cluster's shared checkpoint folder.
    """
    out_dir = new_run_dir(spark, "ingest")
    return ingest_catalogue(_lines(spark, folder), out_dir)


INGEST_CATALOGUE_TSV_SQL = f"""{_CTES}
SELECT file, CAST(count(*) FILTER (WHERE chk IS NULL) AS BIGINT) AS loaded_rows,
       CAST(count(*) FILTER (WHERE chk IS NOT NULL) AS BIGINT) AS rejected_rows
FROM checked GROUP BY file"""


def refresh_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the four typed tables with the follow-up delivery ``delivery_text``; list what changed.

    The new tables go to a new folder under the cluster's shared checkpoint folder.
    """
    lines = split_text(read_table(spark, folder, "delivery_text"))
    return refresh.refresh_catalogue(folder, lines, new_run_dir(spark, "refreshed-catalogue"))


def export_catalogue_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the four typed tables as delivery files; written and rejected rows per file.

    The files go to a new folder under the cluster's shared checkpoint folder.
    """
    return export.export_catalogue(spark, folder, new_run_dir(spark, "exported-catalogue"))


def catalogue_history(spark: SparkSession, folder: str) -> DataFrame:
    """Which state of each catalogue row held from which version to which.

    Version 0 is the typed tables, 1 the delivery ``tsv_lines``, 2 the follow-up ``delivery_text``. What
    they say and the history tables go to new folders under the cluster's shared checkpoint folder.
    """
    said, out = new_run_dir(spark, "catalogue-versions"), new_run_dir(spark, "catalogue-history")
    follow_up = split_text(read_table(spark, folder, "delivery_text"))
    for spec in TSV_FILES.values():
        stored = read_table(spark, folder, spec.table, stored_order=True)
        history.add_version(stored, spec, 0, STORED_ORDER, said)
        history.add_version(tsv.load_file(_lines(spark, folder), spec.file), spec, 1, ("line_no",), said)
        history.add_version(tsv.load_file(follow_up, spec.file, keep=("line_no", "place")), spec, 2, ("line_no", "place"), said)
    return history.write_histories(spark, said, out)
