"""Jobs that apply the reusable operators to whole catalogue tables.

Each job takes a ``SparkSession`` and a folder of typed Parquet tables and
returns a DataFrame. ``*_SQL`` constants state the same result as standard SQL
over tables of the same names, for the test suite's DuckDB comparison; jobs
whose answer depends on stored row order have none and are checked against
brute-force computations instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.functions.columns import array_head as array_head_col
from reelstat.functions.columns import decade_bucket as decade_col
from reelstat.functions.columns import fill_default
from reelstat.functions.columns import year_range_flag as flag_col
from reelstat.operators import aggregates, filters, generators, joins, ordering
from reelstat.plans import catalogue
from reelstat.sources.tables import STORED_ORDER, read_table

TITLE_COLUMNS = ["tconst", "titleType", "primaryTitle", "originalTitle", "isAdult", "startYear",
                 "endYear", "runtimeMinutes", "genres"]


def _titles(spark: SparkSession, folder: str, stored_order: bool = False) -> DataFrame:
    return read_table(spark, folder, "title_basics", stored_order)


def _ratings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "title_ratings")


def _people(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "name_basics")


# --- aggregations -----------------------------------------------------------

def group_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Mean runtime per title type."""
    return aggregates.group_avg(_titles(spark, folder))


GROUP_AVG_SQL = "SELECT titleType, avg(runtimeMinutes) AS avg_runtime FROM title_basics GROUP BY titleType"


def group_min(spark: SparkSession, folder: str) -> DataFrame:
    """Smallest runtime per title type."""
    return aggregates.group_min(_titles(spark, folder))


GROUP_MIN_SQL = "SELECT titleType, min(runtimeMinutes) AS min_runtime FROM title_basics GROUP BY titleType"


def group_max(spark: SparkSession, folder: str) -> DataFrame:
    """Largest runtime per title type."""
    return aggregates.group_max(_titles(spark, folder))


GROUP_MAX_SQL = "SELECT titleType, max(runtimeMinutes) AS max_runtime FROM title_basics GROUP BY titleType"


def group_argmax(spark: SparkSession, folder: str) -> DataFrame:
    """The best-rated title of each start year (rating, then title, then id).

    Only an id's best rating can win for its title rows, so ratings are
    reduced to one maximum per id before the join.
    """
    titles = _titles(spark, folder).where(F.col("startYear").isNotNull() & F.col("primaryTitle").isNotNull())
    best_rating = _ratings(spark, folder).groupBy("tconst").agg(F.max("averageRating").alias("averageRating"))
    candidates = joins.lookup_join(
        titles.select("tconst", "startYear", F.col("primaryTitle").alias("title")), best_rating, "tconst", "inner"
    )
    best = aggregates.group_argmax(candidates, ["startYear"], "averageRating", ["title", "tconst"])
    return best.select("startYear", "tconst", "title", "averageRating")


GROUP_ARGMAX_SQL = """
SELECT startYear, tconst, title, averageRating FROM (
  SELECT b.startYear, b.tconst, b.primaryTitle AS title, r.averageRating,
         row_number() OVER (PARTITION BY b.startYear
                            ORDER BY r.averageRating DESC, b.primaryTitle, b.tconst) AS rn
  FROM title_basics b JOIN title_ratings r ON b.tconst = r.tconst
  WHERE b.startYear IS NOT NULL AND b.primaryTitle IS NOT NULL) ranked
WHERE rn = 1
"""


def group_count_if(spark: SparkSession, folder: str) -> DataFrame:
    """Per person, known-for title rows started in 2010-2021, zero counts kept."""
    return catalogue.known_for_scores(_titles(spark, folder), _people(spark, folder), (2010, 2021), keep_zero=True)


GROUP_COUNT_IF_SQL = """
WITH entries AS (
  SELECT nconst, primaryName, unnest(knownForTitles) AS tconst
  FROM name_basics WHERE primaryName IS NOT NULL AND knownForTitles IS NOT NULL),
hits AS (
  SELECT tconst, count(*) AS n FROM title_basics
  WHERE startYear BETWEEN 2010 AND 2021 GROUP BY tconst)
SELECT e.nconst, e.primaryName AS name, CAST(coalesce(sum(h.n), 0) AS BIGINT) AS title_count
FROM entries e LEFT JOIN hits h ON e.tconst = h.tconst
GROUP BY e.nconst, e.primaryName
"""


def group_collect(spark: SparkSession, folder: str) -> DataFrame:
    """All title ids sharing each title name, sorted, repeats kept."""
    return aggregates.group_collect(_titles(spark, folder), "primaryTitle", "tconst", "title", "tconsts")


GROUP_COLLECT_SQL = """
SELECT primaryTitle AS title, list_sort(list(tconst)) AS tconsts
FROM title_basics WHERE primaryTitle IS NOT NULL GROUP BY primaryTitle
"""


def ids_by_title(spark: SparkSession, folder: str) -> DataFrame:
    """Title ids in the order of their names: ``group_collect`` in rows, for names with very many ids."""
    named = _titles(spark, folder).where(F.col("primaryTitle").isNotNull())
    return named.select(F.col("primaryTitle").alias("title"), "tconst").orderBy("title", "tconst")


IDS_BY_TITLE_SQL = """
SELECT primaryTitle AS title, tconst FROM title_basics WHERE primaryTitle IS NOT NULL ORDER BY title, tconst
"""


def _rated_movies(spark: SparkSession, folder: str) -> DataFrame:
    """(decade, genre, tconst) of rated movies of 1900-1999."""
    titles = _titles(spark, folder).where(
        (F.col("titleType") == F.lit("movie"))
        & F.col("primaryTitle").isNotNull()
        & F.col("genres").isNotNull()
        & F.col("startYear").between(1900, 1999)
    )
    rated = joins.semi_join_rated_titles(titles, _ratings(spark, folder))
    return rated.select(decade_col("startYear", 1900).alias("decade"), F.explode("genres").alias("genre"), "tconst")


def rated_movies_by_decade_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Rated movies of 1900-1999 by decade, genre and id: ``group_nested`` in rows, for any number of movies."""
    return _rated_movies(spark, folder).orderBy("decade", "genre", "tconst")


RATED_MOVIES_BY_DECADE_GENRE_SQL = """
SELECT CAST(trunc((startYear - 1900) / 10) AS INTEGER) AS decade, unnest(genres) AS genre, tconst
FROM title_basics
WHERE titleType = 'movie' AND primaryTitle IS NOT NULL AND startYear BETWEEN 1900 AND 1999
  AND tconst IN (SELECT tconst FROM title_ratings)
ORDER BY decade, genre NULLS FIRST, tconst
"""


def group_nested(spark: SparkSession, folder: str) -> DataFrame:
    """Rated movies of 1900-1999 indexed by decade, then genre, then title id."""
    return aggregates.group_nested(_rated_movies(spark, folder), "decade", "genre", "tconst", "genre_titles")


# --- column functions -------------------------------------------------------

def fill_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Title rows with missing values replaced by fixed defaults."""
    t = _titles(spark, folder)
    return t.select(
        "tconst",
        fill_default("titleType", "None").alias("titleType"),
        fill_default("primaryTitle", "None").alias("primaryTitle"),
        fill_default("originalTitle", "None").alias("originalTitle"),
        "isAdult",
        fill_default("startYear", -1).alias("startYear"),
        fill_default("endYear", -1).alias("endYear"),
        fill_default("runtimeMinutes", -1).alias("runtimeMinutes"),
        fill_default("genres", []).alias("genres"),
    )


FILL_DEFAULTS_SQL = """
SELECT tconst, coalesce(titleType, 'None') AS titleType, coalesce(primaryTitle, 'None') AS primaryTitle,
       coalesce(originalTitle, 'None') AS originalTitle, isAdult,
       coalesce(startYear, -1) AS startYear, coalesce(endYear, -1) AS endYear,
       coalesce(runtimeMinutes, -1) AS runtimeMinutes, coalesce(genres, CAST([] AS VARCHAR[])) AS genres
FROM title_basics
"""


def array_head(spark: SparkSession, folder: str) -> DataFrame:
    """First known-for title of each person, or ``None``."""
    return _people(spark, folder).select("nconst", array_head_col("knownForTitles").alias("first_title"))


ARRAY_HEAD_SQL = """
SELECT nconst, CASE WHEN knownForTitles IS NULL OR len(knownForTitles) = 0 THEN 'None'
                    ELSE knownForTitles[1] END AS first_title
FROM name_basics
"""


def decade_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Decade index of each title's start year, counted from 1900."""
    return _titles(spark, folder).select("tconst", "startYear", decade_col("startYear", 1900).alias("decade"))


DECADE_BUCKET_SQL = """
SELECT tconst, startYear, CAST(trunc((startYear - 1900) / 10) AS INTEGER) AS decade FROM title_basics
"""


def year_range_flag(spark: SparkSession, folder: str) -> DataFrame:
    """1 for titles whose start year is in 2010-2021, else 0."""
    return _titles(spark, folder).select("tconst", flag_col("startYear", 2010, 2021).alias("flag"))


YEAR_RANGE_FLAG_SQL = """
SELECT tconst, CASE WHEN startYear BETWEEN 2010 AND 2021 THEN 1 ELSE 0 END AS flag FROM title_basics
"""


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Title id, title and year of every title row."""
    return _titles(spark, folder).select("tconst", F.col("primaryTitle").alias("title"),
                                         F.col("startYear").alias("year"))


PROJECT_COLUMNS_SQL = "SELECT tconst, primaryTitle AS title, startYear AS year FROM title_basics"


# --- filters ----------------------------------------------------------------

def filter_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Titles that have both a runtime and a genre list."""
    return filters.filter_not_null(_titles(spark, folder)).select(*TITLE_COLUMNS)


FILTER_NOT_NULL_SQL = "SELECT * FROM title_basics WHERE runtimeMinutes IS NOT NULL AND genres IS NOT NULL"


def filter_title_type(spark: SparkSession, folder: str) -> DataFrame:
    """Titles whose type is exactly ``movie``."""
    return filters.filter_title_type(_titles(spark, folder)).select(*TITLE_COLUMNS)


FILTER_TITLE_TYPE_SQL = "SELECT * FROM title_basics WHERE titleType = 'movie'"


def filter_year_range(spark: SparkSession, folder: str) -> DataFrame:
    """Titles that started in 1990-2018."""
    return filters.filter_year_range(_titles(spark, folder)).select(*TITLE_COLUMNS)


FILTER_YEAR_RANGE_SQL = "SELECT * FROM title_basics WHERE startYear BETWEEN 1990 AND 2018"


def filter_rating_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings of at least 7.5 with at least 500,000 votes."""
    return filters.filter_rating_votes(_ratings(spark, folder)).select("tconst", "averageRating", "numVotes")


FILTER_RATING_VOTES_SQL = """
SELECT tconst, averageRating, numVotes FROM title_ratings
WHERE averageRating >= CAST(7.5 AS FLOAT) AND numVotes >= 500000
"""


def filter_min_count(spark: SparkSession, folder: str) -> DataFrame:
    """Title names shared by at least two title rows."""
    return filters.filter_min_count(_titles(spark, folder), "primaryTitle", 2)


FILTER_MIN_COUNT_SQL = """
SELECT primaryTitle AS title, count(*) AS title_rows FROM title_basics
WHERE primaryTitle IS NOT NULL GROUP BY primaryTitle HAVING count(*) >= 2
"""


# --- generators -------------------------------------------------------------

def explode_genres(spark: SparkSession, folder: str) -> DataFrame:
    """One row per genre element of each title."""
    return generators.explode_genres(_titles(spark, folder))


EXPLODE_GENRES_SQL = """
SELECT tconst, unnest(coalesce(genres, CAST([NULL] AS VARCHAR[]))) AS genre FROM title_basics
"""


def explode_known_titles(spark: SparkSession, folder: str) -> DataFrame:
    """One row per known-for title element of each person."""
    return generators.explode_known_titles(_people(spark, folder))


EXPLODE_KNOWN_TITLES_SQL = """
SELECT nconst, primaryName, unnest(coalesce(knownForTitles, CAST([NULL] AS VARCHAR[]))) AS tconst
FROM name_basics
"""


# --- joins ------------------------------------------------------------------

def join_titles_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Titles paired with every rating of their id."""
    return joins.join_titles_ratings(_titles(spark, folder), _ratings(spark, folder)).select(
        "tconst", "primaryTitle", "startYear", "averageRating", "numVotes"
    )


JOIN_TITLES_RATINGS_SQL = """
SELECT b.tconst, b.primaryTitle, b.startYear, r.averageRating, r.numVotes
FROM title_basics b JOIN title_ratings r ON b.tconst = r.tconst
"""


def left_join_known_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Known-for entries with the start years of their titles, unknown titles kept."""
    return joins.left_join_known_titles(_people(spark, folder), _titles(spark, folder))


LEFT_JOIN_KNOWN_TITLES_SQL = """
WITH entries AS (
  SELECT nconst, primaryName, unnest(knownForTitles) AS tconst
  FROM name_basics WHERE knownForTitles IS NOT NULL)
SELECT e.nconst, e.primaryName, e.tconst, b.startYear, b.tconst IS NOT NULL AS matched
FROM entries e LEFT JOIN title_basics b ON e.tconst = b.tconst
"""


def semi_join_rated_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Title rows that have at least one rating."""
    return joins.semi_join_rated_titles(_titles(spark, folder), _ratings(spark, folder)).select(*TITLE_COLUMNS)


SEMI_JOIN_RATED_TITLES_SQL = """
SELECT * FROM title_basics b WHERE EXISTS (SELECT 1 FROM title_ratings r WHERE r.tconst = b.tconst)
"""


def lookup_title_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Title and start year of the first stored title row of each known-for entry."""
    return joins.lookup_title_attributes(_people(spark, folder), _titles(spark, folder, stored_order=True))


def join_group_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    """Per-genre runtime mean, minimum and maximum computed apart, then lined up by genre."""
    occurrences = catalogue.genre_occurrences(_titles(spark, folder))
    parts = [
        aggregates.group_avg(occurrences, "genre", "runtimeMinutes", "avg_runtime"),
        aggregates.group_min(occurrences, "genre", "runtimeMinutes", "min_runtime"),
        aggregates.group_max(occurrences, "genre", "runtimeMinutes", "max_runtime"),
    ]
    return joins.join_group_aggregates(parts, "genre").select("genre", "avg_runtime", "min_runtime", "max_runtime")


JOIN_GROUP_AGGREGATES_SQL = """
SELECT genre, avg(runtimeMinutes) AS avg_runtime, min(runtimeMinutes) AS min_runtime,
       max(runtimeMinutes) AS max_runtime
FROM (SELECT runtimeMinutes, unnest(genres) AS genre
      FROM title_basics
      WHERE runtimeMinutes IS NOT NULL AND genres IS NOT NULL) occurrences
GROUP BY genre
"""


# --- sorts and set operations -------------------------------------------------

def intersect_title_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Title ids among both titles and ratings, repeats matched one to one."""
    return ordering.intersect_title_ids(_titles(spark, folder), _ratings(spark, folder))


INTERSECT_TITLE_IDS_SQL = "SELECT tconst FROM title_basics INTERSECT ALL SELECT tconst FROM title_ratings"


def sort_by_keys(spark: SparkSession, folder: str) -> DataFrame:
    """All titles with a start year, sorted by start year and id.

    Repeated rows are ordered by their stored position, so even a large block
    of identical rows is split across sort partitions.
    """
    rows = _titles(spark, folder, stored_order=True).where(F.col("startYear").isNotNull())
    ordered = ordering.sort_by_keys(rows, ["startYear", "tconst"], STORED_ORDER)
    return ordered.select("startYear", "tconst", "primaryTitle")


SORT_BY_KEYS_SQL = """
SELECT startYear, tconst, primaryTitle FROM title_basics WHERE startYear IS NOT NULL ORDER BY startYear, tconst
"""


def first_row_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """One title row per id: the first one stored."""
    return aggregates.first_row_per_key(_titles(spark, folder, stored_order=True), "tconst", TITLE_COLUMNS)
