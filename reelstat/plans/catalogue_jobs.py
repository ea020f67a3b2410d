"""Jobs that answer the catalogue questions over a folder of typed tables.

Each job takes a ``SparkSession`` and a folder holding ``title_basics``,
``title_ratings``, ``title_crew`` and ``name_basics`` as Parquet, and returns
the result DataFrame without running it. The ``*_SQL`` constants state what a
job returns as standard SQL over tables of the same names; the test suite runs
them on DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.plans import catalogue
from reelstat.plans.ingest import ingest_catalogue, read_ingested
from reelstat.session import new_run_dir
from reelstat.sources.tables import read_table
from reelstat.sources.text_files import split_text


def genre_runtime_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, minimum and maximum runtime per genre over all titles."""
    return catalogue.genre_runtime_stats(read_table(spark, folder, "title_basics"))


GENRE_RUNTIME_STATS_SQL = """
SELECT avg(runtimeMinutes) AS avg_runtime, min(runtimeMinutes) AS min_runtime,
       max(runtimeMinutes) AS max_runtime, genre
FROM (SELECT runtimeMinutes, unnest(genres) AS genre
      FROM title_basics
      WHERE runtimeMinutes IS NOT NULL AND genres IS NOT NULL) occurrences
GROUP BY genre
"""


def acclaimed_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Movies of 1990-2018 rated at least 7.5 with at least 500,000 votes."""
    return catalogue.acclaimed_titles(read_table(spark, folder, "title_basics"),
                                      read_table(spark, folder, "title_ratings"))


ACCLAIMED_TITLES_SQL = """
SELECT b.primaryTitle AS title
FROM title_basics b JOIN title_ratings r ON b.tconst = r.tconst
WHERE b.titleType = 'movie' AND b.primaryTitle IS NOT NULL
  AND b.startYear BETWEEN 1990 AND 2018
  AND r.averageRating >= CAST(7.5 AS FLOAT) AND r.numVotes >= 500000
"""


def top_title_by_decade_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Best-rated movie per decade (1900-1999) and genre, sorted by decade and genre."""
    return catalogue.top_title_by_decade_genre(read_table(spark, folder, "title_basics"),
                                               read_table(spark, folder, "title_ratings"))


TOP_TITLE_BY_DECADE_GENRE_SQL = """
SELECT decade, genre, title FROM (
  SELECT decade, genre, title,
         row_number() OVER (PARTITION BY decade, genre ORDER BY averageRating DESC, title) AS rn
  FROM (SELECT CAST(trunc((b.startYear - 1900) / 10) AS INTEGER) AS decade,
               unnest(b.genres) AS genre, b.primaryTitle AS title, r.averageRating
        FROM title_basics b JOIN title_ratings r ON b.tconst = r.tconst
        WHERE b.titleType = 'movie' AND b.primaryTitle IS NOT NULL AND b.genres IS NOT NULL
          AND b.startYear BETWEEN 1900 AND 1999) candidates) ranked
WHERE rn = 1
ORDER BY decade, genre NULLS FIRST
"""


def prolific_people(spark: SparkSession, folder: str) -> DataFrame:
    """People known for at least two titles that started in 2010-2021."""
    return catalogue.prolific_people(read_table(spark, folder, "title_basics"),
                                     read_table(spark, folder, "name_basics"))


PROLIFIC_PEOPLE_SQL = """
WITH entries AS (
  SELECT nconst, primaryName, unnest(knownForTitles) AS tconst
  FROM name_basics WHERE primaryName IS NOT NULL AND knownForTitles IS NOT NULL)
SELECT e.primaryName AS name, CAST(count(*) AS INTEGER) AS title_count
FROM entries e JOIN title_basics b ON e.tconst = b.tconst
WHERE b.startYear BETWEEN 2010 AND 2021
GROUP BY e.nconst, e.primaryName
HAVING count(*) >= 2
"""


def director_title_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Directors credited on at least two titles that started in 2010-2021."""
    return catalogue.director_title_counts(read_table(spark, folder, "title_basics"),
                                           read_table(spark, folder, "title_crew"),
                                           read_table(spark, folder, "name_basics"))


DIRECTOR_TITLE_COUNTS_SQL = """
WITH credits AS (
  SELECT DISTINCT tconst, unnest(directors) AS nconst FROM title_crew WHERE directors IS NOT NULL),
counted AS (
  SELECT c.nconst, count(*) AS title_count
  FROM credits c
  WHERE c.tconst IN (SELECT tconst FROM title_basics WHERE startYear BETWEEN 2010 AND 2021)
  GROUP BY c.nconst HAVING count(*) >= 2),
names AS (SELECT nconst, min(primaryName) AS name FROM name_basics GROUP BY nconst)
SELECT c.nconst, n.name, c.title_count FROM counted c LEFT JOIN names n ON c.nconst = n.nconst
"""


def acclaimed_titles_list_semantics(spark: SparkSession, folder: str) -> DataFrame:
    """Acclaimed movies with repeated ids matched one to one, titles from first stored rows."""
    return catalogue.acclaimed_titles_list_semantics(
        read_table(spark, folder, "title_basics", stored_order=True),
        read_table(spark, folder, "title_ratings"),
    )


def top_title_by_decade_genre_list_semantics(spark: SparkSession, folder: str) -> DataFrame:
    """Best movie per decade and genre, each title row once, values from first stored rows."""
    return catalogue.top_title_by_decade_genre_list_semantics(
        read_table(spark, folder, "title_basics", stored_order=True),
        read_table(spark, folder, "title_ratings", stored_order=True),
    )


def count_qualified_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Per person row, known-for titles whose first stored row started in 2010-2021."""
    return catalogue.count_qualified_titles(
        read_table(spark, folder, "title_basics", stored_order=True),
        read_table(spark, folder, "name_basics", stored_order=True),
    )


def catalogue_report(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the delivered lines once, then answer all four questions in one result.

    The delivery (``tsv_lines``) is parsed into typed Parquet tables in a new
    folder under the cluster's shared checkpoint folder; see ``report_from_lines``.
    """
    return report_from_lines(read_table(spark, folder, "tsv_lines"), new_run_dir(spark, "catalogue-report"))


QUESTIONS = ("genre_runtime_stats", "acclaimed_titles", "top_title_by_decade_genre", "prolific_people")


def catalogue_report_layout(spark: SparkSession, folder: str) -> DataFrame:
    """The four answers for a delivery of text (``delivery_text``) as one sorted table.

    ``question`` is the place of the answer in ``QUESTIONS``, from 1, and ``name`` the title or the
    person's name. Rows are sorted by question, decade, genre, name and title_count.
    """
    lines = split_text(read_table(spark, folder, "delivery_text")).drop("place")
    report = report_from_lines(lines, new_run_dir(spark, "catalogue-report"))
    number = F.array_position(F.array(*[F.lit(q) for q in QUESTIONS]), F.col("report")).cast("int")
    return report.select(
        number.alias("question"), "decade", "genre", F.coalesce("title", "name").alias("name"),
        "avg_runtime", "min_runtime", "max_runtime", "title_count",
    ).orderBy("question", "decade", "genre", "name", "title_count")


def report_from_lines(lines: DataFrame, work_dir: str) -> DataFrame:
    """The four answers for a delivery of raw lines, stacked and told apart by ``report``.

    The lines are ingested into typed Parquet tables in ``work_dir`` (a new
    folder); the questions then read only the columns they need from those
    tables rather than re-parsing text. Columns: report, decade, genre, title,
    name, avg_runtime, min_runtime, max_runtime, title_count; each answer
    fills its own columns.
    """
    spark = lines.sparkSession
    ingest_catalogue(lines, work_dir)
    titles = read_ingested(spark, work_dir, "title_basics")
    ratings = read_ingested(spark, work_dir, "title_ratings")
    people = read_ingested(spark, work_dir, "name_basics")
    empty_int = F.lit(None).cast("int")
    empty_str = F.lit(None).cast("string")
    empty_dbl = F.lit(None).cast("double")

    def shape(df: DataFrame, report: str, **cols) -> DataFrame:
        names = {
            "decade": empty_int, "genre": empty_str, "title": empty_str, "name": empty_str,
            "avg_runtime": empty_dbl, "min_runtime": empty_int, "max_runtime": empty_int,
            "title_count": empty_int,
        }
        names.update({k: F.col(v) for k, v in cols.items()})
        return df.select(F.lit(report).alias("report"), *[c.alias(k) for k, c in names.items()])

    stats = catalogue.genre_runtime_stats(titles)
    acclaimed = catalogue.acclaimed_titles(titles, ratings)
    best = catalogue.top_title_by_decade_genre(titles, ratings)
    people_out = catalogue.prolific_people(titles, people)
    return (
        shape(stats, "genre_runtime_stats", genre="genre", avg_runtime="avg_runtime",
              min_runtime="min_runtime", max_runtime="max_runtime")
        .unionByName(shape(acclaimed, "acclaimed_titles", title="title"))
        .unionByName(shape(best, "top_title_by_decade_genre", decade="decade", genre="genre", title="title"))
        .unionByName(shape(people_out, "prolific_people", name="name", title_count="title_count"))
    )
