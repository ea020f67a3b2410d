"""The four analytical questions over the typed catalogue tables.

Each function extends the logical plan of its input DataFrames and returns a
DataFrame; the caller's action runs it. Constants of the questions are keyword
parameters with the catalogue's usual values as defaults.

Plan shape, per question (``=>`` is a shuffle):

* genre_runtime_stats: scan, filter, explode, partial aggregate => final
  aggregate. One scan and one exchange; all three statistics share them.
* acclaimed_titles: both sides filtered at the scan => join (broadcast at run
  time when the qualifying ratings are small).
* top_title_by_decade_genre: ratings reduced to their best rating per id =>
  lookup join, explode after the join, partial argmax => final argmax =>
  range sort of the small result.
* prolific_people: title rows in range counted per id => lookup join with
  the known-for entries => partial sum => final sum and threshold.

A lookup join (``reelstat.operators.joins.lookup_join``) is one that Spark can
broadcast, or split where one id has very many rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from reelstat.functions.columns import decade_bucket
from reelstat.operators.aggregates import first_value_per_key, group_argmax
from reelstat.operators.filters import filter_not_null, filter_rating_votes
from reelstat.operators.joins import known_title_entries, lookup_join
from reelstat.sources.tables import STORED_ORDER


def genre_occurrences(titles: DataFrame) -> DataFrame:
    """(genre, runtimeMinutes) for every genre element of titles with a runtime and genres."""
    rows = filter_not_null(titles, ("runtimeMinutes", "genres"))
    return rows.select(F.explode("genres").alias("genre"), "runtimeMinutes")


def genre_runtime_stats(titles: DataFrame) -> DataFrame:
    """Mean, minimum and maximum runtime per genre, every title type counting.

    A genre listed twice in a row counts twice; a genre seen only with null
    runtimes has no row. Columns: avg_runtime, min_runtime, max_runtime, genre.
    """
    return (
        genre_occurrences(titles)
        .groupBy("genre")
        .agg(
            F.avg("runtimeMinutes").alias("avg_runtime"),
            F.min("runtimeMinutes").alias("min_runtime"),
            F.max("runtimeMinutes").alias("max_runtime"),
        )
        .select("avg_runtime", "min_runtime", "max_runtime", "genre")
    )


def _movies(titles: DataFrame, title_type: str, years: tuple[int, int]) -> DataFrame:
    return titles.where(
        (F.col("titleType") == F.lit(title_type))
        & F.col("primaryTitle").isNotNull()
        & F.col("startYear").between(years[0], years[1])
    )


def acclaimed_titles(titles: DataFrame, ratings: DataFrame, title_type: str = "movie",
                     years: tuple[int, int] = (1990, 2018), min_rating: float = 7.5,
                     min_votes: int = 500000) -> DataFrame:
    """Titles of movies in ``years`` with a rating and vote count at or above the bounds.

    Every title row pairs with every rating row of its id, and nothing is
    deduplicated, so two films sharing a name give two rows. Column: title.

    Both join inputs are plain filtered scans, so adaptive execution sees the
    real size of the (very selective) qualifying ratings at run time and
    broadcasts them, or splits the partitions of a hot id when they are large.
    """
    films = _movies(titles, title_type, years).select("tconst", "primaryTitle")
    good = filter_rating_votes(ratings, min_rating, min_votes).select("tconst")
    return films.join(good, "tconst", "inner").select(F.col("primaryTitle").alias("title"))


def _check_decade_range(years: tuple[int, int], base_year: int) -> None:
    if years[0] < base_year:
        raise ValueError("the year range may not start before the base year of the decades")


def top_title_by_decade_genre(titles: DataFrame, ratings: DataFrame, title_type: str = "movie",
                              years: tuple[int, int] = (1900, 1999), base_year: int = 1900) -> DataFrame:
    """Best-rated title per decade and genre, sorted by decade and genre.

    Highest averageRating wins; among equal ratings the smallest title in
    binary order. No vote threshold applies. Columns: decade, genre, title.

    Only the best rating of an id can win for any of that id's title rows, so
    ratings are first reduced to one maximum per id and joined as a lookup
    (``lookup_join``): the join never multiplies rows.
    """
    _check_decade_range(years, base_year)
    films = (
        _movies(titles, title_type, years)
        .where(F.col("genres").isNotNull())
        .select("tconst", decade_bucket("startYear", base_year).alias("decade"),
                F.col("primaryTitle").alias("title"), "genres")
    )
    best_rating = ratings.groupBy("tconst").agg(F.max("averageRating").alias("averageRating"))
    candidates = lookup_join(films, best_rating, "tconst", "inner").select(
        "decade", F.explode("genres").alias("genre"), "title", "averageRating"
    )
    best = group_argmax(candidates, ["decade", "genre"], "averageRating", ["title"])
    return best.select("decade", "genre", "title").orderBy("decade", "genre")


def titles_in_range_per_id(titles: DataFrame, years: tuple[int, int]) -> DataFrame:
    """Number of title rows per id whose start year lies in ``years``: one row per id."""
    return (
        titles.where(F.col("startYear").between(years[0], years[1]))
        .groupBy("tconst")
        .agg(F.count(F.lit(1)).alias("_in_range"))
    )


def known_for_scores(titles: DataFrame, people: DataFrame, years: tuple[int, int] = (2010, 2021),
                     keep_zero: bool = True) -> DataFrame:
    """Per (nconst, primaryName), how many title rows of the known-for entries start in ``years``.

    Only people with a name and a known-for list take part; an id listed twice
    counts twice and repeated person rows add up. With ``keep_zero`` people
    whose total is 0 keep a row. Columns: nconst, name, title_count (bigint).

    Title rows in range are first counted per id, so the join never multiplies
    entries by repeated title rows. One title may be known-for by a tenth of
    all people: ``lookup_join`` lets Spark spread such hot ids over many tasks. The sum
    is then reduced per task before its exchange.
    """
    entries = known_title_entries(people.where(F.col("primaryName").isNotNull()))
    hits = titles_in_range_per_id(titles, years)
    joined = lookup_join(entries, hits, "tconst", "left" if keep_zero else "inner")
    return joined.groupBy("nconst", "primaryName").agg(
        F.coalesce(F.sum("_in_range"), F.lit(0)).cast("bigint").alias("title_count")
    ).withColumnRenamed("primaryName", "name")


def prolific_people(titles: DataFrame, people: DataFrame, years: tuple[int, int] = (2010, 2021),
                    min_titles: int = 2) -> DataFrame:
    """Names of people known for at least ``min_titles`` titles that started in ``years``.

    Grouped by (nconst, primaryName) so namesakes stay apart; the crew table
    and title types play no role. Columns: name, title_count (int).

    With a positive minimum, entries without a title in range can never count,
    so the join is an inner join against the per-id counts.
    """
    scores = known_for_scores(titles, people, years, keep_zero=min_titles <= 0)
    return scores.where(F.col("title_count") >= F.lit(min_titles)).select(
        "name", F.col("title_count").cast(IntegerType()).alias("title_count")
    )


def director_title_counts(titles: DataFrame, crew: DataFrame, people: DataFrame,
                          years: tuple[int, int] = (2010, 2021), min_titles: int = 2) -> DataFrame:
    """Directors credited on at least ``min_titles`` different titles that started in ``years``.

    A title counts once per director, however often its rows or the director's
    credit are repeated. The name is the smallest non-null primaryName among
    the id's person rows (null for an unknown person).
    Columns: nconst, name, title_count (bigint).

    One director can hold a tenth of all credits; the count is reduced per
    task before its exchange, and the name lookup joins one row per director.
    """
    credits = crew.select("tconst", F.explode("directors").alias("nconst")).distinct()
    in_range = titles.where(F.col("startYear").between(years[0], years[1])).select("tconst").distinct()
    counted = (
        lookup_join(credits, in_range, "tconst", "inner")
        .groupBy("nconst")
        .agg(F.count(F.lit(1)).alias("title_count"))
        .where(F.col("title_count") >= F.lit(min_titles))
    )
    names = people.groupBy("nconst").agg(F.min("primaryName").alias("name"))
    return counted.join(names, "nconst", "left").select("nconst", "name", "title_count")


# ---------------------------------------------------------------------------
# The same questions under list semantics: each title row counts once,
# repeated ids are matched one to one, and values come from the first stored
# row of an id.
# These need the stored-order columns (see reelstat.sources.tables).


def acclaimed_titles_list_semantics(titles: DataFrame, ratings: DataFrame, title_type: str = "movie",
                                    years: tuple[int, int] = (1990, 2018), min_rating: float = 7.5,
                                    min_votes: int = 500000,
                                    order: tuple[str, ...] = STORED_ORDER) -> DataFrame:
    """Acclaimed titles with repeated ids matched one to one.

    An id with a qualifying title rows and b qualifying rating rows gives
    min(a, b) rows, all showing the title of the id's first stored movie row
    that has a title and a start year. Column: title.
    """
    a = _movies(titles, title_type, years).groupBy("tconst").agg(F.count(F.lit(1)).alias("_a"))
    b = filter_rating_votes(ratings, min_rating, min_votes).groupBy("tconst").agg(F.count(F.lit(1)).alias("_b"))
    named = titles.where(
        (F.col("titleType") == F.lit(title_type)) & F.col("primaryTitle").isNotNull() & F.col("startYear").isNotNull()
    )
    first = first_value_per_key(named.join(b, "tconst", "left_semi"), "tconst", ("primaryTitle",), order)
    matched = a.join(b, "tconst").join(first, "tconst")
    return matched.select(
        F.explode(F.sequence(F.lit(1), F.least("_a", "_b").cast("int"))).alias("_copy"), "primaryTitle"
    ).select(F.col("primaryTitle").alias("title"))


def top_title_by_decade_genre_list_semantics(titles: DataFrame, ratings: DataFrame, title_type: str = "movie",
                                             years: tuple[int, int] = (1900, 1999), base_year: int = 1900,
                                             order: tuple[str, ...] = STORED_ORDER) -> DataFrame:
    """Best-rated title per decade and genre, each title row counting once.

    A qualifying title row (a movie with title and genres, in range, whose id
    has a rating) gives one candidate per genre element, rated by the id's
    first stored rating row and named by the id's first qualifying title row.
    Columns: decade, genre, title, sorted by decade and genre.

    The first title of each id is a partial ``min_by`` aggregate joined back on
    the id (``lookup_join``), so an id with very many rows is reduced per task
    instead of being buffered whole in one window partition.
    """
    _check_decade_range(years, base_year)
    first_rating = first_value_per_key(ratings, "tconst", ("averageRating",), order)
    films = _movies(titles, title_type, years).where(F.col("genres").isNotNull())
    # Whether an id is rated is the same for all its rows, so its first title can be taken before the join.
    first_title = first_value_per_key(films, "tconst", ("primaryTitle",), order)
    known = first_rating.join(first_title.withColumnRenamed("primaryTitle", "title"), "tconst")
    rows = films.select("tconst", decade_bucket("startYear", base_year).alias("decade"), "genres")
    named = lookup_join(rows, known, "tconst", "inner")
    candidates = named.select("decade", F.explode("genres").alias("genre"), "title", "averageRating")
    best = group_argmax(candidates, ["decade", "genre"], "averageRating", ["title"])
    return best.select("decade", "genre", "title").orderBy("decade", "genre")


def count_qualified_titles(titles: DataFrame, people: DataFrame, years: tuple[int, int] = (2010, 2021),
                           min_count: int = 0, order: tuple[str, ...] = STORED_ORDER) -> DataFrame:
    """Per person row, known-for ids whose first stored title row starts in ``years``.

    Person rows are never merged: each is identified by its stored position.
    An id listed twice counts twice; further title rows of an id never
    multiply the count. Rows below ``min_count`` are left out.
    Columns: nconst, name, title_count (int).
    """
    first_year = first_value_per_key(titles, "tconst", ("startYear",), order)
    qualified = first_year.where(F.col("startYear").between(years[0], years[1])).select(
        "tconst", F.lit(1).alias("_hit")
    )
    rows = people.where(F.col("primaryName").isNotNull() & F.col("knownForTitles").isNotNull())
    entries = rows.select(*order, "nconst", "primaryName", F.explode_outer("knownForTitles").alias("tconst"))
    counted = (
        lookup_join(entries, qualified, "tconst", "left")
        .groupBy(*order, "nconst", "primaryName")
        .agg(F.count("_hit").cast(IntegerType()).alias("title_count"))
    )
    return counted.where(F.col("title_count") >= F.lit(min_count)).select(
        "nconst", F.col("primaryName").alias("name"), "title_count"
    )


__all__ = [
    "genre_occurrences",
    "genre_runtime_stats",
    "acclaimed_titles",
    "top_title_by_decade_genre",
    "titles_in_range_per_id",
    "known_for_scores",
    "prolific_people",
    "director_title_counts",
    "acclaimed_titles_list_semantics",
    "top_title_by_decade_genre_list_semantics",
    "count_qualified_titles",
]
