"""Joins between titles, ratings and people.

All are equi-joins on the title id. Joins of two plain inputs are left to
Catalyst: a broadcast hash join when a side is small, a sort-merge join
otherwise, with adaptive execution splitting the partitions of a hot id (one
title may be among the known-for titles of a tenth of all people).

Where only one value per id is wanted, the lookup side is first reduced to one
row per id, so the join never multiplies rows. Such joins go through
``lookup_join``, which lets adaptive execution split hot ids there too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.operators.aggregates import first_value_per_key
from reelstat.operators.generators import explode_known_titles
from reelstat.sources.tables import STORED_ORDER


def lookup_join(entries: DataFrame, lookup: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Join many entries to a lookup holding at most one row per key, safe for hot keys.

    Spark splits the partition of a hot key only if both sides are shuffled for
    the join alone, and an aggregated lookup is already dealt by its key. The
    second join key, computed from the first and always 0, makes Spark deal it
    anew. Whether the lookup is broadcast is left to Spark.
    """
    zero = F.pmod(F.xxhash64(F.col(key)), F.lit(1))
    return entries.withColumn("_zero", zero).join(lookup.withColumn("_zero", zero), [key, "_zero"], how).drop("_zero")


def join_titles_ratings(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every title row paired with every rating row of the same id (m x n rows)."""
    return titles.select("tconst", "primaryTitle", "startYear").join(
        ratings.select("tconst", "averageRating", "numVotes"), "tconst", "inner"
    )


def known_title_entries(people: DataFrame, keep: Sequence[str] = ("nconst", "primaryName")) -> DataFrame:
    """One entry per known-for title element of each person whose list is not null."""
    return explode_known_titles(people.where(F.col("knownForTitles").isNotNull()), tuple(keep))


def left_join_known_titles(people: DataFrame, titles: DataFrame) -> DataFrame:
    """Each known-for entry paired with every title row of its id, unknown ids kept.

    Columns: nconst, primaryName, tconst, startYear, matched.
    """
    entries = known_title_entries(people)
    years = titles.select("tconst", "startYear", F.lit(True).alias("matched"))
    return entries.join(years, "tconst", "left").select(
        "nconst", "primaryName", "tconst", "startYear", F.coalesce("matched", F.lit(False)).alias("matched")
    )


def semi_join_rated_titles(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Title rows whose id has at least one rating; rating repeats do not multiply them.

    The rated ids are reduced to one row each first (partially, per task), so
    an id with very many ratings sends one row, and the semi join is a lookup.
    """
    rated = ratings.select("tconst").distinct()
    return lookup_join(titles, rated, "tconst", "left_semi")


def lookup_title_attributes(people: DataFrame, titles: DataFrame, order: Sequence[str] = STORED_ORDER) -> DataFrame:
    """Title and start year of the first stored title row of every known-for entry.

    The title side is reduced to one row per id first, so each entry gives
    exactly one row; ids without a title get nulls. Hot ids are split
    (``lookup_join``).
    """
    entries = known_title_entries(people, ("nconst",))
    first = first_value_per_key(titles, "tconst", ("primaryTitle", "startYear"), order)
    return lookup_join(entries, first, "tconst", "left").select("nconst", "tconst", "primaryTitle", "startYear")


def join_group_aggregates(frames: Sequence[DataFrame], key: str) -> DataFrame:
    """Line up per-key aggregates computed separately, by a null-safe match on ``key``.

    A null key is a group of its own in each aggregate, so it is matched too.
    """
    out = frames[0]
    for other in frames[1:]:
        renamed = other.withColumnRenamed(key, "_other_key")
        out = out.join(renamed, out[key].eqNullSafe(renamed["_other_key"]), "inner").drop("_other_key")
    return out
