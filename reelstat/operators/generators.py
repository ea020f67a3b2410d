"""Row generators: one output row per list element.

A null list keeps its row (with a null element); an empty list gives no row.
``explode_outer`` would also keep empty lists, so the null case is made
explicit instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def explode_list(arr: str | Column) -> Column:
    """Explode that keeps a row for a null list and none for an empty list."""
    a = F.col(arr) if isinstance(arr, str) else arr
    return F.explode(F.coalesce(a, F.array(F.lit(None).cast(StringType()))))


def explode_genres(titles: DataFrame, keep: tuple[str, ...] = ("tconst",)) -> DataFrame:
    """One row per genre element of each title; columns ``keep`` plus ``genre``."""
    return titles.select(*keep, explode_list("genres").alias("genre"))


def explode_known_titles(people: DataFrame, keep: tuple[str, ...] = ("nconst", "primaryName")) -> DataFrame:
    """One row per known-for title id of each person; columns ``keep`` plus ``tconst``."""
    return people.select(*keep, explode_list("knownForTitles").alias("tconst"))
