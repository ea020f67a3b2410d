"""Row filters. Each is a plain ``where`` that Catalyst pushes into the scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType


def filter_not_null(df: DataFrame, columns: Sequence[str] = ("runtimeMinutes", "genres")) -> DataFrame:
    """Keep rows in which every named column is non-null (empty lists and strings stay)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def filter_title_type(df: DataFrame, title_type: str = "movie") -> DataFrame:
    """Keep rows whose titleType equals ``title_type`` exactly; null fails."""
    return df.where(F.col("titleType") == F.lit(title_type))


def filter_year_range(df: DataFrame, lo: int = 1990, hi: int = 2018, column: str = "startYear") -> DataFrame:
    """Keep rows with ``lo <= column <= hi``; a null year fails."""
    return df.where(F.col(column).between(lo, hi))


def filter_rating_votes(df: DataFrame, min_rating: float = 7.5, min_votes: int = 500000) -> DataFrame:
    """Keep ratings with averageRating >= min_rating and numVotes >= min_votes.

    The rating bound is converted to the column's float type first, so that a
    stored 7.1 passes a bound of 7.1.
    """
    return df.where(
        (F.col("averageRating") >= F.lit(min_rating).cast(FloatType()))
        & (F.col("numVotes") >= F.lit(min_votes))
    )


def filter_min_count(df: DataFrame, key: str = "primaryTitle", n: int = 2, out_key: str = "title",
                     count_name: str = "title_rows") -> DataFrame:
    """Groups of ``key`` (null keys excluded) holding at least ``n`` rows, with their size.

    ``count`` is partially aggregated before the shuffle, so a key that holds a
    large share of all rows costs one partial count per task, not a hot task.
    """
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias(out_key))
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) >= F.lit(n))
    )
