"""Global sorts and multiset set operations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def sort_by_keys(df: DataFrame, keys: Sequence[str], tie_breakers: Sequence[str] = ()) -> DataFrame:
    """Global ascending sort on a composite key.

    Spark range-partitions on the whole sort key, so many rows sharing the
    first key still spread over several partitions when later keys differ.
    Rows equal in every key would all land in one partition; ``tie_breakers``
    (columns unique per row, such as the stored position) let the range
    partitioner split even those, without changing the order of the keys.
    """
    return df.orderBy(*keys, *tie_breakers)


def intersect_title_ids(left: DataFrame, right: DataFrame, column: str = "tconst") -> DataFrame:
    """Multiset intersection of one column: a value seen m and n times gives min(m, n) rows."""
    return left.select(column).intersectAll(right.select(column))
