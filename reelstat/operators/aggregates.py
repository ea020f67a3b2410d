"""Grouped aggregations.

All of these are declarative aggregates, so Spark computes them in two
phases: a partial aggregate inside each task before the shuffle and a final
merge after it. A key that holds a large share of the rows therefore sends one
partial result per task across the network, never all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from reelstat.sources.tables import STORED_ORDER, stored_order_key


def group_avg(df: DataFrame, key: str = "titleType", value: str = "runtimeMinutes",
              name: str = "avg_runtime") -> DataFrame:
    """Mean of the non-null values per key (null keys form their own group)."""
    return df.groupBy(key).agg(F.avg(value).alias(name))


def group_min(df: DataFrame, key: str = "titleType", value: str = "runtimeMinutes",
              name: str = "min_runtime") -> DataFrame:
    """Smallest non-null value per key."""
    return df.groupBy(key).agg(F.min(value).alias(name))


def group_max(df: DataFrame, key: str = "titleType", value: str = "runtimeMinutes",
              name: str = "max_runtime") -> DataFrame:
    """Largest non-null value per key."""
    return df.groupBy(key).agg(F.max(value).alias(name))


def descending_float(c: str | Column) -> Column:
    """A sort value whose ascending order is ``c`` descending, NaN counting as largest."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(col), F.lit(float("-inf")).cast(FloatType())).otherwise(-col)


def group_argmax(df: DataFrame, keys: Sequence[str], score: str, tie_breakers: Sequence[str],
                 carry: Sequence[str] = ()) -> DataFrame:
    """The top row of each group: highest ``score``, then smallest tie-breakers.

    Implemented as ``min`` over one struct (negated score, tie-breakers,
    carried columns), so the reduction is partial per task before the shuffle
    and no group is ever collected. Columns: keys, score, tie-breakers, carry.
    """
    parts = [descending_float(score).alias("_neg_score"), F.col(score).alias("_score")]
    parts += [F.col(c).alias(f"_t{i}") for i, c in enumerate(tie_breakers)]
    parts += [F.col(c).alias(f"_c{i}") for i, c in enumerate(carry)]
    best = df.groupBy(*keys).agg(F.min(F.struct(*parts)).alias("_best"))
    out = [F.col(k) for k in keys] + [F.col("_best._score").alias(score)]
    out += [F.col(f"_best._t{i}").alias(c) for i, c in enumerate(tie_breakers)]
    out += [F.col(f"_best._c{i}").alias(c) for i, c in enumerate(carry)]
    return best.select(*out)


def group_collect(df: DataFrame, key: str, value: str, key_name: str, list_name: str) -> DataFrame:
    """All values of each key (null keys excluded), sorted ascending, repeats kept.

    ``collect_list`` is partially aggregated, but each key's whole list ends up
    in one output row: use it for groups of bounded size.
    """
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias(key_name))
        .agg(F.sort_array(F.collect_list(value)).alias(list_name))
    )


def group_nested(df: DataFrame, outer: str, inner: str, value: str, map_name: str) -> DataFrame:
    """Two-level grouping: per ``outer`` key, a map from ``inner`` key to sorted values.

    The first level groups by (outer, inner); the second folds those rows into
    one map per outer key. Null inner keys cannot be map keys and are dropped.
    """
    lists = (
        df.where(F.col(inner).isNotNull())
        .groupBy(outer, inner)
        .agg(F.sort_array(F.collect_list(value)).alias("_values"))
    )
    return lists.groupBy(outer).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col(inner), F.col("_values")))).alias(map_name)
    )


def first_row_per_key(df: DataFrame, key: str, columns: Sequence[str] | None = None,
                      order: Sequence[str] = STORED_ORDER) -> DataFrame:
    """Exactly one row per key: the whole row that comes first in ``order``.

    ``min_by`` over the order columns keeps row values together (never mixed
    across rows) and is reduced per task before the shuffle.
    """
    cols = list(columns) if columns is not None else [c for c in df.columns if c not in order]
    others = [c for c in cols if c != key]
    first = df.groupBy(key).agg(F.min_by(F.struct(*others), stored_order_key(order)).alias("_first"))
    return first.select(*[F.col(key) if c == key else F.col(f"_first.{c}").alias(c) for c in cols])


def first_value_per_key(df: DataFrame, key: str, values: Sequence[str],
                        order: Sequence[str] = STORED_ORDER) -> DataFrame:
    """Per key, the named values of the first row in ``order``: one row per key."""
    first = df.groupBy(key).agg(F.min_by(F.struct(*values), stored_order_key(order)).alias("_first"))
    return first.select(key, *[F.col(f"_first.{v}").alias(v) for v in values])
