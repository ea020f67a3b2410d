"""Reading the typed catalogue tables.

Some catalogue rules depend on *stored order* ("the first row of an id"). A
DataFrame has no order of its own, so the readers can expose the order the rows
have in storage as two ordinary columns, taken from Spark's file metadata: the
file name and the row's position inside that file. Rules that need "first"
then aggregate with ``min_by`` over those columns, which stays a distributed,
partially aggregated operation instead of a driver-side lookup.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

STORED_FILE = "stored_file"
STORED_POS = "stored_pos"
STORED_ORDER = (STORED_FILE, STORED_POS)

CATALOGUE_TABLES = ("title_basics", "title_ratings", "title_crew", "name_basics")


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str, stored_order: bool = False) -> DataFrame:
    """Read one table of a catalogue folder.

    With ``stored_order`` the result carries ``stored_file`` and ``stored_pos``,
    the row's file name and position within that file.
    """
    df = spark.read.parquet(table_path(folder, name))
    if stored_order:
        df = with_stored_order(df)
    return df


def with_stored_order(df: DataFrame) -> DataFrame:
    """Add the storage position columns to a DataFrame straight off a file scan."""
    return df.select(
        "*",
        F.col("_metadata.file_name").alias(STORED_FILE),
        F.col("_metadata.row_index").alias(STORED_POS),
    )


def stored_order_key(order: tuple[str, ...] | list[str] = STORED_ORDER) -> Column:
    """One comparable value for the stored order, for ``min_by`` and ``min``."""
    return F.struct(*[F.col(c) for c in order])
