"""Bringing stored catalogue tables up to date with a follow-up delivery."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.operators.aggregates import first_row_per_key
from reelstat.schemas import TSV_FILES
from reelstat.sources.tables import STORED_ORDER, read_table
from reelstat.sources.tsv import load_file


def refresh_catalogue(folder: str, lines: DataFrame, out_dir: str) -> DataFrame:
    """Write the four tables of ``folder`` anew with the rows of a delivery; list what changed.

    ``lines`` has file, line_no, place and line; invalid ones change nothing. Of the valid lines with
    one id, the first by line_no and place counts. Its row replaces all rows of that id, or is added.
    Rows of other ids stay as they are and keep their stored order, so that "the first stored row of
    an id" means the same in the new tables. They go to ``out_dir``, a new folder, under the names
    that they have in ``folder``.

    Returns one row per table and delivered id: table_name, id and change (``added``, ``changed``, or
    ``unchanged`` if all stored rows of the id equal the delivered one).
    """
    spark, changes = lines.sparkSession, []
    for spec in TSV_FILES.values():
        key, picked = spec.columns[0], os.path.join(out_dir, "delivered", spec.table)
        valid = load_file(lines, spec.file, keep=("line_no", "place"))
        first_row_per_key(valid, key, spec.columns, ("line_no", "place")).write.parquet(picked)
        delivered = spark.read.parquet(picked)
        stored = read_table(spark, folder, spec.table, stored_order=True)
        kept = stored.join(delivered, key, "left_anti").orderBy(*STORED_ORDER).select(*spec.columns)
        kept.union(delivered).write.parquet(os.path.join(out_dir, f"{spec.table}.parquet"))
        changes.append(_changes(stored.select(*spec.columns), delivered, key, spec.table))
    return changes[0].union(changes[1]).union(changes[2]).union(changes[3])


def _changes(stored: DataFrame, delivered: DataFrame, key: str, table: str) -> DataFrame:
    new = delivered.select(key, F.struct(*delivered.columns).alias("new"))
    old = stored.select(key, F.struct(*stored.columns).alias("old"))
    compared = new.join(old, key, "left").groupBy(key).agg(
        F.count("old").alias("rows"), F.bool_and(F.col("old").eqNullSafe(F.col("new"))).alias("same"))
    change = F.when(F.col("rows") == 0, "added").when(F.col("same"), "unchanged").otherwise("changed")
    return compared.select(F.lit(table).alias("table_name"), F.col(key).alias("id"), change.alias("change"))
