"""Every past state of the catalogue's rows, with the versions between which it held.

A version is a complete table or a delivery; it gives at most one row per id. What each
version said is kept as it came, next to the history made of it. A row that a version only
confirmed leaves no trace in the history, but matters once an earlier version
arrives late and differs, so the history is always made from what all versions said.

Every version is stored in buckets by id. If all have the same number of buckets, making a history
reads them bucket by bucket, and rows move between tasks only once, when their version is added.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstat.operators.aggregates import first_row_per_key
from reelstat.schemas import TSV_FILES, TsvFile


def add_version(rows: DataFrame, spec: TsvFile, version: int, order: tuple[str, ...], path: str) -> None:
    """Keep a version's first row per id, in the given order, below ``path``.

    Versions may come in any order, but each only once. There are as many buckets as shuffle
    partitions, so that each is written by one task.
    """
    spark, key, name = rows.sparkSession, spec.columns[0], _new_name(spec)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    said = first_row_per_key(rows, key, spec.columns, order)
    said.write.format("parquet").bucketBy(buckets, key).option(
        "path", os.path.join(path, spec.table, f"buckets={buckets}", f"version={version}")).saveAsTable(name)
    spark.sql(f"DROP TABLE {name}")  # the name only: the files stay


def _new_name(spec: TsvFile) -> str:
    """A name for the session's catalog, which Spark needs to write or read buckets."""
    return f"{spec.table}_{uuid.uuid4().hex}"


def history(said: DataFrame, spec: TsvFile) -> DataFrame:
    """Periods without change, from what versions said: the table's columns, valid_from and valid_to.

    ``valid_to`` is the version that brought a different row, null if none did. An id that a version
    does not have keeps its row. Nulls are equal, and the order of lists matters.
    """
    by_version = Window.partitionBy(spec.columns[0]).orderBy("version")
    row = F.struct(*spec.columns)
    first = F.row_number().over(by_version) == 1
    changed = said.withColumn("changed", first | ~F.lag(row).over(by_version).eqNullSafe(row)).where("changed")
    return changed.select(*spec.columns, F.col("version").alias("valid_from"), F.lead("version").over(by_version).alias("valid_to"))


@contextmanager
def versions(spark: SparkSession, path: str, spec: TsvFile) -> Iterator[DataFrame]:
    """What all versions below ``path`` said about a table; use it within the ``with`` block."""
    folder, name = os.path.join(path, spec.table), _new_name(spec)
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in spec.schema) + ", version int"
    said = spark.read.schema(f"{columns}, buckets int").parquet(folder)
    # The number of buckets is part of each file's path, so one row tells it, and no file is read to see if others differ.
    kept = said.select("buckets")
    some = kept.first()
    if some is None or kept.where(F.col("buckets") != some.buckets).first():
        yield said
        return
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY (version) CLUSTERED BY ({spec.columns[0]}) "
              f"INTO {some.buckets} BUCKETS LOCATION :path", {"path": os.path.join(folder, f"buckets={some.buckets}")})
    try:
        spark.catalog.recoverPartitions(name)
        yield spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")


def write_histories(spark: SparkSession, said_path: str, out_dir: str) -> DataFrame:
    """Write each table's history to ``out_dir``, a new folder; list table_name, id, valid_from and valid_to."""
    periods = []
    for spec in TSV_FILES.values():
        path = os.path.join(out_dir, f"{spec.table}.parquet")
        with versions(spark, said_path, spec) as said:
            history(said, spec).write.parquet(path)
        periods.append(spark.read.parquet(path).select(
            F.lit(spec.table).alias("table_name"), F.col(spec.columns[0]).alias("id"), "valid_from", "valid_to"))
    return periods[0].union(periods[1]).union(periods[2]).union(periods[3])
