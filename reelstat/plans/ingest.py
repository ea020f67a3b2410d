"""Batch ingestion of a delivery into typed tables and a quarantine table.

The output folder holds five Parquet tables: ``title_basics``, ``title_ratings``,
``title_crew``, ``name_basics`` and ``quarantine``. Each has its own columns only,
after ``file`` and ``line_no``, so that a row can always be traced back to the
delivery. A typed table is made from its own file's lines. Invalid lines are
picked in a pass of their own: checking a line twice costs less than storing
every row twice, which sharing one pass would take.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from reelstat.schemas import TABLE_SCHEMAS, TSV_FILES
from reelstat.sources.tsv import load_file, tsv_line_errors, validate_tsv

QUARANTINE = "quarantine"

QUARANTINE_SCHEMA = StructType(
    [
        StructField("file", StringType()),
        StructField("line_no", LongType()),
        StructField("reason", StringType()),
        StructField("field", IntegerType()),
        StructField("line", StringType()),
    ]
)


def delivered_tables(lines: DataFrame) -> dict[str, DataFrame]:
    """The rows of every table of a delivery by table name: the four typed ones and ``quarantine``."""
    tables = {spec.table: load_file(lines, spec.file, keep=("file", "line_no")) for spec in TSV_FILES.values()}
    # Few lines are invalid; dealing them anew saves every task from writing a tiny file.
    return tables | {QUARANTINE: tsv_line_errors(lines).hint("rebalance")}


def ingest_catalogue(lines: DataFrame, out_dir: str, strict: bool = False) -> DataFrame:
    """Write the typed tables and the quarantine of a delivery, and count lines per file.

    With ``strict``, the delivery is validated first (one aggregate pass that
    writes nothing) and the job fails before writing if any line is invalid.
    The output folder must be new; a retried task overwrites only its own
    files, so executor loss does not duplicate rows.

    Returns a DataFrame of (file, loaded_rows, rejected_rows) read back from
    the written tables.
    """
    spark = lines.sparkSession
    if strict:
        problems = validate_tsv(lines).limit(1).collect()
        if problems:
            raise ValueError(f"delivery has invalid lines, first kind: {problems[0].asDict()}")
    for name, rows in delivered_tables(lines).items():
        rows.write.mode("errorifexists").parquet(os.path.join(out_dir, name))
    return ingest_counts(spark, out_dir)


def quarantine_lines(lines: DataFrame, out_dir: str) -> DataFrame:
    """Write every invalid line with its reason to a quarantine table; return that table.

    The table holds file, line_no, reason, field and the raw line. The output
    folder must be new.
    """
    tsv_line_errors(lines).write.mode("errorifexists").parquet(out_dir)
    return lines.sparkSession.read.schema(QUARANTINE_SCHEMA).parquet(out_dir)


def ingest_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Loaded and rejected lines per file, from an ingestion output folder."""
    written = reduce(DataFrame.union, [
        read_ingested(spark, out_dir, name).select("file", F.lit(name == QUARANTINE).alias("rejected"))
        for name in (*TABLE_SCHEMAS, QUARANTINE)
    ])
    return written.groupBy("file").agg(
        F.count_if(~F.col("rejected")).alias("loaded_rows"), F.count_if("rejected").alias("rejected_rows")
    )


def read_ingested(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """One typed table (or ``quarantine``) of an ingestion output folder.

    Typed tables have ``file`` and ``line_no`` followed by their own columns.
    """
    schema = QUARANTINE_SCHEMA
    if table != QUARANTINE:
        schema = StructType([*QUARANTINE_SCHEMA.fields[:2], *TABLE_SCHEMAS[table].fields])
    # A continuous ingestion adds the number of the batch, which is no part of the table.
    return spark.read.schema(schema).parquet(os.path.join(out_dir, table)).select(*schema.names)
