"""Reading delivered TSV text files into numbered lines.

The delivery format has no quoting, so a line is exactly one record; Spark's
text source splits large files into blocks read in parallel. What a text
scan does not give is each line's number in its file. It is derived here
without sending a file through one task:

1. The text is scanned once. Each line is written to the shared folder with
   its file, the start of its block and its position there: within a task,
   rows of one block arrive in file order with consecutive
   ``monotonically_increasing_id`` values. How Spark cuts files into blocks can
   change between two scans, so nothing is taken from a second one.
2. The lines of every block are counted, and a running sum over the blocks of
   each delivered file, in order, gives the number of lines before each block.
3. Each line's number is its position plus the lines before its block.

Line numbers start at 1 and count every line, blank ones included. A delivered file
may also be a folder of that name (``title.crew.tsv/``), whose text files follow one
another in the order of their names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelstat.schemas import TSV_FILES
from reelstat.session import new_run_dir

_COMPRESSED = (".gz", ".bz2", ".zst", ".lz4", ".snappy", ".deflate")


def read_delivery(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Delivered text files as a line table: file, line_no, line.

    ``file`` is the file's name (``title.basics.tsv`` and so on) with any
    compression suffix removed; ``line_no`` is the 1-based line number.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    scanned = new_run_dir(spark, "delivered-lines")
    spark.read.format("text").load(paths).select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"),
    ).write.parquet(scanned)
    lines = spark.read.parquet(scanned)
    blocks = lines.groupBy("_path", "_block").agg(
        F.min("_id").alias("_first_id"), F.count(F.lit(1)).alias("_lines")
    )
    whole = F.regexp_replace("_path", r"(?<=\.tsv)/[^/]+$", "")
    in_file = Window.partitionBy(whole).orderBy("_path", "_block").rowsBetween(Window.unboundedPreceding, 0)
    offsets = blocks.select(
        "_path", "_block", (F.sum("_lines").over(in_file) - F.col("_lines") - F.col("_first_id")).alias("_shift")
    )
    numbered = lines.join(offsets, ["_path", "_block"], "inner").withColumn(
        "_name", F.when(whole == F.col("_path"), F.col("_name")).otherwise(F.regexp_extract(whole, "[^/]+$", 0)))
    return numbered.select(
        _strip_compression(F.col("_name")).alias("file"),
        (F.col("_id") + F.col("_shift") + F.lit(1)).alias("line_no"),
        "line",
    )


def _strip_compression(name):
    out = name
    for ext in _COMPRESSED:
        out = F.when(name.endswith(ext), F.expr(f"substring(_name, 1, length(_name) - {len(ext)})")).otherwise(out)
    return out


def split_text(texts: DataFrame) -> DataFrame:
    """The lines of delivered text (file, line_no, text): file, line_no, place and line.

    A line ends at LF, CR LF or CR, which is not part of it; an end at the end of the text starts no
    further line. ``place`` is the line's number within its text, from 0.
    """
    ends = r"\r\n|\n|\r"
    lines = F.split(F.regexp_replace("text", rf"({ends})\z", ""), ends)
    return texts.select("file", "line_no", F.posexplode(lines).alias("place", "line"))


def delivery_paths(folder: str) -> list[str]:
    """The four catalogue files of a delivery folder, as paths."""
    return [os.path.join(folder, name) for name in TSV_FILES]
