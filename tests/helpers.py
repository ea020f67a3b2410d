"""Building small delivery tables inside tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstat.schemas import TSV_LINES
from reelstat.sources import tsv


def lines_df(spark: SparkSession, files: dict[str, list[str]]) -> DataFrame:
    """A tsv_lines table from raw lines per file; ``|`` in a line stands for a TAB."""
    rows = []
    for file, lines in files.items():
        for i, line in enumerate(lines, start=1):
            rows.append((file, i * 10, line.replace("|", "\t")))
    return spark.createDataFrame(rows, TSV_LINES)


def load_all(spark: SparkSession, files: dict[str, list[str]]) -> dict[str, DataFrame]:
    """Typed tables (without line_no) loaded from raw lines."""
    lines = lines_df(spark, files)
    return {
        "title_basics": tsv.load_title_basics(lines).drop("line_no"),
        "title_ratings": tsv.load_title_ratings(lines).drop("line_no"),
        "title_crew": tsv.load_title_crew(lines).drop("line_no"),
        "name_basics": tsv.load_name_basics(lines).drop("line_no"),
    }
