"""Search jobs over a folder of tables. Each takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstat.plans import search
from reelstat.sources.tables import read_table


def search_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For each text of the table benchmark, the ten documents that match its words best."""
    return search.search_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
