"""Groups of rows that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.llm.tables import keep, splittable_join


def groups(links: DataFrame) -> DataFrame:
    """(node, group) for every node of a table of links (a, b); the group is its smallest node.

    Alternates two steps until nothing changes: every node hands its larger neighbours, then its
    smaller ones, to the smallest node that it knows. Each step is one aggregate and one join,
    neither of which gathers a node's neighbours, so a node with very many links is no burden.
    """
    links = keep(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        links = _hand_over(both, F.col("b") > F.col("a"))
        links = keep(_hand_over(links, F.lit(True)))
        now = links.agg(F.count(F.lit(1)), F.sum(F.hash("a", "b").cast("long"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("group")).union(
        links.select("b", "b").distinct())


def _hand_over(links: DataFrame, which) -> DataFrame:
    """For the links (a, b) that ``which`` picks, (b, smallest that a knows); also (a, smallest)."""
    least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    moved = splittable_join(links.where(which), least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(least.select("a", "low")).where("a > b").distinct()
