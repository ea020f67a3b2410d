"""Small helpers that the operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.session import shared_dir


def keep(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared folder, so that a lost executor costs nothing.

    The session removes the files when the result is no longer used, if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint()


def splittable_join(rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join rows to a lookup of one row per key in a way that lets Spark split a hot key's rows.

    Adaptive execution splits a partition only if both sides are shuffled for the join alone. An
    aggregated lookup is already dealt by its key; the second, computed join key, which is always
    0, makes Spark deal it anew.
    """
    zero = F.pmod(F.xxhash64(F.col(key)), F.lit(1))
    return rows.withColumn("_one", zero).join(lookup.withColumn("_one", zero), [key, "_one"], how).drop("_one")


def bounded_sample(docs: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """The rows of ``docs`` for at most ``size`` of the doc_ids in ``ids``, picked by a hash of the id.

    The picked ids are few by construction, so they are broadcast and no text is shuffled.
    """
    picked = ids.select("doc_id").where("doc_id is not null").distinct()
    picked = picked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
    return docs.join(F.broadcast(picked), "doc_id", "left_semi")


def without_ids(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is not in ``dropped``; rows without an id stay."""
    return docs.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
