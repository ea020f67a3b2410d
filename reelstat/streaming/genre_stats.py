"""Per-genre runtime statistics kept current while title rows arrive as a stream.

State per genre is (occurrences, runtime sum, minimum, maximum), held by
Spark's state store and checkpointed with the query. The mean is derived from
the exact integer sum and count only when the result is read, so no rounding
accumulates across batches. Each micro-batch writes only the genres it
changed (update mode); the current result is the latest row of every genre.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.plans.catalogue import genre_occurrences


def running_genre_state(titles: DataFrame) -> DataFrame:
    """Streaming aggregation of runtime count, sum, minimum and maximum per genre."""
    return genre_occurrences(titles).groupBy("genre").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.sum(F.col("runtimeMinutes").cast("bigint")).alias("runtime_sum"),
        F.min("runtimeMinutes").alias("min_runtime"),
        F.max("runtimeMinutes").alias("max_runtime"),
    )


def _write_batch(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Overwriting this batch's own folder makes a replayed batch idempotent.
        batch.write.mode("overwrite").parquet(os.path.join(out_dir, f"batch_id={batch_id}"))

    return write


def start_genre_stats_stream(titles_stream: DataFrame, out_dir: str, checkpoint_dir: str,
                             available_now: bool = True, processing_time: str | None = None):
    """Start the streaming statistics query; returns the ``StreamingQuery``.

    ``available_now`` processes everything present and stops; otherwise the
    query runs on a ``processing_time`` trigger until stopped.
    """
    writer = (
        running_genre_state(titles_stream)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_write_batch(out_dir))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def current_genre_stats(spark: SparkSession, out_dir: str) -> DataFrame:
    """The statistics as of the last committed batch: one row per genre.

    Columns: avg_runtime, min_runtime, max_runtime, genre.
    """
    updates = spark.read.parquet(out_dir)
    latest = updates.groupBy("genre").agg(
        F.max_by(F.struct("occurrences", "runtime_sum", "min_runtime", "max_runtime"), "batch_id").alias("s")
    )
    return latest.select(
        (F.col("s.runtime_sum") / F.col("s.occurrences")).cast("double").alias("avg_runtime"),
        F.col("s.min_runtime").alias("min_runtime"),
        F.col("s.max_runtime").alias("max_runtime"),
        "genre",
    )
