"""Continuous ingestion of delivered TSV lines.

Every micro-batch of lines is checked and typed exactly as the batch ingestion
does it and added to the same five tables, in a folder of its own per batch. A
replayed batch overwrites only its own folders, so a stop and restart at any
point neither loses nor repeats a line. Validity is decided line by line, so the
result does not depend on how lines fall into batches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

from reelstat.plans.ingest import delivered_tables


def _write_batch(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Overwriting only this batch's own folders makes a replayed batch idempotent.
        for name, rows in delivered_tables(batch).items():
            rows.write.mode("overwrite").parquet(os.path.join(out_dir, name, f"batch_id={batch_id}"))

    return write


def start_ingest_stream(lines_stream: DataFrame, out_dir: str, checkpoint_dir: str,
                        available_now: bool = True, processing_time: str | None = None):
    """Start the continuous ingestion query; returns the ``StreamingQuery``."""
    writer = (
        lines_stream.writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_write_batch(out_dir))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
