"""Streaming jobs over a folder of tables, run until all present input is processed."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from reelstat.plans.ingest import ingest_counts
from reelstat.session import new_run_dir
from reelstat.sources.tables import table_path
from reelstat.streaming.genre_stats import current_genre_stats, start_genre_stats_stream
from reelstat.streaming.ingest import start_ingest_stream
from reelstat.streaming.sessions import current_sessions, start_session_stream


def _is_single_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def stream_table(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table (file or folder) read as a stream, with its schema taken from the footers."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if _is_single_file(spark, path):
        # The file source treats a plain path as a folder; a table stored as a
        # single file is named by a one-file glob pattern instead.
        path = os.path.join(os.path.dirname(path), "{" + os.path.basename(path) + "}")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def genre_runtime_stats_streaming(spark: SparkSession, folder: str, run_dir: str | None = None,
                                  files_per_batch: int | None = None) -> DataFrame:
    """Stream the title table through the running genre statistics and return the result.

    ``run_dir`` holds the run's output and progress. A call with the folder of an
    earlier run, stopped or finished, goes on with what that has not processed;
    without it, a new run starts.
    """
    run_dir = run_dir or new_run_dir(spark, "genre-stats-stream")
    out_dir, checkpoint = os.path.join(run_dir, "out"), os.path.join(run_dir, "checkpoint")
    titles = stream_table(spark, table_path(folder, "title_basics"), files_per_batch)
    start_genre_stats_stream(titles, out_dir, checkpoint).awaitTermination()
    return current_genre_stats(spark, out_dir)


def ingest_catalogue_stream(spark: SparkSession, folder: str, run_dir: str | None = None,
                            files_per_batch: int | None = None) -> DataFrame:
    """Stream the delivered lines into typed tables and quarantine; lines per file and outcome.

    ``run_dir`` works as in ``genre_runtime_stats_streaming``; the tables are in its folder ``out``.
    """
    run_dir = run_dir or new_run_dir(spark, "ingest-stream")
    out_dir, checkpoint = os.path.join(run_dir, "out"), os.path.join(run_dir, "checkpoint")
    lines = stream_table(spark, table_path(folder, "tsv_lines"), files_per_batch)
    start_ingest_stream(lines, out_dir, checkpoint).awaitTermination()
    return ingest_counts(spark, out_dir)


def user_sessions_streaming(spark: SparkSession, folder: str, run_dir: str | None = None,
                            files_per_batch: int | None = None) -> DataFrame:
    """Stream the events into sessions per user, late events included, and return the sessions.

    ``run_dir`` works as in ``genre_runtime_stats_streaming``.
    """
    run_dir = run_dir or new_run_dir(spark, "session-stream")
    out_dir, checkpoint = os.path.join(run_dir, "out"), os.path.join(run_dir, "checkpoint")
    events = stream_table(spark, table_path(folder, "events"), files_per_batch)
    start_session_stream(events, out_dir, checkpoint).awaitTermination()
    return current_sessions(spark, out_dir)


USER_SESSIONS_SQL = """
WITH known AS (SELECT DISTINCT event_id, user_id, ts FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
marked AS (
  SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) >= INTERVAL 30 MINUTE, true) AS opens FROM known),
numbered AS (
  SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY ts) AS session FROM marked)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(DISTINCT event_id) AS event_count
FROM numbered GROUP BY user_id, session
"""
