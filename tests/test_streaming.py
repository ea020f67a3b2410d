"""Streaming jobs: many batches, stop and restart, and replay of an uncommitted batch."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta

import duckdb
import pytest
from pyspark.sql import functions as F

from reelstat.plans import catalogue
from reelstat.plans.ingest import ingest_catalogue, read_ingested
from reelstat.sources.tables import read_table
from reelstat.streaming import sessions
from reelstat.streaming.jobs import USER_SESSIONS_SQL, genre_runtime_stats_streaming, ingest_catalogue_stream, user_sessions_streaming
from tests.conftest import canon


def _split_into_files(df, folder, parts):
    """Write a table as ``parts`` files named in order, one file per future batch."""
    with_id = df.withColumn("_part", F.abs(F.xxhash64(*df.columns)) % parts)
    for i in range(parts):
        with_id.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"p{i:02d}"))


def _stage(src, dst, names):
    """Expose some part folders' files to the stream source folder."""
    os.makedirs(dst, exist_ok=True)
    for name in names:
        for f in os.listdir(os.path.join(src, name)):
            if f.endswith(".parquet"):
                os.link(os.path.join(src, name, f), os.path.join(dst, f"{name}-{f}"))


def _drop_last_commit(checkpoint):
    # Simulates a crash after the sink wrote a batch but before Spark recorded it.
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def _batch_files(out, batch):
    return sorted(os.path.join(d, f) for d, _, files in os.walk(out) for f in files if f"batch_id={batch}" in d)


def _run_with_a_crash(spark, job, table, name, scratch):
    """Run ``job`` on half of the table's files, lose its last commit, then call it again on all of them."""
    parts, folder, run = (os.path.join(scratch, x) for x in ("parts", "tables", "run"))
    source, out = os.path.join(folder, f"{name}.parquet"), os.path.join(run, "out")
    _split_into_files(table, parts, 4)
    _stage(parts, source, ["p00", "p01"])
    job(spark, folder, run, files_per_batch=1)
    first = _batch_files(out, 0)
    _drop_last_commit(os.path.join(run, "checkpoint"))
    _stage(parts, source, ["p02", "p03"])
    result = job(spark, folder, run, files_per_batch=1).collect()
    assert first and _batch_files(out, 0) == first  # a finished batch isn't done again
    assert _batch_files(out, 3)
    return [tuple(r) for r in result], out


def test_genre_stats_stream_goes_on_after_a_crash(spark, sf001, scratch):
    titles = read_table(spark, sf001, "title_basics")
    got, _ = _run_with_a_crash(spark, genre_runtime_stats_streaming, titles, "title_basics", scratch)
    assert canon(got) == canon([tuple(r) for r in catalogue.genre_runtime_stats(titles).collect()])


def test_ingest_stream_goes_on_after_a_crash_and_equals_batch_ingest(spark, sf001, scratch):
    lines = read_table(spark, sf001, "tsv_lines")
    got, out = _run_with_a_crash(spark, ingest_catalogue_stream, lines, "tsv_lines", scratch)
    batch_out = os.path.join(scratch, "batch")
    assert canon(got) == canon([tuple(r) for r in ingest_catalogue(lines, batch_out).collect()])
    for table in ("title_basics", "title_ratings", "title_crew", "name_basics", "quarantine"):
        streamed = [tuple(r) for r in read_ingested(spark, out, table).collect()]
        batch = [tuple(r) for r in read_ingested(spark, batch_out, table).collect()]
        assert canon(streamed) == canon(batch), table


def _sessions_by_sql(path):
    con = duckdb.connect()
    con.sql(f"CREATE VIEW events AS SELECT * FROM read_parquet('{path}')")
    return con.sql(USER_SESSIONS_SQL).fetchall()


def test_session_stream_goes_on_after_a_crash(spark, sf001, scratch):
    # The parts are drawn by hash, so most events of a batch are late ones.
    got, _ = _run_with_a_crash(spark, user_sessions_streaming, read_table(spark, sf001, "events"), "events", scratch)
    assert canon(got) == canon(_sessions_by_sql(os.path.join(sf001, "events.parquet")))


def test_sessions_with_repeated_events(spark, odd_dir):
    got = [tuple(r) for r in user_sessions_streaming(spark, odd_dir).collect()]
    assert canon(got) == canon(_sessions_by_sql(os.path.join(odd_dir, "events.parquet")))


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin"])
def test_late_events_join_and_move_sessions(spark, scratch, zone):
    rng, start = random.Random(5), datetime(2024, 3, 31)  # clocks in Berlin skip an hour on this day
    rows = [(rng.randrange(90), rng.choice([1, 1, 2, None]), start + timedelta(seconds=rng.randrange(0, 30000, 300)))
            for _ in range(120)] + [(5, 1, None), (7, 3, datetime(1969, 12, 31, 23, 59, 59, 999999)), (8, 3, datetime(1970, 1, 1))]
    table = spark.createDataFrame(rows, "event_id long, user_id long, ts timestamp_ntz")
    table.coalesce(1).write.parquet(os.path.join(scratch, "all"))
    before, out = spark.conf.get("spark.sql.session.timeZone"), os.path.join(scratch, "out")
    write = sessions._write_batch(out, 1800)
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        for k in range(0, len(rows), 25):
            batch = spark.createDataFrame(rows[k : k + 25], table.schema)
            write(batch, k // 25)
            if k in (0, 50):
                write(batch, k // 25)  # replayed
        write(batch.limit(0), k // 25 + 1)
        got = [tuple(r) for r in sessions.current_sessions(spark, out).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert canon(got) == canon(_sessions_by_sql(os.path.join(scratch, "all", "*.parquet")))
