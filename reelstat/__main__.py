"""Command-line job: answer the four catalogue questions for a delivery.

    spark-submit --py-files reelstat.zip -m reelstat --delivery DIR --out DIR
    python -m reelstat --lines TABLE --out DIR

``--delivery`` names a folder holding the delivered ``title.basics.tsv``,
``title.ratings.tsv``, ``title.crew.tsv`` and ``name.basics.tsv`` files;
``--lines`` names a Parquet table of already numbered lines (file, line_no,
line). The typed tables, the quarantine and the report are written below
``--out``: ``tables/`` (one folder per table) and ``report/``.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import SparkSession

from reelstat.plans.catalogue_jobs import report_from_lines
from reelstat.sources.text_files import delivery_paths, read_delivery


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="reelstat", description=__doc__.splitlines()[0])
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--delivery", help="folder of delivered .tsv files")
    source.add_argument("--lines", help="Parquet table of numbered delivery lines")
    parser.add_argument("--out", required=True, help="new output folder on shared storage")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("reelstat-report").getOrCreate()
    if args.delivery:
        lines = read_delivery(spark, delivery_paths(args.delivery))
    else:
        lines = spark.read.parquet(args.lines)
    report = report_from_lines(lines, os.path.join(args.out, "tables"))
    report.write.mode("errorifexists").parquet(os.path.join(args.out, "report"))


if __name__ == "__main__":
    main()
