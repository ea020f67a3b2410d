"""Writing typed catalogue tables as tab-separated files that load back without any loss."""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField

from reelstat.functions.columns import NULL_MARKER
from reelstat.schemas import TSV_FILES, TsvFile
from reelstat.sources.tables import STORED_ORDER, read_table
from reelstat.sources.tsv import RAW_FIELDS, classify_lines, typed_columns


def _text(field: StructField) -> Column:
    """A value as its field of a line; only commas make an empty list."""
    value = F.col(field.name)
    if isinstance(field.dataType, ArrayType):
        value = F.when(F.size(value) == 0, ",").otherwise(F.array_join(value, ","))
    return F.coalesce(value.cast("string"), F.lit(NULL_MARKER))


def with_lines(rows: DataFrame, spec: TsvFile) -> DataFrame:
    """Add each row's ``line`` and whether it is ``exact``: read back, it gives this very row.

    The format has no quoting, so some rows have no such line: those with a TAB or line break in a
    text, a comma or null in a list, or a text that reads as null. Nothing lists these cases here; the
    loader's own rules decide.
    """
    row = F.struct(*spec.columns)
    line = F.concat_ws("\t", *(_text(f) for f in spec.schema.fields))
    checked = classify_lines(rows.withColumns({"file": F.lit(spec.file), "line": line}), (spec.file,))
    same = F.struct(*typed_columns(spec, F.col(RAW_FIELDS))).eqNullSafe(row)
    exact = F.col("reason").isNull() & ~F.col("line").rlike("[\r\n]") & same
    return checked.select(*rows.columns, "line", exact.alias("exact"))


def export_catalogue(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Write the four tables of ``folder`` as delivery files; count written and rejected rows per file.

    Each file is a folder of that name below ``out_dir`` (``title.basics.tsv/part-...txt``), whose text
    files hold the rows in stored order. Rows that no line can hold go unchanged to
    ``quarantine/<table>.parquet``. Columns: file, written_rows, rejected_rows; an empty table has zeros.

    Making and checking the lines is most of the work, and sorting alone goes over them twice. So a
    table's lines are made once and kept on the executors' disks, next to the sort's own files, until
    the table is written.
    """
    counts = []
    for spec in TSV_FILES.values():
        lines = with_lines(read_table(spark, folder, spec.table, stored_order=True), spec).select(
            *STORED_ORDER, "line", F.when(~F.col("exact"), F.struct(*spec.columns)).alias("rejected"))
        lines.persist(StorageLevel.DISK_ONLY)
        try:
            lines.where("rejected is null").orderBy(*STORED_ORDER).select("line").write.text(os.path.join(out_dir, spec.file))
            lines.where("rejected is not null").select("rejected.*").write.parquet(
                os.path.join(out_dir, "quarantine", f"{spec.table}.parquet"))
            written, rejected = lines.agg(F.count_if(F.isnull("rejected")), F.count("rejected")).first()
        finally:
            lines.unpersist()
        counts.append((spec.file, written, rejected))
    return spark.createDataFrame(counts, "file string, written_rows bigint, rejected_rows bigint")
