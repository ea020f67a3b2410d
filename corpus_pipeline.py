"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame. All but
the last return documents with the columns that they came with. ``run`` writes
each stage's result to the shared folder, so a stage never repeats the work of
those before it, and lost executors cost no more than their own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm import decontaminate, packing, pii, quality, simhash
from reelstat.llm.jobs import THRESHOLD, quality_model, tokenizer_path
from reelstat.llm.tables import without_ids
from reelstat.session import new_run_dir
from reelstat.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality_model(docs, read_table(spark, folder, "labels"))
    return docs.where(quality.score_column(model) >= THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each SimHash group: the one with the smallest id."""
    found = simhash.near_duplicates(docs, words=4, max_bits=4)
    return without_ids(docs, found.where(F.col("doc_id") != F.col("component_id")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that share no passage with a benchmark item."""
    return without_ids(docs, decontaminate.overlaps(docs, read_table(spark, folder, "benchmark")))


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return pii.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    return packing.pack(docs, tokenizer_path())


STAGES = [
    ("quality", keep_good_text),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``; returns the last one's result."""
    docs, out = read_table(spark, folder, "documents"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
