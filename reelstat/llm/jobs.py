"""Jobs over the tables of a corpus: each takes (spark, folder of tables) and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm import (
    alignment,
    decontaminate,
    divergence,
    html_text,
    language,
    packing,
    pii,
    quality,
    simhash,
    substrings,
    toxicity,
    warc,
)
from reelstat.llm.tables import splittable_join
from reelstat.session import new_run_dir
from reelstat.sources.tables import read_table

# Scores from this one on count as a yes.
THRESHOLD = 0.3
TOKENIZER = "word_bpe_49k.json"
BYTE_LEVEL_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.json", "piece_bpe_32k.model"


def _fold(folds: int) -> Column:
    """Which fold a document is in: by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def _scored(docs: DataFrame, score: Column, held_out: Column) -> DataFrame:
    return docs.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of three folds in four; the fourth is held out."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = toxicity.fit(docs, labels.where(_fold(4) != 2))
    return _scored(docs, toxicity.score_column(model), _fold(4) == 2)


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.Model:
    """A quality model from the positive labels outside fold 0 of 5; all labelled ones there, their labels
    unseen, stand for documents at large."""
    known = labels.where(_fold(5) != 0)
    prior = known.agg(F.avg("quality")).first()[0]
    return quality.fit(docs, known.where("quality = 1"), known, 0.5 if prior is None else prior)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from trusted good ones; one fold in five is held out."""
    docs = read_table(spark, folder, "documents")
    model = quality_model(docs, read_table(spark, folder, "labels"))
    return _scored(docs, quality.score_column(model), _fold(5) == 0)


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate documents: fingerprint and the smallest id of the group, per document."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"), words=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage that a document shares with a benchmark item, replaced words allowed."""
    return decontaminate.overlaps(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def tokenizer_path(name: str = TOKENIZER) -> str:
    """A tokenizer's vocabulary file, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens: where each piece of a document lies."""
    return packing.pack(read_table(spark, folder, "documents"), tokenizer_path())


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats passages of earlier ones, and a checksum of what is left."""
    found = substrings.without_repeats(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_pii(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts per kind, where each span lies, and a checksum of that.

    ``spans`` lists kind:start:end by start; ``base_sha256`` covers the kinds that are counted.
    """
    def listed(kinds: tuple[str, ...]) -> Column:
        order = F.array(*[F.lit(k) for k in kinds])
        found = F.transform(F.filter("pii", lambda s: F.array_contains(order, s["kind"])), lambda s: F.struct(
            s["start"], F.array_position(order, s["kind"]), F.concat_ws(":", s["kind"], s["start"], s["end"]).alias("text")))
        return F.array_join(F.transform(F.array_sort(found), lambda s: s["text"]), ",")

    found = pii.with_spans(read_table(spark, folder, "documents").select("doc_id", "text"))
    counts = [F.size(F.filter("pii", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}") for k in pii.BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(pii.BASE_KINDS), 256).alias("base_sha256"),
                        listed(tuple(k.name for k in pii.KINDS)).alias("spans"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every page."""
    return read_table(spark, folder, "pages").select("page_id", html_text.visible_text_column("html").alias("text"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and list what the archive holds: one row per page.

    Sizes and checksums are those of the full content, which for a revisit is that of the page it
    refers to.
    """
    path = new_run_dir(spark, "warc")
    warc.write_archive(read_table(spark, folder, "pages"), path)
    records = warc.read_archive(spark, path).select(
        F.split("record_id", ":")[2].try_cast("long").alias("page_id"), F.col("type").alias("record_type"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(F.col("type") == "revisit", F.col("digest")).otherwise(F.sha2("payload", 256)).alias("payload_digest"))
    # Both sides of the join below come from these few columns, so the archive is read once.
    listing = new_run_dir(spark, "warc-listing")
    records.write.parquet(listing)
    records = spark.read.parquet(listing)
    held = records.where((F.col("record_type") == "response") & (F.col("payload_bytes") >= warc.SHORTEST_SHARED))
    held = held.groupBy("payload_digest").agg(F.min("page_id").alias("refers_to"), F.max("payload_bytes").alias("full"))
    revisit = F.col("record_type") == "revisit"
    return splittable_join(records, held, "payload_digest", "left").select(
        "page_id", F.when(revisit, F.col("full")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        "payload_digest", "record_type", F.when(revisit, F.col("refers_to")).alias("refers_to"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from four folds in five; the fifth is held out."""
    docs = read_table(spark, folder, "documents")
    found = language.prediction_column(language.fit(docs.where(_fold(5) != 0)))
    return docs.select("doc_id", (_fold(5) == 0).alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score")


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How each document's tokens of two tokenizers line up, and how common its linked pairs are."""
    return alignment.aligned_documents(read_table(spark, folder, "documents"), tokenizer_path(BYTE_LEVEL_TOKENIZER),
                                       tokenizer_path(PIECE_TOKENIZER))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far each language's sources differ from each other, and the terms that stand out in each."""
    return divergence.source_divergence(read_table(spark, folder, "documents"))
