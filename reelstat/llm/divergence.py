"""How far the sources of each language differ in what they write about.

Each source's word shares are compared with those of its language, which names the
terms that stand out there, and with those of the other sources. A term's value
depends only on its two counts, and most terms share theirs with many others. So
terms are grouped into cells of equal counts, a value is worked out once per cell,
and whole cells are ranked. Only the cells that reach the listed ranks are turned
back into terms.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstat.llm.tables import keep

# A term belongs to a language if at least this many of its documents have it.
LEAST_DOCUMENTS = 3
LISTED_TERMS = 200
SCALE = 1_000_000_000
# Different terms that a task counts before it hands them on.
_COUNTED_TERMS = 400_000

# Letters from A to Z in lower case and all bytes beyond ASCII stay; anything else separates terms.
_TERM_BYTES = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term, per language and source, summed as far as memory allows."""
    found: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))
    new = 0
    for batch in batches:
        for text, lang, source in zip(*(c.to_pylist() for c in batch.columns)):
            terms = text.encode().translate(_TERM_BYTES).split(b" ")
            counts, documents = found[lang, source]
            before = len(counts)
            counts.update(terms)
            documents.update(set(terms))
            new += len(counts) - before
            if new > _COUNTED_TERMS:
                yield from _rows(found)
                found.clear()
                new = 0
    yield from _rows(found)


def _rows(found: dict) -> Iterator[pa.RecordBatch]:
    for (lang, source), (counts, documents) in found.items():
        # The group itself is known by its empty term.
        documents[b""] = counts[b""] = 0
        terms = pa.array(counts.keys(), pa.binary()).cast(pa.string())
        yield pa.RecordBatch.from_arrays(
            [pa.repeat(lang, len(terms)), pa.repeat(source, len(terms)), terms, pa.array(counts.values(), pa.int64()),
             pa.array([documents[t] for t in counts], pa.int64())], ["lang", "source", "term", "count", "documents"])


def _share(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(SCALE * (count + 1) / (total + terms)): a smoothed share as a whole number."""
    top = (count + 1).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return 1 + F.call_function("div", top, (total + terms).cast("decimal(20,0)"))


def _distance(p: Column, q: Column) -> Column:
    """floor((p - q)² / q); shares are below 2**31, so the square fits into 64 bits."""
    return F.call_function("div", (p - q) * (p - q), q)


def source_divergence(docs: DataFrame) -> DataFrame:
    """What sets the sources of each language apart, from documents (text, lang, source).

    One row per lang, source and item, in two parts with ranks of their own. ``pair``: every other
    source of the language, by how much this source's word shares depart from those of that one.
    ``term``: the 200 terms that are most over-represented against the whole language. Columns: lang,
    source, part, item, value (larger: further apart) and rank, ties by item in binary order.
    Terms are unbroken runs of letters from A to Z, in lower case, and characters beyond ASCII. Null
    texts, languages and sources count as empty ones. A language without a term in three documents has
    only ``pair`` rows, of value 0. Repeated rows count each time; other columns are ignored.
    """
    texts = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    counted = texts.mapInArrow(_counted, "lang string, source string, term string, count long, documents long")
    counted = counted.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
    same_term = Window.partitionBy("lang", "term")
    kept = counted.select(
        "lang", "source", "term", "count", F.sum("count").over(same_term).alias("lang_count"),
        F.sum("documents").over(same_term).alias("documents"))
    kept = keep(kept.where((F.col("documents") >= LEAST_DOCUMENTS) | (F.col("term") == "")).drop("documents"))
    terms = kept.where("term <> ''")

    # Per group its number of occurrences, per language that of occurrences and of terms.
    groups = kept.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    sizes = terms.select("lang", "term").distinct().groupBy("lang").agg(F.count("*").alias("terms"))
    langs = groups.groupBy("lang").agg(F.sum("total").alias("lang_total")).join(sizes, "lang", "left").fillna(0, ["terms"])
    groups = keep(groups.join(langs, "lang"))
    return _terms(terms, groups).unionByName(_pairs(terms, groups))


def _terms(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """The terms that stand out most in each group."""
    cell = ["lang", "source", "count", "lang_count"]
    cells = terms.groupBy(cell).agg(F.count("*").alias("members")).join(groups, ["lang", "source"])
    cells = cells.withColumn("p", _share(F.col("count"), F.col("total"), F.col("terms"))).withColumn(
        "q", _share(F.col("lang_count"), F.col("lang_total"), F.col("terms"))).where("p > q")
    cells = cells.withColumn("value", _distance(F.col("p"), F.col("q")))
    # Cells of one value are ranked as one; "before" terms have a larger one.
    larger = Window.partitionBy("lang", "source").orderBy(F.desc("value")).rowsBetween(Window.unboundedPreceding, -1)
    values = cells.groupBy("lang", "source", "value").agg(F.sum("members").alias("members"))
    values = values.withColumn("before", F.coalesce(F.sum("members").over(larger), F.lit(0))).where(
        F.col("before") < LISTED_TERMS).drop("members")
    reached = cells.select(*cell, "value").join(values, ["lang", "source", "value"])
    # Only the first few of a value that very many terms share are sorted in full.
    place = F.row_number().over(Window.partitionBy("lang", "source", "value", "before").orderBy("term"))
    listed = terms.join(reached, cell).withColumn("place", place).where(F.col("place") <= LISTED_TERMS)
    return listed.withColumn("rank", (F.col("before") + F.col("place")).cast("int")).where(
        F.col("rank") <= LISTED_TERMS).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank")


def _pairs(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """How far each source is from every other one of its language, summed over all terms.

    Most terms are missing from one source or both. The sum therefore starts as if every term were
    missing from both, is corrected for the terms of each source as if the other lacked them, and
    then for the terms that both have. So only these meet in a join.
    """
    def value(count, other) -> Column:
        return _distance(_share(count, F.col("total"), F.col("terms")), _share(other, F.col("other_total"), F.col("terms")))

    none = F.lit(0)
    count, other, members = F.col("count"), F.col("other_count"), F.col("members")
    others = groups.select("lang", F.col("source").alias("other"), F.col("total").alias("other_total"))
    both = groups.join(others, "lang").where("source <> other").drop("lang_total")
    key = ["lang", "source", "other"]

    alone = terms.groupBy("lang", "source", "count").agg(F.count("*").alias("members"))
    ahead = alone.join(both, ["lang", "source"]).select(*key, (members * (value(count, none) - value(none, none))).alias("value"))
    behind = alone.select("lang", F.col("source").alias("other"), F.col("count").alias("other_count"), "members").join(
        both, ["lang", "other"]).select(*key, (members * (value(none, other) - value(none, none))).alias("value"))

    right = terms.select("lang", "term", F.col("source").alias("other"), F.col("count").alias("other_count"))
    shared = terms.join(right, ["lang", "term"]).where("source < other").groupBy(*key, "count", "other_count").agg(
        F.count("*").alias("members"))
    turned = shared.select("lang", F.col("other").alias("source"), F.col("source").alias("other"),
                           F.col("other_count").alias("count"), F.col("count").alias("other_count"), "members")
    shared = shared.unionByName(turned).join(both, key).select(*key, (members * (
        value(count, other) - value(count, none) - value(none, other) + value(none, none))).alias("value"))

    start = both.select(*key, F.when(F.col("terms") > 0, F.col("terms") * value(none, none)).otherwise(0).alias("value"))
    total = start.unionByName(ahead).unionByName(behind).unionByName(shared).groupBy(key).agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "other"))
    return total.select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), "value", rank.alias("rank"))
