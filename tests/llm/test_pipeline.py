"""The corpus pipeline on small made-up tables: each stage's effect, odd rows and empty tables."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from tests.llm.test_documents import invented

# Extra columns may bear names that the stages use themselves.
DOCUMENTS = ("doc_id long, text string, lang string, source string, n_chars long, _pii string, pii int, "
             "component_id long, score double, label string")
PASSAGE = invented(40, 900)


def junk(seed: int) -> str:
    return " ".join(f"{w}###$$$" * 3 for w in invented(3, seed).split() for _ in range(20))


def tables(spark, folder: str, rows: list[tuple], labels: list[tuple], benchmark: list[tuple]) -> str:
    """Write the three tables that the pipeline reads."""
    rows = [(i, t, None, "s", None, "kept", 1, -1, 0.5, None) for i, t in rows]
    for name, data, schema in (("documents", rows, DOCUMENTS), ("benchmark", benchmark, "item_id long, text string"),
                               ("labels", labels, "doc_id long, quality int, toxic int")):
        spark.createDataFrame(data, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def ordinary_text(i: int) -> str:
    return invented(80, i) + (f" write to ann{i}@mail.example.org" if i % 3 == 0 else "")


@pytest.fixture()
def corpus(spark, scratch):
    rows = [(i, junk(i) if i % 5 == 0 else ordinary_text(i)) for i in range(200)]
    rows += [(300, rows[1][1]), (301, rows[1][1].replace(" ", "  ", 9)), (302, f"{invented(60, 302)} {PASSAGE} {invented(60, 303)}"),
             (303, ordinary_text(303)), (304, None), (305, ""), (306, invented(6000, 305))]
    labels = [(i, int(i % 5 != 0), 0) for i in range(150)] + [(151, None, None), (999, 1, 0), (None, 1, 1)]
    return tables(spark, scratch, rows, labels, [(1, PASSAGE), (2, None), (None, PASSAGE)])


def test_stages_take_effect_and_keep_clean_documents(spark, corpus):
    docs = spark.read.parquet(os.path.join(corpus, "documents.parquet"))
    columns, ids = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, corpus)
        assert docs.columns == columns
        ids.append({r.doc_id for r in docs.select("doc_id").collect()})
    good, single, clean, redacted = ids
    ordinary = {i for i in range(200) if i % 5}
    assert ordinary | {300, 301, 302, 303, 306} <= good
    assert len(good & set(range(0, 200, 5))) <= 4
    assert good - single == {300, 301} | ({305} if {304, 305} <= good else set())
    assert single - clean == {302}
    assert redacted == clean
    row = docs.where("doc_id = 303").first()
    assert row.text.endswith("write to <email>")
    assert (row["_pii"], row.pii, row.component_id) == ("kept", 1, -1)
    assert {r.doc_id for r in corpus_pipeline.pack_sequences(spark, docs, corpus).collect()} == clean


def test_empty_tables_give_no_sequences(spark, scratch):
    assert corpus_pipeline.run(spark, tables(spark, scratch, [], [], [])).count() == 0
