"""Language detection: accuracy on held-out texts of made-up languages, and odd input."""

from __future__ import annotations

import random

import pytest

from reelstat.llm import language

# Made-up languages: each has syllables of its own besides common ones.
SYLLABLES = {"aa": "ka ru mi to ne", "bb": "ka ru schö ter ung", "cc": "ka mi ção ndo ne", "zz": "шко ла ми то не"}


def text(lang: str, seed: int, words: int = 40) -> str:
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(2, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def model(spark):
    rows = [(4 * i + k, text(lang, i), lang, 7) for i in range(60) for k, lang in enumerate(SYLLABLES)]
    rows += [(None, text("aa", 99), "aa", 7), (900, None, "bb", 7), (901, "", "cc", 7), (902, text("aa", 1), None, 7)]
    return language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string, place int"))


def test_held_out_texts_are_recognised(spark, model):
    rows = [(text(lang, 1000 + i, 3 + i), lang) for i in range(30) for lang in SYLLABLES]
    df = spark.createDataFrame(rows, "text string, lang string")
    found = df.select("lang", language.prediction_column(model).alias("found")).collect()
    assert sum(r.lang == r.found.lang_pred for r in found) >= 0.97 * len(rows)
    assert all(0 <= r.found.score <= 1 for r in found)


def test_texts_without_letters_are_undetermined(model):
    assert {model.predict(t) for t in (None, "", " 12 + 3 😀 ́")} == {("und", 0.0)}
    assert model.predict("é")[0] in SYLLABLES


def test_penalty_leaves_most_weights_at_zero(model):
    assert (model.weights != 0).mean() < 0.05
    assert model.weights.any()


def test_without_or_with_one_language(spark):
    schema = "doc_id long, text string, lang string"
    nothing = language.fit(spark.createDataFrame([], schema))
    assert nothing.predict("some text") == ("und", 0.0)
    assert language.fit(spark.createDataFrame([(1, "some text", "en")], schema)).predict("other") == ("en", 1.0)
