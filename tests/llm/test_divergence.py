"""Source divergence, compared with exact arithmetic over every term."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from reelstat.llm import divergence

SCHEMA = "text string, lang string, source string, term string, count int"


def expected(rows: list[tuple], listed: int = 200) -> list[tuple]:
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t)
                 for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    kept = {lang: [t for t, n in found.items() if n >= 3] for lang, found in documents.items()}

    def shares(found: Counter, terms: list[str]) -> dict[str, int]:
        total = sum(found[t] for t in terms)
        return {t: 1 + 10**9 * (found[t] + 1) // (total + len(terms)) for t in terms}

    whole = {lang: shares(sum((c for (k, _), c in counts.items() if k == lang), Counter()), terms)
             for lang, terms in kept.items()}
    own = {(lang, source): shares(found, kept[lang]) for (lang, source), found in counts.items()}
    out = []
    for (lang, source), p in own.items():
        pairs = [(sum((p[t] - q[t]) ** 2 // q[t] for t in p), other) for (k, other), q in own.items()
                 if k == lang and other != source]
        q = whole[lang]
        terms = [((p[t] - q[t]) ** 2 // q[t], t) for t in p if counts[lang, source][t] and p[t] > q[t]]
        for part, found, most in (("pair", pairs, len(pairs)), ("term", terms, listed)):
            found.sort(key=lambda f: (-f[0], f[1].encode()))
            out += [(lang, source, part, item, value, i + 1) for i, (value, item) in enumerate(found[:most])]
    return sorted(out)


def found(spark, rows: list[tuple]) -> list[tuple]:
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    return sorted(map(tuple, divergence.source_divergence(df).collect()))


def test_divergence_matches_exact_arithmetic(spark):
    rng = random.Random(1)
    words = [f"{a}{b}{c}" for a in "abcÉ漢" for b in "xyz" for c in "QRST😀"]
    rows = [(" ".join(rng.choices(words[: 10 + 5 * (i % 12)], k=rng.randrange(60))), rng.choice(["en", "fr", None]),
             rng.choice(["s1", "s2", "S3", "", None])) for i in range(200)]
    rows += [("The, the; THE-the 12the", "en", "s1")] * 3
    rows += [(None, "en", "quiet"), ("", None, "s9"), (" 12 ,", "xx", "a"), ("rare words", "xx", "b"), ("w" * 30_000, "en", "s2")]
    assert found(spark, rows) == expected(rows)


def test_ties_beyond_the_listed_ranks_go_by_name(spark):
    words = [f"{a}{b}{c}" for a in "zyxwvu" for b in "abcdefgh" for c in "abcdefgh"]
    rows = [(" ".join(words), "en", "s1")] * 3 + [("other words here", "en", "s2")] * 3
    assert found(spark, rows) == expected(rows)


def test_counts_are_the_same_if_memory_is_short(spark, monkeypatch):
    rows = [(f"word{'abc'[i % 3]} and {'de'[i % 2]}", "en", f"s{i % 4}") for i in range(40)]
    monkeypatch.setattr(divergence, "_COUNTED_TERMS", 2)
    assert found(spark, rows) == expected(rows)


def test_no_documents(spark):
    assert found(spark, []) == []
