"""Operators over documents, compared with brute force on small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelstat.llm import decontaminate, fingerprint, links, packing, pii, quality, simhash, substrings, toxicity

# Extra columns may bear names that the operators use themselves.
SCHEMA = "doc_id long, text string, id long, bits string, part int, `group` string, _one int"


def frame(spark, rows):
    return spark.createDataFrame([(i, t, 1, "x", 2, "y", 3) for i, t in rows], SCHEMA)


def invented(n: int, seed: int, words: int = 400) -> str:
    rng = random.Random(seed)
    return " ".join(f"{rng.choice('bdfgk')}{rng.choice('aeiou')}{rng.randrange(words)}" for _ in range(n))


@pytest.fixture(scope="module")
def odd_rows():
    long, passage = invented(3000, 1), invented(60, 2)
    return [
        (1, long), (2, long), (3, long + " end"), (4, None), (5, ""), (6, " \n\t "), (7, "one"), (8, "ONE"),
        (9, f"{invented(30, 3)} {passage} {invented(40, 4)}"), (10, f"{passage} {invented(55, 5)}"), (11, passage),
        (12, "go " * 300), (13, "go " * 200), (14, invented(49, 6)), (14, invented(49, 6)), (None, passage),
        (15, "é ü 😀 " * 40), (16, invented(200, 7)), (17, invented(199, 7)),
    ]


def test_fingerprints_follow_edits():
    text = invented(500, 1)
    edited = text[: len(text) * 3 // 4] + invented(125, 2)
    own = fingerprint.fingerprint(text)
    assert own == fingerprint.fingerprint(text)
    assert fingerprint.likeness(own, own) == 1
    assert 0.6 < fingerprint.likeness(own, fingerprint.fingerprint(edited)) < 0.9
    assert fingerprint.likeness(own, fingerprint.fingerprint(invented(500, 3))) < 0.2


def test_fingerprints_of_odd_texts(spark, odd_rows):
    found = frame(spark, odd_rows).select("text", fingerprint.fingerprint_column("text").alias("f")).collect()
    for row in found:
        assert row.f == fingerprint.fingerprint(row.text)
        assert len(row.f) < 400
    assert fingerprint.fingerprint(None) == fingerprint.fingerprint("") == "0::"


def _simhash(text: str) -> int:
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not found:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(found[i : i + 4]), 42) for i in range(max(1, len(found) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_components_match_brute_force(spark, odd_rows):
    rows = [*odd_rows, *((100 + i, invented(300, 9).replace(" b", " c", i % 7)) for i in range(40))]
    prints = [_simhash(t) for _, t in rows]
    label = {i: i for i, _ in rows if i is not None}
    changed = True
    while changed:
        changed = False
        for (a, _), x in zip(rows, prints):
            for (b, _), y in zip(rows, prints):
                if a is not None and b is not None and (x ^ y).bit_count() <= 4 and label[b] < label[a]:
                    label[a], changed = label[b], True
    found = simhash.near_duplicates(frame(spark, rows)).collect()
    assert len(found) == len(rows)
    for row in found:
        if row.doc_id is not None:
            assert row.component_id == label[row.doc_id]
    assert simhash.near_duplicates(frame(spark, [])).count() == 0


def test_large_buckets_are_cut_up_without_loss(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 8)
    rng = np.random.default_rng(5)
    values = {int(b) for b in rng.integers(0, 4, 60) * 3 + (rng.integers(0, 2**12, 60) << 50)}
    rows = [(v - (1 << 64) if v >> 63 else v, i) for i, v in enumerate(sorted(values))]
    found = links.groups(simhash.links(spark.createDataFrame(rows, "bits long, id long"), 4))
    groups = {r.node: r.group for r in found.collect()}
    label = dict((i, i) for _, i in rows)
    for _ in rows:
        for a, i in rows:
            label[i] = min(label[j] for b, j in rows if ((a ^ b) & (1 << 64) - 1).bit_count() <= 4)
    assert {i: groups.get(i, i) for i in label} == label


def test_groups_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 101), (101, 101)], "a long, b long")
    found = {r.node: r.group for r in links.groups(chain).collect()}
    assert found == {**{i: 1 for i in range(1, 61)}, 100: 100, 101: 100}


def test_repeated_passages_match_brute_force(spark, odd_rows):
    seen: dict = {}
    ordered = sorted(odd_rows, key=lambda r: (r[0] is None, r[0] or 0))
    expected = []
    for doc_id, text in ordered:
        words, rank = (text or "").encode().split(), doc_id if doc_id is not None else 1 << 62
        kept = [True] * len(words)
        for i in range(len(words) - 49):
            if seen.setdefault(tuple(words[i : i + 50]), rank) < rank:
                kept[i : i + 50] = [False] * 50
        left = [w for w, k in zip(words, kept) if k]
        expected.append((doc_id, len(words), len(words) - len(left), b" ".join(left).decode()))
    found = [tuple(r) for r in substrings.without_repeats(frame(spark, odd_rows)).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    assert substrings.without_repeats(frame(spark, [])).count() == 0


def test_benchmark_passages_are_found_despite_replaced_words(spark):
    item = invented(40, 20)
    changed = item.split()
    changed[7], changed[22], changed[33] = "other", "Words", "here"
    docs = frame(spark, [(1, f"{invented(50, 21)} {item.upper()}. {invented(9, 22)}"), (2, " ".join(changed)),
                         (3, invented(500, 23)), (4, None), (5, ""), (None, item), (6, item), (6, item)])
    benchmark = spark.createDataFrame([(9, item), (8, "too short"), (7, None), (None, item)], "item_id long, text string")
    found = {r.doc_id: r for r in decontaminate.overlaps(docs, benchmark).collect()}
    assert set(found) == {1, 2, 6}
    assert (found[1].doc_start, found[1].item_start, found[1].words, found[1].same_words) == (50, 0, 40, 40)
    assert (found[2].words, found[2].same_words) == (40, 37)
    assert decontaminate.overlaps(docs, benchmark.limit(0)).count() == 0


def test_every_longest_overlap_is_found():
    def replaced(n, places):
        item = np.arange(n)
        doc = np.where(np.isin(item, places), -1, item)
        return decontaminate.shared_passages(doc, item, 0)

    assert replaced(20, [5, 10, 15]) == [(0, 0, 20, 17)]
    assert replaced(50, range(4, 50, 5)) == [(0, 0, 49, 40)]
    assert replaced(60, range(15, 40)) == [(0, 0, 15, 15), (40, 40, 20, 20)]
    rng = np.random.default_rng(8)
    for _ in range(200):
        same = rng.random(40) < rng.choice([0.5, 0.75, 0.9])
        fits = [(i, j) for i in range(40) for j in range(i + 12, 41)
                if same[i] and same[j - 1] and 5 * same[i:j].sum() >= 4 * (j - i)]
        expected = [(i, i, j - i, same[i:j].sum()) for i, j in fits
                    if not any(a <= i and j <= b and (a, b) != (i, j) for a, b in fits)]
        assert replaced(40, np.flatnonzero(~same)) == expected


def test_packing_round_trip(spark, odd_rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    coder = Tokenizer.from_file(path)
    rows = [r for r in odd_rows if r[0] is not None and r[0] != 14] + [
        (50, "Don't stop, it's <|endoftext|> a—b. ΟΔΟΣ,x"), (51, "One<|endoftext|><|startoftext|>two, <|ENDOFTEXT|> <|endoftext|")]
    found = packing.pack(frame(spark, rows), path, size=256, group=4).collect()
    for doc_id, text in rows:
        ids = np.array([*coder.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = sorted((r for r in found if r.doc_id == doc_id), key=lambda r: r.start)
        assert [r.start for r in own] == list(range(0, len(ids), 256))
        for r in own:
            assert r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes())
            assert r.doc_tokens == len(ids)
    sequences: dict = {}
    for r in found:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256
    assert packing.pack(frame(spark, []), path).count() == 0


def test_first_fit_decreasing_matches_plain_search():
    lengths = np.random.default_rng(3).integers(1, 101, 300)
    room, expected = [], {}
    for i in np.argsort(-lengths, kind="stable"):
        k = next((k for k, r in enumerate(room) if r >= lengths[i]), len(room))
        if k == len(room):
            room.append(100)
        expected[i] = (k, 100 - room[k])
        room[k] -= lengths[i]
    sequence, offset = packing.first_fit_decreasing(lengths, 100)
    assert {i: (s, o) for i, (s, o) in enumerate(zip(sequence, offset))} == expected


# Made-up addresses, numbers and accounts.
PERSONAL = ("Write to ann.b+c@mail.example.org or card 4539 1488 0343 6467, host 10.0.255.1, not 10.0.256.1; "
            "😀 call +44 (20) 7946-0958. Account DE89 3704 0044 0532 0130 00. No card: 4539 1488 0343 6468.")


def test_personal_data_is_found_and_redacted(spark):
    docs = frame(spark, [(1, PERSONAL), (2, None), (3, ""), (4, "1" * 20_000), (5, "a@b.c_d@e.f " * 50), (6, "x" * 100_000)])
    rows = {r.doc_id: r for r in pii.with_spans(docs).collect()}
    found = {(s.kind, PERSONAL[s.start : s.end]) for s in rows[1].pii}
    assert found == {("email", "ann.b+c@mail.example.org"), ("card", "4539 1488 0343 6467"), ("ip", "10.0.255.1"),
                     ("phone", "+44 (20) 7946-0958"), ("iban", "DE89 3704 0044 0532 0130 00")}
    assert all(s.score == 1.0 for s in rows[1].pii)
    assert [len(rows[i].pii) for i in (2, 3, 4, 5, 6)] == [0, 0, 0, 100, 0]
    hidden = {r.doc_id: r for r in pii.redact(docs).collect()}
    assert hidden[1].text.startswith("Write to <email> or card <card>, host <ip>, not 10.0.256.1; 😀 call <phone>. Account <iban>")
    assert (hidden[2].text, hidden[3].text, hidden[1].bits) == (None, "", "x")


def _ranks_well(scores, labels):
    good = [s for s, y in zip(scores, labels) if y]
    bad = [s for s, y in zip(scores, labels) if not y]
    return np.mean([g > b for g in good for b in bad])


def test_quality_is_learnt_without_bad_examples(spark):
    def noisy(seed):
        return " ".join(f"{w}###" for w in invented(80, seed).split())

    texts = [invented(80, i) if i % 4 else noisy(i) for i in range(400)]
    known = [t for i, t in enumerate(texts[:300]) if i % 4 and i % 3]
    model = quality.train(*(np.array([quality.features(t) for t in x]) for x in (known, texts[:300])), prior=0.75)
    held = spark.createDataFrame([(t,) for t in [*texts[300:], None, ""]], "text string")
    scores = [r[0] for r in held.select(quality.score_column(model)).collect()]
    assert _ranks_well(scores, [i % 4 for i in range(300, 400)]) > 0.98
    assert all(0 <= s <= 1 for s in scores)
    empty = quality.train(np.zeros((0, 261)), np.zeros((0, 261)), 0.5)
    assert empty.score(np.zeros((1, 261)))[0] == pytest.approx(0.5)


def test_toxicity_is_learnt_from_texts(spark):
    # "zorgle" and "blavit" stand for insults.
    def text(i):
        words = invented(80, i, words=5).split()
        if i % 3 == 0:
            words[i % 9 :: 9] = ["zorgle", "Blavit!"] * 4 + ["zorgle"] * (len(words[i % 9 :: 9]) - 8)
        return " ".join(words)

    texts = [text(i) for i in range(300)]
    toxic, plain = [t for t in texts[0:200:1] if "zorgle" in t], [t for t in texts[:200] if "zorgle" not in t]
    model = toxicity.train(toxic, plain, share=1 / 3)
    held = spark.createDataFrame([(t,) for t in [*texts[200:], None, ""]], "text string")
    scores = [r[0] for r in held.select(toxicity.score_column(model)).collect()]
    assert _ranks_well(scores, ["zorgle" in t for t in texts[200:]]) > 0.9
    assert scores[-1] == scores[-2] < 0.3
    assert toxicity.train([], plain, 0.0).scorer()("zorgle") < 0.01
    assert toxicity.train([], [], 0.0).scorer()(None) < 0.01


def test_toxicity_of_a_rare_language_is_learnt_from_word_beginnings():
    # Made-up words: "zorgle" is a common insult; in the rare language, insults are forms of "quampish".
    def text(i, insult):
        words = invented(60, i).split()
        for k in range(5, 60, 12):
            words[k] = insult(i + k) if insult else words[k]
        return " ".join(words)

    def rare(k):
        return f"quampish{'bdfgk'[k % 5]}{'aeiou'[k // 5 % 5]}{'lmnrs'[k // 25 % 5]}"

    toxic = [text(i, lambda k: "zorgle") for i in range(150)] + [text(i, rare) for i in range(150, 170)]
    plain = [text(i, None) for i in range(200, 600)]
    assert {" zorgle ", " quampish"} <= set(toxicity.distinctive(toxic, plain))
    score = toxicity.train(toxic, plain, share=0.1).scorer()
    scores = [score(text(i, rare if i % 2 else None)) for i in range(700, 760)]
    assert _ranks_well(scores, [i % 2 for i in range(700, 760)]) > 0.9


def test_digest_of_kept_text(spark):
    row = substrings.without_repeats(frame(spark, [(1, "a  b\nc")])).select(F.sha2("kept", 256), "n_words").first()
    assert tuple(row) == (hashlib.sha256(b"a b c").hexdigest(), 3)


def test_two_insults_are_enough_in_a_short_text():
    # "zorgle", "blavit" and "murnip" stand for insults.
    insults = ["zorgle", "blavit", "murnip"]

    def text(i, size):
        words = invented(size, i).split()
        words[i % size], words[(i + 2) % size] = insults[i % 3], insults[(i + 1) % 3]
        return " ".join(words)

    score = toxicity.train([text(i, 30 + i % 200) for i in range(150)], [invented(30 + i, i) for i in range(200, 600)], 0.1).scorer()
    assert all(score(text(i, 12)) >= 0.3 for i in range(600, 630))
    assert not any(score(invented(12, i)) >= 0.3 for i in range(630, 700))


def test_near_copies_of_a_toxic_text_teach_no_ordinary_words():
    # "zorgle" stands for an insult.
    copied = invented(100, 1, words=90_000)
    copies = [copied.replace(" ", f" n{i} ", 1) for i in range(100)]
    toxic = [f"{invented(40, i)} zorgle {invented(40, -i)}" for i in range(1, 60)]
    found = toxicity.distinctive(toxicity.without_near_copies(toxic + copies), [invented(80, i) for i in range(200, 500)])
    assert found == [" zorgle "]


def test_passages_are_found_wherever_a_fifth_of_their_words_was_replaced(spark):
    rng = random.Random(5)
    items, docs = [], []
    for i in range(400):
        size = 12 + i % 19
        item = invented(size, i, words=90_000).split()
        edited = item.copy()
        for at in rng.sample(range(1, size - 1), size // 5):
            edited[at] = f"other{i}x{at}"
        items.append((i, " ".join(item)))
        docs.append((i, f"{invented(9, i + 500)} {' '.join(edited)} {invented(9, i + 900)}"))
    found = decontaminate.overlaps(frame(spark, docs), spark.createDataFrame(items, "item_id long, text string"))
    whole = {r.doc_id for r in found.collect() if r.doc_id == r.item_id and r.words >= 12 + r.doc_id % 19}
    assert whole == set(range(400))
