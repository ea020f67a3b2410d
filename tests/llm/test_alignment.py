"""Aligned tokens of two tokenizers, compared with a plain count over whole texts."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from reelstat.llm import alignment
from tests.llm.test_documents import frame, invented


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def ends(tokens: list[bytes]) -> list[int]:
    return np.cumsum([len(t) for t in tokens]).tolist()


def expected(rows: list[tuple], paths: list[str]) -> Counter:
    a_side = Tokenizer.from_file(paths[0])
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=paths[1])
    byte_of = {c: b for b, c in alignment.byte_level_characters().items()}
    documents, holders = [], Counter()
    for doc_id, text in rows:
        a = a_side.encode(f" {text or ''}", add_special_tokens=False)
        a_bytes, b = [bytes(byte_of[c] for c in t) for t in a.tokens], b_side.encode(text or "")
        b_bytes = [bytes([int(p[3:5], 16)]) if b_side.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in zip(b, map(b_side.id_to_piece, b))]
        if not text or b"".join(a_bytes) != f" {text}".encode() or b"".join(b_bytes) != f" {text}".encode():
            documents.append((doc_id, 0, 0, [], Counter()))
            continue
        cuts = sorted({*ends(a_bytes)} & {*ends(b_bytes)})
        groups = [[[i for i, e in zip(ids, ends(t)) if low < e <= high] for ids, t in ((a.ids, a_bytes), (b, b_bytes))]
                  for low, high in zip([0, *cuts], cuts)]
        links = Counter((x, y) for own, other in groups for x in own for y in other)
        holders.update(links.keys())
        documents.append((doc_id, len(a.ids), len(b), groups, links))
    most = Counter()
    for (x, _), n in holders.items():
        most[x] = max(most[x], n)
    return Counter(
        (doc_id, n_a, n_b, len(groups), links.total(), sum(n for p, n in links.items() if holders[p] == most[p[0]]),
         sum(n * holders[p] for p, n in links.items()),
         hashlib.sha256(";".join("|".join(",".join(map(str, s)) for s in g) for g in groups).encode()).hexdigest()
         if groups else "")
        for doc_id, n_a, n_b, groups, links in documents)


ODD = ["", None, " ", "   ", "a  b ", " a", "\n a\n\n b\t", "x▁y and more", "don't we'll", "<|endoftext|> </s> <0x0A>", "\x00\x1c a",
       "é ü 😀 漢字かな", " a　b", "a" * 5000, "ab " * 3000, "naïve café " * 40]


def test_alignment_matches_plain_count(spark, paths):
    rows = [*enumerate(ODD), (3, "a  b "), (None, "a  b "), *((100 + i, invented(50 + i, i % 7)) for i in range(60))]
    found = alignment.aligned_documents(frame(spark, rows), *paths)
    assert Counter(map(tuple, found.collect())) == expected(rows, paths)


def test_white_space_at_the_end_stays_there(spark, paths):
    rows = [(i, f"word{i}  \n'S{i}  \t{i}  two{i}{end}") for i, end in enumerate([" ", "  ", "\n", "\n \n", "\t"] * 6)]
    found = alignment.aligned_documents(frame(spark, rows), *paths)
    assert Counter(map(tuple, found.collect())) == expected(rows, paths)


def test_many_runs_are_merged_in_several_steps(spark, paths, monkeypatch):
    monkeypatch.setattr(alignment, "FAN_IN", 4)
    rows = [(i, invented(30, i % 9)) for i in range(96)]
    found = alignment.aligned_documents(frame(spark, rows).repartition(24), *paths)
    assert Counter(map(tuple, found.collect())) == expected(rows, paths)


def test_no_documents(spark, paths):
    assert alignment.aligned_documents(frame(spark, []), *paths).count() == 0
    assert alignment.aligned_documents(frame(spark, [(1, None)]), *paths).first().n_links == 0
