"""Packing documents into training sequences of a fixed length.

Documents are tokenised and cut into pieces no longer than a sequence. The pieces
are dealt into random groups of a few thousand documents, and each group is packed
on its own by first-fit decreasing: from the longest piece to the shortest, each
goes into the first sequence that still has room. A tournament tree over the free
room finds that sequence in a few steps.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
# Mean number of documents that are packed together.
GROUP_DOCUMENTS = 4096
_CACHED_WORDS, _LONGEST_CACHED = 400_000, 64

# The tokenizer never merges a letter with a punctuation mark but the apostrophe, so "word," and
# "word" can share an entry.
_LETTER_THEN_MARK = re.compile(rb"([a-z])([!-&(-/:-@\[-`{-~])")

_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


class WordTokenizer:
    """Token ids of texts for a tokenizer that ignores case, drops white space and never merges across it.

    Each distinct word is tokenised once and then remembered; a text's new words go through the
    tokenizer together, as one line. The tokenizer's special tokens are known by their exact names.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        special = {t.content: i for i, t in self._tokenizer.get_added_tokens_decoder().items() if t.special}
        self._special = {name: np.array([i], "<u4") for name, i in special.items()}
        self._names = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        # Words are in lower case by the time they are tokenised, and no longer tell <|X|> from <|x|>.
        self._tokenizer.encode_special_tokens = True
        self._known: dict[bytes, bytes] = {b"": b""}

    def ids(self, text: str) -> np.ndarray:
        """The ids of ``text``, as unsigned 32-bit numbers."""
        parts, at = [], 0
        for name in self._names.finditer(text):
            parts += [self._ordinary_ids(text[at : name.start()]), self._special[name[0]]]
            at = name.end()
        return np.concatenate([*parts, self._ordinary_ids(text[at:])]) if parts else self._ordinary_ids(text)

    def _ordinary_ids(self, text: str) -> np.ndarray:
        data = text.encode("utf-8", "replace").lower().replace(b"\n", b" ")
        parts = _LETTER_THEN_MARK.sub(rb"\1 \2", data).split(b" ")
        new = [w for w in set(parts) if w not in self._known]
        if new:
            if len(self._known) > _CACHED_WORDS:
                self._known, new = {b"": b""}, [w for w in set(parts) if w]
            self._known.update(zip(new, self._tokenise([w.decode() for w in new])))
        out = np.frombuffer(b"".join([self._known[w] for w in parts]), "<u4")
        for word in new:
            if len(word) > _LONGEST_CACHED:
                del self._known[word]
        return out

    def _tokenise(self, words: list[str]) -> list[bytes]:
        found = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
        ids = np.array(found.ids, "<u4")
        # A token belongs to the word in which it begins.
        ends = np.cumsum([len(w) + 1 for w in words])
        cuts = np.searchsorted([start for start, _ in found.offsets], ends)
        return [ids[i:j].tobytes() for i, j in zip([0, *cuts.tolist()], cuts.tolist())]


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for all tasks of a Python worker."""
    return WordTokenizer(path)


def pieces(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Each document's tokens, then an end mark, cut into pieces of ``size`` and a shorter last one.

    One row per piece: doc_id, start (tokens before it), length, ids_crc32 (checksum of its ids as
    little-endian 32-bit numbers) and doc_tokens. A null text is empty: its one piece is the end mark.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_path)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(tokenizer.ids(text.as_py() or ""), np.array([END_OF_DOCUMENT], "<u4"))
                rows += [(doc_id, at, min(size, len(ids) - at), zlib.crc32(ids[at : at + size].tobytes()), len(ids))
                         for at in range(0, len(ids), size)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] if rows else
                                             [pa.array([], pa.int64())] * 5, names)

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, _PIECES)


def first_fit_decreasing(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of each length, none of which exceeds ``size``."""
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    room = [size] * (2 * leaves)  # room[1] is the root; node i has the more roomy of 2i and 2i + 1
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        need, node = int(lengths[i]), 1
        while node < leaves:
            node *= 2
            if room[node] < need:
                node += 1
        sequence[i], offset[i] = node - leaves, size - room[node]
        room[node] -= need
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return sequence, offset


def pack(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS, group: int = GROUP_DOCUMENTS) -> DataFrame:
    """The columns of ``pieces``, with sequence_id and offset: where each piece lies.

    Offsets of a sequence run from 0 without gaps. A document's group depends on its id and tokens;
    rows that repeat both are packed together like any others. An empty table gives no rows.
    """
    groups = max(1, docs.count() // group)
    which = F.pmod(F.xxhash64("doc_id", "doc_tokens", F.lit(7)), F.lit(groups))

    def place(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("doc_id", "ascending"), ("start", "ascending"), ("ids_crc32", "ascending")])
        sequence, offset = first_fit_decreasing(rows.column("length").to_numpy(), size)
        ids = rows.column("group").to_numpy() * (1 << 32) + sequence
        return rows.drop_columns("group").append_column("sequence_id", pa.array(ids)).append_column(
            "offset", pa.array(offset))

    dealt = pieces(docs, tokenizer_path, size).withColumn("group", which)
    return dealt.groupBy("group").applyInArrow(place, f"{_PIECES}, sequence_id long, offset long")
