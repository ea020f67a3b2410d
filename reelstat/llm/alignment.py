"""Which tokens of two tokenizers stand for the same stretches of text, over a whole corpus.

Both tokenizers cut the same bytes. Where tokens of both end at once, the text falls
into groups; within a group every token of one side is linked to every one of the
other. How many documents hold a pair of ids linked says how well the two fit.

There are far more pairs per document than words, so they aren't shuffled as rows.
Tasks sort the pairs of some thousand documents by id, split them by a part of
side A's id and store each part as a compressed run. Runs are merged, a
limited number at a time, until each part has one list of pairs and document
counts. As it is in the order of side A's ids, the largest count of each id is at
hand when the counts are carried back to the documents of every run.
"""

from __future__ import annotations

import hashlib
import heapq
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelstat.session import new_run_dir

# A pair is one number: part of A's id, the rest of A's id, B's id. Ids have at most 20 bits.
PART_BITS, ID_BITS, DOC_BITS = 5, 20, 16
PARTS = 1 << PART_BITS
# Links that a task gathers before it stores them, and runs that one task merges.
BUFFERED_LINKS, FAN_IN = 4_000_000, 64
_CACHED_WORDS, _LONGEST_CACHED = 250_000, 64

# Both tokenizers start a new token at a space after anything but white space, and neither looks
# across it, so what lies between two such places can be tokenised on its own.
_NEXT_WORD = re.compile(r"(?<=\S) (?=.)", re.DOTALL)
_SPACE_AFTER_BLANK = re.compile(r"\s ")
# How a byte-level vocabulary of this kind cuts a text before it merges bytes.
_CUTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_DIGEST = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
_RUN = "part int, chunk long, pairs binary, holders binary, docs binary, links binary"


class PairedTokenizer:
    """Aligned tokens of texts; each distinct word is tokenised once and then remembered."""

    def __init__(self, byte_level_path: str, piece_path: str):
        vocabulary = Tokenizer.from_file(byte_level_path)
        self._b = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        byte_of = {c: bytes([b]) for b, c in byte_level_characters().items()}
        ordinary = {b"".join(byte_of[c] for c in t): i for t, i in vocabulary.get_vocab(with_added_tokens=False).items()
                    if i not in vocabulary.get_added_tokens_decoder()}
        # Ids are in the order of the merges, so they also say which merge goes first.
        self._a = tiktoken.Encoding("byte level", pat_str=_CUTS, mergeable_ranks=ordinary, special_tokens={})
        tokens = {i: t for t, i in ordinary.items()}
        self._a_bytes = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self._b_bytes = [
            bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(map(self._b.id_to_piece, range(self._b.get_piece_size())))]
        self._a_sizes, self._b_sizes = (np.array([len(t) for t in side]) for side in (self._a_bytes, self._b_bytes))
        ids = np.arange(max(len(self._a_bytes), len(self._b_bytes)))
        self._names = ids.astype(str).astype(object)
        # Where the pairs of each id of A begin; the id of B is added.
        self._first_pair = ((ids % PARTS << (ID_BITS - PART_BITS) | ids // PARTS) << ID_BITS).astype(np.uint64)
        self._known: dict[str, tuple | None] = {}

    def groups(self, text: str) -> tuple[str, np.ndarray, int, int] | None:
        """(groups as text, linked pairs, tokens of A, tokens of B), or None if there are no tokens.

        There are none for an empty text, nor where the tokens of a side don't spell the text.
        """
        if not text:
            return None
        plain = text[0] != " " != text[-1] and not _SPACE_AFTER_BLANK.search(text)
        words = text.split(" ") if plain else _NEXT_WORD.split(text)
        new = [w for w in set(words) if w not in self._known]
        if len(self._known) + len(new) > _CACHED_WORDS:
            self._known, new = {}, list(set(words))
        if new:
            # White space at the end of the text must not run into another word.
            new.sort(key=lambda w: w[-1:].isspace())
            self._known.update(zip(new, self._align(new)))
        found = [self._known[w] for w in words]
        for word in new:
            if len(word) > _LONGEST_CACHED or len(new) > _CACHED_WORDS:
                del self._known[word]
        if None in found:
            return None
        texts, pairs, n_a, n_b = zip(*found)
        return ";".join(texts), np.frombuffer(b"".join(pairs), np.uint64), sum(n_a), sum(n_b)

    def _align(self, words: list[str]) -> list[tuple | None]:
        """(groups, pairs, tokens of A, tokens of B) of each word; all words are aligned as one text."""
        text = " ".join(words)
        data = f" {text}".encode("utf-8", "replace")
        a, b = self._a.encode_ordinary(f" {text}"), self._b.encode(text)
        if b"".join([self._a_bytes[i] for i in a]) != data or b"".join([self._b_bytes[i] for i in b]) != data:
            # Words that the tokens don't spell are found one by one.
            return [None] if len(words) == 1 else [self._align([w])[0] for w in words]
        a, b = np.array(a), np.array(b)
        a_ends, b_ends = np.cumsum(self._a_sizes[a]), np.cumsum(self._b_sizes[b])
        ends = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_group, b_group = np.searchsorted(ends, a_ends), np.searchsorted(ends, b_ends)
        in_a, in_b = np.bincount(a_group), np.bincount(b_group)
        last_a, last_b = np.cumsum(in_a) - 1, np.cumsum(in_b) - 1

        # Each token of A meets all of B in its group.
        partners = in_b[a_group]
        upto = np.cumsum(partners)
        place = np.arange(upto[-1]) - np.repeat(upto - partners, partners) + np.repeat((last_b - in_b + 1)[a_group], partners)
        pairs = np.repeat(self._first_pair[a], partners) + b[place].astype(np.uint64)

        # The last group of each word, and what follows each id in the text of all groups.
        sizes = np.array([len(w) + 1 for w in words] if len(data) == len(text) + 1 else
                         [len(w.encode("utf-8", "replace")) + 1 for w in words])
        of_word = np.searchsorted(ends, np.cumsum(sizes))
        out = np.full((len(a) + len(b), 2), ",", object)
        at_a = np.arange(len(a)) + (np.cumsum(in_b) - in_b)[a_group]
        at_b = np.arange(len(b)) + np.cumsum(in_a)[b_group]
        out[at_a, 0], out[at_b, 0] = self._names[a], self._names[b]
        out[at_a[last_a], 1], out[at_b[last_b], 1] = "|", ";"
        out[at_b[last_b[of_word]], 1] = "\n"
        texts = "".join(out.ravel().tolist()).split("\n")

        cuts = (8 * upto[last_a[of_word]]).tolist()
        held = pairs.tobytes()
        n_a, n_b = (np.diff(last[of_word], prepend=-1).tolist() for last in (last_a, last_b))
        return [(t, held[i:j], x, y) for t, i, j, x, y in zip(texts, [0, *cuts], cuts, n_a, n_b)]


def byte_level_characters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, all other bytes for those from U+0100 on.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(shown))
    return {b: chr(b) for b in shown} | {b: chr(0x100 + i) for i, b in enumerate(hidden)}


@lru_cache(maxsize=1)
def _tokenizer(byte_level_path: str, piece_path: str) -> PairedTokenizer:
    """One pair of tokenizers for all tasks of a Python worker."""
    return PairedTokenizer(byte_level_path, piece_path)


def _packed(values: np.ndarray) -> bytes:
    return zstandard.compress(values.tobytes(), 1)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), kind)


def _increasing(data: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(data, np.uint64), dtype=np.uint64)


def _runs(chunk: int, linked: list[np.ndarray]) -> Iterator[dict]:
    """The links of some documents as one run per part: pairs in ascending order, how many documents
    hold each, which these are, and how often."""
    rows = np.concatenate(linked) << np.uint64(DOC_BITS) | np.repeat(
        np.arange(len(linked), dtype=np.uint64), [len(x) for x in linked])
    rows.sort()
    first = np.flatnonzero(np.concatenate(([True], rows[1:] != rows[:-1]))) if len(rows) else np.zeros(0, int)
    links = np.diff(first, append=len(rows))
    rows = rows[first]
    pairs = rows >> np.uint64(DOC_BITS)
    cuts = np.searchsorted(pairs, np.arange(PARTS + 1, dtype=np.uint64) << np.uint64(2 * ID_BITS - PART_BITS))
    for part, (i, j) in enumerate(zip(cuts[:-1], cuts[1:])):
        if i < j:
            held, at = np.unique(pairs[i:j], return_index=True)
            yield {"part": part, "chunk": chunk, "pairs": _packed(np.diff(held, prepend=np.uint64(0))),
                   "holders": _packed(np.diff(at, append=j - i).astype(np.int64)),
                   "docs": _packed(rows[i:j].astype(np.uint16)), "links": _packed(links[i:j].astype(np.uint32))}


def _merged(runs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """One sorted list of pairs and document counts from several; a heap brings equal ids of A together."""

    def by_id(pairs: np.ndarray, counts: np.ndarray) -> Iterator[tuple]:
        ids = pairs >> np.uint64(ID_BITS)
        cuts = [0, *(np.flatnonzero(ids[1:] != ids[:-1]) + 1).tolist(), len(ids)]
        for i, j in zip(cuts[:-1], cuts[1:]):
            yield int(ids[i]), pairs[i:j], counts[i:j]

    out = []
    for _, same in groupby(heapq.merge(*(by_id(*r) for r in runs if len(r[0])), key=itemgetter(0)), itemgetter(0)):
        _, pairs, counts = zip(*same)
        if len(pairs) == 1:
            out.append((pairs[0], counts[0]))
            continue
        pairs, counts = np.concatenate(pairs), np.concatenate(counts)
        order = np.argsort(pairs, kind="stable")
        pairs, first = np.unique(pairs[order], return_index=True)
        out.append((pairs, np.add.reduceat(counts[order], first)))
    return tuple(np.concatenate(c) for c in zip(*out))


def _merge(runs: pa.Table) -> pa.Table:
    """Several runs of one part as a single one."""
    pairs, counts = _merged([(_increasing(p), _unpacked(h, np.int64)) for p, h in zip(
        runs.column("pairs").to_pylist(), runs.column("holders").to_pylist())])
    row = {"part": runs.column("part")[0].as_py(), "at": runs.column("at")[0].as_py(),
           "pairs": _packed(np.diff(pairs, prepend=np.uint64(0))), "holders": _packed(counts)}
    return pa.Table.from_pylist([row], _COUNTS_SCHEMA)


_COUNTS = "part int, at long, pairs binary, holders binary"
_COUNTS_SCHEMA = pa.schema([("part", pa.int32()), ("at", pa.int64()), ("pairs", pa.binary()), ("holders", pa.binary())])


def _carry_back(runs: pa.Table, counts: pa.Table) -> pa.Table:
    """Per document of these runs: links with the largest count of their A id, and the sum of counts."""
    rows, best, total = [], [], []
    if runs.num_rows:
        pairs, held = _increasing(counts.column("pairs")[0].as_py()), _unpacked(counts.column("holders")[0].as_py(), np.int64)
        ids = pairs >> np.uint64(ID_BITS)
        first = np.flatnonzero(np.concatenate(([True], ids[1:] != ids[:-1])))
        is_best = held == np.repeat(np.maximum.reduceat(held, first), np.diff(first, append=len(ids)))
    for run in runs.to_pylist():
        at = np.repeat(np.searchsorted(pairs, _increasing(run["pairs"])), _unpacked(run["holders"], np.int64))
        docs, links = _unpacked(run["docs"], np.uint16), _unpacked(run["links"], np.uint32).astype(np.int64)
        order = np.argsort(docs, kind="stable")
        found, first = np.unique(docs[order], return_index=True)
        rows.append((run["chunk"] << DOC_BITS) + found.astype(np.int64))
        best.append(np.add.reduceat((links * is_best[at])[order], first))
        total.append(np.add.reduceat((links * held[at])[order], first))
    return pa.table([np.concatenate(c) if c else np.zeros(0, np.int64) for c in (rows, best, total)],
                    names=["row", "n_best", "count_sum"])


def aligned_documents(docs: DataFrame, byte_level_path: str, piece_path: str) -> DataFrame:
    """Per document (doc_id, text), how its tokens of two tokenizers line up and how common that is.

    Tokenizer A has a byte-level vocabulary and reads the text after a space, B is a sentencepiece
    model that adds that space itself. Columns: doc_id; n_a, n_b (tokens), n_groups, n_links; n_best
    (links that no other id of B beats in the number of documents, for their id of A), count_sum (sum
    of these numbers over the links) and groups_sha256 (checksum of all groups of ids).
    Texts that are null, empty or not spelt out by the tokens of both sides have zeros and an empty
    checksum. Each row counts as a document, also if it repeats another or has no id; other columns
    are ignored.
    """
    spark, path = docs.sparkSession, new_run_dir(docs.sparkSession, "alignment")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(byte_level_path, piece_path)
        chunk = TaskContext.get().partitionId() << 24
        rows, linked, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(*batch.columns):
                row = {"row": (chunk << DOC_BITS) + len(linked), "doc_id": doc_id.as_py(), "n_a": 0, "n_b": 0,
                       "n_groups": 0, "n_links": 0, "groups_sha256": ""}
                if found := tokenizer.groups(text.as_py()):
                    groups, pairs, n_a, n_b = found
                    row |= {"n_a": n_a, "n_b": n_b, "n_groups": groups.count("|"), "n_links": len(pairs),
                            "groups_sha256": hashlib.sha256(groups.encode()).hexdigest()}
                    linked.append(pairs)
                    held += len(pairs)
                else:
                    linked.append(np.zeros(0, np.uint64))
                rows.append(row)
                if held >= BUFFERED_LINKS or len(linked) == 1 << DOC_BITS:
                    yield from _batches(rows, _runs(chunk, linked))
                    chunk, rows, linked, held = chunk + 1, [], [], 0
        if rows:
            yield from _batches(rows, _runs(chunk, linked))

    schema = f"row long, doc_id long, {_DIGEST}, {_RUN}"
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, schema).write.parquet(path)
    stored = spark.read.parquet(path)
    runs = stored.where("part is not null").select("part", "chunk", "pairs", "holders", "docs", "links")

    # Runs are dealt into groups of about half the number that one task may merge, then merged group
    # by group until a single one is left per part.
    most = runs.groupBy("part").count().agg(F.max("count")).first()[0] or 0
    width = groups = max(1, -(-2 * most // FAN_IN))
    runs = runs.withColumn("at", F.pmod(F.xxhash64("chunk"), F.lit(groups)))
    counts = runs.select("part", "at", "pairs", "holders").groupBy("part", "at").applyInArrow(_merge, _COUNTS)
    while width > 1:
        width = -(-width // FAN_IN)
        counts = counts.withColumn("at", F.col("at") % width).groupBy("part", "at").applyInArrow(_merge, _COUNTS)

    # Every group of runs meets the counts of its part.
    counts = counts.withColumn("at", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))))
    carried = runs.groupBy("part", "at").cogroup(counts.groupBy("part", "at")).applyInArrow(
        _carry_back, "row long, n_best long, count_sum long")
    carried = carried.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    digests = stored.where("row is not null").select("row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")
    return digests.join(carried, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")


_STORED_SCHEMA = pa.schema([
    ("row", pa.int64()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
    ("n_links", pa.int64()), ("groups_sha256", pa.string()), ("part", pa.int32()), ("chunk", pa.int64()),
    ("pairs", pa.binary()), ("holders", pa.binary()), ("docs", pa.binary()), ("links", pa.binary())])


def _batches(rows: list[dict], runs: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    yield pa.RecordBatch.from_pylist(rows, _STORED_SCHEMA)
    for run in runs:
        yield pa.RecordBatch.from_pylist([run], _STORED_SCHEMA)
