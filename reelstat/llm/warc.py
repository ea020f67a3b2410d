"""Web archives: writing pages as WARC records, and reading records back whole.

A large record is stored in segments: the first carries the record's own type, the
others are continuations that name the first as their origin. The reader groups
segments by origin, orders them by number, verifies the total length, and undoes
the chunked transfer framing of the HTTP message inside.

A page whose content was already archived is written as a revisit: a record with
the content's digest and no content.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm.tables import splittable_join

# Characters in a segment and in a chunk of the transfer framing; records in a file. Together they
# bound a file's size.
SEGMENT_CHARS, CHUNK_CHARS, FILE_RECORDS = 16_384, 4_096, 10_000
# Shorter content is always archived itself.
SHORTEST_SHARED = 100
_END = "\r\n\r\n"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked" + _END


def _record(kind: str, record_id: str, url: str, block: str, **headers: object) -> str:
    fields = {"WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>", "WARC-Date": "1970-01-01T00:00:00Z",
              "WARC-Target-URI": url, "Content-Type": "application/http; msgtype=response",
              **{k.replace("_", "-"): v for k, v in headers.items()}, "Content-Length": len(block.encode())}
    return "WARC/1.1\r\n" + "\r\n".join(f"{k}: {v}" for k, v in fields.items()) + _END + block


def _records(row_id: str, url: str, html: str, digest: str, revisit: bool) -> Iterator[str]:
    """One record, or its segments, for a page."""
    if revisit:
        yield _record("revisit", row_id, url, "", WARC_Payload_Digest=f"sha256:{digest}",
                      WARC_Profile="http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        return
    chunks = (html[i : i + CHUNK_CHARS] for i in range(0, len(html), CHUNK_CHARS))
    block = _HTTP + "".join(f"{len(c.encode()):x}\r\n{c}\r\n" for c in chunks) + "0" + _END
    parts = [block[i : i + SEGMENT_CHARS] for i in range(0, len(block), SEGMENT_CHARS)]
    for k, part in enumerate(parts, 1):
        extra: dict = {"WARC_Segment_Number": k} if len(parts) > 1 else {}
        if k == 1:
            yield _record("response", row_id, url, part, WARC_Payload_Digest=f"sha256:{digest}", **extra)
            continue
        if k == len(parts):
            extra["WARC_Segment_Total_Length"] = len(block.encode())
        yield _record("continuation", f"{row_id}:{k}", url, part, WARC_Segment_Origin_ID=f"<{row_id}>", **extra)


def write_archive(pages: DataFrame, path: str) -> None:
    """Archive pages (page_id, url, html) as compressed WARC files in the new folder ``path``.

    Of pages with equal content of at least 100 bytes, the one with the smallest page_id is archived
    and the others are revisits. A null html is empty. Rows that repeat a page_id each give a
    record; rows without one are archived under the id ``none`` and never stand for others.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", F.coalesce("url", F.lit("about:blank")).alias("url"), html.alias("html"),
                        F.sha2(html, 256).alias("digest"))
    first = rows.where((F.octet_length("html") >= SHORTEST_SHARED) & F.col("page_id").isNotNull()).groupBy(
        "digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    rows = splittable_join(rows, first, "digest", "left").select(
        F.concat_ws(":", F.lit("urn:page"), F.coalesce(F.col("page_id").cast("string"), F.lit("none")),
                    F.monotonically_increasing_id()),
        "url", "html", "digest", F.coalesce(F.col("page_id") > F.col("first"), F.lit(False)))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                yield pa.RecordBatch.from_pydict({"value": list(_records(*(v.as_py() for v in row)))})

    rows.mapInArrow(write, "value string").write.option("lineSep", _END).option(
        "maxRecordsPerFile", FILE_RECORDS).text(path, compression="gzip")


_SCHEMA = pa.schema([("record_id", pa.string()), ("type", pa.string()), ("url", pa.string()), ("digest", pa.string()),
                     ("origin", pa.string()), ("segment", pa.int32()), ("total", pa.int64()), ("block", pa.binary())])
_DDL = ("record_id string, type string, url string, digest string, origin string, segment int, total long, "
        "block binary")


def _parse(content: bytes) -> Iterator[tuple]:
    """The records of one archive file, plain or compressed in one or more parts, read one by one."""
    packed = content[:2] == b"\x1f\x8b"
    stream = gzip.GzipFile(fileobj=io.BytesIO(content)) if packed else io.BytesIO(content)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue  # blank lines between records
        fields = {}
        while line := stream.readline().strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        size = int(fields["content-length"])
        block = stream.read(size)
        if len(block) < size:
            raise EOFError("the archive file ends within a record")
        record_id = fields.get("warc-record-id", "").strip("<>")
        segment, total = fields.get("warc-segment-number"), fields.get("warc-segment-total-length")
        yield (record_id, fields.get("warc-type"), fields.get("warc-target-uri"),
               fields.get("warc-payload-digest", "").rpartition(":")[2] or None,
               fields.get("warc-segment-origin-id", "").strip("<>") or record_id,
               int(segment) if segment else None, int(total) if total else None, block)


def payload(block: bytes) -> bytes:
    """The content of an HTTP message, without its header and chunked transfer framing."""
    head, _, body = block.partition(b"\r\n\r\n")
    if b"transfer-encoding: chunked" not in head.lower():
        return body
    out, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].partition(b";")[0], 16)
        if not size:
            return b"".join(out)
        out.append(body[line + 2 : line + 2 + size])
        at = line + size + 4


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the WARC files in ``path``, segments put together.

    Columns: record_id, type, url, digest (of the payload, as recorded), payload, and complete. A
    record is complete if its segments are numbered 1 to n and have the stated total length; the
    payload of others is null. Only segmented records are shuffled. A file that ends within a record
    fails the job, so no record is lost unnoticed.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                held, size = [], 0
                for record in _parse(content.as_py()):
                    held.append(record)
                    size += len(record[-1])
                    if size > 4 << 20:
                        yield _batch(held)
                        held, size = [], 0
                if held:
                    yield _batch(held)

    records = spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, _DDL)
    first = F.sort_array(F.collect_list(F.struct("segment", "record_id", "type", "url", "digest", "total", "block")))
    joined = records.where("segment is not null").groupBy("origin").agg(first.alias("parts"))
    head, last = F.col("parts")[0], F.element_at("parts", -1)
    length = F.aggregate("parts", F.lit(0).cast("long"), lambda done, p: done + F.octet_length(p["block"]))
    whole = (F.transform("parts", lambda p: p["segment"]) == F.sequence(F.lit(1), F.size("parts"))) & (
        length == last["total"])
    joined = joined.select(*[head[c].alias(c) for c in ("record_id", "type", "url", "digest")], F.col("parts.block").alias("blocks"),
                           F.coalesce(whole, F.lit(False)).alias("complete"))
    single = records.where("segment is null").select(*joined.columns[:4], F.array("block"), F.lit(True))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [payload(b"".join(b.as_py())) if ok.as_py() else None for b, ok in zip(batch.column(4), batch.column(5))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(found, pa.binary()), batch.column(5)],
                                             [*batch.schema.names[:4], "payload", "complete"])

    return single.union(joined).mapInArrow(
        decode, "record_id string, type string, url string, digest string, payload binary, complete boolean")


def _batch(records: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*records), _SCHEMA)], schema=_SCHEMA)
