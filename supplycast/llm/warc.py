"""Web archives (WARC 1.1) written and read as tables of payload chunks.

A payload is cut into chunks, one row and one record each: the first record holds the
response, the rest are its continuation records with their segment numbers. Chunks are cut and
read one after the other; no row or task ever holds all chunks of a payload. The reader carries
the digest and the size of the current payload from chunk to chunk.

Spark's text source writes and reads the files, so archives can lie on any storage that
Spark reaches, and a failed task leaves nothing behind. The reader splits files at the line
that opens each record. The writer never lets that line appear inside a chunk; where other
writers do, the reader goes by the record's length and puts the parts together again.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplycast.llm.common import read
from supplycast.session import shared_dir

OPENING = "WARC/1.1\r\n"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
CHUNK = 1 << 17
SEGMENT = "id string, url string, bytes long, digest string, refers string, segment int, chunk binary"
CHUNKS = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()), ("refers_to", pa.string()), ("chunk", pa.int32()),
                    ("data", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("final", pa.bool_())])
BATCH_BYTES = 4_000_000


def base32(hexadecimal: Column) -> Column:
    """Base 32 (A-Z, 2-7) of a hexadecimal digest whose length is a multiple of five."""
    quads = [F.lpad(F.conv(F.substring(hexadecimal, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*quads), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def cut_payload(payload: bytes, size: int) -> Iterator[bytes]:
    """The payload's bytes in chunks of at most ``size`` (8 or more) in which no record seems to open."""
    opening, start = OPENING.encode(), 0
    while True:
        end = min(start + size, len(payload))
        # a record ends with a line break, so the opening line must not stand before the chunk's end without its own
        hit = payload.find(opening, start, end)
        if hit >= 0:
            end = hit + 4
        elif payload.endswith(opening[:-2], start, end):
            end -= 4
        yield payload[start:end]
        start = end
        if start >= len(payload):
            return


def _segments(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """A row for each chunk of each payload, in batches of bounded size."""
    names = [field.split()[0] for field in SEGMENT.split(", ")]
    types = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int32(), pa.binary()]
    rows, held = [], 0
    table = lambda: pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(types)], names)
    for batch in batches:
        for *fields, payload in zip(*batch.columns):
            fields = [x.as_py() for x in fields]
            for segment, chunk in enumerate(cut_payload(payload.as_py(), size)):
                rows.append((*fields, segment, chunk))
                held += len(chunk) + 200
                if held > BATCH_BYTES:
                    yield table()
                    rows, held = [], 0
    yield table()


def write_archive(pages: DataFrame, path: str, least: int = 0, chunk: int = CHUNK) -> None:
    """Write a record per row of ``pages`` (``record_id``, ``url``, ``payload``) as gzipped WARC files.

    Of records with equal payloads of at least ``least`` bytes, the one with the largest id
    is a response and the others revisit it. A null payload counts as empty. Rows that
    repeat id and payload are each a response; a null id revisits any other.
    """
    rows = pages.select("record_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", " ").alias("url"),
                        F.coalesce("payload", F.lit("")).alias("payload"))
    size, digest = F.octet_length("payload").cast("long").alias("bytes"), F.sha1(F.col("payload").cast("binary")).alias("digest")
    groups = rows.select("record_id", size, digest).groupBy("digest").agg(F.max("record_id").alias("kept"), F.first("bytes").alias("bytes"))
    revisit = ~F.col("record_id").eqNullSafe(F.col("kept")) & (F.col("bytes") >= least)
    marked = rows.select("*", size, digest).join(groups, ["digest", "bytes"]).select(
        F.coalesce(F.col("record_id").cast("string"), F.lit("")).alias("id"), "url", "bytes", base32(F.col("digest")).alias("digest"),
        F.when(revisit, F.col("kept").cast("string")).alias("refers"), F.when(~revisit, F.col("payload")).otherwise("").cast("binary").alias("payload"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    first = F.col("segment") == 0
    block = F.concat(F.when(first, HTTP).otherwise(""), F.col("chunk").cast("string"))
    head = F.concat(
        line("WARC-Type", F.when(~first, "continuation").when(F.col("refers").isNotNull(), "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:record:"), "id", F.when(first, "").otherwise(F.concat(F.lit("#"), F.col("segment") + 1)), F.lit(">"))),
        F.lit("WARC-Date: 1970-01-01T00:00:00Z\r\n"), line("WARC-Target-URI", F.col("url")),
        line("WARC-Segment-Number", F.col("segment") + 1),
        F.when(first, F.concat(line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")), line("Payload-Length", F.col("bytes"))))
        .otherwise(line("WARC-Segment-Origin-ID", F.concat(F.lit("<urn:record:"), "id", F.lit(">")))),
        F.when(first & F.col("refers").isNotNull(), F.concat(
            F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"),
            line("WARC-Refers-To", F.concat(F.lit("<urn:record:"), "refers", F.lit(">"))))).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\n"), line("Content-Length", F.octet_length("block")))
    records = marked.mapInArrow(lambda batches: _segments(batches, chunk), SEGMENT).withColumn("block", block)
    (records.select(F.concat(F.lit(OPENING), head, F.lit("\r\n"), "block", F.lit("\r\n")).alias("value"))
     .write.option("lineSep", "\r\n").option("compression", "gzip").text(path))


class Payload:
    """The payload being read: its record's fields, digest and size so far, and the chunk not yet returned."""

    def __init__(self, fields: dict[str, str]):
        self.fields, self.digest, self.size, self.chunks, self.waiting = fields, hashlib.sha1(), 0, 0, None
        self.header = b"" if fields.get("Content-Type", "").startswith("application/http") else None  # until its blank line

    def add(self, data: bytes) -> None:
        if self.header is not None:
            self.header += data
            _, end, data = self.header.partition(b"\r\n\r\n")
            if not end:
                return
            self.header = None
        self.digest.update(data)
        self.size += len(data)
        self.waiting = data if self.waiting is None else self.waiting + data

    def row(self, final: bool, data: bool) -> tuple:
        """The waiting chunk with the size and digest up to its end; a revisit's are those it names."""
        name = lambda key: self.fields.get(key, "").removeprefix("<urn:record:").removeprefix("<").removesuffix(">") or None
        size, digest, kind = self.size, base64.b32encode(self.digest.digest()).decode(), self.fields.get("WARC-Type")
        if kind == "revisit":
            length = self.fields.get("Payload-Length")
            size, digest = length and int(length), self.fields.get("WARC-Payload-Digest", "").removeprefix("sha1:") or None
        chunk, self.waiting, self.chunks = self.waiting or b"", None, self.chunks + 1
        return (name("WARC-Record-ID"), kind, self.fields.get("WARC-Target-URI"), name("WARC-Refers-To"), self.chunks - 1,
                chunk if data else None, size, digest, final)


def _read(batches: Iterator[pa.RecordBatch], data: bool) -> Iterator[pa.RecordBatch]:
    """Chunk rows of a stream of records; ``left`` bytes of the current record are still to come."""
    rows, held, now, left = [], 0, None, 0
    table = lambda: pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(CHUNKS)], schema=CHUNKS)
    for batch in batches:
        for value in batch.column(0):
            value = value.as_py()
            if left > 0:  # the opening line stood inside the record
                block = OPENING.encode() + value
            else:
                head, _, block = value.partition(b"\r\n\r\n")
                if not head.strip():
                    continue
                fields = dict(line.partition(": ")[::2] for line in head.decode(errors="replace").split("\r\n"))
                left, more = int(fields.get("Content-Length", 0)), fields.get("WARC-Type") == "continuation" and now is not None
                if now is not None and (not more or now.waiting is not None):
                    rows.append(now.row(not more, data))
                if not more:
                    now = Payload(fields)
            block = block[:left]
            left -= len(block)
            now.add(block)
            held += len(block) + 200
            if held > BATCH_BYTES:
                yield table()
                rows, held = [], 0
    if now is not None:
        rows.append(now.row(True, data))
    yield table()


def read_chunks(spark: SparkSession, path: str, data: bool = True) -> DataFrame:
    """The payloads of all records of the archives in ``path``, one row a chunk.

    ``record_id`` and ``chunk`` (from 0) name a chunk, ``data`` has its bytes (null if not asked
    for). ``payload_bytes`` and ``payload_digest`` (SHA-1 in base 32) cover the payload up to the
    chunk's end, so those of the ``final`` chunk are the record's. A revisit has no payload and gives
    the size and digest of the one it names, null where it states none. Records of any type are
    read; fields that a record lacks are null. Files are taken to be gzipped, so that one task reads each.
    """
    lines = spark.read.schema("value string").option("lineSep", OPENING).text(path)
    schema = ("record_id string, record_type string, url string, refers_to string, chunk int, data binary, payload_bytes long, "
              "payload_digest string, final boolean")
    return lines.select(F.col("value").cast("binary").alias("value")).mapInArrow(lambda batches: _read(batches, data), schema)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives in ``path``, with the size and digest of its payload."""
    return read_chunks(spark, path, data=False).where("final").select("record_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to")


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, then read the archives back: size, digest, record type and revisited page of each."""
    pages, path = read(spark, tables_dir, "pages"), f"{shared_dir(spark)}/corpus/archive-{uuid.uuid4().hex}"
    write_archive(pages.select(F.col("page_id").alias("record_id"), "url", F.col("html").alias("payload")), path)
    kind = pages.schema["page_id"].dataType
    return read_archive(spark, path).select(F.col("record_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest",
                                            "record_type", F.col("refers_to").cast(kind).alias("refers_to"))
