"""Conversion of legacy ARC web archives to WARC, and reading WARC archives.

An ARC archive starts with a version block that names the fields of its header
lines: version 1 has URL, IP address, date, type and length, version 2 adds the
status, a checksum, a location, an offset and a file name.  Each header line
is followed by as many bytes as it declares and a line feed.  Archives are
plain or gzip-compressed, whole or record by record.

Each record becomes a WARC record: the id is derived from the archive's name
and the record's place, the date from the 14-digit one, the type from the
content, and SHA-1 digests are computed.  A payload of ``REVISIT_BYTES`` or more
that several records share is stored once, in the record with the largest
``sequence``; the others become revisits of it, which keep their HTTP header.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import join_per_key
from ..sources.tables import ensure_checkpoint_dir

REVISIT_BYTES = 1000
ARCHIVE_BYTES = 8 << 20
#: Stored copies of this many shared payloads (about 250 bytes each, without payload) may be sent to every executor.
BROADCAST_COPIES = 200_000
#: A gzip member without content; it ends in a zero byte, which closes each file.
_END = b"\x1f\x8b\x08\x00\x00\x00\x00\x00\x00\xff\x03\x00" + bytes(8)
RECORDS = "record_id string, uri string, date string, content_type string, http string, payload binary, digest string, size long"
STORED = "record_id string, type string, uri string, date string, refers_to string, http string, size long, digest string, digest_holds boolean"


def _joined(content: bytes, step: int = 1 << 16) -> bytes:
    """The archive's bytes, with its gzip members unpacked and joined."""
    if content[:2] != b"\x1f\x8b":
        return content
    out, at = [], 0
    while content[at : at + 2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        while not member.eof:
            if at >= len(content):
                raise ValueError("the last gzip member has no end")
            out.append(member.decompress(content[at : at + step]))
            at = min(at + step, len(content))
        at -= len(member.unused_data)
    return b"".join(out)


def _http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP header (with its empty line) and payload of a record's content."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    header, gap, payload = block.partition(b"\r\n\r\n")
    return header + gap, payload


def arc_records(name: str, content: bytes) -> Iterator[tuple]:
    """Rows of ``RECORDS`` for each record of an ARC archive but its version block."""
    data, at, fields = _joined(content), 0, []
    while at < len(data):
        end = data.find(b"\n", at)
        if end < 0:
            raise ValueError(f"{name}: a header line at byte {at} has no end")
        line = data[at:end].decode("utf-8", "replace").strip()
        if not line:
            at = end + 1
            continue
        values = line.split(" ")
        length = int(values[-1])
        block, place, at = data[end + 1 : end + 1 + length], at, end + 1 + length
        if len(block) < length:
            raise ValueError(f"{name}: the record at byte {place} declares {length} bytes and has {len(block)}")
        if line.startswith("filedesc:"):
            fields = block.split(b"\n")[1].decode().split(" ")
            continue
        record = dict(zip(fields, values))
        header, payload = _http(block)
        date = record["Archive-date"]
        yield (
            f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{place}')}", record["URL"],
            f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z", record["Content-type"],
            header.decode("utf-8", "replace"), payload, base64.b32encode(hashlib.sha1(payload).digest()).decode(), len(payload),
        )


def _table(rows: Iterator[tuple], schema: pa.Schema, size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of about ``size`` bytes."""
    held, weight = [], 0
    for row in rows:
        held.append(row)
        weight += sum(len(v) for v in row if isinstance(v, (bytes, str)))
        if weight >= size:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, weight = [], 0
    if held:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


_ARROW = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}


def _schema(ddl: str) -> pa.Schema:
    return pa.schema([(name, _ARROW[kind]) for name, kind in (c.split(" ") for c in ddl.split(", "))])


def read_arc(archives: DataFrame) -> DataFrame:
    """The records of ARC archives given as ``path, content`` (see ``binaryFile``)."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for path, content in zip(b.column(0), b.column(1)) for r in arc_records(path.as_py().rsplit("/", 1)[-1], content.as_py()))
        yield from _table(rows, _schema(RECORDS))

    return archives.select("path", "content").mapInArrow(parse, RECORDS)


def with_revisits(records: DataFrame) -> DataFrame:
    """Adds ``refers_to, refers_to_uri, refers_to_date``: null but for revisits.

    ``records`` has a column ``sequence``; of equal payloads the record with the
    largest one is kept.
    """
    ensure_checkpoint_dir(records.sparkSession)
    large = records.filter(F.col("size") >= REVISIT_BYTES)
    kept = large.groupBy("digest", "size").agg(F.max(F.struct("sequence", "record_id", "uri", "date")).alias("kept"), F.count(F.lit(1)).alias("n"))
    other = F.col("kept.record_id") != F.col("record_id")
    kept = kept.filter("n > 1").drop("n").checkpoint(eager=True)
    if kept.count() <= BROADCAST_COPIES:  # then the payloads need not move
        joined = records.join(F.broadcast(kept), ["digest", "size"], "left")
    else:
        joined = join_per_key(records, kept, ["digest", "size"], "left")
    return joined.select(
        *records.columns, *[F.when(other, F.col(f"kept.{c}")).alias(f"refers_to{s}") for c, s in [("record_id", ""), ("uri", "_uri"), ("date", "_date")]]
    )


def _warc_member(row: dict) -> bytes:
    revisit = row["refers_to"] is not None
    http = row["http"].encode()
    block = http + (b"" if revisit else row["payload"])
    kind = "revisit" if revisit else "response" if http else "resource"
    fields = [
        ("WARC-Type", kind), ("WARC-Record-ID", f"<{row['record_id']}>"), ("WARC-Date", row["date"]), ("WARC-Target-URI", row["uri"]),
        ("WARC-Payload-Digest", f"sha1:{row['digest']}"), ("WARC-Block-Digest", "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()),
    ]
    if revisit:
        fields += [
            ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"), ("WARC-Refers-To", f"<{row['refers_to']}>"),
            ("WARC-Refers-To-Target-URI", row["refers_to_uri"]), ("WARC-Refers-To-Date", row["refers_to_date"]),
        ]
    fields += [("Content-Type", "application/http; msgtype=response" if http else row["content_type"]), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return gzip_member(head.encode() + block + b"\r\n\r\n")


def gzip_member(data: bytes) -> bytes:
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def write_archives(members: DataFrame, path: str, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write gzip members (one binary column) as archives of about ``archive_bytes``.

    Spark's text writer stores each row as one file, so archives can go to any
    file system; the last byte of an empty member serves as its line end.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for member in batch.column(0):
                held.append(member.as_py())
                size += len(held[-1])
                if size >= archive_bytes:
                    yield pa.record_batch([pa.array([b"".join(held) + _END[:-1]])], names=["value"])
                    held, size = [], 0
        if held:
            yield pa.record_batch([pa.array([b"".join(held) + _END[:-1]])], names=["value"])

    archives = members.mapInArrow(pack, "value binary").select(F.col("value").cast("string").alias("value"))
    archives.write.option("maxRecordsPerFile", 1).option("lineSep", "\x00").text(path)


def write_warc(records: DataFrame, path: str, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write records with their revisit columns as WARC archives below ``path``."""

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((_warc_member(row),) for batch in batches for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist())
        yield from _table(rows, pa.schema([("member", pa.binary())]))

    write_archives(records.mapInArrow(members, "member binary"), path, archive_bytes)


def warc_records(content: bytes) -> Iterator[tuple]:
    """Rows of ``STORED`` for each record of a WARC archive.

    A revisit's payload size comes from its HTTP header; its digest is the
    declared one.  Other digests are checked against the payload.
    """
    data, at = _joined(content), 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
        start, at = end + 4, end + 4 + int(fields["Content-Length"])
        http, payload = _http(data[start:at])
        at += 4
        declared, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
        size, holds = len(payload), True
        if kind == "revisit":
            size = int(re.search(rb"(?im)^content-length: *(\d+)", http)[1])
        else:
            holds = base64.b32encode(hashlib.sha1(payload).digest()).decode() == declared
        yield (
            fields["WARC-Record-ID"][1:-1], kind, fields["WARC-Target-URI"], fields["WARC-Date"],
            fields.get("WARC-Refers-To", "<>")[1:-1] or None, http.decode("utf-8", "replace"), size, base64.b32decode(declared).hex(), holds,
        )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """``STORED`` columns of all WARC records below ``path``; an empty folder gives none."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _table((r for b in batches for c in b.column(0) for r in warc_records(c.as_py())), _schema(STORED))

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(parse, STORED)


def convert(archives: DataFrame, path: str, sequence_header: str) -> DataFrame:
    """Convert ARC archives to WARC archives below ``path`` and read these back.

    ``sequence_header`` names the HTTP header that holds each record's whole
    number in the crawl, which decides on the stored copy.  Adds it to the
    columns of ``read_warc`` as ``sequence``, and as ``refers_to_sequence`` that
    of the record that a revisit refers to.  Records without a number keep null
    and are stored copies only of payloads that no numbered record has.
    """
    number = F.regexp_extract("http", rf"(?im)^{sequence_header}: *(-?\d+)", 1).try_cast("long")
    write_warc(with_revisits(read_arc(archives).withColumn("sequence", number)), path)
    stored = read_warc(archives.sparkSession, path).withColumn("sequence", number)
    targets = stored.filter("type != 'revisit'").select(F.col("record_id").alias("refers_to"), F.col("sequence").alias("refers_to_sequence"))
    return join_per_key(stored, targets, ["refers_to"], "left")
