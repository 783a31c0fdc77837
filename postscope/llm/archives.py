"""Converting legacy ARC web archives to WARC.

An ARC file starts with a version block that says which fields a record's
header line has; each record's declared length says where the next one starts.
From these the converter makes what WARC asks for and ARC lacks: record types,
identifiers, timestamps and digests.  Captures with equal payloads are stored
once, the others refer to it."""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir
from .common import written
from .files import new_file, read_file

#: Fields of a record's header line, by version of the archive.
FIELDS = {
    1: ("url", "ip", "date", "content_type", "length"),
    2: ("url", "ip", "date", "content_type", "result_code", "checksum", "location", "offset", "filename", "length"),
}
_NO_DATE = "1970-01-01T00:00:00Z"
_DESCRIBED = "archive string, offset long, url string, date string, record_id string, kind string, digest string, size long"


@dataclass
class ArcRecord:
    """One record of an ARC file: its header fields and the bytes after them."""

    offset: int
    fields: dict[str, str]
    block: bytes
    whole: bool

    @property
    def kind(self) -> str:
        """The record's type in WARC."""
        if self.fields["url"].startswith("filedesc:"):
            return "warcinfo"
        return "response" if self.block.startswith(b"HTTP/") else "resource"

    @property
    def body(self) -> int:
        """Where the payload starts: after the HTTP headers, if there are any."""
        if self.kind != "response":
            return 0
        ends = [(at, len(gap)) for gap in (b"\r\n\r\n", b"\n\n") if (at := self.block.find(gap)) >= 0]
        return sum(min(ends)) if ends else len(self.block)

    @property
    def date(self) -> str:
        """The capture time; the start of 1970 if the archive has no valid one."""
        try:
            return datetime.strptime(self.fields["date"][:14].ljust(14, "0"), "%Y%m%d%H%M%S").isoformat() + "Z"
        except ValueError:
            return _NO_DATE


def digest(data: bytes | memoryview) -> str:
    """A SHA-1 in base 32, as WARC writes it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def parse_arc(content: bytes) -> Iterator[ArcRecord]:
    """The records of an ARC file, in order.

    Bytes that are no header line end the file.  A record whose declared length
    exceeds the file has what is left."""
    if content[:2] == b"\x1f\x8b":
        content = gzip.decompress(content)
    at, version = 0, 1
    while at < len(content):
        end = content.find(b"\n", at)
        line = content[at : end if end >= 0 else len(content)].rstrip(b"\r")
        if not line and end >= 0:  # the line break between records
            at = end + 1
            continue
        if line.startswith(b"filedesc:"):
            version = 2 if content[end + 1 : end + 2] == b"2" else 1
            names = FIELDS[1 if line.count(b" ") < len(FIELDS[2]) - 1 else 2]
        else:
            names = FIELDS[version]
        values = line.decode("utf-8", "replace").rsplit(" ", len(names) - 1)
        if end < 0 or len(values) < len(names) or not values[-1].isdecimal():
            return
        length = int(values[-1])
        block = content[end + 1 : end + 1 + length]
        yield ArcRecord(at, dict(zip(names, values, strict=True)), block, len(block) == length)
        at = end + 1 + length


def _identifier(archive: str, record: ArcRecord, payload: str) -> str:
    """The same record gets the same identifier in every run."""
    return f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{archive} {record.offset} {record.fields["url"]} {payload}')}"


def _describe(batches: Iterator[pa.RecordBatch], blocks: bool) -> Iterator[pa.RecordBatch]:
    """What WARC says of each record; with ``blocks`` also its bytes."""
    names = [c.split()[0] for c in _DESCRIBED.split(",")] + ["ip", "content_type", "whole", "body", "block"] * blocks
    for batch in batches:
        rows = []
        for archive, content in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            for record in parse_arc(content or b""):
                payload = memoryview(record.block)[record.body :]
                known = digest(payload)
                row = [archive, record.offset, record.fields["url"], record.date, _identifier(archive, record, known)]
                row += [record.kind, known, len(payload)]
                if blocks:
                    row += [record.fields["ip"], record.fields["content_type"], record.whole, record.body, record.block]
                rows.append(row)
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows, strict=True)], names)


def _headers(row: dict) -> tuple[list[tuple[str, str]], bytes]:
    """The WARC headers and the block of a described record."""
    revisit = row["first_id"] is not None and row["first_id"] != row["record_id"]
    block = row["block"][: row["body"]] if revisit else row["block"]
    fields = [
        ("WARC-Type", "revisit" if revisit else row["kind"]),
        ("WARC-Record-ID", f"<{row['record_id']}>"),
        ("WARC-Date", row["date"]),
        ("WARC-Target-URI", row["url"]) if row["kind"] != "warcinfo" else ("WARC-Filename", row["archive"] or ""),
        ("WARC-Payload-Digest", f"sha1:{row['digest']}"),
        ("WARC-Block-Digest", f"sha1:{digest(block)}"),
        ("ARC-Source", f"{row['offset']} {row['archive'] or ''}"),
        ("ARC-Payload-Length", str(row["size"])),
    ]
    if row["kind"] != "warcinfo":
        fields.append(("WARC-IP-Address", row["ip"]))
    if not row["whole"]:
        fields.append(("WARC-Truncated", "length"))
    if revisit:
        fields += [
            ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            ("WARC-Refers-To", f"<{row['first_id']}>"),
            ("WARC-Refers-To-Target-URI", row["first_url"]),
            ("WARC-Refers-To-Date", row["first_date"]),
        ]
    kinds = {"response": "application/http; msgtype=response", "warcinfo": "text/plain"}
    fields += [("Content-Type", kinds.get(row["kind"], row["content_type"])), ("Content-Length", str(len(block)))]
    return fields, block


def _write(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    name, written_records = f"{TaskContext.get().partitionId():06d}.warc.gz", 0
    with new_file(path, name) as out:
        for batch in batches:
            for row in batch.to_pylist():
                fields, block = _headers(row)
                head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
                packer = zlib.compressobj(4, wbits=31)  # each record can be unpacked alone
                out.write(packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush())
                written_records += 1
    yield pa.RecordBatch.from_pydict({"name": [name], "records": [written_records]})


def convert(archives: DataFrame, path: str, least_bytes: int = 0) -> DataFrame:
    """Write the records of ARC files as WARC files in the new folder ``path``.

    ``archives`` has ``archive`` (a name) and ``content`` (the file's bytes,
    also gzipped).  Of HTTP captures with equal payloads of at least
    ``least_bytes``, the last by archive name and offset is a response and the
    others revisit it.  Returns the files, ``name`` and ``records``.

    A null or empty content has no records.  Archives that share a name and
    all their bytes yield the same identifiers, and each copy is written."""
    source = archives.select("archive", "content")
    described = source.mapInArrow(lambda batches: _describe(batches, False), _DESCRIBED)
    captures = described.where((F.col("kind") == "response") & (F.col("size") >= least_bytes))
    last = F.max(F.struct("archive", "offset", "record_id", "url", "date")).alias("last")
    first = written(
        captures.groupBy("digest").agg(last, F.count(F.lit(1)).alias("n")).where("n > 1").select(
            F.col("digest").alias("equal"),
            F.col("last.record_id").alias("first_id"),
            F.col("last.url").alias("first_url"),
            F.col("last.date").alias("first_date"),
        ),
        "captures",
    )
    full = source.mapInArrow(
        lambda batches: _describe(batches, True),
        f"{_DESCRIBED}, ip string, content_type string, whole boolean, body long, block binary",
    )
    linked = full.join(first, (F.col("digest") == F.col("equal")) & (F.col("kind") == "response"), "left").drop("equal")
    return written(linked.mapInArrow(lambda batches: _write(batches, path), "name string, records long"), "files")


def parse_warc(file) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers (names in lower case) and block of each record of a file."""
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, file.read(int(fields["content-length"]))


def read_warc(files: DataFrame, path: str) -> DataFrame:
    """The records of converted files: ``archive, record_id, record_type, url,
    date, payload_bytes, payload_digest, refers_to``.

    Length and digest are of the full payload: counted again where it is
    stored, and as stated by a record that refers to another."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("archive", "record_id", "record_type", "url", "date", "payload_bytes", "payload_digest", "refers_to")
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows = []
                with read_file(path, name) as raw, gzip.GzipFile(fileobj=raw) as file:
                    for fields, block in parse_warc(file):
                        kind = fields["warc-type"]
                        size, known = int(fields["arc-payload-length"]), fields["warc-payload-digest"].removeprefix("sha1:")
                        if kind != "revisit":
                            payload = memoryview(block)[len(block) - size :]
                            size, known = len(payload), digest(payload)
                        rows.append(
                            (
                                fields["arc-source"].partition(" ")[2],
                                fields["warc-record-id"].strip("<>"),
                                kind,
                                fields.get("warc-target-uri"),
                                fields["warc-date"],
                                size,
                                known,
                                fields.get("warc-refers-to", "").strip("<>") or None,
                            )
                        )
                if rows:
                    types = [pa.int64() if n == "payload_bytes" else pa.string() for n in names]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], list(names)
                    )

    spark: SparkSession = files.sparkSession
    spread = files.select("name").repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
    return spread.mapInArrow(
        read,
        "archive string, record_id string, record_type string, url string, date string, "
        "payload_bytes long, payload_digest string, refers_to string",
    )


def converted_captures(archives: DataFrame) -> DataFrame:
    """Convert ARC files and read the captures back, each with the archive
    whose record holds its payload in ``refers_to`` if it is a revisit."""
    path = work_dir(archives.sparkSession, "warc")
    records = written(read_warc(convert(archives, path), path).where("record_type != 'warcinfo'"), "records")
    held = records.where("record_type = 'response'").select(F.col("record_id").alias("id"), F.col("archive").alias("held_by"))
    return records.join(held.distinct(), F.col("refers_to") == F.col("id"), "left").select(
        "archive", "payload_bytes", "payload_digest", "record_type", F.col("held_by").alias("refers_to")
    )
