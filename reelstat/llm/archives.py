"""Legacy ARC web archives converted to WARC, and WARC archives read back.

An ARC file opens with a version block that names the fields of its record
header lines: version 1 has five, version 2 adds status, checksum, location,
offset and file name.  Each header line ends with the length of the capture
that follows.  The converter gives every capture what a WARC record needs and
ARC lacks: a stable record id, an ISO date, a record type and SHA-1 digests.

Captures with equal payloads are stored once: the latest keeps its payload
and the others become ``revisit`` records that refer to it.  Archives go
through Spark's own readers and writers, so any file system that Spark knows
will do.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from datetime import datetime
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REVISIT_MIN_BYTES = 1000

ARC_FIELDS = {
    "1": ["url", "ip", "date", "content_type", "length"],
    "2": ["url", "ip", "date", "content_type", "status", "checksum", "location", "offset", "file", "length"],
}

# Response headers that an archiving system may use to carry its own key.
KEY_HEADER = "x-page-id"

_UUID_NAMESPACE = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")  # of URLs, RFC 4122

_CAPTURES = pa.schema([
    ("archive", pa.string()), ("position", pa.int64()), ("record_id", pa.string()), ("url", pa.string()),
    ("captured_at", pa.string()), ("key", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])
_CAPTURES_DDL = ("archive string, position long, record_id string, url string, captured_at string, key long, "
                 "payload_bytes long, payload_digest string")


class Capture(NamedTuple):
    position: int
    url: str
    ip: str
    captured_at: str
    content_type: str
    block: bytes


def _opened(content: bytes) -> io.BufferedIOBase:
    """The archive's bytes; gzip members are read as one stream."""
    return gzip.GzipFile(fileobj=io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)


def _iso_date(date: str) -> str:
    """ARC dates have up to 14 digits (YYYYMMDDhhmmss); missing parts are the first possible, bad dates 1970."""
    digits = "".join(c for c in date if c.isdigit())[:14]
    try:
        moment = datetime.strptime(digits + "00000101000000"[len(digits):], "%Y%m%d%H%M%S")
    except ValueError:
        moment = datetime(1970, 1, 1)
    return moment.strftime("%Y-%m-%dT%H:%M:%SZ")


def read_captures(content: bytes) -> Iterator[Capture]:
    """The captures of one ARC file, by the header layout of its version and the lengths it declares.

    Raises ValueError where a header line does not fit its version or a
    capture is shorter than declared.
    """
    stream = _opened(content)
    fields, position = ARC_FIELDS["1"], 0
    while line := stream.readline():
        if not line.strip():
            continue
        text = line.decode("utf-8", "replace").strip()
        if text.startswith("filedesc:"):
            length = int(text.rsplit(" ", 1)[1])
            version = stream.read(length).split(b" ", 1)[0].decode("ascii", "replace")
            if version not in ARC_FIELDS:
                raise ValueError(f"ARC version {version!r} is not known")
            fields = ARC_FIELDS[version]
            continue
        # Some crawlers left spaces in URLs: the other fields are counted from the end.
        values = text.rsplit(" ", len(fields) - 1)
        if len(values) != len(fields) or not values[-1].isdigit():
            raise ValueError(f"bad ARC header line: {text[:200]!r}")
        record = dict(zip(fields, values))
        block = stream.read(int(record["length"]))
        if len(block) != int(record["length"]):
            raise ValueError(f"capture of {record['url'][:200]!r} is cut short")
        yield Capture(position, record["url"], record["ip"], _iso_date(record["date"]), record["content_type"], block)
        position += 1


def http_payload(block: bytes) -> tuple[dict[str, str], bytes]:
    """Headers (names in lower case) and body of a captured HTTP response; other captures are all body."""
    if not block.startswith(b"HTTP/"):
        return {}, block
    head, separator, body = block.partition(b"\r\n\r\n")
    lines = head.decode("latin-1").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}, body if separator else b""


def record_id(archive: str, position: int) -> str:
    """The same capture gets the same identifier in every conversion."""
    return f"<urn:uuid:{uuid.uuid5(_UUID_NAMESPACE, f'{archive}#{position}')}>"


def _file_name(path: str) -> str:
    return path.rsplit("/", 1)[-1]


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            rows = []
            for c in read_captures(content.as_py()):
                headers, payload = http_payload(c.block)
                key = headers.get(KEY_HEADER, "")
                rows.append({
                    "archive": path, "position": c.position, "record_id": record_id(_file_name(path), c.position),
                    "url": c.url, "captured_at": c.captured_at, "key": int(key) if key.isdigit() else None,
                    "payload_bytes": len(payload), "payload_digest": hashlib.sha1(payload).hexdigest()})
            yield pa.RecordBatch.from_pylist(rows, _CAPTURES)


def _digest_label(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def warc_record(headers: list[tuple[str, str]], block: bytes) -> bytes:
    """One record without the last of its closing line ends, which the text writer adds."""
    lines = [f"{k}: {v}" for k, v in [*headers, ("Content-Length", str(len(block)))] if v]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n"


def _convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content, revisits in zip(batch["path"].to_pylist(), batch["content"], batch["revisits"].to_pylist()):
            refers = {r["position"]: r for r in revisits or []}
            for c in read_captures(content.as_py()):
                headers, payload = http_payload(c.block)
                to = refers.get(c.position)
                kind = "revisit" if to else "response" if headers or c.block.startswith(b"HTTP/") else "resource"
                fields = [("WARC-Type", kind), ("WARC-Record-ID", record_id(_file_name(path), c.position)),
                          ("WARC-Date", c.captured_at), ("WARC-Target-URI", c.url), ("WARC-IP-Address", c.ip),
                          ("WARC-Payload-Digest", _digest_label(payload))]
                block = c.block
                if to:
                    fields += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                               ("WARC-Refers-To", to["record_id"]), ("WARC-Refers-To-Target-URI", to["url"]),
                               ("WARC-Refers-To-Date", to["captured_at"])]
                    block = block[:len(block) - len(payload)]
                fields += [("WARC-Block-Digest", _digest_label(block)),
                           ("Content-Type", "application/http; msgtype=response" if kind != "resource" else c.content_type)]
                yield pa.RecordBatch.from_arrays([pa.array([warc_record(fields, block)], pa.binary())], ["record"])


def convert_archives(spark: SparkSession, arc_dir: str, warc_dir: str,
                     revisit_min_bytes: int = REVISIT_MIN_BYTES) -> DataFrame:
    """Convert every ARC file below ``arc_dir`` to gzipped WARC in the new folder ``warc_dir``.

    Returns the captures: archive, position, record_id, url, captured_at, key
    (from the response header ``X-Page-Id``, null without one), payload_bytes
    and payload_digest.  Of captures with equal payloads of at least
    ``revisit_min_bytes``, the one with the largest (key, record_id) keeps its
    payload.  An archive is converted as a whole by one task.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(arc_dir).select("path", "content")
    captures = files.mapInArrow(_describe, _CAPTURES_DDL).checkpoint()
    # Digests pass through an expression on one side, so that both sides are
    # shuffled for the join and a payload with very many copies can be split.
    originals = (captures.where(F.col("payload_bytes") >= revisit_min_bytes).groupBy("payload_digest")
                 .agg(F.max(F.struct("key", "record_id", "url", "captured_at")).alias("original"), F.count("*").alias("n"))
                 .where("n > 1").select(F.lower("payload_digest").alias("payload_digest"), "original"))
    revisits = (captures.join(originals, "payload_digest").where("original.record_id != record_id")
                .groupBy("archive").agg(F.collect_list(F.struct(
                    "position", "original.record_id", "original.url", "original.captured_at")).alias("revisits")))
    (files.join(revisits.withColumnRenamed("archive", "path"), "path", "left")
     .mapInArrow(_convert, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", "\r\n").option("compression", "gzip").text(warc_dir))
    return captures


def read_warc_headers(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers with names in lower case, block) of every record of a WARC file."""
    stream = _opened(content)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            if line.strip():
                raise ValueError(f"no WARC record starts at {line[:100]!r}")
            continue
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8").partition(":")
            headers[name.strip().lower()] = value.strip()
        length = int(headers["content-length"])
        block = stream.read(length)
        if len(block) != length:
            raise ValueError(f"record {headers.get('warc-record-id')} is cut short")
        yield headers, block


_RECORDS = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()),
                      ("key", pa.int64()), ("payload_digest", pa.string()), ("refers_to_id", pa.string()),
                      ("stored_bytes", pa.int64()), ("intact", pa.bool_())])
_RECORDS_DDL = ("record_id string, record_type string, url string, key long, payload_digest string, "
                "refers_to_id string, stored_bytes long, intact boolean")


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch["content"]:
            rows = []
            for headers, block in read_warc_headers(content.as_py()):
                http, payload = http_payload(block)
                key = http.get(KEY_HEADER, "")
                digest = headers["warc-payload-digest"].removeprefix("sha1:")
                revisit = headers["warc-type"] == "revisit"
                rows.append({
                    "record_id": headers["warc-record-id"], "record_type": headers["warc-type"],
                    "url": headers["warc-target-uri"] if "warc-target-uri" in headers else None,
                    "key": int(key) if key.isdigit() else None, "payload_digest": base64.b32decode(digest).hex(),
                    "refers_to_id": headers.get("warc-refers-to"), "stored_bytes": len(payload),
                    "intact": revisit or _digest_label(payload) == f"sha1:{digest}"})
            yield pa.RecordBatch.from_pylist(rows, _RECORDS)


def read_warc(spark: SparkSession, warc_dir: str) -> DataFrame:
    """One row per WARC record: ids, type, digest, stored payload bytes, and whether the payload fits its digest."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(warc_dir)
    return files.select("content").mapInArrow(_index, _RECORDS_DDL)


def archive_index(spark: SparkSession, arc_dir: str, warc_dir: str) -> DataFrame:
    """Convert the archives, read the result back, and list every keyed capture with what it refers to.

    Returns page_id, payload_bytes, payload_digest, record_type and refers_to
    (the page_id of the record that holds a revisit's payload).
    """
    convert_archives(spark, arc_dir, warc_dir)
    records = read_warc(spark, warc_dir).checkpoint()
    stored = (records.where("record_type != 'revisit'")
              .select(F.concat("record_id", F.lit("")).alias("refers_to_id"), F.col("key").alias("refers_to"),
                      F.col("stored_bytes").alias("full_bytes")))
    return (records.join(stored, "refers_to_id", "left")
            .select(F.col("key").alias("page_id"), F.coalesce("full_bytes", "stored_bytes").alias("payload_bytes"),
                    "payload_digest", "record_type", "refers_to"))
