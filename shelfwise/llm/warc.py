"""Write web captures to WARC archives, read them back, and assemble each capture from its records.

A capture is a request, a response and a metadata record that name each other in
WARC-Concurrent-To.  A response whose payload another capture holds already is
written as a revisit record: its headers, without the payload.

Archives are written by the tasks themselves, one file for each, to a shared folder
that pyarrow can open (a mounted folder, HDFS or an object store).  Each record is a
gzip member of its own, as archive tools expect.  A file that a lost or repeated task
leaves behind isn't listed in the result, and so is never read.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.sources.tables import stage

#: Payloads below this size are always written in full.
REVISIT_BYTES = 100
#: Beyond this level, archives of web pages take half as much time again for a hundredth less space.
GZIP_LEVEL = 4
CRLF = b"\r\n"
RECORD = "record_id string, type string, uri string, concurrent_to array<string>, refers_to string, headers map<string,string>, http string, payload binary, payload_bytes bigint, payload_digest string"
#: Types of the records that hold what was captured; the others describe them.
MAIN = ("response", "revisit", "resource")
#: Headers that have a column of their own.
PARSED = {"warc-type", "warc-record-id", "warc-target-uri", "warc-concurrent-to", "warc-refers-to", "content-length"}
#: Bytes of records in one batch that a reading task hands to Spark.
BATCH_BYTES = 16 << 20
#: Bytes read ahead from an archive.
READ_BYTES = 1 << 20


def record_uri(capture_id: object, kind: str) -> str:
    """The identifier of a capture's record; the same each time it is written."""
    return f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{capture_id}/{kind}')}"


def _record(kind: str, record_id: str, uri: str, block: bytes, **more: str | None) -> bytes:
    """One archive record.  Line breaks in the address would end its header, so they become spaces."""
    headers = {"WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>", "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Target-URI": re.sub(r"[\r\n]+", " ", uri)}
    headers |= {k.replace("_", "-"): v for k, v in more.items() if v is not None} | {"Content-Length": str(len(block))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    return b"WARC/1.1\r\n" + lines.encode() + CRLF + block + CRLF + CRLF


def capture_records(capture_id: object, url: str, payload: bytes, refers_to: object) -> list[bytes]:
    """The response or revisit record of a capture, its request and its metadata."""
    kind = "response" if refers_to is None else "revisit"
    own = record_uri(capture_id, "response")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    main = _record(
        kind, own, url, http + (payload if kind == "response" else b""), Content_Type="application/http;msgtype=response",
        WARC_Payload_Digest=f"sha256:{hashlib.sha256(payload).hexdigest()}", WARC_Refers_To=None if refers_to is None else f"<{record_uri(refers_to, 'response')}>",
    )
    host, path = re.match(r"(?s)(?:.*?://)?([^/?#]*)([^#]*)", re.sub(r"\s", "%20", url)).groups()
    get = f"GET {path or '/'} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    request = _record("request", record_uri(capture_id, "request"), url, get, Content_Type="application/http;msgtype=request", WARC_Concurrent_To=f"<{own}>")
    notes = f"capture-id: {capture_id}\r\n" + ("" if refers_to is None else f"first-capture-id: {refers_to}\r\n")
    metadata = _record("metadata", record_uri(capture_id, "metadata"), url, notes.encode(), Content_Type="application/warc-fields", WARC_Concurrent_To=f"<{own}>")
    return [main, request, metadata]


def write_archives(captures: DataFrame, folder: str) -> DataFrame:
    """Write captures (id, url, payload, refers_to) to ``folder``; returns (path, records), a row for each archive."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = fs.FileSystem.from_uri(folder)
        files.create_dir(path, recursive=True)
        name, records = f"{uuid.uuid4().hex}.warc.gz", 0
        with files.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in batches:
                for row in zip(*batch.columns, strict=True):
                    capture_id, url, payload, refers_to = (x.as_py() for x in row)
                    for record in capture_records(capture_id, url or "", payload or b"", refers_to):
                        out.write(gzip.compress(record, GZIP_LEVEL, mtime=0))
                        records += 1
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [records]})

    return stage(captures.select("id", "url", "payload", "refers_to").mapInArrow(write, "path string, records bigint"), "archives")


def parse_records(stream: BinaryIO) -> Iterator[dict]:
    """The records of an uncompressed archive stream, one in memory at a time."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue  # blank lines between records
        headers: list[tuple[str, str]] = []
        while (line := stream.readline().rstrip(CRLF)) != b"":
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers.append((name.lower(), value.strip()))
        own = dict(headers)
        block = stream.read(int(own.get("content-length", 0)))
        http, payload = "", block
        if own.get("content-type", "").startswith("application/http"):
            head, _, payload = block.partition(CRLF + CRLF)
            http = head.decode("utf-8", "replace")
        size, digest = len(payload), hashlib.sha256(payload).hexdigest()
        if own.get("warc-type") == "revisit":  # the payload is elsewhere; the headers describe it
            length = re.search(r"(?im)^content-length:\s*(\d+)", http)
            size, digest = int(length[1]) if length else None, own.get("warc-payload-digest", "").rpartition(":")[2] or None
        yield {
            "record_id": own.get("warc-record-id", "").strip("<>"), "type": own.get("warc-type"), "uri": own.get("warc-target-uri"),
            "concurrent_to": [v.strip("<>") for k, v in headers if k == "warc-concurrent-to"], "refers_to": own["warc-refers-to"].strip("<>") if "warc-refers-to" in own else None,
            "headers": [(k, v) for k, v in own.items() if k not in PARSED], "http": http, "payload": payload, "payload_bytes": size, "payload_digest": digest,
        }


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """All records of the archives named in the column ``path``; see ``RECORD`` for the columns.

    Each archive is read as a stream by one task.  ``headers`` has those without a column of
    their own.  Without payloads, only the size and digest of what was captured are returned.
    """
    schema = pa.schema(
        [("record_id", pa.string()), ("type", pa.string()), ("uri", pa.string()), ("concurrent_to", pa.list_(pa.string())), ("refers_to", pa.string()), ("headers", pa.map_(pa.string(), pa.string()))]
        + [("http", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p.as_py() for batch in batches for p in batch.column(0)):
            files, name = fs.FileSystem.from_uri(path)
            rows, held = [], 0
            with files.open_input_stream(name, compression="gzip" if name.endswith(".gz") else None) as raw, io.BufferedReader(raw, READ_BYTES) as stream:
                for record in parse_records(stream):
                    held += 1000 + len(record["payload"])
                    rows.append(record if with_payload else record | {"payload": b"" if record["type"] in MAIN else record["payload"]})
                    if held >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    # A stated number keeps Spark from merging the short list of names into one task.
    return archives.select("path").repartition(max(1, archives.count()), "path").mapInArrow(read, RECORD)


def assemble_captures(records: DataFrame, described: DataFrame | None = None) -> DataFrame:
    """One nested row for each capture: (capture_id, uri, response, request, metadata).

    ``capture_id`` is the identifier of the response, revisit or resource record;
    ``response`` is that record.  Requests and metadata belong to it if either names the
    other in WARC-Concurrent-To; they are NULL if there is none.  Of several, the one
    with the smallest identifier counts, and a record that is there twice counts once.

    ``described`` is the same records read without payloads, from which requests, metadata and
    links are then taken.  Written to a table, it saves reading all payloads for each of them.
    """
    described = described or records
    columns = [c for c in records.columns if c != "record_id"]
    whole = F.struct("record_id", *columns)
    main = F.col("type").isin(*MAIN)
    others = described.where(F.col("type").isin("request", "metadata"))
    named = F.explode("concurrent_to")
    # Most archives name the capture in its requests and metadata. What captures name themselves is staged,
    # so that Spark sees how little it is; a record that is linked both ways counts once all the same.
    links = stage(described.where(main).select(F.col("record_id").alias("capture_id"), named.alias("record_id")), "links")
    parts = (
        others.select("*", named.alias("capture_id"))
        .unionByName(others.join(links, "record_id"))
        .groupBy("capture_id")
        .agg(*[F.min_by(F.when(F.col("type") == t, whole), F.when(F.col("type") == t, F.col("record_id"))).alias(t) for t in ("request", "metadata")])
    )
    captures = records.where(main).dropDuplicates(["record_id"]).select(F.col("record_id").alias("capture_id"), "uri", whole.alias("response"))
    return captures.join(parts, "capture_id", "left")


def first_captures(pages: DataFrame, id_col: str, payload_col: str) -> DataFrame:
    """(id, refers_to): the pages whose payload a page with a smaller id has too, and the smallest such id."""
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    digests = stage(pages.where(F.octet_length(payload) >= REVISIT_BYTES).select(F.col(id_col).alias("id"), F.sha2(payload, 256).alias("digest")), "digests")
    firsts = digests.groupBy("digest").agg(F.min("id").alias("refers_to"), F.count(F.lit(1)).alias("pages")).where("pages > 1")
    return stage(digests.join(stage(firsts, "firsts"), "digest").where("id != refers_to").select("id", "refers_to").distinct(), "revisits")


def archive_pages(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> DataFrame:
    """Write a capture for every page to archives in ``folder``; returns the list of archives.

    Of pages with equal payloads of ``REVISIT_BYTES`` or more, the one with the smallest
    id is written in full and the others revisit it.  A NULL payload is an empty one and
    a NULL URL an empty one.  Rows that share an id are one capture; if their payloads
    differ, either may be read back.  Other columns are not read.
    """
    captures = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(payload_col).cast("binary").alias("payload"))
    return write_archives(captures.join(first_captures(pages, id_col, payload_col), "id", "left"), folder)


def note(metadata_payload: str, name: str) -> Column:
    """The value of a field in a capture's metadata record, NULL without one."""
    value = F.regexp_extract(F.col(metadata_payload).cast("string"), rf"(?m)^{name}: ([^\r\n]*)", 1)
    return F.nullif(value, F.lit(""))
