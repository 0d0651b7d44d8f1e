"""Archives: round trip of made-up pages, and captures from records that name each other either way."""

import gzip
import hashlib
import uuid

import pytest
from pyspark.sql import functions as F

from shelfwise.llm.warc import archive_pages, assemble_captures, note, read_archives
from shelfwise.session import shared_folder

LONG = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 20
PAGES = [(5, "http://a.example/x?y#z", LONG), (3, "http://b.example", LONG), (9, None, LONG), (1, "http://c.example/\r\nbad", None), (2, "u", ""), (4, "u v", "short"), (6, "", "short"), (7, "http://d/", "x" * 3_000_000)]


@pytest.fixture
def folder(spark):
    return f"{shared_folder(spark)}/warc-{uuid.uuid4().hex}"


def test_round_trip(spark, folder):
    pages = spark.createDataFrame([(*p, "clash") for p in PAGES], "page_id bigint, url string, html string, payload string")
    archives = archive_pages(pages, folder)
    assert archives.agg(F.sum("records")).first()[0] == 3 * len(PAGES)
    captures = assemble_captures(read_archives(archives), read_archives(archives, with_payload=False))
    got = {
        int(r.id): r
        for r in captures.select(note("metadata.payload", "capture-id").alias("id"), note("metadata.payload", "first-capture-id").alias("first"), "response", "request").collect()
    }
    for page_id, _, html in PAGES:
        body, r = (html or "").encode(), got[page_id]
        revisit = page_id in (5, 9)
        assert (r.response.type, r.first) == (("revisit", "3") if revisit else ("response", None))
        assert (r.response.payload_bytes, r.response.payload_digest) == (len(body), hashlib.sha256(body).hexdigest())
        assert r.response.payload == (b"" if revisit else body)
        assert r.request.http.startswith("GET ")
    assert got[5].response.refers_to == got[3].response.record_id


def test_links_in_either_direction(spark, folder, tmp_path):
    def record(kind, name, *concurrent):
        lines = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:{name}>", *[f"WARC-Concurrent-To: <urn:{c}>" for c in concurrent], "Content-Length: 2", "", "ab", "", ""]
        return gzip.compress("\r\n".join(lines).encode())

    path = tmp_path / "x.warc.gz"
    path.write_bytes(
        record("warcinfo", "i") + record("request", "q1") + record("response", "r1", "q1", "m1") + record("metadata", "m1") + record("response", "r2") + record("metadata", "m2", "r2") + record("response", "r3") + record("response", "r3")
    )
    captures = assemble_captures(read_archives(spark.createDataFrame([(f"file://{path}",)], "path string"))).select("capture_id", "request.record_id", "metadata.record_id").collect()
    assert sorted(map(tuple, captures)) == [("urn:r1", "urn:q1", "urn:m1"), ("urn:r2", None, "urn:m2"), ("urn:r3", None, None)]


def test_repeated_rows_and_empty_table(spark, folder):
    pages = spark.createDataFrame([(1, "u", LONG), (1, "u", LONG)], "page_id bigint, url string, html string")
    assert [r.response.type for r in assemble_captures(read_archives(archive_pages(pages, folder))).collect()] == ["response"]
    assert assemble_captures(read_archives(archive_pages(pages.limit(0), folder))).count() == 0
