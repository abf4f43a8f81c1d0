"""Archives of web pages: exact round trips, read by Spark and by plain gzip; the pages are made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import os
import random
from pathlib import Path

import pytest

from corpusmill.llm import archives
from corpusmill.session import work_dir

LONG = "<p>long enough to be worth a reference</p>" * 5
PAGES = [
    (7, "http://a.example/1", LONG), (3, "http://a.example/2", LONG), (9, "http://a.example/3", LONG),
    (1, "http://b.example/ x\r\ny", "short"), (2, None, "short"), (4, "http://b.example/", None), (5, "", ""),
    (6, "http://c.example/", "a\r\n\r\n\r\nWARC/1.0\r\nWARC-Type: response\r\n\r\nof the text\nWARC/" + "\nWARC/" * 50),
    (8, "http://ü.example/", "žluťoučký kůň 😀\x00\x85" * 30), (10, "http://d.example/", "x" * 3_000_000),
    (None, "http://e.example/", "no id"), (3, "http://a.example/2", LONG),
]
SCHEMA = "page_id long, url string, html string, digest string, size long"


def pages(spark, rows):
    return spark.createDataFrame([(*r, "other", 1) for r in rows], SCHEMA)


@pytest.fixture(scope="module")
def stored(spark):
    path = work_dir(spark, "archive-test")
    index = archives.archive_pages(pages(spark, PAGES), path).collect()
    return Path(path.removeprefix("file:")), index


def test_index_describes_every_page(stored):
    def expected(page_id, url, html):
        payload = (html or "").encode()
        first = 3 if html == LONG and page_id != 3 else None
        name = lambda i: f"<urn:page:{'' if i is None else i}>"
        return (name(page_id), "revisit" if first else "response", first and name(first), len(payload),
                hashlib.sha256(payload).hexdigest())

    found = [(r.record_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in stored[1]]
    assert sorted(found, key=str) == sorted((expected(*p) for p in PAGES), key=str)
    assert {r.uri for r in stored[1]} >= {"http://b.example/%20x%20y", "http://ü.example/", ""}


def test_offsets_reach_single_records(stored):
    """Any tool can cut a record out of its file, and sees the whole file as ordinary gzip."""
    path, index = stored
    payloads = {f"<urn:page:{'' if i is None else i}>": (html or "").encode() for i, _, html in PAGES}
    for name in {r.archive for r in index}:
        data = (path / "archives" / name).read_bytes()
        rows = sorted((r for r in index if r.archive == name), key=lambda r: r.offset)
        records = [gzip.decompress(data[r.offset:r.offset + r.length]) for r in rows]
        assert gzip.decompress(data) == b"".join(records)
        for r, record in zip(rows, records):
            assert record.endswith(b"\r\n\r\n" + (payloads[r.record_id] if r.record_type == "response" else b"") + b"\r\n\r\n")


def test_archives_from_elsewhere(spark):
    """A stream with other kinds of records and with bytes that are no text, one of them like the mark between members."""
    noise = random.Random(1).randbytes(400)
    blocks = [b"software: other\r\n", noise + archives.EMPTY_MEMBER + noise, b"", b"\r\n\r\n\nWARC/"]
    stream = b"".join(b"WARC/1.1\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x:%d>\r\nContent-Length:%d\r\n\r\n%b\r\n\r\n"
                      % (i, len(b), b) for i, b in enumerate(blocks))
    folder = work_dir(spark, "archive-test")
    local = Path(folder.removeprefix("file:"))
    os.makedirs(local / "in")
    (local / "in" / "crawl.warc.gz").write_bytes(gzip.compress(stream))
    archives.normalise_archives(spark, f"{folder}/in", f"{folder}/out")
    members = [bytes(r.member) for r in archives.read_members(spark, f"{folder}/out").collect()]
    assert [archives.record_of(m)[1] for m in members] == blocks
    index = archives.index_archives(spark, f"{folder}/out", f"{folder}/index")
    assert {(r.record_id, r.payload_digest) for r in index.collect()} == {
        (f"<urn:x:{i}>", hashlib.sha256(b).hexdigest()) for i, b in enumerate(blocks)}


def test_cut_off_archive_is_reported():
    with pytest.raises(ValueError, match="ends within a record"):
        list(archives.whole_records([("a", b"WARC/1.0\r\nContent-Length: 10\r\n\r\nabc"), ("b", b"WARC/1.0")]))


def test_no_pages(spark):
    assert archives.archive_pages(pages(spark, []), work_dir(spark, "archive-test")).count() == 0
