"""Stores web pages as WARC archives whose records can be read one by one.

A crawler's ``.warc.gz`` is often one gzip stream for the whole file: whoever wants one record has
to inflate all before it, and no file can be split.  ``normalise_archives`` inflates each such
stream once and writes every record as a gzip member of its own.  The members stand apart by an
empty member, so that Spark can split the new files there while any gzip tool reads them as before.
``index_archives`` reads them back, checks every payload and notes where each record lies.

All files are written by Spark's own text writer.  It takes any bytes, works on every file system
that Spark knows, and keeps only the files of tasks that ended well.

A null page is an empty payload.  Of equal payloads of at least ``MIN_REVISIT`` bytes the page with
the smallest id is stored in full, and the others refer to it; rows repeated under that id are all
stored in full.  A null id stays null.  Other columns of the pages are ignored.
"""

from __future__ import annotations

import hashlib
import struct
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.llm.columns import stored
from corpusmill.session import spread, work_dir
from corpusmill.sources.tables import read_table

MIN_REVISIT = 100
END = "\r\n\r\n"
RECORD_START = "\nWARC/"
BATCH_BYTES = 1 << 23

# A gzip member without content: header, an empty deflate block, checksum and size.
EMPTY_MEMBER = bytes.fromhex("1f8b08000000000000ff 0300 00000000 00000000")
# Header of a member with one extra field, OF, that holds the member's offset in its file.
MEMBER_HEADER = struct.Struct("<10sH2sHQ")
GZIP_START = bytes.fromhex("1f8b08040000000000ff")

INDEX = ("archive string, offset long, length long, record_id string, record_type string, uri string, "
         "refers_to string, payload_bytes long, payload_digest string")


def _one_line(value: Column) -> Column:
    """White space and control characters would end a header line; they become %20."""
    return F.regexp_replace(F.coalesce(value, F.lit("")), r"[\x00-\x20\x7F]+", "%20")


def page_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One WARC record, as text, for every page."""
    payload = F.coalesce(F.col(html_col), F.lit(""))
    rows = spread(pages.select(F.col(id_col).cast("string").alias("id"), F.col(id_col).alias("order"),
                               _one_line(F.col(url_col)).alias("url"), payload.alias("payload")))
    rows = rows.withColumns({"digest": F.sha2("payload", 256), "size": F.octet_length("payload")})
    # Only ids and digests are grouped; a page moves only where very many payloads are repeated.
    firsts = stored(rows.filter(F.col("size") >= MIN_REVISIT).groupBy(F.col("digest").alias("_digest")).agg(
        F.min("order").cast("string").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"), "repeated-pages")
    rows = rows.join(firsts, F.col("digest") == F.col("_digest"), "left")
    revisit = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("id"))

    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "size", F.lit(END))
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("payload")))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c, F.lit("")), F.lit(">"))
    head = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), name(F.col("id")),
        F.lit("\r\nWARC-Date: "), F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("\r\nWARC-Target-URI: "), "url",
        F.when(revisit, F.concat(F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
                                       "\r\nWARC-Refers-To: "), name(F.col("first")))).otherwise(""),
        F.lit("\r\nWARC-Payload-Digest: sha256:"), "digest",
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "))
    return rows.withColumn("block", block).select(F.concat(head, F.octet_length("block"), F.lit(END), "block").alias("record"))


def write_streams(records: DataFrame, path: str) -> None:
    """Writes the records of each partition as one gzip stream."""
    records.write.option("compression", "gzip").option("lineSep", END).text(path)


def headers(record: bytes) -> tuple[dict[str, str], int]:
    """The header fields of a record, in lower case, and where its block begins."""
    end = record.find(b"\r\n\r\n")
    if not record.startswith(b"WARC/") or end < 0:
        raise ValueError(f"no WARC record begins with {record[:40]!r}")
    lines = (line.partition(":") for line in record[:end].decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}, end + 4


def whole_records(pieces: Iterable[tuple[str, bytes]]) -> Iterator[bytes]:
    """Puts the records of archives together from what lies between the marks of a record's start.

    A payload may hold such a mark itself, so a record ends only where its length says so.
    """
    mark = RECORD_START.encode()
    archive, parts, have, size = None, [], 0, 0
    for path, piece in pieces:
        if parts:
            if path != archive:
                break
            parts.append(mark + piece)
            have += len(parts[-1])
        else:
            parts = [piece if path != archive else mark[1:] + piece]
            fields, start = headers(parts[0])
            archive, have, size = path, len(parts[0]), start + int(fields["content-length"])
        if have >= size:
            yield b"".join(parts)[:size]
            parts = []
    if parts:
        raise ValueError(f"{archive} ends within a record")


def member(record: bytes, offset: int) -> bytes:
    """The record as a gzip member that knows its offset and never holds ``EMPTY_MEMBER``."""
    content = record + END.encode()
    packer = zlib.compressobj(wbits=-15)
    body = packer.compress(content) + packer.flush()
    if EMPTY_MEMBER in body:
        # Only a payload that cannot be compressed is copied as it is; short blocks break it up.
        packer = zlib.compressobj(wbits=-15)
        body = b"".join(packer.compress(content[i:i + 8]) + packer.flush(zlib.Z_FULL_FLUSH)
                        for i in range(0, len(content), 8)) + packer.flush()
    return (MEMBER_HEADER.pack(GZIP_START, 12, b"OF", 8, offset) + body
            + struct.pack("<LL", zlib.crc32(content), len(content) & 0xFFFFFFFF))


def _batches(rows: Iterable[tuple], schema: pa.Schema, size_of=lambda row: len(row[0])) -> Iterator[pa.RecordBatch]:
    """Arrow batches of bounded size."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += size_of(row)
        if size > BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def normalise_archives(spark: SparkSession, source: str, target: str) -> None:
    """Rewrites ``.gz`` archives of one stream each, so that every record is a member of its own."""
    # A compressed file is never split, so a task gets all of an archive and in order.
    pieces = spark.read.option("lineSep", RECORD_START).text(source).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").cast("binary").alias("piece"))

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def members() -> Iterator[tuple[bytes]]:
            offset = 0
            for record in whole_records((p.as_py(), b.as_py()) for x in batches for p, b in zip(*x.columns)):
                out = member(record, offset)
                offset += len(out) + len(EMPTY_MEMBER)
                yield (out,)
        return _batches(members(), pa.schema([("member", pa.binary())]))

    # Each task writes one file, which the offsets count on.
    (pieces.mapInArrow(rewrite, "member binary").select(F.col("member").cast("string")).write
     .option("encoding", "ISO-8859-1").option("lineSep", EMPTY_MEMBER.decode("latin-1"))
     .option("maxRecordsPerFile", 0).option("compression", "none").text(target))


def read_members(spark: SparkSession, path: str) -> DataFrame:
    """(archive, member) of normalised archives; large files are split between members."""
    return (spark.read.option("encoding", "ISO-8859-1").option("lineSep", EMPTY_MEMBER.decode("latin-1")).text(path)
            .select(F.col("_metadata.file_name").alias("archive"), F.col("value").cast("binary").alias("member")))


def record_of(packed: bytes) -> tuple[dict[str, str], bytes, int]:
    """Header fields, payload and full payload size of a member; a revisit's payload is empty."""
    record = zlib.decompress(packed, wbits=31)
    fields, start = headers(record)
    block = record[start:start + int(fields["content-length"])]
    if not fields.get("content-type", "").startswith("application/http"):
        return fields, block, len(block)
    http, _, payload = block.partition(b"\r\n\r\n")
    if fields["warc-type"] != "revisit":
        return fields, payload, len(payload)
    sizes = [line.partition(b":")[2] for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
    return fields, payload, int(sizes[0]) if sizes else 0


def index_entry(archive: str, packed: bytes) -> tuple:
    """Where a record lies and what it holds; fails if the payload is not what was stored."""
    fields, payload, size = record_of(packed)
    digest = fields.get("warc-payload-digest", "").removeprefix("sha256:")
    if fields["warc-type"] != "revisit":
        found = hashlib.sha256(payload).hexdigest()
        if digest not in ("", found) and len(digest) == len(found):
            raise ValueError(f"{archive}: the payload of {fields.get('warc-record-id')} is damaged")
        digest = found
    return (archive, MEMBER_HEADER.unpack_from(packed)[-1], len(packed), fields.get("warc-record-id"), fields["warc-type"],
            fields.get("warc-target-uri"), fields.get("warc-refers-to"), size, digest)


def index_archives(spark: SparkSession, path: str, index_path: str) -> DataFrame:
    """Reads normalised archives and stores one row per record with its file, offset and length."""
    schema = pa.schema([(name, pa.int64() if kind == "long" else pa.string())
                        for name, kind in (c.strip().split(" ") for c in INDEX.split(","))])

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (index_entry(a.as_py(), m.as_py()) for x in batches for a, m in zip(*x.columns))
        return _batches(rows, schema, lambda row: 500)

    read_members(spark, path).mapInArrow(entries, INDEX).write.parquet(index_path)
    return spark.read.schema(INDEX).parquet(index_path)


def archive_pages(pages: DataFrame, path: str) -> DataFrame:
    """Stores ``pages`` under ``path`` as archives that can be read record by record; returns their index."""
    spark = pages.sparkSession
    write_streams(page_records(pages), f"{path}/streams")
    normalise_archives(spark, f"{path}/streams", f"{path}/archives")
    return index_archives(spark, f"{path}/archives", f"{path}/index")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the archives of ``pages`` hold for every page, as read back from them."""
    index = archive_pages(read_table(spark, data_dir, "pages"), work_dir(spark, "page-archives"))
    page = lambda c: F.regexp_extract(c, r"^<urn:page:(.+)>$", 1)
    number = lambda c: F.when(page(c) != "", page(c).cast("long"))
    return index.select(number(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                        number(F.col("refers_to")).alias("refers_to"), "archive", "offset", "length")
