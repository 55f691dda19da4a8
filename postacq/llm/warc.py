"""Web archives (WARC 1.1) of pages, written and read in bounded memory.

Every distinct payload is stored once, as a response record; pages with the
same payload become revisit records that refer to it.  Reading gives a table
of chunks: a long payload is streamed as several rows with the record's ID, a
chunk number and the digest so far, and is never held whole.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from postacq.llm.common import prepare
from postacq.llm.files import create, open_file
from postacq.session import shared_dir, stored

CHUNK = 1 << 20

# An archive file is closed when it holds this many bytes of payload.
FILE_BYTES = 1 << 28

CHUNKS = """page_id long, record_type string, refers_to long, chunk_no int, last boolean,
            payload_bytes long, payload_digest string, data binary"""


def record_id(page_id: int) -> str:
    """A URN that holds the page's ID."""
    return uuid.UUID(int=page_id % 2**64).urn


def page_of(urn: str) -> int:
    """The page's ID in a URN."""
    value = uuid.UUID(urn.strip("<>")).int
    return value - 2**64 if value >= 2**63 else value


def _head(kind: str, page: int, refers_to: int | None, url: str, digest: str, size: int, date: str) -> bytes:
    """Record and HTTP headers; a revisit has no payload after them."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{record_id(page)}>", f"WARC-Date: {date}",
             f"WARC-Target-URI: {url}", f"WARC-Payload-Digest: sha1:{digest}"]
    if kind == "revisit":
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <{record_id(refers_to)}>"]
    length = len(http) + (size if kind == "response" else 0)
    lines += ["Content-Type: application/http;msgtype=response", f"Content-Length: {length}"]
    return "\r\n".join([*lines, "", ""]).encode() + http


def write_archives(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
                   html_column: str = "html", min_revisit_bytes: int = 0) -> DataFrame:
    """Write one record per page and return the list of files.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes the
    one with the smallest ID is the response, the others revisit it.  A null
    payload counts as empty, a null address as ``about:blank``.  Pages need
    an ID; of pages that share one, each gives a record.
    """
    spark = pages.sparkSession
    prepare(spark)
    folder = shared_dir(spark, "archives")
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(id_column).cast("long").alias("id"), F.col(url_column).alias("url"),
                        F.encode(F.coalesce(html_column, F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("digest", F.unhex(F.sha1("payload")))
    first = (rows.filter(F.length("payload") >= min_revisit_bytes)
             .groupBy(F.col("digest").alias("same")).agg(F.min("id").alias("first")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths, out, size = [], None, 0
        for batch in batches:
            columns = [batch.column(c) for c in ("id", "url", "payload", "digest", "first")]
            for page, url, payload, digest, first in zip(*columns):
                page, first, body = page.as_py(), first.as_py(), payload.as_buffer()
                if out is None or size > FILE_BYTES:
                    if out is not None:
                        out.close()
                    path, out = create(folder, ".warc.gz")
                    paths.append(path)
                    size = 0
                kind = "response" if first is None or first == page else "revisit"
                address = (url.as_py() or "about:blank").replace("\r", "%0D").replace("\n", "%0A")
                name = base64.b32encode(digest.as_py()).decode()
                with gzip.GzipFile(fileobj=out, mode="wb", compresslevel=1, mtime=0) as member:
                    member.write(_head(kind, page, first, address, name, body.size, date))
                    if kind == "response":
                        for start in range(0, body.size, CHUNK):
                            member.write(memoryview(body)[start:start + CHUNK])
                    member.write(b"\r\n\r\n")
                size += body.size
        if out is not None:
            out.close()
        yield pa.record_batch([pa.array(paths, pa.string())], ["path"])

    return stored(rows.join(first, F.col("digest") == F.col("same"), "left").mapInArrow(write, "path string"), "archive-list")


def _headers(file) -> dict[str, str]:
    """Header lines up to an empty one."""
    found = {}
    while line := file.readline().strip():
        name, _, value = line.decode().partition(":")
        found[name.lower()] = value.strip()
    return found


def records(file, with_data: bool = True, chunk: int = CHUNK) -> Iterator[dict]:
    """The chunk rows of one archive, read as a stream."""
    while version := file.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError("not a WARC record")
        record = _headers(file)
        start = file.tell()
        file.readline()
        size = int(_headers(file)["content-length"])
        left = int(record["content-length"]) - (file.tell() - start)
        row = {"page_id": page_of(record["warc-record-id"]), "record_type": record["warc-type"],
               "refers_to": page_of(record["warc-refers-to"]) if "warc-refers-to" in record else None}
        stated = record["warc-payload-digest"].removeprefix("sha1:")
        if row["record_type"] == "revisit":
            yield row | {"chunk_no": 0, "last": True, "payload_bytes": size, "payload_digest": stated, "data": None}
            continue
        digest, done, number = hashlib.sha1(), 0, 0
        while True:
            data = file.read(min(chunk, left - done))
            if not data and done < left:
                raise ValueError("the archive ends inside a record")
            digest.update(data)
            done += len(data)
            so_far = base64.b32encode(digest.digest()).decode()
            if done == left and so_far != stated:
                raise ValueError(f"the payload of page {row['page_id']} does not match its digest")
            yield row | {"chunk_no": number, "last": done == left, "payload_bytes": done, "payload_digest": so_far,
                         "data": data if with_data else None}
            number += 1
            if done == left:
                break


def read_archives(archives: DataFrame, with_data: bool = True) -> DataFrame:
    """The chunk table of the archives in column ``path``.

    Chunks of a response count from 0; ``payload_bytes`` and the base32 SHA-1
    ``payload_digest`` cover the payload up to the chunk's end, so the row
    marked ``last`` has those of the whole.  A revisit is one row without
    data, with size and digest of the payload it refers to.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                            ("chunk_no", pa.int32()), ("last", pa.bool_()), ("payload_bytes", pa.int64()),
                            ("payload_digest", pa.string()), ("data", pa.binary())])
        for batch in batches:
            for path in batch.column("path").to_pylist():
                with open_file(path) as raw, gzip.GzipFile(fileobj=raw) as file:
                    rows, held = [], 0
                    for row in records(file, with_data):
                        rows.append(row)
                        held += len(row["data"] or b"")
                        if len(rows) >= 5000 or held > 8 * CHUNK:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    # One task per file; without a number the short list would end up in one.
    return archives.repartition(max(archives.count(), 1)).mapInArrow(read, CHUNKS)
