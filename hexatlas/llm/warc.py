"""Write web pages as WARC archives and read them back.

Records are range-sorted by page id and written by partition; a file is closed
when its compressed records reach a size.  Headers, digests and record ids follow
from the page alone, so the same pages always give the same files.  Files appear
under their names only when whole, and the manifest, written last, names them.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from hexatlas.llm.files import file_system, publish, shuffle_partitions
from hexatlas.session import staging_path
from hexatlas.sources.tables import table_path

FILES = "path string, records long, bytes long"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record; a page that repeats ``refers_to`` keeps its headers only."""
    digest = lambda data: "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()
    name = lambda page: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page}:{digest(payload)}')}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": name(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": digest(payload),
        "WARC-Block-Digest": digest(block),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
        "X-Page-ID": "" if page_id is None else page_id,
    }
    if refers_to is not None:
        headers |= {"WARC-Profile": PROFILE, "WARC-Refers-To": name(refers_to), "X-Refers-To-Page-ID": refers_to}
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, uri: str, date: str, file_bytes: int = 32 << 20, least_bytes: int = 0) -> DataFrame:
    """Write every page under ``uri``; returns the manifest (path, records, bytes).

    Columns used: page_id, url, html (null counts as empty).  Of pages with equal
    payloads of ``least_bytes`` or more, the one with the largest page_id is a
    response and the others revisit it; all rows with that page_id are responses,
    as are pages without an id.
    """
    spark = pages.sparkSession
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.sha1(F.encode(html, "UTF-8")).alias("digest"))
    known = pages.where(F.octet_length("html") >= least_bytes).select("page_id", "digest")
    latest = known.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least")).where("least < refers_to")
    revisits = known.join(latest, "digest").where("page_id < refers_to").select("page_id", "digest", "refers_to").distinct()
    # a revisit's row sorts right before its page: only ids and digests are joined, pages are shuffled once
    none = F.lit(None)
    rows = pages.select("page_id", "digest", F.lit(1).alias("kind"), none.cast("long").alias("refers_to"), "url", "html")
    rows = rows.union(revisits.select("page_id", "digest", F.lit(0), "refers_to", none.cast("string"), none.cast("string")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, done, parts, size = TaskContext.get().partitionId(), [], [], 0

        def close() -> None:
            nonlocal parts, size
            if parts:
                path = f"{uri}/pages-{part:06d}-{len(done):04d}.warc.gz"
                publish(path, lambda out: out.write(b"".join(parts)))
                done.append((path, len(parts), size))
                parts, size = [], 0

        marked: tuple = ()
        for batch in batches:
            for page_id, digest, kind, refers_to, url, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if kind == 0:
                    marked = (page_id, digest, refers_to)
                    continue
                target = marked[2] if marked[:2] == (page_id, digest) else None
                parts.append(gzip.compress(record(page_id, url, text.encode("utf-8", "surrogatepass"), target, date), 5, mtime=0))
                size += len(parts[-1])
                if size >= file_bytes:
                    close()
        close()
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], ["path", "records", "bytes"])

    rows = rows.repartitionByRange(shuffle_partitions(spark), "page_id", "digest").sortWithinPartitions("page_id", "digest", "kind", "url")
    files = sorted(map(tuple, rows.mapInArrow(write, FILES).collect()))
    publish(f"{uri}/manifest.json", lambda out: out.write(json.dumps(files).encode()))
    return spark.createDataFrame(files, FILES)


def records(uri: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of an archive, one at a time."""
    system, path = file_system(uri)
    with system.open_input_stream(path, compression=None) as raw, gzip.GzipFile(fileobj=raw) as data:
        while line := data.readline():
            if not line.startswith(b"WARC/"):
                raise ValueError(f"{uri}: a record was expected")
            headers = {}
            while (line := data.readline().strip()):
                name, _, value = line.decode().partition(":")
                headers[name] = value.strip()
            block = data.read(int(headers["Content-Length"]))
            data.read(4)
            yield headers, block


def read_archives(files: DataFrame) -> DataFrame:
    """page_id, payload_bytes, payload_digest (base32 SHA-1), record_type and
    refers_to of every record in the files of a manifest; damaged payloads fail."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows = []
                for headers, block in records(path):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
                    if headers["WARC-Type"] == "response" and (len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
                        raise ValueError(f"{path}: damaged record {headers['WARC-Record-ID']}")
                    number = lambda name: int(headers[name]) if headers.get(name) else None
                    rows.append((number("X-Page-ID"), size, digest, headers["WARC-Type"], number("X-Refers-To-Page-ID")))
                kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    return files.mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and return what the archives hold."""
    pages = spark.read.parquet(table_path(folder, "pages"))
    return read_archives(write_archives(pages, staging_path(spark, "archives"), date="2024-01-01T00:00:00Z"))
