"""WARC archives: pages written as gzip members, and a reader that splits large files.

Every record is a gzip member of its own.  A reading task owns the records that
start inside its range of bytes: it looks for the gzip magic, accepts a place if
the member there decodes to a WARC header, and from then on reads member after
member until one starts beyond its range.

Of pages with equal bodies of some size, one is stored as a response and the
others as revisits that refer to it.
"""

from __future__ import annotations

import uuid
import zlib
from base64 import b16encode, b32decode, b32encode
from collections.abc import Iterator
from hashlib import sha1

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAGIC = b"\x1f\x8b\x08"
READ_BYTES = 1 << 20
FEED_BYTES = 1 << 14
# The fastest level: archives are written once and read a few times.
LEVEL = 1
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("record_id string, record_type string, refers_to string, url string, payload_bytes long, payload_digest string, "
          "payload binary")


def record_bytes(record_id: str, url: str | None, date: str, payload: bytes, refers_to: str | None) -> bytes:
    """One record, compressed; a revisit keeps the HTTP header, with the full length, but no body."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    address = "".join(c if c.isprintable() and c != " " else f"%{ord(c):02X}" for c in url or "")
    header = [
        "WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{record_id}>", f"WARC-Date: {date}",
        *([f"WARC-Target-URI: {address}"] if url is not None else []),
        f"WARC-Payload-Digest: sha1:{b32encode(sha1(payload).digest()).decode()}",
        *([f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {PROFILE}"] if refers_to else []),
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", "",
    ]
    packer = zlib.compressobj(LEVEL, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(header).encode() + block + b"\r\n\r\n") + packer.flush()


def parse_record(data: bytes) -> dict:
    header, _, rest = data.partition(b"\r\n\r\n")
    named = {}
    for line in header.decode("utf-8", "replace").split("\r\n")[1:]:
        name, _, value = line.partition(":")
        named[name.strip().lower()] = value.strip()
    http, _, body = rest[:int(named.get("content-length", 0))].partition(b"\r\n\r\n")
    revisit = named.get("warc-type") == "revisit"
    size = next((int(line.split(b":")[1]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")), len(body))
    digest = named.get("warc-payload-digest", "").partition(":")[2]
    return {
        "record_id": named.get("warc-record-id", "").strip("<>"), "record_type": named.get("warc-type"),
        "refers_to": named["warc-refers-to"].strip("<>") if "warc-refers-to" in named else None, "url": named.get("warc-target-uri"),
        "payload_bytes": size if revisit else len(body),
        "payload_digest": (b16encode(b32decode(digest)).decode().lower() if digest else None) if revisit else sha1(body).hexdigest(),
        "payload": None if revisit else body,
    }


def opened(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path in it of an address or a plain local path."""
    return fs.FileSystem.from_uri(uri) if ":" in uri else (fs.LocalFileSystem(), uri)


class Members:
    """The gzip members of a file that start in a range of bytes."""

    def __init__(self, file, size: int) -> None:
        self.file, self.size = file, size
        self.at, self.held = 0, b""

    def _bytes(self, start: int, count: int) -> bytes:
        if not self.at <= start <= start + count <= self.at + len(self.held):
            self.at = start
            self.file.seek(start)
            self.held = self.file.read(min(max(count, READ_BYTES), self.size - start))
        return self.held[start - self.at:start - self.at + count]

    def member(self, start: int) -> tuple[bytes, int] | None:
        """The decoded member at ``start`` and the place after it, or None if no WARC record is there."""
        unpacker, parts, at, checked = zlib.decompressobj(31), [], start, False
        try:
            while not unpacker.eof:
                if at >= self.size:
                    return None
                fed = self._bytes(at, min(FEED_BYTES, self.size - at))
                parts.append(unpacker.decompress(fed))
                at += len(fed)
                if not checked and sum(map(len, parts)) >= 5:
                    if not b"".join(parts).startswith(b"WARC/"):
                        return None
                    checked = True
        except zlib.error:
            return None
        return (b"".join(parts), at - len(unpacker.unused_data)) if checked else None

    def starting_in(self, start: int, end: int) -> Iterator[bytes]:
        while start < min(end, self.size):
            found = self.member(start) if self._bytes(start, min(3, self.size - start)) == MAGIC else None
            if found:
                yield found[0]
                start = found[1]
                continue
            window = self._bytes(start + 1, min(READ_BYTES, self.size - start - 1))
            next_ = window.find(MAGIC)
            start += 1 + (next_ if next_ >= 0 else max(len(window) - 2, 1))


def write_warc(
    pages: DataFrame, folder: str, least_shared: int = 1000, date: str = "1970-01-01T00:00:00Z",
    id_col: str = "page_id", url_col: str = "url", body_col: str = "html",
) -> DataFrame:
    """Write all pages below ``folder`` and return the list of files: ``path`` and ``size``.

    Of pages with equal bodies of at least ``least_shared`` bytes, that with the
    largest id is the response.  A null body counts as empty.  Each task writes
    a file under a name of its own and reports it when it is complete, so files of
    failed or repeated tasks are never listed.  ``folder`` must be a place that
    all executors reach.
    """
    body = F.encode(F.coalesce(F.col(body_col), F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), body.alias("body"))
    sized = rows.where(F.length("body") >= least_shared).select("id", F.sha1("body").alias("digest"))
    newest = sized.groupBy("digest").agg(F.max("id").alias("newest"), F.count("*").alias("copies")).where(F.col("copies") > 1)
    revisits = sized.join(newest, "digest").where(F.col("id") != F.col("newest")).select("id", "newest").distinct()

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = opened(folder)
        store.create_dir(base, recursive=True)
        name, size = f"{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{base}/{name}", compression=None) as out:
            for batch in batches:
                for id_, url, payload, newest_ in batch.itertuples(index=False):
                    data = record_bytes(f"urn:page:{id_}", url, date, payload, newest_ and f"urn:page:{newest_}")
                    out.write(data)
                    size += len(data)
        yield pd.DataFrame({"path": [f"{folder}/{name}"], "size": [size]})

    text = [F.col("id").cast("string"), "url", "body", F.col("newest").cast("string")]
    return rows.join(revisits, "id", "left").select(*text).mapInPandas(write, "path string, size long").checkpoint()


def read_warc(files: DataFrame, split_bytes: int = 32 << 20) -> DataFrame:
    """The records of the archives in ``files`` (``path``, ``size``), one row each.

    ``payload_bytes`` and ``payload_digest`` (SHA-1) are those of the full body: of
    a response they are worked out from the body read, of a revisit they come
    from its header, and ``payload`` is null.
    """
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(split_bytes).cast("long")))
    ranges = files.where(F.col("size") > 0).select("path", "size", starts.alias("start"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, size, start in batch.itertuples(index=False):
                store, name = opened(path)
                with store.open_input_file(name) as file:
                    rows: list[dict] = []
                    for data in Members(file, size).starting_in(start, start + split_bytes):
                        rows.append(parse_record(data))
                        if len(rows) == 500:
                            yield pd.DataFrame(rows)
                            rows = []
                    if rows:
                        yield pd.DataFrame(rows)

    return ranges.repartition("path", "start").mapInPandas(read, RECORD)
