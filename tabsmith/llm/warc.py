"""Web pages as WARC archives: one gzip member for each record, readable from any byte range."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsmith.llm.common import file_system, in_tasks, new_file, shared_folder, stored, text_bytes, write_file

MAGIC = b"\x1f\x8b\x08"
LEAST_REVISIT_BYTES = 1000
SPLIT_BYTES = 4 << 20
CHUNK_BYTES = 1 << 20
_URN = "urn:page:"


def _header(fields: list[tuple[str, str]]) -> bytes:
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n").encode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, captured_at: str) -> bytes:
    """One record as a gzip member; a revisit has the page's HTTP headers but not its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<{_URN}{'' if page_id is None else page_id}>"),
        ("WARC-Date", captured_at),
        ("WARC-Target-URI", "".join(c if c.isprintable() else " " for c in url or "about:blank")),
        ("WARC-Payload-Digest", "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()),
    ]
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<{_URN}{refers_to}>"), ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    fields += [("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block)))]
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(_header(fields) + block + b"\r\n\r\n") + pack.flush()


def write_warc(pages: DataFrame, captured_at: str = "1970-01-01T00:00:00Z", id_column: str = "page_id", url_column: str = "url", payload_column: str = "html") -> DataFrame:
    """Write one record for every row and return the archives as ``file`` and ``size``.

    Of the rows with equal payloads of at least ``LEAST_REVISIT_BYTES``, the one with the largest id
    is a response and the others are revisits that refer to it; shorter payloads are all responses.
    A null payload is empty, a null url becomes ``about:blank``, and a row with a null id is always
    a response. Rows that repeat the largest id are responses too.
    """
    rows = pages.select(F.col(id_column).cast("long").alias("id"), F.col(url_column).alias("url"), F.coalesce(text_bytes(payload_column), F.lit(b"")).alias("payload"))
    long = rows.where(F.octet_length("payload") >= LEAST_REVISIT_BYTES).where("id is not null").select("id", F.sha1("payload").alias("digest"))
    digests = stored(long, "digests")
    shared = digests.groupBy("digest").agg(F.max("id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = digests.join(shared, "digest").where("id < refers_to").select("id", "digest", "refers_to").distinct()
    folder = shared_folder(pages.sparkSession, "warc")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = new_file(folder, "pages", ".warc.gz")
        size = write_file(name, (record(*(c.as_py() for c in row), captured_at) for batch in batches for row in zip(*batch.columns)))
        yield pa.RecordBatch.from_pydict({"file": [name], "size": pa.array([size], pa.int64())})

    marked = rows.withColumn("digest", F.sha1("payload")).join(revisits, ["id", "digest"], "left").select("id", "url", "payload", "refers_to")
    return stored(in_tasks(marked, write, "file string, size long"), "archives")


class Record(NamedTuple):
    headers: dict[str, str]
    block: bytes


class _Range:
    """A file read in chunks from a given place on."""

    def __init__(self, file, at: int):
        self.file, self.at, self.data = file, at, b""

    def take(self, start: int, n: int) -> bytes:
        """``n`` bytes from ``start`` on, fewer at the end of the file."""
        if start < self.at or start + n > self.at + len(self.data):
            self.at, self.data = start, self.file.read_at(max(n, CHUNK_BYTES), start)
        return self.data[start - self.at : start - self.at + n]


def _member(data: _Range, start: int) -> tuple[bytes, int] | None:
    """The WARC record packed at ``start`` and the place after it, or None if there is none."""
    unpack = zlib.decompressobj(31)
    parts, at, size = [], start, 0
    while not unpack.eof:
        piece = data.take(at, 1 << 16)
        if not piece:
            return None
        try:
            parts.append(unpack.decompress(piece))
        except zlib.error:
            return None
        at += len(piece)
        size += len(parts[-1])
        if size >= 5 and not b"".join(parts[:2])[:5].startswith(b"WARC/") and not b"".join(parts).startswith(b"WARC/"):
            return None
    return b"".join(parts), at - len(unpack.unused_data)


def parse(record: bytes) -> Record | None:
    head, split, block = record.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    if not split or not version.startswith("WARC/") or not headers.get("content-length", "").isdigit():
        return None
    return Record(headers, block[: int(headers["content-length"])])


def records_in(file: str, start: int, end: int) -> Iterator[Record]:
    """The records whose first byte lies in ``start`` to ``end`` (exclusive).

    Looks for the gzip magic and takes a place for a record only if it unpacks to a WARC header, as
    compressed data may hold the same bytes. A record that began before ``start`` is another
    reader's; one that ends after ``end`` is read to its end.
    """
    store, path = file_system(file)
    with store.open_input_file(path) as f:
        data, at = _Range(f, start), start
        while at < end:
            window = data.take(at, min(CHUNK_BYTES, end - at + len(MAGIC) - 1))
            i = window.find(MAGIC)
            if i < 0:
                at += max(1, len(window) - len(MAGIC) + 1)
                if len(window) < len(MAGIC):
                    return
                continue
            at += i
            found = _member(data, at)
            parsed = parse(found[0]) if found else None
            if parsed:
                yield parsed
            at = found[1] if parsed else at + 1


def _page_id(value: str | None) -> int | None:
    digits = (value or "").strip("<>").removeprefix(_URN)
    return int(digits) if digits.lstrip("-").isdigit() else None


def read_warc(archives: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read archives (``file``, ``size``) by byte ranges, one row for each record.

    Columns: ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes`` and ``payload_digest``
    (lower-case hex) of the full payload, and ``payload``, null for revisits. No archives, no rows.
    """
    splits = archives.where("size > 0").select("file", "size", F.explode(F.expr(f"sequence(0L, size - 1, {split_bytes}L)")).alias("start"))
    # The rows are tiny, so without a number Spark would merge them all into one task.
    splits = splits.select("file", "start", F.least(F.col("start") + split_bytes, "size").alias("end")).repartition(splits.count() or 1, "file", "start")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split in batch.to_pylist():
                rows = []
                for headers, block in records_in(split["file"], split["start"], split["end"]):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    length = next(int(h.split(b":")[1]) for h in http.split(b"\r\n") if h.lower().startswith(b"content-length:"))
                    kind = headers["warc-type"]
                    digest = base64.b32decode(headers["warc-payload-digest"].removeprefix("sha1:")).hex()
                    rows.append((_page_id(headers.get("warc-record-id")), headers.get("warc-target-uri"), kind, _page_id(headers.get("warc-refers-to")), length, digest, payload if kind == "response" else None))
                    if len(rows) == 256:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _TYPES)], _COLUMNS)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _TYPES)], _COLUMNS)

    return in_tasks(splits, read, "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary")


_COLUMNS = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
_TYPES = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
