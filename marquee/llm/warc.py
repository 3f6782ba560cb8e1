"""Web archives: writing pages as WARC files, normalising their compression, reading records back.

Crawlers often compress an archive as one gzip stream, of which no part can be read alone. The
normaliser inflates such a file once from start to end, writes every record as a gzip member of its
own, and beside the archive an index with each record's offset and length.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm import files
from marquee.llm.tables import one_by_one, scratch_path, stored

REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ARCHIVES = "path string, n_records long"
RECORDS = "record_id string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary"


def record(record_id: str, url: str | None, payload: bytes | None, length: int, digest: str, refers_to: str | None, date: str) -> bytes:
    """One WARC record of an HTTP answer. With ``refers_to`` it revisits that record's payload and has
    the answer's header only. ``digest`` is the payload's SHA-1 in hex."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()
    block = http if refers_to is not None else http + (payload or b"")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{record_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%~')}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        *([f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT}"] if refers_to is not None else []),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class Record(NamedTuple):
    """A record as it stands in the archive: its head (version and fields, with the line ends) and its block."""

    head: bytes
    block: bytes

    def fields(self) -> dict[str, str]:
        """Fields by name in lower case; of repeated ones the first."""
        return _fields(self.head.partition(b"\n")[2])


def _fields(lines: bytes) -> dict[str, str]:
    found: dict[str, str] = {}
    for line in lines.splitlines():
        name, colon, value = line.decode("utf-8", "replace").partition(":")
        if colon:
            found.setdefault(name.strip().lower(), value.strip())
    return found


def records(stream: BinaryIO) -> Iterator[Record]:
    """The records of an inflated archive. A cut-off archive is an error."""
    while (line := stream.readline()):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record begins with {line[:40]!r}")
        head = [line]
        while line.strip():
            line = stream.readline()
            head.append(line)
        record = Record(b"".join(head), b"")
        length = int(record.fields()["content-length"])
        block = stream.read(length)
        if len(block) < length:
            raise EOFError("the archive ends within a record")
        yield record._replace(block=block)


def with_revisits(pages: DataFrame, least: int) -> DataFrame:
    """Adds each payload's size, SHA-1 and, for all but one of equal payloads, the page they refer to."""
    payload = F.coalesce("html", F.lit(""))
    sized = pages.select(
        F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("html"),
        F.octet_length(payload).cast("long").alias("size"), F.sha1(payload.cast("binary")).alias("digest"),
    )
    largest = sized.where(F.col("size") >= least).groupBy("digest").agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n"))
    joined = sized.join(largest.where("n > 1").drop("n"), "digest", "left")
    refers = F.when(F.col("page_id") != F.col("original"), F.col("original"))
    return joined.select("page_id", "url", F.when(refers.isNull(), F.col("html")).cast("binary").alias("html"), "size", "digest", refers.alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, least: int = 1000, date: str = "1970-01-01T00:00:00Z", file_bytes: int = 64 << 20) -> DataFrame:
    """Write pages (page_id, url, html) as archives of one gzip stream each; returns ``path``, ``n_records``.

    Of pages with equal payloads of at least ``least`` bytes, the one with the largest id is stored and
    the others revisit it. A missing html is an empty payload. A row without an id is stored in full.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, path, count, size = None, "", 0, 0
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    path, raw = files.create(folder, "stream.warc.gz")
                    out, count, size = gzip.GzipFile(fileobj=raw, mode="wb", compresslevel=1, mtime=0), 0, 0
                refers_to = None if row["refers_to"] is None else str(row["refers_to"])
                data = record("" if row["page_id"] is None else str(row["page_id"]), row["url"], row["html"], row["size"], row["digest"], refers_to, date)
                out.write(data)
                count, size = count + 1, size + len(data)
                if size >= file_bytes:
                    out.close()
                    raw.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"path": [path], "n_records": [count]})
        if out is not None:
            out.close()
            raw.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "n_records": [count]})

    return stored(with_revisits(pages, least).mapInArrow(write, ARCHIVES), "archives")


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite archives with a gzip member for each record and an index beside each.

    ``archives`` has ``path``; returns ``path``, ``index_path`` and ``n_records`` of the new files. The
    input may be one stream, members, or several streams one after another. Records stay as they are, byte for
    byte.
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source in batch.column(0).to_pylist():
                path, out = files.create(folder, "records.warc.gz")
                index, offset = [], 0
                with files.open_stream(source) as raw, gzip.GzipFile(fileobj=raw) as inflated, out:
                    for found in records(io.BufferedReader(inflated, 1 << 20)):
                        member = gzip.compress(found.head + found.block + b"\r\n\r\n", 6, mtime=0)
                        out.write(member)
                        index.append(json.dumps({"id": found.fields().get("warc-record-id"), "offset": offset, "length": len(member)}))
                        offset += len(member)
                index_path, sidecar = files.create(folder, "records.index")
                with sidecar:
                    sidecar.write("\n".join(index).encode())
                yield pa.RecordBatch.from_pydict({"path": [path], "index_path": [index_path], "n_records": [len(index)]})

    spread = one_by_one(archives.select("path"), "path")
    return stored(spread.mapInArrow(rewrite, "path string, index_path string, n_records long"), "archives")


def _sha1(written: str) -> str | None:
    """A SHA-1 given as sha1: and its base 32 or hexadecimal form, in hex; other digests are none."""
    kind, _, value = written.partition(":")
    if kind.lower() != "sha1":
        return None
    return value.lower() if len(value) == 40 else base64.b32decode(value.upper()).hex()


def read_record(data: bytes) -> dict:
    """A record from its gzip member, as a row of RECORDS.

    A revisit has its original's size and digest, as far as it states them. Of a record that holds an HTTP
    message, the payload is the message's body, else the whole block.
    """
    [found] = records(io.BytesIO(gzip.decompress(data)))
    fields = found.fields()
    http, _, payload = found.block.partition(b"\r\n\r\n")
    if not fields.get("content-type", "").startswith("application/http"):
        http, payload = b"", found.block
    revisit = fields["warc-type"] == "revisit"
    named = lambda name: fields[name].strip("<>").removeprefix("urn:page:") if name in fields else None
    if revisit:
        length = _fields(http).get("content-length", "")
        size, digest = int(length) if length.isdecimal() else None, _sha1(fields.get("warc-payload-digest", ""))
    else:
        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
    return {
        "record_id": named("warc-record-id") or None, "url": fields.get("warc-target-uri"), "record_type": fields["warc-type"],
        "refers_to": named("warc-refers-to"), "payload_bytes": size, "payload_digest": digest, "payload": None if revisit else payload,
    }


def read_archives(archives: DataFrame, payloads: bool = True, batch_bytes: int = 16 << 20) -> DataFrame:
    """All records of normalised archives, each read through its place in the index."""
    schema = pa.schema([("record_id", pa.string()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for paths in batch.to_pylist():
                rows, size = [], 0
                system, path = files.file_system(paths["path"])
                with system.open_input_file(path) as archive:
                    for line in files.read_bytes(paths["index_path"]).splitlines():
                        place = json.loads(line)
                        archive.seek(place["offset"])
                        row = read_record(archive.read(place["length"]))
                        if not payloads:
                            row["payload"] = None
                        rows.append(row)
                        size += 200 + len(row["payload"] or b"")
                        if size >= batch_bytes:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return one_by_one(archives.select("path", "index_path"), "path").mapInArrow(read, RECORDS)


def archive_pages(pages: DataFrame, payloads: bool = True) -> DataFrame:
    """Write pages as archives in the shared work folder, normalise them, and return their records."""
    folder = scratch_path(pages.sparkSession, "warc")
    return read_archives(normalise_archives(write_archives(pages, folder), folder), payloads)
