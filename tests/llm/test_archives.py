"""Archives of other writers: made-up records with repeated fields, other versions and missing lengths."""

from __future__ import annotations

import gzip
import hashlib

from marquee.llm import warc


def _record(version, fields, block):
    return "\r\n".join([version, *fields, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def test_foreign_records_stay_byte_for_byte(spark, tmp_path):
    page = b"HTTP/1.1 200 OK\r\nX: y\r\n\r\n<p>body</p>"
    digest = hashlib.sha1(b"<p>body</p>").hexdigest()
    written = [
        _record("WARC/1.0", ["WARC-Type: warcinfo", "WARC-Record-ID: <urn:uuid:1>", "Content-Type: application/warc-fields"], b"software: x\r\n\r\nmore"),
        _record("WARC/1.0", [
            "WARC-Type: response", "WARC-Record-ID: <urn:uuid:2>", "WARC-Concurrent-To: <urn:uuid:3>", "warc-concurrent-to:  <urn:uuid:4>",
            "Content-Type: application/http; msgtype=response",
        ], page),
        _record("WARC/1.1", [
            "WARC-Type: revisit", "WARC-Record-ID: <urn:uuid:5>", "WARC-Refers-To: <urn:uuid:2>", f"WARC-Payload-Digest: sha1:{digest}",
            "Content-Type: application/http",
        ], b"HTTP/1.1 304 Not Modified\r\n\r\n"),
        _record("WARC/1.1", ["WARC-Type: revisit", "WARC-Record-ID: <urn:uuid:6>", "WARC-Payload-Digest: md5:x"], b""),
    ]
    source = tmp_path / "foreign.warc.gz"
    source.write_bytes(gzip.compress(b"".join(written)))
    archives = warc.normalise_archives(spark.createDataFrame([(str(source),)], "path string"), str(tmp_path / "out"))
    with open(archives.first().path, "rb") as file:
        assert gzip.decompress(file.read()) == b"".join(written)
    found = [(r.record_type, r.refers_to, r.payload_bytes, r.payload_digest, r.payload) for r in warc.read_archives(archives).collect()]
    info = b"software: x\r\n\r\nmore"
    assert found == [
        ("warcinfo", None, len(info), hashlib.sha1(info).hexdigest(), info), ("response", None, 11, digest, b"<p>body</p>"),
        ("revisit", "urn:uuid:2", None, digest, None), ("revisit", None, None, None, None),
    ]
