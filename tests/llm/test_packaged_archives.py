"""Packages written and read back unchanged, and the directory reader against the standard library."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import zipfile

import pyarrow.fs

from claimforge.llm import packaged_archives
from claimforge.llm.packaged_archives import list_members, read_packages, write_packages


def test_round_trip_with_revisits(spark, monkeypatch):
    monkeypatch.setattr(packaged_archives, "RANGE_BYTES", 2000)
    bodies = ["<p>one</p>", "<p>zwei ü</p>", "<p>one</p>", None, "", "<p>one</p>", "x" * 100_000] + [f"page {i}" for i in range(60)]
    rows = [(100 - i, f"http://example.org/{i} ä\r\nX: y", b) for i, b in enumerate(bodies)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    got = {int(r.record_id): r for r in read_packages(spark, write_packages(pages)).collect()}
    assert len(got) == len(rows)
    for key, _, body in rows:
        data = (body or "").encode()
        r = got[key]
        same = min(k for k, _, b in rows if (b or "").encode() == data)
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if same == key else ("revisit", str(same)))
        assert r.payload == (data if same == key else None)


def test_short_payloads_are_stored_again_below_the_limit(spark):
    pages = spark.createDataFrame([(1, None, "ab"), (2, None, "ab"), (3, None, "abcd"), (4, None, "abcd"), (None, None, "abcd")], "page_id int, url string, html string")
    got = read_packages(spark, write_packages(pages, min_revisit_bytes=3)).collect()
    assert sorted((r.record_id or "", r.record_type, r.refers_to) for r in got) == [
        ("", "revisit", "3"), ("1", "response", None), ("2", "response", None), ("3", "response", None), ("4", "revisit", "3"),
    ]
    assert read_packages(spark, write_packages(pages.limit(0))).count() == 0


def test_directory_reader_handles_zip64(tmp_path, monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 50)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 2)
    path = str(tmp_path / "wide.zip")
    contents = {f"folder/file{i}": bytes([i]) * (40 * i + 1) for i in range(5)}
    with zipfile.ZipFile(path, "w") as package:
        for name, data in contents.items():
            package.writestr(name, data)
        package.comment = b"a comment at the end"
    with pyarrow.fs.LocalFileSystem().open_input_file(path) as package:
        assert {m.name: package.read_at(m.size, m.start) for m in list_members(package)} == contents


def test_packages_of_others_are_read(spark, tmp_path):
    # A made-up package: other names, two archives, a compressed index, ids and lines as other tools write them.
    def record(i, body, kind="response"):
        http = f"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n{body}".encode()
        head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:{i}>\r\nWARC-Target-URI: http://a.example/{i}\r\nContent-Length: {len(http)}\r\n\r\n"
        return gzip.compress(head.encode() + http + b"\r\n\r\n")

    path, lines = str(tmp_path / "other.wacz"), []
    with zipfile.ZipFile(path, "w") as package:
        for name, ids in (("rec-1.warc.gz", (1, 2)), ("rec-2.warc.gz", (3,))):
            data = gzip.compress(b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 0\r\n\r\n\r\n\r\n")
            for i in ids:
                member = record(i, f"body {i}")
                lines.append(f"example,a)/{i} 20240102030405 " + json.dumps({"offset": str(len(data)), "length": str(len(member)), "filename": name}))
                data += member
            package.writestr(f"archive/{name}", data)
        package.writestr("indexes/index.cdx.gz", gzip.compress("\n".join(lines).encode()), zipfile.ZIP_DEFLATED)
        package.writestr("datapackage.json", "{}")
    got = read_packages(spark, spark.createDataFrame([(path,)], "path string")).collect()
    assert {(r.record_id, r.record_type, r.url, bytes(r.payload)) for r in got} == {
        (f"urn:uuid:{i}", "response", f"http://a.example/{i}", f"body {i}".encode()) for i in (1, 2, 3)
    }
