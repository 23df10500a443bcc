"""Web archives packaged as ZIP files: written one package per task, read by byte ranges.

A package holds WARC records as separate gzip members in one stored file, and an
index of their places.  Because nothing is compressed a second time, a record's
place in the archive is also a place in the package, so that reading one needs
neither the whole package nor an extracted copy.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote, urlsplit

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimforge.llm.frames import free_name, lookup, run_folder, stored, without

# Members that a package is written with; in packages of others, any archive and index in these folders is read.
ARCHIVE = "archive/data.warc.gz"
INDEX = "indexes/index.cdxj"
ARCHIVES = re.compile(r"archive/([^/]+\.warc\.gz)")
INDEXES = re.compile(r"indexes/[^/]+\.cdxj?(\.gz)?")

# Most tasks that read ranges at once.
READ_TASKS = 10_000

# Compressed bytes that one request reads, and that one task holds at a time.
RANGE_BYTES = 8 << 20

RECORD_NAME = "urn:page:"

RECORD_SCHEMA = "record_id string, record_type string, refers_to string, url string, payload_digest string, payload_bytes long, payload binary"


def open_storage(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """File system and path within it; plain paths and ``file:`` are local or mounted folders."""
    if "://" in path and not path.startswith("file:"):
        return pyarrow.fs.FileSystem.from_uri(path)
    return pyarrow.fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(key: object, url: str | None, payload: bytes, refers_to: object, date: str) -> bytes:
    """One gzip member: a response with its payload, or a revisit that names the response instead."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{RECORD_NAME}{'' if key is None else key}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha1:{base32_sha1(payload)}",
        "WARC-Refers-To": None if refers_to is None else f"<{RECORD_NAME}{refers_to}>",
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}\r\n" for name, value in headers.items() if value is not None]
    return gzip.compress(b"WARC/1.1\r\n" + "".join(lines).encode() + b"\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def parse_record(member: bytes) -> dict[str, object]:
    """Fields of a record as in ``RECORD_SCHEMA``; a payload that doesn't match its digest is an error.

    The HTTP head may leave out the length, and the record the digest of its payload.
    """
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    headers = dict(re.split(r":\s*", line, maxsplit=1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    declared = re.search(rb"(?im)^Content-Length:\s*(\d+)", http)
    length = int(declared.group(1)) if declared else len(payload)
    digest = headers.get("WARC-Payload-Digest", "").removeprefix("sha1:") or base32_sha1(payload)
    response = headers["WARC-Type"] == "response"
    if response and (len(payload) != length or base32_sha1(payload) != digest):
        raise ValueError(f"damaged record {headers['WARC-Record-ID']}")

    def name(header: str) -> str | None:
        return headers[header].strip("<>").removeprefix(RECORD_NAME) or None if header in headers else None

    return {
        "record_id": name("WARC-Record-ID"), "record_type": headers["WARC-Type"], "refers_to": name("WARC-Refers-To"),
        "url": headers.get("WARC-Target-URI"), "payload_digest": digest, "payload_bytes": length,
        "payload": payload if response else None,
    }


class Member(NamedTuple):
    """A file in a package: its name, compression method, and where its bytes lie."""

    name: str
    method: int
    start: int
    size: int


def _end_of_directory(package: pa.NativeFile) -> tuple[int, int]:
    """Offset and size of the central directory, from the ZIP64 record where there is one."""
    size = package.size()
    tail_start = max(0, size - (1 << 16) - 22)
    tail = package.read_at(size - tail_start, tail_start)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP package")
    length, offset = struct.unpack("<II", tail[end + 12 : end + 20])
    if 0xFFFFFFFF in (length, offset) or tail[end + 10 : end + 12] == b"\xff\xff":
        place = tail_start + end - 20
        mark, _, record = struct.unpack("<IIQ", package.read_at(16, place))
        if mark != 0x07064B50:
            raise ValueError("ZIP64 directory missing")
        length, offset = struct.unpack("<QQ", package.read_at(56, record)[40:56])
    return offset, length


def list_members(package: pa.NativeFile) -> list[Member]:
    """Members of a package, read from its central directory without touching their content."""
    offset, length = _end_of_directory(package)
    directory = package.read_at(length, offset)
    members, at = [], 0
    while directory[at : at + 4] == b"PK\x01\x02":
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, name_size, extra_size, note_size = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46 : at + 46 + name_size].decode()
        extra, end = at + 46 + name_size, at + 46 + name_size + extra_size
        while extra + 4 <= end:
            kind, size = struct.unpack_from("<HH", directory, extra)
            if kind == 1:  # ZIP64: 8-byte values for exactly those fields that overflowed, in this order
                wide = iter(struct.unpack_from(f"<{size // 8}Q", directory, extra + 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            extra += 4 + size
        local_name, local_extra = struct.unpack("<HH", package.read_at(4, header + 26))
        members.append(Member(name, method, header + 30 + local_name + local_extra, packed))
        at = end + note_size
    return members


def index_line(url: str | None, date: str, offset: int, record: bytes) -> str:
    """A CDXJ line: the URL with its host reversed, the time, and where the record lies."""
    try:
        parts = urlsplit(url or "")
        place = f"{','.join(reversed((parts.hostname or '').split('.')))}){parts.path or '/'}"
    except ValueError:  # no valid address
        place = ")/"
    entry = {"url": url, "filename": ARCHIVE.rsplit("/", 1)[1], "offset": str(offset), "length": str(len(record))}
    return f"{quote(place.lower(), safe='/,)')} {re.sub('[^0-9]', '', date)} {json.dumps(entry)}"


def record_places(package: pa.NativeFile) -> Iterator[list[tuple[int, int]]]:
    """(start, length) of the response and revisit records of every archive in a package, in order, by its indexes."""
    members = list_members(package)
    archives = {found.group(1): m for m in members if (found := ARCHIVES.fullmatch(m.name))}
    places: dict[str, set[tuple[int, int]]] = {name: set() for name in archives}
    for member in members:
        if not (found := INDEXES.fullmatch(member.name)):
            continue
        data = package.read_at(member.size, member.start)
        data = zlib.decompress(data, -zlib.MAX_WBITS) if member.method == zipfile.ZIP_DEFLATED else data
        for line in (gzip.decompress(data) if found.group(1) else data).splitlines():
            if b"{" in line:
                entry = json.loads(line[line.index(b"{") :])
                name = entry.get("filename", next(iter(archives), "")).rsplit("/", 1)[-1]
                places[name].add((archives[name].start + int(entry["offset"]), int(entry["length"])))
    for name, found in places.items():
        if archives[name].method != zipfile.ZIP_STORED:
            raise ValueError(f"{name} is compressed and can't be read by ranges")
        yield sorted(found)


def write_packages(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html", min_revisit_bytes: int = 0) -> DataFrame:
    """Archive every page and return the packages: columns ``path`` and ``records``.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with the
    smallest key becomes a response and the others revisits of it.  Pages that tie
    for the smallest key, or whose keys are all null, are all responses.  A null
    page has an empty payload.  An empty table gives no packages.

    A task writes its package under a new name and reports it only when it is
    complete, so a repeated task leaves an unlisted file at worst.
    """
    digest, first, copies = (free_name(pages, n) for n in ("digest", "first", "copies"))
    payload = F.encode(F.coalesce(F.col(f"`{page}`"), F.lit("")), "UTF-8")
    rows = pages.select(
        F.col(f"`{key}`").alias("key"), F.col(f"`{url}`").alias("url"), payload.alias("payload"), F.sha1(payload).alias(digest)
    )
    shared = (
        rows.filter(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy(digest).agg(F.min("key").alias(first), F.count("*").alias(copies))
        .filter(F.col(copies) > 1).drop(copies)
    )
    joined = lookup(rows, stored(shared, "shared-payloads"), [digest])
    refers = F.when(F.col(first).isNotNull() & ~F.col(first).eqNullSafe(F.col("key")), F.col(first))
    folder = run_folder(pages, "packages")
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (b for b in batches if b.num_rows)
        batch = next(batches, None)
        if batch is None:
            return
        storage, target = open_storage(f"{folder}/{uuid.uuid4().hex}.wacz")
        storage.create_dir(target.rsplit("/", 1)[0], recursive=True)
        index, place = [], 0
        with storage.open_output_stream(target) as sink, zipfile.ZipFile(sink, "w", zipfile.ZIP_STORED) as package:
            with package.open(ARCHIVE, "w", force_zip64=True) as archive:
                while batch is not None:
                    for fields in zip(*(batch.column(c) for c in ("key", "url", "payload", "refers_to"))):
                        record = warc_record(*(f.as_py() for f in fields), date)
                        archive.write(record)
                        index.append(index_line(fields[1].as_py(), date, place, record))
                        place += len(record)
                    batch = next(batches, None)
            package.writestr(INDEX, "\n".join(index))
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{target.rsplit('/', 1)[1]}"], "records": pa.array([len(index)], pa.int64())})

    written = joined.select("key", "url", "payload", refers.alias("refers_to")).mapInArrow(write, "path string, records long")
    return stored(written, "package-list")


def read_packages(spark: SparkSession, packages: DataFrame, with_payload: bool = True) -> DataFrame:
    """Records of all packages in the column ``path``, as in ``RECORD_SCHEMA``.

    The directories and indexes (CDXJ lines) give the records' places; neighbouring
    records are then read as ranges of about ``RANGE_BYTES``, spread over as many tasks.
    An empty table gives no rows.
    """
    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                storage, target = open_storage(path)
                groups: list[list[tuple[int, int]]] = []
                with storage.open_input_file(target) as package:
                    for places in record_places(package):
                        end = size = None
                        for start, length in places:
                            if start != end or size + length > RANGE_BYTES:
                                groups.append([])
                                size = 0
                            groups[-1].append((start, length))
                            end, size = start + length, size + length
                yield pa.RecordBatch.from_pydict({
                    "path": pa.array([path] * len(groups), pa.string()),
                    "start": pa.array([g[0][0] for g in groups], pa.int64()),
                    "lengths": pa.array([[length for _, length in g] for g in groups], pa.list_(pa.int64())),
                })

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            ("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()), ("url", pa.string()),
            ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary()),
        ])
        for batch in batches:
            for row in batch.to_pylist():
                storage, target = open_storage(row["path"])
                with storage.open_input_file(target) as package:
                    data = memoryview(package.read_at(sum(row["lengths"]), row["start"]))
                found, at = [], 0
                for length in row["lengths"]:
                    found.append(parse_record(data[at : at + length]))
                    at += length
                    if not with_payload:
                        found[-1]["payload"] = None
                    if len(found) == 1000 or at == len(data):
                        yield pa.RecordBatch.from_pylist(found, schema)
                        found = []

    tasks = spark.sparkContext.defaultParallelism
    places = packages.select("path").repartition(tasks).mapInArrow(ranges, "path string, start long, lengths array<long>")
    places = stored(places, "record-places")
    return places.repartition(min(READ_TASKS, max(1, places.count())), "path", "start").mapInArrow(records, RECORD_SCHEMA)
