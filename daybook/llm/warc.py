"""Web archives with a two-level index of their captures.

Pages are written as WARC records, each compressed on its own, so any record can be
read by its offset. The index lists captures by reversed host and path. It is sorted,
cut into compressed blocks and spread over files; each file ends with a directory of
the first key of every block. A lookup finds the file and the block by binary search
and reads only that block and the records it names.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import struct
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.session import work_dir
from daybook.sources.tables import read_table

from .tables import stored

#: Equal payloads from this size on are stored once.
LEAST_SHARED = 100
BLOCK_LINES = 512
FILE_BYTES = 256 << 20
CAPTURE = "key string, page_id long, file string, start long, length long"
_EPOCH = "1970-01-01T00:00:00Z"


def _open(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(path if ":" in path.split("/", 1)[0] else "file://" + path)


def url_key(url: str | None) -> str:
    """Sort key of a URL: the host's labels reversed, then port, path and query.

    Scheme, user, fragment, the case of the host and a leading ``www.`` do not count.
    """
    try:
        parts = urlsplit((url or "").strip())
        host, port = (parts.hostname or "").removeprefix("www."), parts.port
    except ValueError:  # not a URL; keep it findable under its own text
        return f"){url}"
    end = f":{port}" if port and port not in (80, 443) else ""
    query = f"?{parts.query}" if parts.query else ""
    return ",".join(reversed(host.split("."))) + f"{end}){parts.path or '/'}{query}"


def _record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record. A revisit keeps the HTTP header, which tells the size of the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {_EPOCH}",
            f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response",
            f"Content-Length: {len(block)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """Headers of an uncompressed record, with its ``payload`` and ``payload_bytes``."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = next(line for line in http.split(b"\r\n") if line.startswith(b"Content-Length: "))
    return fields | {"payload": payload, "payload_bytes": int(size[16:])}


def _page(urn: str) -> int:
    return int(urn.removeprefix("<urn:page:").removesuffix(">"))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as archives; returns the captures.

    The payload is the html in UTF-8, empty if null. Of equal payloads of 100 bytes
    or more the one with the smallest ``page_id`` is stored and the others refer to
    it. A task that is run again writes new files, and only the files of the run
    that counts are listed in the result.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.where("page_id is not null").select(
        F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html"),
        F.sha2(F.encode(html, "UTF-8"), 256).alias("digest"))
    first = rows.where(F.octet_length("html") >= LEAST_SHARED).groupBy("digest") \
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    rows = rows.join(first, "digest", "left") \
        .withColumn("refers_to", F.when(F.col("page_id") != F.col("first_id"), F.col("first_id")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = _open(folder)
        system.create_dir(base)
        out, name, at = None, "", 0
        for batch in batches:
            captures = []
            for page in batch.to_pylist():
                if out is None or at > FILE_BYTES:
                    if out:
                        out.close()
                    name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = system.open_output_stream(f"{base}/{name}", compression=None)
                data = gzip.compress(_record(page["page_id"], page["url"], page["html"].encode(), page["digest"],
                                             page["refers_to"]), 5, mtime=0)
                out.write(data)
                captures.append((url_key(page["url"]), page["page_id"], name, at, len(data)))
                at += len(data)
            columns = list(zip(*captures)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()])],
                ["key", "page_id", "file", "start", "length"])
        if out:
            out.close()

    return stored(rows.select("page_id", "url", "html", "digest", "refers_to").mapInArrow(run, CAPTURE), "captures")


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Sort captures into index files; returns the top level: ``first``, ``last`` key and ``file``.

    Captures of one URL can fill several blocks and files. A file holds gzip blocks of
    JSON lines, the directory (first key, offset and length of each block), and the
    directory's length in its last eight bytes.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = _open(folder)
        system.create_dir(base)
        lines = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        block = [row for _, row in zip(range(BLOCK_LINES), lines)]
        if not block:
            return
        name, first, last, at, directory = f"{uuid.uuid4().hex}.idx", block[0][0], "", 0, []
        with system.open_output_stream(f"{base}/{name}", compression=None) as out:
            while block:
                data = gzip.compress("\n".join(map(json.dumps, block)).encode(), 5, mtime=0)
                out.write(data)
                directory.append((block[0][0], at, len(data)))
                at, last = at + len(data), block[-1][0]
                block = [row for _, row in zip(range(BLOCK_LINES), lines)]
            data = gzip.compress(json.dumps(directory).encode(), 5, mtime=0)
            out.write(data + struct.pack(">Q", len(data)))
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (first, last, name)], ["first", "last", "file"])

    return stored(captures.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
                  .mapInArrow(run, "first string, last string, file string"), "index")


class IndexFile:
    """One index file, of which only the directory is kept in memory."""

    def __init__(self, folder: str, name: str):
        system, base = _open(folder)
        self.file = system.open_input_file(f"{base}/{name}")
        size = self.file.size()
        length = struct.unpack(">Q", self.file.read_at(8, size - 8))[0]
        self.directory = json.loads(gzip.decompress(self.file.read_at(length, size - 8 - length)))
        self.keys = [key for key, _, _ in self.directory]
        self.block: tuple[int, list] = (-1, [])

    def _lines(self, number: int) -> list:
        if self.block[0] != number:
            _, at, length = self.directory[number]
            self.block = number, [json.loads(x) for x in gzip.decompress(self.file.read_at(length, at)).split(b"\n")]
        return self.block[1]

    def find(self, key: str) -> Iterator[list]:
        """Captures of ``key``: its blocks lie between two binary searches in the directory."""
        for number in range(max(0, bisect_left(self.keys, key) - 1), bisect_right(self.keys, key)):
            lines = self._lines(number)
            low = bisect_left(lines, key, key=lambda x: x[0])
            for line in lines[low:]:
                if line[0] != key:
                    break
                yield line


def lookup(keys: DataFrame, index: DataFrame, folder: str) -> DataFrame:
    """Captures of every distinct ``key`` of ``keys``.

    ``index`` is the top level made by :func:`write_index`, one row per index file.
    Keys are dealt to the files whose range holds them.
    """
    files = sorted((r.first, r.last, r.file) for r in index.collect())
    firsts, lasts = [f for f, _, _ in files], [l for _, l, _ in files]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(key, files[i][2]) for key in batch["key"].to_pylist()
                     for i in range(bisect_left(lasts, key), bisect_right(firsts, key))]
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.string()) for i in (0, 1)],
                                             ["key", "file"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, part = None, None
        for batch in batches:
            found = []
            for key, file in zip(batch["key"].to_pylist(), batch["file"].to_pylist()):
                if file != name:
                    name, part = file, IndexFile(folder, file)
                found.extend(part.find(key))
            columns = list(zip(*found)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()])],
                ["key", "page_id", "file", "start", "length"])

    dealt = keys.select("key").where("key is not null").distinct().mapInArrow(deal, "key string, file string")
    return dealt.repartitionByRange("file", "key").sortWithinPartitions("file", "key").mapInArrow(search, CAPTURE)


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """Read the records of ``captures`` by range, each archive from front to back.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes`` and
    ``payload_digest`` of the full payload, and ``payload`` (null for a revisit). A
    stored payload that does not match its digest raises an error.
    """
    kinds = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                       ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                       ("payload", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = _open(folder)
        name, archive = None, None
        for batch in batches:
            rows = []
            for file, start, length in zip(*(batch[c].to_pylist() for c in ("file", "start", "length"))):
                if file != name:
                    name, archive = file, system.open_input_file(f"{base}/{file}")
                record = parse_record(gzip.decompress(archive.read_at(length, start)))
                digest = record["WARC-Payload-Digest"].removeprefix("sha256:")
                revisit = record["WARC-Type"] == "revisit"
                if not revisit and hashlib.sha256(record["payload"]).hexdigest() != digest:
                    raise ValueError(f"damaged record at {start} in {file}")
                rows.append({"page_id": _page(record["WARC-Record-ID"]), "url": record.get("WARC-Target-URI"),
                             "record_type": record["WARC-Type"],
                             "refers_to": _page(record["WARC-Refers-To"]) if revisit else None,
                             "payload_bytes": record["payload_bytes"], "payload_digest": digest,
                             "payload": None if revisit else record["payload"]})
            yield pa.RecordBatch.from_pylist(rows, kinds)

    return captures.repartitionByRange("file", "start").sortWithinPartitions("file", "start").mapInArrow(
        run, "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
             "payload binary")


def run_archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, look every URL up in the index and read the records it names."""
    pages = read_table(spark, tables_dir, "pages")
    folder = work_dir(spark, "archives")
    captures = write_archives(pages, folder)
    index = write_index(captures, folder)
    found = lookup(captures.select("key"), index, folder)
    return read_records(found, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
