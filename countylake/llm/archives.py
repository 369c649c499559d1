"""Web archives with a two-level capture index.

Pages are written as WARC records, each a gzip member of its own, so that one
record can be read by its offset and length.  Of pages with equal
payloads one is stored as a response; the others are *revisit* records that
refer to it.

The index lists the captures by their reversed-host URL (``com,example)/path``).
Its first level are compressed blocks of sorted lines; its second is a sparse
directory with the first line of every block, kept at the end of each index
file.  A look-up finds the file, then the block, then the line by binary
search, reads only that block, and then only the record that the line points to.

Files are written and read through the file system that their folder's URI
names.  A task that is repeated writes files of new names, and only files that a finished task reported are read.

Edge cases: a null payload is the empty one; a page without a URL is indexed
under an empty host; pages that repeat an id are captures of their own.  A page without an
id revisits an equal page that has one; where no equal page has an id, all are responses.
"""

from __future__ import annotations

import gzip
import hashlib
import struct
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countylake.llm.texts import stored

LINES_PER_BLOCK = 1000
#: Payloads below this size are stored again rather than referred to.
LEAST_SHARED_BYTES = 100
FILE_BYTES = 1_000_000_000
#: Keys that one task looks up.  Keys are short, so their size does not show how much lies behind them.
KEYS_PER_TASK = 5000
COMPRESSION = 3

_HOST = r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]*)(?::[0-9]*)?"


def url_key(url: str | Column) -> Column:
    """``http://www.example.com/a`` -> ``com,example,www)/a``; null gives an empty host and path."""
    url = F.regexp_replace(F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit("")), r"[\x00-\x20]", "%20")
    host = F.lower(F.regexp_extract(url, _HOST, 1))
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.regexp_replace(url, _HOST, ""))


def capture_key(url: str | Column, page_id: str | Column) -> Column:
    """What a capture is looked up by: the URL's key and the page's id."""
    page_id = F.col(page_id) if isinstance(page_id, str) else page_id
    return F.concat(url_key(url), F.lit(" "), F.coalesce(page_id.cast("string"), F.lit("-")), F.lit(" "))


@lru_cache(maxsize=64)
def _open(path: str):
    system, local = FileSystem.from_uri(path)
    return system.open_input_file(local)


def _create(path: str):
    system, local = FileSystem.from_uri(path)
    system.create_dir(local.rpartition("/")[0], recursive=True)
    return system.open_output_stream(local, compression=None)


def warc_record(page_id, url: str | None, payload: bytes | None, size: int, digest: str, refers_to, date: str) -> bytes:
    """One compressed record.  A revisit has the response's HTTP headers, but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload or b"") if refers_to is None else http
    target = "".join(c if c > " " else "%20" for c in url or f"urn:page:{page_id}")
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {date}", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha256:{digest}",
    ]
    if refers_to is not None:
        lines += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: <urn:page:{refers_to}>",
        ]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    raw = "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    return gzip.compress(raw, COMPRESSION, mtime=0)


def read_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of one compressed record."""
    raw = zlib.decompress(data, 31)
    head, _, rest = raw.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    return headers, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload


def write_archives(
    pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", payload: str = "html",
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write WARC files into ``folder``; returns where each capture lies: key, file, offset, length."""
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    rows = pages.select(
        F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"), capture_key(url, page_id).alias("key"),
        F.sha2(body, 256).alias("digest"), F.length(body).cast("long").alias("size"), body.alias("payload"),
    )
    shared = (
        rows.where(F.col("size") >= LEAST_SHARED_BYTES)
        .groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("pages"))
        .where("pages > 1").select(F.col("digest").alias("shared"), "first")
    )
    refers = F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first"))
    # small payloads share nothing: a key of their own keeps equal ones from meeting in one task
    meets = F.when(F.col("size") >= LEAST_SHARED_BYTES, F.col("digest")).otherwise(F.xxhash64("page_id", "url").cast("string"))
    rows = rows.join(shared, meets == F.col("shared"), "left").select(
        "page_id", "url", "key", "digest", "size", refers.alias("refers_to"),
        F.when(refers.isNull(), F.col("payload")).alias("payload"),
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, path, at = None, "", 0
        for batch in batches:
            found = []
            columns = [batch[c] for c in ("page_id", "url", "payload", "size", "digest", "refers_to")]
            for key, *values in zip(batch["key"], *columns, strict=True):
                if file is None or at >= FILE_BYTES:
                    if file:
                        file.close()
                    path, at = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0
                    file = _create(path)
                record = warc_record(*(v.as_py() for v in values), date)
                file.write(record)
                found.append({"key": key.as_py(), "file": path, "offset": at, "length": len(record)})
                at += len(record)
            if found:
                yield pa.RecordBatch.from_pylist(found)
        if file:
            file.close()

    return stored(rows.mapInArrow(write, "key string, file string, offset long, length long"), "captures")


@dataclass(frozen=True)
class CaptureIndex:
    """The index files in the order of their first keys; there are as many as tasks that wrote them."""

    first_keys: tuple[str, ...]
    files: tuple[str, ...]


def write_index(captures: DataFrame, folder: str, lines_per_block: int = LINES_PER_BLOCK) -> CaptureIndex:
    """Sort captures by key and write them as compressed blocks, each file with its own directory."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file, at = f"{folder}/{uuid.uuid4().hex}.index", None, 0
        directory: list[str] = []
        lines: list[str] = []

        def flush() -> None:
            nonlocal file, at
            file = file or _create(path)
            block = gzip.compress("\n".join(lines).encode(), mtime=0)
            directory.append(f"{lines[0].split(chr(9))[0]}\t{at}\t{len(block)}")
            file.write(block)
            at += len(block)
            lines.clear()

        for batch in batches:
            for row in batch.to_pylist():
                lines.append(f"{row['key']}\t{row['file']}\t{row['offset']}\t{row['length']}")
                if len(lines) == lines_per_block:
                    flush()
        if lines:
            flush()
        if directory:
            last = gzip.compress("\n".join(directory).encode(), mtime=0)
            file.write(last + struct.pack("<q", len(last)))
            file.close()
            yield pa.RecordBatch.from_pylist([{"first_key": directory[0].split("\t")[0], "file": path}])

    ordered = captures.repartitionByRange("key").sortWithinPartitions("key")
    parts = sorted(map(tuple, ordered.mapInArrow(write, "first_key string, file string").collect()))
    return CaptureIndex(tuple(p[0] for p in parts), tuple(p[1] for p in parts))


class IndexReader:
    """Looks captures up; remembers the directory of the last file and the lines of the last block."""

    def __init__(self, index: CaptureIndex):
        self.index = index
        self.directory = lru_cache(maxsize=4)(self._directory)
        self.block = lru_cache(maxsize=4)(self._block)

    def _directory(self, part: int) -> tuple[list[str], list[tuple[int, int]]]:
        file = _open(self.index.files[part])
        end = file.size()
        length = struct.unpack("<q", file.read_at(8, end - 8))[0]
        rows = [x.split("\t") for x in gzip.decompress(file.read_at(length, end - 8 - length)).decode().split("\n")]
        return [r[0] for r in rows], [(int(r[1]), int(r[2])) for r in rows]

    def _block(self, part: int, at: int) -> list[list[str]]:
        offset, length = self.directory(part)[1][at]
        data = _open(self.index.files[part]).read_at(length, offset)
        return [line.split("\t") for line in gzip.decompress(data).decode().split("\n")]

    def captures(self, key: str) -> Iterator[tuple[str, int, int]]:
        """Where the captures lie whose keys begin with ``key``."""
        # the first match may lie in the block before the first one that starts with the key
        part = max(0, bisect_left(self.index.first_keys, key) - 1)
        while part < len(self.index.files):
            first = self.directory(part)[0]
            for at in range(max(0, bisect_left(first, key) - 1), len(first)):
                lines = self.block(part, at)
                for line in lines[bisect_left(lines, key, key=itemgetter(0)) :]:
                    if not line[0].startswith(key):
                        return
                    yield line[1], int(line[2]), int(line[3])
            part += 1


def read_captures(
    requests: DataFrame, index: CaptureIndex, key: str = "key", keys_per_task: int = KEYS_PER_TASK
) -> DataFrame:
    """Read the captures that begin with each distinct key; a row each, made from the record itself.

    Returns ``key``, ``page_id``, ``url``, ``record_type``, ``refers_to``,
    ``payload_bytes`` and ``payload_digest`` (of the full payload), and ``payload`` (null for revisits).
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = IndexReader(index)
        for batch in batches:
            rows = []
            for wanted in batch["key"].to_pylist():
                for file, offset, length in reader.captures(wanted):
                    headers, http, payload = read_record(_open(file).read_at(length, offset))
                    revisit = headers["WARC-Type"] == "revisit"
                    page, refers = (headers.get(h, "<urn:page:None>")[10:-1] for h in ("WARC-Record-ID", "WARC-Refers-To"))
                    rows.append({
                        "key": wanted, "page_id": None if page == "None" else int(page), "url": headers["WARC-Target-URI"],
                        "record_type": headers["WARC-Type"], "refers_to": None if refers == "None" else int(refers),
                        "payload_bytes": int(http["Content-Length"]) if revisit else len(payload),
                        "payload_digest": headers["WARC-Payload-Digest"][7:] if revisit else hashlib.sha256(payload).hexdigest(),
                        "payload": None if revisit else payload,
                    })
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([
        ("key", pa.string()), ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
        ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()),
    ])
    ddl = (
        "key string, page_id long, url string, record_type string, refers_to long, "
        "payload_bytes long, payload_digest string, payload binary"
    )
    wanted = requests.select(F.col(key).alias("key")).distinct()
    tasks = 1 + requests.count() // keys_per_task
    return wanted.repartitionByRange(tasks, "key").sortWithinPartitions("key").mapInArrow(read, ddl)
