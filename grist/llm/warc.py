"""WARC archives as a Spark data source, and archiving of pages with revisit records.

``read_warc`` plans tasks over the archive files, small ones together. Each record's headers
are parsed first. Predicates on the record type and on header columns are pushed down, and the
payload of a record that fails them, or whose payload nobody asked for, is passed over: by
seeking in plain files and in compressed ones whose members carry their length (as those
written here do), by inflating without keeping anything otherwise.

Writing tasks put finished files aside; the commit moves them into place. A lost task leaves
no record behind that a reader would see twice.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, In, InputPartition, StringStartsWith, WriterCommitMessage,
)
from pyspark.sql.types import StructType

from grist.session import scratch_path
from grist.sources.tables import read_table

# Column -> header of the WARC record.
HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
SCHEMA = ", ".join(f"{c} string" for c in HEADERS) + ", payload_bytes long, payload binary"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("/") else re.sub("^file:/*", "/", path))


def _headers(block: bytes) -> dict[str, str]:
    lines = block.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines) if v}


class _Inflated:
    """One gzip member, inflated as far as it is read."""

    def __init__(self, file):
        self.file, self.start = file, file.tell()
        head = file.read(10)
        self.length = None
        if head[3] & 4:
            extra = file.read(struct.unpack("<H", file.read(2))[0])
            if extra[:4] == b"sl\x08\x00":
                self.length = struct.unpack("<I", extra[4:8])[0]
        for flag in (8, 16):  # file name, comment
            while head[3] & flag and file.read(1) != b"\0":
                pass
        if head[3] & 2:
            file.read(2)
        self.inflate, self.held = zlib.decompressobj(-15), b""

    def more(self) -> bool:
        if self.inflate.eof:
            return False
        self.held += self.inflate.decompress(self.inflate.unconsumed_tail or self.file.read(8192), 65536)
        return True

    def read_until(self, mark: bytes) -> bytes:
        while (at := self.held.find(mark)) < 0 and self.more():
            pass
        out, self.held = self.held[: at + len(mark)], self.held[at + len(mark) :]
        return out

    def read(self, n: int) -> bytes:
        parts, size = [self.held], len(self.held)
        self.held = b""
        while size < n and self.more():
            parts.append(self.held)
            size += len(self.held)
            self.held = b""
        return b"".join(parts)[:n]

    def close(self) -> None:
        if self.length:
            self.file.seek(self.start + self.length)
            return
        while self.more():
            self.held = b""
        self.file.seek(self.file.tell() - len(self.inflate.unused_data) + 8)


class _Plain:
    """One uncompressed record."""

    def __init__(self, file):
        self.file, self.end = file, None

    def read_until(self, mark: bytes) -> bytes:
        lines = []
        while line := self.file.readline():
            lines.append(line)
            if line == b"\r\n":
                break
        return b"".join(lines)

    def read(self, n: int) -> bytes:
        return self.file.read(n)


def records(file, wanted=lambda headers: True, payload: bool = True) -> Iterator[tuple[dict[str, str], int, bytes | None]]:
    """(headers, payload length, payload or None) of each wanted record of an archive, whose
    records may be plain or gzip members. The payload of an HTTP record excludes its HTTP
    headers; a revisit has the length of the payload it stands for."""
    while start := file.read(2):
        file.seek(-len(start), io.SEEK_CUR)
        packed = start == b"\x1f\x8b"
        record = (_Inflated if packed else _Plain)(file)
        head = record.read_until(b"\r\n\r\n")
        if not head.strip():
            if packed:
                record.close()
            elif not head:
                return
            continue
        headers = _headers(head)
        length = int(headers["content-length"])
        end = None if packed else file.tell() + length
        if wanted(headers):
            size, body = length, None
            if "msgtype=" in headers.get("content-type", "") or headers.get("warc-type") == "revisit":
                http = record.read_until(b"\r\n\r\n") if length else b""
                length -= len(http)
                size = int(_headers(http).get("content-length", length))
            if payload and headers.get("warc-type") != "revisit":
                body = record.read(length)
            yield headers, size, body
        if packed:
            record.close()
        else:
            file.seek(end + 4)


class Files(InputPartition):
    def __init__(self, paths: list[str]):
        self.paths = paths


class WarcReader(DataSourceReader):
    def __init__(self, options: dict, schema: StructType):
        self.options, self.columns = options, schema.names
        self.tests: list[tuple[str, str, object]] = []

    def pushFilters(self, filters):
        for f in filters:
            column = f.attribute[0] if isinstance(f, (EqualTo, In, StringStartsWith)) else None
            if column in HEADERS:
                value = tuple(f.value) if isinstance(f, In) else f.value
                self.tests.append((HEADERS[column].lower(), type(f).__name__, value))
            else:
                yield f

    def partitions(self):
        root, path = _open(self.options["path"])
        found = root.get_file_info(fs.FileSelector(path, recursive=True)) if root.get_file_info(path).type == fs.FileType.Directory else [root.get_file_info(path)]
        limit = int(self.options.get("maxPartitionBytes", 128 << 20))
        groups, size = [], limit
        for f in sorted(found, key=lambda f: f.path):
            hidden = any(p.startswith(("_", ".")) for p in f.path[len(path) :].split("/"))
            if f.type != fs.FileType.File or hidden or not f.path.endswith((".warc", ".warc.gz")):
                continue
            if size + f.size > limit:
                groups.append([])
                size = 0
            groups[-1].append(f.path)
            size += f.size
        return [Files(g) for g in groups] or [Files([])]

    def wanted(self, headers: dict[str, str]) -> bool:
        for header, kind, value in self.tests:
            have = headers.get(header)
            if have is None or not (have in value if kind == "In" else have.startswith(value) if kind == "StringStartsWith" else have == value):
                return False
        return True

    def read(self, partition):
        verify = self.options.get("verify", "false") == "true"
        payload = "payload" in self.columns or verify
        root, _ = _open(self.options["path"])
        for path in partition.paths:
            with root.open_input_file(path) as raw:
                for headers, size, body in records(io.BufferedReader(raw, 1 << 18), self.wanted, payload):
                    if verify and body is not None and "warc-payload-digest" in headers and digest(body) != headers["warc-payload-digest"]:
                        raise ValueError(f"{path}: the payload of {headers.get('warc-record-id')} differs from its digest")
                    row = {c: headers.get(h.lower()) for c, h in HEADERS.items()} | {"payload_bytes": size, "payload": body}
                    yield tuple(row[c] for c in self.columns)


@dataclass
class Written(WriterCommitMessage):
    files: list[str]


def digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def member(record: bytes) -> bytes:
    """The record as a gzip member that says how long it is, compressed and plain."""
    deflate = zlib.compressobj(6, zlib.DEFLATED, -15)
    data = deflate.compress(record) + deflate.flush()
    size = 24 + len(data) + 8
    head = b"\x1f\x8b\x08\x04" + b"\0" * 5 + b"\xff" + struct.pack("<H2sHII", 12, b"sl", 8, size & 0xFFFFFFFF, len(record) & 0xFFFFFFFF)
    return head + data + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)


def render(row: dict) -> bytes:
    """A response or revisit record of an HTTP exchange, or another record with its payload."""
    body = row.get("payload") or b""
    block, kind = body, "application/octet-stream"
    if row["record_type"] in ("response", "revisit"):
        size = row.get("payload_bytes")
        http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(body) if size is None else size}\r\n\r\n"
        block, kind = http.encode() + (body if row["record_type"] == "response" else b""), "application/http; msgtype=response"
    lines = ["WARC/1.1"] + [f"{h}: {re.sub(r'[\x00-\x1f]', '', row[c])}" for c, h in HEADERS.items() if row.get(c) is not None]
    if row["record_type"] == "revisit":
        lines.append(f"WARC-Profile: {REVISIT_PROFILE}")
    return ("\r\n".join([*lines, f"Content-Type: {kind}", f"Content-Length: {len(block)}"]) + "\r\n\r\n").encode() + block + b"\r\n\r\n"


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, options: dict):
        self.path, self.limit = options["path"], int(options.get("maxFileBytes", 1 << 30))

    def write(self, iterator):
        root, path = _open(self.path)
        root.create_dir(f"{path}/_writing", recursive=True)
        files, out, size = [], None, 0
        for batch in iterator:
            for row in batch.to_pylist():
                if out is None or size >= self.limit:
                    if out:
                        out.close()
                    files.append(f"{uuid.uuid4().hex}.warc.gz")
                    out, size = root.open_output_stream(f"{path}/_writing/{files[-1]}", compression=None), 0
                size += out.write(member(render(row)))
        if out:
            out.close()
        return Written(files)

    def commit(self, messages):
        root, path = _open(self.path)
        for name in (f for m in messages if m for f in m.files):
            root.move(f"{path}/_writing/{name}", f"{path}/{name}")

    def abort(self, messages):
        root, path = _open(self.path)
        for name in (f for m in messages if m for f in m.files):
            root.delete_file(f"{path}/_writing/{name}")


class WarcSource(DataSource):
    """``format("warc")``. Options: ``path``; reading: ``verify`` (compare payloads with their
    digests), ``maxPartitionBytes``; writing: ``maxFileBytes``. Give a schema without
    ``payload`` to leave payloads unread."""

    @classmethod
    def name(cls):
        return "warc"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return WarcReader(dict(self.options), schema)

    def writer(self, schema, overwrite):
        return WarcWriter(dict(self.options))


def read_warc(spark: SparkSession, path: str, columns: list[str] | None = None, verify: bool = False) -> DataFrame:
    """Records below ``path``, which all executors can read, with the given columns of
    ``SCHEMA``. Turns on the session's filter pushdown for Python data sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    kept = [x for x in SCHEMA.split(", ") if columns is None or x.split()[0] in columns]
    return spark.read.format("warc").schema(", ".join(kept)).option("verify", str(verify).lower()).load(path)


def write_warc(records: DataFrame, path: str) -> None:
    """Append records (any columns of ``SCHEMA``; ``record_type`` is needed) to the archive."""
    records.sparkSession.dataSource.register(WarcSource)
    records.write.format("warc").mode("append").save(path)


def page_records(pages: DataFrame, least_bytes: int = 0, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One record per page, its html in UTF-8 as payload (null: empty). Of equal payloads of at
    least ``least_bytes`` bytes the smallest id is kept as response; the others become revisits
    without payload. Equal payloads are found by digest in narrow rows, and only the ids of the
    revisits meet the pages again. Ids must be unique; rows with a null id are left out."""
    body = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    pages = pages.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(url_col).alias("target_uri"), body.alias("payload"))
    prints = pages.select("id", F.sha1("payload").alias("sha1"), F.length("payload").alias("size")).where(F.col("size") >= least_bytes)
    first = prints.groupBy("sha1").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    again = prints.join(first, "sha1").where("id <> first").select("id", "first")
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.col(c).cast("string"), F.lit(">"))
    revisit = F.col("first").isNotNull()
    return pages.join(again, "id", "left").select(
        urn("id").alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        "target_uri",
        F.concat(F.lit("sha1:"), _base32(F.sha1("payload"))).alias("payload_digest"),
        urn("first").alias("refers_to"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.when(~revisit, F.col("payload")).alias("payload"),
    )


def _base32(hexadecimal):
    """Upper-case base32 of 160 bits given as 40 hexadecimal digits: 20 of them are 80 bits,
    which conv turns into 16 digits of base 32 in two halves."""
    halves = [F.lpad(F.conv(F.substring(hexadecimal, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.upper(F.concat(*halves)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives every page below the shared checkpoint folder, reads the archive back with its
    digests verified, and returns what each page's record says."""
    path = scratch_path(spark, "warc")
    write_warc(page_records(read_table(spark, data_dir, "pages")), path)
    found = read_warc(spark, path, ["record_id", "record_type", "payload_digest", "refers_to", "payload_bytes"], verify=True)
    number = lambda c: F.regexp_extract(c, r"(-?\d+)>$", 1)
    return found.where(F.col("record_type").isin("response", "revisit")).select(
        number("record_id").cast("long").alias("page_id"),
        "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        F.when(F.col("refers_to").isNotNull(), number("refers_to")).cast("long").alias("refers_to"),
    )
