"""WARC archives as a Spark data source, and archives without repeated payloads.

``spark.read.format("warc")`` plans one partition per file. It parses a
record's headers first and tests the pushed-down predicates on them; a record
that fails, or whose payload was not asked for, is skipped without decoding
its payload. Archives written here carry the length of each compressed record
in the gzip header (the ``sl`` field), so a skip is a seek. Plain and gzipped
archives of other writers are read too.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceReader, DataSourceWriter, EqualTo, Filter, In, InputPartition, WriterCommitMessage,
)
from pyspark.sql.types import StructType

from bracketry.llm.storage import new_file, open_store
from bracketry.session import ship_package

SCHEMA = (
    "record_type string, record_id string, target_uri string, date string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary"
)
HEADERS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FIRST_READ = 1 << 14
GZIP = b"\x1f\x8b"
# Fixed part of a gzip header with an extra field holding "sl": record length compressed and not.
SIZED_HEADER = struct.Struct("<4sIBBH2sHII")
# Payloads shorter than this are stored again rather than referred to.
LEAST_SHARED_BYTES = 100
SALTS = 32


@dataclass
class WarcFile(InputPartition):
    path: str


@dataclass
class Written(WriterCommitMessage):
    files: list[str]


class WarcSource(DataSource):
    """Options: ``path``; ``payload`` ("false" leaves payloads undecoded and NULL)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(self.options)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("archives are only added to; write to a new folder instead")
        return WarcWriter(self.options["path"])


def parse_headers(block: bytes) -> dict[str, str]:
    """Header fields by lower-case name; the first line is the version and is left out."""
    fields = (line.partition(":") for line in block.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields}


class Member:
    """One compressed or plain record in an open file: headers at once, the block on demand."""

    def __init__(self, f, start: int):
        self.f, self.start = f, start
        self.end: int | None = None
        raw = f.read_at(FIRST_READ, start)
        self.gzipped = raw[:2] == GZIP
        self.at = start + len(raw)
        if self.gzipped:
            if len(raw) >= SIZED_HEADER.size and raw[3] & 4 and raw[12:14] == b"sl":
                self.end = start + SIZED_HEADER.unpack_from(raw)[7]
            self.inflate = zlib.decompressobj(31)
            raw = self.inflate.decompress(raw)
        self.data = bytearray(raw)
        while (split := self.data.find(b"\r\n\r\n")) < 0:
            if not self._more():
                raise ValueError(f"no complete WARC record at byte {start}")
        self.headers = parse_headers(bytes(self.data[:split]))
        self.body = split + 4
        self.length = int(self.headers["content-length"])
        if not self.gzipped:
            self.end = start + self.body + self.length + 4

    def _more(self) -> bool:
        if self.gzipped and self.inflate.eof:
            return False
        raw = self.f.read_at(FIRST_READ * 16, self.at)
        self.at += len(raw)
        self.data += self.inflate.decompress(raw) if self.gzipped else raw
        return bool(raw)

    def block(self) -> bytes:
        while len(self.data) < self.body + self.length:
            if not self._more():
                raise ValueError(f"the WARC record at byte {self.start} ends early")
        return bytes(self.data[self.body : self.body + self.length])

    def next_start(self) -> int:
        """Where the next record begins; only a gzip member of unknown length is read to its end for this."""
        if self.end is None:
            while not self.inflate.eof:
                self.data.clear()
                if not self._more():
                    return self.at
            self.end = self.at - len(self.inflate.unused_data)
        return self.end


class WarcReader(DataSourceReader):
    def __init__(self, options):
        self.path = options["path"]
        self.with_payload = options.get("payload", "true").lower() != "false"
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take equality and IN tests on header columns; hand the others back to Spark."""
        for f in filters:
            column = f.attribute[0] if isinstance(f, (EqualTo, In)) else None
            if column in HEADERS and column != "payload_digest":
                values = {f.value} if isinstance(f, EqualTo) else set(f.value)
                self.wanted[column] = self.wanted.get(column, values) & values
            else:
                yield f

    def partitions(self) -> Sequence[WarcFile]:
        store, path = open_store(self.path)
        info = store.get_file_info(path)
        if info.type == fs.FileType.File:
            return [WarcFile(path)]
        found = store.get_file_info(fs.FileSelector(path))
        return [WarcFile(i.path) for i in found if i.type == fs.FileType.File and i.base_name.endswith((".warc", ".warc.gz"))]

    def read(self, partition: WarcFile | None) -> Iterator[tuple]:
        if partition is None:
            return
        store, _ = open_store(self.path)
        with store.open_input_file(partition.path) as f:
            at, size = 0, f.size()
            while at < size:
                record = Member(f, at)
                values = {c: record.headers.get(h) for c, h in HEADERS.items()}
                if all(values[c] in wanted for c, wanted in self.wanted.items()):
                    yield self._row(record, values)
                at = record.next_start()

    def _row(self, record: Member, values: dict[str, str | None]) -> tuple:
        digest = values["payload_digest"]
        values["payload_digest"] = digest.removeprefix("sha256:") if digest else None
        size, payload = record.length, None
        if record.headers.get("content-type", "").startswith("application/http"):
            stored = values["record_type"] != "revisit"
            if self.with_payload or not stored:
                head, _, payload = record.block().partition(b"\r\n\r\n")
                size = int(parse_headers(head).get("content-length", len(payload)))
                payload = payload if stored and self.with_payload else None
            else:
                size = None
        elif self.with_payload:
            payload = record.block()
        return (*values.values(), size, payload)


def _one_line(value: str) -> str:
    """A header value without line breaks or other control characters."""
    return "".join(c if c >= " " and c != "\x7f" else f"%{ord(c):02X}" for c in value)


def encode_record(row) -> bytes:
    """One gzip member holding the record of a row with the source's columns."""
    payload = bytes(row.payload or b"")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row.payload_bytes}\r\n\r\n"
    block = http.encode() + (b"" if row.record_type == "revisit" else payload)
    lines = ["WARC/1.1"]
    names = ["WARC-Type", "WARC-Record-ID", "WARC-Target-URI", "WARC-Date", "WARC-Refers-To", "WARC-Payload-Digest"]
    digest = f"sha256:{row.payload_digest}" if row.payload_digest else None
    values = [row.record_type, row.record_id, row.target_uri, row.date, row.refers_to, digest]
    lines += [f"{n}: {_one_line(v)}" for n, v in zip(names, values) if v is not None]
    if row.record_type == "revisit":
        lines.append(f"WARC-Profile: {REVISIT_PROFILE}")
    lines += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}", "", ""]
    plain = "\r\n".join(lines).encode() + block + b"\r\n\r\n"
    deflate = zlib.compressobj(6, zlib.DEFLATED, -15)
    packed = deflate.compress(plain) + deflate.flush()
    size = SIZED_HEADER.size + len(packed) + 8
    if max(size, len(plain)) >= 1 << 32:
        raise ValueError("a record must stay below 4 GiB")
    head = SIZED_HEADER.pack(GZIP + b"\x08\x04", 0, 0, 255, 12, b"sl", 8, size, len(plain))
    return head + packed + struct.pack("<II", zlib.crc32(plain), len(plain))


class WarcWriter(DataSourceWriter):
    """Each task writes a file aside; the files of the tasks that succeeded are moved into the folder at the end."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator) -> Written:
        uri = out = None
        for row in iterator:
            if out is None:
                uri, out = new_file(f"{self.path.rstrip('/')}/_writing", ".warc.gz")
            out.write(encode_record(row))
        if out is not None:
            out.close()
        return Written([uri] if uri else [])

    def commit(self, messages: list[Written | None]) -> None:
        store, folder = open_store(self.path)
        store.create_dir(folder, recursive=True)
        for message in messages:
            for uri in message.files if message else []:
                _, made = open_store(uri)
                store.move(made, f"{folder.rstrip('/')}/{made.rsplit('/', 1)[1]}")


def register(spark: SparkSession) -> None:
    """Make the format known to the session, with its header predicates pushed down."""
    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def read_warc(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """Records of an archive file or of all archives in a folder."""
    register(spark)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)


def page_urn(key: str) -> Column:
    """Record id of the page whose key is in column ``key``."""
    return F.format_string("<urn:page:%d>", F.col(key))


def page_key(urn: str) -> Column:
    """The page key within a record id made by ``page_urn``."""
    return F.regexp_extract(urn, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")


def archive_pages(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", body: str = "html") -> None:
    """Write a record per page, storing equal payloads of 100 bytes or more once.

    Of pages with equal payloads the one with the smallest key is a response
    and the others are revisits that refer to it. Smaller payloads are always
    responses, and so are pages without a key. A NULL body counts as empty and
    a NULL URL is left out. Repeats of a row repeat its record. An empty table
    writes no file. Other columns are ignored.
    """
    payload = F.coalesce(F.col(body).cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col(key).cast("long").alias("key"), F.col(url).alias("url"), payload.alias("payload"))
    rows = rows.withColumns({"digest": F.sha2("payload", 256), "size": F.octet_length("payload").cast("long")})
    # Copies of one payload may be a large part of all pages: they are spread over salts, and the few columns
    # of their first page are repeated for each salt.
    shared = rows.filter(F.col("size") >= LEAST_SHARED_BYTES).groupBy("digest").agg(
        F.min("key").alias("first"), F.count("*").alias("copies")
    ).filter("copies > 1 AND first IS NOT NULL")
    shared = shared.select("digest", "first", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    salted = rows.withColumn("salt", F.pmod(F.xxhash64("key"), F.lit(SALTS)).cast("int"))
    joined = salted.join(shared, ["digest", "salt"], "left")
    revisit = F.coalesce(F.col("first") != F.col("key"), F.lit(False))
    register(pages.sparkSession)
    joined.select(
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.coalesce(page_urn("key"), F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">"))).alias("record_id"),
        F.col("url").alias("target_uri"),
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        F.when(revisit, page_urn("first")).alias("refers_to"),
        F.col("digest").alias("payload_digest"),
        F.col("size").alias("payload_bytes"),
        F.when(~revisit, F.col("payload")).alias("payload"),
    ).write.format("warc").mode("append").save(path)
