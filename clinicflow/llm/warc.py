"""Web archives as a Spark data source, and pages stored with each payload only once.

Spark plans one partition per archive file. Conditions on header columns reach
the reader, which parses a record's headers first and passes over the payloads
of records that they exclude, or of all records with the option ``payload=false``.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import re
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    WriterCommitMessage,
)

from clinicflow.llm.python_tasks import ship_modules
from clinicflow.llm.storage import fresh_folder

SCHEMA = "record_type string, record_id string, target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary"
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILE_LIST = "_archives.json"
BATCH_ROWS = 1000
BATCH_BYTES = 4 << 20


def record_bytes(record: dict) -> bytes:
    """One record: its headers, the HTTP headers and, unless it is a revisit, the payload."""
    payload = record["payload"] or b""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = record["record_type"] == "revisit"
    block = http if revisit else http + payload
    fields = [
        ("WARC-Type", record["record_type"]),
        ("WARC-Record-ID", f"<{record['record_id']}>"),
        ("WARC-Date", "1970-01-01T00:00:00Z"),
        ("WARC-Target-URI", record["target_uri"] and re.sub(r"[\x00-\x20\x7F]", lambda m: f"%{ord(m[0]):02X}", record["target_uri"])),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("WARC-Profile", REVISIT_PROFILE if revisit else None),
        ("WARC-Refers-To", f"<{record['refers_to']}>" if revisit else None),
        ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    head = "".join(f"{name}: {value}\r\n" for name, value in fields if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _storage(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark names it, and the path there."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", uri))


@dataclass
class _Written(WriterCommitMessage):
    name: str


class _ArchiveWriter(DataSourceArrowWriter):
    """Every task attempt writes a file of its own; only committed files enter the list."""

    def __init__(self, path: str) -> None:
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        store, root = _storage(self.path)
        store.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.gz"
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in iterator:
                for record in batch.to_pylist():
                    out.write(gzip.compress(record_bytes(record), 1, mtime=0))
        return _Written(name)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        store, root = _storage(self.path)
        store.create_dir(root, recursive=True)
        with store.open_output_stream(f"{root}/{FILE_LIST}") as out:
            out.write(json.dumps([m.name for m in messages if m]).encode())

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        store, root = _storage(self.path)
        for message in messages:
            if message:
                store.delete_file(f"{root}/{message.name}")


def _header_fields(stream: io.BufferedIOBase) -> dict[str, str]:
    fields = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def _skip(stream: io.BufferedIOBase, size: int) -> None:
    while size > 0 and (got := len(stream.read(min(size, 1 << 16)))):
        size -= got


def read_records(stream: io.BufferedIOBase, wanted: dict[str, set], payload: bool) -> Iterator[tuple]:
    """Records whose header columns have one of the ``wanted`` values, as rows of ``SCHEMA``."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = _header_fields(stream)
        left = int(fields.get("content-length", 0))
        row = {c: fields.get(h.lower()) for c, h in HEADERS.items()}
        for column in ("record_id", "refers_to"):
            row[column] = row[column] and row[column].strip("<>")
        row["payload_digest"] = row["payload_digest"] and row["payload_digest"].removeprefix("sha1:")
        if any(row[c] not in values for c, values in wanted.items()):
            _skip(stream, left)
            continue
        size, body = left, None
        if fields.get("content-type", "").startswith("application/http"):
            head = io.BytesIO()
            while left and (part := stream.readline(left)):
                left -= len(part)
                head.write(part)
                if not part.strip():
                    break
            head.seek(0)
            head.readline()
            size = int(_header_fields(head).get("content-length", left))
        if payload and row["record_type"] != "revisit":
            body, left = stream.read(left), 0
        _skip(stream, left)
        yield (*row.values(), size, body)


class _ArchiveReader(DataSourceReader):
    def __init__(self, path: str, payload: bool) -> None:
        self.path = path
        self.payload = payload
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for condition in filters:
            column = condition.attribute[0] if isinstance(condition, EqualTo | In) else None
            if column not in HEADERS:
                yield condition
                continue
            values = set(condition.value) if isinstance(condition, In) else {condition.value}
            self.wanted[column] = self.wanted.get(column, values) & values

    def partitions(self) -> Sequence[InputPartition]:
        store, root = _storage(self.path)
        if store.get_file_info(f"{root}/{FILE_LIST}").is_file:
            with store.open_input_stream(f"{root}/{FILE_LIST}") as listed:
                names = json.loads(listed.read())
        else:
            found = store.get_file_info(fs.FileSelector(root))
            names = [f.base_name for f in found if f.base_name.endswith((".warc", ".warc.gz"))]
        return [InputPartition(name) for name in sorted(names)]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        if partition.value is None:
            return
        store, root = _storage(self.path)
        with store.open_input_stream(f"{root}/{partition.value}", compression=None) as file:
            stream = gzip.GzipFile(fileobj=file) if partition.value.endswith(".gz") else file
            yield from read_records(io.BufferedReader(stream, 1 << 18), self.wanted, self.payload)


class WarcSource(DataSource):
    """``spark.read.format("warc")``: web archives below ``path``, on any store that pyarrow opens."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return _ArchiveReader(self.options["path"], self.options.get("payload", "true").lower() != "false")

    def writer(self, schema, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("archives are only ever added to a new folder")
        return _ArchiveWriter(self.options["path"])


def register_warc(spark: SparkSession) -> None:
    """Make the format ``warc`` known to the session and let conditions reach its reader."""
    ship_modules(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def archive_pages(pages: DataFrame, path: str, revisit_from: int = 0) -> None:
    """Write one record per page to web archives below ``path``, a new folder.

    Of pages with equal payloads of at least ``revisit_from`` bytes, the one with
    the largest page_id is stored whole as ``response``; the others are
    ``revisit`` records that refer to it. A null payload counts as empty. Rows that
    repeat the largest page_id are all stored whole, and so are equal payloads
    of which none has a page_id.
    """
    register_warc(pages.sparkSession)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("content"))
    copies = hashed.groupBy("content").agg(F.max("page_id").alias("whole"), F.count("*").alias("n")).filter("n > 1 and whole is not null")
    revisit = F.col("whole").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("whole")) & (F.octet_length("payload") >= revisit_from)
    name = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")))
    records = hashed.join(copies, "content", "left").select(
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        name("page_id").alias("record_id"),
        F.col("url").alias("target_uri"),
        F.when(revisit, name("whole")).alias("refers_to"),
        F.lit(None).cast("string").alias("payload_digest"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        "payload",
    )
    records.write.format("warc").mode("append").save(path)


def archived_pages(pages: DataFrame, path: str | None = None) -> DataFrame:
    """Archive all pages, then read every record's headers back.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest`` (base32 SHA-1),
    ``record_type``, ``refers_to`` (page_id of the response, for revisits) and ``url``.
    See ``archive_pages`` for equal, null and repeated rows. ``path`` defaults to a
    new folder in the shared folder.
    """
    spark = pages.sparkSession
    path = path or fresh_folder(spark, "archives")
    archive_pages(pages, path)
    number = lambda c: F.expr(f"try_cast(substring({c}, 10) as long)")
    return (
        spark.read.format("warc").option("payload", "false").load(path)
        .filter(F.col("record_type").isin("response", "revisit"))
        .select(
            number("record_id").alias("page_id"),
            "payload_bytes",
            "payload_digest",
            "record_type",
            number("refers_to").alias("refers_to"),
            F.col("target_uri").alias("url"),
        )
    )
