"""WARC archives as a Spark data source, and web pages written to them.

``spark.read.format("warc").load(folder)`` gives one row per record. Each
archive file is a partition. Equality filters on the record type, the target
URI and the record id are pushed into the reader, which parses a record's header first and jumps
over the payload of records that don't match; with ``payload`` set to "false"
no payload is decoded at all. Archives may be gzipped, and may come from
elsewhere: a folder without lists of its own archives is read whole.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    InputPartition,
    WriterCommitMessage,
)

from tessella.llm.text import stored
from tessella.session import new_table_path
from tessella.storage import names_in, open_store

SCHEMA = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary"
#: Columns that a header alone decides, by header field.
HEADER = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri"}
#: Ends of the names of archives, and of the lists that name the archives of one finished write each.
ARCHIVES, LIST = (".warc", ".warc.gz"), ".archives"
DATE = "2026-01-01T00:00:00Z"
ROWS_AT_ONCE, BYTES_AT_ONCE = 1000, 8 << 20


def pack_record(row: dict) -> bytes:
    """One record; a revisit keeps the response's HTTP header but not its payload."""
    payload = row["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    block = http if row["record_type"] == "revisit" else http + payload
    fields = [
        ("WARC-Type", row["record_type"]), ("WARC-Record-ID", row["record_id"]), ("WARC-Date", DATE), ("WARC-Target-URI", row["target_uri"]),
        ("WARC-Payload-Digest", f"sha256:{row['payload_digest']}"), ("WARC-Refers-To", row["refers_to"]),
        ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if row["record_type"] == "revisit" else None),
        ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block))),
    ]
    head = "".join(f"{k}: {' '.join(v.split())}\r\n" for k, v in fields if v is not None)
    return b"".join((b"WARC/1.1\r\n", head.encode(), b"\r\n", block, b"\r\n\r\n"))


def header_fields(file: io.BufferedReader) -> dict[str, str] | None:
    """The next record's header, None at the end of the file."""
    line = file.readline()
    while line == b"\r\n":
        line = file.readline()
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"not a WARC record: {line[:40]!r}")
    fields = {}
    while (line := file.readline()).strip():
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    return fields


@dataclass
class Archive(InputPartition):
    path: str


@dataclass
class Written(WriterCommitMessage):
    file: str | None


class WarcReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.folder, self.with_payload = options["path"], options.get("payload", "true") == "true"
        self.wanted: dict[str, str] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            if isinstance(f, EqualTo) and len(f.attribute) == 1 and f.attribute[0] in HEADER and f.attribute[0] not in self.wanted:
                self.wanted[f.attribute[0]] = f.value
            else:
                yield f

    def partitions(self) -> list[Archive]:
        store, path = open_store(self.folder)
        names = names_in(self.folder)
        lists = [n for n in names if n.endswith(LIST)]
        if lists:
            names = []
            for name in lists:
                with store.open_input_stream(f"{path}/{name}") as f:
                    names += f.read().decode().split()
        return [Archive(f"{self.folder}/{n}") for n in sorted(names) if n.endswith(ARCHIVES)]

    def records(self, file: io.BufferedReader) -> Iterator[dict]:
        while (fields := header_fields(file)) is not None:
            end = int(fields["content-length"])
            end += file.tell()
            if all(fields.get(HEADER[c]) == v for c, v in self.wanted.items()):
                length, revisit = None, fields["warc-type"] == "revisit"
                if fields.get("content-type", "").startswith("application/http"):
                    while file.tell() < end and (line := file.readline()).strip():
                        if line.lower().startswith(b"content-length:"):
                            length = int(line.split(b":")[1])
                if not revisit or length is None:
                    length = end - file.tell()
                payload = file.read(length) if self.with_payload and not revisit else None
                kind, _, digest = fields.get("warc-payload-digest", "").partition(":")
                digest = digest if kind == "sha256" else None  # other kinds are computed anew
                if payload is not None:
                    found = hashlib.sha256(payload).hexdigest()
                    if digest not in (None, found):
                        raise ValueError(f"damaged payload in record {fields['warc-record-id']}")
                    digest = found
                yield {c: fields.get(h) for c, h in HEADER.items()} | {"refers_to": fields.get("warc-refers-to"), "payload_digest": digest, "payload_bytes": length, "payload": payload}
            file.seek(end)

    def read(self, partition: Archive | None) -> Iterator[pa.RecordBatch]:
        if partition is None:  # what Spark hands over when there are no archives
            return
        store, path = open_store(partition.path)
        names = [c.split()[0] for c in SCHEMA.split(", ")]
        schema = pa.schema([(n, pa.binary() if n == "payload" else pa.int64() if n == "payload_bytes" else pa.string()) for n in names])
        source = store.open_input_file(path)
        with io.BufferedReader(gzip.GzipFile(fileobj=source) if path.endswith(".gz") else source, 1 << 16) as file:
            rows, size = [], 0
            for row in self.records(file):
                rows.append(row)
                size += len(row["payload"] or b"")
                if len(rows) >= ROWS_AT_ONCE or size >= BYTES_AT_ONCE:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)


class WarcWriter(DataSourceArrowWriter):
    """One archive per task, added to those in the folder; only archives of finished writes are listed and read."""

    def __init__(self, options: dict[str, str], overwrite: bool):
        if overwrite:
            raise ValueError("archives are added to a folder, never replaced: use mode append")
        self.folder = options["path"]

    def write(self, batches: Iterator[pa.RecordBatch]) -> Written:
        store, path = open_store(self.folder)
        store.create_dir(path, recursive=True)
        name, out = f"pages-{uuid.uuid4().hex}.warc", None
        for batch in batches:
            for row in batch.to_pylist():
                out = out or store.open_output_stream(f"{path}/{name}")
                out.write(pack_record(row))
        if out:
            out.close()
        return Written(name if out else None)

    def commit(self, messages: list[Written | None]) -> None:
        store, path = open_store(self.folder)
        store.create_dir(path, recursive=True)
        with store.open_output_stream(f"{path}/{uuid.uuid4().hex}{LIST}") as f:
            f.write("\n".join(m.file for m in messages if m and m.file).encode())


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(dict(self.options))

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(dict(self.options), overwrite)


def register(spark: SparkSession) -> None:
    """Make the format ``warc`` known to a session and let its filters reach the reader."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def page_records(pages: DataFrame, revisit_bytes: int = 100) -> DataFrame:
    """Records of pages (page_id, url, html): the first of equal payloads in full, others as revisits.

    Payloads under ``revisit_bytes`` are always written in full. A null html
    is an empty payload. Pages without a page_id come last among equals and
    get a record id of their own kind; repeated rows with the smallest page_id are all written in full. Other columns are ignored.
    """
    body = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    records = pages.select(F.col("page_id").cast("long"), F.col("url").alias("target_uri"), body.alias("payload"))
    records = records.withColumn("payload_digest", F.sha2("payload", 256)).withColumn("payload_bytes", F.octet_length("payload").cast("long"))
    several = records.where(F.col("payload_bytes") >= revisit_bytes).groupBy("payload_digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    again = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    uri = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("none")), F.lit(">"))
    return records.join(stored(several, "warc_firsts"), "payload_digest", "left").select(
        uri(F.col("page_id")).alias("record_id"), F.when(again, "revisit").otherwise("response").alias("record_type"), "target_uri",
        F.when(again, uri(F.col("first"))).alias("refers_to"), "payload_digest", "payload_bytes", F.when(~again, F.col("payload")).alias("payload"))


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write pages to archives in the shared work folder and read all records back."""
    spark = pages.sparkSession
    register(spark)
    folder = new_table_path(spark, "warc")
    page_records(pages).write.format("warc").mode("append").save(folder)
    return spark.read.format("warc").load(folder)


def page_id(record: str) -> Column:
    """The page_id in a column of record ids, null where there was none."""
    return F.expr(f"try_cast(regexp_extract({record}, 'page:(.*)>', 1) as bigint)")
